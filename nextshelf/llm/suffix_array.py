"""Blockwise suffix sorting with a difference cover (Burkhardt and Kärkkäinen 2003; Kärkkäinen 2007).

The suffix array is produced one bucket at a time and never fully materialised. Only the ranks of a
sample of the suffixes are stored. For any two positions, some shift below ``PERIOD`` moves both
into the sample, so suffixes with a common prefix of ``PERIOD`` bytes are ordered by comparing two ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from nextshelf.llm.batches import sliding_word_view

WORD_BYTES = 8
PERIOD = 64
# Every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_COVERED = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_SLOT = np.cumsum(_COVERED) - 1
_COVERED_AFTER = _COVERED[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD]
_SHIFT = (_COVERED_AFTER[:, None, :] & _COVERED_AFTER[None, :, :]).argmax(axis=2)


class _PartialOrdering:
    """Partially sorted suffixes, along with the runs that are still tied."""

    def __init__(self, starts: np.ndarray, keys: np.ndarray):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        self.starts = starts[sort_order]
        self.opens_run = np.ones(len(starts) + 1, bool)
        self.opens_run[1:-1] = keys[1:] != keys[:-1]
        self.tied = np.flatnonzero(~(self.opens_run[:-1] & self.opens_run[1:]))

    @property
    def tied_starts(self) -> np.ndarray:
        return self.starts[self.tied]

    def run_heads(self, indices: np.ndarray) -> np.ndarray:
        """Return the start index of the run containing each index. ``indices`` must cover complete runs."""
        return np.maximum.accumulate(np.where(self.opens_run[indices], indices, 0))

    def refine(self, keys: np.ndarray) -> None:
        """Sort each run by ``keys``, which holds one value per tied suffix."""
        run_ids = np.cumsum(self.opens_run[self.tied])
        needs_split = np.zeros(run_ids[-1] + 1, bool)
        needs_split[
            run_ids[1:][(keys[1:] != keys[:-1]) & (run_ids[1:] == run_ids[:-1])]
        ] = True
        needs_sort = needs_split[run_ids]
        indices = self.tied[needs_sort]
        keys = keys[needs_sort]
        sort_order = np.lexsort((keys, run_ids[needs_sort]))
        keys = keys[sort_order]
        self.starts[indices] = self.starts[indices[sort_order]]
        self.opens_run[indices[1:]] |= keys[1:] != keys[:-1]
        self.tied = self.tied[
            ~(self.opens_run[self.tied] & self.opens_run[self.tied + 1])
        ]


class SuffixSorter:
    """Sorts any subset of the suffixes of a byte array."""

    def __init__(self, data: np.ndarray):
        self._size = len(data)
        self._words = sliding_word_view(
            np.concatenate((data, np.zeros(PERIOD + WORD_BYTES, np.uint8))), ">u8"
        )
        sample = np.add.outer(
            np.arange(0, self._size, PERIOD), DIFFERENCE_COVER
        ).ravel()
        self._ranks = np.zeros(len(sample), np.int64)
        self._rank_sample(sample[sample < self._size])

    def buckets(
        self, starts: np.ndarray, bucket_size: int = 2**16
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``starts`` bucket by bucket. Suffixes with the same first word share a bucket."""
        prefixes = self._word(starts)
        stride = max(1, bucket_size // 64)
        splitters = np.unique(np.sort(prefixes[::stride])[:: bucket_size // stride])
        bucket_ids = np.searchsorted(splitters, prefixes, "right").astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket_id in range(len(splitters) + 1):
            if len(members := starts[bucket_ids == bucket_id]):
                yield self._sorted(members)

    def matches_next(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the indices in ``starts`` whose suffix shares its first ``length`` bytes with the next one.

        ``length`` must be at least ``WORD_BYTES``.
        """
        indices = np.arange(len(starts) - 1)
        for depth in (*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES):
            indices = indices[
                self._word(starts[indices] + depth)
                == self._word(starts[indices + 1] + depth)
            ]
        return indices

    def _word(self, starts: np.ndarray) -> np.ndarray:
        return self._words[starts].astype(np.uint64)

    def _rank(self, starts: np.ndarray) -> np.ndarray:
        """Return the ranks of sampled suffixes. Ranks decrease past the end, so shorter suffixes sort first."""
        ranks = self._ranks.take(
            starts // PERIOD * len(DIFFERENCE_COVER) + _SLOT[starts % PERIOD],
            mode="clip",
        )
        return np.where(starts < self._size, ranks, self._size - 1 - starts)

    def _by_first_period(self, starts: np.ndarray) -> _PartialOrdering:
        ordering = _PartialOrdering(starts, self._word(starts))
        for depth in range(WORD_BYTES, PERIOD, WORD_BYTES):
            if len(ordering.tied):
                ordering.refine(self._word(ordering.tied_starts + depth))
        return ordering

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the sample by prefix doubling. Steps are multiples of the period, so lookups stay within the sample."""
        ordering = self._by_first_period(sample)
        depth = PERIOD
        changed = np.arange(len(sample))
        while len(changed):
            starts = ordering.starts[changed]
            self._ranks[
                starts // PERIOD * len(DIFFERENCE_COVER) + _SLOT[starts % PERIOD]
            ] = ordering.run_heads(changed)
            if len(changed := ordering.tied):
                ordering.refine(self._rank(ordering.tied_starts + depth))
            depth *= 2

    def _sorted(self, starts: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all remaining tied runs at once by sample rank."""
        ordering = self._by_first_period(starts)
        rng = np.random.default_rng(0)
        while len(tied := ordering.tied_starts):
            run_starts = np.flatnonzero(ordering.opens_run[ordering.tied])
            run_lengths = np.diff(run_starts, append=len(tied))
            pivots = np.repeat(
                tied[run_starts + rng.integers(run_lengths)], run_lengths
            )
            shifts = _SHIFT[tied % PERIOD, pivots % PERIOD]
            ordering.refine(
                np.sign(self._rank(tied + shifts) - self._rank(pivots + shifts)).astype(
                    np.int8
                )
            )
        return ordering.starts
