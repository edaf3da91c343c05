"""Word n-gram sets and banded MinHash signatures for locality-sensitive hashing (Broder 1997)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from nextshelf.functions.arrow import (
    from_matrix,
    nest,
    numbers,
    offsets,
    parent_indices,
    concat_ranges,
    unnest,
)
from nextshelf.functions.columns import ColumnOrName
from nextshelf.llm.batches import map_texts, mix_bits

_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class BandingConfig:
    """LSH banding: two sets are a candidate pair if all ``rows`` min-hashes match in any of ``bands`` bands."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 128
    ) -> BandingConfig:
        """Choose the most rows per band (fewest false positives) that achieve ``recall`` at the threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if (banding := cls(bands, rows)).recall(threshold) >= recall:
                    return banding
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


def ngram_set(text: ColumnOrName, n: int) -> Column:
    """Return the sorted, distinct 64-bit word n-gram hashes. Fewer than ``n`` words, or none, yield one n-gram."""

    def compute_ngram_sets(texts: pa.Array) -> pa.Array:
        counts, hashes = _ngram_hashes(texts, n)
        hashes = hashes.view(np.int64)
        text_offsets = offsets(counts)
        for start, stop in pairwise(text_offsets.tolist()):
            hashes[start:stop].sort()
        is_first = np.diff(hashes, prepend=0) != 0
        is_first[text_offsets[:-1]] = True
        return nest(
            np.add.reduceat(is_first, text_offsets[:-1], dtype=np.int64),
            hashes[is_first],
        )

    return map_texts(text, compute_ngram_sets, "array<bigint>", _SLICE_BYTES)


def band_hashes(
    text: ColumnOrName, n: int, banding: BandingConfig, seed: int = 0
) -> Column:
    """Return one hash per band of the MinHash signature of ``ngram_set``. Each hash includes its band index."""
    rng = np.random.default_rng(seed)
    multipliers = rng.integers(
        2**32, size=(banding.bands, banding.rows), dtype=np.uint32
    ) | np.uint32(1)

    def compute_band_hashes(texts: pa.Array) -> pa.Array:
        counts, hashes = _ngram_hashes(texts, n)
        starts = offsets(counts)[:-1]
        keys = hashes.astype(np.uint32)
        bands = np.tile(
            mix_bits(np.arange(1, banding.bands + 1, dtype=np.uint64)), (len(texts), 1)
        )
        for row in multipliers.T:
            min_hashes = [
                np.minimum.reduceat(keys * multiplier, starts) for multiplier in row
            ]
            bands = mix_bits(bands + np.stack(min_hashes, axis=1))
        return from_matrix(bands.view(np.int64))

    return map_texts(text, compute_band_hashes, "array<bigint>", _SLICE_BYTES)


def _ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram count and a flat array of n-gram hashes. Words are split on ASCII whitespace."""
    lengths, words = unnest(pc.ascii_split_whitespace(texts.fill_null("")))
    words = words.cast(pa.binary()).dictionary_encode()
    vocab = words.dictionary
    indices = numbers(words.indices)
    is_nonempty = numbers(pc.binary_length(vocab))[indices] > 0
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, numbers(vocab)), np.uint64, len(vocab)
    )[indices[is_nonempty]]
    lengths = np.bincount(parent_indices(lengths)[is_nonempty], minlength=len(texts))

    # Zero-pad each text so that a short text's n-gram does not include words from the next text.
    starts = offsets(lengths + n)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes
    ngrams = np.zeros(len(padded) - n + 1, np.uint64)
    for shift in range(n):
        ngrams = mix_bits(ngrams + padded[shift : shift + len(ngrams)])
    counts = np.maximum(lengths - n + 1, 1)
    return counts, ngrams[concat_ranges(starts[:-1], counts)]
