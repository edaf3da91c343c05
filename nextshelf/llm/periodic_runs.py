"""Detect periodic runs of repeated words using a dictionary of basic factors.

The dictionary (Karp, Miller and Rosenberg 1972) assigns an id to every *factor* of 1, 2, 4, ... words,
so two factors of a text are equal if and only if their ids are. Occurrences of a factor within
twice its length overlap or are adjacent, so they form an arithmetic progression. Each progression's
step is a candidate period, and its span is extended both ways by comparing the ids of shorter factors.
Several progressions can yield the same run, so runs are deduplicated.

A factor that occurs only once gets no id, and neither does any factor that contains it. On ordinary
prose the search therefore ends after a few lengths. No hashing is involved, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from nextshelf.functions.arrow import nest, numbers, offsets
from nextshelf.functions.columns import ColumnOrName
from nextshelf.llm.batches import map_texts, to_utf8_buffer
from nextshelf.llm.expressions import expand_struct

_NO_FACTOR_ID = -1
_SLICE_BYTES = 2**19
_RUN_ANALYSIS_SCHEMA = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text: string>"


@dataclass(frozen=True)
class RunRules:
    """A run has at least ``min_words`` words, and is at least ``min_repeats`` times as long as its period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        # Detecting a period requires a factor of up to twice its length to occur again one period later.
        if self.min_repeats < 3:
            raise ValueError(
                f"runs must repeat at least 3 times, not {self.min_repeats}"
            )


def find_runs(docs: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Add each document's ``runs`` and ``collapsed_text``, replacing any existing columns with those names.

    Words are split on ASCII whitespace and compared without normalization. A run is a maximal
    (``start``, ``length``, ``period``) span, measured in words and reported with its smallest period.
    Runs may overlap and nest; they are sorted by start and then period. The collapsed text omits
    every word after the first period of a run, along with the whitespace before that word.

    Null, empty and blank texts have no runs and are unchanged. Each text is searched in full, independently
    and without a shuffle, so duplicate rows get identical results and empty input produces empty output.
    """
    return expand_struct(docs, _analyze_runs("text", rules))


def collapse_runs(docs: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Replace ``text`` with the ``collapsed_text`` from ``find_runs``, keeping all rows and columns."""
    return docs.withColumn("text", _analyze_runs("text", rules)["collapsed_text"])


def _analyze_runs(text: ColumnOrName, rules: RunRules) -> Column:
    return map_texts(
        text, partial(_analyze_runs_batch, rules), _RUN_ANALYSIS_SCHEMA, _SLICE_BYTES
    )


def _analyze_runs_batch(rules: RunRules, texts: pa.Array) -> pa.Array:
    data, byte_offsets = to_utf8_buffer(texts)
    starts, stops = _word_bounds(data, byte_offsets)
    word_offsets = np.searchsorted(starts, byte_offsets)
    word_rows = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    start, stop, period = find_sequence_runs(
        word_rows << 32 | _encode_words(data, starts, stops), rules
    )

    run_rows = word_rows[start]
    runs = pa.StructArray.from_arrays(
        [start - word_offsets[run_rows], stop - start, period],
        ["start", "length", "period"],
    )
    collapsed = _remove_spans(
        data, byte_offsets, stops[start + period - 1], stops[stop - 1]
    ).cast(texts.type)
    columns = [
        nest(np.bincount(run_rows, minlength=len(texts)), runs),
        pc.if_else(texts.is_valid(), collapsed, texts),
    ]
    return pa.StructArray.from_arrays(columns, ["runs", "collapsed_text"])


def _word_bounds(
    data: np.ndarray, byte_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[byte_offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _encode_words(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    gaps_and_words = _to_string_array(
        data, np.append(0, np.column_stack([starts, stops]))
    )
    return numbers(
        gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))
        .dictionary_encode()
        .indices
    )


def _to_string_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_string(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def _remove_spans(
    data: np.ndarray, byte_offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Return the texts with the given byte spans removed. Spans may overlap."""
    depth = np.zeros(len(data) + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, stops, -1)
    in_span = np.cumsum(depth[:-1], dtype=np.int32) > 0
    return _to_string_array(
        data[~in_span],
        byte_offsets - np.searchsorted(np.flatnonzero(in_span), byte_offsets),
    )


def find_sequence_runs(symbols: np.ndarray, rules: RunRules = RunRules()) -> np.ndarray:
    """Return the starts, stops and periods of all runs in an integer sequence, sorted by start and then period."""
    ids_by_level = []
    runs = [np.empty((0, 3), np.int64)]
    for length, ids, positions, successors in _basic_factors(symbols):
        start, stop, period = _find_progressions(length, positions, successors)
        # Extension adds less than one period on each side; otherwise the progression would have continued.
        is_candidate = stop - start + 2 * (period - 1) >= rules.min_repeats * period
        start, stop, period = _extend_runs(
            ids_by_level, start[is_candidate], stop[is_candidate], period[is_candidate]
        )
        is_run = stop - start >= np.maximum(rules.min_words, rules.min_repeats * period)
        runs.append(np.column_stack([start, period, stop])[is_run])
        if length * rules.min_repeats >= len(symbols):
            break
        ids_by_level.append(ids)
    return np.unique(np.concatenate(runs), axis=0).T[[0, 2, 1]]


def _basic_factors(
    symbols: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each length, the factor id per position, and occurrences with their successors, sorted by id and position."""
    length = 1
    positions = np.arange(len(symbols))
    keys = symbols
    while len(positions):
        order = np.argsort(keys, kind="stable")
        positions, keys = positions[order], keys[order]
        matches_next = keys[1:] == keys[:-1]
        is_repeated = np.append(matches_next, False) | np.append(False, matches_next)
        # The extra entry is a sentinel for out-of-bounds positions.
        ids = np.full(len(symbols) + 1, _NO_FACTOR_ID, np.int32)
        ids[positions[is_repeated]] = offsets(~matches_next)[is_repeated]
        yield length, ids, positions[:-1][matches_next], positions[1:][matches_next]

        positions = np.flatnonzero(
            (ids[:-length] != _NO_FACTOR_ID) & (ids[length:] != _NO_FACTOR_ID)
        )
        keys = ids[positions].astype(np.int64) << 32 | ids[positions + length]
        length *= 2


def _find_progressions(
    length: int, positions: np.ndarray, successors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start, stop and step of the span covered by each arithmetic progression of occurrences.

    The step between consecutive occurrences is the span's smallest period. Steps of up to half
    the factor length are skipped because shorter factors have already found them.
    """
    steps = successors - positions
    is_new = (steps <= length) & (2 * steps > length)
    positions = positions[is_new]
    successors = successors[is_new]
    steps = steps[is_new]
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (positions[1:] != successors[:-1]) | (steps[1:] != steps[:-1])
    return (
        positions[is_boundary[:-1]],
        successors[is_boundary[1:]] + length,
        steps[is_boundary[:-1]],
    )


def _extend_runs(
    ids_by_level: list[np.ndarray],
    start: np.ndarray,
    stop: np.ndarray,
    period: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Extend each span while its period holds, using factors of decreasing length."""
    for level, ids in reversed(list(enumerate(ids_by_level))):
        new_start = np.maximum(start - 2**level, -1)
        start = start - 2**level * (
            (ids[new_start] != _NO_FACTOR_ID)
            & (ids[new_start] == ids[new_start + period])
        )
        stop = stop + 2**level * (
            (ids[stop] != _NO_FACTOR_ID) & (ids[stop] == ids[stop - period])
        )
    return start, stop, period
