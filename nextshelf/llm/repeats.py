"""Exact substring deduplication: remove long repeated byte strings from a corpus using suffix arrays.

A *window* is a substring of the minimum repeat length. Equal windows are adjacent in a suffix
array, so it is enough to co-locate them in one block and sort that block's suffixes:

1. A window's *anchor* (minimizer) is the minimum hash of its substrings of a third of its length, so
   equal windows have equal anchors. Consecutive windows that share an anchor form one *fragment*.
2. A fragment whose anchor occurs only once cannot repeat and is filtered out. Identical fragments
   are deduplicated by a 128-bit digest and weighted by their occurrence count.
3. Fragments are partitioned by anchor and concatenated into blocks. Each block's suffix array is built
   one bucket at a time, and groups of equal windows with a total weight of two or more are repeats.
4. The fragments of a skewed anchor, such as the boundaries of a passage that many documents quote,
   are split again with longer anchors. The last anchor is the whole window, which eliminates the skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from nextshelf.functions.arrow import (
    to_binary_array,
    numbers,
    concat_ranges,
    as_contiguous_array,
)
from nextshelf.llm.batches import (
    sliding_word_view,
    mix_bits,
    split_text_batches,
    to_utf8_buffer,
    rebatch_by_key,
)
from nextshelf.llm.expressions import (
    concat_byte_strings,
    let,
    or_empty,
    unique_column_name,
)
from nextshelf.llm.scratch import ScratchDirectory, materialize
from nextshelf.llm.suffix_array import WORD_BYTES, SuffixSorter

REPEAT_BYTES = 200

_SLICE_BYTES = 2**16
_CHUNK_WINDOWS = 2**20
_BLOCK_BYTES = 2**21
_POSITION_MASK = np.uint64(2**24 - 1)
_SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"
_OCCURRENCE_SCHEMA = "anchor long, fragment binary, id binary, start long, windows long, in_a_row long, weight long"


def find_repeats(
    docs: DataFrame, length: int = REPEAT_BYTES, skew_threshold: int = 1024
) -> DataFrame:
    """Add a ``repeats`` column of the maximal UTF-8 byte spans (``start``, ``stop``) covered by repeated substrings.

    A substring of ``length`` bytes is repeated if it also occurs at another position in the same or
    any other text; every occurrence is reported. Null, empty and shorter texts have no spans. Each row
    is a separate document regardless of ``doc_id``, so a duplicate row's entire text is a repeat. An
    anchor with more than ``skew_threshold`` distinct fragments is split, which changes the plan but not
    the result. An existing ``repeats`` column is replaced, and empty input produces empty output.
    """
    if not WORD_BYTES <= length <= _CHUNK_WINDOWS:
        raise ValueError(
            f"length must be between {WORD_BYTES} and {_CHUNK_WINDOWS} bytes"
        )
    row_hash = F.unhex(
        F.md5(
            F.concat(
                or_empty(F.col("doc_id").cast("string")), F.lit(":"), or_empty("text")
            )
        )
    )
    texts = docs.filter(F.octet_length("text") >= length).select(
        row_hash.alias("id"),
        F.col("text").cast("binary").alias("data"),
        F.lit(1).cast("long").alias("weight"),
    )
    anchor_lengths = sorted(
        {max(WORD_BYTES, length // 3), length - length // 12, length}
    )
    with ScratchDirectory(docs.sparkSession, "repeats") as scratch:
        windows = _find_repeated_windows(
            texts, length, anchor_lengths, skew_threshold, scratch
        )
        byte_span = F.struct("start", (F.col("stop") + (length - 1)).alias("stop"))
        spans = materialize(
            windows.groupBy("id").agg(
                let(F.sort_array(F.collect_set(byte_span)), _merged).alias("runs")
            ),
            "runs",
        )

    join_key = unique_column_name(docs, "id")
    spans_col = unique_column_name(docs, "runs")
    joined = docs.withColumn(join_key, row_hash).join(
        spans.toDF(join_key, spans_col), join_key, "left"
    )
    return joined.withColumn(
        "repeats", F.coalesce(F.col(spans_col), F.array().cast(_SPANS_SCHEMA))
    ).drop(join_key, spans_col)


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, and drop documents that become blank.

    Partially covered characters are kept, so the text remains valid UTF-8. Texts without repeats,
    including null and blank ones, are returned unchanged.
    """
    backup_col = unique_column_name(docs, "saved_repeats")
    annotated = find_repeats(docs.withColumnRenamed("repeats", backup_col), length)
    cleaned_bytes = let(
        F.col("text").cast("binary"),
        lambda data: remove_byte_spans(
            data, _align_to_char_boundaries(data, F.col("repeats"))
        ),
    )
    has_repeats = F.size("repeats") > 0
    annotated = annotated.withColumn(
        "text",
        F.when(has_repeats, cleaned_bytes.cast("string")).otherwise(F.col("text")),
    )
    return (
        annotated.filter(~has_repeats | F.col("text").rlike(r"\S"))
        .drop("repeats")
        .withColumnRenamed(backup_col, "repeats")
    )


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` without the bytes in ``spans``, which must be sorted and disjoint."""

    def extract_gaps(data: Column, spans: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["stop"])
        stops = F.concat(spans["start"], F.array(F.length(data)))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(data, start + 1, stop - start),
        )

    return concat_byte_strings(
        let(data, lambda data: let(spans, lambda spans: extract_gaps(data, spans)))
    )


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    def align_offset(offset: Column, step: int) -> Column:
        def skip_continuation_byte(position: Column, _: Column) -> Column:
            is_continuation = F.substring(data, position + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )
            return F.when(is_continuation, position + step).otherwise(position)

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(3)), offset, skip_continuation_byte
        )

    return F.transform(
        spans,
        lambda span: F.struct(
            align_offset(span["start"], 1).alias("start"),
            align_offset(span["stop"], -1).alias("stop"),
        ),
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and stops must be in ascending order."""
    first_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["start"] > F.get(spans, i - 1)["stop"], F.lit(True)
        ),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["stop"] < F.get(spans, i + 1)["start"], F.lit(True)
        ),
    )
    return F.arrays_zip(first_spans["start"], last_spans["stop"]).cast(_SPANS_SCHEMA)


def _find_repeated_windows(
    texts: DataFrame,
    length: int,
    anchor_lengths: Sequence[int],
    skew_threshold: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Find ranges (``id``, ``start``, ``stop``) of repeated window starts in texts (``id``, ``data``, ``weight``)."""
    anchor_length, *remaining_lengths = anchor_lengths
    occurrences = scratch.store(
        texts.mapInArrow(
            partial(_extract_fragment_occurrences, length, anchor_length),
            _OCCURRENCE_SCHEMA,
        )
    )
    shared_anchors = (
        occurrences.groupBy("anchor")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 1")
        .select("anchor")
    )
    occurrences = scratch.store(
        occurrences.join(scratch.store(shared_anchors), "anchor", "left_semi")
    )
    fragments = scratch.store(_deduplicate_fragments(occurrences, texts, length))

    skewed_anchors = (
        scratch.store(
            fragments.groupBy("anchor").count().filter(F.col("count") > skew_threshold)
        )
        if remaining_lengths
        else None
    )
    if skewed_anchors is None or skewed_anchors.isEmpty():
        repeats = _sorted_blocks(fragments, length)
    else:
        skewed_fragments = scratch.store(
            fragments.join(skewed_anchors, "anchor", "left_semi").drop("anchor")
        )
        repeats = _sorted_blocks(
            fragments.join(skewed_anchors, "anchor", "left_anti"), length
        )
        repeats = repeats.unionByName(
            _find_repeated_windows(
                skewed_fragments, length, remaining_lengths, skew_threshold, scratch
            )
        )

    # A fragment with consecutive occurrences is repeated in full, so their ranges merge into one.
    extra_windows = (F.col("in_a_row") - 1) * F.col("windows")
    return occurrences.join(
        repeats.toDF("fragment", "first", "end"), "fragment"
    ).select(
        "id",
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("end") + extra_windows).alias("stop"),
    )


def _deduplicate_fragments(uses: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Return one row per distinct fragment, with its total weight and its bytes from one text that contains it."""
    sources = uses.groupBy("anchor", "fragment", "windows").agg(
        F.sum("weight").alias("weight"), F.min(F.struct("id", "start")).alias("source")
    )
    occurrences_by_text = sources.groupBy("source.id").agg(
        F.collect_list(
            F.struct("anchor", "fragment", "weight", "source.start", "windows")
        ).alias("wanted")
    )

    def extract_fragment(data: Column, occurrence: Column) -> Column:
        fragment_bytes = F.substring(
            data, occurrence["start"] + 1, occurrence["windows"] + (length - 1)
        )
        return F.struct(
            occurrence["anchor"],
            occurrence["fragment"],
            fragment_bytes,
            occurrence["weight"],
        )

    fragments = let(
        F.col("data"),
        lambda data: F.transform(
            "wanted", lambda occurrence: extract_fragment(data, occurrence)
        ),
    )
    # Duplicate rows share an id and are already counted in the weights, so keep only one.
    deduplicated = (
        texts.join(occurrences_by_text, "id")
        .select("id", fragments.alias("pieces"))
        .dropDuplicates(["id"])
    )
    return deduplicated.select(F.inline("pieces")).toDF(
        "anchor", "id", "data", "weight"
    )


def _sorted_blocks(fragments: DataFrame, length: int) -> DataFrame:
    by_anchor = fragments.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(
        partial(_find_repeats_in_blocks, length), "id binary, start long, stop long"
    )


def _find_repeats_in_blocks(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, "anchor", _BLOCK_BYTES):
        data, offsets = to_utf8_buffer(block["data"])
        weights = np.repeat(
            np.minimum(numbers(block["weight"]), 2).astype(np.uint8), np.diff(offsets)
        )
        sorter = SuffixSorter(data)
        is_repeated = np.zeros(len(data), bool)
        for suffixes in sorter.buckets(
            concat_ranges(offsets[:-1], np.diff(offsets) - (length - 1))
        ):
            is_group_start = np.ones(len(suffixes), bool)
            is_group_start[sorter.matches_next(suffixes, length) + 1] = False
            group_ids = np.cumsum(is_group_start)
            is_repeated[suffixes] = (
                np.bincount(group_ids, weights[suffixes])[group_ids] > 1
            )

        starts, stops = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        columns = {
            "id": as_contiguous_array(block["id"]).take(rows),
            "start": starts - offsets[rows],
            "stop": stops - offsets[rows],
        }
        yield pa.record_batch(columns)


def _extract_fragment_occurrences(
    length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, "data", _SLICE_BYTES):
        data, offsets = to_utf8_buffer(batch["data"])
        for chunk_start in range(0, len(data) - length + 1, _CHUNK_WINDOWS):
            chunk = data[chunk_start : chunk_start + _CHUNK_WINDOWS + length - 1]
            rows, starts, window_counts, anchors = _split_at_anchors(
                chunk, offsets - chunk_start, length, anchor_length
            )
            raw, stops = chunk.tobytes(), starts + window_counts + (length - 1)
            digests = b"".join(
                [
                    xxh3_128_digest(raw[a:b])
                    for a, b in zip(starts.tolist(), stops.tolist())
                ]
            )
            digests = np.frombuffer(digests, np.uint64).reshape(-1, 2)

            # Periodic text yields the same fragment once per period, so run-length encode consecutive duplicates.
            is_run_start = np.ones(len(rows), bool)
            is_run_start[1:] = (rows[1:] != rows[:-1]) | (
                digests[1:] != digests[:-1]
            ).any(axis=1)
            run_lengths = np.diff(
                np.flatnonzero(is_run_start), append=len(is_run_start)
            )
            rows = rows[is_run_start]
            yield pa.record_batch(
                {
                    "anchor": anchors[is_run_start].view(np.int64),
                    "fragment": to_binary_array(
                        np.full(len(rows), 16),
                        digests[is_run_start].ravel().view(np.uint8),
                    ),
                    "id": batch["id"].take(rows),
                    "start": chunk_start + starts[is_run_start] - offsets[rows],
                    "windows": window_counts[is_run_start],
                    "in_a_row": run_lengths,
                    "weight": numbers(batch["weight"])[rows] * run_lengths,
                }
            )


def _split_at_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Split concatenated texts into fragments and return their row indices, starts, window counts and anchors."""
    hashes = mix_bits(
        _widen_window_aggregates(
            sliding_word_view(data, "<u8").copy(),
            WORD_BYTES,
            anchor_length,
            lambda a, b: mix_bits(a) + b,
        )
    )
    hashes_with_positions = hashes & ~_POSITION_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _widen_window_aggregates(
        hashes_with_positions, 1, length - anchor_length + 1, np.minimum
    )

    boundaries = np.ones(len(minimizers) + 1, bool)
    boundaries[1:-1] = minimizers[1:] != minimizers[:-1]
    boundaries[
        np.clip(np.concatenate((offsets, offsets - (length - 1))), 0, len(minimizers))
    ] = True
    boundaries = np.flatnonzero(boundaries)
    starts = boundaries[:-1]
    window_counts = np.diff(boundaries)
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + length <= offsets[rows + 1]
    return (
        rows[in_bounds],
        starts[in_bounds],
        window_counts[in_bounds],
        hashes[minimizers[starts[in_bounds]] & _POSITION_MASK],
    )


def _widen_window_aggregates(
    values: np.ndarray, current_width: int, width: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from ``current_width`` to ``width`` elements by repeated doubling."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values
