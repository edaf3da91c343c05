"""Exact top-k inner product search on a bit-sliced index of quantised vectors.

The index is a table with one row per *segment* of a few thousand vectors, built within each input
partition without a shuffle. A search hashes segments and queries into partitions of bounded size,
and each task handles one index partition and one query partition. It computes each query's weighted
sum of a segment's bit slices, scans the slices of the sums for the top rows, and keeps ``k`` per query.

Index partitions are searched in sweeps of increasing size. A query's current ``k``-th match is its
threshold (the ``bar`` column). Later sweeps shuffle only the matches that beat it, so the number of
shuffled matches is logarithmic in the index size. Compute cost is O(queries * vectors), as in any
exact search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions.arrow import numbers, offsets, spans
from nextshelf.llm import bit_slices
from nextshelf.llm.integer_vectors import quantize_vectors, is_valid_vector
from nextshelf.llm.scratch import materialize
from nextshelf.operators.blocks import BLOCK, hash_to_block, by_block
from nextshelf.operators.top import top_n_per_group
from nextshelf.runtime import TASK_BYTES, MeasuredFrame, cores, measure_materialized
from nextshelf.sources.model_store import load_model, save_model

_ARTIFACT_KIND = "bit_sliced_index"
# Per segment: sorted ids, the minimum of each dimension, and the bit slices of the values minus that minimum.
_SEGMENT_SCHEMA = "ids array<bigint>, floors array<bigint>, slices binary"
_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_MATCH_BYTES = 24
_QUERY_BATCH_SIZE = 32
# Number of index partitions in the first sweep, and the factor by which each later sweep extends the search.
_INITIAL_PARTITIONS = 4
_GROWTH_FACTOR = 8
# The three terms of a score can be summed as longs without overflow if each fits in this many bits.
_TERM_BITS = 61


@dataclass(frozen=True)
class BitSlicedIndex:
    """An index of vectors quantised to ``floor(scale * x)``, stored with the minimum bit width for their range."""

    segments: MeasuredFrame
    scale: float

    @classmethod
    def build(
        cls, vectors: DataFrame, scale: float = 1024, segment_values: int = 2**18
    ) -> BitSlicedIndex:
        """Build an index from ``vec_id`` and ``embedding``, with about ``segment_values`` components per segment.

        Other columns are ignored. Rows with a null id, a null vector, or a null or non-finite
        component are dropped. Shorter and empty vectors are zero-padded. Duplicate rows are all
        indexed, and empty input produces an index that returns no matches. Vectors are bucketed
        by length, so a very long vector does not add padding to much shorter ones.
        """
        segments = _filter_valid_vectors(vectors).mapInArrow(
            partial(_build_segments, scale, segment_values), _SEGMENT_SCHEMA
        )
        numbered = segments.withColumn("number", F.monotonically_increasing_id())
        return cls(measure_materialized(materialize(numbered, "slices")), scale)

    def save(self, path: str) -> None:
        save_model(path, _ARTIFACT_KIND, self.segments.frame, {"scale": self.scale})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BitSlicedIndex:
        segments, metadata = load_model(spark, path, _ARTIFACT_KIND)
        return cls(segments, metadata["scale"])

    def search(
        self, queries: DataFrame, k: int = 10, exclude_own_id: bool = True
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

        Queries are read, quantised and filtered as in ``build``, then deduplicated by id, keeping
        the greatest vector. Ties are broken by the smaller ``vec_id``. If there are fewer than ``k``
        candidates, all are returned. ``exclude_own_id`` excludes rows with the same id as the query.
        Sums use as many bit slices as needed, so results are exact even for large components. An
        overflow error is raised only if one of a segment's top scores does not fit in a long.
        """
        if k < 1:
            raise ValueError(f"the number of matches must be at least 1, not {k}")
        deduplicated = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.max("embedding").alias("embedding"))
        )
        measured_queries = measure_materialized(materialize(deduplicated, "queries"))
        index_parts, query_parts = self._parts(measured_queries, k)

        search = partial(_search_partition, self.scale, k, exclude_own_id)
        segments = self.segments.frame.withColumn(
            "part", hash_to_block(index_parts, "number")
        )
        sweep_queries = measured_queries.frame
        top_k = None
        sweep = range(min(_INITIAL_PARTITIONS, index_parts))
        while True:
            matches = _matches(segments, sweep, sweep_queries, query_parts, search)
            matches = (
                matches if top_k is None else matches.unionByName(top_k.drop("rank"))
            )
            top_k = top_n_per_group(
                matches, ["query_id"], [-F.col("score"), "vec_id"], k, "rank"
            )
            if sweep.stop == index_parts:
                return top_k.select("query_id", "rank", "vec_id", "score")
            top_k = materialize(top_k, "matches")
            sweep = range(sweep.stop, min(sweep.stop * _GROWTH_FACTOR, index_parts))
            thresholds = (
                top_k.filter(F.col("rank") == k)
                .select("query_id", "score", "vec_id")
                .toDF("vec_id", "bar", "bar_id")
            )
            sweep_queries = measured_queries.frame.join(
                thresholds.hint("merge"), "vec_id", "left"
            )

    def _parts(self, queries: MeasuredFrame, k: int) -> tuple[int, int]:
        """Return index and query partition counts that bound task size and provide enough parallelism."""
        spark = queries.frame.sparkSession
        partition_bytes = TASK_BYTES.of(spark) / 4
        index_parts = max(1, math.ceil(self.segments.bytes / partition_bytes))
        parts_for_memory = math.ceil(
            (queries.bytes + queries.rows * k * _MATCH_BYTES) / partition_bytes
        )
        parts_for_parallelism = min(
            math.ceil(cores(spark) / index_parts), queries.rows // _QUERY_BATCH_SIZE
        )
        return index_parts, max(1, parts_for_memory, parts_for_parallelism)


def _matches(
    segments: DataFrame,
    sweep: range,
    queries: DataFrame,
    query_parts: int,
    search: Callable,
) -> DataFrame:
    """Apply ``search`` to every pair of an index partition in ``sweep`` and a query partition."""
    num_blocks = len(sweep) * query_parts
    first_block = hash_to_block(query_parts, "vec_id") * len(sweep)
    segment_blocks = F.sequence(
        F.col("part") - sweep.start, F.lit(num_blocks - 1), F.lit(len(sweep))
    )
    sides = (
        segments.filter(F.col("part").between(sweep[0], sweep[-1])).withColumn(
            BLOCK, F.explode(segment_blocks)
        ),
        queries.withColumn(
            BLOCK, F.explode(F.sequence(first_block, first_block + len(sweep) - 1))
        ),
    )
    left, right = (by_block(side, num_blocks) for side in sides)
    return left.cogroup(right).applyInArrow(
        lambda segment_rows, query_rows: search(segment_rows, query_rows), _MATCH_SCHEMA
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))


def _build_segments(
    scale: float, segment_values: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, width in chain.from_iterable(map(_bucket_by_length, batches)):
        for row_slice in spans(np.full(batch.num_rows, width), segment_values):
            segment = batch[row_slice].sort_by("vec_id")
            values = quantize_vectors(segment["embedding"], scale, width)
            floors = values.min(axis=0)
            slices = bit_slices.to_bit_slices((values - floors).T).tobytes()
            yield pa.record_batch(
                {
                    "ids": [numbers(segment["vec_id"])],
                    "floors": [floors],
                    "slices": [slices],
                }
            )


def _bucket_by_length(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Group rows into power-of-two buckets by vector length, yielding each bucket and its maximum length."""
    lengths = np.maximum(numbers(pc.list_value_length(batch["embedding"])), 1)
    bucket_ids = np.frexp(lengths)[1]
    for bucket_id in np.unique(bucket_ids):
        yield batch.filter(bucket_ids == bucket_id), int(
            lengths[bucket_ids == bucket_id].max()
        )


def _search_partition(
    scale: float, k: int, exclude_own_id: bool, segments: pa.Table, queries: pa.Table
) -> pa.Table:
    query_ids = numbers(queries["vec_id"])
    weights = quantize_vectors(queries["embedding"], scale)
    top_k = np.empty((3, 0), np.int64)
    for ids, floors, slices in zip(
        segments["ids"], segments["floors"], segments["slices"]
    ):
        segment = (
            numbers(ids.values),
            numbers(floors.values),
            np.frombuffer(slices.as_py(), "<u8"),
        )
        segment_matches = _search_segment(
            *segment, weights, query_ids if exclude_own_id else None, k
        )
        top_k = _top_k_per_query(np.hstack([top_k, *segment_matches]), k)
    if "bar" in queries.column_names:
        min_long = np.iinfo(np.int64).min
        threshold, threshold_id = (
            numbers(queries[name].fill_null(min_long))[top_k[0]]
            for name in ("bar", "bar_id")
        )
        top_k = top_k[
            :,
            (top_k[2] > threshold)
            | ((top_k[2] == threshold) & (top_k[1] < threshold_id)),
        ]
    return pa.table(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _search_segment(
    ids: np.ndarray,
    floors: np.ndarray,
    words: np.ndarray,
    weights: np.ndarray,
    excluded_ids: np.ndarray | None,
    k: int,
) -> Iterator[np.ndarray]:
    """Yield the query index, vector id and score of each query's top ``k`` matches in one segment."""
    sums = bit_slices.WeightedSums(
        words.reshape(-1, len(floors), math.ceil(len(ids) / bit_slices.WORD_BITS))
    )
    weights = np.pad(
        weights[:, : len(floors)], ((0, 0), (0, max(0, len(floors) - weights.shape[1])))
    )
    for start in range(0, len(weights), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        totals, bias = sums.of(weights[batch])
        eligible = (
            np.ones((totals.shape[1], len(ids)), bool)
            if excluded_ids is None
            else excluded_ids[batch, None] != ids
        )
        query_idx, row_idx = bit_slices.top_k_rows(
            totals, bit_slices.pack_bitmaps(eligible), k
        )
        base_score_bound = (
            (np.abs(weights[batch]) * np.abs(floors).astype(np.float64))
            .sum(axis=1)
            .max()
        )
        dtype = (
            np.int64
            if max(2 ** len(totals), base_score_bound) <= 2**_TERM_BITS
            else object
        )
        base_scores = weights[batch].astype(dtype) @ floors.astype(dtype)
        scores = (
            bit_slices.values_at(totals, query_idx, row_idx, dtype)
            - bias
            + base_scores[query_idx]
        )
        if np.abs(scores).max(initial=0) > np.iinfo(np.int64).max:
            raise OverflowError(
                "a score does not fit in a long; choose a smaller scale"
            )
        yield np.stack([start + query_idx, ids[row_idx], scores.astype(np.int64)])


def _top_k_per_query(matches: np.ndarray, k: int) -> np.ndarray:
    query_idx, vec_id, score = matches
    ordered = matches[:, np.lexsort((vec_id, -score, query_idx))]
    return ordered[
        :, np.arange(len(query_idx)) - offsets(np.bincount(query_idx))[ordered[0]] < k
    ]
