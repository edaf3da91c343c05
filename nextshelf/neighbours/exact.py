"""Exact k-nearest-neighbour search. Distances are rounded to nine decimals, and ties are broken by lowest id."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.columns import array_literal
from nextshelf.functions.numeric import round_decimals
from nextshelf.functions.vectors import (
    DISTANCES,
    Distance,
    align_sparse_vectors,
    sparse_vector,
)
from nextshelf.neighbours import cells, inverted
from nextshelf.neighbours.distances import Metric, get_metric
from nextshelf.operators.blocks import BLOCK
from nextshelf.operators.skew import lookup_join
from nextshelf.operators.top import global_top_n
from nextshelf.runtime import (
    TASK_BYTES,
    MeasuredFrame,
    cores,
    materialize,
    measure,
    estimate_task_count,
)

# Number of pool partitions in the first search pass, and the factor by which each later pass expands the search.
_INITIAL_POOL_PARTS = 4
_GROWTH_FACTOR = 16

# One query vector: a list of values, or a mapping from index to value for a sparse table.
Query = Sequence[float] | Mapping[int, float]


def knn_join(
    sources: DataFrame, pool: DataFrame | None, k: int, metric: str | Metric = "cosine"
) -> DataFrame:
    """Return ``id``, ``candidate_id`` and ``distance`` for each source's ``k`` nearest pool items, excluding itself.

    If ``pool`` is None, this is a self-join. Sparse vectors use an ``inverted`` index when it
    prunes nearly all pairs. Otherwise, and for dense vectors, the cost is O(sources * pool);
    use ``lsh_knn_join`` if that is too expensive.
    """
    validate_neighbour_count(k)
    metric = get_metric(metric)
    sources = measure(cells.filter_searchable(sources, metric))
    candidates = (
        sources if pool is None else measure(cells.filter_searchable(pool, metric))
    )
    pool = cells.limit_duplicate_vectors(candidates, k, metric)
    if inverted.can_index(pool.frame, metric):
        index = inverted.InvertedIndex(pool, k, metric)
        if index.pays_for(sources):
            return index.knn_join(sources)
    return _tiled_knn_join(sources, pool, k, metric)


def _tiled_knn_join(
    sources: MeasuredFrame, pool: MeasuredFrame, k: int, metric: Metric
) -> DataFrame:
    """Split both sides into bounded partitions and run one matrix product task per partition pair.

    A large pool is searched in expanding passes that emit only candidates within a source's current
    ``k``-th distance, so the candidate count grows logarithmically with pool size. Sparse vectors cost
    much more to shuffle than to multiply, so their partitions are as large as a task can hold.
    """
    spark = pool.frame.sparkSession
    list_bytes = k * cells.CANDIDATE_BYTES
    if cells.is_sparse(pool.frame):
        search = cells.search_wide_tiles
        num_tasks = min(
            cores(spark), estimate_task_count(spark, sources.rows * list_bytes)
        )
        source_parts, pool_parts = (
            math.ceil(side.bytes / TASK_BYTES.of(spark)) for side in (sources, pool)
        )
    else:
        search = cells.search_cells
        num_tasks = estimate_task_count(spark, sources.rows * list_bytes)
        source_parts = math.ceil(
            sources.rows / cells.max_tile_rows(sources, list_bytes)
        )
        pool_parts = math.ceil(pool.rows / cells.max_tile_rows(pool))
    pool_parts = max(1, pool_parts)
    source_parts = max(source_parts, math.ceil(num_tasks / pool_parts))
    part_id = F.pmod(F.xxhash64(F.lit("sweep"), "id"), F.lit(pool_parts))
    queries = sources.frame
    top_k = None
    start = 0
    stop = min(_INITIAL_POOL_PARTS, pool_parts)
    while True:
        pool_slice = pool.frame.filter(part_id.between(start, stop - 1))
        tiled = cells.in_tiles(
            cells.union_sources_and_pool(queries, pool_slice),
            F.lit(source_parts),
            F.lit(stop - start),
        )
        with_blocks = tiled.withColumns(
            {"cell": F.col("tile"), BLOCK: F.col("tile").cast("int")}
        )
        neighbour_lists = search(with_blocks, source_parts * (stop - start), k, metric)
        if pool_parts == 1:
            return cells.explode_to_pairs(neighbour_lists)
        if top_k is not None:
            neighbour_lists = neighbour_lists.union(top_k)
        top_k = cells.merge_lists(
            neighbour_lists, k, sources.rows * min(stop, _GROWTH_FACTOR) * k
        )
        if stop == pool_parts:
            return cells.explode_to_pairs(top_k)
        top_k = materialize(top_k)
        kth_distances = cells.get_kth_neighbours(top_k, k).select("id", "reach")
        queries = sources.frame.join(kth_distances, "id", "left")
        start = stop
        stop = min(stop * _GROWTH_FACTOR, pool_parts)


def validate_neighbour_count(k: int) -> None:
    if k < 1:
        raise ValueError(f"the neighbour count must be at least 1, not {k}")


def query_literal(query: Query) -> Column:
    if not isinstance(query, Mapping):
        return array_literal([float(value) for value in query], "double")
    indices = sorted(query)
    return sparse_vector(
        array_literal(indices, "long"),
        query_literal([query[index] for index in indices]),
    )


def with_distance(
    df: DataFrame, left: Column, right: Column, sparse: bool, **metrics: str | Distance
) -> DataFrame:
    """Add one rounded distance column per metric; null where the distance is not defined."""
    unknown = [
        metric
        for metric in metrics.values()
        if isinstance(metric, str) and metric not in DISTANCES
    ]
    if unknown:
        raise ValueError(
            f"unknown metric {unknown[0]!r}; choose from {sorted(DISTANCES)}"
        )
    if sparse:
        df, left, right = (
            df.withColumn("_aligned", align_sparse_vectors(left, right)),
            F.col("_aligned.left"),
            F.col("_aligned.right"),
        )
    distances = {
        name: round_decimals(DISTANCES.get(metric, metric)(left, right))
        for name, metric in metrics.items()
    }
    return df.withColumns(distances).drop("_aligned")


def knn_query(
    pool: DataFrame, query: Query, k: int, metric: str | Distance = "cosine"
) -> DataFrame:
    """Return ``id``, ``distance`` and ``place`` of the ``k`` items nearest to ``query``, including self-matches."""
    scored = with_distance(
        pool,
        F.col("vector"),
        query_literal(query),
        cells.is_sparse(pool),
        distance=metric,
    )
    # Sort null distances last and filter them afterwards, so that each distance is computed only once.
    sort_keys = [F.coalesce("distance", F.lit(math.inf)), "id"]
    return global_top_n(scored.select("id", "distance"), sort_keys, k).filter(
        F.col("distance").isNotNull()
    )


def pair_distances(
    pairs: DataFrame,
    vectors: DataFrame,
    left: str,
    right: str,
    **metrics: str | Distance,
) -> DataFrame:
    """Add one distance column per metric, dropping pairs whose ``left`` or ``right`` id has no vector."""
    lookup = measure(vectors.select("id", "vector"))
    joined = pairs
    for id_col, vector_col in ((left, "_left"), (right, "_right")):
        renamed = lookup.renamed({"id": id_col, "vector": vector_col})
        joined = lookup_join(joined, renamed, [id_col])
    scored = with_distance(
        joined, F.col("_left"), F.col("_right"), cells.is_sparse(vectors), **metrics
    )
    return scored.select(*pairs.columns, *metrics)
