"""Shared core of exact and LSH search: compare sources and pool items that share a cell.

Spark groups the rows to compare by ``cell``: a grid tile or a posting list tier for exact search, or
a hash bucket for approximate search. Each task multiplies the vectors in its cells and emits one
top-k list per source, so a pair is shuffled only if it could be among the nearest.

Both sides are held in one table of *members*, flagged ``is_source`` and ``in_pool``, so a vector
with both roles in a cell is shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextshelf.functions import arrow
from nextshelf.functions.vectors import is_nonzero
from nextshelf.neighbours.distances import Metric
from nextshelf.neighbours.matrices import as_matrix, widths
from nextshelf.operators.blocks import BLOCK, hash_to_block, by_block
from nextshelf.operators.skew import lookup_join
from nextshelf.operators.top import top_n_per_group
from nextshelf.runtime import (
    GROUP_ROWS,
    TASK_BYTES,
    MeasuredFrame,
    measure,
    estimate_task_count,
)

# Task memory per candidate while neighbour lists are built or merged.
CANDIDATE_BYTES = 32
_BATCH_ROWS = 128
_BATCH_PRODUCTS = 2**20
# Processing a candidate takes several times its size in memory, so a task unpacks only about this many at once.
_CANDIDATES_PER_BATCH = 2**17
# The equivalent limit for vector values, exceeded only when a single cell has more.
_VALUES_PER_BATCH = 2**17
# Number of pool vector values multiplied with a wide tile's sources at a time.
_POOL_VALUES_PER_BATCH = 2**19
# Probed cells with up to this many members are scored pair by pair instead of with a matrix product.
_SMALL_CELL_THRESHOLD = 48
# Pairs are buffered across probes, up to this limit, so that duplicates are scored only once.
_MAX_BUFFERED_PAIRS = 2**21

Probes = Callable[[pa.Table], Iterator[np.ndarray]]


def is_sparse(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["vector"].dataType, StructType)


def _get_values_column(vectors: DataFrame) -> str:
    return "vector.values" if is_sparse(vectors) else "vector"


def is_searchable(vectors: DataFrame, metric: Metric) -> Column:
    """Return a predicate matching the rows for which the distance is defined."""
    is_not_null = F.col("id").isNotNull() & F.col("vector").isNotNull()
    if metric.accepts_zero_vectors:
        return is_not_null
    return is_not_null & is_nonzero(_get_values_column(vectors))


def filter_searchable(vectors: DataFrame, metric: Metric) -> DataFrame:
    return vectors.filter(is_searchable(vectors, metric)).select("id", "vector")


def limit_duplicate_vectors(
    pool: MeasuredFrame, k: int, metric: Metric
) -> MeasuredFrame:
    """Keep the ``k + 1`` lowest ids in each group of vectors that are duplicates under the metric.

    Duplicates tie on distance, ties go to the lower id, and a source excludes only itself, so the
    remaining duplicates can never be neighbours. Search results are unchanged, but the cost is no longer
    quadratic when, say, a third of the pool is one vector. Hashes are counted first, so only
    vectors with too many duplicates are shuffled and compared.
    """
    df, dedup_key = pool.frame, F.col("vector")
    if metric.ignores_values:
        is_set = F.transform(_get_values_column(df), lambda value: value != 0).alias(
            "is_set"
        )
        dedup_key = F.struct("vector.indices", is_set) if is_sparse(df) else is_set
    hashed = df.withColumn("_digest", F.xxhash64(dedup_key))
    hot_keys = measure(
        hashed.groupBy("_digest")
        .agg(F.count("*").alias("_copies"))
        .filter(F.col("_copies") > k + 1)
    )
    if hot_keys.rows == 0:
        return pool
    with_counts = lookup_join(hashed, hot_keys, ["_digest"], "left", row_key=["id"])
    is_hot = F.col("_copies").isNotNull()
    duplicates = with_counts.filter(is_hot).withColumn("_content", dedup_key)
    capped = top_n_per_group(
        duplicates, ["_digest", "_content"], ["id"], k + 1, "_copy"
    )
    return measure(
        with_counts.filter(~is_hot)
        .select(*df.columns)
        .union(capped.select(*df.columns))
    )


def max_tile_rows(vectors: MeasuredFrame, extra_bytes: int = 0) -> int:
    """Return the row limit for one side of a tile, allowing ``extra_bytes`` of results per vector."""
    spark = vectors.frame.sparkSession
    return max(
        1,
        min(
            GROUP_ROWS.of(spark),
            int(TASK_BYTES.of(spark) / 2 / max(vectors.row_bytes + extra_bytes, 1)),
        ),
    )


def with_role_flags(vectors: DataFrame, is_source: bool, in_pool: bool) -> DataFrame:
    return vectors.withColumns(
        {"is_source": F.lit(is_source), "in_pool": F.lit(in_pool)}
    )


def union_sources_and_pool(sources: DataFrame, pool: DataFrame) -> DataFrame:
    """Union the sources and the pool into a members table with exactly one role per row."""
    source_df = with_role_flags(sources, is_source=True, in_pool=False)
    pool_df = with_role_flags(pool, is_source=False, in_pool=True)
    return source_df.unionByName(pool_df, allowMissingColumns=True)


def in_tiles(members: DataFrame, source_parts: Column, pool_parts: Column) -> DataFrame:
    """Replicate members across numbered tiles so each source shares exactly one ``tile`` with each pool item.

    The tiles form a grid. A source is replicated across one row and a pool item down one column.
    """
    row, column = (
        F.pmod(F.xxhash64("id"), parts) for parts in (source_parts, pool_parts)
    )
    first_tile = row * pool_parts
    last_tile = (row + 1) * pool_parts - 1
    tile = F.col("tile")
    source_tiles = F.when(
        F.col("is_source"), F.sequence(first_tile, last_tile)
    ).otherwise(F.array())
    pool_tiles = F.when(
        F.col("in_pool"), F.sequence(column, source_parts * pool_parts - 1, pool_parts)
    ).otherwise(F.array())
    role_flags = {
        "is_source": F.col("is_source") & tile.between(first_tile, last_tile),
        "in_pool": F.col("in_pool") & (tile % pool_parts == column),
    }
    return members.withColumn(
        "tile", F.explode(F.array_union(source_tiles, pool_tiles))
    ).withColumns(role_flags)


def split_large_cells(
    members: DataFrame, max_source_rows: int, max_pool_rows: int
) -> DataFrame:
    """Split cells that exceed either row limit into tiles, each of which becomes a new cell."""
    part_counts = members.groupBy("cell").agg(
        F.ceil(F.count_if("is_source") / max_source_rows).alias("source_parts"),
        F.ceil(F.count_if("in_pool") / max_pool_rows).alias("pool_parts"),
    )
    large_cells = measure(part_counts.filter("source_parts > 1 or pool_parts > 1"))
    if large_cells.rows == 0:
        return members
    with_counts = lookup_join(members, large_cells, ["cell"], "left", row_key=["id"])
    tiled = in_tiles(
        with_counts,
        F.greatest("source_parts", F.lit(1)),
        F.greatest("pool_parts", F.lit(1)),
    )
    return tiled.withColumn("cell", F.xxhash64("cell", "tile"))


def max_cell_rows(vectors: MeasuredFrame, extra_bytes: int = 0) -> int:
    """Return the row limit for one side of a cell, well below ``max_tile_rows`` because several cells share a task."""
    return max(1, max_tile_rows(vectors, extra_bytes) // 4)


def search_seats(
    seats: MeasuredFrame,
    sources: MeasuredFrame,
    pool: MeasuredFrame,
    k: int,
    metric: Metric,
) -> DataFrame:
    """Search cells of any size like ``search_cells``, given cell assignments (``seats``) without their vectors.

    ``seats.bytes`` must include the size of those vectors. Only ids are partitioned by cell. The vectors
    are broadcast if small enough, and are otherwise shuffled once to each block that needs them.
    """
    spark = seats.frame.sparkSession
    list_bytes = k * CANDIDATE_BYTES
    assignments = seats.frame
    max_source_rows = max_cell_rows(seats, list_bytes)
    max_pool_rows = max_cell_rows(seats)
    if sources.rows > max_source_rows or pool.rows > max_pool_rows:
        assignments = split_large_cells(assignments, max_source_rows, max_pool_rows)
    blocks = estimate_task_count(spark, seats.bytes + seats.rows * list_bytes)
    join_keys = ["id", "is_source"]
    assignments = assignments.select(
        hash_to_block(blocks, "cell").alias(BLOCK), *join_keys, "cell"
    )
    vectors = MeasuredFrame(
        union_sources_and_pool(sources.frame, pool.frame),
        sources.rows + pool.rows,
        sources.bytes + pool.bytes,
        {},
    )
    cell_list = F.collect_list("cell").alias("cell")
    if vectors.fits_broadcast:
        member_cells = (
            assignments.repartitionById(blocks, BLOCK)
            .groupBy(BLOCK, *join_keys)
            .agg(cell_list)
        )
        grouped = member_cells.join(F.broadcast(vectors.frame), join_keys).groupBy(
            BLOCK
        )
    else:
        member_cells = (
            assignments.repartition(*join_keys)
            .groupBy(BLOCK, *join_keys)
            .agg(cell_list)
        )
        grouped = by_block(
            member_cells.join(vectors.frame.hint("merge"), join_keys), blocks
        )
    return grouped.applyInArrow(
        lambda block: _search_and_merge(block, k, metric), _list_schema(assignments)
    )


def search_cells(
    members: DataFrame,
    blocks: int,
    k: int,
    metric: Metric,
    probes: Probes | None = None,
) -> DataFrame:
    """Return, per source and block, the ``candidates`` and ``distances`` of the ``k`` nearest other pool items in its cells.

    If sources have a maximum distance (``reach``), candidates beyond it are excluded. ``probes`` yields several
    partitionings of a task's members into finer cells; only members that share one of those are then compared.
    """
    columns = (
        BLOCK,
        "cell",
        "id",
        "vector",
        "reach",
        "is_source",
        "in_pool",
        *["band"] * bool(probes),
    )
    search = partial(_probe_block, probes) if probes else _search_and_merge
    return by_block(
        members.select(*filter(members.columns.count, columns)), blocks
    ).applyInArrow(lambda block: search(block, k, metric), _list_schema(members))


def search_wide_tiles(
    members: DataFrame, tiles: int, k: int, metric: Metric
) -> DataFrame:
    """Search like ``search_cells``, for single-cell blocks in which each member has exactly one role.

    A task holds only its pool in memory. Sources are streamed and their neighbour lists are emitted incrementally.
    """
    columns = filter(
        members.columns.count,
        (BLOCK, "cell", "id", "vector", "reach", "is_source", "in_pool"),
    )
    pool_first = (
        members.select(*columns)
        .repartitionById(tiles, BLOCK)
        .sortWithinPartitions("is_source")
    )
    return pool_first.mapInArrow(
        lambda batches: _search_wide_tile(batches, k, metric), _list_schema(members)
    )


def _search_wide_tile(
    batches: Iterator[pa.RecordBatch], k: int, metric: Metric
) -> Iterator[pa.RecordBatch]:
    def split_into_chunks(
        rows: list[pa.RecordBatch], max_values: int
    ) -> list[pa.Table]:
        table = pa.Table.from_batches(rows)
        return [
            table[span] for span in arrow.spans(widths(table["vector"]) + 1, max_values)
        ]

    pool = []
    for batch in batches:
        pool.append(batch.filter(batch["in_pool"]))
        for sources in split_into_chunks(
            [batch.filter(batch["is_source"])], _VALUES_PER_BATCH
        ):
            top_k = None
            for pool_chunk in split_into_chunks(pool, _POOL_VALUES_PER_BATCH):
                neighbours = _search_block(
                    pa.concat_tables([sources, pool_chunk]), k, metric
                )
                top_k = (
                    neighbours
                    if top_k is None
                    else _merge_lists_in_batches([top_k, neighbours], k)
                )
            if top_k is not None:
                yield from top_k.to_batches()


def _list_schema(members: DataFrame) -> str:
    id_type = members.schema["id"].dataType.simpleString()
    return f"id {id_type}, candidates array<{id_type}>, distances array<double>"


def get_kth_neighbours(lists: DataFrame, k: int) -> DataFrame:
    """Return the distance (``reach``) and ``last_id`` a candidate must beat, for sources that have ``k`` neighbours."""
    kth_neighbour = F.array_max(
        F.arrays_zip(
            F.col("distances").alias("reach"), F.col("candidates").alias("last_id")
        )
    )
    return (
        lists.filter(F.size("candidates") == k)
        .select("id", kth_neighbour.alias("last"))
        .select("id", "last.*")
    )


def explode_to_pairs(lists: DataFrame) -> DataFrame:
    pairs = F.arrays_zip(
        F.col("candidates").alias("candidate_id"), F.col("distances").alias("distance")
    )
    return lists.select("id", F.inline(pairs))


def merge_lists(
    lists: DataFrame, k: int, max_candidates: int, num_partitions: int | None = None
) -> DataFrame:
    """Merge each source's neighbour lists into one list of its ``k`` nearest distinct candidates.

    Each partition is merged in blocks of bounded size, even when ``num_partitions`` is small.
    """
    blocks = estimate_task_count(lists.sparkSession, max_candidates * CANDIDATE_BYTES)
    num_tasks = num_partitions or blocks
    by_source = by_block(
        lists.withColumn(
            BLOCK, hash_to_block(math.ceil(blocks / num_tasks) * num_tasks, "id")
        ),
        num_tasks,
    )
    return by_source.applyInArrow(
        lambda block: _merge_lists_in_batches([block], k), lists.schema
    )


def _search_and_merge(members: pa.Table, k: int, metric: Metric) -> pa.Table:
    """Search a block and return one neighbour list per source. ``cell`` may hold one cell id or a list of them."""
    member_idx = np.arange(len(members))
    cell = members["cell"]
    if pa.types.is_list(cell.type):
        lengths, cell = arrow.unnest(cell)
        member_idx = arrow.parent_indices(lengths)
    lists = _search_cells_in_batches(
        members, member_idx, arrow.numbers(cell), k, metric
    )
    return (
        lists
        if pc.count_distinct(lists["id"]).as_py() == len(lists)
        else _merge_lists_in_batches([lists], k)
    )


def _probe_block(probes: Probes, members: pa.Table, k: int, metric: Metric) -> pa.Table:
    """Search once per probe and merge the results into one neighbour list per source."""
    lists, pair_buffer = [], [np.empty(0, np.int64)]
    for keys in probes(members):
        _, cell, sizes = np.unique(keys, return_inverse=True, return_counts=True)
        is_small = sizes[cell] <= _SMALL_CELL_THRESHOLD
        lists.append(
            _search_cells_in_batches(
                members, np.flatnonzero(~is_small), cell[~is_small], k, metric
            )
        )
        for pairs in _generate_candidate_pairs(members, np.flatnonzero(is_small), cell):
            pair_buffer.append(pairs)
            if sum(map(len, pair_buffer)) >= _MAX_BUFFERED_PAIRS:
                lists, pair_buffer = [
                    _merge_lists_in_batches(
                        [*lists, *_search_pairs(members, pair_buffer, metric)], k
                    )
                ], pair_buffer[:1]
        if sum(table.nbytes for table in lists) > len(members) * k * CANDIDATE_BYTES:
            lists = [_merge_lists_in_batches(lists, k)]
    return _merge_lists_in_batches(
        [*lists, *_search_pairs(members, pair_buffer, metric)], k
    )


def _generate_candidate_pairs(
    members: pa.Table, rows: np.ndarray, cell: np.ndarray
) -> Iterator[np.ndarray]:
    """Pair each source in ``rows`` with every other pool item in its ``cell``, encoding each pair as one integer."""
    sources, pool = (
        rows[arrow.numbers(members[role])[rows]] for role in ("is_source", "in_pool")
    )
    pool, sizes = pool[np.argsort(cell[pool])], np.bincount(
        cell[pool], minlength=len(members)
    )
    starts = arrow.offsets(sizes)[cell[sources]]
    counts = sizes[cell[sources]]
    for span in arrow.spans(counts, _CANDIDATES_PER_BATCH):
        source = np.repeat(sources[span], counts[span])
        candidate = pool[arrow.concat_ranges(starts[span], counts[span])]
        yield (source * len(members) + candidate)[source != candidate]


def _search_pairs(
    members: pa.Table, found: list[np.ndarray], metric: Metric
) -> Iterator[pa.Table]:
    """Deduplicate and score the encoded pairs in ``found``, unpacking vectors in batches, and yield neighbour lists."""
    pairs = np.sort(np.concatenate(found))
    ids = arrow.as_contiguous_array(members["id"])
    sources, candidates = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(members))
    sizes = widths(members["vector"]) + 1
    is_first = np.diff(sources, prepend=-1) > 0
    for span in arrow.spans(
        sizes[candidates] + is_first * sizes[sources], _VALUES_PER_BATCH
    ):
        (source, row), candidate = (
            np.unique(sources[span], return_inverse=True),
            candidates[span],
        )
        left, right = (
            metric.prepare(as_matrix(_take_rows(members["vector"], side)))
            for side in (source, candidate)
        )
        distance = metric.distances(
            metric.pair_closeness(left, row, right),
            left,
            row,
            right,
            np.arange(len(row)),
        )
        scored = pa.table(
            {
                "id": ids.take(sources[span]),
                "candidate_id": ids.take(candidate),
                "distance": distance,
            }
        )
        yield _pairs_to_lists(
            scored.filter(pc.not_equal(scored["id"], scored["candidate_id"]))
        )


def _take_rows(
    table: pa.Table | pa.ChunkedArray, rows: np.ndarray
) -> pa.Table | pa.ChunkedArray:
    """Select rows by index, filtering first because ``take`` on a multi-chunk table would copy all of it."""
    (unique_rows, inverse), mask = np.unique(rows, return_inverse=True), np.zeros(
        len(table), bool
    )
    mask[unique_rows] = True
    return table.filter(mask).take(inverse)


def _search_cells_in_batches(
    members: pa.Table, member_idx: np.ndarray, cell: np.ndarray, k: int, metric: Metric
) -> pa.Table:
    """Search cells in batches, unpacking only each batch's vectors. Row ``member_idx[i]`` belongs to ``cell[i]``."""
    _, cell, sizes = np.unique(cell, return_inverse=True, return_counts=True)
    source_counts, pool_counts = (
        np.bincount(cell, arrow.numbers(members[role])[member_idx])
        for role in ("is_source", "in_pool")
    )
    sizes[(sizes == 1) | (source_counts == 0) | (pool_counts == 0)] = 0
    assignment_idx = np.flatnonzero(sizes[cell])
    offsets = arrow.offsets(sizes)
    lists = []
    assignment_idx = assignment_idx[np.argsort(cell[assignment_idx], kind="stable")]
    values_per_cell = np.bincount(
        cell[assignment_idx],
        widths(members["vector"])[member_idx[assignment_idx]] + 1,
        len(sizes),
    ).astype(np.int64)
    for span in list(arrow.spans(values_per_cell, _VALUES_PER_BATCH)) or [slice(0, 0)]:
        batch_idx = assignment_idx[offsets[span.start] : offsets[span.stop]]
        batch = _take_rows(members.drop_columns("cell"), member_idx[batch_idx])
        lists.append(
            _search_block(
                batch.append_column("cell", pa.array(cell[batch_idx])), k, metric
            )
        )
    return pa.concat_tables(lists)


def _merge_lists_in_batches(lists: list[pa.Table], k: int) -> pa.Table:
    """Merge neighbour lists into one per source, processing sources in batches."""
    rows = pa.concat_tables(lists)
    source_idx = arrow.numbers(
        arrow.as_contiguous_array(rows["id"]).dictionary_encode().indices
    )
    merged = []
    sizes = np.bincount(
        source_idx, arrow.numbers(pc.list_value_length(rows["candidates"]))
    ).astype(np.int64)
    for span in arrow.spans(sizes, _CANDIDATES_PER_BATCH):
        merged.append(
            _pairs_to_lists(
                _merge_block(
                    rows.filter((span.start <= source_idx) & (source_idx < span.stop)),
                    k,
                )
            )
        )
    return pa.concat_tables(merged) if merged else rows


def _pairs_to_lists(pairs: pa.Table) -> pa.Table:
    runs = pc.run_end_encode(arrow.as_contiguous_array(pairs["id"]))
    lengths = np.diff(arrow.numbers(runs.run_ends), prepend=0)
    candidates, distances = (
        arrow.nest(lengths, arrow.as_contiguous_array(pairs[name]))
        for name in ("candidate_id", "distance")
    )
    return pa.table(
        {"id": runs.values, "candidates": candidates, "distances": distances}
    )


def _search_block(members: pa.Table, k: int, metric: Metric) -> pa.Table:
    sources, pool = _filter_shared_cells(
        members.filter(members["is_source"]), members.filter(members["in_pool"])
    )
    source_cells = arrow.numbers(sources["cell"])
    pool_cells = arrow.numbers(pool["cell"])
    source_ids, pool_ids = (
        arrow.lookup_indices(side["id"], pool["id"]) for side in (sources, pool)
    )
    left, right = (
        metric.prepare(as_matrix(side["vector"])) for side in (sources, pool)
    )
    max_distance = (
        arrow.numbers(sources["reach"])
        if "reach" in sources.column_names
        else np.full(len(sources), np.inf)
    )

    def build_neighbour_lists(found: list[tuple[np.ndarray, ...]]) -> pa.Table:
        row, column, distance = map(np.concatenate, zip(*found))
        matched_rows, lengths = np.unique(row, return_counts=True)
        return pa.table(
            {
                "id": sources["id"].take(matched_rows),
                "candidates": arrow.nest(
                    lengths, arrow.as_contiguous_array(pool["id"].take(column))
                ),
                "distances": arrow.nest(lengths, distance),
            }
        )

    lists = []
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    num_buffered = 0
    tile_span, tile = None, None
    for rows, span in _iter_source_batches(source_cells, pool_cells):
        columns = np.arange(*span)
        if span != tile_span:
            tile_span, tile = span, right.take(columns)
        source_batch = left.take(rows)
        similarity = metric.closeness(source_batch, tile)
        if source_cells[rows[0]] != source_cells[rows[-1]]:
            np.putmask(
                similarity, source_cells[rows, None] != pool_cells[columns], -np.inf
            )
        # Shortlist k + 1 candidates because the source itself may be among them.
        threshold = _kth_best_lower_bound(similarity, k + 1)
        shortlist = np.flatnonzero(
            similarity > (threshold - metric.slack(threshold, source_batch))[:, None]
        )
        row, column = np.divmod(shortlist, len(columns))
        distance = metric.distances(
            similarity.ravel()[shortlist], source_batch, row, tile, column
        )
        eligible = np.flatnonzero(
            (source_ids[rows[row]] != pool_ids[columns[column]])
            & ~(distance > max_distance[rows[row]])
        )
        top_k = eligible[arrow.bottom_n_mask(row[eligible], distance[eligible], k)]
        matches.append((rows[row[top_k]], columns[column[top_k]], distance[top_k]))
        num_buffered += len(top_k)
        if num_buffered >= _CANDIDATES_PER_BATCH:
            lists = [*lists, build_neighbour_lists(matches)]
            matches = matches[:1]
            num_buffered = 0
    return pa.concat_tables([*lists, build_neighbour_lists(matches)])


def _filter_shared_cells(
    sources: pa.Table, pool: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Keep rows whose cell occurs on both sides, sorting sources by cell and the pool by cell and id."""
    sources = sources.filter(
        pc.is_in(sources["cell"], value_set=arrow.as_contiguous_array(pool["cell"]))
    )
    pool = pool.filter(
        pc.is_in(pool["cell"], value_set=arrow.as_contiguous_array(sources["cell"]))
    )
    return sources.sort_by("cell"), pool.sort_by(
        [("cell", "ascending"), ("id", "ascending")]
    )


def _iter_source_batches(
    source_cells: np.ndarray, pool_cells: np.ndarray
) -> Iterator[tuple[np.ndarray, tuple[int, int]]]:
    """Yield batches of source indices with the pool range covering their cells. Small cells share a batch."""
    pool_starts, pool_ends = (
        np.searchsorted(pool_cells, source_cells, side) for side in ("left", "right")
    )
    start = 0
    while start < len(source_cells):
        batch_size = min(_BATCH_ROWS, len(source_cells) - start)
        while (
            batch_size > 1
            and batch_size * (pool_ends[start + batch_size - 1] - pool_starts[start])
            > _BATCH_PRODUCTS
        ):
            batch_size = batch_size * 3 // 4
        yield np.arange(start, start + batch_size), (
            pool_starts[start],
            pool_ends[start + batch_size - 1],
        )
        start += batch_size


def _kth_best_lower_bound(similarity: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's ``k``-th largest value without sorting the whole row."""
    num_rows, num_cols = similarity.shape
    if num_cols <= k:
        return np.full(num_rows, -np.inf)
    num_groups = 8 * k
    if num_cols >= 2 * num_groups:
        similarity = (
            similarity[:, : num_cols - num_cols % num_groups]
            .reshape(num_rows, -1, num_groups)
            .max(axis=1)
        )
    return np.partition(similarity, -k, axis=1)[:, -k]


def _merge_block(lists: pa.Table, k: int) -> pa.Table:
    lengths, candidates = arrow.unnest(lists["candidates"])
    distance = arrow.numbers(arrow.unnest(lists["distances"])[1])
    sources = arrow.as_contiguous_array(lists["id"]).dictionary_encode()
    encoded = candidates.dictionary_encode()
    source_idx = np.repeat(arrow.numbers(sources.indices).astype(np.int64), lengths)
    id_rank = arrow.numbers(pc.rank(encoded.dictionary)).astype(np.int64)[
        arrow.numbers(encoded.indices)
    ]
    pair_key = source_idx * len(encoded.dictionary) + id_rank
    sort_order = np.argsort(pair_key)
    unique_idx = sort_order[np.diff(pair_key[sort_order], prepend=-1) > 0]
    top_k = unique_idx[
        arrow.bottom_n_mask(source_idx[unique_idx], distance[unique_idx], k)
    ]
    return pa.table(
        {
            "id": sources.dictionary.take(source_idx[top_k]),
            "candidate_id": candidates.take(top_k),
            "distance": distance[top_k],
        }
    )
