"""Partition rows into bounded blocks for NumPy tasks, co-located with the lookup table rows they reference."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextshelf.operators.bundles import LOOKUP_KEYS, pack_bundles, read_bundle_rows
from nextshelf.runtime import (
    TASK_BYTES,
    MeasuredFrame,
    materialize,
    measure,
    estimate_task_count,
)

BLOCK = "block"

# The sort key is a mixed-radix number with one digit per min-hash and one for a row hash. It must fit in a double.
_MIN_HASHES = 3
_KEY_HASH_BUCKETS = 2**12
_ROW_HASH_BUCKETS = 2**17
_SAMPLES_PER_BLOCK = 64


def hash_to_block(blocks: int, *key: Column | str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(blocks)).cast("int")


def by_block(df: DataFrame, blocks: int) -> GroupedData:
    """Group by block id with one partition per block. Hash partitioning would spread the blocks unevenly."""
    # Re-alias the columns: Spark prunes columns from a cogroup whose two sides share attributes.
    aliased = df.select(*(df[name].alias(name) for name in df.columns))
    return aliased.repartitionById(blocks, BLOCK).groupBy(BLOCK)


def map_with_lookup(
    df: DataFrame,
    wanted: Column,
    lookup: DataFrame | MeasuredFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func(batch, rows)``, where ``rows`` includes every ``lookup`` row that the batch references.

    ``wanted`` is an array of values of the lookup table's ``key`` column. A small table is broadcast
    and ``df`` is not shuffled. Otherwise each block of ``df`` receives its deduplicated lookup rows,
    so a hot key is shuffled once per block, not once per row. Rows with similar key sets are
    co-located in a block to reduce replication.
    """
    spark = df.sparkSession
    lookup = measure(lookup)
    if lookup.fits_broadcast:
        broadcast_lookup = spark.sparkContext.broadcast(
            lookup.frame.toArrow().combine_chunks()
        )

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Every call hashes all the lookup table's keys, so merge batches to amortize that cost.
            for batch in _merged(batches, broadcast_lookup.value["key"].nbytes):
                yield from func(batch, broadcast_lookup.value).to_batches()

        return df.mapInArrow(map_batches, schema)

    measured = measure(
        df.withColumn("_place", _minhash_sort_key(wanted)),
        wanted=F.sum(F.array_size(wanted)),
    )
    blocks = _estimate_block_count(measured, wanted, lookup.row_bytes)
    partitioned = (
        _assign_range_blocks(measured, blocks)
        .repartitionById(blocks, BLOCK)
        .sortWithinPartitions("_place")
    )
    # Similar rows are adjacent, so bundles compress well, and individual rows need not be shuffled again.
    bundles = materialize(pack_bundles(partitioned.drop("_place"), [BLOCK], wanted))
    lookup_rows = (
        bundles.select(BLOCK, F.explode(LOOKUP_KEYS).alias("key"))
        .distinct()
        .join(lookup.frame.hint("merge"), "key")
    )
    return (
        by_block(bundles.drop(LOOKUP_KEYS), blocks)
        .cogroup(by_block(lookup_rows, blocks))
        .applyInArrow(
            lambda block_bundles, rows: func(
                read_bundle_rows(block_bundles).drop_columns(BLOCK), rows
            ),
            schema,
        )
    )


def _minhash_sort_key(wanted: Column) -> Column:
    """Build a sort key that clusters rows by the min-hashes of their keys, with a per-row salt to break ties."""
    min_hashes = F.slice(
        F.sort_array(
            F.array_distinct(F.transform(wanted, lambda key: F.xxhash64(key)))
        ),
        1,
        _MIN_HASHES,
    )
    signature = F.aggregate(
        min_hashes,
        F.lit(0.0),
        lambda acc, x: acc * _KEY_HASH_BUCKETS + F.pmod(x, _KEY_HASH_BUCKETS),
    )
    return F.zeroifnull(signature) * _ROW_HASH_BUCKETS + F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), _ROW_HASH_BUCKETS
    )


def _estimate_block_count(
    measured: MeasuredFrame, wanted: Column, row_bytes: float
) -> int:
    """Estimate the fewest blocks that each fit in a task with their lookup rows. More blocks add replication."""
    spark = measured.frame.sparkSession
    blocks = estimate_task_count(spark, 2 * measured.bytes)
    max_blocks = estimate_task_count(
        spark, measured.bytes + (measured.stats["wanted"] or 0) * row_bytes
    )
    while blocks < max_blocks:
        keys = _assign_range_blocks(measured, blocks).select(
            BLOCK, F.explode(wanted).alias("key")
        )
        counts = keys.groupBy(BLOCK).agg(F.approx_count_distinct("key").alias("keys"))
        load_factor = (
            measured.bytes / blocks + counts.agg(F.max("keys")).first()[0] * row_bytes
        ) / TASK_BYTES.of(spark)
        if load_factor <= 1:
            return blocks
        blocks = math.ceil(blocks * max(load_factor, 2))
    return max_blocks


def _assign_range_blocks(measured: MeasuredFrame, blocks: int) -> DataFrame:
    """Add a block id by splitting ``_place`` into ``blocks`` ranges with roughly equal row counts."""
    fraction = min(1.0, blocks * _SAMPLES_PER_BLOCK / max(measured.rows, 1))
    sample = sorted(
        sort_key
        for (sort_key,) in measured.frame.select("_place")
        .sample(fraction, seed=0)
        .collect()
    )
    boundaries = {sample[len(sample) * i // blocks] for i in range(1, blocks) if sample}
    bucketizer = Bucketizer(
        splits=[-math.inf, -1.0, *sorted(boundaries), math.inf],
        inputCol="_place",
        outputCol="_range",
    )
    return (
        bucketizer.transform(measured.frame)
        .withColumn(BLOCK, F.col("_range").cast("int") - 1)
        .drop("_range")
    )


def _merged(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.Table]:
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= min_bytes:
            yield pa.Table.from_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)
