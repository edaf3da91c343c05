"""Aggregate bandit arm statistics from a stream of pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nextshelf.operators import bandits
from nextshelf.sources.state_table import KeyedTable
from nextshelf.streaming.arrivals import (
    Schedule,
    deduplicate_by_id,
    make_idempotent_writer,
)


def start_arm_stats(
    pulls_df: DataFrame,
    table: KeyedTable,
    schedule: Schedule,
    num_arms: int = bandits.ARMS,
) -> StreamingQuery:
    """Start a query that upserts each batch's updated arm statistics into an ``arm_table`` for use in arm assignment."""
    valid_df = bandits.filter_valid_pulls(pulls_df, num_arms).select(
        *bandits.PULL_COLUMNS
    )
    arm_stats_df = bandits.count_pulls(deduplicate_by_id(valid_df, "pull_id"))
    writer = arm_stats_df.writeStream.outputMode("update").foreachBatch(
        make_idempotent_writer(table.has, table.upsert)
    )
    return schedule.start(pulls_df.sparkSession, writer)
