"""Build training samples from a stream of impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nextshelf.functions.days import utc_day
from nextshelf.operators import samples
from nextshelf.runtime import materialize
from nextshelf.sources.dated import DAY
from nextshelf.sources.state_table import KeyedTable
from nextshelf.streaming.arrivals import (
    Schedule,
    deduplicate_by_id,
    make_idempotent_writer,
)

_ENTRY_COLUMNS = ("impression_id", "pos", "user_id", "item_id", "relevance")
_PART_SCHEMA = (
    "pv_id string, part long, "
    "entries array<struct<impression_id: long, pos: int, user_id: string, item_id: string, relevance: long>>"
)


def start_daily_samples(
    impressions: DataFrame, output_path: str, schedule: Schedule
) -> StreamingQuery:
    """Append deduplicated click samples to Parquet, partitioned by impression date for ``read_days``."""
    samples_df = samples.label_impressions(impressions).select(
        *samples.SAMPLE_COLUMNS, utc_day("shown_at").alias(DAY)
    )
    writer = (
        deduplicate_by_id(samples_df, "impression_id")
        .writeStream.format("parquet")
        .partitionBy(DAY)
        .option("path", output_path)
    )
    return schedule.start(impressions.sparkSession, writer)


class PageViewListTable:
    """State table holding each page view's current impression list, split into parts of bounded size.

    A part holds a page view's impressions within one range of ``part_ids`` consecutive IDs. IDs are
    assigned at ingestion, so a typical page view spans one or two parts. An unbounded page view (e.g.
    when a client reuses its ID) is distributed across all tasks, and a micro-batch rewrites only the
    parts it adds to. ``part_ids`` must not change for the lifetime of the table.
    """

    def __init__(self, spark: SparkSession, path: str, part_ids: int = 2**14):
        self.parts = KeyedTable(spark, path, _PART_SCHEMA, ["pv_id", "part"])
        self._part_ids = part_ids

    def in_parts(self, df: DataFrame) -> DataFrame:
        """Aggregate deduplicated impressions into rows of ``parts``. Accepts batch or streaming input."""
        part = F.expr(f"impression_id div {self._part_ids}").alias("part")
        return df.groupBy("pv_id", part).agg(
            F.collect_list(F.struct(*_ENTRY_COLUMNS)).alias("entries")
        )

    def entries(self) -> DataFrame:
        """Return one row per impression, for consumers that do not need a whole page view in one row."""
        return self.parts.read().select("pv_id", F.inline("entries"))

    def read(self) -> DataFrame:
        """Return ``pv_id``, ``user_id``, ``item_ids`` and ``relevances`` for each page view with a click."""
        return samples.build_lists(materialize(self.entries()), ["user_id"])


def start_page_view_lists(
    impressions: DataFrame, table: PageViewListTable, schedule: Schedule
) -> StreamingQuery:
    """Upsert the changed parts of each page view's list. Lists without a click are kept, as one may arrive later."""
    entries_df = samples.get_page_view_rows(impressions).select(
        "pv_id", *_ENTRY_COLUMNS
    )
    update_writer = table.in_parts(
        deduplicate_by_id(entries_df, "impression_id")
    ).writeStream.outputMode("update")
    writer = update_writer.foreachBatch(
        make_idempotent_writer(table.parts.has, table.parts.upsert)
    )
    return schedule.start(impressions.sparkSession, writer)
