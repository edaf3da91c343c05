"""Streaming quality monitors, updated incrementally from scores and user events."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nextshelf.functions.columns import alias_columns
from nextshelf.functions.days import SECONDS_PER_DAY, epoch_day
from nextshelf.metrics.binary import row_weight, threshold_histogram, trapezoid_auc
from nextshelf.metrics.next_item import with_recommendations
from nextshelf.operators.behaviour import TIME_ORDER, next_item_steps, placeable_events
from nextshelf.operators.blocks import hash_to_block
from nextshelf.operators.edges import neighbour_lists
from nextshelf.operators.skew import lookup_join
from nextshelf.runtime import MeasuredFrame, materialize, measure
from nextshelf.sources.state_table import AppendTable, KeyedTable
from nextshelf.streaming.arrivals import (
    Schedule,
    deduplicate_by_id,
    make_idempotent_writer,
)
from nextshelf.streaming.recent_events import USER_GROUPS, get_prior_events

_AUC_SCHEMA = (
    "row_count long, positive_weight double, negative_weight double, auc double"
)
_EVENT_SCHEMA = "event_id long, user_id string, item_id string, ts long"
_EVENT_COLUMNS = ("event_id", "user_id", "item_id", "ts")
_ARCHIVE_SCHEMA = f"{_EVENT_SCHEMA}, bucket int, next_ts long"
_DAILY_STATS_SCHEMA = "epoch_day long, cases long, hits long, first_batch long"
_USER_BUCKETS = 64


class AucMonitor:
    """Tracks cumulative weighted AUC. The state is one histogram row per threshold."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._published = AppendTable(spark, path, _AUC_SCHEMA)

    def start(
        self, scores_df: DataFrame, schedule: Schedule, num_thresholds: int = 1000
    ) -> StreamingQuery:
        histogram_df = threshold_histogram(scores_df, num_thresholds, row_weight())
        publish = make_idempotent_writer(self._published.has, self._publish)
        writer = histogram_df.writeStream.outputMode("complete").foreachBatch(publish)
        return schedule.start(self._spark, writer)

    def _publish(self, histogram_df: DataFrame, batch_id: int) -> None:
        self._published.append(trapezoid_auc(histogram_df), batch_id)

    def history(self) -> DataFrame:
        """Return the metrics published after each batch, with the batch ID in ``increment``."""
        return self._published.read(self._published.numbers())

    def latest(self) -> DataFrame:
        """Return the latest metrics row, or zero counts and a null AUC before the first batch."""
        if latest_increment := self._published.numbers()[-1:]:
            return self._published.read(latest_increment).drop("increment")
        return self._spark.createDataFrame([(0, 0.0, 0.0, None)], _AUC_SCHEMA)


class NextItemMonitor:
    """Tracks the daily next-item hit rate of a served item-to-item table.

    A late event splits a transition that was already counted, so counts must support retraction. For
    the users in a batch, transitions are counted with and without the new events, and the delta is
    applied to the affected days. This requires only each user's events from their earliest new event
    onwards, plus the immediately preceding one.

    Spark's keyed state holds each user's last ``recent`` events, which is enough for in-order and
    slightly late data. An event is also archived once it has a successor, whose timestamp is stored
    as ``next_ts``. The archive is clustered by user hash bucket and ``next_ts``. It is read only for late
    events that predate the history in state, filtered to the affected buckets and time ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        recent: int = 32,
        user_groups: int = USER_GROUPS,
    ):
        if recent < 1:
            raise ValueError(
                f"the state must hold at least one event per user, not {recent}"
            )
        if user_groups < 1:
            raise ValueError(
                f"the state needs at least one group of users, not {user_groups}"
            )
        self._spark = spark
        self._recent = recent
        self._user_groups = user_groups
        self._archive = AppendTable(spark, f"{path}/archive", _ARCHIVE_SCHEMA)
        self._days = KeyedTable(
            spark, f"{path}/days", _DAILY_STATS_SCHEMA, ["epoch_day"]
        )

    def start(
        self, log_df: DataFrame, edges_df: DataFrame, schedule: Schedule, k: int = 8
    ) -> StreamingQuery:
        """Start the monitoring query.

        ``edges_df`` has one row per item pair. It, ``recent`` and ``user_groups`` must not change across restarts.
        """
        neighbours = measure(neighbour_lists(edges_df, k))
        events_df = placeable_events(log_df)
        prior_df = get_prior_events(events_df, self._recent, self._user_groups)
        combined_df = deduplicate_by_id(events_df, "event_id").unionByName(
            prior_df, True
        )
        writer = combined_df.writeStream.foreachBatch(
            lambda batch, batch_id: self._apply(batch, batch_id, neighbours)
        )
        return schedule.start(self._spark, writer)

    def daily_recall(self) -> DataFrame:
        """Return ``cases``, ``hits`` and ``recall`` by the ``epoch_day`` of each transition's second event."""
        daily_df = self._days.read().filter(F.col("cases") > 0)
        return daily_df.select(
            "epoch_day",
            "cases",
            "hits",
            (F.col("hits") / F.col("cases")).alias("recall"),
        )

    def _apply(
        self, batch: DataFrame, batch_id: int, neighbours: MeasuredFrame
    ) -> None:
        # Only earlier batches are read, so replaying a batch after a failure is idempotent.
        is_new = F.col("is_latest").isNull()
        batch = measure(batch, new=F.count_if(is_new), cut=F.count_if("is_cut"))
        if not batch.stats["new"]:
            return
        new_df = batch.frame.filter(is_new)
        recent_df = batch.frame.filter(~is_new)
        prior_df = _select_events(recent_df, archived=~F.col("is_latest"))
        if batch.stats["cut"]:
            prior_df = prior_df.union(
                _select_events(
                    self._before_state(recent_df.filter("is_cut"), new_df, batch_id),
                    archived=F.lit(True),
                )
            )
        added_df = _select_events(new_df, archived=F.lit(False)).withColumn(
            "sign", F.lit(1)
        )
        timelines_df = materialize(
            added_df.union(prior_df.withColumn("sign", F.explode(F.lit([-1, 1]))))
        )

        transitions_df = materialize(next_item_steps(timelines_df, ("user_id", "sign")))
        self._days.upsert(
            self._changed_days(
                with_recommendations(transitions_df, neighbours), batch_id
            ),
            batch_id,
        )
        to_archive_df = transitions_df.filter("sign = 1 and not archived").select(
            *_EVENT_COLUMNS, _user_bucket(), "next_ts"
        )
        self._archive.append(
            to_archive_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", "next_ts"
            ),
            batch_id,
        )

    def _before_state(
        self, oldest_df: DataFrame, new_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return archived events that precede each user's oldest event in state (``oldest_df``).

        Includes only those from the user's earliest new event onwards, plus the immediately preceding one.
        """
        users_df = oldest_df.join(
            new_df.groupBy("user_id").agg(F.min("ts").alias("since")), "user_id"
        )
        is_affected = F.col("ts") >= F.col("since")
        late_users = measure(
            users_df.filter(is_affected).select(
                "user_id", "since", F.struct(*TIME_ORDER).alias("until")
            )
        )
        if not late_users.rows:
            return new_df.limit(0)
        min_ts_by_bucket = dict(
            late_users.frame.groupBy(_user_bucket())
            .agg(F.min("since"))
            .take(_USER_BUCKETS)
        )
        archived_df = lookup_join(
            self._archived_since(min_ts_by_bucket, batch_id),
            late_users,
            ["user_id"],
            row_key=["event_id"],
        )
        archived_df = archived_df.filter(F.struct(*TIME_ORDER) < F.col("until"))
        return (
            archived_df.filter(is_affected)
            .select(*_EVENT_COLUMNS)
            .unionByName(_get_latest_events(archived_df.filter(~is_affected)))
        )

    def _archived_since(
        self, min_ts_by_bucket: dict[int, int], batch_id: int
    ) -> DataFrame:
        """Read archived events in the given buckets whose ``next_ts`` is at or after the bucket's minimum timestamp.

        A late event can only move the true ``next_ts`` earlier, so a stale value never excludes a required event.
        """
        daily_df = self._days.versions(before=batch_id).filter(
            F.col("epoch_day") >= min(min_ts_by_bucket.values()) // SECONDS_PER_DAY
        )
        first_batch_id = daily_df.agg(
            F.coalesce(F.min("first_batch"), F.lit(batch_id))
        ).first()[0]
        predicates = (
            (F.col("bucket") == bucket) & (F.col("next_ts") >= min_ts)
            for bucket, min_ts in min_ts_by_bucket.items()
        )
        return self._archive.read(
            self._archive.numbers(after=first_batch_id - 1, before=batch_id)
        ).filter(reduce(or_, predicates))

    def _changed_days(self, transitions_df: DataFrame, batch_id: int) -> DataFrame:
        sign = F.col("sign")
        delta_columns = alias_columns(
            epoch_day=epoch_day("next_ts"),
            cases=sign,
            hits=sign * F.col("hit").cast("int"),
            first_batch=F.lit(batch_id),
            changed=F.lit(True),
        )
        aggregations = alias_columns(
            cases=F.sum("cases"),
            hits=F.sum("hits"),
            first_batch=F.min("first_batch"),
            changed=F.max("changed"),
        )
        return (
            self._days.read(before=batch_id)
            .unionByName(
                transitions_df.select(*delta_columns), allowMissingColumns=True
            )
            .groupBy("epoch_day")
            .agg(*aggregations)
            .filter("changed")
        )


def _user_bucket() -> Column:
    return hash_to_block(_USER_BUCKETS, "user_id").alias("bucket")


def _select_events(df: DataFrame, archived: Column) -> DataFrame:
    return df.select(*_EVENT_COLUMNS, archived.alias("archived"))


def _get_latest_events(events_df: DataFrame) -> DataFrame:
    latest_event = F.max(F.struct(*TIME_ORDER, "item_id")).alias("last")
    return events_df.groupBy("user_id").agg(latest_event).select("user_id", "last.*")
