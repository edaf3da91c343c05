"""Streaming results match batch results despite late rows, duplicates and replayed micro-batches."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from nextshelf.jobs.arms import arm_table
from nextshelf.jobs.sample_files import build_page_view_lists
from nextshelf.metrics import binary
from nextshelf.operators.bandits import compute_pulled_arm_state
from nextshelf.operators.samples import build_click_samples
from nextshelf.sources.tables import load
from nextshelf.streaming.arrivals import Schedule, read_parquet_stream
from nextshelf.streaming.monitors import AucMonitor, NextItemMonitor
from nextshelf.streaming.recent_events import get_prior_events
from nextshelf.streaming.rewards import start_arm_stats
from nextshelf.streaming.samples import PageViewListTable, start_page_view_lists
from tests.compare import assert_same_table, collect_sorted_tuples


@pytest.fixture
def replay(spark, rough_dir, tmp_path):
    """Stream a table in four micro-batches, simulating a crash between writing and committing the second."""

    def replay_table(name, start_query, time_column=None):
        table, rng = pq.read_table(f"{rough_dir}/{name}.parquet"), random.Random(0)
        table = table.sort_by(time_column) if time_column else table
        row_batches = [
            rng.choice([i * 4 // len(table)] * 9 + [rng.randrange(4)])
            for i in range(len(table))
        ]
        input_dir = tmp_path / "inbox"
        checkpoint = tmp_path / "checkpoint"
        full_df = load(spark, rough_dir, name)
        input_dir.mkdir()
        for batch_ids in ((0, 1), (2, 3)):
            for batch_id in batch_ids:
                pq.write_table(
                    table.filter([b == batch_id for b in row_batches]),
                    input_dir / f"{batch_id}.parquet",
                )
            start_query(
                read_parquet_stream(spark, str(input_dir), full_df.schema, 1),
                Schedule(str(checkpoint), state_partitions=2),
            ).awaitTermination()
            delete_batch_commit(checkpoint, batch_ids[-1])
        return full_df

    return replay_table


def delete_batch_commit(checkpoint: Path, batch_id: int) -> None:
    for name in (str(batch_id), f".{batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def test_arm_stats(spark, replay, tmp_path):
    table = arm_table(spark, str(tmp_path / "arms"))
    reward_log = replay(
        "reward_log", lambda pulls, schedule: start_arm_stats(pulls, table, schedule)
    )
    assert_same_table(
        table.read().toArrow(), compute_pulled_arm_state(reward_log).toArrow()
    )


def test_weighted_auc_is_published_after_each_batch(spark, replay, tmp_path):
    monitor = AucMonitor(spark, str(tmp_path / "auc"))
    assert collect_sorted_tuples(monitor.latest()) == [(0, 0, 0, None)]
    scored_df = replay("scored_lists", monitor.start)
    assert_same_table(
        monitor.latest().toArrow(),
        binary.trapezoid_auc(
            binary.threshold_histogram(scored_df, 1000, binary.row_weight())
        ).toArrow(),
    )
    counts = [
        count
        for _, count in collect_sorted_tuples(
            monitor.history().select("increment", "row_count")
        )
    ]
    assert len(counts) == 4 and counts == sorted(set(counts))


@pytest.mark.parametrize("part_ids", [2**14, 4])
def test_page_view_lists(spark, replay, tmp_path, part_ids):
    table = PageViewListTable(spark, str(tmp_path / "lists"), part_ids)
    impressions = replay(
        "impressions", lambda df, schedule: start_page_view_lists(df, table, schedule)
    )
    assert_same_table(
        table.read().toArrow(),
        build_page_view_lists(impressions).select(*table.read().columns).toArrow(),
    )


def test_batch_rewrites_only_affected_page_view_parts(spark, tmp_path):
    table = PageViewListTable(spark, str(tmp_path / "lists"), part_ids=100)
    input_dir = str(tmp_path / "inbox")
    schedule = Schedule(str(tmp_path / "checkpoint"), state_partitions=2)
    columns = (
        "id as impression_id",
        "'reused' as pv_id",
        "int(-id) as pos",
        "string(id) as user_id",
    )

    def ingest(start, stop):
        df = spark.range(start, stop).selectExpr(
            *columns, "string(id) as item_id", "bigint(id = 1059) as relevance"
        )
        df.write.mode("append").parquet(input_dir)
        start_page_view_lists(
            read_parquet_stream(spark, input_dir, df.schema), table, schedule
        ).awaitTermination()
        return table.read().collect()

    assert table.read().collect() == ingest(0, 1050) == []
    (row,) = ingest(1040, 1060)
    assert tuple(row) == (
        "reused",
        "1059",
        [str(n) for n in reversed(range(1060))],
        [1] + [0] * 1059,
    )
    written_parts = collect_sorted_tuples(
        table.parts.versions().select("increment", F.size("entries"))
    )
    assert written_parts == [(0, 50), *[(0, 100)] * 10, (1, 60)]


def test_late_event_corrects_daily_recall_across_inactive_days(spark, tmp_path):
    day = 86_400
    schema = "event_id long, user_id string, item_id string, ts long"
    input_dir = str(tmp_path / "inbox")
    edges = spark.createDataFrame(
        [("a", "b", 1.0)], "item1 string, item2 string, score double"
    )
    monitor = NextItemMonitor(spark, str(tmp_path / "monitor"))

    def ingest(*events):
        spark.createDataFrame(events, schema).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        monitor.start(
            read_parquet_stream(spark, input_dir, schema),
            edges,
            Schedule(str(tmp_path / "checkpoint")),
        ).awaitTermination()
        return collect_sorted_tuples(monitor.daily_recall().drop("recall"))

    assert ingest((1, "u", "x", 0), (2, "u", "a", 5)) == [(0, 1, 0)]
    assert ingest((3, "u", "b", 7 * day), (4, "u", "x", 9 * day)) == [
        (0, 1, 0),
        (7, 1, 1),
        (9, 1, 0),
    ]
    assert ingest((5, "u", "c", 4 * day), (3, "u", "b", 7 * day)) == [
        (0, 1, 0),
        (4, 1, 0),
        (7, 1, 0),
        (9, 1, 0),
    ]


def test_archive_reads_are_limited_to_user_and_time_range_of_late_events(
    spark, tmp_path, monkeypatch
):
    schema = "event_id long, user_id string, item_id string, ts long"
    input_dir = str(tmp_path / "inbox")
    edges = spark.createDataFrame(
        [("a", "b", 1.0)], "item1 string, item2 string, score double"
    )
    monitor = NextItemMonitor(spark, f"{tmp_path}/monitor", recent=1)
    schedule = Schedule(str(tmp_path / "checkpoint"))
    reread_ids = []
    read_archive = monitor._archived_since

    def read_archive_spy(*args):
        reread_ids.extend(row.event_id for row in read_archive(*args).collect())
        return read_archive(*args)

    def ingest(*events):
        spark.createDataFrame(events, schema).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        monitor.start(
            read_parquet_stream(spark, input_dir, schema), edges, schedule
        ).awaitTermination()
        return collect_sorted_tuples(monitor.daily_recall().drop("recall"))

    monkeypatch.setattr(monitor, "_archived_since", read_archive_spy)
    assert ingest(*((n, "uv"[n // 10], "a", n % 10 * 100) for n in range(20))) == [
        (0, 18, 0)
    ]
    assert (
        ingest((20, "u", "b", 1000), (21, "v", "b", 1000)) == [(0, 20, 2)]
        and reread_ids == []
    )
    assert ingest((22, "u", "b", 750), (23, "v", "a", 1100)) == [(0, 22, 3)] and sorted(
        reread_ids
    ) == [7, 8, 9]
    # Event 7 is still archived with a stale successor, and event -1 has the same timestamp as the latest event.
    assert ingest((24, "u", "b", 770), (-1, "v", "b", 1100)) == [(0, 24, 3)]


def test_batch_fetches_only_affected_events_from_user_state(spark, tmp_path):
    schema = "event_id long, user_id string, item_id string, ts long"
    input_dir = str(tmp_path / "inbox")

    def ingest(*events):
        spark.createDataFrame(events, schema).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        prior_events = get_prior_events(
            read_parquet_stream(spark, input_dir, schema), depth=3
        )
        output_rows = []
        flags_df = prior_events.select("event_id", "is_latest", "is_cut")
        writer = flags_df.writeStream.foreachBatch(
            lambda df, _: output_rows.extend(collect_sorted_tuples(df))
        )
        (
            query := Schedule(str(tmp_path / "checkpoint"), state_partitions=2).start(
                spark, writer
            )
        ).awaitTermination()
        return output_rows, query.lastProgress.stateOperators[0].numRowsUpdated

    assert ingest(*((n, f"u{n // 10}", "a", n % 10 * 100) for n in range(500))) == (
        [],
        50,
    )
    assert ingest((500, "u0", "b", 1000), (501, "new", "b", 5)) == (
        [(9, True, False)],
        2,
    )
    assert ingest((502, "u1", "b", 850)) == ([(18, False, False), (19, True, False)], 1)
    assert ingest((503, "u2", "b", 5)) == (
        [(27, False, True), (28, False, False), (29, True, False)],
        1,
    )
