"""Tests for users who share a row in the streaming state store."""

from nextshelf.streaming.arrivals import Schedule, read_parquet_stream
from nextshelf.streaming.recent_events import get_prior_events
from tests.compare import collect_sorted_tuples


def test_events_are_isolated_between_users_sharing_a_state_row(spark, tmp_path):
    schema = "event_id long, user_id string, item_id string, ts long"
    input_dir = str(tmp_path / "inbox")

    def process_events(*events):
        spark.createDataFrame(events, schema).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        prior_events_df = get_prior_events(
            read_parquet_stream(spark, input_dir, schema), depth=3, groups=2
        )
        output_rows = []
        flags_df = prior_events_df.select("event_id", "item_id", "is_latest", "is_cut")
        writer = flags_df.writeStream.foreachBatch(
            lambda batch_df, _: output_rows.extend(collect_sorted_tuples(batch_df))
        )
        (
            query := Schedule(str(tmp_path / "checkpoint"), state_partitions=2).start(
                spark, writer
            )
        ).awaitTermination()
        return sorted(output_rows), query.lastProgress.stateOperators[0].numRowsUpdated

    item_id, large_event_id = '"é"\n', 2**62 + 1
    assert process_events(
        *((n, f"u{n // 10}", item_id, n % 10 * 100) for n in range(500))
    ) == ([], 2)
    actual, _ = process_events(
        (large_event_id, "u0", "b", 1000),
        (501, "new", "b", 5),
        (502, "u1", "b", 850),
        (503, "u2", "b", 5),
    )
    assert actual == [
        (n, item_id, n % 10 == 9, n == 27) for n in (9, 18, 19, 27, 28, 29)
    ]
    actual, _ = process_events((504, "u0", "c", 2000), (505, "u3", "c", 2000))
    assert actual == [(39, item_id, True, False), (large_event_id, "b", True, False)]
