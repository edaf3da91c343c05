"""Materializing tables in a loop does not leak shuffle or checkpoint files."""

import time
from pathlib import Path
from urllib.parse import urlparse

from nextshelf import runtime
from nextshelf.session import session_settings


def wait_until(condition, timeout_seconds=20):
    deadline = time.monotonic() + timeout_seconds
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.2)
    return condition()


def test_materialize_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffled_df = spark.range(1000).repartition(3)
    materialized_df = runtime.materialize(shuffled_df)
    assert wait_until(lambda: list_shuffle_files() <= existing_files)
    assert sorted(materialized_df.collect()) == sorted(shuffled_df.collect())


def test_cleanup_removes_only_unreferenced_checkpoints(spark):
    runtime.get_shared_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    tracker = runtime.CleanupTracker()
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    for row_count in range(1, 5):
        table = runtime.measure(spark.range(row_count))

    def one_checkpoint_remains():
        tracker.add(table)
        return len(set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints) == 1

    with session_settings(spark, {runtime.BACKLOG_BYTES.key: "1"}):
        assert wait_until(one_checkpoint_remains)
    assert table.frame.count() == 4
