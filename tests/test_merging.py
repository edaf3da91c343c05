"""Tests for merging parameter updates from multiple shards."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from nextshelf import runtime
from nextshelf.functions import arrow
from nextshelf.models import sharded
from nextshelf.models.merging import OuterOptimiser
from nextshelf.operators.blocks import BLOCK
from nextshelf.session import session_settings
from tests.compare import collect_sorted_tuples


def test_merge_peak_memory_is_below_total_update_size():
    values, *deltas = (
        np.random.default_rng(0).normal(size=(5, 20_000, 100)).astype(np.float32)
    )
    parameter_rows = pa.table(
        {"key": np.arange(len(values)), "values": arrow.from_matrix(values)}
    )
    progress = np.ones(20_000)

    def make_shard_updates(shard):
        shard_rows = parameter_rows.append_column(
            BLOCK, pa.array(np.full(len(parameter_rows), shard))
        )
        return sharded.ShardUpdate(
            arrow.from_matrix(deltas[shard]), progress, 0.0, 1
        ).changed_rows(shard_rows)

    updates = pa.concat_tables(map(make_shard_updates, (2, 0, 3, 1))).rename_columns(
        {BLOCK: "shard"}
    )
    tracemalloc.start()
    try:
        merged, (_, peak_bytes) = (
            OuterOptimiser()._merge_block(parameter_rows, updates),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    expected = values + sum(delta.astype(np.float64) for delta in deltas) / 4
    assert (arrow.to_matrix(merged["values"]) == expected.astype(np.float32)).all()
    assert peak_bytes < updates.nbytes


def test_wave_task_count_scales_with_parameter_size(spark):
    def train_shard(samples, parameter_rows, context):
        return sharded.ShardUpdate(
            arrow.from_matrix(np.ones((len(parameter_rows), 100))),
            np.ones(len(parameter_rows)),
            0.0,
            len(samples),
        )

    def run_wave(wave, learner):
        task_counts.append(wave.tasks)
        return wave.changes(learner)

    sharded_samples = sharded.ShardedSamples(
        spark.range(500), unit=["id"], keys=F.lit([0]), shards=12, waves=1, seed=0
    )
    model = runtime.measure(
        sharded_samples.keys.withColumn("values", F.array_repeat(F.lit(0.0), 100))
    )
    task_counts = []
    with session_settings(spark, {runtime.TASK_BYTES.key: "800"}):
        trained_model, _ = sharded_samples.train_pass(model, train_shard, run=run_wave)
    assert task_counts == [12] and collect_sorted_tuples(trained_model.frame) == [
        (0, [1.0] * 100)
    ]
