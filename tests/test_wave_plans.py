"""Tests for the broadcasts, joins and shuffles in each training wave."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextshelf import runtime
from nextshelf.functions import arrow
from nextshelf.models import sharded
from tests.compare import collect_sorted_tuples

# Each wave uses every key at low cardinality, but only a small subset at high cardinality.
parametrize_key_counts = pytest.mark.parametrize("keys", [3, 600])


def run_counting_pass(spark, num_keys):
    """Run a training pass that counts key occurrences, verify the counts and return the waves."""

    def count_keys(samples, params, step):
        counts = np.bincount(
            arrow.lookup_indices(samples["item"], params["key"]), minlength=len(params)
        )
        assert counts.all()
        return sharded.ShardUpdate(
            arrow.from_matrix(counts[:, None].astype(float)),
            counts / 1000,
            0.0,
            len(samples),
        )

    def run_wave(wave, learner):
        waves.append(wave)
        return wave.changes(learner)

    samples = spark.range(600).withColumn("item", F.col("id") % num_keys)
    waves = []
    dataset = sharded.ShardedSamples(
        samples, unit=["id"], keys=F.array("item"), shards=2, waves=3, seed=0
    )
    trained, _ = dataset.train_pass(
        runtime.measure(dataset.keys.withColumn("values", F.lit([0.0]))),
        count_keys,
        run=run_wave,
    )
    assert collect_sorted_tuples(trained.frame) == [
        (key, [600 / num_keys]) for key in range(num_keys)
    ]
    return waves


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@parametrize_key_counts
def test_wave_plans_contain_no_broadcast(spark, keys):
    assert not any(
        "Broadcast" in get_executed_plan(wave.rows)
        for wave in run_counting_pass(spark, keys)
    )


@parametrize_key_counts
def test_later_waves_read_parameters_without_join(spark, keys):
    assert not any(
        "Join" in get_executed_plan(wave.rows)
        for wave in run_counting_pass(spark, keys)[1:]
    )


def test_wave_shuffles_one_packed_row_per_shard(spark):
    waves = run_counting_pass(spark, 3)
    assert [wave.samples.count() for wave in waves] == [2, 2, 2]
    assert sorted(
        row.id for wave in waves for row in wave.opened().samples.collect()
    ) == list(range(600))
