"""Tests that jobs produce the same result when tasks fail and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from nextshelf import runtime
from nextshelf.functions import arrow
from nextshelf.models.sharded import ShardedSamples, ShardUpdate
from tests.compare import collect_sorted_tuples

ROW_COUNT = 200_000


@pytest.fixture
def flaky(spark):
    """Return a DataFrame whose tasks fail on their first attempt, after emitting all their rows."""

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return spark.range(ROW_COUNT, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )


def test_measure_does_not_double_count_retried_rows(flaky):
    assert runtime.measure(flaky).rows == ROW_COUNT


def test_retried_shard_updates_parameters_exactly_once(spark):
    def count_key_occurrences(samples, parameter_rows, context):
        if context.shard == 0 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        counts = (
            arrow.numbers(parameter_rows["key"])[:, None]
            == arrow.numbers(samples["item"])
        ).sum(axis=1, keepdims=True)
        return ShardUpdate(
            arrow.from_matrix(counts.astype(float)),
            counts[:, 0] / 1000,
            loss=len(samples),
            examples=len(samples),
        )

    samples = spark.range(900).withColumn("item", F.col("id") % 3)
    sharded_samples = ShardedSamples(
        samples, unit=["id"], keys=F.array("item"), shards=4, waves=2, seed=0
    )
    parameters, loss = sharded_samples.train_pass(
        runtime.measure(sharded_samples.keys.withColumn("values", F.lit([0.0]))),
        count_key_occurrences,
    )
    assert loss == 1
    assert collect_sorted_tuples(parameters.frame) == [
        (0, [300]),
        (1, [300]),
        (2, [300]),
    ]


def test_scratch_dir_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.create_scratch_dir(spark, "test").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
