"""Tests that the query planning cost of a training wave is independent of the number of preceding waves."""

import numpy as np
from pyspark.sql import functions as F

from nextshelf import runtime
from nextshelf.functions import arrow
from nextshelf.models import sharded
from tests.compare import collect_sorted_tuples


def get_estimated_bytes(df):
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def test_model_size_estimate_does_not_compound_across_waves(spark):
    def train_shard(samples, parameter_rows, context):
        return sharded.ShardUpdate(
            arrow.from_matrix(np.ones((len(parameter_rows), 1))),
            np.ones(len(parameter_rows)),
            0.0,
            len(samples),
        )

    sharded_samples = sharded.ShardedSamples(
        spark.range(200), unit=["id"], keys=F.lit([0]), shards=2, waves=5, seed=0
    )
    model, _ = sharded_samples.train_pass(
        runtime.measure(sharded_samples.keys.withColumn("values", F.lit([0.0]))),
        train_shard,
    )
    assert collect_sorted_tuples(model.frame) == [(0, [5.0])]
    assert get_estimated_bytes(model.frame) < 2**63


def test_materialize_preserves_size_estimate(spark):
    assert get_estimated_bytes(
        runtime.materialize(spark.range(10))
    ) == get_estimated_bytes(spark.range(10))
