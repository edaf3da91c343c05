"""Tests for predictions from a model that is too large to broadcast."""

import pytest

from nextshelf.models.linear import BIAS, LinearModel
from nextshelf.runtime import BROADCAST_BYTES, TASK_BYTES, measure
from nextshelf.session import session_settings


def test_blockwise_scoring_matches_broadcast_scoring_with_bounded_partitions(spark):
    model_rows = [
        (BIAS, -0.5, []),
        *((f"f{n}", n / 100, [n / 50, -0.25]) for n in range(40)),
    ]
    model = LinearModel(
        measure(
            spark.createDataFrame(
                model_rows, "feature string, weight double, factors array<double>"
            )
        ),
        2,
    )
    samples = spark.range(3010).selectExpr(
        "id % 3000 as line_id",
        "nullif(id % 3, 0) as block",
        "array('f0', 'f' || id % 50, null) as feature_names",
        "array(nullif(id % 7, 0) * 1d, 0.5d, 2d) as feature_values",
    )
    expected = sorted(model.predict(samples, "block").collect())
    with session_settings(spark, {BROADCAST_BYTES.key: "0", TASK_BYTES.key: "50000"}):
        partitions = model.predict(samples, "block").rdd.glom().collect()
    actual = sorted(row for partition in partitions for row in partition)
    assert [row[:3] for row in actual] == [row[:3] for row in expected] and len(
        actual
    ) == 3000
    assert [row.probability for row in actual] == pytest.approx(
        [row.probability for row in expected], abs=1e-12
    )
    assert max(map(len, partitions)) < 400
