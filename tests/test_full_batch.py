"""Tests for shuffles and broadcasts in full-batch gradient descent."""

import re

from nextshelf import runtime
from nextshelf.models import linear_training


def test_gradient_step_does_not_shuffle_samples_or_broadcast_model(
    spark, either_limits, monkeypatch, capsys
):
    def explain_and_measure(df, **aggregates):
        if "loss" in aggregates:
            df.explain("formatted")
        return runtime.measure(df, **aggregates)

    samples = spark.range(40).selectExpr(
        "id line_id",
        "double(id % 2) label",
        "array('u' || id % 4) feature_names",
        "array(1d) feature_values",
    )
    monkeypatch.setattr(linear_training, "measure", explain_and_measure)
    model = linear_training.fit_full_batch(samples, steps=1, rate=1.0)
    exchanges = re.findall(
        r"\(\d+\) (\w*Exchange)\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert {exchange_type for exchange_type, _ in exchanges} == {"Exchange"}
    assert not any("value#" in columns for _, columns in exchanges)
    weights = dict(model.table.frame.select("feature", "weight").collect())
    assert weights == {":bias": 0, "u0": -0.125, "u1": 0.125, "u2": -0.125, "u3": 0.125}
