"""Training is reproducible across storage layouts, partitioning and interruptions, and reruns do pending work."""

import logging
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextshelf import runtime
from nextshelf.functions import arrow
from nextshelf.jobs import rankers, sample_files
from nextshelf.models import sharded
from nextshelf.models.linear_training import SGDTrainer, fit_full_batch
from nextshelf.models.merging import OuterOptimiser
from tests.compare import collect_sorted_tuples

DESIGN = rankers.CLICK_RANKER


def make_click_samples(spark, count, click_interval=3):
    return spark.range(count).selectExpr(
        "id as impression_id",
        f"bigint(id % {click_interval} = 0) as label",
        "string(id % 50) as user_id",
        "id % 70 as age",
        "'f' as gender",
        "'phone' as device",
        "string(id % 12) as item_id",
        "array(string(id % 5)) as click_history",
    )


def collect_parameters(ranker):
    return collect_sorted_tuples(ranker.parameters.frame)


def lines(spark, *rows):
    schema = "line_id long, label double, feature_names array<string>, feature_values array<double>"
    return spark.createDataFrame(rows, schema)


def assert_same_model(actual, expected):
    assert [key for key, _ in collect_parameters(actual)] == [
        key for key, _ in collect_parameters(expected)
    ]
    values = (
        np.concatenate([row for _, row in collect_parameters(model)])
        for model in (actual, expected)
    )
    np.testing.assert_allclose(*values, atol=1e-5)


def test_page_view_entries_are_independent_of_part_size(spark, tmp_path):
    columns = {
        "pv_id": F.lit("page"),
        "pos": F.expr("int(impression_id % 7)"),
        "relevance": F.col("label"),
    }
    entries = []
    for max_len in (1000, 64):
        sample_files.export_list_parts(
            make_click_samples(spark, 300).withColumns(columns),
            f"{tmp_path}/{max_len}",
            max_len,
        )
        entries.append(
            collect_sorted_tuples(
                rankers.read_listwise_entries(spark, f"{tmp_path}/{max_len}")
            )
        )
    assert len(entries[0]) == 300 and entries[0] == entries[1]


def test_momentum_compensates_for_averaging_until_update_changes_sign(spark):
    def make_learner(*delta):
        def learn(samples, params, step):
            progress = np.where(arrow.numbers(params["key"]) == 0, 1.0, 0.1)
            return sharded.ShardUpdate(
                arrow.from_matrix(np.tile(delta, (len(params), 1))),
                progress,
                0.0,
                len(samples),
            )

        return learn

    settings = {"shards": 4, "waves": 1, "seed": 0, "optimiser": OuterOptimiser(0.8)}
    dataset = sharded.ShardedSamples(
        spark.range(99), unit=["id"], keys=F.lit([0, 1]), **settings
    )
    model = runtime.measure(dataset.keys.withColumn("values", F.lit([0.0, 0.0])))
    for delta in ((1.0, 1.0), (1.0, -1.0)):
        model, _ = dataset.train_pass(model, make_learner(*delta))
    (_, common_weights, common_velocity), (_, rare_weights, rare_velocity) = (
        collect_sorted_tuples(model.frame)
    )
    assert common_weights == pytest.approx(
        [2.6, 0]
    ) and common_velocity == pytest.approx([1.6, -1])
    assert (rare_weights, rare_velocity) == ([8, 0], [])


def test_wave_writes_only_updated_rows(spark, monkeypatch):
    def count_keys(samples, params, step):
        counts = np.bincount(
            arrow.lookup_indices(samples["item"], params["key"]), minlength=len(params)
        )
        return sharded.ShardUpdate(
            arrow.from_matrix(counts[:, None].astype(float)),
            counts / 1000,
            0.0,
            len(samples),
        )

    def measure_spy(df, **aggregates):
        rows_written.append((measured := runtime.measure(df, **aggregates)).rows)
        return measured

    def merge_spy(*args):
        rows_written.append((merged := OuterOptimiser().merge(*args)).rows)
        return merged

    samples = spark.range(60).withColumn("item", F.col("id") % 20)
    rows_written = []
    settings = {
        "shards": 2,
        "waves": 4,
        "seed": 0,
        "optimiser": SimpleNamespace(prepared=lambda df: df, merge=merge_spy),
    }
    dataset = sharded.ShardedSamples(
        samples, unit=["id"], keys=F.array("item"), **settings
    )
    monkeypatch.setattr(sharded, "measure", measure_spy)
    model = runtime.measure(
        spark.range(5000).select(F.col("id").alias("key"), F.lit([0.0]).alias("values"))
    )
    trained, _ = dataset.train_pass(model, count_keys)
    assert collect_sorted_tuples(trained.frame) == [
        (key, [3.0 * (key < 20)]) for key in range(5000)
    ]
    assert len(rows_written) == 6 and max(rows_written[:-1]) <= 20


@pytest.mark.parametrize("clip, weight", [(None, 25), (10, 0.5)])
def test_gradient_is_clipped_only_when_configured(spark, clip, weight):
    model = SGDTrainer(rate=0.05, clip=clip).fit(
        lines(spark, (1, 1.0, ["x"], [1000.0]))
    )
    assert model.table.frame.filter("feature = 'x'").first().weight == pytest.approx(
        weight
    )


def test_full_batch_step_matches_manual_calculation(spark):
    samples = lines(spark, (1, 1.0, ["a", "b"], [2.0, 1.0]), (2, 0.0, ["a"], [1.0]))
    weights = fit_full_batch(samples, steps=1, rate=1.0).table.frame.filter(
        "feature in ('a', 'b')"
    )
    assert collect_sorted_tuples(weights.drop("factors")) == [("a", 0.25), ("b", 0.25)]

    # With every latent factor initialized to 1, the logit is 2 for the first sample and 0 for the second.
    error = 1 - 1 / (1 + np.exp(-2))
    fm_df = fit_full_batch(samples, steps=1, rate=1.0, factors=[F.lit(1.0)]).table.frame
    actual = collect_sorted_tuples(
        fm_df.filter("feature in ('a', 'b')").selectExpr(
            "feature", "weight", "factors[0]"
        )
    )
    np.testing.assert_allclose(
        [row[1:] for row in actual], [(error - 0.25, 1 + error), (error / 2, 1 + error)]
    )
