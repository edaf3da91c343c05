import logging
import random

import numpy as np
import pytest

from nextshelf.jobs.linear import run_factorization_machine
from nextshelf.models.linear import BIAS, LinearModel
from nextshelf.models.linear_training import SGDTrainer
from nextshelf.sources.sparse_lines import read_lines, parse_valid_samples
from tests.compare import auc, collect_sorted_tuples

TOY_LINES = [
    "0 item_id2:1 user_id2:1",
    "1 item_id1:1 user_id1:1",
    "0 item_id2:1 user_id1:1",
    "0 item_id1:1 user_id2:1",
    "1 item_id1:1 user_id1:1",
]
# Expected weights after 200 epochs of sequential SGD on TOY_LINES (learning rate 0.05, L1 and L2 penalties 0.01).
TOY_WEIGHTS = {
    BIAS: -0.4899980396316112,
    "item_id1": 1.2365265665362821,
    "item_id2": -2.467453798710349,
    "user_id1": 1.2331150420070116,
    "user_id2": -2.462844191694607,
}


def parse_samples(spark, lines):
    return parse_valid_samples(
        spark.createDataFrame(enumerate(lines), "line_id long, line string")
    )


def test_single_shard_matches_sequential_sgd(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("\n".join(TOY_LINES))
    samples = parse_valid_samples(read_lines(spark, str(tmp_path / "lines.txt")))
    trainer = SGDTrainer(
        rate=0.05,
        l1=0.01,
        l2=0.01,
        passes=200,
        passes_per_merge=100,
        batch_size=1,
        shards=1,
        shuffle=False,
    )
    trainer.fit(samples).save(str(tmp_path / "model"))
    model = LinearModel.load(spark, str(tmp_path / "model"))
    assert {
        name: weight for name, weight, _ in collect_sorted_tuples(model.table.frame)
    } == pytest.approx(TOY_WEIGHTS, abs=1e-12)
    assert collect_sorted_tuples(model.predict(samples))[1] == (
        1,
        2,
        pytest.approx(0.8786431612197027, abs=1e-12),
    )


def test_learning_feature_interactions_requires_latent_factors(spark):
    rng = random.Random(0)
    pairs = [(rng.randrange(6), rng.randrange(6)) for _ in range(3000)]
    samples = parse_samples(spark, [f"{(u + i) % 2} u{u}:1 i{i}:1" for u, i in pairs])
    labels = [(u + i) % 2 for u, i in pairs]

    def compute_training_auc(factor_count):
        model = SGDTrainer(
            factor_count, rate=0.1, passes=2, shards=3, steps_per_merge=21
        ).fit(samples)
        return auc(
            [row[2] for row in collect_sorted_tuples(model.predict(samples))], labels
        )

    assert compute_training_auc(0) < 0.65 and compute_training_auc(4) > 0.99


def test_clipping_makes_training_robust_to_outlier(spark):
    samples = parse_samples(spark, [*TOY_LINES * 200, "0 item_id1:1e30 user_id1:-1e20"])
    model = SGDTrainer(2, rate=0.05, passes=2, clip=10).fit(samples)
    predictions = collect_sorted_tuples(model.predict(parse_samples(spark, TOY_LINES)))
    assert [row[2] > 0.5 for row in predictions] == [
        line.startswith("1") for line in TOY_LINES
    ]


def test_unseen_features_do_not_affect_predictions(spark):
    model = SGDTrainer(2, passes=3, passes_per_merge=3).fit(
        parse_samples(spark, TOY_LINES)
    )
    predictions = collect_sorted_tuples(
        model.predict(
            parse_samples(spark, ["1 item_id1:1", "0 item_id1:1 new:5", "1", "1 new:1"])
        )
    )
    assert (
        predictions[0][1:] == predictions[1][1:]
        and predictions[2][1:] == predictions[3][1:]
    )
    [(_, bias, factors)] = [
        row for row in collect_sorted_tuples(model.table.frame) if row[0] == BIAS
    ]
    assert factors == [] and predictions[2][2] == pytest.approx(1 / (1 + np.exp(-bias)))


def test_factorization_machine_requires_factor_count(spark):
    with pytest.raises(ValueError, match="factor count"):
        run_factorization_machine(spark, "lines", "model")
