"""Model quality does not degrade as the shard count grows. Requires the largest sample dataset."""

import os

import pytest

from nextshelf.jobs import linear
from nextshelf.models.linear_training import SGDTrainer
from nextshelf.runtime import materialize
from nextshelf.sources.tables import load

WIDTHS = (8, 64, 256)


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize(
    "settings",
    [{"l1": 0.01, "l2": 0.01, "passes": 3}, {"factor_count": 4, "passes": 5}],
)
def test_linear_model_auc_is_stable_across_shard_counts(spark, large_dir, settings):
    lines = load(spark, large_dir, "sparse_lines")
    train_df, holdout_df = (
        materialize(linear.lines_to_samples(lines, split))
        for split in ("train", "eval")
    )
    models = (
        SGDTrainer(rate=0.05, shards=num_shards, **settings).fit(train_df)
        for num_shards in WIDTHS
    )
    baseline_auc, *high_shard_aucs = (
        linear.evaluate_holdout(model, holdout_df).first().auc for model in models
    )
    assert baseline_auc > 0.65 and high_shard_aucs == pytest.approx(
        [baseline_auc] * 2, abs=0.02
    )
