"""Tests that training resumed from a checkpoint produces the same model as an uninterrupted run."""

from dataclasses import replace

import pytest

from nextshelf.jobs.linear import run_logistic_regression
from nextshelf.models import sharded
from nextshelf.models.linear_training import SGDTrainer
from nextshelf.models.merging import OuterOptimiser
from nextshelf.sources.model_store import CheckpointStore, InvalidModelError
from tests.compare import collect_sorted_tuples


class TrainingInterrupted(Exception):
    pass


class InterruptingCheckpointStore(CheckpointStore):
    """Checkpoint store that raises TrainingInterrupted right after writing checkpoint number `last`."""

    def __init__(self, spark, checkpoint_dir, last):
        super().__init__(spark, checkpoint_dir, keep=1)
        self._last = last

    def write(self, number, *args):
        super().write(number, *args)
        if number == self._last:
            raise TrainingInterrupted


@pytest.fixture
def merges(monkeypatch):
    """Record calls to OuterOptimiser.merge, one per training wave."""
    calls, original_merge = [], OuterOptimiser.merge
    monkeypatch.setattr(
        OuterOptimiser, "merge", lambda *args: calls.append(1) or original_merge(*args)
    )
    return calls


def lines(spark, positive_interval=3):
    return spark.range(120, numPartitions=1).selectExpr(
        "id as line_id",
        f"double(id % {positive_interval} = 0) as label",
        "array('u' || id % 7, 'i' || id % 6) as feature_names",
        "array(1d, 1d) as feature_values",
    )


def test_factorization_machine_resumes_mid_epoch_with_momentum(
    spark, tmp_path, monkeypatch, merges
):
    monkeypatch.setattr(sharded, "WAVES_PER_STRETCH", 1)
    trainer = SGDTrainer(2, rate=0.2, passes=2, shards=2, steps_per_merge=2)
    with pytest.raises(TrainingInterrupted):
        trainer.fit(
            lines(spark), InterruptingCheckpointStore(spark, str(tmp_path), last=3)
        )
    resumed_model = trainer.fit(
        lines(spark).repartition(3), CheckpointStore(spark, str(tmp_path))
    )
    assert len(merges) == 4
    assert collect_sorted_tuples(resumed_model.table.frame) == collect_sorted_tuples(
        trainer.fit(lines(spark)).table.frame
    )


def test_training_restarts_when_samples_or_hyperparameters_change(
    spark, tmp_path, merges
):
    base_trainer = SGDTrainer(shards=1)
    checkpoints = CheckpointStore(spark, str(tmp_path), keep=1)
    high_rate_trainer = replace(base_trainer, rate=0.1)
    for trainer, positive_interval in (
        (base_trainer, 3),
        (base_trainer, 2),
        (high_rate_trainer, 2),
        (high_rate_trainer, 2),
    ):
        model = trainer.fit(lines(spark, positive_interval), checkpoints)
    assert len(merges) == 3 and len(checkpoints.complete()) == 1
    assert collect_sorted_tuples(model.table.frame) == collect_sorted_tuples(
        high_rate_trainer.fit(lines(spark, 2)).table.frame
    )


def test_rerunning_completed_job_skips_training(spark, tmp_path, merges):
    rows = [(0, "train", "1 a:1"), (1, "train", "0 b:1"), (2, "predict", "a:1")]
    spark.createDataFrame(
        rows, "line_id long, line_set string, line string"
    ).createOrReplaceTempView("resumed_lines")
    paths = {
        "model_path": str(tmp_path / "model"),
        "checkpoint_path": str(tmp_path / "checkpoints"),
    }
    first_run, second_run = (
        collect_sorted_tuples(
            run_logistic_regression(spark, "resumed_lines", shards=1, **paths)
        )
        for _ in range(2)
    )
    assert (
        len(merges) == 1
        and first_run == second_run
        and first_run[2][2] > first_run[1][2]
    )


def test_rejects_checkpoints_from_another_trainer(spark, tmp_path):
    checkpoints = CheckpointStore(spark, str(tmp_path))
    checkpoints.write(1, "another_trainer", spark.range(1), {})
    with pytest.raises(InvalidModelError, match="another_trainer"):
        SGDTrainer().fit(lines(spark), checkpoints)
