"""Train a linear model or a factorization machine on sample lines, save it and score every line.

The source table has a unique ``line_id``, the ``line`` and its split, ``line_set``: 'train' lines are
used for training, 'predict' lines are unlabelled, and any other split is only scored. If
``checkpoint_path`` is set, rerunning an interrupted job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.metrics.binary import exact_auc, probability_loss
from nextshelf.models.linear import LinearModel
from nextshelf.models.linear_training import SGDTrainer
from nextshelf.models.sharded import DEFAULT_SHARDS
from nextshelf.runtime import measure, repartition_scan
from nextshelf.sources.model_store import CheckpointStore
from nextshelf.sources.sparse_lines import parse_valid_samples


def is_labelled() -> Column:
    return F.col("line_set") != "predict"


def lines_to_samples(lines_df: DataFrame, split: str | None = None) -> DataFrame:
    """Parse well-formed lines into samples, optionally filtering to one split."""
    filtered_df = (
        lines_df if split is None else lines_df.filter(F.col("line_set") == split)
    )
    return parse_valid_samples(repartition_scan(filtered_df, "line_id"), is_labelled())


def train_and_predict(
    lines_df: DataFrame,
    trainer: SGDTrainer,
    model_path: str,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Train, save and reload a model, and return its predictions as ``line_id``, ``line_set`` and ``probability``."""
    checkpoints = (
        CheckpointStore(lines_df.sparkSession, checkpoint_path)
        if checkpoint_path
        else None
    )
    trainer.fit(lines_to_samples(lines_df, "train"), checkpoints).save(
        model_path, mode="overwrite"
    )
    model = LinearModel.load(lines_df.sparkSession, model_path)
    return model.predict(lines_to_samples(lines_df), "line_set").drop("known_count")


def evaluate_holdout(model: LinearModel, samples_df: DataFrame) -> DataFrame:
    """Return one row of metrics on labelled samples: ``positives``, ``negatives``, exact ``auc`` and ``log_loss``."""
    labelled_df = samples_df.withColumn("label", (F.col("label") > 0).cast("int"))
    scored = measure(
        model.predict(labelled_df, "label"), loss=F.avg(probability_loss("probability"))
    )
    return exact_auc(scored.frame, "probability").withColumn(
        "log_loss", F.lit(scored.stats["loss"]).cast("double")
    )


def run_logistic_regression(
    spark: SparkSession,
    source_table: str,
    model_path: str,
    rate: float = 0.01,
    l1: float = 0.0,
    l2: float = 0.0,
    passes: int = 1,
    shards: int = DEFAULT_SHARDS,
    clip: float | None = None,
    steps_per_merge: int = SGDTrainer.steps_per_merge,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Train a regularised logistic regression model on sample lines and predict click probabilities."""
    trainer = SGDTrainer(
        0,
        rate,
        l1,
        l2,
        passes,
        shards=shards,
        steps_per_merge=steps_per_merge,
        clip=clip,
    )
    return train_and_predict(
        spark.table(source_table), trainer, model_path, checkpoint_path
    )


def run_factorization_machine(
    spark: SparkSession,
    source_table: str,
    model_path: str,
    factor_count: int | None = None,
    rate: float = 0.01,
    passes: int = 1,
    shards: int = DEFAULT_SHARDS,
    clip: float | None = None,
    steps_per_merge: int = SGDTrainer.steps_per_merge,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Train a factorization machine on sample lines and predict click probabilities."""
    if factor_count is None or factor_count < 1:
        raise ValueError("a factorization machine needs a factor count of at least 1")
    trainer = SGDTrainer(
        factor_count,
        rate,
        passes=passes,
        shards=shards,
        steps_per_merge=steps_per_merge,
        clip=clip,
    )
    return train_and_predict(
        spark.table(source_table), trainer, model_path, checkpoint_path
    )
