"""Train, evaluate and export attention rankers."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.jobs.sample_files import LIST_PART_SCHEMA, POINTWISE_SCHEMA
from nextshelf.metrics import binary, ranking
from nextshelf.models.ranker import Ranker
from nextshelf.models.ranker_design import RankerDesign
from nextshelf.models.ranker_training import RankerTrainer, Training, TrainingState
from nextshelf.models.schedules import ExponentialDecay, Plateau
from nextshelf.models.sharded import DEFAULT_SHARDS
from nextshelf.operators.samples import explode_lists
from nextshelf.operators.slots import FeatureSpec, Slot
from nextshelf.runtime import materialize
from nextshelf.sources.examples import read_examples
from nextshelf.sources.model_store import CheckpointStore
from nextshelf.sources.tables import write_table

logger = logging.getLogger(__name__)

# Inclusive lower bound of each age bucket.
AGE_BOUNDARIES = (0, 18, 25, 36, 45, 55, 65, 80)
# Input features of the default ranker, with their bucket counts and embedding dimensions.
CLICK_RANKER = RankerDesign(
    FeatureSpec(
        (
            Slot("user_id", buckets=1000, dimension=8),
            Slot("gender", buckets=10, dimension=2),
            Slot("device", buckets=100, dimension=4),
            Slot("age", "int64", "bucketize", boundaries=AGE_BOUNDARIES, dimension=2),
            Slot("item_id", buckets=100, dimension=2),
            Slot("history", column="click_history", sequence=True, shares="item_id"),
        )
    )
)
# Attends over the most recent clicks; the full history and the last week's activity are user features.
MULTI_SEQUENCE_RANKER = RankerDesign(
    FeatureSpec(
        (
            *CLICK_RANKER.features.overridden({"history": {"length": 10}}).slots,
            Slot(
                "taste",
                column="click_history",
                sequence=True,
                buckets=1000,
                dimension=4,
            ),
            Slot(
                "recent_clicks",
                "int64",
                "identity",
                buckets=8,
                default=7,
                sequence=True,
                length=7,
                fixed=True,
            ),
        )
    )
)

# Enough thresholds to resolve the smallest AUC gain that counts as an improvement.
_PLATEAU_THRESHOLDS = 10_000

Metrics = dict[str, float | None]


@dataclass(frozen=True)
class RankerRun:
    ranker: Ranker
    metrics: Metrics


def pointwise_metrics(
    ranker: Ranker, samples: DataFrame, num_thresholds: int = 1000
) -> Metrics:
    """Compute the mean ``loss`` and the ``auc`` over a threshold grid in a single pass over the samples."""
    scored = ranker.click_probabilities(samples, "label").withColumnRenamed(
        "probability", "prediction"
    )
    histogram = binary.threshold_histogram(
        scored, num_thresholds, loss=F.sum(binary.logit_loss("logit"))
    )
    loss = F.try_divide(F.sum("loss"), F.sum("rows"))
    return (
        histogram.agg(loss.alias("loss"), binary.trapezoid_area().alias("auc"))
        .first()
        .asDict()
    )


def read_listwise_entries(spark: SparkSession, pattern: str) -> DataFrame:
    """Read listwise records as one row per entry, keyed by ``pv_id`` and ``place``. Padding is dropped."""
    entries = explode_lists(read_examples(spark, pattern, LIST_PART_SCHEMA))
    entries = entries.withColumn(
        "place", F.zeroifnull("first_place") + F.col("place")
    ).drop("first_place")
    return entries.withColumnRenamed("relevance", "label").filter(binary.has_label())


def listwise_metrics(ranker: Ranker, entries: DataFrame) -> Metrics:
    """Compute the mean listwise ``loss``, ``grouped_auc`` and ``ndcg@k`` over complete page views."""
    scored = materialize(
        ranker.logits(entries, "pv_id", "place", "label").select(
            F.col("pv_id").alias("list_id"),
            F.col("place").alias("row_id"),
            F.col("logit").alias("score"),
            F.col("label").cast("double"),
            F.lit(1.0).alias("weight"),
        )
    )
    metrics = {
        "loss": ranking.softmax_losses(scored).agg(F.avg("loss")).first()[0],
        "grouped_auc": binary.list_auc(scored)
        .agg(binary.size_weighted_auc())
        .first()[0],
    }
    ndcg_by_cutoff = ranking.ranking_summary(scored).select("k", "ndcg").collect()
    return metrics | {f"ndcg@{k or 'all'}": ndcg for k, ndcg in ndcg_by_cutoff}


def export_run(ranker: Ranker, metrics: Metrics, export_path: str) -> RankerRun:
    """Export the ranker and its metrics as a new version, and return the reloaded ranker with the metrics."""
    version = ranker.export(export_path, metrics)
    logger.info(
        "exported version %d to %s with held-out metrics %s",
        version,
        export_path,
        metrics,
    )
    return RankerRun(
        Ranker.load(ranker.parameters.frame.sparkSession, export_path, version), metrics
    )


def load_latest_ranker(spark: SparkSession, checkpoint_path: str) -> Ranker:
    """Load the ranker from the latest complete checkpoint in ``checkpoint_path``."""
    if (latest := CheckpointStore(spark, checkpoint_path).latest()) is None:
        raise FileNotFoundError(f"{checkpoint_path} holds no checkpoint; train first")
    return TrainingState.load(spark, latest).ranker()


def run_ranker_export(
    spark: SparkSession,
    checkpoint_path: str,
    export_path: str,
    metrics: Metrics | None = None,
) -> RankerRun:
    """Export the latest complete checkpoint as a new version without training. Earlier versions are kept.

    ``metrics`` from a previous evaluation are stored with the new version.
    """
    return export_run(
        load_latest_ranker(spark, checkpoint_path), metrics or {}, export_path
    )


def run_pointwise_ranker(
    spark: SparkSession,
    train_pattern: str,
    eval_pattern: str,
    checkpoint_path: str,
    export_path: str,
    batch_size: int = 512,
    rate: float = 0.05,
    decay_rate: float = 0.9,
    decay_steps: int = 10_000,
    passes: int = 12,
    shards: int = DEFAULT_SHARDS,
    keep_checkpoints: int = 5,
    passes_per_merge: int = 3,
    steps_per_merge: int = Training.steps_per_merge,
) -> RankerRun:
    """Train, evaluate and export a pointwise ranker from record files of click samples.

    A rerun on unchanged samples resumes any unfinished work. If the samples have changed, the ranker in
    ``checkpoint_path`` continues training on the new data.
    """
    decay = ExponentialDecay(decay_rate, decay_steps)
    merge_options = {
        "shards": shards,
        "passes_per_merge": passes_per_merge,
        "steps_per_merge": steps_per_merge,
    }
    training = Training(passes, batch_size, rate, decay, **merge_options)
    train_df, eval_df = (
        read_examples(spark, pattern, POINTWISE_SCHEMA)
        for pattern in (train_pattern, eval_pattern)
    )
    checkpoints = CheckpointStore(spark, checkpoint_path, keep_checkpoints)
    ranker = RankerTrainer(
        train_df, "impression_id", CLICK_RANKER, training, checkpoints
    ).fit()
    return export_run(ranker, pointwise_metrics(ranker, eval_df), export_path)


def run_listwise_ranker(
    spark: SparkSession,
    train_pattern: str,
    eval_pattern: str,
    checkpoint_path: str,
    export_path: str,
    batch_size: int = 8,
    rate: float = 0.05,
    decay_rate: float = 0.9,
    decay_steps: int = 10_000,
    passes: int = 6,
    shards: int = DEFAULT_SHARDS,
    keep_checkpoints: int = 5,
    passes_per_merge: int = 2,
    steps_per_merge: int = Training.steps_per_merge,
) -> RankerRun:
    """Train, evaluate and export a listwise ranker from page-view record files. ``batch_size`` counts lists."""
    decay = ExponentialDecay(decay_rate, decay_steps)
    merge_options = {
        "shards": shards,
        "passes_per_merge": passes_per_merge,
        "steps_per_merge": steps_per_merge,
    }
    training = Training(passes, batch_size, rate, decay, listwise=True, **merge_options)
    train_df, eval_df = (
        read_listwise_entries(spark, pattern)
        for pattern in (train_pattern, eval_pattern)
    )
    checkpoints = CheckpointStore(spark, checkpoint_path, keep_checkpoints)
    ranker = RankerTrainer(train_df, "pv_id", CLICK_RANKER, training, checkpoints).fit()
    return export_run(ranker, listwise_metrics(ranker, eval_df), export_path)


def score_listwise_requests(
    requests: DataFrame,
    model_path: str,
    id_column: str = "request_id",
    candidates_column: str = "candidates",
) -> DataFrame:
    """Score each request's candidate array, returning one row per ``place`` with the original candidate value."""
    ranker = Ranker.load(requests.sparkSession, model_path)
    item_column = ranker.design.item_column
    input_df = requests.withColumn(item_column, F.col(candidates_column)).drop(
        *{candidates_column} - {item_column}
    )
    return ranker.click_probabilities(input_df, id_column, "place", item_column).drop(
        "logit"
    )


def run_request_scoring(
    spark: SparkSession,
    model_path: str,
    source_table: str,
    result_table: str,
    id_column: str = "impression_id",
    list_column: str | None = None,
) -> DataFrame:
    """Score a table of requests with an exported ranker and overwrite the result table.

    A request has either one candidate or an array of candidates, which is exploded to one row per ``place``.
    If ``list_column`` is set, probabilities sum to 1 within each list; otherwise they are independent.
    """
    ranker = Ranker.load(spark, model_path)
    requests = spark.table(source_table)
    columns = [*requests.columns, *["place"] * ranker.is_listed(requests)]
    row_key = [
        name for name in (id_column, "place") if name in columns and name != list_column
    ]
    if list_column is None:
        scored = ranker.click_probabilities(requests, *row_key)
    else:
        scored = ranker.list_probabilities(
            requests.filter(F.col(list_column).isNotNull()), list_column, row_key
        )
    return write_table(scored.drop("logit"), result_table)


def train_to_checkpoint(
    samples: DataFrame,
    checkpoint_path: str,
    training: Training,
    design: RankerDesign = CLICK_RANKER,
) -> Ranker:
    """Start or resume training up to ``training.passes``, and return the ranker from the latest checkpoint."""
    checkpoints = CheckpointStore(samples.sparkSession, checkpoint_path)
    RankerTrainer(samples, "impression_id", design, training, checkpoints).fit()
    return load_latest_ranker(samples.sparkSession, checkpoint_path)


def fine_tune(
    samples: DataFrame,
    pretrained: DataFrame,
    order_column: str,
    training: Training = Training(rate=0.1),
    design: RankerDesign = CLICK_RANKER,
) -> Ranker:
    """Fine-tune from ``pretrained`` item embeddings. Unknown items share the first row by ``order_column``."""
    first_row = (
        pretrained.orderBy(order_column, "item_id")
        .select("item_id", F.size("embedding"))
        .first()
    )
    if first_row is None:
        raise ValueError("there are no pretrained embeddings")
    default_item, dimension = first_row
    overrides = {"encoder": "vocabulary", "buckets": None, "dimension": dimension}
    design = replace(
        design,
        features=design.features.overridden({design.item: overrides}),
        default_item=default_item,
    )
    return RankerTrainer(
        samples, "impression_id", design, training, pretrained=pretrained
    ).fit()


def train_with_plateau_scheduler(
    samples: DataFrame,
    eval_df: DataFrame,
    scheduler: Plateau,
    passes: int,
    training: Training = Training(decay=ExponentialDecay(1.0)),
    design: RankerDesign = CLICK_RANKER,
) -> tuple[Ranker, DataFrame]:
    """Train with the learning rate set by ``scheduler``, which steps once per pass on the held-out AUC.

    Returns the final ranker and the history of ``pass_no``, ``auc`` and ``next_rate``.
    """
    trainer = RankerTrainer(samples, "impression_id", design, training)
    eval_df = materialize(eval_df)
    history = []
    for pass_no in range(1, passes + 1):
        ranker = trainer.advance(rate=scheduler.rate)
        auc = pointwise_metrics(ranker, eval_df, _PLATEAU_THRESHOLDS)["auc"]
        history.append((pass_no, auc, scheduler.observe(pass_no, auc)))
        logger.info("pass %d: held-out AUC %s, next rate %g", *history[-1])
    schema = "pass_no int, auc double, next_rate double"
    return trainer.state.ranker(), samples.sparkSession.createDataFrame(history, schema)
