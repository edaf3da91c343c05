"""Click-model metrics. A ``label`` above 0 is positive, 0 is negative, and anything else is ignored."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.columns import ColumnOrName, as_column, collect_sorted
from nextshelf.functions.numeric import clip, is_finite, softplus
from nextshelf.operators.skew import SkewAwareGroups

# Probabilities are clipped to [epsilon, 1 - epsilon] so a confident wrong prediction cannot make the loss infinite.
PROBABILITY_EPSILON = 1e-7


def has_label() -> Column:
    return (F.col("label") >= 0) & (F.col("label") < math.inf)


def row_weight() -> Column:
    """Return the ``weight`` column, defaulting to 1 where it is null, negative or non-finite."""
    return F.when(
        (F.col("weight") >= 0) & (F.col("weight") < math.inf), F.col("weight")
    ).otherwise(1.0)


def filter_valid_predictions(df: DataFrame) -> DataFrame:
    """Return the labelled rows whose ``prediction`` is in [0, 1]."""
    return df.filter(has_label() & F.col("prediction").between(0, 1))


def _class_weight_sums(weight: Column) -> list[Column]:
    is_positive = F.col("label") > 0
    return [
        F.sum(F.when(is_positive, weight).otherwise(0)).alias("positives"),
        F.sum(F.when(is_positive, 0).otherwise(weight)).alias("negatives"),
    ]


def threshold_histogram(
    df: DataFrame, thresholds: int, weight: Column | None = None, **extra_aggs: Column
) -> DataFrame:
    """Sum ``positives``, ``negatives`` and ``rows``, grouped by the first ``step`` whose threshold a prediction meets.

    Step ``i`` has the threshold ``(thresholds - i) / thresholds``, so the result has at most
    ``thresholds + 1`` rows regardless of input size. Also supports streaming DataFrames.
    """
    if thresholds < 1:
        raise ValueError(f"the threshold count must be at least 1, not {thresholds}")
    prediction = F.col("prediction")
    estimate = F.floor(prediction * thresholds)
    # Floating-point rounding can put the estimate off by one, so correct it against the actual thresholds.
    bucket = (
        estimate
        + ((estimate + 1) / thresholds <= prediction).cast("int")
        - (estimate / thresholds > prediction).cast("int")
    )
    return (
        filter_valid_predictions(df)
        .groupBy((thresholds - bucket).cast("int").alias("step"))
        .agg(
            *_class_weight_sums(F.lit(1) if weight is None else weight),
            F.count("*").alias("rows"),
            *(column.alias(name) for name, column in extra_aggs.items()),
        )
    )


def trapezoid_area() -> Column:
    """Aggregate a ``threshold_histogram`` into ROC AUC by the trapezoidal rule; null if either class is missing."""

    def add_trapezoid(acc: Column, step: Column) -> Column:
        area = acc["area"] + step["negatives"] * (acc["height"] + step["positives"] / 2)
        return F.struct(
            (acc["height"] + step["positives"]).alias("height"), area.alias("area")
        )

    initial = F.struct(F.lit(0.0).alias("height"), F.lit(0.0).alias("area"))
    area = F.aggregate(
        collect_sorted("step", "positives", "negatives"), initial, add_trapezoid
    )["area"]
    return F.try_divide(area, F.sum("positives").cast("double") * F.sum("negatives"))


def trapezoid_auc(histogram: DataFrame) -> DataFrame:
    """Return a single row with ``row_count``, ``positive_weight``, ``negative_weight`` and ``auc``."""
    return histogram.agg(
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.zeroifnull(F.sum("positives")).cast("double").alias("positive_weight"),
        F.zeroifnull(F.sum("negatives")).cast("double").alias("negative_weight"),
        trapezoid_area().alias("auc"),
    )


def roc_points(df: DataFrame, thresholds: int = 100) -> DataFrame:
    """Compute true and false positive counts and rates for ``prediction >= threshold`` at every ``step``."""

    def cumulative_count(name: str) -> Column:
        counts = F.filter("histogram", lambda entry: entry["step"] <= F.col("step"))[
            name
        ]
        return F.aggregate(
            counts, F.lit(0).cast("long"), lambda total, count: total + count
        )

    return (
        threshold_histogram(df, thresholds)
        .agg(
            collect_sorted("step", "positives", "negatives").alias("histogram"),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(thresholds))))
        .withColumns(
            {
                "true_positives": cumulative_count("positives"),
                "false_positives": cumulative_count("negatives"),
            }
        )
        .select(
            "step",
            ((thresholds - F.col("step")) / thresholds).alias("threshold"),
            "true_positives",
            "false_positives",
            F.try_divide("true_positives", "positives").alias("true_positive_rate"),
            F.try_divide("false_positives", "negatives").alias("false_positive_rate"),
        )
    )


def exact_auc(
    df: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and exact ``auc``, overall or per group. Tied pairs count as 0.5.

    Concordant pairs are counted without enumerating them, by multiplying the positives at each
    distinct score by the cumulative count of negatives.
    """
    counts = (
        df.filter(has_label() & is_finite(score_col))
        .groupBy(*group_cols, score_col)
        .agg(*_class_weight_sums(F.lit(1)))
    )
    cumulative = SkewAwareGroups(counts, group_cols, [score_col]).running(
        counts, [score_col], negatives_so_far=F.col("negatives")
    )
    concordant_pairs = F.sum(
        F.col("positives") * (F.col("negatives_so_far") - F.col("negatives") / 2)
    )
    return cumulative.groupBy(*group_cols).agg(
        F.zeroifnull(F.sum("positives")).alias("positives"),
        F.zeroifnull(F.sum("negatives")).alias("negatives"),
        F.try_divide(
            concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("auc"),
    )


def list_auc(df: DataFrame) -> DataFrame:
    """Compute ``row_count`` and the ``auc`` of ``score`` for every ``list_id`` that contains both classes."""
    auc_by_list = exact_auc(df, "score", ["list_id"]).filter(F.col("auc").isNotNull())
    return auc_by_list.select(
        "list_id", (F.col("positives") + F.col("negatives")).alias("row_count"), "auc"
    )


def size_weighted_auc() -> Column:
    """Aggregate ``list_auc`` into the group AUC (GAUC), weighted by row count."""
    return F.try_divide(F.sum(F.col("auc") * F.col("row_count")), F.sum("row_count"))


def logit_loss(logit: ColumnOrName) -> Column:
    """Compute per-row binary cross-entropy from a logit. The result is finite for any finite logit."""
    logit = as_column(logit)
    return softplus(F.when(F.col("label") > 0, -logit).otherwise(logit))


def probability_loss(probability: ColumnOrName) -> Column:
    clipped = clip(probability, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
    return -F.log(F.when(F.col("label") > 0, clipped).otherwise(1 - clipped))


def log_losses(df: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``log_loss`` per ``input_kind``.

    The 'logit' row uses the ``score`` column, and the 'probability' row uses ``prediction``.
    """
    losses = {
        "logit": F.when(is_finite("score"), logit_loss("score")),
        "probability": F.when(
            F.col("prediction").between(0, 1), probability_loss("prediction")
        ),
    }
    summaries = [
        F.struct(
            F.lit(kind).alias("input_kind"),
            F.count(loss).alias("row_count"),
            F.avg(loss).alias("log_loss"),
        )
        for kind, loss in losses.items()
    ]
    return (
        df.filter(has_label())
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
    )
