"""Ranking metrics for lists in long format: ``list_id``, ``row_id``, ``score``, ``label``, ``weight``.

A negative label marks padding, which is treated as label 0 and ranks last. Score ties are broken
by ascending ``row_id``. Division by zero returns 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.columns import alias_columns
from nextshelf.functions.numeric import is_finite, safe_divide
from nextshelf.metrics.binary import has_label, list_auc, row_weight, size_weighted_auc
from nextshelf.metrics.cutoffs import LIST_CUTOFFS, per_cutoff, within
from nextshelf.operators.lists import list_groups
from nextshelf.operators.skew import SkewAwareGroups, lookup_join
from nextshelf.runtime import measure

Curve = Callable[[Column], Column]


def exponential_gain(label: Column) -> Column:
    return F.pow(F.lit(2.0), label) - 1.0


def log_discount(rank: Column) -> Column:
    return 1.0 / F.log2(rank + 1)


def model_order(is_valid: Column) -> list[Column]:
    return [F.when(is_valid, -F.col("score")).otherwise(math.inf), F.col("row_id")]


def with_global_aggregates(list_stats: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates as constant columns, evaluating the input only once."""
    measured = measure(list_stats, **aggregates)
    return measured.frame.withColumns(
        {name: F.lit(value).cast("double") for name, value in measured.stats.items()}
    )


def with_fallback_weight(list_stats: DataFrame) -> DataFrame:
    """Fill null ``list_weight`` values with the mean of the non-null weights, or 0 if there are none."""
    filled_weight = F.coalesce("list_weight", "_mean_weight", F.lit(0.0))
    return (
        with_global_aggregates(list_stats, _mean_weight=F.avg("list_weight"))
        .withColumn("list_weight", filled_weight)
        .drop("_mean_weight")
    )


def _with_ranks(rows: DataFrame, ideal: bool = False) -> DataFrame:
    """Add ``rank``, ``relevant``, the cumulative relevant count ``found`` and, optionally, ``ideal_rank``."""
    labelled = rows.filter(is_finite("score") & is_finite("label")).select(
        "list_id",
        "row_id",
        "score",
        (F.col("label") >= 0).alias("is_real"),
        F.greatest("label", F.lit(0.0)).alias("label"),
        (F.col("label") >= 1).cast("int").alias("relevant"),
        row_weight().alias("weight"),
    )
    groups = list_groups(labelled)
    ranked = groups.running(
        labelled, model_order(F.col("is_real")), rank=F.lit(1), found=F.col("relevant")
    )
    return (
        groups.numbered(
            ranked, [-F.col("weight") * F.col("label"), "row_id"], "ideal_rank"
        )
        if ideal
        else ranked
    )


def _mean_weight_by(relevance: Column) -> Column:
    return F.try_divide(F.sum(F.col("weight") * relevance), F.sum(relevance))


def _relevance_measures() -> Callable[[int], dict[str, Column]]:
    relevant, rank = F.col("relevant"), F.col("rank")
    reciprocal_rank = relevant / rank
    weighted_relevance = F.col("weight") * relevant
    weighted_precision = weighted_relevance * F.col("found") / rank
    return lambda k: {
        "reciprocal_rank": F.max(within(k, reciprocal_rank)),
        "precision": F.avg(within(k, relevant)),
        "average_precision": safe_divide(
            F.sum(within(k, weighted_precision)), F.sum(within(k, weighted_relevance))
        ),
    }


def _with_gains(ranked: DataFrame, gain: Curve, discount: Curve) -> DataFrame:
    weighted_gain = F.col("weight") * F.col("gain")
    return ranked.withColumn("gain", gain(F.col("label"))).withColumns(
        {
            "earned": weighted_gain * discount(F.col("rank")),
            "ideal": weighted_gain * discount(F.col("ideal_rank")),
        }
    )


def _gain_measures(k: int) -> dict[str, Column]:
    weighted_dcg = F.sum(within(k, F.col("earned")))
    return {
        "earned": weighted_dcg,
        "ndcg": safe_divide(
            weighted_dcg, F.sum(within(k, F.col("ideal"), "ideal_rank"))
        ),
    }


def relevance_metrics(
    rows: DataFrame, cutoffs: Sequence[int] = LIST_CUTOFFS
) -> DataFrame:
    """Compute ``reciprocal_rank``, ``precision`` and ``average_precision`` per list and ``k``.

    A row is relevant if its label is at least 1. Average precision is a weighted mean over only
    the relevant rows in the top ``k``.
    """
    list_stats = (
        _with_ranks(rows)
        .groupBy("list_id")
        .agg(per_cutoff(cutoffs, _relevance_measures()).alias("measures"))
    )
    return list_stats.select("list_id", F.inline("measures"))


def dcg_metrics(
    rows: DataFrame,
    cutoffs: Sequence[int] = LIST_CUTOFFS,
    gain: Curve = exponential_gain,
    discount: Curve = log_discount,
) -> DataFrame:
    """Compute ``list_weight``, ``dcg`` and ``ndcg`` per list and ``k``.

    ``dcg`` is divided by the list weight, which is the gain-weighted mean of the row weights. The
    ideal ranking sorts by ``weight * label``, so ``ndcg`` can exceed 1 with non-uniform weights.
    """
    list_stats = (
        _with_gains(_with_ranks(rows, ideal=True), gain, discount)
        .groupBy("list_id")
        .agg(
            _mean_weight_by(F.col("gain")).alias("list_weight"),
            per_cutoff(cutoffs, _gain_measures).alias("measures"),
        )
    )
    cutoff_stats = with_fallback_weight(list_stats).select(
        "list_id", "list_weight", F.inline("measures")
    )
    return cutoff_stats.select(
        "list_id",
        "k",
        "list_weight",
        safe_divide("earned", "list_weight").alias("dcg"),
        "ndcg",
    )


def ranking_summary(
    rows: DataFrame,
    cutoffs: Sequence[int] = LIST_CUTOFFS,
    gain: Curve = exponential_gain,
    discount: Curve = log_discount,
) -> DataFrame:
    """Compute ``ndcg``, ``mrr``, ``precision``, ``map`` and ``dcg`` for each ``k`` as weighted means over lists."""
    relevance_aggregates = _relevance_measures()
    list_stats = (
        _with_gains(_with_ranks(rows, ideal=True), gain, discount)
        .groupBy("list_id")
        .agg(
            _mean_weight_by(F.col("gain")).alias("by_gain"),
            _mean_weight_by(F.col("relevant")).alias("by_relevance"),
            per_cutoff(
                cutoffs, lambda k: _gain_measures(k) | relevance_aggregates(k)
            ).alias("measures"),
        )
    )

    def weighted_mean(weighted_value: Column, weight_col: str) -> Column:
        # Lists with a null weight fall back to the mean weight, and all their metrics are 0.
        return safe_divide(F.sum(weighted_value), F.avg(weight_col) * F.count("*"))

    means = alias_columns(
        ndcg=weighted_mean(F.col("by_gain") * F.col("ndcg"), "by_gain"),
        mrr=weighted_mean(
            F.col("by_relevance") * F.col("reciprocal_rank"), "by_relevance"
        ),
        precision=weighted_mean(
            F.col("by_relevance") * F.col("precision"), "by_relevance"
        ),
        map=weighted_mean(
            F.col("by_relevance") * F.col("average_precision"), "by_relevance"
        ),
        dcg=weighted_mean(F.col("earned"), "by_gain"),
    )
    summary = (
        list_stats.select("by_gain", "by_relevance", F.inline("measures"))
        .groupBy("k")
        .agg(*means)
    )
    all_cutoffs = rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(cutoffs))).alias("k")
    )
    return all_cutoffs.join(F.broadcast(summary), "k", "left").fillna(0.0)


def relevance_position(rows: DataFrame) -> DataFrame:
    """Compute the mean rank weighted by ``label * weight``: ``list_position`` per list, ``pooled_position`` overall."""
    weighted_relevance = F.col("label") * F.col("weight")
    list_stats = (
        _with_ranks(rows)
        .groupBy("list_id")
        .agg(
            *alias_columns(
                relevance_mass=F.sum(weighted_relevance),
                moment=F.sum(F.col("rank") * weighted_relevance),
            )
        )
    )
    pooled = with_global_aggregates(
        list_stats,
        pooled_position=safe_divide(F.sum("moment"), F.sum("relevance_mass")),
    )
    position = safe_divide("moment", "relevance_mass").alias("list_position")
    return pooled.select("list_id", "relevance_mass", position, "pooled_position")


def grouped_auc(rows: DataFrame) -> DataFrame:
    """Return the ``list_auc`` results with ``grouped_auc``, the mean AUC weighted by list size."""
    return with_global_aggregates(list_auc(rows), grouped_auc=size_weighted_auc())


def softmax_losses(rows: DataFrame, raw_targets: bool = False) -> DataFrame:
    """Compute each list's ``row_count`` and softmax cross-entropy ``loss``, with the softmax of the labels as targets.

    With ``raw_targets`` the unnormalised labels are the targets, so the loss scales with a list's total relevance.
    """
    rows = rows.filter(has_label() & is_finite("score"))
    rows_with_max = list_groups(rows).totals(
        rows, top_score=F.max("score"), top_label=F.max("label")
    )
    score_gap = F.col("top_score") - F.col("score")
    target = (
        F.col("label") if raw_targets else F.exp(F.col("label") - F.col("top_label"))
    )
    unnormalised_loss = F.sum(target) * F.log(F.sum(F.exp(-score_gap))) + F.sum(
        target * score_gap
    )
    loss = unnormalised_loss if raw_targets else unnormalised_loss / F.sum(target)
    return rows_with_max.groupBy("list_id").agg(
        F.count("*").alias("row_count"), loss.alias("loss")
    )


def pair_accuracy(rows: DataFrame) -> DataFrame:
    """Compute the weighted fraction of pairs with different labels whose scores are strictly concordant.

    Returns ``pair_weight`` and ``accuracy`` per list, and ``pooled_accuracy``. Pairs are counted
    without a self-join. Distinct labels are indexed in sorted order, and any two indices have
    exactly one most significant differing bit. So for each bit, among rows that share all higher
    bits, every row with the bit set has a higher label than every row without it, and a running
    count in score order gives the number of those rows that also have a lower score.
    """
    rows = rows.filter(has_label() & is_finite("score"))
    labels = measure(rows.select("label").distinct())
    label_indices = measure(
        SkewAwareGroups(labels, [], ["label"]).numbered(
            labels.frame, ["label"], "grade", start=0
        )
    )
    num_bits = max(1, (label_indices.rows - 1).bit_length())
    group_keys = ["list_id", "bit", "higher_bits"]
    exploded = (
        lookup_join(rows, label_indices, ["label"])
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(num_bits - 1))))
        .withColumn("higher_bits", F.expr("shiftright(grade, bit + 1)"))
        .select(
            *group_keys,
            "row_id",
            "score",
            F.getbit("grade", "bit").alias("upper"),
            row_weight().alias("weight"),
        )
    )
    is_lower = 1 - F.col("upper")
    upper_weight = F.col("upper") * F.col("weight")
    # Rows with the higher label sort first at equal scores, so ties are not counted as concordant.
    running_counts = SkewAwareGroups(exploded, group_keys, ["row_id"]).running(
        exploded, ["score", is_lower, "row_id"], beaten=is_lower
    )
    list_stats = (
        running_counts.groupBy(*group_keys)
        .agg(
            (F.sum(upper_weight) * F.sum(is_lower)).alias("pair_weight"),
            F.sum(upper_weight * F.col("beaten")).alias("correct"),
        )
        .groupBy("list_id")
        .agg(
            F.sum("pair_weight").alias("pair_weight"), F.sum("correct").alias("correct")
        )
    )
    pooled = with_global_aggregates(
        list_stats, pooled_accuracy=safe_divide(F.sum("correct"), F.sum("pair_weight"))
    )
    return pooled.select(
        "list_id",
        "pair_weight",
        safe_divide("correct", "pair_weight").alias("accuracy"),
        "pooled_accuracy",
    )
