"""Diversity metrics for ranked lists in long format, where each row has a ``subtopics`` array.

Each array index is a subtopic, which is covered if its value is at least 1. Negative, null and
non-finite entries are padding, and rows that contain only padding rank last.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.numeric import is_finite, safe_divide
from nextshelf.metrics.binary import row_weight
from nextshelf.metrics.cutoffs import LIST_CUTOFFS, per_cutoff, within
from nextshelf.metrics.ranking import log_discount, model_order, with_fallback_weight
from nextshelf.operators.lists import list_groups
from nextshelf.operators.skew import SkewAwareGroups


def _entries(rows: DataFrame) -> DataFrame:
    """Explode ``subtopics`` to one row per positive, finite ``entry``. Rows with none are kept, with nulls."""
    indexed = F.transform(
        "subtopics",
        lambda entry, index: F.struct(index.alias("subtopic"), entry.alias("entry")),
    )
    positive = F.filter(
        indexed, lambda pair: (pair["entry"] > 0) & (pair["entry"] < math.inf)
    )
    exploded = rows.select("*", F.posexplode_outer(positive).alias("entry_no", "pair"))
    return exploded.select(
        *(name for name in rows.columns if name != "subtopics"), "entry_no", "pair.*"
    )


def _filter_finite_scores(rows: DataFrame) -> DataFrame:
    return rows.filter(is_finite("score"))


def _with_rank(rows: DataFrame) -> DataFrame:
    is_valid = F.exists("subtopics", lambda entry: (entry >= 0) & (entry < math.inf))
    return list_groups(rows).numbered(rows, model_order(is_valid), "rank")


def intent_aware_precision(
    rows: DataFrame, cutoffs: Sequence[int] = LIST_CUTOFFS
) -> DataFrame:
    """Compute precision per list and ``k``, averaged over the ``subtopic_count`` subtopics the list covers."""
    covers_subtopic = F.col("entry") >= 1

    def count_aggregates(k: int) -> dict[str, Column]:
        return {
            "covering": F.count_if(within(k, covers_subtopic)),
            "shown": F.max(within(k, F.col("rank"))),
        }

    list_stats = (
        _entries(_with_rank(_filter_finite_scores(rows)))
        .groupBy("list_id")
        .agg(
            F.size(F.collect_set(F.when(covers_subtopic, F.col("subtopic")))).alias(
                "subtopic_count"
            ),
            per_cutoff(cutoffs, count_aggregates).alias("counts"),
        )
    )
    precision = safe_divide("covering", F.col("shown") * F.col("subtopic_count"))
    cutoff_stats = list_stats.select("list_id", "subtopic_count", F.inline("counts"))
    return cutoff_stats.select(
        "list_id", "k", "subtopic_count", precision.alias("precision_ia")
    )


def alpha_dcg(
    rows: DataFrame, cutoffs: Sequence[int] = LIST_CUTOFFS, alpha: float = 0.5
) -> DataFrame:
    """Compute alpha-DCG per list and ``k``, scaling a subtopic's gain by ``1 - alpha`` for each earlier occurrence.

    ``alpha_dcg`` is divided by ``list_weight``, the mean weight of rows that cover at least one subtopic.
    """
    if not 0 <= alpha <= 1:
        raise ValueError(f"alpha must lie between 0 and 1, not {alpha}")
    rows = _filter_finite_scores(rows).withColumns(
        {"weight": row_weight(), "covers": F.exists("subtopics", _covers_subtopic)}
    )
    subtopic_groups = SkewAwareGroups(
        _entries(rows), ["list_id", "subtopic"], ["row_id"]
    )
    entries = subtopic_groups.running(
        _entries(_with_rank(rows)), ["rank"], coverage=F.col("entry")
    )
    novelty = F.pow(F.lit(1.0 - alpha), F.col("coverage") - F.col("entry"))
    discounted_gain = F.zeroifnull(
        F.col("weight") * F.col("entry") * novelty * log_discount(F.col("rank"))
    )
    list_stats = (
        entries.withColumn("earned", discounted_gain)
        .groupBy("list_id")
        .agg(
            F.avg(
                F.when(F.col("covers") & (F.col("entry_no") == 0), F.col("weight"))
            ).alias("list_weight"),
            per_cutoff(
                cutoffs, lambda k: {"earned": F.sum(within(k, F.col("earned")))}
            ).alias("sums"),
        )
    )
    cutoff_stats = with_fallback_weight(list_stats).select(
        "list_id", "list_weight", F.inline("sums")
    )
    return cutoff_stats.select(
        "list_id",
        "k",
        "list_weight",
        safe_divide("earned", "list_weight").alias("alpha_dcg"),
    )


def diversity_summary(
    rows: DataFrame, cutoffs: Sequence[int] = LIST_CUTOFFS, alpha: float = 0.5
) -> DataFrame:
    """Average ``precision_ia`` and ``alpha_dcg`` over all lists for each ``k``, weighted by ``list_weight``."""
    list_metrics = alpha_dcg(rows, cutoffs, alpha).join(
        intent_aware_precision(rows, cutoffs), ["list_id", "k"]
    )
    weight = F.col("list_weight")
    means = [
        safe_divide(F.sum(weight * F.col(name)), F.sum(weight)).alias(name)
        for name in ("precision_ia", "alpha_dcg")
    ]
    return list_metrics.groupBy("k").agg(*means)


def _covers_subtopic(entry: Column) -> Column:
    return (entry >= 1) & (entry < math.inf)
