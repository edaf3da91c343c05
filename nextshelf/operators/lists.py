"""Operations on lists in long format: one row per entry, with a ``list_id`` and a unique ``row_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.draws import shuffle_key
from nextshelf.functions.numeric import is_finite
from nextshelf.operators.skew import SkewAwareGroups, lookup_join
from nextshelf.runtime import materialize


def list_groups(df: DataFrame) -> SkewAwareGroups:
    return SkewAwareGroups(df, ["list_id"], ["row_id"])


def rank_lists(df: DataFrame, top_n: int | None = None, seed: int = 0) -> DataFrame:
    """Rank each list's rows with a finite ``score`` from 1, highest first, optionally keeping only the ``top_n``.

    ``list_rank`` breaks ties by ``row_id``. ``shuffled_rank`` breaks them randomly, so that a
    model with constant scores gets no credit for the input order.
    """
    df = df.filter(is_finite("score"))
    groups = list_groups(df)
    score_desc = -F.col("score")
    ranked = groups.numbered(df, [score_desc, "row_id"], "list_rank")
    ranked = groups.numbered(
        ranked,
        [score_desc, shuffle_key("ties", seed, "row_id"), "row_id"],
        "shuffled_rank",
    )
    ranked = ranked.withColumns(
        {name: F.col(name).cast("int") for name in ("list_rank", "shuffled_rank")}
    )
    return ranked if top_n is None else ranked.filter(F.col("list_rank") <= top_n)


def pad_lists_circularly(df: DataFrame, is_valid: Column, seed: int = 0) -> DataFrame:
    """Move valid entries to the front of each list and pad the remaining positions by cycling through them.

    Returns one row per ``list_id`` and ``place``. ``is_real`` marks the first cycle, ``ordered_row_id``
    preserves the entry order and ``shuffled_row_id`` permutes it. A list with no valid entries
    repeats its first row.
    """
    df = df.select(
        "list_id", "row_id", F.coalesce(is_valid, F.lit(False)).alias("valid")
    )
    groups = list_groups(df)
    # Valid entries take positions 0 to valid_count - 1 in both orderings; invalid entries follow by row_id.
    random_key = F.when(F.col("valid"), shuffle_key("fill", seed, "row_id")).otherwise(
        0
    )
    indexed = groups.totals(df, valid_count=F.count_if("valid"))
    indexed = groups.numbered(indexed, [~F.col("valid"), "row_id"], "place", start=0)
    indexed = materialize(
        groups.numbered(
            indexed, [~F.col("valid"), random_key, "row_id"], "shuffled_place", start=0
        )
    )

    cycle_entries = indexed.filter(F.col("valid") | (F.col("place") == 0))
    ordered = cycle_entries.select(
        "list_id", F.col("place").alias("turn"), F.col("row_id").alias("ordered_row_id")
    )
    shuffled = cycle_entries.select(
        "list_id",
        F.col("shuffled_place").alias("turn"),
        F.col("row_id").alias("shuffled_row_id"),
    )
    positions = indexed.select(
        "list_id",
        F.col("place").cast("int"),
        F.col("valid").alias("is_real"),
        (F.col("place") % F.greatest("valid_count", F.lit(1))).alias("turn"),
    )
    return lookup_join(
        positions, ordered.join(shuffled, ["list_id", "turn"]), ["list_id", "turn"]
    ).drop("turn")


def with_group_softmax(
    df: DataFrame, groups: SkewAwareGroups, logit_col: str, output_col: str
) -> DataFrame:
    """Add the softmax of ``logit_col`` within each group, subtracting the group maximum for numerical stability."""
    with_exp = groups.totals(df, _peak=F.max(logit_col)).withColumn(
        "_mass", F.exp(F.col(logit_col) - F.col("_peak"))
    )
    with_totals = groups.totals(with_exp, _total=F.sum("_mass"))
    return with_totals.select(
        *df.columns, (F.col("_mass") / F.col("_total")).alias(output_col)
    )
