"""Per-group and global top-N selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextshelf.functions.columns import ColumnOrName
from nextshelf.operators.skew import SkewAwareGroups, lookup_join


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per group by ascending ``order_by``, with a 1-based row number in ``rank_col``."""
    _require_positive(n)
    # Up to this threshold, Spark applies the group limit before the shuffle, so hot keys do not cause skew.
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked_df = SkewAwareGroups(df, keys, None).numbered(df, order_by, rank_col)
    return ranked_df.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def top_n_with_ties(
    df: DataFrame, groups: SkewAwareGroups, score: Column, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group by descending ``score``, including ties, with SQL rank in ``rank_col``."""
    _require_positive(n)
    if not groups.skewed:
        score_window = Window.partitionBy(*groups.keys).orderBy(score.desc())
        return df.withColumn(rank_col, F.rank().over(score_window)).filter(
            F.col(rank_col) <= n
        )
    # The number of ties is unbounded, so rank only the top scores and join the ranks back to the rows.
    join_keys = [*groups.keys, "_score"]
    scored_df = df.withColumn("_score", score)
    top_scores_df = top_n_per_group(
        scored_df.select(*join_keys), groups.keys, [-F.col("_score")], n, rank_col
    )
    ranks_df = top_scores_df.groupBy(*join_keys).agg(F.min(rank_col).alias(rank_col))
    return lookup_join(scored_df, ranks_df, join_keys).select(*df.columns, rank_col)


def global_top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows overall by ascending ``order_by``, with a 1-based row number in ``rank_col``."""
    _require_positive(n)
    top_df = df.orderBy(*order_by).limit(n)
    entries = F.collect_list(
        F.struct(F.struct(*order_by).alias("order"), F.struct(*df.columns).alias("row"))
    )
    exploded_df = top_df.agg(F.sort_array(entries).alias("entries")).select(
        F.posexplode("entries.row")
    )
    return exploded_df.select("col.*", (F.col("pos") + 1).alias(rank_col))


def _require_positive(n: int) -> None:
    if n < 1:
        raise ValueError(f"the number of rows to keep must be at least 1, not {n}")
