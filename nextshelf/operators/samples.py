"""Build labelled samples, page-view lists, train/eval splits and training batches from impressions.

Rows that share an ``impression_id`` are duplicate deliveries of one impression and are counted once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.days import epoch_day
from nextshelf.functions.draws import shuffle_key, uniform, uniform_below
from nextshelf.operators.skew import SkewAwareGroups, collect_groups, lookup_join
from nextshelf.runtime import materialize

VIEWER_COLUMNS = ("user_id", "age", "gender", "device")
SAMPLE_COLUMNS = ("impression_id", "label", *VIEWER_COLUMNS, "item_id", "click_history")
# Columns shared by all entries of a list, and a mapping from each array column to its source impression column.
LIST_CONTEXT = (*VIEWER_COLUMNS, "click_history")
LIST_ARRAYS = {"item_ids": "item_id", "relevances": "relevance"}


def label_impressions(impressions: DataFrame) -> DataFrame:
    """Keep rows with an item and a known outcome, and add a binary ``label``. Supports streaming DataFrames."""
    valid_impressions = impressions.filter(
        F.col("item_id").isNotNull() & (F.col("relevance") >= 0)
    )
    return valid_impressions.withColumn("label", (F.col("relevance") > 0).cast("long"))


def build_click_samples(impressions: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per labelled impression, with ``SAMPLE_COLUMNS`` and ``extra_cols``."""
    return (
        label_impressions(impressions).select(*SAMPLE_COLUMNS, *extra_cols).distinct()
    )


def with_recent_clicks(samples: DataFrame, days: int = 7) -> DataFrame:
    """Add ``recent_clicks``: the user's daily click counts for the ``days`` UTC days before ``shown_at``, newest first.

    The sample's own day is excluded to prevent label leakage. Unknown users get all zeros.
    """
    if days < 1:
        raise ValueError(f"the number of days must be at least 1, not {days}")
    with_day = samples.withColumn("_day", epoch_day(F.unix_seconds("shown_at")))
    days_ago = F.col("ago")
    daily_clicks = (
        with_day.filter("label > 0 and user_id is not null")
        .groupBy("user_id", "_day")
        .count()
    )
    lagged_clicks = daily_clicks.withColumn(
        "ago", F.explode(F.sequence(F.lit(1), F.lit(days)))
    )
    counts = F.array(
        *(
            F.sum(F.when(days_ago == n, F.col("count")).otherwise(0))
            for n in range(1, days + 1)
        )
    )
    recent_clicks = lagged_clicks.groupBy(
        "user_id", (F.col("_day") + days_ago).alias("_day")
    ).agg(counts.alias("_counts"))
    joined = lookup_join(
        with_day, recent_clicks, ["user_id", "_day"], "left", row_key=["impression_id"]
    )
    return joined.select(
        *samples.columns,
        F.coalesce("_counts", F.lit([0] * days)).alias("recent_clicks"),
    )


def get_page_view_rows(impressions: DataFrame) -> DataFrame:
    """Return labelled rows that belong to a page view, without deduplicating them."""
    return label_impressions(impressions).filter(F.col("pv_id").isNotNull())


def _page_order() -> list[Column | str]:
    return [F.col("pos").isNull().alias("unplaced"), "pos", "impression_id"]


def collect_lists(
    df: DataFrame,
    keys: Sequence[str],
    context_cols: Sequence[str],
    array_cols: Mapping[str, str],
) -> DataFrame:
    """Group deduplicated impressions by ``keys`` into one row per list.

    Rows are ordered by ``pos`` (nulls last), then ``impression_id``. ``context_cols`` are taken
    from the first row, and ``array_cols`` maps each output array to its source column.
    """
    order_by = _page_order()
    arrays = {name: F.col(source) for name, source in array_cols.items()}
    return SkewAwareGroups(df, keys, ["impression_id"]).gathered(
        df, order_by, arrays, context_cols
    )


def build_lists(df: DataFrame, context_cols: Sequence[str] = LIST_CONTEXT) -> DataFrame:
    """Build one row of ``LIST_ARRAYS`` per page view. Lists without a click have no ranking signal and are dropped."""
    return collect_lists(df, ["pv_id"], context_cols, LIST_ARRAYS).filter(
        F.array_max("relevances") > 0
    )


def get_clicked_page_views(impressions: DataFrame) -> DataFrame:
    """Return the deduplicated rows of page views with a click, adding each page view's ``first_shown`` timestamp."""
    deduplicated = get_page_view_rows(impressions).distinct()
    with_aggregates = SkewAwareGroups(
        deduplicated, ["pv_id"], ["impression_id"]
    ).totals(deduplicated, first_shown=F.min("shown_at"), _best=F.max("relevance"))
    return with_aggregates.filter(F.col("_best") > 0).drop("_best")


def explode_lists(
    lists: DataFrame, array_cols: Mapping[str, str] = LIST_ARRAYS
) -> DataFrame:
    """Invert ``collect_lists``: return one row per entry, with its position as ``place`` and the context columns repeated."""
    context_cols = [name for name in lists.columns if name not in array_cols]
    entries = lists.select(
        *context_cols, F.posexplode(F.arrays_zip(*array_cols)).alias("place", "entry")
    )
    return entries.select(
        *context_cols,
        "place",
        *(F.col("entry")[name].alias(source) for name, source in array_cols.items()),
    )


def build_list_entries(df: DataFrame) -> DataFrame:
    """Return the equivalent of ``explode_lists(build_lists(df))`` without collecting a page view into one row."""
    groups = SkewAwareGroups(df, ["pv_id"], ["impression_id"])
    indexed = groups.numbered(df, _page_order(), "place", start=0)
    with_aggregates = groups.totals(
        materialize(indexed) if groups.skewed else indexed,
        _first=F.min_by(F.struct(*LIST_CONTEXT), "place"),
        _best=F.max("relevance"),
    )
    return with_aggregates.filter("_best > 0").select(
        "pv_id", "_first.*", F.col("place").cast("int"), *LIST_ARRAYS.values()
    )


def build_list_chunks(df: DataFrame, longest_part: int = 2000) -> DataFrame:
    """Build the same lists as ``build_lists``, split into consecutive chunks with their offset in ``first_place``.

    A client that reuses one ID can produce a page view far too large for a single record. Its chunks
    explode to the same entries as the full list, so chunk boundaries do not affect training.
    """
    entries = build_list_entries(df).withColumn(
        "first_place", F.col("place") - F.col("place") % longest_part
    )
    arrays = {name: F.col(source) for name, source in LIST_ARRAYS.items()}
    return collect_groups(
        entries, ["pv_id", "first_place"], ["place"], arrays, LIST_CONTEXT
    )


def split_last_day(
    samples: DataFrame,
    day_col: str,
    key_col: str,
    train_fraction: float = 0.7,
    seed: int = 0,
    last_day: str | None = None,
) -> DataFrame:
    """Add ``split``: 'eval' for a random fraction of the last day and 'train' for everything else.

    Evaluating on the newest data mirrors serving, and training on the rest of that day keeps
    the model fresh. Pass ``last_day`` if it is known, to avoid an extra scan.
    """
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"the training share must lie between 0 and 1, not {train_fraction}"
        )
    latest_day = (
        samples.agg(F.max(day_col)).scalar() if last_day is None else F.lit(last_day)
    )
    is_eval = (F.col(day_col) == latest_day) & (
        uniform("split", seed, key_col) >= train_fraction
    )
    return samples.withColumn("split", F.when(is_eval, "eval").otherwise("train"))


def assign_shard(shards: int, seed: int, *key_cols: str) -> Column:
    """Return a column that assigns each sample to exactly one shard."""
    if shards < 1:
        raise ValueError(f"the shard count must be at least 1, not {shards}")
    return uniform_below(shards, "shard", seed, *key_cols).cast("int")


def build_training_batches(
    samples: DataFrame,
    key_col: str,
    shards: int,
    batch_size: int = 512,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Repeat samples per ``epoch``, reshuffle each ``shard`` every epoch, and add ``batch_no`` and ``batch_place``."""
    if batch_size < 1 or epochs < 1:
        raise ValueError("the batch size and the number of epochs must be at least 1")
    repeated = samples.select(
        F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"),
        "*",
        assign_shard(shards, seed, key_col).alias("shard"),
    )
    order_by = [shuffle_key("epoch order", seed, "epoch", key_col), key_col]
    indexed = SkewAwareGroups(repeated, ["epoch", "shard"], [key_col]).numbered(
        repeated, order_by, "_position", start=0
    )
    return indexed.select(
        *repeated.columns,
        F.expr(f"_position div {batch_size}").alias("batch_no"),
        (F.col("_position") % batch_size).cast("int").alias("batch_place"),
    )
