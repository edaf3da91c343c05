"""Skew-aware operators match plain windows and joins while spreading each hot key across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from nextshelf.operators.skew import SkewAwareGroups, collect_groups, lookup_join
from nextshelf.operators.top import top_n_per_group
from nextshelf.runtime import BROADCAST_BYTES, GROUP_ROWS, measure
from nextshelf.session import session_settings
from tests.compare import collect_sorted_tuples

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where key 0 and the null key each hold a third of the rows and `time` has many ties."""
    spark_conf = {
        GROUP_ROWS.key: "600",
        BROADCAST_BYTES.key: "0",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    key = F.expr("case id % 3 when 0 then 0 when 1 then null else id % 1000 end").alias(
        "key"
    )
    with session_settings(spark, spark_conf):
        yield spark.range(ROW_COUNT).select(
            "id", key, F.expr("nullif(xxhash64(id) % 5, 0)").alias("time")
        )


def assert_equal_without_skew(actual, expected):
    assert collect_sorted_tuples(
        actual.select(*expected.columns)
    ) == collect_sorted_tuples(expected)
    assert max(actual.rdd.glom().map(len).collect()) < ROW_COUNT / 8


def test_running_sums(skewed):
    window = Window.partitionBy("key").orderBy("time", "id")
    actual = SkewAwareGroups(skewed, ["key"], ["id"]).running(
        skewed, ["time", "id"], n=F.lit(1), total=F.col("id")
    )
    assert_equal_without_skew(
        actual,
        skewed.withColumns(
            {"n": F.row_number().over(window), "total": F.sum("id").over(window)}
        ),
    )


def test_global_row_numbers(skewed):
    actual = SkewAwareGroups(skewed, [], ["id"]).numbered(
        skewed, [-F.col("id")], "place"
    )
    assert_equal_without_skew(
        actual, skewed.withColumn("place", ROW_COUNT - F.col("id"))
    )


def test_lead_preserves_nulls(skewed):
    actual = SkewAwareGroups(skewed, ["key"], ["id"]).following(
        skewed, ["id"], F.col("time"), "next"
    )
    assert_equal_without_skew(
        actual,
        skewed.withColumn(
            "next", F.lead("time").over(Window.partitionBy("key").orderBy("id"))
        ),
    )


def test_group_totals(skewed):
    actual = SkewAwareGroups(skewed, ["key"], ["id"]).totals(
        skewed, rows=F.count("*"), last=F.max("id")
    )
    window = Window.partitionBy("key")
    assert_equal_without_skew(
        actual,
        skewed.withColumns(
            {"rows": F.count("*").over(window), "last": F.max("id").over(window)}
        ),
    )


def test_chunked_array_collection_preserves_order(skewed):
    args = [-F.col("id")], {"times": F.col("time")}, ["id"]
    actual = SkewAwareGroups(skewed, ["key"], ["id"]).gathered(skewed, *args)
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(
        collect_groups(skewed, ["key"], *args)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_joins(spark, skewed, how):
    lookup_df = spark.range(500).select(
        F.col("id").cast("int").alias("key"), (F.col("id") * 2).alias("twice")
    )
    assert_equal_without_skew(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_top_n_splits_hot_keys_for_large_n(skewed):
    expected = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    ).filter("place <= 5000")
    assert_equal_without_skew(
        top_n_per_group(skewed, ["key"], ["id"], 5000, "place"), expected
    )


def test_plan_uses_single_window_without_hot_keys(spark, capsys):
    df = spark.range(1000).withColumn("key", F.col("id") % 10)
    SkewAwareGroups(df, ["key"], ["id"]).numbered(df, ["id"], "place").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_broadcast_threshold_uses_measured_bytes_not_row_count(spark):
    narrow_df, wide_df = (
        spark.range(10).select(
            F.array(F.struct(F.repeat(F.lit("x"), size))).alias("nested")
        )
        for size in (1, 5000)
    )
    with session_settings(spark, {BROADCAST_BYTES.key: "10000"}):
        assert measure(narrow_df).fits_broadcast and not measure(wide_df).fits_broadcast
