"""Tests for query plans on skewed data, where one hot key holds most rows."""

from pyspark.sql import functions as F
from nextshelf.operators.skew import lookup_join
from nextshelf.plans.samples import list_candidate_rows
from nextshelf.session import session_settings


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_spreads_duplicate_hot_key_rows_across_partitions(
    spark, tight_limits
):
    facts_df = spark.range(4000, numPartitions=20).selectExpr("least(id, 0) as item")
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        partition_ids_df = lookup_join(
            facts_df, spark.range(3).toDF("item"), ["item"]
        ).select(F.spark_partition_id().alias("task"))
        partition_sizes = [
            count for _, count in partition_ids_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 1200


def test_candidate_rows_plan_avoids_collect_list(spark, rough_dir):
    assert "collect_list" not in get_executed_plan(
        list_candidate_rows(spark, rough_dir)
    )
