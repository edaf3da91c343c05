"""Load the standard tables from a data directory into the schemas that the operators expect."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions.text import COMMA, split_items
from nextshelf.operators.embeddings import filter_valid_embeddings
from nextshelf.operators.samples import build_click_samples
from nextshelf.runtime import materialize, repartition_scan
from nextshelf.sources.bags import feature_index, vectorize_bags
from nextshelf.sources.tables import load

# Dimension of the pretrained item embeddings.
DIMENSION = 32
# Train/holdout cutoff: models are trained on earlier events and evaluated on the rest.
HOLDOUT_FROM = datetime(2022, 1, 27, tzinfo=UTC)


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "baskets").select(
        split_items("item_text").alias("items")
    )


def sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_sequences_df = repartition_scan(
        load(spark, data_dir, "item_sequences"), "user_id"
    )
    return raw_sequences_df.select(
        "user_id", split_items("item_ids", COMMA).alias("items")
    )


def load_item_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_embeddings(load(spark, data_dir, "item_vectors"), DIMENSION)


def load_member_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's ``id``, ``cohort`` and sparse ``vector``, materialized to avoid recomputation."""
    members_df = repartition_scan(load(spark, data_dir, "member_bags"), "member_id")
    bags_df = members_df.select(
        F.col("member_id").alias("id"), "cohort", F.col("attributes").alias("bag")
    )
    return materialize(
        vectorize_bags(bags_df, feature_index(load(spark, data_dir, "feature_list")))
    )


def impressions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load deduplicated impressions with ``impression_id`` and the given columns."""
    return (
        load(spark, data_dir, "impressions")
        .select("impression_id", *columns)
        .distinct()
    )


def load_train_holdout_samples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training and holdout click samples, split at ``HOLDOUT_FROM``."""
    impressions_df = load(spark, data_dir, "impressions")
    is_train = F.col("shown_at") < HOLDOUT_FROM
    return build_click_samples(impressions_df.filter(is_train)), build_click_samples(
        impressions_df.filter(~is_train)
    )


BASKET_ITEMS_SQL = r"""
basket_items AS (
  SELECT DISTINCT basket_id, item
  FROM (SELECT basket_id, unnest(regexp_extract_all(item_text, '[^ \t\n\v\f\r]+')) AS item FROM baskets))"""

EVENTS_SQL = """
placed_events AS (
  SELECT DISTINCT * FROM behaviour_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL)"""

EDGES_SQL = """
edges AS (
  SELECT item1, item2, max(score) AS score FROM i2i_edges
  WHERE item1 IS NOT NULL AND item2 IS NOT NULL AND isfinite(score) GROUP BY ALL)"""

TOKENS_SQL = """
tokens AS (
  SELECT * FROM (
    SELECT user_id, unnest(pieces) AS item_id, generate_subscripts(pieces, 1) AS position
    FROM (SELECT user_id, string_split(item_ids, ',') AS pieces FROM item_sequences))
  WHERE item_id <> '')"""

ITEM_EMBEDDINGS_SQL = """
vectors AS (
  SELECT *, embedding::DOUBLE[] AS v, sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm
  FROM (SELECT * FROM item_vectors
        WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32))"""

MEMBER_COORDINATES_SQL = """
coordinates AS (
  SELECT member_id, idx, arg_max(entry.value, position) AS x
  FROM (SELECT member_id, unnest(attributes) AS entry, generate_subscripts(attributes, 1) AS position FROM member_bags)
  JOIN (SELECT line, max(line_no) AS idx FROM feature_list GROUP BY line) ON line = entry.name || chr(9) || entry.term
  WHERE isfinite(entry.value) GROUP BY member_id, idx HAVING x <> 0)"""

SAMPLES_SQL = """
samples AS (
  SELECT DISTINCT *, (relevance > 0)::BIGINT AS label,
         coalesce(list_filter(click_history, lambda x: x IS NOT NULL), []) AS clicks
  FROM impressions WHERE item_id IS NOT NULL AND relevance >= 0)"""
