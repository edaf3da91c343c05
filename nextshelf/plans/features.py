"""Ranker features derived from impressions: buckets, feature crosses and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions import encoders
from nextshelf.jobs.configured import CROSSED_RANKER, SLOTS
from nextshelf.operators.embeddings import HashedEmbeddingTable, attach_pretrained
from nextshelf.operators.samples import VIEWER_COLUMNS
from nextshelf.operators.slots import encode_features
from nextshelf.plans import inputs


def hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the categorical slots. An item maps to the same bucket in ``item_id`` and ``click_history``."""
    slot_names = {
        "user_bucket": "uid",
        "gender_bucket": "gender",
        "device_bucket": "device",
        "item_bucket": "item_id",
    }
    history_buckets = F.transform(
        "click_history",
        lambda item: encoders.hash_bucket(item, SLOTS["item_id"].buckets),
    )
    return inputs.impressions(
        spark, data_dir, "user_id", "gender", "device", "item_id", "click_history"
    ).select(
        "impression_id",
        *(
            encoders.hash_bucket(SLOTS[slot].source, SLOTS[slot].buckets).alias(name)
            for name, slot in slot_names.items()
        ),
        history_buckets.alias("history_buckets"),
    )


def bucketized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketize age by its configured boundaries and identity-encode page positions up to 19."""
    return inputs.impressions(spark, data_dir, "age", "pos").select(
        "impression_id",
        encoders.bucketize("age", SLOTS["age"].boundaries).alias("age_bucket"),
        encoders.identity_bucket("pos", 20).alias("pos_bucket"),
    )


def crossed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each feature cross of raw age, gender and device into 100 buckets."""
    crosses = CROSSED_RANKER.features().crosses
    buckets = [
        encoders.cross_bucket(cross.members, cross.buckets)
        .cast("int")
        .alias(cross.name)
        for cross in crosses
    ]
    return inputs.impressions(spark, data_dir, "age", "gender", "device").select(
        "impression_id", *buckets
    )


def shared_embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each impression's item and click history with a shared, randomly initialized 100 x 2 hashed table."""
    impressions_df = inputs.impressions(
        spark, data_dir, "item_id", "click_history"
    ).filter(F.col("item_id").isNotNull())
    embedding_table = HashedEmbeddingTable.random(spark, buckets=100, dimension=2)
    embedded_df = embedding_table.look_up(
        impressions_df, "item_id", "click_history", "impression_id"
    )
    return embedded_df.withColumn("item_bucket", F.col("item_bucket").cast("int"))


def pretrained_embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each impression's pretrained item embedding, falling back to the table's first row."""
    impressions_df = inputs.impressions(spark, data_dir, "item_id")
    return attach_pretrained(
        impressions_df, inputs.load_item_embeddings(spark, data_dir), "row_no"
    ).drop("item_id")


def slot_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each impression as a 72-dimensional vector using the crossed ranker's untrained embeddings."""
    impressions_df = inputs.impressions(spark, data_dir, *VIEWER_COLUMNS, "item_id")
    scalar_spec = CROSSED_RANKER.features().choose(
        ["uid", "age", "gender", "device", "item_id"]
    )
    return encode_features(impressions_df, scalar_spec, "impression_id")


AGE_AND_PLACE_BUCKETS_SQL = """
SELECT DISTINCT impression_id,
       len(list_filter([0, 18, 25, 36, 45, 55, 65, 80], lambda b: b <= coalesce(age, 0)))::INT AS age_bucket,
       if(pos BETWEEN 0 AND 19, pos, 0) AS pos_bucket
FROM impressions"""

PRETRAINED_EMBEDDINGS_SQL = f"""
WITH {inputs.ITEM_EMBEDDINGS_SQL}
SELECT impression_id, embedding IS NOT NULL AS known,
       coalesce(embedding, (SELECT embedding FROM vectors ORDER BY row_no LIMIT 1)) AS embedding
FROM (SELECT DISTINCT impression_id, item_id FROM impressions) LEFT JOIN vectors USING (item_id)"""
