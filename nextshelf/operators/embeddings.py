"""Lookup, pooling and similarity search over a table with one ``embedding`` per unique ``item_id``."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from nextshelf.functions import arrow, encoders
from nextshelf.functions.draws import shuffle_key, uniform_vector
from nextshelf.functions.numeric import DECIMALS, round_decimals
from nextshelf.functions.vectors import cosine, is_complete, is_nonzero
from nextshelf.neighbours.approximate import lsh_knn_join
from nextshelf.neighbours.exact import knn_join, query_literal
from nextshelf.neighbours.families import SignProjection
from nextshelf.operators.blocks import map_with_lookup
from nextshelf.operators.corpus import sequence_key
from nextshelf.operators.skew import lookup_join
from nextshelf.operators.top import global_top_n

# The published approximate neighbour tables downsample oversized buckets to this size.
PUBLISHED_BUCKET_LIMIT = 50_000


def filter_valid_embeddings(embeddings: DataFrame, dimension: int) -> DataFrame:
    """Return the rows whose embedding has exactly ``dimension`` finite values."""
    return embeddings.filter(is_complete("embedding", dimension))


def as_vectors(embeddings: DataFrame) -> DataFrame:
    """Rename the columns to match the neighbour search schema."""
    return embeddings.withColumnsRenamed({"item_id": "id", "embedding": "vector"})


@dataclass(frozen=True)
class HashedEmbeddingTable:
    """Hashed embeddings for any number of ids. ``rows`` has a ``vector`` for every ``key`` below ``buckets``."""

    rows: DataFrame
    buckets: int

    @classmethod
    def random(
        cls,
        spark: SparkSession,
        buckets: int,
        dimension: int | None = None,
        seed: int = 0,
    ) -> HashedEmbeddingTable:
        """Create a table with Glorot uniform initialization. The default dimension depends on the bucket count."""
        dimension = dimension or encoders.default_dimension(buckets)
        keys = spark.range(buckets).select(
            F.col("id").alias("key"), shuffle_key("table", seed, "id").alias("source")
        )
        vector = uniform_vector(
            dimension, encoders.glorot_bound(buckets, dimension), "source"
        )
        return cls(keys.select("key", vector.alias("vector")), buckets)

    def look_up(
        self, df: DataFrame, item_col: str, history_col: str, *passthrough_cols: str
    ) -> DataFrame:
        """Embed a candidate item and its history using the same table, so that their vectors are comparable.

        Returns ``passthrough_cols`` plus ``item_bucket``, ``item_vector``, ``history_length`` and
        ``history_vectors``. Histories remain arrays in their original order; null entries are dropped.
        """
        entries = F.transform(
            encoders.non_null_entries(history_col),
            lambda entry: encoders.hash_bucket(entry, self.buckets),
        )
        bucket = encoders.hash_bucket(item_col, self.buckets)
        hashed = df.select(
            *passthrough_cols, bucket.alias("item_bucket"), entries.alias("_history")
        )
        vector_type = self.rows.schema["vector"].dataType
        new_fields = {
            "item_vector": vector_type,
            "history_length": IntegerType(),
            "history_vectors": ArrayType(vector_type),
        }
        schema = StructType(
            [
                *hashed.schema[:-1],
                *(StructField(name, dtype) for name, dtype in new_fields.items()),
            ]
        )
        return map_with_lookup(
            hashed,
            F.array_append("_history", F.col("item_bucket")),
            self.rows,
            _lookup_embeddings,
            schema,
        )


def _lookup_embeddings(batch: pa.Table, rows: pa.Table) -> pa.Table:
    def lookup_vectors(keys: arrow.ArrowColumn) -> pa.Array:
        indices = arrow.lookup_indices(keys, rows["key"])
        return arrow.as_contiguous_array(rows["vector"]).take(
            pa.array(indices, mask=indices < 0)
        )

    lengths, entries = arrow.unnest(batch["_history"])
    return (
        batch.drop_columns("_history")
        .append_column("item_vector", lookup_vectors(batch["item_bucket"]))
        .append_column("history_length", pa.array(lengths, pa.int32()))
        .append_column("history_vectors", arrow.nest(lengths, lookup_vectors(entries)))
    )


def attach_pretrained(
    df: DataFrame, embeddings: DataFrame, order_col: str, on_unknown: str = "first"
) -> DataFrame:
    """Add the ``embedding`` of each row's ``item_id`` and a ``known`` flag.

    Unknown items fall back to the 'first' embedding by ``order_col`` or a 'zero' vector, per ``on_unknown``.
    """
    if on_unknown not in ("first", "zero"):
        raise ValueError(
            f"unknown items get the 'first' or a 'zero' vector, not {on_unknown!r}"
        )
    default = (
        F.col("embedding")
        if on_unknown == "first"
        else F.transform("embedding", lambda value: value - value)
    )
    fallback = (
        embeddings.orderBy(order_col, "item_id").limit(1).select(default).scalar()
    )
    joined = lookup_join(
        df, embeddings.select("item_id", "embedding"), ["item_id"], "left"
    )
    return joined.select(
        *df.columns,
        F.col("embedding").isNotNull().alias("known"),
        F.coalesce("embedding", fallback).alias("embedding"),
    )


def embed_sequences(
    sequences: DataFrame, embeddings: DataFrame, dimension: int
) -> DataFrame:
    """Compute ``token_count``, ``known_count`` and the mean-pooled ``embedding`` of each row's ``items``.

    Unknown items count in the mean as zero vectors, so a sequence of mostly unknown items
    gets a vector with a small norm.
    """
    key = sequence_key(sequences)
    tokens = sequences.select(*key, F.explode_outer("items").alias("item_id"))
    sum_exprs = ", ".join(
        f"sum(embedding[{position}])" for position in range(dimension)
    )
    summed = (
        lookup_join(
            tokens, embeddings.select("item_id", "embedding"), ["item_id"], "left"
        )
        .groupBy(*key)
        .agg(
            F.count("item_id").cast("int").alias("token_count"),
            F.count("embedding").cast("int").alias("known_count"),
            F.expr(f"array({sum_exprs})").alias("embedding"),
        )
    )
    return summed.withColumn(
        "embedding",
        F.transform(
            "embedding",
            lambda total: F.zeroifnull(total) / F.greatest("token_count", F.lit(1)),
        ),
    )


def similar_to_vector(
    embeddings: DataFrame, vector: Sequence[float], k: int
) -> DataFrame:
    """Return ``item_id``, ``similarity`` and ``place`` of the top ``k`` items by signed cosine. Zero vectors score 0."""
    similarity = round_decimals(
        F.zeroifnull(cosine(F.col("embedding"), query_literal(vector)))
    )
    scored = embeddings.select("item_id", similarity.alias("similarity"))
    return global_top_n(scored, [-F.col("similarity"), "item_id"], k)


def similar_to_item(embeddings: DataFrame, item_id: str, k: int) -> DataFrame:
    """Run ``similar_to_vector`` on an item's embedding, excluding the item itself."""
    row = embeddings.filter(F.col("item_id") == item_id).select("embedding").first()
    if row is None:
        raise KeyError(f"item {item_id!r} has no vector")
    return similar_to_vector(
        embeddings.filter(F.col("item_id") != item_id), row["embedding"], k
    )


def _as_similarities(neighbours: DataFrame) -> DataFrame:
    scale = float(10**DECIMALS)
    similarity = F.rint((1.0 - F.col("distance")) * scale) / scale
    return neighbours.select(
        F.col("id").alias("item1"),
        F.col("candidate_id").alias("item2"),
        similarity.alias("sim"),
    )


def nearest_items(embeddings: DataFrame, top_n: int = 100) -> DataFrame:
    """Return ``item1``, ``item2`` and ``sim`` for each item's exact ``top_n`` neighbours by absolute cosine."""
    return _as_similarities(knn_join(as_vectors(embeddings), None, top_n, "cosine"))


def approximate_nearest_items(
    embeddings: DataFrame,
    top_n: int = 100,
    num_hashes: int = 200,
    band_length: int | None = None,
    bucket_limit: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Like ``nearest_items``, but only compares items that share an LSH bucket.

    Bands default to ``floor(ln(item count))`` bits, so the bucket count grows with the catalogue.
    """
    if band_length is None:
        band_length = max(
            1, int(math.log(max(embeddings.filter(is_nonzero("embedding")).count(), 1)))
        )
    family = SignProjection(num_hashes, band_length, seed)
    neighbours = lsh_knn_join(
        as_vectors(embeddings), None, top_n, family, bucket_limit, sample_buckets=True
    )
    return _as_similarities(neighbours)
