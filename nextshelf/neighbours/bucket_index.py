"""A file-backed LSH index for single-vector queries that avoids hashing or scanning the whole pool."""

from __future__ import annotations

import math
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.neighbours import cells
from nextshelf.neighbours.distances import get_metric
from nextshelf.neighbours.exact import Query, knn_query
from nextshelf.neighbours.families import (
    HashFamily,
    MinHash,
    ScalarProjection,
    SignProjection,
)
from nextshelf.operators.skew import lookup_join
from nextshelf.runtime import TASK_BYTES, measure
from nextshelf.sources.model_store import (
    read_validated_metadata,
    scan_parameters,
    save_model,
)

_KIND = "bucket_index"
_FAMILIES = {
    family.metric: family for family in (SignProjection, MinHash, ScalarProjection)
}
_PARTITION_COLUMNS = ("band", "shelf")
# Fetch up to this many candidates with a pushdown filter so Parquet can skip pages; use a join for more.
_MAX_LISTED_SLOTS = 4096


class BucketIndex:
    """An LSH index with each band split into ``shelves`` partition directories, sorted by bucket.

    A query lists one partition per band and reads only the row groups that can contain its bucket,
    so its cost does not grow with the number of partitions.

    A small index stores vectors inline in the buckets. A larger one stores only a ``slot`` id, which is the
    vector's bucket key in one extra band. Each vector is then stored once, regardless of the number of bands.
    """

    def __init__(self, spark: SparkSession, path: str, metadata: dict[str, Any]):
        self._spark = spark
        self._path = path
        self._metadata = metadata
        self.family: HashFamily = _FAMILIES[metadata["metric"]](**metadata["family"])
        self.shelves: int = metadata["shelves"]

    @classmethod
    def build(
        cls,
        pool: DataFrame,
        family: HashFamily,
        path: str,
        partitions_per_band: int | None = None,
        mode: str = "errorifexists",
    ) -> BucketIndex:
        """Index a table of ``id`` and ``vector``. By default, a partition holds about one task's input or less."""
        searchable = cells.filter_searchable(pool, get_metric(family.metric))
        task_bytes = TASK_BYTES.of(pool.sparkSession)
        # Materialise the slot ids before use so they stay stable across task retries.
        vectors = measure(
            searchable.withColumn("slot", F.monotonically_increasing_id())
        )
        partitions_per_band = partitions_per_band or max(
            2, math.ceil(vectors.bytes / task_bytes)
        )
        keys = family.bucket_keys("vector")
        by_slot = vectors.bytes * family.bands > task_bytes
        buckets = F.posexplode(F.array_append(keys, F.col("slot")) if by_slot else keys)
        entries = vectors.frame.select("*", buckets.alias("band", "bucket"))
        if by_slot:
            is_vector_band = F.col("band") == family.bands
            entries = entries.withColumns(
                {
                    name: F.when(is_vector_band, F.col(name))
                    for name in searchable.columns
                }
            )
        entries = entries.withColumn(
            "shelf", F.pmod("bucket", F.lit(partitions_per_band)).cast("int")
        )
        sorted_entries = entries.hint(
            "rebalance", *_PARTITION_COLUMNS
        ).sortWithinPartitions(*_PARTITION_COLUMNS, "bucket")
        metadata = {
            "metric": family.metric,
            "family": asdict(family),
            "shelves": partitions_per_band,
            "by_slot": by_slot,
        }
        save_model(
            path, _KIND, sorted_entries, metadata, mode, partition_by=_PARTITION_COLUMNS
        )
        return cls.open(pool.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BucketIndex:
        return cls(spark, path, read_validated_metadata(spark, path, _KIND))

    def nearest(self, query: Query, k: int) -> DataFrame:
        """Run ``knn_query`` over the items that share a bucket with the query."""
        buckets = self.family.keys_of(query)
        partition_ids = [
            band * self.shelves + bucket % self.shelves
            for band, bucket in enumerate(buckets)
        ]
        partition_filter = (F.col("band") * self.shelves + F.col("shelf")).isin(
            partition_ids
        )
        partition_paths = [
            "band={}/shelf={}".format(*divmod(partition_id, self.shelves))
            for partition_id in partition_ids
        ]
        entries = scan_parameters(
            self._spark, self._path, self._metadata, partition_paths
        )
        candidates = entries.filter(partition_filter & F.col("bucket").isin(buckets))
        if self._metadata.get("by_slot"):
            candidates = self._vectors_in(
                candidates.select(F.col("slot").alias("bucket")).distinct()
            )
        return knn_query(
            candidates.select("id", "vector").distinct(), query, k, self.family.metric
        )

    def _vectors_in(self, slots: DataFrame) -> DataFrame:
        slots, band_path = measure(slots), f"band={self.family.bands}"
        if slots.rows > _MAX_LISTED_SLOTS:
            return lookup_join(
                scan_parameters(self._spark, self._path, self._metadata, [band_path]),
                slots,
                ["bucket"],
            )
        slot_ids = [slot for (slot,) in slots.frame.take(_MAX_LISTED_SLOTS)]
        partition_paths = sorted(
            {f"{band_path}/shelf={slot % self.shelves}" for slot in slot_ids}
        )
        return scan_parameters(
            self._spark, self._path, self._metadata, partition_paths
        ).filter(F.col("bucket").isin(slot_ids))
