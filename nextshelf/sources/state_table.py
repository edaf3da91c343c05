"""Parquet tables written in numbered increments, which makes appends and upserts idempotent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextshelf import files
from nextshelf.sources.tables import empty_table

_INCREMENT_COLUMN = "increment"


class AppendTable:
    """An append-only table partitioned by increment. An increment is committed once its ``_SUCCESS`` marker exists."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark, self._path = spark, path
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()

    def _folder(self, increment: int) -> str:
        return f"{self._path}/{_INCREMENT_COLUMN}={increment}"

    def has(self, increment: int) -> bool:
        return files.exists(self._spark, f"{self._folder(increment)}/_SUCCESS")

    def numbers(self, after: int = -1, before: int | None = None) -> list[int]:
        partition_dirs = [
            name
            for name in files.subfolders(self._spark, self._path)
            if name.startswith(f"{_INCREMENT_COLUMN}=")
        ]
        increments = sorted(int(name.partition("=")[2]) for name in partition_dirs)
        in_range = [
            increment
            for increment in increments
            if after < increment and (before is None or increment < before)
        ]
        return list(filter(self.has, in_range))

    def append(self, df: DataFrame, increment: int) -> None:
        """Write an increment unless it is already committed, overwriting any partial write."""
        if not self.has(increment):
            df.to(self.schema).write.mode("overwrite").parquet(self._folder(increment))

    def read(self, increments: Sequence[int]) -> DataFrame:
        """Read the given increments, including the ``increment`` partition column."""
        schema = StructType([*self.schema]).add(_INCREMENT_COLUMN, "long")
        if not increments:
            return empty_table(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*map(self._folder, increments))
        )


class KeyedTable:
    """A merge-on-read table with one current row per key. An upsert writes only the rows that changed.

    Reads return the latest row for each key. A full snapshot is written after every ``snapshot_every``
    upserts, so a read never opens more increments than that.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 20,
    ):
        self._changes = AppendTable(spark, f"{path}/changes", schema)
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def has(self, increment: int) -> bool:
        return self._changes.has(increment)

    def upsert(self, df: DataFrame, increment: int) -> None:
        """Upsert ``df`` as the given increment. Increments must be applied in ascending order."""
        if self.has(increment):
            return
        if later_increments := self._changes.numbers(after=increment):
            raise ValueError(
                f"increment {increment} comes too late: {later_increments[-1]} is already applied"
            )
        self._changes.append(df, increment)
        if (
            len(self._changes.numbers(after=max(self._snapshots.numbers(), default=-1)))
            >= self._snapshot_every
        ):
            self._snapshots.append(self.read(), increment)

    def versions(self, before: int | None = None) -> DataFrame:
        """Return the current rows and any uncompacted older versions, each with its ``increment``. Needs no shuffle."""
        snapshot_increments = self._snapshots.numbers(before=before)[-1:]
        change_increments = self._changes.numbers(
            after=max(snapshot_increments, default=-1), before=before
        )
        return self._changes.read(change_increments).unionByName(
            self._snapshots.read(snapshot_increments)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key, considering only increments earlier than ``before`` if given."""
        latest_row = F.max_by(
            F.struct(*self._changes.schema.names), _INCREMENT_COLUMN
        ).alias("row")
        return (
            self.versions(before).groupBy(*self._keys).agg(latest_row).select("row.*")
        )
