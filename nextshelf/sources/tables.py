"""Helpers for input tables in a data directory and tables in the session catalog."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextshelf import files
from nextshelf.runtime import create_scratch_dir


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``name.parquet`` in ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def read_table(
    spark: SparkSession,
    table_name: str,
    columns: Mapping[str, str],
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, rename and cast columns from a catalog table.

    ``columns`` maps output names to source columns, and ``column_types`` maps output names to target types.
    A value that cannot be cast becomes null, which every operator treats as missing.
    """
    column_types = column_types or {}
    return spark.table(table_name).select(
        *(
            (
                F.col(source).try_cast(column_types[name])
                if name in column_types
                else F.col(source)
            ).alias(name)
            for name, source in columns.items()
        )
    )


def write_table(df: DataFrame, table_name: str) -> DataFrame:
    """Overwrite a catalog table with ``df`` and return the saved table."""
    df.write.mode("overwrite").saveAsTable(table_name)
    return df.sparkSession.table(table_name)


class ScratchDatabase:
    """A temporary catalog database on shared scratch storage, for running table-to-table jobs on a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._name = f"nextshelf_{uuid.uuid4().hex}"
        location = create_scratch_dir(spark, "database").replace("'", "\\'")
        spark.sql(f"CREATE DATABASE {self._name} LOCATION '{location}'")
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(self.drop)

    def drop(self) -> None:
        """Drop the database from the catalog. Attached tables are external, so their files are not deleted."""
        if SparkSession.getActiveSession() is not None:
            self._spark.sql(f"DROP DATABASE IF EXISTS {self._name} CASCADE")

    def table(self, name: str) -> str:
        return f"{self._name}.{name}"

    def attach(self, name: str) -> str:
        """Register a table from the data directory as an external table and return its qualified name."""
        path = files.absolute(self._spark, get_table_path(self._data_dir, name))
        self._spark.catalog.createTable(self.table(name), path=path, source="parquet")
        return self.table(name)
