"""Materialize intermediate tables on shared storage so that they survive executor loss."""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession

from nextshelf.files import ManagedDirectory
from nextshelf.runtime import create_scratch_dir, get_shared_dir
from nextshelf.session import session_settings

# Operators join hot keys to a materialized table, which lets AQE split a skewed partition across
# many tasks. Once a step's result is written, its shuffle files can be cleaned up.
_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: several off-heap copies are held while a batch is sent to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**22),
}


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back. The files are kept until the Spark application ends."""
    return _write_and_reload(df, f"{create_scratch_dir(df.sparkSession, label)}/table")


class ScratchDirectory:
    """A temporary directory for one operator's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = ManagedDirectory(
            spark, f"{get_shared_dir(spark)}/nextshelf-{label}-{uuid.uuid4().hex}"
        )
        self._numbers = itertools.count()
        self._steps: list[tuple[DataFrame, ManagedDirectory]] = []

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        step_dir = ManagedDirectory(
            df.sparkSession, f"{self._folder.path}/{next(self._numbers)}"
        )
        stored = _write_and_reload(df, f"{step_dir.path}/table")
        self._steps.append((stored, step_dir))
        return stored

    def discard(self, df: DataFrame) -> None:
        """Delete the files backing a DataFrame returned by ``store``. No-op for any other DataFrame."""
        for stored, step_dir in self._steps:
            if stored is df:
                step_dir.remove()
