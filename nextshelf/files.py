"""Directory listing and small text file I/O on any file system accessible to the Spark session."""

from __future__ import annotations

from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve an ``absolute`` path with PyArrow, for Python workers, which have no JVM access."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), rest
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories, or an empty list if ``path`` does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


class ManagedDirectory:
    """A directory created and owned by the current run.

    The library deletes or moves files only through this class, and the constructor raises if the
    path already exists, so pre-existing data is never modified.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._system, self._located = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._located):
            raise FileExistsError(path)
        self._system.mkdirs(self._located)
        self.path = path

    def publish(self, child: str, destination: str) -> None:
        """Move a completed file or subdirectory to ``destination``, which must not already exist."""
        _, source = _resolve_hadoop_path(self._spark, f"{self.path}/{child}")
        _, target = _resolve_hadoop_path(self._spark, destination)
        if self._system.exists(target):
            raise FileExistsError(destination)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(source, target):
            raise OSError(f"could not move {self.path}/{child} to {destination}")

    def remove(self) -> None:
        self._system.delete(self._located, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._located)
