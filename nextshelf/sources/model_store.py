"""Persist models and training checkpoints as a Parquet parameter table plus a JSON metadata file."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextshelf import files
from nextshelf.runtime import MeasuredFrame, measure_materialized
from nextshelf.sources.tables import empty_table

logger = logging.getLogger(__name__)

FORMAT_VERSION = 1


class InvalidModelError(ValueError):
    """Raised when a saved model is incomplete, has the wrong kind or version, or does not match its metadata."""


def save_model(
    path: str,
    kind: str,
    parameters: DataFrame,
    extra_metadata: dict[str, Any],
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Save a model. The metadata acts as a commit marker: it is written last and cleared first on overwrite."""
    spark = parameters.sparkSession
    observation = Observation()
    if mode == "overwrite" and files.exists(spark, f"{path}/metadata.json"):
        files.write_text(spark, f"{path}/metadata.json", "")
    observed_df = parameters.observe(observation, F.count("*").alias("rows"))
    observed_df.write.parquet(f"{path}/parameters", mode, list(partition_by) or None)
    header = {
        "kind": kind,
        "format_version": FORMAT_VERSION,
        "rows": observation.get["rows"],
    }
    metadata = header | {"schema": parameters.schema.jsonValue()} | extra_metadata
    files.write_text(spark, f"{path}/metadata.json", json.dumps(metadata) + "\n")


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    if not files.exists(spark, f"{path}/metadata.json"):
        raise InvalidModelError(f"{path} holds no complete model")
    try:
        return json.loads(files.read_text(spark, f"{path}/metadata.json"))
    except json.JSONDecodeError as error:
        raise InvalidModelError(f"the metadata in {path} is incomplete") from error


def read_validated_metadata(
    spark: SparkSession, path: str, kind: str
) -> dict[str, Any]:
    """Read a model's metadata and check that it matches ``kind`` and the current format version."""
    metadata = read_metadata(spark, path)
    if metadata.get("kind") != kind:
        raise InvalidModelError(
            f"{path} holds a model of kind {metadata.get('kind')!r}, not {kind!r}"
        )
    if metadata.get("format_version") != FORMAT_VERSION:
        raise InvalidModelError(
            f"{path} has format version {metadata.get('format_version')}, not {FORMAT_VERSION}"
        )
    return metadata


def scan_parameters(
    spark: SparkSession,
    path: str,
    metadata: dict[str, Any],
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Lazily read the parameter table. If ``partitions`` is given, only those partition directories are listed."""
    base_path = f"{path}/parameters"
    schema = StructType.fromJson(metadata["schema"])
    if partitions is None:
        return spark.read.schema(schema).parquet(base_path)
    partition_paths = [
        f"{base_path}/{name}"
        for name in partitions
        if files.exists(spark, f"{base_path}/{name}")
    ]
    return (
        spark.read.load(partition_paths, "parquet", schema, basePath=base_path)
        if partition_paths
        else empty_table(spark, schema)
    )


def load_model(
    spark: SparkSession, path: str, kind: str, **checks: Column
) -> tuple[MeasuredFrame, dict[str, Any]]:
    """Load and validate a model's parameters and metadata, computing the ``checks`` aggregates over the parameters."""
    metadata = read_validated_metadata(spark, path, kind)
    parameters = measure_materialized(scan_parameters(spark, path, metadata), **checks)
    if parameters.rows != metadata["rows"]:
        raise InvalidModelError(
            f"{path} holds {parameters.rows} rows, but its metadata says {metadata['rows']}"
        )
    return parameters, metadata


class CheckpointStore:
    """Manages numbered training checkpoints in a directory.

    Retains the latest ``keep`` checkpoints written by this instance. Checkpoints from earlier runs can be
    used to resume training. They are never deleted, but a warning reports those beyond the retention limit.
    """

    def __init__(self, spark: SparkSession, base_dir: str, keep: int = 5):
        if keep < 1:
            raise ValueError(f"at least one checkpoint must be kept, not {keep}")
        self._spark = spark
        self._folder = base_dir
        self._keep = keep
        self._written: deque[files.ManagedDirectory] = deque()

    def write(
        self,
        checkpoint_number: int,
        kind: str,
        parameters: DataFrame,
        extra_metadata: dict[str, Any],
        step: int = 0,
    ) -> str:
        """Write a checkpoint and return its path. ``step`` orders intermediate checkpoints that share a number."""
        name = f"checkpoint-{checkpoint_number:08d}-{step:08d}_{uuid.uuid4().hex[:8]}"
        checkpoint_dir = files.ManagedDirectory(self._spark, f"{self._folder}/{name}")
        save_model(checkpoint_dir.path, kind, parameters, extra_metadata)
        self._written.append(checkpoint_dir)
        while len(self._written) > self._keep:
            self._written.popleft().remove()
        if stale_paths := self.complete()[: -self._keep]:
            logger.warning(
                "%d checkpoints of earlier runs, up to %s, are no longer needed",
                len(stale_paths),
                stale_paths[-1],
            )
        return checkpoint_dir.path

    def complete(self) -> list[str]:
        """Return the paths of fully written checkpoints, oldest first."""
        names = _list_complete_models(
            self._spark, self._folder, r"checkpoint-[0-9]{8}-\w+"
        )
        return [f"{self._folder}/{name}" for name in names]

    def latest(self) -> str | None:
        return max(self.complete(), default=None)


class ExportStore:
    """Manages numbered, immutable versions of a serving model in a directory, each published by an atomic rename."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark, self._folder = spark, base_dir

    def versions(self) -> list[int]:
        return sorted(
            map(int, _list_complete_models(self._spark, self._folder, r"[1-9][0-9]*"))
        )

    def path(self, version: int | None = None) -> str:
        """Return the directory for ``version``, defaulting to the latest."""
        versions = self.versions()
        if not versions or version not in (None, *versions):
            raise InvalidModelError(
                f"{self._folder} holds no complete model"
                + f" of version {version}" * bool(versions)
            )
        return f"{self._folder}/{version or versions[-1]}"

    def add(self, write_fn: Callable[[str], None]) -> int:
        """Call ``write_fn`` with a staging path, publish its output as the next version and return that version."""
        staging_dir = files.ManagedDirectory(
            self._spark, f"{self._folder}/_pending-{uuid.uuid4().hex}"
        )
        try:
            write_fn(f"{staging_dir.path}/model")
            existing_versions = (
                int(name)
                for name in files.subfolders(self._spark, self._folder)
                if name.isdecimal()
            )
            version = 1 + max(existing_versions, default=0)
            staging_dir.publish("model", f"{self._folder}/{version}")
            return version
        finally:
            staging_dir.remove()


def _list_complete_models(
    spark: SparkSession, base_dir: str, pattern: str
) -> list[str]:
    def is_complete(name: str) -> bool:
        try:
            return bool(read_metadata(spark, f"{base_dir}/{name}"))
        except InvalidModelError:
            return False

    return [
        name
        for name in files.subfolders(spark, base_dir)
        if re.fullmatch(pattern, name) and is_complete(name)
    ]
