"""Common Spark runtime utilities: size limits, shared storage and checkpointing with size statistics."""

from __future__ import annotations

import gc
import math
import uuid
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    MapType,
    StringType,
    StructType,
)

from nextshelf.files import ManagedDirectory
from nextshelf.session import session_settings


@dataclass(frozen=True)
class Limit:
    """A size limit that a session can override with the Spark setting ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that is broadcast instead of shuffled.
BROADCAST_BYTES = Limit("spark.nextshelf.broadcastBytes", 64 * 2**20)
# Maximum rows per key in a single task before the key is split across tasks.
GROUP_ROWS = Limit("spark.nextshelf.groupRows", 50_000)
# Memory budget for the data in one NumPy task.
TASK_BYTES = Limit("spark.nextshelf.taskBytes", 128 * 2**20)
# Bytes an iterative job may materialize before its stale checkpoints are released.
BACKLOG_BYTES = Limit("spark.nextshelf.backlogBytes", 512 * 2**20)

# Spark's default estimate for a table of unknown size.
_UNKNOWN_SIZE_BYTES = 2**63 - 1
# A DataFrame defined under this setting has its shuffle files deleted after each action.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave it unset, and then uses its warehouse."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            configured_dir
            or _create_temp_dir(
                spark, spark.conf.get("spark.sql.warehouse.dir"), "shared"
            )
        )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a new temporary directory on shared storage that is deleted when the Spark application exits."""
    return _create_temp_dir(spark, get_shared_dir(spark), label)


def _create_temp_dir(spark: SparkSession, parent_dir: str, label: str) -> str:
    temp_dir = ManagedDirectory(
        spark, f"{parent_dir}/nextshelf-{label}-{uuid.uuid4().hex}"
    )
    temp_dir.remove_at_exit()
    return temp_dir.path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss.

    Intermediate shuffle files are never read again, so they are deleted once the checkpoint is written.
    """
    get_shared_dir(df.sparkSession)
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df_with_cleanup = df.select("*")
    return _cap_size_estimate(df_with_cleanup.checkpoint())


def _cap_size_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate to unknown if it exceeds ``Long.MaxValue``.

    A checkpoint inherits its plan's estimate, and a join's estimate is the product of its inputs' estimates.
    When a loop joins a DataFrame to one derived from it, the number of digits doubles on every iteration,
    and after about twenty iterations the driver stalls on big-integer multiplication.
    """
    spark = checkpointed_df.sparkSession
    plan = checkpointed_df._jdf.queryExecution().analyzed()
    if plan.stats().sizeInBytes() <= _UNKNOWN_SIZE_BYTES:
        return checkpointed_df
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


@dataclass(frozen=True)
class MeasuredFrame:
    """A materialized DataFrame with its exact row count, in-memory size and any requested aggregates."""

    frame: DataFrame
    rows: int
    bytes: int
    stats: dict[str, Any]

    @property
    def row_bytes(self) -> float:
        return self.bytes / max(self.rows, 1)

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= BROADCAST_BYTES.of(self.frame.sparkSession)

    def renamed(self, column_mapping: dict[str, str]) -> MeasuredFrame:
        return replace(self, frame=self.frame.withColumnsRenamed(column_mapping))

    def narrowed(self, *columns: Column | str) -> MeasuredFrame:
        """Select ``columns``. The projection must not widen rows, so the measured size remains an upper bound."""
        return replace(self, frame=self.frame.select(*columns))


class CleanupTracker:
    """Tracks bytes materialized in a loop and triggers garbage collection every ``BACKLOG_BYTES``.

    Spark only cleans up unreferenced checkpoints after a driver GC, which low disk space does not trigger.
    """

    def __init__(self):
        self._bytes = 0

    def add(self, measured: MeasuredFrame) -> None:
        spark = measured.frame.sparkSession
        self._bytes += measured.bytes
        if self._bytes >= BACKLOG_BYTES.of(spark):
            self._bytes = 0
            gc.collect()
            spark._jvm.System.gc()


def measure(df: DataFrame | MeasuredFrame, **aggregates: Column) -> MeasuredFrame:
    """Materialize ``df`` and compute its size and ``aggregates`` in the same job."""
    if isinstance(df, MeasuredFrame):
        return df
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *_build_stats_columns(df, aggregates))
    )
    return _build_measured_frame(materialized_df, observation.get)


def measure_materialized(df: DataFrame, **aggregates: Column) -> MeasuredFrame:
    """Compute the size and ``aggregates`` of a file-backed DataFrame without copying it."""
    return _build_measured_frame(
        df, df.agg(*_build_stats_columns(df, aggregates)).first().asDict()
    )


def _build_stats_columns(df: DataFrame, aggregates: dict[str, Column]) -> list[Column]:
    row_size_sql = " + ".join(
        _build_size_sql(_quote_identifier(field.name), field.dataType)
        for field in df.schema
    )
    size_aggregates = {"_rows": F.count("*"), "_bytes": F.expr(f"sum({row_size_sql})")}
    return [
        column.alias(name) for name, column in (size_aggregates | aggregates).items()
    ]


def _build_measured_frame(df: DataFrame, metrics: dict[str, Any]) -> MeasuredFrame:
    stats = dict(metrics)
    return MeasuredFrame(df, stats.pop("_rows"), stats.pop("_bytes") or 0, stats)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _build_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates the size of ``expr`` in bytes: eight per field, plus collection and string contents."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"(8L + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        field_sizes = (
            _build_size_sql(f"{expr}.{_quote_identifier(field.name)}", field.dataType)
            for field in data_type
        )
        return f"(8L + {' + '.join(field_sizes)})"
    if isinstance(data_type, MapType):
        keys_size = _build_size_sql(f"map_keys({expr})", ArrayType(data_type.keyType))
        return f"({keys_size} + {_build_size_sql(f'map_values({expr})', ArrayType(data_type.valueType))})"
    if isinstance(data_type, ArrayType):
        element_size = _build_size_sql("element", data_type.elementType)
        if element_size == "8L":
            byte_width = (
                4 if isinstance(data_type.elementType, (FloatType, IntegerType)) else 8
            )
            return f"(8L + {byte_width}L * coalesce(array_size({expr}), 0))"
        if isinstance(data_type.elementType, StringType):
            return f"(8L + coalesce(8L * array_size({expr}) + octet_length(concat_ws('', {expr})), 0))"
        return f"coalesce(aggregate({expr}, 8L, (total, element) -> total + {element_size}), 8L)"
    return "8L"


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def task_slots(spark: SparkSession) -> int:
    """Return the target task parallelism, allowing for a cluster that is still scaling up."""
    return max(cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def estimate_task_count(
    spark: SparkSession, total_bytes: float, worthwhile_bytes: int = 2**18
) -> int:
    """Return a task count that keeps each task within ``TASK_BYTES`` and uses all cores if there is enough data."""
    usable_cores = min(cores(spark), math.ceil(total_bytes / worthwhile_bytes))
    return max(1, usable_cores, math.ceil(total_bytes / TASK_BYTES.of(spark)))


def repartition_scan(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a scan with few input splits to spread expensive per-row work across all cores."""
    target_partitions = cores(df.sparkSession)
    return (
        df
        if df.rdd.getNumPartitions() * 2 > target_partitions
        else df.repartition(target_partitions, *key_cols)
    )
