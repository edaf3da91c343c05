"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nextshelf.functions import arrow
from nextshelf.session import session_settings

BatchWriter = Callable[[DataFrame, int], None]

# Defaults applied to each query unless overridden in the session config.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def deduplicate_by_id(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ID, regardless of how often or how late a row is redelivered.

    Streaming ``dropDuplicates`` shuffles all duplicates before dropping any, so a producer stuck in a
    retry loop would skew one task. Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(arrow.numbers(batch[id_column]), return_index=True)[1]
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )


def make_idempotent_writer(
    is_committed: Callable[[int], bool], write_batch: BatchWriter
) -> BatchWriter:
    """Return a ``foreachBatch`` function that writes each batch once, even if Spark replays it after a failure."""

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        if is_committed(batch_id):
            # The batch must still be evaluated, or the state store would miss its updates.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            write_batch(batch_df, batch_id)

    return write_once


@dataclass(frozen=True)
class Schedule:
    """Trigger and checkpoint settings. The query triggers every ``interval``, or uses ``availableNow`` if unset.

    ``state_partitions`` is fixed when the checkpoint is first written. It defaults to the
    session's shuffle partitions, and each partition adds a small overhead to every batch.
    """

    checkpoint_path: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _STATE_STORE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config when it starts.
        with session_settings(spark, settings):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint_path)
                .start()
            )
