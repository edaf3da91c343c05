"""Serialize rows into compressed Arrow bundles, which Spark stores and shuffles as opaque binary values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from nextshelf.functions import arrow

BUNDLE = "_bundle"
LOOKUP_KEYS = "_wanted"

_ROWS_PER_BUNDLE = 2048


def pack_bundles(
    df: DataFrame, group_cols: Sequence[str], lookup_keys: Column
) -> DataFrame:
    """Bundle consecutive rows with equal integer ``group_cols``, and list each bundle's distinct ``lookup_keys``."""
    keyed = df.withColumn(LOOKUP_KEYS, lookup_keys)

    def serialize_bundle(rows: pa.RecordBatch) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        payload = rows.drop_columns([LOOKUP_KEYS])
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, payload.schema, options=options) as writer:
            writer.write_batch(payload)
        keys = rows[LOOKUP_KEYS].flatten().drop_null().unique()
        metadata = rows.select(group_cols)[:1].append_column(
            LOOKUP_KEYS, arrow.nest(np.array([len(keys)]), keys)
        )
        return metadata.append_column(BUNDLE, pa.array([sink.getvalue().to_pybytes()]))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = (
                np.flatnonzero(
                    np.diff([arrow.numbers(batch[name]) for name in group_cols]).any(
                        axis=0
                    )
                )
                + 1
            )
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                for offset in range(start, stop, _ROWS_PER_BUNDLE):
                    yield serialize_bundle(
                        batch[offset : min(offset + _ROWS_PER_BUNDLE, stop)]
                    )

    schema = StructType(
        [
            *keyed.select(*group_cols, LOOKUP_KEYS).schema,
            StructField(BUNDLE, BinaryType()),
        ]
    )
    return keyed.mapInArrow(pack, schema.toNullable())


def read_bundle_rows(bundles: pa.Table | pa.RecordBatch) -> pa.Table:
    """Deserialize one or more bundles into an Arrow table inside a task."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(bundle.as_buffer(), options=options).read_all()
        for bundle in bundles[BUNDLE]
    )


def unpack_bundles(bundles: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize the output of ``pack_bundles`` into a DataFrame with the given ``schema``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from read_bundle_rows(batch.slice(i, 1)).to_batches()

    return bundles.select(BUNDLE).mapInArrow(unpack, schema)
