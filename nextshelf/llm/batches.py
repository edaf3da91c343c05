"""Process text as Arrow and NumPy arrays inside Spark tasks, in chunks that bound memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions.arrow import ArrowColumn, numbers, spans, as_contiguous_array
from nextshelf.functions.columns import ColumnOrName


def to_utf8_buffer(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their ``len(texts) + 1`` offsets. Nulls are treated as empty."""
    binary_array = as_contiguous_array(texts).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_word_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of overlapping ``dtype`` words, one starting at each byte offset."""
    return np.ndarray(
        max(0, len(data) - np.dtype(dtype).itemsize + 1), dtype, data, strides=(1,)
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _text_spans(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    return spans(numbers(pc.binary_length(texts).fill_null(0)) + 1, target_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` of ``column``. An oversized text gets its own chunk."""
    for batch in batches:
        for rows in _text_spans(batch[column], target_bytes):
            yield batch[rows]


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_bytes: int,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in chunks of about ``target_bytes``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in _text_spans(texts, target_bytes):
                yield func(texts[rows])

    # Mark the UDF nondeterministic so Spark does not inline and re-evaluate it in every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text)


def run_boundaries(keys: ArrowColumn) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    keys = as_contiguous_array(keys)
    return np.concatenate(
        (
            [0],
            np.flatnonzero(numbers(pc.not_equal(keys[1:], keys[:-1]))) + 1,
            [len(keys)],
        )
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key``, flushing once ``target_bytes`` are buffered. No key spans two tables."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(part.nbytes for part in pending) >= target_bytes:
            table = pa.Table.from_batches(pending)
            if last_run_start := run_boundaries(table[key])[-2]:
                yield table[:last_run_start]
                pending = table[last_run_start:].to_batches()
    if any(part.num_rows for part in pending):
        yield pa.Table.from_batches(pending)


class WorkerCache:
    """A value built once per Python worker from a broadcast ``source`` and cached across a job's tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[Any], Any], source: Any):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]
