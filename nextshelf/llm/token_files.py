"""Read and write a corpus as bit-packed token files, sorted by ascending ``doc_id``.

A directory holds the files (see ``bit_packing``) and a Parquet manifest, ``index``, with one row per
file: its name, its first ``doc_id``, its counts, and ``start``, the number of tokens in all earlier
files. Each task attempt writes to unique file names and Spark commits the manifest, so readers never
see files from a failed attempt or an unfinished job.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextshelf.files import ManagedDirectory, absolute, resolve_arrow_path
from nextshelf.functions.arrow import nest, spans
from nextshelf.llm.bit_packing import TokenFileReader, TokenFileWriter, required_bits
from nextshelf.llm.tokenizing import DocumentEncoder, checksums

_READ_BATCH_IDS = 2**20
_MANIFEST_SCHEMA = "task long, part long, file string, first_doc_id long, n_documents long, n_tokens long"
_DOCUMENT_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
)


def write_token_files(
    docs: DataFrame, encoder: DocumentEncoder, path: str, file_ids: int = 2**28
) -> None:
    """Encode all documents into the new directory ``path``, rolling over files after about ``file_ids`` tokens.

    Null text is treated as empty and produces only the end-of-document token. A null ``doc_id`` sorts
    first. Rows with a duplicate ``doc_id`` are all written, ordered by a hash of their text. Empty
    input produces an empty manifest.
    """
    folder = absolute(docs.sparkSession, ManagedDirectory(docs.sparkSession, path).path)
    # Spread duplicate rows by their input partition id, which is stable across task retries.
    df = docs.select(
        F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("origin")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = df.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    manifest = sorted_docs.mapInArrow(
        partial(_write_files, encoder, folder, file_ids), _MANIFEST_SCHEMA
    )
    end_offset = F.sum("n_tokens").over(Window.orderBy("task", "part"))
    manifest.withColumn("start", end_offset - F.col("n_tokens")).drop(
        "task", "part"
    ).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` and ``ids``."""
    manifest = spark.read.parquet(f"{path}/index").select("file", "start")
    partitioned = manifest.repartitionByRange(max(1, manifest.count()), "start")
    return partitioned.mapInArrow(
        partial(_read_files, absolute(spark, path)), _DOCUMENT_SCHEMA
    )


def _write_files(
    encoder: DocumentEncoder,
    folder: str,
    file_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_path(folder)
    task = TaskContext.get().partitionId()
    encoded = encoder.encode(batches)
    for part, first_batch in enumerate(encoded):
        name = f"ids-{task:06d}-{part:04d}-{uuid.uuid4().hex}.bin"
        with fs.open_output_stream(f"{root}/{name}") as sink:
            writer = TokenFileWriter(sink, required_bits(encoder.largest_id))
            for batch in chain([first_batch], encoded):
                writer.add(*batch)
                if writer.n_tokens >= file_ids:
                    break
            writer.finish()
        counts = {"n_documents": [writer.n_documents], "n_tokens": [writer.n_tokens]}
        yield pa.record_batch(
            {
                "task": [task],
                "part": [part],
                "file": [name],
                "first_doc_id": first_batch[0][:1],
                **counts,
            }
        )


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_path(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{root}/{entry['file']}") as source:
            reader = TokenFileReader(source)
            doc_offsets, lengths = reader.document_edges, np.diff(reader.document_edges)
            for row_slice in spans(lengths, _READ_BATCH_IDS):
                ids = reader.ids(
                    doc_offsets[row_slice.start], doc_offsets[row_slice.stop]
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[row_slice],
                        "start": entry["start"] + doc_offsets[row_slice],
                        "n_tokens": lengths[row_slice],
                        "ids_crc32": checksums(lengths[row_slice], ids),
                        "ids": nest(lengths[row_slice], ids.view(np.int32)),
                    }
                )
