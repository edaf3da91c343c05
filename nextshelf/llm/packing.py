"""Pack documents into fixed-length training sequences, without splitting any that fit in one.

Pieces are placed by sum-of-squares bin packing (Csirik et al. 2006). With ``N(g)`` open sequences
that have ``g`` tokens of free space, each piece is placed to minimize the sum of ``N(g)²``. This keeps
gaps of all sizes available, so later pieces are likely to find an exact fit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from nextshelf.functions.arrow import (
    nest,
    numbers,
    parent_indices,
    concat_ranges,
    unnest,
    as_contiguous_array,
)
from nextshelf.functions.columns import collect_sorted, alias_columns
from nextshelf.llm.scratch import materialize
from nextshelf.llm.tokenizing import DocumentEncoder, checksums
from nextshelf.operators.blocks import BLOCK, by_block
from nextshelf.operators.skew import lookup_join
from nextshelf.runtime import measure

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)
_PIECE_KEY = ("doc_id", "piece", "ids_crc32")
# The fraction of a pool that duplicates of one piece may occupy before they are salted across all pools.
_SKEW_FRACTION = 1 / 16


def chunk_documents(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split those over ``capacity`` tokens into full pieces and a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` in the document, ``length``, ``ids_crc32`` and
    ``ids``. A null or empty text yields only the end token. Each row is its own document, regardless of its id.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, doc_lengths, ids in encoder.encode(batches):
            counts = -(-doc_lengths // capacity)
            rows = parent_indices(counts)
            piece_indices = concat_ranges(np.zeros_like(counts), counts)
            lengths = np.minimum(doc_lengths[rows] - piece_indices * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids_crc32": checksums(lengths, ids),
                    "ids": nest(lengths, ids),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        chunk_batches, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = 2**14
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to the output of ``chunk_documents``.

    Pieces are hash-partitioned into pools of about ``pool_pieces`` that are packed in parallel, which
    wastes about half a sequence per pool. Ties are broken by ``doc_id``, so the result does not depend
    on the input partitioning, unless a row has so many duplicates that they must be salted by row
    position. Drop ``ids`` first if only the layout is needed. Existing ``sequence_id`` and ``offset``
    columns are replaced, and empty input produces empty output.
    """
    pools, schema = _group_by_pool(pieces, pool_pieces)
    return pools.applyInArrow(lambda pool: _pack_pool(pool, capacity), schema)


def packed_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = 2**12
) -> DataFrame:
    """Pack as ``pack_pieces`` does, and return each ``sequence_id`` with its ``ids`` and its ``pieces`` in order.

    The task that packs a pool also concatenates its token ids, so they are shuffled only once.
    """

    def pack_and_assemble(pool: pa.Table) -> pa.Table:
        packed = _pack_pool(pool, capacity).sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        sequence_ids, inverse, counts = np.unique(
            numbers(packed["sequence_id"]), return_inverse=True, return_counts=True
        )
        lengths, ids = unnest(packed["ids"])
        piece_metadata = as_contiguous_array(
            packed.drop_columns(["sequence_id", "ids"]).to_struct_array()
        )
        ids = nest(np.bincount(inverse, lengths).astype(np.int64), ids)
        return pa.table(
            {
                "sequence_id": sequence_ids,
                "ids": ids,
                "pieces": nest(counts, piece_metadata),
            }
        )

    pools, schema = _group_by_pool(pieces, pool_pieces)
    piece_schema = StructType(
        [field for field in schema if field.name not in ("sequence_id", "ids")]
    )
    sequence_schema = StructType([schema["sequence_id"], schema["ids"]]).add(
        "pieces", ArrayType(piece_schema)
    )
    return pools.applyInArrow(pack_and_assemble, sequence_schema)


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode ``packed_sequences`` output into ``pack_pieces`` rows, with ``ids`` as the last column."""
    pieces = sequences.select(F.inline("pieces"), "sequence_id", "ids")
    metadata_cols = pieces.drop("offset", "ids").columns
    return pieces.select(
        *metadata_cols,
        "offset",
        F.slice("ids", F.col("offset") + 1, F.col("length")).alias("ids"),
    )


def _group_by_pool(
    pieces: DataFrame, pool_pieces: int
) -> tuple[GroupedData, StructType]:
    """Return the pieces grouped by pool and the schema of a packed piece."""
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    n_pools = max(1, math.ceil(materialized.count() / pool_pieces))
    rows = _assign_pools(
        materialized, n_pools, max_copies=math.ceil(pool_pieces * _SKEW_FRACTION)
    )
    return by_block(rows, n_pools), StructType([*materialized.schema]).add(
        "sequence_id", "long"
    ).add("offset", "long")


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in _PIECE_KEY),
    ]
    sorted_pieces = pa.Table.from_struct_array(pool["row"]).sort_by(sort_keys)
    sequence_ids, piece_offsets = pack_sum_of_squares(
        numbers(sorted_pieces["length"]), capacity
    )
    sequence_ids += pool[BLOCK][0].as_py() << 32
    return sorted_pieces.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [piece_offsets]
    )


def _assign_pools(materialized: DataFrame, n_pools: int, max_copies: int) -> DataFrame:
    """Return each piece as a ``row`` with its pool. Materialized input keeps row positions stable on task retries."""
    key = F.xxhash64(*_PIECE_KEY)
    rows = materialized.select(
        *alias_columns(
            key=key, place=F.monotonically_increasing_id(), row=F.struct("*")
        )
    )
    hot_keys = (
        materialized.groupBy(key.alias("key"))
        .count()
        .filter(F.col("count") > max_copies)
    )
    if n_pools > 1 and (hot_keys := measure(hot_keys)).rows:
        rows = lookup_join(rows, hot_keys, ["key"], "left", row_key=["place"])
        rows = rows.withColumn("key", F.nvl2("count", F.xxhash64("place"), "key"))
    return rows.select(F.pmod("key", F.lit(n_pools)).cast("int").alias(BLOCK), "row")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, and its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = packed.groupBy("sequence_id").agg(
        collect_sorted("offset", "doc_id", "ids").alias("pieces")
    )
    return pieces.select(
        "sequence_id",
        F.flatten("pieces.ids").alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return the sequence id and offset of each.

    Ties are broken by the smallest gap. A new sequence is opened only if none has room: all pieces are
    known in advance, so one opened just to balance the gap counts would often stay half empty.
    """
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    gap_counts = np.zeros(capacity, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    sequence_ids = np.empty_like(lengths)
    piece_offsets = np.empty_like(lengths)
    n_sequences = 0
    for index, length in enumerate(lengths.tolist()):
        if len(residuals := np.flatnonzero(gap_counts[length:] > 0)):
            costs = np.where(residuals > 0, 2 * gap_counts[residuals] + 1, 0) - (
                2 * gap_counts[residuals + length] - 1
            )
            gap = int(residuals[costs.argmin()]) + length
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap = capacity
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        sequence_ids[index], piece_offsets[index] = sequence_id, capacity - gap
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
    return sequence_ids, piece_offsets
