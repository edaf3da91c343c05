"""Product quantisation (Jégou, Douze and Schmid 2011): encode a vector as one byte per subvector.

Each subspace has a codebook, fitted to all vectors with k-means. Between iterations the vectors are
persisted in a table, together with the ``adaptive_bounds`` that let the next iteration skip most
distance computations. Tasks pre-aggregate their vectors per centroid, so only the partial sums are
shuffled and only the codebooks are broadcast. All vector arithmetic uses integers, so the result is
independent of both the partitioning and the number of bounds.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextshelf.functions import arrow
from nextshelf.functions.columns import ColumnOrName
from nextshelf.llm import adaptive_bounds
from nextshelf.llm.adaptive_bounds import BOUND_TYPE, Bounds
from nextshelf.llm.batches import to_utf8_buffer
from nextshelf.llm.integer_vectors import quantize_vectors, is_valid_vector
from nextshelf.llm.scratch import ScratchDirectory, materialize
from nextshelf.sources.model_store import load_model, save_model

logger = logging.getLogger(__name__)

_ARTIFACT_KIND = "product_codebooks"
_OUTPUT_SCHEMA = "code binary, error long"
_STATE_SCHEMA = "entries binary, lower binary, failed binary"
_VECTOR_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Codebooks:
    """Centroids indexed as ``entries[subspace, centroid]``, with components quantised to ``floor(scale * x)``."""

    entries: np.ndarray
    scale: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the codebooks, which are required to decode any code."""
        table = spark.createDataFrame(pa.table({"components": [self.entries.ravel()]}))
        save_model(
            path,
            _ARTIFACT_KIND,
            table,
            {"shape": self.entries.shape, "scale": self.scale},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        table, metadata = load_model(spark, path, _ARTIFACT_KIND)
        return cls(
            np.array(table.frame.first()[0], np.int64).reshape(metadata["shape"]),
            metadata["scale"],
        )

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Encode new vectors, which must not exceed the fitted dimension. Output is as in ``ProductQuantiser.fit``."""
        if not self.entries.size:
            raise ValueError("these codebooks were fitted on no vectors")
        return _select_encoded_rows(
            _AssignmentPass(self, None, 0).of(
                _filter_valid_vectors(vectors), _OUTPUT_SCHEMA
            )
        )

    def decode(self, code: ColumnOrName) -> Column:
        """Reconstruct a vector from its code using quantisation bin midpoints. Returns null for a null code."""
        centroids, scale = self.entries, self.scale

        @F.arrow_udf("array<float>")
        def decoded(codes: pa.Array) -> pa.Array:
            subvectors = centroids[
                np.arange(len(centroids)),
                to_utf8_buffer(codes)[0].reshape(-1, len(centroids)),
            ]
            is_null = codes.is_null()
            dimension = centroids.shape[0] * centroids.shape[2]
            offsets = pa.array(
                arrow.offsets(~arrow.numbers(is_null) * dimension), pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets,
                ((subvectors.ravel() + 0.5) / scale).astype(np.float32),
                mask=is_null,
            )

        return decoded(code)

    def pieces(self, vectors: pa.Array) -> np.ndarray:
        """Quantise vectors and split them into subvectors, indexed by subspace and then by vector."""
        num_subspaces, _, width = self.entries.shape
        # Within this component limit, the squared distance between any two vectors fits in a long.
        limit = math.isqrt(np.iinfo(np.int64).max // (num_subspaces * width)) // 2
        return (
            quantize_vectors(vectors, self.scale, num_subspaces * width, limit)
            .reshape(-1, num_subspaces, width)
            .swapaxes(0, 1)
        )


@dataclass(frozen=True)
class ProductQuantiser:
    """Fits codebooks with k-means. The number of bounds per subvector shrinks from ``tracked`` towards ``min_tracked``."""

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: float = 256
    tracked: int = 8
    min_tracked: int = 2

    def __post_init__(self):
        if not 1 <= self.entries <= 256 or not 0 <= self.tracked < 255:
            raise ValueError(
                "a codebook has 1 to 256 entries, of which at most 254 can be tracked"
            )
        if self.parts < 1 or self.rounds < 0:
            raise ValueError(
                "there must be at least one part, and the rounds cannot be negative"
            )

    def fit(self, vectors: DataFrame) -> tuple[Codebooks, DataFrame]:
        """Return fitted codebooks, and the rows with ``embedding`` replaced by a ``code`` and its squared ``error``.

        Centroids are initialised from the vectors with the smallest ``vec_id`` (nulls last, ties
        broken by vector); with too few rows there are fewer centroids. Each iteration assigns every
        subvector to its nearest centroid, breaking ties by the lower index, and updates the centroid
        of each non-empty cluster to the floor of the cluster mean.

        Rows with a null vector, or a null or non-finite component, are dropped. Shorter and empty
        vectors are zero-padded to the longest, and all to a multiple of ``parts``. Rows are not
        deduplicated. Other columns are preserved, unless named ``code`` or ``error``. Empty input
        produces empty codebooks and no rows. A component large enough that ``error`` could overflow
        a long is rejected; the limit is about 740,000 for 64 components at the default scale.
        """
        df = _filter_valid_vectors(vectors)
        codebooks = self._starting_codebooks(df)
        step = _AssignmentPass(
            codebooks, None, max(0, min(self.tracked, codebooks.entries.shape[1] - 1))
        )
        with ScratchDirectory(vectors.sparkSession, "codes") as scratch:
            for iteration in range(self.rounds):
                previous_df, df = df, scratch.store(
                    step.of(df, _STATE_SCHEMA, "embedding")
                )
                scratch.discard(previous_df)
                step = self._after(step, df)
                logger.info(
                    "round %d of %d: going on with %d bounds",
                    iteration + 1,
                    self.rounds,
                    step.tracked,
                )
            return step.codebooks, _select_encoded_rows(
                materialize(step.of(df, _OUTPUT_SCHEMA), "codes")
            )

    def _starting_codebooks(self, df: DataFrame) -> Codebooks:
        width = math.ceil(
            (df.agg(F.max(F.size("embedding"))).first()[0] or 1) / self.parts
        )
        seed_vectors = df.orderBy(
            F.col("row.vec_id").asc_nulls_last(), "embedding"
        ).limit(self.entries)
        unfitted = Codebooks(np.empty((self.parts, 0, width), np.int64), self.scale)
        return Codebooks(
            unfitted.pieces(seed_vectors.select("embedding").toArrow()["embedding"]),
            self.scale,
        )

    def _after(self, step: _AssignmentPass, state: DataFrame) -> _AssignmentPass:
        """Build the next assignment pass, updating centroids to the cluster means and adapting the number of bounds."""
        partial_stats = state.select("embedding", "entries", "failed").mapInArrow(
            step.tally, "cell long, amount long"
        )
        cell_indices, totals = map(
            arrow.numbers, partial_stats.groupBy("cell").sum("amount").toArrow().columns
        )
        stats = step.empty_tally()
        stats.cells[cell_indices] = totals
        means = np.where(
            stats.counts > 0,
            stats.sums // np.maximum(stats.counts, 1),
            step.codebooks.entries,
        )
        tracked = step.tracked
        if step.previous is not None:
            tracked = adaptive_bounds.choose_bound_count(
                stats.failures, self.min_tracked
            )
        return _AssignmentPass(Codebooks(means, self.scale), step.codebooks, tracked)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    passthrough_cols = vectors.drop("embedding", "code", "error").columns
    row = F.struct(
        *(F.col("`" + name.replace("`", "``") + "`") for name in passthrough_cols)
    )
    return vectors.filter(is_valid_vector("embedding")).select(
        row.alias("row"), "embedding"
    )


def _select_encoded_rows(df: DataFrame) -> DataFrame:
    return df.select("row.*", "code", "error")


class _CentroidStats:
    """Per-centroid subvector ``sums`` and ``counts``, plus bound ``failures``, as views of the flat ``cells`` array."""

    def __init__(self, shape: tuple[int, int, int], tracked: int):
        num_subspaces, num_centroids, width = shape
        self.cells = np.zeros(
            num_subspaces * num_centroids * (width + 1) + tracked + 2, np.int64
        )
        by_centroid = self.cells[: -tracked - 2].reshape(
            num_subspaces, num_centroids, width + 1
        )
        self.sums, self.counts, self.failures = (
            by_centroid[..., :-1],
            by_centroid[..., -1:],
            self.cells[-tracked - 2 :],
        )


@dataclass(frozen=True)
class _AssignmentPass:
    """Assigns each subvector to its nearest centroid in ``codebooks``, reusing bounds valid for ``previous``."""

    codebooks: Codebooks
    previous: Codebooks | None
    tracked: int

    def of(self, df: DataFrame, output_ddl: str, *passthrough_cols: str) -> DataFrame:
        schema = StructType(
            [
                *df.select("row", *passthrough_cols).schema,
                *StructType.fromDDL(output_ddl),
            ]
        )
        return df.drop("failed").mapInArrow(partial(self._assign, schema.names), schema)

    def _assign(
        self, output_cols: list[str], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            subvectors = self.codebooks.pieces(batch["embedding"])
            entries, lower, failed = (
                np.stack(column, axis=1)
                for column in zip(*self._by_part(batch, subvectors))
            )
            nearest_centroids = self.codebooks.entries[
                np.arange(len(subvectors))[:, None], entries[:, :, 0].T
            ]
            new_cols = {
                "code": entries[:, :, 0],
                "entries": entries,
                "lower": lower,
                "failed": failed.astype(np.uint8),
            }
            for name, values in new_cols.items():
                batch = batch.drop_columns([name] if name in batch.column_names else [])
                batch = batch.append_column(name, _pack_as_binary(values))
            errors = adaptive_bounds.squared_distances(
                subvectors, nearest_centroids
            ).sum(axis=0)
            yield batch.append_column("error", pa.array(errors)).select(output_cols)

    def _by_part(
        self, batch: pa.RecordBatch, subvectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        if self.previous is None:
            for points, codebook in zip(subvectors, self.codebooks.entries):
                bounds = adaptive_bounds.compute_exact_bounds(
                    points, codebook, self.tracked
                )
                yield *bounds, np.full(len(points), self.tracked + 1)
            return
        old_bounds = map(
            Bounds,
            self._unpacked(batch["entries"], np.uint8),
            self._unpacked(batch["lower"], BOUND_TYPE),
        )
        for points, bounds, old_codebook, new_codebook in zip(
            subvectors, old_bounds, self.previous.entries, self.codebooks.entries
        ):
            bounds, failed = adaptive_bounds.reassign(
                points, bounds.narrowed(self.tracked), old_codebook, new_codebook
            )
            yield *bounds, failed

    def empty_tally(self) -> _CentroidStats:
        return _CentroidStats(self.codebooks.entries.shape, self.tracked)

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate this pass's centroid statistics for one task. The output is about the size of the codebooks."""
        stats = self.empty_tally()
        for batch in _slice_batches(batches):
            nearest = self._unpacked(batch["entries"], np.uint8)[:, :, 0]
            indices = np.arange(len(nearest))[:, None], nearest
            np.add.at(stats.sums, indices, self.codebooks.pieces(batch["embedding"]))
            np.add.at(stats.counts, indices, 1)
            np.add.at(stats.failures, to_utf8_buffer(batch["failed"])[0], 1)
        nonzero_cells = np.flatnonzero(stats.cells)
        yield pa.record_batch(
            {"cell": nonzero_cells, "amount": stats.cells[nonzero_cells]}
        )

    def _unpacked(self, column: pa.Array, dtype: np.dtype) -> np.ndarray:
        """Unpack a ``_pack_as_binary`` column into an array indexed by subspace and then by vector."""
        values = np.frombuffer(to_utf8_buffer(column)[0].tobytes(), dtype)
        return values.reshape(len(column), len(self.codebooks.entries), -1).swapaxes(
            0, 1
        )


def _pack_as_binary(values: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array with one byte string per vector."""
    data = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    return arrow.to_binary_array(np.full(len(values), len(data) // len(values)), data)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _VECTOR_BATCH_SIZE):
            yield batch.slice(start, _VECTOR_BATCH_SIZE)
