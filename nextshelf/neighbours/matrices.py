"""Dense and sparse matrices for a task's vectors, with the operations needed for neighbour search."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextshelf.functions import arrow

_MATCHES_PER_BATCH = 2**18
# Features present in at least this fraction and this number of vectors are cheaper to multiply as dense columns.
_FREQUENT_INDEX_FRACTION = 1 / 16
_FREQUENT_INDEX_COUNT = 256


class DenseMatrix:
    def __init__(self, values: np.ndarray):
        self.values = values

    def __len__(self) -> int:
        return len(self.values)

    def take(self, rows: np.ndarray) -> DenseMatrix:
        return DenseMatrix(self.values[rows])

    def scaled(self, factors: np.ndarray) -> DenseMatrix:
        return DenseMatrix(self.values * factors[:, None])

    def pattern(self) -> DenseMatrix:
        return DenseMatrix((self.values != 0).astype(np.float64))

    @cached_property
    def squares(self) -> np.ndarray:
        return np.einsum("ij,ij->i", self.values, self.values)

    @cached_property
    def columns(self) -> np.ndarray:
        return np.ascontiguousarray(self.values.T)

    def products(self, other: DenseMatrix) -> np.ndarray:
        return self.values @ other.columns

    def pair_products(self, rows: np.ndarray, other: DenseMatrix) -> np.ndarray:
        """Return the dot product of each row ``i`` of ``other`` with row ``rows[i]`` of this matrix."""
        return np.vecdot(self.values[rows], other.values)

    def minus(self, other: DenseMatrix) -> DenseMatrix:
        return DenseMatrix(self.values - other.values)

    def sparse(self) -> SparseMatrix:
        rows, indices = np.nonzero(self.values)
        return SparseMatrix(
            np.bincount(rows, minlength=len(self)), indices, self.values[rows, indices]
        )


class SparseMatrix:
    def __init__(self, lengths: np.ndarray, indices: np.ndarray, values: np.ndarray):
        self.lengths = lengths
        self.indices = indices
        self.values = values
        self.starts = arrow.offsets(lengths)
        self.rows = arrow.parent_indices(lengths)

    def __len__(self) -> int:
        return len(self.lengths)

    def take(self, rows: np.ndarray) -> SparseMatrix:
        entries = arrow.concat_ranges(self.starts[rows], self.lengths[rows])
        return SparseMatrix(
            self.lengths[rows], self.indices[entries], self.values[entries]
        )

    def scaled(self, factors: np.ndarray) -> SparseMatrix:
        return SparseMatrix(
            self.lengths, self.indices, self.values * factors[self.rows]
        )

    def pattern(self) -> SparseMatrix:
        return SparseMatrix(self.lengths, self.indices, np.ones(len(self.values)))

    @cached_property
    def squares(self) -> np.ndarray:
        return np.bincount(self.rows, self.values**2, len(self)).astype(np.float64)

    @cached_property
    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sort_order = np.argsort(self.indices, kind="stable")
        return self.indices[sort_order], self.rows[sort_order], self.values[sort_order]

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """The frequent features and a dense matrix of their values, with one column per vector."""
        features, counts = np.unique(self.indices, return_counts=True)
        features = features[
            counts >= max(_FREQUENT_INDEX_COUNT, _FREQUENT_INDEX_FRACTION * len(self))
        ]
        return features, np.ascontiguousarray(self._dense_part(features)[0].T)

    def _dense_part(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the dense submatrix for the sorted ``features`` and a mask of the entries it contains."""
        dense = np.zeros((len(self), len(features)))
        mask = np.isin(self.indices, features)
        np.add.at(
            dense,
            (self.rows[mask], np.searchsorted(features, self.indices[mask])),
            self.values[mask],
        )
        return dense, mask

    def products(self, other: SparseMatrix) -> np.ndarray:
        """Return all pairwise dot products. Rare features use an inverted index, so only matches are multiplied."""
        indices, rows, values = other.postings
        posting_starts = np.searchsorted(indices, self.indices, "left")
        counts = np.searchsorted(indices, self.indices, "right") - posting_starts
        if counts.max(initial=0) < _FREQUENT_INDEX_COUNT:
            sums = np.zeros((len(self), len(other)))
        else:
            features, columns = other.common
            dense, dense_mask = self._dense_part(features)
            sums = dense @ columns
            counts = counts * ~dense_mask
        # Batch by match count: a pair can share any number of features, so the output size does not bound it.
        for span in arrow.spans(
            np.bincount(self.rows, counts, len(self)).astype(np.int64),
            _MATCHES_PER_BATCH,
        ):
            entries = slice(self.starts[span.start], self.starts[span.stop])
            batch_sums = sums[span]
            matches = arrow.concat_ranges(posting_starts[entries], counts[entries])
            flat_indices = (
                np.repeat(
                    (self.rows[entries] - span.start) * len(other), counts[entries]
                )
                + rows[matches]
            )
            terms = np.repeat(self.values[entries], counts[entries]) * values[matches]
            np.add.at(batch_sums.reshape(-1), flat_indices, terms)
        return sums

    def pair_products(self, rows: np.ndarray, other: SparseMatrix) -> np.ndarray:
        """Return the dot product of each row ``i`` of ``other`` with row ``rows[i]`` of this matrix."""
        features, columns = np.unique(self.indices, return_inverse=True)
        width = len(features) + 1
        other_columns = arrow.lookup_indices(
            pa.array(other.indices), pa.array(features), len(features)
        )
        matches = arrow.lookup_indices(
            pa.array(rows[other.rows] * width + other_columns),
            pa.array(self.rows * width + columns),
        )
        matched_entries = np.flatnonzero(matches >= 0)
        terms = self.values[matches[matched_entries]] * other.values[matched_entries]
        return np.bincount(other.rows[matched_entries], terms, len(other)).astype(
            np.float64
        )

    def minus(self, other: SparseMatrix) -> SparseMatrix:
        indices, columns = np.unique(
            np.concatenate([self.indices, other.indices]), return_inverse=True
        )
        width = max(len(indices), 1)
        flat_indices, inverse = np.unique(
            np.concatenate([self.rows, other.rows]) * width + columns,
            return_inverse=True,
        )
        values = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        return SparseMatrix(
            np.bincount(flat_indices // width, minlength=len(self)),
            indices[flat_indices % width],
            values,
        )

    def sparse(self) -> SparseMatrix:
        return self


Matrix = DenseMatrix | SparseMatrix


def widths(vectors: arrow.ArrowColumn) -> np.ndarray:
    """Return the number of stored values in each vector."""
    values = (
        pc.struct_field(vectors, "values")
        if pa.types.is_struct(vectors.type)
        else vectors
    )
    return arrow.numbers(pc.list_value_length(values).fill_null(0))


def as_matrix(vectors: arrow.ArrowColumn) -> Matrix:
    """Convert a column of arrays or ``(indices, values)`` structs to a matrix, dropping explicit sparse zeros."""
    vectors = arrow.as_contiguous_array(vectors)
    if not pa.types.is_struct(vectors.type):
        return DenseMatrix(arrow.to_matrix(vectors))
    lengths, indices = arrow.unnest(vectors.field("indices"))
    values = arrow.numbers(arrow.unnest(vectors.field("values"))[1]).astype(np.float64)
    nonzero = values != 0
    lengths = np.bincount(
        arrow.parent_indices(lengths)[nonzero], minlength=len(lengths)
    )
    return SparseMatrix(
        lengths, arrow.numbers(indices).astype(np.int64)[nonzero], values[nonzero]
    )
