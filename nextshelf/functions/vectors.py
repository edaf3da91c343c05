"""Vector arithmetic as column expressions, in double precision.

A dense vector is a numeric array. A sparse vector is a struct of ascending ``indices`` and their
``values``; ``align_sparse_vectors`` converts a pair of them to dense arrays for the metrics in this module.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from nextshelf.functions.columns import ColumnOrName, as_column
from nextshelf.functions.numeric import all_finite

Distance = Callable[[Column, Column], Column]


def is_complete(vector: ColumnOrName, dimension: int) -> Column:
    """Check that the vector has exactly ``dimension`` values, all finite."""
    return (F.size(vector) == dimension) & all_finite(vector)


def is_nonzero(values: ColumnOrName) -> Column:
    return F.coalesce(
        (F.array_min(values) < 0) | (F.array_max(values) > 0), F.lit(False)
    )


def sparse_vector(indices: ColumnOrName, values: ColumnOrName) -> Column:
    return F.struct(
        as_column(indices).alias("indices"), as_column(values).alias("values")
    )


def align_sparse_vectors(left: Column, right: Column) -> Column:
    """Return zero-filled ``(left, right)`` value pairs over the union of two sparse vectors' indices."""
    maps = [
        F.map_from_arrays(vector["indices"], vector["values"])
        for vector in (left, right)
    ]
    pairs = F.map_zip_with(
        *maps,
        lambda _, x, y: F.struct(
            F.zeroifnull(x).alias("left"), F.zeroifnull(y).alias("right")
        ),
    )
    return F.map_values(pairs)


def _sum_elementwise(left: Column, right: Column, term_fn: Distance) -> Column:
    terms = F.zip_with(
        left,
        right,
        lambda x, y: term_fn(x.cast("double"), y.cast("double")).cast("double"),
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    return _sum_elementwise(left, right, lambda x, y: x * y)


def cosine(left: Column, right: Column) -> Column:
    """Return the signed cosine similarity, or null if either vector is all zeros."""
    return F.try_divide(
        dot(left, right), F.sqrt(dot(left, left)) * F.sqrt(dot(right, right))
    )


def cosine_distance(left: Column, right: Column) -> Column:
    """Return ``1 - |cosine|``, so both identical and opposite vectors have distance 0."""
    return 1.0 - F.abs(cosine(left, right))


def signed_cosine_distance(left: Column, right: Column) -> Column:
    return 1.0 - cosine(left, right)


def jaccard_distance(left: Column, right: Column) -> Column:
    """Return the Jaccard distance between the sets of non-zero indices, or null if either vector is all zeros."""
    intersection_size = _sum_elementwise(left, right, lambda x, y: (x != 0) & (y != 0))
    union_size = _sum_elementwise(left, right, lambda x, y: (x != 0) | (y != 0))
    return F.when(
        is_nonzero(left) & is_nonzero(right),
        1.0 - F.try_divide(intersection_size, union_size),
    )


def euclidean_distance(left: Column, right: Column) -> Column:
    return F.sqrt(_sum_elementwise(left, right, lambda x, y: (x - y) * (x - y)))


DISTANCES: dict[str, Distance] = {
    "cosine": cosine_distance,
    "signed_cosine": signed_cosine_distance,
    "jaccard": jaccard_distance,
    "l2": euclidean_distance,
}
