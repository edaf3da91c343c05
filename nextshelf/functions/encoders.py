"""Encoders that convert raw feature values to bucket indices and fixed-length sequences."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from nextshelf.functions.columns import ColumnOrName, as_column


def _validate_bucket_count(num_buckets: int) -> None:
    if num_buckets < 1:
        raise ValueError(f"the bucket count must be at least 1, not {num_buckets}")


def hash_bucket(value: ColumnOrName, num_buckets: int) -> Column:
    """Hash a raw value into ``[0, num_buckets)``, preserving nulls."""
    return F.when(as_column(value).isNotNull(), cross_bucket([value], num_buckets))


def cross_bucket(features: Sequence[ColumnOrName], num_buckets: int) -> Column:
    """Hash a cross of raw features into ``[0, num_buckets)``, treating null as a distinct value."""
    _validate_bucket_count(num_buckets)
    # Spark's hash skips nulls, so without null flags (null, "a") would collide with ("a", null).
    hash_inputs = [
        col for feature in features for col in (as_column(feature).isNull(), feature)
    ]
    return F.pmod(F.xxhash64(*hash_inputs), F.lit(num_buckets))


def identity_bucket(value: ColumnOrName, num_buckets: int, default: int = 0) -> Column:
    """Use an id in ``[0, num_buckets)`` as its bucket index; null and out-of-range ids map to ``default``."""
    _validate_bucket_count(num_buckets)
    if not 0 <= default < num_buckets:
        raise ValueError(
            f"the default bucket {default} is outside 0..{num_buckets - 1}"
        )
    value = as_column(value)
    return (
        F.when(value.between(0, num_buckets - 1), value).otherwise(default).cast("int")
    )


def bucketize(value: ColumnOrName, boundaries: Sequence[float]) -> Column:
    """Return the bucket index: the number of boundaries at or below the value. Null and NaN inputs count as 0."""
    if not boundaries or any(low >= high for low, high in pairwise(boundaries)):
        raise ValueError(
            f"boundaries must be given and must increase: {list(boundaries)}"
        )
    value = or_zero(as_column(value))
    bucket = F.when(value < boundaries[0], 0)
    for index, boundary in enumerate(boundaries[1:], start=1):
        bucket = bucket.when(value < boundary, index)
    return bucket.otherwise(len(boundaries))


def non_null_entries(sequence: ColumnOrName, max_length: int | None = None) -> Column:
    """Return the non-null elements in order, truncated to ``max_length``. A null sequence yields an empty array."""
    elements = F.coalesce(F.array_compact(sequence), F.array())
    return elements if max_length is None else F.slice(elements, 1, max_length)


def to_fixed_length(values: Column, length: int) -> Column:
    """Truncate or zero-pad an array to ``length``, replacing null and NaN elements with 0."""
    resized = F.transform(
        F.sequence(F.lit(0), F.lit(length - 1)), lambda i: F.get(values, i)
    )
    return F.transform(resized, or_zero)


def or_zero(number: Column) -> Column:
    """Replace null and NaN with 0."""
    return F.when(number.isNull() | F.isnan(number), 0).otherwise(number)


def pad_sequence(sequence: Column, length: int | Column, pad_value: Column) -> Column:
    """Right-pad ``sequence`` to ``length`` with ``pad_value``."""
    return F.concat(sequence, F.array_repeat(pad_value, length - F.size(sequence)))


def padding_mask(sequence: Column, length: int | Column) -> Column:
    """Return a mask that is true at non-padding positions, even where an element equals the pad value."""
    return pad_sequence(
        F.array_repeat(F.lit(True), F.size(sequence)), length, F.lit(False)
    )


def default_dimension(num_buckets: int) -> int:
    """Return the default embedding size: the fourth root of the bucket count, rounded up to a power of two."""
    _validate_bucket_count(num_buckets)
    return 2 ** math.ceil((num_buckets - 1).bit_length() / 4)


def glorot_bound(fan_in: int, fan_out: int) -> float:
    """Return the Glorot uniform initialisation bound for a weight matrix of this shape."""
    return math.sqrt(6.0 / (fan_in + fan_out))
