"""Quantize embeddings to integers so that sums and distances are exact regardless of evaluation order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from nextshelf.functions.arrow import ArrowColumn, numbers, unnest
from nextshelf.functions.columns import ColumnOrName
from nextshelf.functions.numeric import all_finite

# Below this magnitude, the difference of two components cannot overflow a long.
MAX_MAGNITUDE = 2**62


def is_valid_vector(vector: ColumnOrName) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite components."""
    return F.coalesce(all_finite(vector), F.lit(False))


def quantize_vectors(
    vectors: ArrowColumn,
    scale: float,
    width: int | None = None,
    limit: int = MAX_MAGNITUDE,
) -> np.ndarray:
    """Quantize valid vectors as ``floor(scale * x)``, zero-padded to ``width`` (default: the longest vector).

    Raises ``OverflowError`` if any quantized component reaches ``limit`` in magnitude.
    """
    lengths, components = unnest(vectors)
    scaled = np.floor(numbers(components).astype(np.float64) * scale)
    if np.abs(scaled).max(initial=0) >= limit:
        raise OverflowError(
            f"a component times {scale} reaches {limit}; choose a smaller scale"
        )
    max_length = int(lengths.max(initial=0))
    if width is not None and max_length > width:
        raise ValueError(
            f"a vector has {max_length} components, but only {width} are expected"
        )
    matrix = np.zeros((len(lengths), max_length if width is None else width), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = scaled
    return matrix
