"""Small synthetic embedding tables, and the invalid vectors that the vector operators must handle."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, math.inf], [-math.inf]]


def random_vectors(seed: int, count: int, dimension: int) -> list[list[float]]:
    return (
        (np.random.default_rng(seed).normal(size=(count, dimension)) / 4)
        .astype(np.float32)
        .tolist()
    )


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<float>"
    ).repartition(3)


def quantise_rows(rows: list[tuple], scale: int, width: int) -> list[tuple]:
    """Return the rows with valid vectors, quantised to integers and zero-padded to `width`."""
    return [
        (
            vec_id,
            np.array(
                [math.floor(scale * x) for x in vector] + [0] * (width - len(vector))
            ),
        )
        for vec_id, vector in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
