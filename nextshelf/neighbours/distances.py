"""Distance metrics computed from one matrix product of a source batch and a tile of pool vectors."""

from __future__ import annotations

import numpy as np

from nextshelf.functions.numeric import DECIMALS
from nextshelf.neighbours.matrices import Matrix

# Distances within this tolerance may tie after rounding to nine decimals.
_ROUNDING_TOLERANCE = 2e-9


def _round_distances(distances: np.ndarray) -> np.ndarray:
    return np.floor(distances * 10**DECIMALS + 0.5) / 10**DECIMALS


class Metric:
    """Base class for distance metrics. Search ranks by ``closeness``, where higher is nearer."""

    accepts_zero_vectors = False
    ignores_values = False

    def prepare(self, vectors: Matrix) -> Matrix:
        return vectors

    def closeness(self, sources: Matrix, pool: Matrix) -> np.ndarray:
        raise NotImplementedError

    def pair_closeness(
        self, sources: Matrix, rows: np.ndarray, pool: Matrix
    ) -> np.ndarray:
        """Return the ``closeness`` of each pool vector ``i`` to source ``rows[i]``. Only required for probed search."""
        raise NotImplementedError

    def slack(self, closeness: np.ndarray, sources: Matrix) -> np.ndarray | float:
        """Return the tie tolerance: how far below ``closeness`` a candidate can score and still tie."""
        return _ROUNDING_TOLERANCE

    def distances(
        self,
        closeness: np.ndarray,
        sources: Matrix,
        rows: np.ndarray,
        pool: Matrix,
        columns: np.ndarray,
    ) -> np.ndarray:
        """Return the distances of the candidate pairs ``(rows, columns)``."""
        return _round_distances(np.maximum(1.0 - closeness, 0.0))


class SignedCosine(Metric):
    def prepare(self, vectors):
        return vectors.scaled(1.0 / np.sqrt(vectors.squares))

    def closeness(self, sources, pool):
        return sources.products(pool)

    def pair_closeness(self, sources, rows, pool):
        return sources.pair_products(rows, pool)


class Cosine(SignedCosine):
    def closeness(self, sources, pool):
        cosines = sources.products(pool)
        return np.abs(cosines, out=cosines)

    def pair_closeness(self, sources, rows, pool):
        return np.abs(sources.pair_products(rows, pool))


class Jaccard(Metric):
    ignores_values = True

    def prepare(self, vectors):
        return vectors.pattern()

    def closeness(self, sources, pool):
        intersection = sources.products(pool)
        union = sources.squares[:, None] + pool.squares
        union -= intersection
        return np.divide(intersection, union, out=intersection)

    def pair_closeness(self, sources, rows, pool):
        intersection = sources.pair_products(rows, pool)
        return intersection / (sources.squares[rows] + pool.squares - intersection)

    def distances(self, closeness, sources, rows, pool, columns):
        """Return unrounded distances, since equal integer ratios already tie exactly."""
        return 1.0 - closeness


class Euclidean(Metric):
    accepts_zero_vectors = True

    def closeness(self, sources, pool):
        """Return -0.5 times the squared distance."""
        closeness = sources.products(pool)
        closeness -= pool.squares / 2
        closeness -= sources.squares[:, None] / 2
        return closeness

    def pair_closeness(self, sources, rows, pool):
        return (
            sources.pair_products(rows, pool)
            - pool.squares / 2
            - sources.squares[rows] / 2
        )

    def slack(self, closeness, sources):
        cancellation_error = 1e-13 * (sources.squares + np.abs(closeness))
        return (
            _ROUNDING_TOLERANCE * (np.sqrt(2 * np.abs(closeness)) + _ROUNDING_TOLERANCE)
            + cancellation_error
        )

    def distances(self, closeness, sources, rows, pool, columns):
        squared_distances = -2.0 * closeness
        # Recompute near-duplicate pairs from their differences to avoid catastrophic cancellation.
        near_pairs = np.flatnonzero(squared_distances < 1e-5 * sources.squares[rows])
        squared_distances[near_pairs] = (
            sources.take(rows[near_pairs]).minus(pool.take(columns[near_pairs])).squares
        )
        return _round_distances(np.sqrt(np.abs(squared_distances)))


METRICS: dict[str, Metric] = {
    "cosine": Cosine(),
    "signed_cosine": SignedCosine(),
    "jaccard": Jaccard(),
    "l2": Euclidean(),
}


def get_metric(metric: str | Metric) -> Metric:
    if isinstance(metric, Metric):
        return metric
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose from {sorted(METRICS)}")
    return METRICS[metric]
