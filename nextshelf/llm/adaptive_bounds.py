"""Nearest-centroid assignment using adaptive distance bounds (Drake and Hamerly 2012).

Each point tracks its nearest codebook centroid and the next ``b`` nearest, with ascending lower bounds
on the distances to those ``b`` and one *outer* bound for all remaining centroids. When centroids move,
the bounds are reduced by their drift, following the triangle inequality. A centroid is pruned if its
bound still exceeds the distance to the assigned centroid. All other distances are computed in integer
arithmetic, so rounding never affects an assignment and ties go to the lower index.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Bounds dominate the data written per iteration, so they are stored in half precision, rounded down.
BOUND_TYPE = np.dtype("<f2")
# Tolerance for double-precision rounding error in square roots and differences.
_SAFETY_MARGIN = 1e-6
_INDEX_BITS = 8


class Bounds(NamedTuple):
    """Tracked centroids and distance bounds for each point.

    ``entries`` holds ``b + 1`` centroid indices, nearest first. ``lower`` holds the lower bounds
    for the other ``b`` centroids, followed by the outer bound.
    """

    entries: np.ndarray
    lower: np.ndarray

    def narrowed(self, num_tracked: int) -> Bounds:
        """Track fewer centroids. Bounds are ascending, so the first dropped centroid's becomes the outer bound."""
        return Bounds(
            self.entries[:, : num_tracked + 1], self.lower[:, : num_tracked + 1]
        )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distances between corresponding rows."""
    diffs = points - others
    return np.einsum("...i,...i->...", diffs, diffs)


def compute_exact_bounds(
    points: np.ndarray, codebook: np.ndarray, num_tracked: int
) -> Bounds:
    """Compute bounds from exact distances, tracking ``num_tracked`` centroids in addition to the nearest."""
    sq_distances = (-2 * points) @ codebook.T
    sq_distances += (points**2).sum(axis=1)[:, None]
    sq_distances += (codebook**2).sum(axis=1)
    order = _nearest_indices(sq_distances, num_tracked + 2)
    distances = np.full((len(points), num_tracked + 2), np.inf)
    distances[:, : order.shape[1]] = np.sqrt(
        np.take_along_axis(sq_distances, order, axis=1)
    )
    return Bounds(
        order[:, : num_tracked + 1].astype(np.uint8), _round_down(distances[:, 1:])
    )


def _nearest_indices(sq_distances: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, sorted by distance and then by index."""
    if sq_distances.max(initial=0) >= 2 ** (31 - _INDEX_BITS):
        return np.argsort(sq_distances, axis=1, kind="stable")[:, :k]
    # Sorting 32-bit keys with the index in the low bits matches a stable argsort and is much faster.
    keys = sq_distances.astype(np.int32) << _INDEX_BITS
    keys |= np.arange(sq_distances.shape[1], dtype=np.int32)
    keys.sort(axis=1)
    return keys[:, :k] % 2**_INDEX_BITS


def reassign(
    points: np.ndarray,
    bounds: Bounds,
    old_codebook: np.ndarray,
    new_codebook: np.ndarray,
) -> tuple[Bounds, np.ndarray]:
    """Return the bounds after a codebook update and the number of failed bounds per point.

    If no bound fails, the point keeps its assignment. If ``n`` fail, the first ``n`` tracked centroids
    and the assigned one are re-ranked by exact distance. If the outer bound also fails, the whole
    codebook is searched.
    """
    entries = bounds.entries
    num_tracked = bounds.entries.shape[1] - 1
    drift = np.sqrt(squared_distances(old_codebook, new_codebook))
    lower = bounds.lower - np.column_stack(
        [drift[entries[:, 1:]], np.full(len(points), drift.max())]
    )
    lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]
    assigned_distances = np.sqrt(squared_distances(points, new_codebook[entries[:, 0]]))
    num_failed = (lower <= assigned_distances[:, None] + _SAFETY_MARGIN).sum(axis=1)

    updated = Bounds(entries.copy(), _round_down(lower))
    for count in range(1, num_tracked + 1):
        rows = np.flatnonzero(num_failed == count)
        candidates = entries[rows, : count + 1]
        sq_distances = squared_distances(points[rows, None], new_codebook[candidates])
        order = np.lexsort((candidates, sq_distances))
        distances = np.sqrt(np.take_along_axis(sq_distances, order[:, 1:], axis=1))
        updated.entries[rows, : count + 1] = np.take_along_axis(
            candidates, order, axis=1
        )
        updated.lower[rows, :count] = _round_down(
            np.minimum(distances, lower[rows, count, None])
        )
    rescan_mask = num_failed > num_tracked
    updated.entries[rescan_mask], updated.lower[rescan_mask] = compute_exact_bounds(
        points[rescan_mask], new_codebook, num_tracked
    )
    return updated, num_failed


def choose_bound_count(
    failure_counts: np.ndarray, min_tracked: int, coverage: float = 0.9
) -> int:
    """Return the fewest centroids to track to resolve a ``coverage`` fraction of the currently resolved points.

    A point is resolved if it needs no full codebook search. ``failure_counts[n]`` is the number of
    points with ``n`` failed bounds; the last element counts points where every bound failed.
    """
    resolved = np.cumsum(failure_counts[:-1])
    return min(
        max(min_tracked, int(np.searchsorted(resolved, coverage * resolved[-1]))),
        len(resolved) - 1,
    )


def _round_down(distances: np.ndarray) -> np.ndarray:
    clipped = np.clip(distances - _SAFETY_MARGIN, 0, float(np.finfo(BOUND_TYPE).max))
    rounded = clipped.astype(BOUND_TYPE)
    # Decrementing a positive float's bit pattern gives the next lower representable value.
    return (rounded.view("<u2") - (rounded > clipped)).view(BOUND_TYPE)
