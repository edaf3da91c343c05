"""Deterministic random values generated by hashing a seed with a row's key columns.

Unlike ``rand()``, they do not depend on partitioning or row order, so task retries and job reruns
produce the same values. Use a different ``salt`` for each independent draw on the same row.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from nextshelf.functions.columns import ColumnOrName


def shuffle_key(salt: str, seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniform 64-bit hash that can be used as a sort key to randomise row order."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def uniform(salt: str, seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return F.shiftrightunsigned(shuffle_key(salt, seed, *key_cols), 11) / float(2**53)


def uniform_below(bound: int, salt: str, seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniformly distributed long in ``[0, bound)``."""
    return F.pmod(shuffle_key(salt, seed, *key_cols), F.lit(bound))


def normal(salt: str, seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log1p(-uniform(f"{salt} radius", seed, *key_cols)))
    return radius * F.cos(2.0 * math.pi * uniform(f"{salt} angle", seed, *key_cols))


def uniform_vector(size: int, bound: float, key_col: str) -> Column:
    """Return an array of ``size`` doubles between ``-bound`` and ``bound``, seeded by a ``shuffle_key`` column."""
    # A SQL string needs only one JVM call and, unlike a lambda, supports code generation.
    element_exprs = (
        f"xxhash64(`{key_col}`, {position}) * {bound / 2**63:.17e}"
        for position in range(size)
    )
    return F.expr(f"array({', '.join(element_exprs)})")


def splitmix64_finalize(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser (Steele, Lea and Flood 2014)."""
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return state ^ (state >> 31)


class RowRandomGenerator:
    """Uniform RNG for use inside tasks, seeded by each row's ``shuffle_key`` so results do not depend on batching."""

    def __init__(self, keys: np.ndarray, stream: int):
        self._keys = keys.view(np.uint64)[:, None]
        self._drawn = stream << 32

    def random(self, shape: tuple[int, int]) -> np.ndarray:
        """Return the next ``shape[1]`` random values for each row."""
        counters = np.arange(self._drawn, self._drawn + shape[1], dtype=np.uint64)
        self._drawn += shape[1]
        return (
            splitmix64_finalize(self._keys + counters * 0x9E3779B97F4A7C15) >> 11
        ) / 2**53
