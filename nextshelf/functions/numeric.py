"""Numeric column expressions that safely handle dirty input."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from nextshelf.functions.columns import ColumnOrName, as_column

# Scores are rounded to this many decimals before comparison so that summation order cannot break a tie.
DECIMALS = 9
# Beyond this logit a probability is within 1e-15 of 0 or 1.
LOGIT_BOUND = 35.0


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite, propagating null. Uses a range to allow predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def all_finite(values: ColumnOrName) -> Column:
    """Return true if every array element is finite, and false or null otherwise."""
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array contains a null.
    bounded = (F.array_min(values) > -math.inf) & (F.array_max(values) < math.inf)
    return (F.size(values) == 0) | (bounded & ~F.array_contains(values, math.inf))


def finite_or(value: ColumnOrName, default: float) -> Column:
    return F.when(is_finite(value), as_column(value)).otherwise(default)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 if either operand is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_decimals(value: ColumnOrName) -> Column:
    return F.round(value, DECIMALS)


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def sigmoid(logit: ColumnOrName) -> Column:
    return 1.0 / (1.0 + F.exp(-as_column(logit)))


def clamped_sigmoid(logit: ColumnOrName) -> Column:
    """Return the sigmoid of the clipped logit, so the probability is never exactly 0 or 1."""
    return sigmoid(clip(logit, -LOGIT_BOUND, LOGIT_BOUND))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
