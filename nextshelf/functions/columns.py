"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal in one call; ``F.lit`` would make a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def alias_columns(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def collect_sorted(*fields: ColumnOrName) -> Column:
    """Aggregate a group into an array of structs, ordered by their fields."""
    return F.sort_array(F.collect_list(F.struct(*fields)))


def deduplicate_keep_last(array_col: str, field: str) -> Column:
    """Deduplicate an array of structs sorted by ``field``, keeping the last element for each key."""
    keys = F.col(array_col)[field]
    deduplicated = F.filter(
        array_col, lambda x, i: ~x[field].eqNullSafe(F.get(array_col, i + 1)[field])
    )
    # Duplicates are rare, and checking for them is much cheaper than evaluating the lambda.
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(array_col), deduplicated
    ).otherwise(F.col(array_col))
