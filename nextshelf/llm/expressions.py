"""Helpers for building large Spark expressions that evaluate each subexpression only once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.columns import ColumnOrName


def or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda inside ``body`` reads it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any of the same name.

    The struct passes through a generator (``explode``), which prevents the optimizer from inlining
    it into every field and into downstream filters.
    """
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, F.explode(F.array(struct)))
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def concat_byte_strings(byte_strings: Column) -> Column:
    """Concatenate an array of byte strings in linear time. The casts preserve the raw bytes."""
    return F.array_join(byte_strings.cast("array<string>"), "").cast("binary")
