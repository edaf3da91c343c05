"""Skew-aware windows and joins that give exact results even when one key holds most of the rows.

A standard window or shuffle join sends all rows of a key to one task. These operators first use
a small sample to detect hot keys that are too large for that. If there are none, the standard
plan is used. Otherwise hot keys are split into chunks, and the small amount of state shared
between chunks (a prefix sum, the next chunk's first row) is aggregated and broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from nextshelf.functions.columns import (
    ColumnOrName,
    as_column,
    collect_sorted,
    alias_columns,
)
from nextshelf.functions.draws import uniform_below
from nextshelf.runtime import GROUP_ROWS, MeasuredFrame, measure

# At most this many of the largest keys are split, so any key past the cap holds under 1/4096 of the table.
# Together with the chunk limit, this bounds everything that this module collects or broadcasts.
MAX_HOT_KEYS = 4096
MAX_CHUNKS = 16_384
SAMPLES_PER_CHUNK = 16

_CHUNK = "_piece"


class SkewAwareGroups:
    """Group a table by ``keys`` and detect hot keys for skew-aware operations.

    ``row_key`` lists the columns that uniquely identify a row within a group; it defaults to all columns.
    Methods accept the original table or any derived DataFrame that retains those columns and the
    keys. ``order_by`` is a list of ascending sort expressions that must leave no ties within a group.
    """

    def __init__(
        self,
        table: DataFrame | MeasuredFrame,
        keys: Sequence[str],
        row_key: Sequence[str] | None,
    ):
        df = table.frame if isinstance(table, MeasuredFrame) else table
        self.keys = list(keys)
        hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
        self._identity = list(dict.fromkeys([*keys, *(row_key or hashable_cols)]))
        self._group_sql = (
            "xxhash64(" + ", ".join(["0", *(f"`{key}`" for key in keys)]) + ")"
        )

        max_rows = GROUP_ROWS.of(df.sparkSession)
        is_small = isinstance(table, MeasuredFrame) and table.rows <= max_rows
        self._hot_sizes = (
            {} if is_small else self._probe(df, max_rows, by_hash=bool(row_key))
        )
        self._hot_rows = sum(self._hot_sizes.values())
        self._pieces = min(MAX_CHUNKS, math.ceil(2 * self._hot_rows / max_rows))

    def _probe(self, df: DataFrame, max_rows: int, by_hash: bool) -> dict[int, int]:
        """Return estimated row counts, indexed by key hash, for groups larger than ``max_rows``."""
        stride = max(1, max_rows // (2 * SAMPLES_PER_CHUNK))
        sample = (
            df.filter(self._one_in(stride))
            if by_hash
            else df.select(*self.keys).sample(1 / stride, seed=0)
        )
        sizes = sample.groupBy(F.expr(self._group_sql).alias("group")).agg(
            (F.count("*") * stride).alias("rows")
        )
        return dict(
            sizes.filter(F.col("rows") > max_rows)
            .orderBy(F.desc("rows"), "group")
            .take(MAX_HOT_KEYS)
        )

    @property
    def skewed(self) -> bool:
        return bool(self._hot_sizes)

    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""
        if not self.skewed:
            group_window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: expr.over(group_window) for name, expr in aggregates.items()}
            )
        summary = (
            df.filter(self._is_hot)
            .groupBy(*self.keys)
            .agg(F.struct(*alias_columns(**aggregates)).alias("_all"))
        )
        salted_window = Window.partitionBy(*self.keys, self._salt)
        columns = {
            name: F.when(F.col("_all").isNull(), expr.over(salted_window)).otherwise(
                F.col("_all")[name]
            )
            for name, expr in aggregates.items()
        }
        return (
            _join_hot_key_summary(df, summary, self.keys)
            .withColumns(columns)
            .drop("_all")
        )

    def running(
        self, df: DataFrame, order_by: Sequence[ColumnOrName], **exprs: Column
    ) -> DataFrame:
        """Add the running sum of each expression within its group, including the current row."""
        if not self.skewed:
            running_window = (
                Window.partitionBy(*self.keys)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            return df.withColumns(
                {name: F.sum(expr).over(running_window) for name, expr in exprs.items()}
            )
        chunk_keys = [*self.keys, _CHUNK]
        df = self._in_ranges(df, order_by)
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_CHUNK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_sums = (
            df.filter(self._is_hot)
            .groupBy(*chunk_keys)
            .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
            .select(
                *chunk_keys,
                F.struct(
                    *(F.sum(name).over(preceding_window).alias(name) for name in exprs)
                ).alias("_carry"),
            )
        )
        running_window = (
            Window.partitionBy(*chunk_keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        sums = {
            name: F.sum(expr).over(running_window) + F.zeroifnull(F.col("_carry")[name])
            for name, expr in exprs.items()
        }
        return (
            _join_hot_key_summary(df, prefix_sums, chunk_keys)
            .withColumns(sums)
            .drop("_carry", _CHUNK)
        )

    def numbered(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        output_col: str,
        start: int = 1,
    ) -> DataFrame:
        """Add the row number within each group as a long."""
        return self.running(df, order_by, **{output_col: F.lit(1)}).withColumn(
            output_col, F.col(output_col) + (start - 1)
        )

    def following(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        value: Column,
        output_col: str,
    ) -> DataFrame:
        """Add ``value`` from the next row in the group, like ``lead``. The last row gets null."""
        if not self.skewed:
            return df.withColumn(
                output_col,
                F.lead(value).over(Window.partitionBy(*self.keys).orderBy(*order_by)),
            )
        chunk_keys = [*self.keys, _CHUNK]
        df = self._in_ranges(df, order_by)
        value_struct = F.struct(value.alias("value"))
        next_chunk_values = (
            df.filter(self._is_hot)
            .groupBy(*chunk_keys)
            .agg(F.min_by(value_struct, F.struct(*order_by)).alias("_head"))
            .withColumn(
                "_head",
                F.lead("_head").over(Window.partitionBy(*self.keys).orderBy(_CHUNK)),
            )
        )
        next_in_chunk = F.lead(value_struct).over(
            Window.partitionBy(*chunk_keys).orderBy(*order_by)
        )
        return (
            _join_hot_key_summary(df, next_chunk_values, chunk_keys)
            .withColumn(output_col, F.coalesce(next_in_chunk, "_head")["value"])
            .drop("_head", _CHUNK)
        )

    def gathered(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        arrays: Mapping[str, Column],
        first_row_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Skew-aware ``collect_groups``. Hot groups are sorted and collected in chunks, so the final task only concatenates."""
        if not self.skewed:
            return collect_groups(df, self.keys, order_by, arrays, first_row_cols)
        chunks = collect_groups(
            self._in_ranges(df, order_by),
            [*self.keys, _CHUNK],
            order_by,
            arrays,
            first_row_cols,
        )
        nested = collect_groups(
            chunks,
            self.keys,
            [_CHUNK],
            {name: F.col(name) for name in arrays},
            first_row_cols,
        )
        return nested.withColumns({name: F.flatten(name) for name in arrays})

    def join(self, df: DataFrame, lookup_table: DataFrame, how: str) -> DataFrame:
        """Shuffle-join ``lookup_table`` on the keys, salting hot keys to spread their rows across tasks."""
        if not self.skewed:
            return df.join(lookup_table.hint("merge"), self.keys, how)
        lookup_table = lookup_table.withColumns(
            {key: F.col(key).try_cast(df.schema[key].dataType) for key in self.keys}
        )
        salts = F.sequence(
            F.lit(0).cast("long"), F.when(self._is_hot, self._salts - 1).otherwise(0)
        )
        replicated = lookup_table.withColumn(_CHUNK, F.explode(salts)).hint("merge")
        # Duplicate rows hash to the same salt, so spread them by input partition ID, which is stable across task retries.
        salt = F.when(
            self._is_hot, (self._salt + F.spark_partition_id()) % self._salts
        ).otherwise(0)
        return (
            df.withColumn(_CHUNK, salt)
            .join(replicated, [*self.keys, _CHUNK], how)
            .drop(_CHUNK)
        )

    @property
    def _is_hot(self) -> Column:
        return F.expr(
            f"{self._group_sql} in ({', '.join(f'{key_hash}L' for key_hash in self._hot_sizes)})"
        )

    @property
    def _salts(self) -> int:
        """The number of salt buckets needed for the largest group."""
        return math.ceil(self._pieces * max(self._hot_sizes.values()) / self._hot_rows)

    @property
    def _salt(self) -> Column:
        return F.when(
            self._is_hot, uniform_below(self._salts, "salt", 0, *self._identity)
        ).otherwise(0)

    def _one_in(self, stride: int) -> Column:
        # Unlike DataFrame.sample, a hash-based filter is pushed down through aggregations to the scan.
        return uniform_below(stride, "probe", 0, *self._identity) == 0

    def _in_ranges(self, df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
        """Add a chunk ID that is non-decreasing along ``order_by``, using binary search over sampled range boundaries."""
        fields = [F.expr(self._group_sql), *map(as_column, order_by)]
        sort_key = F.struct(
            *(field.alias(f"field{i}") for i, field in enumerate(fields))
        )
        stride = max(1, self._hot_rows // (self._pieces * SAMPLES_PER_CHUNK))
        spacing = max(1, self._hot_rows // (stride * self._pieces))
        sample = df.filter(self._is_hot & self._one_in(stride)).select(
            sort_key.alias("position")
        )
        boundary_keys = F.filter(
            F.sort_array(F.collect_set("position")),
            lambda _, index: index % spacing == 0,
        )
        boundaries = sample.agg(
            F.transform(boundary_keys, lambda boundary: F.to_json(boundary))
        ).first()[0]

        # Use one projection per level of the binary search tree, since a loop in a lambda would not get codegen.
        key_type = sample.schema.toNullable()["position"].dataType
        chunk_id = F.col(_CHUNK)
        df = df.withColumns(
            {
                "_position": F.when(self._is_hot, sort_key).cast(key_type),
                _CHUNK: F.lit(0),
            }
        )
        for height in reversed(range(len(boundaries).bit_length())):
            level = F.from_json(
                F.lit(f"[{','.join(boundaries[2**height - 1 :: 2 ** (height + 1)])}]"),
                ArrayType(key_type),
            )
            df = df.withColumn(
                _CHUNK,
                2 * chunk_id
                + F.when(F.get(level, chunk_id) <= F.col("_position"), 1).otherwise(0),
            )
        return df.drop("_position")


def collect_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    arrays: Mapping[str, Column],
    first_row_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group, with ``first_row_cols`` from its first row and ``arrays`` collected in sort order."""
    sort_key = F.struct(*order_by).alias("_order")
    groups = df.groupBy(*keys).agg(
        F.min_by(F.struct(*first_row_cols), sort_key).alias("_first"),
        collect_sorted(sort_key, *alias_columns(**arrays)).alias("_entries"),
    )
    return groups.select(
        *keys, "_first.*", *(F.col("_entries")[name].alias(name) for name in arrays)
    )


def _join_hot_key_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a broadcast summary of the hot keys. The join is null-safe, so null keys form a regular group."""
    aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(
        F.broadcast(summary.withColumnsRenamed(aliases)), join_conditions, "left"
    ).drop(*aliases.values())


def lookup_join(
    facts: DataFrame,
    lookup_table: DataFrame | MeasuredFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_key: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be heavily skewed, to a lookup table with few rows per key.

    The lookup table is measured and broadcast if it is small enough. Otherwise a shuffle join with
    salted hot keys is used. See ``SkewAwareGroups`` for ``row_key``.
    """
    lookup_table = measure(lookup_table)
    if lookup_table.fits_broadcast:
        return facts.join(F.broadcast(lookup_table.frame), list(keys), how)
    return SkewAwareGroups(facts, keys, row_key).join(facts, lookup_table.frame, how)
