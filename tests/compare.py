"""Compare query results against DuckDB and Python reference implementations."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# Two engines may round in opposite directions at the ninth decimal place.
TOLERANCE = 1.5e-9


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(
        (tuple(row.values()) for row in collect_rows(df)),
        key=lambda row: [(v is None, v) for v in row],
    )


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{_type_name(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"lengths differ in {name}"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    left, right = (
        array.drop_null().to_numpy(zero_copy_only=False) for array in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(left, right, rtol=1e-9, atol=TOLERANCE, err_msg=name)
    else:
        np.testing.assert_array_equal(left, right, err_msg=name)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [
        (f.name, "ascending")
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
    ]
    if sort_keys:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(df.toArrow(), run_sql(data_dir, sql))


def auc(scores, clicked) -> float:
    """Compute ROC AUC: the fraction of clicked/unclicked pairs ranked correctly, with ties counting as half."""
    scores = np.asarray(scores, float)
    clicked = np.asarray(clicked, bool)
    negatives = np.sort(scores[~clicked])
    doubled_ranks = np.searchsorted(
        negatives, scores[clicked], "left"
    ) + np.searchsorted(negatives, scores[clicked], "right")
    return doubled_ranks.sum() / 2 / (clicked.sum() * len(negatives))
