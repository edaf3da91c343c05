"""Export impressions as record files for ranker training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from nextshelf.functions.encoders import non_null_entries
from nextshelf.operators import samples
from nextshelf.sources.examples import read_examples, write_examples

_TEXT, _LONG = StringType(), LongType()
_USER_FIELDS = {"user_id": _TEXT, "age": _LONG, "gender": _TEXT, "device": _TEXT}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


POINTWISE_SCHEMA = _schema(
    impression_id=_LONG,
    label=_LONG,
    **_USER_FIELDS,
    item_id=_TEXT,
    click_history=ArrayType(_TEXT),
)
LISTWISE_SCHEMA = _schema(
    pv_id=_TEXT,
    **_USER_FIELDS,
    click_history=ArrayType(_TEXT),
    item_ids=ArrayType(_TEXT),
    relevances=ArrayType(_LONG),
)
# Training also reads ``first_place``, which is only required when a page view is split across records.
LIST_PART_SCHEMA = StructType([*LISTWISE_SCHEMA, StructField("first_place", _LONG)])


def build_page_view_lists(impressions: DataFrame) -> DataFrame:
    """Build one ``LISTWISE_SCHEMA`` row for each page view with at least one click."""
    return samples.build_lists(samples.get_page_view_rows(impressions).distinct())


def export_pointwise(click_samples: DataFrame, path: str) -> None:
    """Write one record per sample, overwriting the directory ``path``."""
    write_examples(
        _drop_history_nulls(click_samples).to(POINTWISE_SCHEMA), path, mode="overwrite"
    )


def export_listwise(lists: DataFrame, path: str) -> None:
    """Write one record per list, overwriting the directory ``path``."""
    write_examples(
        _drop_history_nulls(lists).to(LISTWISE_SCHEMA), path, mode="overwrite"
    )


def export_list_parts(
    page_view_rows: DataFrame, path: str, max_chunk_size: int = 2000
) -> None:
    """Write one record per list chunk, overwriting the directory ``path``. Expects deduplicated rows."""
    chunks = samples.build_list_chunks(page_view_rows, max_chunk_size)
    write_examples(
        _drop_history_nulls(chunks).to(LIST_PART_SCHEMA), path, mode="overwrite"
    )


def _drop_history_nulls(df: DataFrame) -> DataFrame:
    return df.withColumn("click_history", non_null_entries("click_history"))


def run_sample_export(
    spark: SparkSession, source_table: str, output_path: str, listwise: bool = False
) -> DataFrame:
    """Export an impressions table as click samples or page-view lists, and return the written records."""
    impressions = spark.table(source_table)
    if listwise:
        export_listwise(build_page_view_lists(impressions), output_path)
    else:
        export_pointwise(samples.build_click_samples(impressions), output_path)
    return read_examples(
        spark, output_path, LISTWISE_SCHEMA if listwise else POINTWISE_SCHEMA
    )
