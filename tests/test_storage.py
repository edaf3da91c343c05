"""Tests for date-partitioned directories, saved models, state tables and catalog jobs."""

import json

import pytest
from pyspark.sql import functions as F

from nextshelf import files
from nextshelf.sources.state_table import KeyedTable
from nextshelf.sources.tables import ScratchDatabase, load
from tests.compare import collect_sorted_tuples


def make_daily_samples(spark, *days):
    return spark.createDataFrame(enumerate(days), "id long, sample_day string")


def test_keyed_table_keeps_latest_rows_across_snapshots_and_failures(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id long, version int", ["id"], snapshot_every=2
    )
    assert collect_sorted_tuples(table.read()) == []

    def make_updates(version):
        return spark.range(version, 5).withColumn("version", F.lit(version))

    for version in range(3):
        table.upsert(make_updates(version), version)
    # Simulate an attempt that wrote its data files but failed before writing the _SUCCESS marker.
    make_updates(0).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(str(tmp_path / "changes" / "increment=4"))
    assert collect_sorted_tuples(table.read()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
    ]

    table.upsert(make_updates(4), 4)
    table.upsert(make_updates(0), 4)
    assert collect_sorted_tuples(table.read()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 4),
    ]
    assert all("snapshots/increment=4" in path for path in table.read().inputFiles())
    assert collect_sorted_tuples(table.read(before=1)) == [(n, 0) for n in range(5)]
    with pytest.raises(ValueError, match="too late"):
        table.upsert(make_updates(3), 3)


def test_dropping_scratch_database_preserves_attached_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "numbers.parquet"))
    database = ScratchDatabase(spark, str(tmp_path))
    table_name = database.attach("numbers")
    database.drop()
    assert (
        not spark.catalog.tableExists(table_name)
        and load(spark, str(tmp_path), "numbers").count() == 3
    )
