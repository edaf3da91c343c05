"""Tests for ranker sequence and fixed-length array features beyond the attention-pooled history."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from nextshelf.operators.samples import with_recent_clicks
from nextshelf.operators.slots import Slot
from tests.compare import auc, collect_sorted_tuples

SLOTS = (
    Slot("item_id", buckets=10, dimension=2),
    Slot("history", sequence=True, shares="item_id"),
    Slot("bought", column="history", sequence=True, length=1, shares="item_id"),
    Slot("tags", buckets=1000, dimension=5, sequence=True),
    Slot(
        "places",
        "int64",
        "identity",
        buckets=3,
        dimension=2,
        sequence=True,
        length=2,
        fixed=True,
    ),
    Slot("visits", "float64", "numeric", sequence=True, length=3, fixed=True),
)
SCHEMA = "item_id string, history array<string>, tags array<string>, places array<long>, visits array<double>"


def test_recent_clicks_count_only_earlier_days(spark, either_limits):
    rows = [
        (1, "u", 1, 0),
        (2, "u", 1, 23),
        (3, "u", 0, 24),
        (4, "u", 1, 48),
        (5, "u", 1, 96),
        (6, None, 1, 0),
    ]
    rows += [(7, None, 1, 24), (8, "v", 1, 24)]
    samples = spark.createDataFrame(
        rows, "impression_id long, user_id string, label long, hour long"
    )
    actual_df = with_recent_clicks(
        samples.selectExpr("*", "timestamp_seconds(hour * 3600) as shown_at"), days=3
    )
    expected = {3: [2, 0, 0], 4: [0, 2, 0], 5: [0, 1, 0]}
    assert dict(
        collect_sorted_tuples(actual_df.select("impression_id", "recent_clicks"))
    ) == {
        impression_id: expected.get(impression_id, [0, 0, 0])
        for impression_id in range(1, 9)
    }
