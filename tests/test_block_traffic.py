"""Tests for the shuffle volume of lookups against a large table."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nextshelf.functions import arrow
from nextshelf.operators import blocks
from nextshelf.runtime import TASK_BYTES, measure


def look_up(requests, lookup_table):
    """Run the lookup and return per-block counts of requests, replicated lookup rows and matched keys."""

    def compute_block_counts(batch, lookup_rows):
        is_matched = (
            arrow.lookup_indices(arrow.unnest(batch["history"])[1], lookup_rows["key"])
            >= 0
        )
        return pa.table(
            {
                "rows": [len(batch)],
                "copies": [len(lookup_rows)],
                "found": [is_matched.sum()],
            }
        )

    schema = "rows long, copies long, found long"
    return zip(
        *blocks.map_with_lookup(
            requests, F.col("history"), lookup_table, compute_block_counts, schema
        ).collect()
    )


def make_requests(spark, n_histories):
    return spark.range(3000).selectExpr(
        f"sequence(id % {n_histories} * 10, id % {n_histories} * 10 + 9) as history"
    )


def test_request_shuffle_size_is_a_fraction_of_input_size(
    spark, tight_limits, monkeypatch
):
    shuffled_bytes = []
    original_by_block = blocks.by_block
    requests = make_requests(spark, 100)
    monkeypatch.setattr(
        blocks,
        "by_block",
        lambda df, count: shuffled_bytes.append(measure(df).bytes)
        or original_by_block(df, count),
    )
    request_counts, _, match_counts = look_up(requests, spark.range(1000).toDF("key"))
    assert (sum(request_counts), sum(match_counts)) == (3000, 30_000)
    assert shuffled_bytes[0] < measure(requests).bytes / 5


@pytest.mark.parametrize("histories, most_blocks", [(10, 8), (300, 30)])
def test_blocks_are_sized_by_distinct_key_count(
    spark, tight_limits, histories, most_blocks
):
    lookup_table = measure(
        spark.range(3000).selectExpr("id as key", "array_repeat(0D, 60) as values")
    )
    request_counts, lookup_row_counts, match_counts = look_up(
        make_requests(spark, histories), lookup_table
    )
    assert (sum(request_counts), sum(match_counts)) == (3000, 30_000)
    assert len(request_counts) <= most_blocks and max(
        lookup_row_counts
    ) * lookup_table.row_bytes <= TASK_BYTES.of(spark)
