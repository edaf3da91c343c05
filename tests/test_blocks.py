"""Tests for block-wise lookups against a table that is too large to broadcast."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nextshelf.functions import arrow
from nextshelf.operators.blocks import map_with_lookup


@pytest.mark.parametrize("histories", [200, 1])
def test_rows_with_same_keys_share_lookup_rows_in_balanced_blocks(
    spark, tight_limits, histories
):
    def get_block_stats(batch, lookup_rows):
        matched = (
            arrow.lookup_indices(arrow.unnest(batch["history"])[1], lookup_rows["key"])
            >= 0
        )
        return pa.table(
            {
                "rows": [len(batch)],
                "copies": [len(lookup_rows)],
                "found": [matched.sum()],
            }
        )

    requests = spark.range(6000).selectExpr(
        f"sequence(id % {histories} * 10, id % {histories} * 10 + 9) as history"
    )
    lookup_df = spark.range(2000).toDF("key")
    schema = "rows long, copies long, found long"
    block_sizes, lookup_sizes, match_counts = zip(
        *map_with_lookup(
            requests, F.col("history"), lookup_df, get_block_stats, schema
        ).collect()
    )
    assert (sum(block_sizes), sum(match_counts)) == (6000, 60_000)
    assert len(block_sizes) >= 5 and max(block_sizes) < 2 * 6000 / len(block_sizes)
    assert sum(lookup_sizes) <= 10 * (histories + len(block_sizes))
