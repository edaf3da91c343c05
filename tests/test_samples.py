import math

import numpy as np

from nextshelf.operators.lists import rank_lists
from nextshelf.operators.samples import (
    build_lists,
    get_clicked_page_views,
    explode_lists,
    build_list_chunks,
)
from nextshelf.plans import samples
from nextshelf.sources.tables import load
from tests import brute_force
from tests.brute_force import group_by_key, index_by_key
from tests.compare import collect_rows, collect_sorted_tuples


def test_rank_lists_orders_by_score_and_limits_to_top_n(spark):
    df = spark.createDataFrame(
        [(0, 1, 1.0), (1, 1, 3.5), (2, 1, 2.1)], "row_id int, list_id int, score double"
    )
    assert collect_sorted_tuples(rank_lists(df).select("row_id", "list_rank")) == [
        (0, 3),
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted_tuples(rank_lists(df, top_n=1).select("row_id")) == [(1,)]


def test_build_and_explode_round_trip_drops_lists_without_clicks(spark):
    impressions_df = spark.createDataFrame(
        [
            (1, "p", None, "late", "c", 0),
            (2, "p", 1, "second", "b", 2),
            (3, "p", 0, None, "a", 0),
            (4, "q", 0, "x", "d", 0),
        ],
        "impression_id long, pv_id string, pos int, device string, item_id string, relevance long",
    )
    lists_df = build_lists(impressions_df, ["device"])
    assert collect_sorted_tuples(lists_df) == [("p", None, ["a", "b", "c"], [0, 2, 0])]
    assert collect_sorted_tuples(explode_lists(lists_df)) == [
        ("p", None, 0, "a", 0),
        ("p", None, 1, "b", 2),
        ("p", None, 2, "c", 0),
    ]


def test_chunking_splits_only_oversized_page_views_and_preserves_rows(
    spark, rough_dir, either_limits
):
    impressions_df = get_clicked_page_views(load(spark, rough_dir, "impressions"))
    chunks_by_pv = group_by_key(
        collect_rows(
            build_list_chunks(impressions_df, longest_part=30).orderBy("first_place")
        ),
        "pv_id",
    )
    full_lists = index_by_key(collect_rows(build_lists(impressions_df)), "pv_id")
    impressions_by_pv = group_by_key(
        [
            row
            for row in brute_force.samples(rough_dir).values()
            if row["pv_id"] is not None
        ],
        "pv_id",
    )
    assert set(chunks_by_pv) == {
        key
        for key, rows in impressions_by_pv.items()
        if any(row["relevance"] for row in rows)
    }
    assert [key for key, chunks in chunks_by_pv.items() if len(chunks) > 1] == ["busy"]
    for pv_id, chunks in chunks_by_pv.items():
        assert len(full_lists[pv_id]["item_ids"]) == len(
            impressions_by_pv[pv_id]
        ) and len(chunks) == math.ceil(len(impressions_by_pv[pv_id]) / 30)
        assert [item for chunk in chunks for item in chunk["item_ids"]] == full_lists[
            pv_id
        ]["item_ids"]
        assert {chunk["device"] for chunk in chunks} == {full_lists[pv_id]["device"]}
