"""Tests for exact nearest-neighbour search."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from nextshelf.neighbours import cells
from nextshelf.neighbours.distances import get_metric
from nextshelf.neighbours.exact import knn_join, pair_distances
from nextshelf.runtime import BROADCAST_BYTES, measure
from nextshelf.session import session_settings
from tests import brute_force
from tests.compare import collect_sorted_tuples

DENSE_SCHEMA = "id long, vector array<double>"
SPARSE_SCHEMA = "id long, vector struct<indices: array<long>, values: array<double>>"
DISTANCES = {
    "cosine": lambda vectors: (
        1 - np.abs(brute_force.cosine_similarities(vectors))
    ).round(9),
    "signed_cosine": lambda vectors: (
        1 - brute_force.cosine_similarities(vectors)
    ).round(9),
    "jaccard": lambda vectors: 1 - brute_force.jaccard_similarities(vectors),
    "l2": lambda vectors: brute_force.lengths(vectors, vectors).round(9),
}


@pytest.fixture(scope="module")
def matrix():
    """Return 90 vectors, including 30 duplicates, a zero vector, a negated vector and a near-duplicate."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(90, 12)) * (rng.random((90, 12)) < 0.4)
    vectors[::3] = vectors[0] * 1000
    vectors[1], vectors[2], vectors[4] = 0, -vectors[0], vectors[0] * (1 + 1e-10)
    return vectors


def make_vector_df(spark, vectors, sparse=False):
    if not sparse:
        return spark.createDataFrame(enumerate(vectors.tolist()), DENSE_SCHEMA)
    return spark.createDataFrame(
        [
            (n, (np.flatnonzero(v).tolist(), v[v != 0].tolist()))
            for n, v in enumerate(vectors)
        ],
        SPARSE_SCHEMA,
    )


def assert_nearest(actual_df, vectors, metric, k, pair_filter=lambda a, b: True):
    ids = np.flatnonzero(vectors.any(axis=1) | (metric == "l2")).tolist()
    expected = []
    for a, distances in zip(ids, DISTANCES[metric](vectors[ids])):
        ranked = sorted(
            (distance, b)
            for b, distance in zip(ids, distances)
            if a != b and pair_filter(a, b)
        )
        expected += [(a, b, distance) for distance, b in ranked[:k]]
    np.testing.assert_allclose(
        collect_sorted_tuples(actual_df), sorted(expected), atol=1.5e-9, rtol=0
    )


@pytest.mark.parametrize("metric", DISTANCES)
@pytest.mark.parametrize("sparse", [False, True])
def test_exact_search_matches_brute_force(spark, matrix, tight_limits, metric, sparse):
    assert_nearest(
        knn_join(make_vector_df(spark, matrix, sparse), None, 5, metric),
        matrix,
        metric,
        5,
    )


@pytest.fixture
def scored_pairs(monkeypatch):
    """Record the number of candidate pairs per cell for each call to the search kernel."""
    pair_counts = []
    original_search = cells.search_seats

    def search_spy(assignments, *args):
        counts_df = assignments.frame.groupBy("cell").agg(
            F.count_if("is_source") * F.count_if("in_pool")
        )
        pair_counts.extend(count for _, count in collect_sorted_tuples(counts_df))
        return original_search(assignments, *args)

    monkeypatch.setattr(cells, "search_seats", search_spy)
    return pair_counts


@pytest.mark.parametrize("metric", ["cosine", "jaccard", "l2"])
def test_inverted_index_prunes_pairs_when_all_vectors_share_a_feature(
    spark, scored_pairs, metric
):
    count, rng = 1200, np.random.default_rng(2)
    vectors = np.zeros((count, 1 + count // 2))
    vectors[:, 0] = rng.uniform(0.1, 0.3, count)
    row_indices = np.arange(count)[:, None]
    vectors[row_indices, 1 + row_indices // 8 * 4 + np.arange(4)] = rng.uniform(
        1, 2, (count, 4)
    )
    assert_nearest(
        knn_join(make_vector_df(spark, vectors, sparse=True), None, 5, metric),
        vectors,
        metric,
        5,
    )
    assert 5 * count <= sum(scored_pairs) < 50 * count


def search_with_shared_cells(spark, matrix):
    vectors = measure(make_vector_df(spark, matrix, sparse=True))
    assignments = vectors.frame.select(
        "id", F.explode(F.sequence(F.lit(1), F.lit(40))).alias("cell")
    )
    return cells.search_seats(
        measure(cells.union_sources_and_pool(assignments, assignments)),
        vectors,
        vectors,
        5,
        get_metric("l2"),
    )


def test_small_vector_table_is_broadcast_instead_of_shuffled(spark, matrix):
    neighbour_lists = search_with_shared_cells(spark, matrix)
    plan = neighbour_lists._jdf.queryExecution().executedPlan().toString()
    assert plan.count("- Exchange ") == 1 and plan.index(
        "BroadcastHashJoin"
    ) < plan.index("- Exchange ")
    assert_nearest(
        cells.explode_to_pairs(cells.merge_lists(neighbour_lists, 5, 1)),
        matrix,
        "l2",
        5,
    )


def test_non_broadcast_vectors_are_shuffled_once_per_block_not_per_cell(
    spark, matrix, monkeypatch
):
    rows_per_block = []
    original_by_block = cells.by_block
    with monkeypatch.context() as patch, session_settings(
        spark, {BROADCAST_BYTES.key: "0"}
    ):
        patch.setattr(
            cells,
            "by_block",
            lambda df, count: rows_per_block.append(df.count() / count)
            or original_by_block(df, count),
        )
        neighbour_lists = search_with_shared_cells(spark, matrix)
    assert rows_per_block == [2 * len(matrix)]
    assert_nearest(
        cells.explode_to_pairs(cells.merge_lists(neighbour_lists, 5, 1)),
        matrix,
        "l2",
        5,
    )


@pytest.mark.parametrize("metric", DISTANCES)
def test_disjoint_vectors_fill_top_k_in_id_order_and_opposite_vectors_rank_last(
    spark, metric
):
    vectors = np.vstack(
        [
            np.eye(40),
            -np.eye(40)[:20],
            np.eye(40)[::2] + np.eye(40)[1::2],
            -np.ones((1, 40)),
        ]
    )[::-1]
    assert_nearest(
        knn_join(make_vector_df(spark, vectors, sparse=True), None, 4, metric),
        vectors,
        metric,
        4,
    )


def test_shortlisting_large_candidate_pool_preserves_exact_results(spark):
    vectors = np.random.default_rng(1).normal(size=(400, 6)).round(0)
    assert_nearest(
        knn_join(make_vector_df(spark, vectors), None, 3, "l2"), vectors, "l2", 3
    )


def test_knn_join_excludes_matching_ids_across_tables(spark, matrix):
    vectors_df = make_vector_df(spark, matrix)
    actual_df = knn_join(
        vectors_df.filter("id < 20"), vectors_df.filter("id >= 10"), 100, "l2"
    )
    assert_nearest(actual_df, matrix, "l2", 100, lambda a, b: a < 20 and b >= 10)


def test_each_source_candidate_pair_is_assigned_to_exactly_one_tile(spark):
    members = spark.range(30).selectExpr(
        "id", "id < 20 as is_source", "id >= 10 as in_pool"
    )
    assignments = cells.in_tiles(members, F.lit(3), F.lit(4)).collect()
    pairs = [
        (a.id, b.id)
        for a in assignments
        for b in assignments
        if a.tile == b.tile and a.is_source and b.in_pool
    ]
    assert sorted(pairs) == [(a, b) for a in range(20) for b in range(10, 30)]
    assert len(assignments) == 10 * 4 + 10 * (4 + 3 - 1) + 10 * 3


def test_distances_between_opposite_vectors(spark):
    vectors_df = make_vector_df(spark, np.array([[1.0, 0], [-1, 0], [0, 0]]))
    pairs_df = spark.createDataFrame([(0, 1), (0, 2), (0, 9)], "a long, b long")
    actual_df = pair_distances(
        pairs_df, vectors_df, "a", "b", **{metric: metric for metric in DISTANCES}
    )
    assert collect_sorted_tuples(actual_df) == [
        (0, 1, 0.0, 2.0, 0.0, 2.0),
        (0, 2, None, None, None, 1.0),
    ]


def test_duplicate_vectors_are_dropped_only_above_limit(spark, matrix, either_limits):
    pool = measure(make_vector_df(spark, matrix))
    metric = get_metric("l2")
    assert cells.limit_duplicate_vectors(pool, 29, metric) is pool
    retained_ids = collect_sorted_tuples(
        cells.limit_duplicate_vectors(pool, 5, metric).frame.select("id")
    )
    assert retained_ids == [(n,) for n in range(90) if n % 3 or n < 18]
