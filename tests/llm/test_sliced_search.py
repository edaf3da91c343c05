import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nextshelf.llm import bit_slices, queries, sliced_search
from nextshelf.llm.sliced_search import BitSlicedIndex
from nextshelf.runtime import materialize
from tests.compare import assert_matches_sql, collect_sorted_tuples
from tests.llm.corpora import with_conflicting_columns
from tests.llm.vectors import INVALID_VECTORS, embeddings, quantise_rows, random_vectors


def brute_force_search(rows, query_rows, k, exclude_own_id=True, width=40):
    candidates = [row for row in quantise_rows(rows, 1024, width) if row[0] is not None]
    results = []
    for query_id, query in quantise_rows(query_rows, 1024, width):
        scored = sorted(
            (-int(query @ vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id or not exclude_own_id
        )
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


@settings(max_examples=60, deadline=None)
@given(
    st.integers(1, 150),
    st.integers(1, 30),
    st.sampled_from([1, 9, 2**22]),
    st.integers(1, 12),
    st.integers(0, 99),
)
def test_bitmap_arithmetic_returns_top_k_rows_and_weighted_sums(
    n_rows, n_attributes, bound, k, seed
):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2 * bound, (n_attributes, n_rows))
    weights = rng.integers(-bound, bound, (5, n_attributes))
    eligible = rng.random((5, n_rows)) < 0.9
    expected = weights @ values
    totals, bias = bit_slices.WeightedSums(bit_slices.to_bit_slices(values)).of(weights)
    query_indices, row_indices = bit_slices.top_k_rows(
        totals, bit_slices.pack_bitmaps(eligible), k
    )
    assert (
        bit_slices.values_at(totals, query_indices, row_indices) - bias
        == expected[query_indices, row_indices]
    ).all()
    for query_index in range(5):
        top_k = sorted(
            np.flatnonzero(eligible[query_index]),
            key=lambda row_index: -expected[query_index, row_index],
        )[:k]
        assert row_indices[query_indices == query_index].tolist() == sorted(top_k)


def test_top_inner_products_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.top_inner_products(spark, sample_dir),
        sample_dir,
        queries.TOP_INNER_PRODUCTS_SQL,
    )


def test_search_with_ties_and_duplicate_vectors_matches_brute_force(
    spark, either_limits
):
    vectors = random_vectors(0, 2000, 24)
    rows = [(i - 50, vectors[i if i % 3 else 0]) for i in range(2000)]
    index = BitSlicedIndex.build(embeddings(spark, rows), segment_values=24 * 100)
    assert index.segments.rows >= 20
    assert collect_sorted_tuples(
        index.search(embeddings(spark, rows[::10]))
    ) == brute_force_search(rows, rows[::10], 10)


def test_later_passes_shuffle_only_rows_meeting_score_threshold(spark, monkeypatch):
    vectors = random_vectors(3, 3000, 8)
    match_counts = []
    original_matches = sliced_search._matches

    def matches_spy(*args):
        matches_df = materialize(original_matches(*args))
        match_counts.append(matches_df.count())
        return matches_df

    monkeypatch.setattr(sliced_search, "_matches", matches_spy)
    monkeypatch.setattr(BitSlicedIndex, "_parts", lambda *_: (40, 1))
    rows = [(i * 7 % 3001, vectors[i if i % 3 else 0]) for i in range(3000)]
    query_rows = [*rows[::100], (-1, [0.0])]
    index = BitSlicedIndex.build(embeddings(spark, rows), segment_values=8 * 15)
    assert collect_sorted_tuples(
        index.search(embeddings(spark, query_rows), 5)
    ) == brute_force_search(rows, query_rows, 5)
    assert len(match_counts) == 3 and sum(match_counts) < 0.4 * 40 * 5 * len(query_rows)


def test_query_with_fewer_than_k_results_has_no_score_threshold(spark, monkeypatch):
    monkeypatch.setattr(BitSlicedIndex, "_parts", lambda *_: (7, 2))
    query_rows = list(enumerate(random_vectors(4, 12, 4)))
    index = BitSlicedIndex.build(embeddings(spark, query_rows * 2), segment_values=4)
    assert collect_sorted_tuples(
        index.search(embeddings(spark, query_rows), 21)
    ) == brute_force_search(query_rows * 2, query_rows, 21)


def test_high_dimensional_vector_does_not_pad_other_vectors(spark):
    rows = [*enumerate(random_vectors(5, 900, 8)), (900, random_vectors(6, 1, 2000)[0])]
    index = BitSlicedIndex.build(embeddings(spark, rows))
    assert collect_sorted_tuples(
        index.segments.frame.filter("size(floors) > 8").select(F.col("ids")[0])
    ) == [(900,)]
    assert (
        index.segments.frame.filter("size(floors) = 8")
        .agg(F.sum(F.size("ids")))
        .first()[0]
        == 900
    )
    assert collect_sorted_tuples(
        index.search(embeddings(spark, rows[::300]))
    ) == brute_force_search(rows, rows[::300], 10, width=2000)


@pytest.mark.parametrize("exclude_own_id", [True, False])
def test_search_handles_edge_case_rows(spark, exclude_own_id):
    query_rows = [
        *enumerate(
            [[], [0.0], [-0.0001, 2.0], [1.0] * 40, [0.5, -3.0, 1.0], *INVALID_VECTORS]
        ),
        (2**63 - 1, [1.0]),
    ]
    rows = [*query_rows, query_rows[2], query_rows[2], (None, [9.0, 9.0])]
    embeddings_df = with_conflicting_columns(embeddings(spark, rows))
    results_df = BitSlicedIndex.build(embeddings_df).search(
        embeddings_df, 20, exclude_own_id
    )
    assert collect_sorted_tuples(results_df) == brute_force_search(
        rows, query_rows, 20, exclude_own_id
    )


def test_search_without_queries_or_candidates_returns_no_rows(spark):
    single_row_df = embeddings(spark, [(0, [1.0])])
    empty_df = embeddings(spark, [])
    for candidates_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert BitSlicedIndex.build(candidates_df).search(queries_df).count() == 0


def test_reloaded_index_returns_same_results(spark, tmp_path):
    embeddings_df = embeddings(spark, list(enumerate(random_vectors(1, 90, 5))))
    index = BitSlicedIndex.build(embeddings_df, scale=8)
    index.save(str(tmp_path))
    assert collect_sorted_tuples(
        BitSlicedIndex.load(spark, str(tmp_path)).search(embeddings_df, 3)
    ) == collect_sorted_tuples(index.search(embeddings_df, 3))


def test_build_rejects_components_that_could_overflow_scores(spark):
    with pytest.raises(Exception, match="smaller scale"):
        BitSlicedIndex.build(embeddings(spark, [(0, [1e30])]))


@pytest.mark.parametrize("large", [5000.0, -3e7, 2.0**42])
def test_large_components_are_exact_when_scores_do_not_overflow(spark, large):
    rows = list(enumerate(random_vectors(2, 60, 8)))
    rows[0][1][3], rows[7][1][5] = large, -large
    embeddings_df = embeddings(spark, rows)
    assert collect_sorted_tuples(
        BitSlicedIndex.build(embeddings_df).search(embeddings_df, 4)
    ) == brute_force_search(rows, rows, 4)


def test_search_raises_when_score_overflows_long(spark):
    embeddings_df = embeddings(spark, [(0, [1e7]), (1, [2e7])])
    with pytest.raises(Exception, match="does not fit in a long"):
        BitSlicedIndex.build(embeddings_df).search(embeddings_df).collect()
