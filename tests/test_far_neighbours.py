"""Tests for exact k-NN search on sparse vectors whose neighbours are too distant for effective index pruning."""

import numpy as np
import pytest

from nextshelf.neighbours import cells, exact
from nextshelf.neighbours.distances import Cosine
from nextshelf.neighbours.matrices import DenseMatrix
from nextshelf.runtime import TASK_BYTES, measure
from nextshelf.session import session_settings
from tests.test_neighbours import make_vector_df, assert_nearest


def make_unrelated_vectors(count):
    """Generate random vectors with skewed feature frequencies, ranging from always present to rare."""
    rng = np.random.default_rng(0)
    return rng.uniform(0.5, 1, (count, 60)) * (
        rng.random((count, 60)) < 2 / np.arange(1, 61)
    )


@pytest.mark.parametrize("parts", [2, 5])
def test_tiled_join_replicates_sparse_vectors_once_per_partition_of_other_side(
    spark, monkeypatch, parts
):
    def tiling_spy(*args):
        tiled_row_counts.append(original_in_tiles(*args).count())
        return original_in_tiles(*args)

    vectors = make_unrelated_vectors(300)
    tiled_row_counts = []
    original_in_tiles = cells.in_tiles
    table = measure(make_vector_df(spark, vectors, sparse=True))
    monkeypatch.setattr(cells, "in_tiles", tiling_spy)
    with session_settings(spark, {TASK_BYTES.key: str(table.bytes // parts + 1)}):
        assert_nearest(
            exact._tiled_knn_join(table, table, 20, Cosine()), vectors, "cosine", 20
        )
    assert sum(tiled_row_counts) <= (2 * parts + 2) * len(vectors)


def test_sparse_dot_products_include_common_and_rare_features():
    sources, pool = np.split(make_unrelated_vectors(3050), [50])
    products = DenseMatrix(sources).sparse().products(DenseMatrix(pool).sparse())
    np.testing.assert_allclose(products, sources @ pool.T, rtol=0, atol=1e-12)


def test_most_vectors_skip_inverted_index_when_pruning_is_ineffective(
    spark, monkeypatch
):
    def search_spy(assignments, sources, *args):
        source_counts.append(sources.rows)
        return original_search(assignments, sources, *args)

    vectors = make_unrelated_vectors(2100)
    source_counts = []
    original_search = cells.search_seats
    monkeypatch.setattr(cells, "search_seats", search_spy)
    assert_nearest(
        exact.knn_join(
            make_vector_df(spark, vectors, sparse=True), None, 20, "jaccard"
        ),
        vectors,
        "jaccard",
        20,
    )
    assert sum(source_counts) < len(vectors) / 10
