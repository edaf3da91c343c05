"""Tests that a search task's peak memory usage stays small relative to its input size."""

import numpy as np
import pyarrow as pa

from nextshelf.functions import arrow
from nextshelf.neighbours import cells
from nextshelf.neighbours.distances import Euclidean
from nextshelf.neighbours.matrices import DenseMatrix
from tests.memory import measure_peak_memory


def test_list_merge_peak_memory_is_below_input_size():
    source_count, partition_count, k = 5000, 4, 100
    distances = (
        np.random.default_rng(0).random((partition_count, source_count, k)).round(3)
    )
    candidates = np.broadcast_to(
        np.arange(partition_count * k).reshape(partition_count, 1, k), distances.shape
    )
    partial_results = [
        pa.table(
            {
                "id": np.arange(source_count),
                "candidates": arrow.from_matrix(ids),
                "distances": arrow.from_matrix(dists),
            }
        )
        for ids, dists in zip(candidates, distances)
    ]
    merged, peak_bytes = measure_peak_memory(
        cells._merge_lists_in_batches, [*partial_results, partial_results[0]], k
    )
    expected_ids = np.sort(np.argsort(np.hstack(distances), kind="stable")[:, :k])
    assert (arrow.to_matrix(merged.sort_by("id")["candidates"]) == expected_ids).all()
    assert peak_bytes < sum(table.nbytes for table in partial_results)


def test_multi_cell_probe_peak_memory_is_below_input_size():
    ids = np.arange(20_000)
    values = np.random.default_rng(0).normal(size=(20_000, 100))
    indices = ids[:, None] // 10 * 100 + np.arange(100)
    vectors = pa.StructArray.from_arrays(
        [arrow.from_matrix(indices), arrow.from_matrix(values)], ["indices", "values"]
    )
    members = pa.table(
        {
            "id": ids,
            "vector": vectors,
            "cell": ids * 0,
            "is_source": ids % 10 == 0,
            "in_pool": ids >= 0,
        }
    )
    neighbour_lists, peak_bytes = measure_peak_memory(
        cells._probe_block,
        lambda _: [ids // 10, ids // 5, ids],
        members,
        1,
        Euclidean(),
    )
    vectors_by_cell = values.reshape(-1, 10, 100)
    expected_ids = (
        ids[::10]
        + 1
        + np.linalg.norm(
            vectors_by_cell[:, 1:] - vectors_by_cell[:, :1], axis=2
        ).argmin(axis=1)
    )
    assert (
        neighbour_lists.sort_by("id")["candidates"].to_pylist()
        == expected_ids[:, None].tolist()
    )
    assert peak_bytes < members.nbytes


def test_sparse_dot_products_do_not_materialize_all_feature_matches():
    sources, pool = np.split(np.random.default_rng(0).normal(size=(2128, 30)), [128])
    products, peak_bytes = measure_peak_memory(
        DenseMatrix(sources).sparse().products, DenseMatrix(pool).sparse()
    )
    assert np.allclose(products, sources @ pool.T, rtol=0, atol=1e-12)
    assert peak_bytes < 10 * products.nbytes
