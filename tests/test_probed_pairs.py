"""Tests for the number of distance computations in a task that probes many small cells."""

import numpy as np
import pyarrow as pa
import pytest

from nextshelf.functions import arrow
from nextshelf.neighbours import cells
from nextshelf.neighbours.distances import METRICS


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("sparse", [False, True])
def test_distance_is_computed_once_per_pair_across_probes(metric, sparse):
    class CountingMetric(type(METRICS[metric])):
        def distances(self, similarities, *args):
            pair_counts.append(len(similarities))
            return super().distances(similarities, *args)

    ids = np.arange(400)
    rng = np.random.default_rng(0)
    pair_counts = []
    values = rng.normal(size=(400, 30)) * (rng.random((400, 30)) < 0.6)
    vectors = arrow.from_matrix(values)
    if sparse:
        indices = arrow.from_matrix(np.tile(np.arange(30), (400, 1)))
        vectors = pa.StructArray.from_arrays([indices, vectors], ["indices", "values"])
    members = pa.table(
        {
            "id": ids,
            "vector": vectors,
            "cell": ids // 4,
            "is_source": ids >= 0,
            "in_pool": ids >= 0,
        }
    )
    actual = cells._probe_block(
        lambda _: [ids // 4, ids // 2] * 5, members, 2, CountingMetric()
    )
    assert actual.sort_by("id").equals(
        cells._search_block(members, 2, METRICS[metric]).sort_by("id")
    )
    assert sum(pair_counts) == 400 * 3
