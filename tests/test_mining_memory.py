"""Tests for the peak memory usage of an itemset mining task."""

import numpy as np
import pyarrow as pa

from nextshelf.functions import arrow
from nextshelf.operators import itemsets
from tests.memory import measure_peak_memory


def test_mine_group_stays_within_memory_budget():
    basket_count, catalogue_size = 100_000, 2 * 10**6
    # Each run of four baskets shares its last two items; all other items are unique.
    shared_items = 10**6 + np.arange(basket_count)[:, None] // 4 * 2 + np.arange(2)
    keys = np.hstack(
        [np.arange(basket_count * 8).reshape(basket_count, 8), shared_items]
    )
    array_columns = {"suffix": keys[:, :0], "keys": keys, "own": keys[:, -1:]}
    group = pa.table(
        {name: arrow.from_matrix(values) for name, values in array_columns.items()}
        | {"weight": np.ones(basket_count, int)}
    )
    actual, peak_bytes = measure_peak_memory(
        itemsets._mine_group, group, catalogue_size, 3
    )
    expected = [*shared_items[::4, 1:].tolist(), *shared_items[::4, ::-1].tolist()]
    assert sorted(actual["codes"].to_pylist()) == sorted(expected) and set(
        actual["n"].to_pylist()
    ) == {4}
    assert peak_bytes < itemsets._MINED_ENTRY_BYTES * keys.size
