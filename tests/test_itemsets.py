"""Tests for FP-trees and the partitioning of baskets across them."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nextshelf.operators import itemsets
from nextshelf.operators.fp_trees import FPForest
from nextshelf.runtime import TASK_BYTES
from tests.compare import collect_sorted_tuples


def brute_force_itemsets(baskets, min_count):
    counts = Counter(
        subset
        for basket in baskets
        for size in range(len(basket))
        for subset in combinations(sorted(basket), size + 1)
    )
    return sorted(
        (list(subset), count) for subset, count in counts.items() if count >= min_count
    )


@pytest.fixture
def dealt(monkeypatch):
    """Record the group and length of every stored transaction at each mining level."""
    levels = []
    original_group_transactions = itemsets.group_transactions

    def group_transactions_spy(*args):
        levels.append(
            collect_sorted_tuples(
                original_group_transactions(*args).select("block", F.size("keys"))
            )
        )
        return original_group_transactions(*args)

    monkeypatch.setattr(itemsets, "group_transactions", group_transactions_spy)
    return levels


@given(st.lists(st.sets(st.integers(0, 7)), max_size=25), st.integers(1, 4))
def test_fp_tree_shares_prefixes_and_yields_each_frequent_itemset_once(
    baskets, min_count
):
    items = np.array([item for basket in baskets for item in sorted(basket)], np.int64)
    lengths = np.array(list(map(len, baskets)), np.int64)
    forest = FPForest.of(lengths * 0, lengths, items, lengths * 0 + 1)
    assert len(forest.item) == len(
        {
            tuple(sorted(basket)[: n + 1])
            for basket in baskets
            for n in range(len(basket))
        }
    )

    frequent_nodes = np.flatnonzero(np.bincount(items)[forest.item] >= min_count)
    itemset_batches = forest.itemsets(
        np.empty((1, 0), np.int64), frequent_nodes, min_count
    )
    actual = sorted(
        (sorted(itemset.tolist()), count)
        for batch, counts in itemset_batches
        for itemset, count in zip(batch, counts)
    )
    assert actual == brute_force_itemsets(baskets, min_count)
