"""FP-growth (Han, Pei and Yin 2000), vectorized over many trees within a task.

Items are integer codes assigned by descending frequency, and each transaction lists its codes in ascending order.
Transactions with a common prefix share tree nodes, so the prefix is counted and traversed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from nextshelf.functions import arrow

_ROOT = -1
_ENTRIES_PER_STEP = 2**18


class FPForest(NamedTuple):
    """FP-trees stored as per-node arrays. ``depth`` is a node's number of ancestors and ``count`` its support count."""

    tree: np.ndarray
    parent: np.ndarray
    item: np.ndarray
    count: np.ndarray
    depth: np.ndarray

    @classmethod
    def of(
        cls,
        tree_ids: np.ndarray,
        lengths: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
    ) -> FPForest:
        """Build the forest level by level from flattened transactions, inserting each into its assigned tree."""
        starts = arrow.offsets(lengths)[:-1]
        num_items = int(items.max(initial=0)) + 1
        levels = [np.empty((5, 0), np.int64)]
        num_nodes = 0
        active = np.flatnonzero(lengths)
        cursors = np.full(len(lengths), _ROOT)
        for depth in range(lengths.max(initial=0)):
            item = items[starts[active] + depth]
            parents = cursors[active] if depth else tree_ids[active]
            _, first, node_ids = np.unique(
                parents * num_items + item, return_index=True, return_inverse=True
            )
            counts = np.bincount(node_ids, weights[active]).astype(np.int64)
            first_txn = active[first]
            levels.append(
                np.stack(
                    [
                        tree_ids[first_txn],
                        cursors[first_txn],
                        item[first],
                        counts,
                        np.full(len(first), depth),
                    ]
                )
            )
            cursors[active] = num_nodes + node_ids
            active = active[lengths[active] > depth + 1]
            num_nodes = num_nodes + len(first)
        return cls(*np.hstack(levels))

    def paths(self, nodes: np.ndarray) -> np.ndarray:
        """Return the items on each node's prefix path, root first, concatenated into one array."""
        items = np.empty(self.depth[nodes].sum(), np.int64)
        positions = arrow.offsets(self.depth[nodes])[1:] - 1
        nodes = self.parent[nodes]
        while (has_item := nodes != _ROOT).any():
            positions = positions[has_item]
            nodes = nodes[has_item]
            items[positions] = self.item[nodes]
            positions = positions - 1
            nodes = self.parent[nodes]
        return items

    def itemsets(
        self, suffixes: np.ndarray, nodes: np.ndarray, min_count: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield frequent itemsets whose rarest item is at one of ``nodes``, batched by size, with support counts.

        Each itemset starts with its tree's row of ``suffixes``. For each (tree, item) pair it covers,
        ``nodes`` must include every matching node, and the item must be frequent in that tree.
        """
        num_items = int(self.item.max(initial=0)) + 1
        keys = self.tree[nodes] * num_items + self.item[nodes]
        headers, sizes = np.unique(keys, return_counts=True)
        nodes = nodes[np.argsort(keys, kind="stable")]
        header_ids = arrow.parent_indices(sizes)
        offsets = arrow.offsets(sizes)
        extended_suffixes = np.column_stack(
            [suffixes[headers // num_items], headers % num_items]
        )
        yield extended_suffixes, np.bincount(header_ids, self.count[nodes]).astype(
            np.int64
        )

        for span in arrow.spans(
            np.bincount(header_ids, self.depth[nodes]).astype(np.int64),
            _ENTRIES_PER_STEP,
        ):
            node_slice = slice(offsets[span.start], offsets[span.stop])
            conditional = self._conditional(
                nodes[node_slice], header_ids[node_slice], num_items, min_count
            )
            yield from conditional.itemsets(
                extended_suffixes, np.arange(len(conditional.item)), min_count
            )

    def _conditional(
        self, nodes: np.ndarray, header_ids: np.ndarray, num_items: int, min_count: int
    ) -> FPForest:
        """Build one conditional FP-tree per header from its nodes' prefix paths, pruning locally infrequent items."""
        path_ids = arrow.parent_indices(self.depth[nodes])
        items = self.paths(nodes)
        weights = self.count[nodes]
        _, pair_ids = np.unique(
            header_ids[path_ids] * num_items + items, return_inverse=True
        )
        is_frequent = np.bincount(pair_ids, weights[path_ids])[pair_ids] >= min_count
        return FPForest.of(
            header_ids,
            np.bincount(path_ids[is_frequent], minlength=len(nodes)),
            items[is_frequent],
            weights,
        )
