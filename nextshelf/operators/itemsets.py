"""Frequent itemset mining with parallel FP-growth (Li et al. 2008), keeping the item list in a DataFrame.

Items are encoded as integers in descending order of support and partitioned into *groups* of consecutive
codes, each sized for roughly one task. A basket is sent once to every group that contains one of its
items, truncated after its last item in that group. The group's FP-tree then yields all itemsets whose
least frequent item belongs to the group.

An item whose load alone is too large for one task becomes a *branch*: its conditional transactions (the
basket prefixes before it) are mined the same way at the next level, with that item added to every itemset.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.functions import arrow
from nextshelf.functions.columns import alias_columns
from nextshelf.operators.blocks import BLOCK, by_block, map_with_lookup
from nextshelf.operators.fp_trees import FPForest
from nextshelf.operators.skew import SkewAwareGroups
from nextshelf.runtime import TASK_BYTES, MeasuredFrame, cores, materialize, measure

# Task memory used per transaction entry during mining.
_MINED_ENTRY_BYTES = 64
_MIN_GROUP_LOAD = 2**14
# A task builds FP-trees for a few items at a time, in batches of roughly this many entries.
_ENTRIES_PER_FOREST = 2**17
# ``keys`` encodes each item of a transaction as: item code + catalogue size * branch ID.
_TRANSACTION_SCHEMA = "suffix array<long>, keys array<long>, weight long"
_ITEMSET_SCHEMA = "codes array<long>, n long"


def mine_frequent_itemsets(
    baskets: DataFrame, supports: DataFrame, min_count: int
) -> DataFrame:
    """Return sorted ``items`` and ``basket_count`` per itemset, given weighted baskets and frequent items' ``support``."""
    supports = measure(supports.select(F.col("item").alias("key"), "support"))
    encoded_items = SkewAwareGroups(supports, [], ["key"]).numbered(
        supports.frame, [-F.col("support"), "key"], "code", start=0
    )
    codes = measure(encoded_items.drop("support"))
    catalogue, itemset_dfs = max(codes.rows, 1), []
    transactions = map_with_lookup(
        baskets.select("items", "weight"),
        F.col("items"),
        codes,
        _encode,
        _TRANSACTION_SCHEMA,
    )
    while True:
        transactions = measure(
            transactions, load=F.sum(F.size("keys") * (F.size("keys") + 1.0) / 2)
        )
        assignments = _assign_item_groups(transactions, min_count)
        partitioned = group_transactions(transactions.frame, assignments, catalogue)
        partitioned = (
            materialize(partitioned) if assignments.stats["branches"] else partitioned
        )
        groups = by_block(
            partitioned.filter(F.col(BLOCK).isNotNull()),
            (assignments.stats["last_group"] or 0) + 1,
        )
        itemset_dfs.append(
            groups.applyInArrow(
                lambda table: _mine_group(table, catalogue, min_count), _ITEMSET_SCHEMA
            )
        )
        if not assignments.stats["branches"]:
            break
        branches = partitioned.filter(F.col(BLOCK).isNull())
        transactions = (
            branches.filter(F.size("keys") > 0)
            .groupBy("suffix", "keys")
            .agg(F.sum("weight").alias("weight"))
        )
        itemset_dfs.append(branches.groupBy("suffix").agg(F.sum("weight")))

    item_lookup = codes.renamed({"key": "item"}).renamed({"code": "key"})
    schema = f"items {dict(baskets.dtypes)['items']}, basket_count long"
    encoded_itemsets = reduce(DataFrame.union, itemset_dfs)
    if item_lookup.fits_broadcast:
        # Mining and decoding in the same stage would require two Python workers per task.
        encoded_itemsets = materialize(encoded_itemsets)
    itemsets = map_with_lookup(
        encoded_itemsets, F.col("codes"), item_lookup, _decode, schema
    )
    return itemsets.withColumn("items", F.sort_array("items"))


def _assign_item_groups(transactions: MeasuredFrame, min_count: int) -> MeasuredFrame:
    """Assign each frequent ``key`` to a group, or to a new ``branch`` if its load is too large for one task."""
    spark = transactions.frame.sparkSession
    load = F.col("load")
    max_load = TASK_BYTES.of(spark) // _MINED_ENTRY_BYTES
    load_per_group = min(
        max_load,
        max(
            _MIN_GROUP_LOAD, math.ceil((transactions.stats["load"] or 0) / cores(spark))
        ),
    )
    entries = transactions.frame.select(
        "weight", F.posexplode("keys").alias("depth", "key")
    )
    counts = entries.groupBy("key").agg(
        *alias_columns(support=F.sum("weight"), load=F.sum(F.col("depth") + 1))
    )
    frequent_keys = measure(counts.filter(F.col("support") >= min_count))
    is_branch = load > max_load
    running_totals = SkewAwareGroups(frequent_keys, [], ["key"]).running(
        frequent_keys.frame,
        ["key"],
        reached=F.when(is_branch, 0).otherwise(load),
        branch=is_branch.cast("long"),
    )
    group_id = (
        F.when(~is_branch, F.floor((F.col("reached") - load) / load_per_group))
        .otherwise(-1)
        .cast("int")
    )
    assignments = running_totals.select("key", group_id.alias("group"), "branch")
    return measure(
        assignments,
        last_group=F.max(F.greatest("group", F.lit(0))),
        branches=F.max("branch"),
    )


def group_transactions(
    transactions: DataFrame, placed: MeasuredFrame, catalogue: int
) -> DataFrame:
    """Emit one prefix of each transaction per group and per new branch. ``own`` holds the keys assigned to the group."""
    schema = f"{_TRANSACTION_SCHEMA}, {BLOCK} int, own array<long>"
    return map_with_lookup(
        transactions,
        F.col("keys"),
        placed,
        partial(_partition_transactions, catalogue),
        schema,
    )


def _encode(baskets: pa.Table, codes: pa.Table) -> pa.Table:
    basket_idx, lookup_idx = _lookup_entries(baskets["items"], codes)
    item_codes = arrow.numbers(codes["code"])[lookup_idx]
    lengths = np.bincount(basket_idx, minlength=len(baskets))
    keys = arrow.nest(lengths, item_codes[np.lexsort((item_codes, basket_idx))])
    suffix = arrow.nest(lengths * 0, item_codes[:0])
    return pa.table(
        {"suffix": suffix, "keys": keys, "weight": baskets["weight"]}
    ).filter(lengths > 0)


def _decode(itemsets: pa.Table, names: pa.Table) -> pa.Table:
    lengths, codes = arrow.unnest(itemsets["codes"])
    items = arrow.as_contiguous_array(names["item"]).take(
        arrow.lookup_indices(codes, names["key"])
    )
    return pa.table(
        {"items": arrow.nest(lengths, items), "basket_count": itemsets["n"]}
    )


def _lookup_entries(
    lists: arrow.ArrowColumn, lookup_table: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent list index and lookup row index of each entry that matches a key in the lookup table."""
    lengths, entries = arrow.unnest(lists)
    lookup_idx = arrow.lookup_indices(entries, lookup_table["key"])
    return arrow.parent_indices(lengths)[lookup_idx >= 0], lookup_idx[lookup_idx >= 0]


def _partition_transactions(
    catalogue: int, transactions: pa.Table, placed: pa.Table
) -> pa.Table:
    transaction_idx, lookup_idx = _lookup_entries(transactions["keys"], placed)
    keys, group_ids, branch_ids = (
        arrow.numbers(placed[name])[lookup_idx] for name in ("key", "group", "branch")
    )
    # Emit one prefix per (transaction, group) pair, plus one for each entry that becomes a branch.
    order = np.lexsort((group_ids, transaction_idx))
    is_prefix_end = np.ones(len(order), bool)
    is_prefix_end[:-1] = (
        (np.diff(transaction_idx[order]) != 0)
        | (np.diff(group_ids[order]) != 0)
        | (group_ids[order[:-1]] < 0)
    )
    last_idx = order[is_prefix_end]
    owned_counts = np.diff(np.flatnonzero(is_prefix_end), prepend=-1)

    source_idx = transaction_idx[last_idx]
    is_branch = group_ids[last_idx] < 0
    starts = np.searchsorted(transaction_idx, source_idx)
    lengths = last_idx - starts + ~is_branch
    prefix_keys = keys[arrow.concat_ranges(starts, lengths)]
    branch_keys = (
        np.repeat(branch_ids[last_idx], lengths) * catalogue + prefix_keys % catalogue
    )
    prefix_keys = np.where(np.repeat(is_branch, lengths), branch_keys, prefix_keys)
    suffixes = np.column_stack(
        [_suffixes(transactions)[source_idx], keys[last_idx] % catalogue]
    )
    suffix_mask = np.arange(suffixes.shape[1]) < suffixes.shape[1] - ~is_branch[:, None]
    return pa.table(
        {
            "suffix": arrow.nest(suffix_mask.sum(axis=1), suffixes[suffix_mask]),
            "keys": arrow.nest(lengths, prefix_keys),
            "weight": arrow.numbers(transactions["weight"])[source_idx],
            BLOCK: pa.array(group_ids[last_idx], mask=is_branch),
            "own": arrow.nest(owned_counts, keys[order]),
        }
    )


def _suffixes(transactions: pa.Table) -> np.ndarray:
    """Return the suffixes as a matrix. All suffixes at the same level have the same length."""
    lengths, codes = arrow.unnest(transactions["suffix"])
    return arrow.numbers(codes).reshape(len(lengths), lengths.max(initial=0))


def _mine_group(transactions: pa.Table, catalogue: int, min_count: int) -> pa.Table:
    lengths, keys = arrow.unnest(transactions["keys"])
    owned_entries = np.flatnonzero(
        arrow.lookup_indices(keys, arrow.unnest(transactions["own"])[1].unique()) >= 0
    )
    keys = arrow.numbers(keys)
    offsets = arrow.offsets(lengths)
    itemset_tables = []
    weights = arrow.numbers(transactions["weight"])
    suffixes = _suffixes(transactions)
    for entries in _batch_entries_by_key(owned_entries, keys, offsets):
        transaction_idx = np.searchsorted(offsets, entries, "right") - 1
        is_last = np.diff(transaction_idx, append=-1) != 0
        rows = transaction_idx[is_last]
        prefix_lengths = (entries - offsets[transaction_idx] + 1)[is_last]
        branch_ids, first_idx, tree_ids = np.unique(
            keys[offsets[rows]] // catalogue, return_index=True, return_inverse=True
        )
        forest = FPForest.of(
            tree_ids,
            prefix_lengths,
            keys[arrow.concat_ranges(offsets[rows], prefix_lengths)] % catalogue,
            weights[rows],
        )
        in_batch = np.isin(
            branch_ids[forest.tree] * catalogue + forest.item, np.unique(keys[entries])
        )
        for itemsets, counts in forest.itemsets(
            suffixes[rows[first_idx]], np.flatnonzero(in_batch), min_count
        ):
            itemset_tables.append(
                pa.table({"codes": arrow.from_matrix(itemsets), "n": counts})
            )
    return pa.concat_tables(itemset_tables)


def _batch_entries_by_key(
    entries: np.ndarray, keys: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Split ``entries`` (indices into ``keys``) by key into sorted batches of bounded load."""
    entries = entries[np.argsort(keys[entries])]
    key_offsets = arrow.offsets(np.unique(keys[entries], return_counts=True)[1])
    loads = np.add.reduceat(
        entries - offsets[np.searchsorted(offsets, entries, "right") - 1] + 1,
        key_offsets[:-1],
    )
    return (
        np.sort(entries[key_offsets[span.start] : key_offsets[span.stop]])
        for span in arrow.spans(loads, _ENTRIES_PER_FOREST)
    )
