"""Python data loaders and brute-force reference implementations for queries that SQL cannot express."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np

from tests.compare import read_table_rows


def finite(value) -> bool:
    return value is not None and math.isfinite(value)


def group_by_key(rows, *keys) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return dict(groups)


def index_by_key(rows, *keys) -> dict:
    groups = group_by_key(rows, *keys)
    assert all(len(group) == 1 for group in groups.values()), f"{keys} is not a key"
    return {key: group[0] for key, group in groups.items()}


def impressions(data_dir) -> dict:
    return {
        row["impression_id"]: row for row in read_table_rows(data_dir, "impressions")
    }


def samples(data_dir) -> dict:
    rows = impressions(data_dir).items()
    return {
        key: row
        for key, row in rows
        if row["item_id"] is not None
        and row["relevance"] is not None
        and row["relevance"] >= 0
    }


def sequences(data_dir) -> dict:
    rows = read_table_rows(data_dir, "item_sequences")
    return {
        row["user_id"]: [token for token in (row["item_ids"] or "").split(",") if token]
        for row in rows
    }


def corpus(data_dir) -> tuple[dict, dict]:
    """Return the vocabulary's token counts and each user's in-vocabulary tokens."""
    tokens = sequences(data_dir)
    counts = Counter(token for sequence in tokens.values() for token in sequence)
    counts = {token: count for token, count in counts.items() if count >= 5}
    return counts, {
        user: [token for token in sequence if token in counts]
        for user, sequence in tokens.items()
    }


def load_item_matrix(data_dir, nonzero: bool = False) -> tuple[list, np.ndarray]:
    """Return the item IDs and vectors of all full-length, finite embeddings, ordered by ``row_no``."""
    rows = sorted(
        read_table_rows(data_dir, "item_vectors"), key=lambda row: row["row_no"]
    )
    rows = [
        row
        for row in rows
        if len(row["embedding"]) == 32 and all(map(finite, row["embedding"]))
    ]
    rows = [row for row in rows if any(row["embedding"]) or not nonzero]
    return [row["item_id"] for row in rows], np.array(
        [row["embedding"] for row in rows]
    )


def load_member_matrix(data_dir, nonzero: bool = False) -> tuple[list, np.ndarray]:
    feature_index = {
        feature: i
        for i, feature in enumerate(
            {row["line"] for row in read_table_rows(data_dir, "feature_list")}
        )
    }
    members = read_table_rows(data_dir, "member_bags")
    matrix = np.zeros((len(members), len(feature_index)))
    for vector, member in zip(matrix, members):
        for entry in filter(None, member["attributes"] or []):
            feature = (
                None
                if None in (entry["name"], entry["term"])
                else f"{entry['name']}\t{entry['term']}"
            )
            if feature in feature_index and finite(entry["value"]):
                vector[feature_index[feature]] = entry["value"]
    row_mask = matrix.any(axis=1) | (not nonzero)
    return [
        member["member_id"] for member, keep in zip(members, row_mask) if keep
    ], matrix[row_mask]


def cosine_similarities(matrix: np.ndarray) -> np.ndarray:
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (normalized @ normalized.T).clip(-1, 1)


def jaccard_similarities(matrix: np.ndarray) -> np.ndarray:
    binary = (matrix != 0).astype(float)
    intersections = binary @ binary.T
    sizes = binary.sum(axis=1)
    return intersections / (sizes[:, None] + sizes - intersections)


def lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(right - vector, axis=1) for vector in left])


def assert_approximate_neighbours(
    neighbours, source_ids, candidate_ids, distances, is_close, radius, min_recall=0.8
):
    """Assert that approximate nearest neighbours have exact distances, no duplicates and enough recall of ``is_close``."""
    row_index, col_index = (
        {key: i for i, key in enumerate(keys)} for keys in (source_ids, candidate_ids)
    )
    assert len({(source, candidate) for source, candidate, _ in neighbours}) == len(
        neighbours
    )
    assert all(source != candidate for source, candidate, _ in neighbours)
    assert max(Counter(source for source, _, _ in neighbours).values()) <= 100
    actual = np.array([distance for _, _, distance in neighbours])
    np.testing.assert_allclose(
        actual,
        [distances[row_index[a], col_index[b]] for a, b, _ in neighbours],
        atol=1e-9,
        rtol=0,
    )
    assert (
        (actual <= radius).sum()
        >= int(min_recall * np.minimum(is_close.sum(axis=1) - 1, 100).sum())
        > 0
    )
