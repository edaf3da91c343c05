import hashlib
import logging
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nextshelf.llm import adaptive_bounds, queries
from nextshelf.llm.vector_codes import Codebooks, ProductQuantiser
from nextshelf.sources.tables import load
from tests.compare import read_table_rows, collect_sorted_tuples
from tests.llm.corpora import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.llm.vectors import INVALID_VECTORS, embeddings, quantise_rows, random_vectors


def squared_distances(points, codebook):
    return ((points[:, None] - codebook) ** 2).sum(axis=2)


def brute_force_quantise(rows, quantiser, dimension):
    """Return the codebooks and an (id, code, error) tuple for each valid row, using naive k-means."""
    valid_rows = sorted(
        quantise_rows(rows, quantiser.scale, dimension),
        key=lambda row: (row[0] is None, row[0]),
    )
    codebooks, codes, errors = [], [], 0
    for points in np.hsplit(
        np.array([vector for _, vector in valid_rows]), quantiser.parts
    ):
        codebook = points[: quantiser.entries].copy()
        for _ in range(quantiser.rounds):
            assignments = squared_distances(points, codebook).argmin(axis=1)
            for cluster in set(assignments):
                codebook[cluster] = (
                    points[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        codebooks.append(codebook)
        codes.append(squared_distances(points, codebook).argmin(axis=1).tolist())
        errors = errors + squared_distances(points, codebook).min(axis=1)
    return np.array(codebooks), [
        (vec_id, bytes(code), error)
        for (vec_id, _), code, error in zip(valid_rows, zip(*codes), errors)
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.integers(1, 12),
    st.integers(0, 11),
    st.sampled_from([2, 40, 2**21]),
    st.integers(0, 999),
)
def test_bounds_remain_valid_and_sorted_after_centroid_updates(
    n_centroids, n_tracked, max_magnitude, seed
):
    rng = np.random.default_rng(seed)
    n_tracked = min(n_tracked, n_centroids - 1)
    points = rng.integers(-max_magnitude, max_magnitude, (80, 2))
    codebook = rng.integers(-max_magnitude, max_magnitude, (n_centroids, 2))
    bounds = adaptive_bounds.compute_exact_bounds(points, codebook, n_tracked)
    for step in range(5):
        previous_codebook = codebook
        codebook = codebook + rng.integers(-1, 2, codebook.shape) * (
            1 + max_magnitude // 20
        ) * (step != 3)
        bounds, _ = adaptive_bounds.reassign(
            points,
            bounds.narrowed(max(0, n_tracked - step // 2)),
            previous_codebook,
            codebook,
        )
        sq_distances = squared_distances(points, codebook)
        assert (bounds.entries[:, 0] == sq_distances.argmin(axis=1)).all()
        distances = np.sqrt(sq_distances)
        assert (
            bounds.lower[:, :-1]
            <= np.take_along_axis(distances, bounds.entries[:, 1:], axis=1)
        ).all()
        np.put_along_axis(distances, bounds.entries, np.inf, axis=1)
        assert (bounds.lower[:, -1] <= distances.min(axis=1)).all() and (
            np.diff(bounds.lower) >= 0
        ).all()


def test_bounds_prune_most_points_after_small_centroid_update():
    rng = np.random.default_rng(0)
    points = rng.integers(-99, 99, (2000, 4))
    codebook = rng.integers(-99, 99, (64, 4))
    bounds = adaptive_bounds.compute_exact_bounds(points, codebook, 8)
    _, failed_bound_counts = adaptive_bounds.reassign(
        points, bounds, codebook, codebook + rng.integers(-2, 3, codebook.shape)
    )
    assert (
        np.mean(failed_bound_counts == 0) > 0.7
        and np.mean(failed_bound_counts > 8) < 0.01
    )


def test_compressed_embeddings_match_brute_force(
    spark, sample_dir, tmp_path, either_limits
):
    label = F.when(F.col("vec_id") % 3 > 0, F.col("label"))
    load(spark, sample_dir, "embeddings").withColumn("label", label).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    rows = read_table_rows(str(tmp_path), "embeddings")
    codebooks, encoded_rows = brute_force_quantise(
        [(row["vec_id"], row["embedding"]) for row in rows], ProductQuantiser(), 64
    )
    labels = {row["vec_id"]: row["label"] for row in rows}
    error_by_label = Counter()
    for vec_id, _, error in encoded_rows:
        error_by_label[labels[vec_id]] += error
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    expected = [
        (vec_id, code.hex(), error, error_by_label[labels[vec_id]], digest)
        for vec_id, code, error in encoded_rows
    ]
    assert (
        collect_sorted_tuples(queries.compressed_embeddings(spark, str(tmp_path)))
        == expected
    )


def test_bound_count_adapts_without_changing_results(spark, caplog):
    vectors = random_vectors(0, 900, 6)
    rows = [(vec_id, vectors[vec_id if vec_id % 3 else 0]) for vec_id in range(900)]
    quantiser = ProductQuantiser(3, 16, 6, 32, 12)
    expected = brute_force_quantise(rows, quantiser, 6)[1]
    with caplog.at_level(logging.INFO, "nextshelf"):
        assert (
            collect_sorted_tuples(quantiser.fit(embeddings(spark, rows))[1]) == expected
        )
    bound_counts = [
        int(count) for count in re.findall(r"with (\d+) bounds", caplog.text)
    ]
    assert (
        bound_counts[0] == 12
        and bound_counts == sorted(bound_counts, reverse=True)
        and bound_counts[-1] <= bound_counts[0] / 2
    )
    assert (
        collect_sorted_tuples(
            replace(quantiser, tracked=0).fit(embeddings(spark, rows))[1]
        )
        == expected
    )


def test_fit_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *enumerate([[], [0.5], [-0.25, 2.0, 1.0, 1.0, -1.0], *INVALID_VECTORS]),
        (1, [0.5]),
        (None, [3.0]),
    ]
    quantiser = ProductQuantiser(parts=2)
    codebooks, encoded_df = quantiser.fit(
        with_conflicting_columns(embeddings(spark, rows)).withColumn(
            "code", F.lit("extra")
        )
    )
    expected_codebooks, expected = brute_force_quantise(rows, quantiser, 6)
    assert encoded_df.columns == ["vec_id", *CONFLICTING_COLUMNS, "code", "error"]
    assert (
        collect_sorted_tuples(encoded_df.select("vec_id", "code", "error")) == expected
    )
    assert codebooks.entries.tolist() == expected_codebooks.tolist()

    codebooks, encoded_df = quantiser.fit(embeddings(spark, []))
    assert codebooks.entries.size == encoded_df.count() == 0


def test_encode_matches_fit_and_decode_has_low_reconstruction_error(spark):
    vectors = random_vectors(1, 400, 8)
    embeddings_df = embeddings(spark, list(enumerate(vectors)))
    codebooks, encoded_df = ProductQuantiser(parts=4).fit(embeddings_df)
    assert collect_sorted_tuples(
        codebooks.encode(embeddings_df)
    ) == collect_sorted_tuples(encoded_df)
    decoded = dict(
        collect_sorted_tuples(
            encoded_df.select(
                "vec_id", codebooks.decode(F.when(F.col("vec_id") > 0, F.col("code")))
            )
        )
    )
    assert decoded.pop(0) is None
    assert np.mean(
        (np.array(list(decoded.values())) - vectors[1:]) ** 2
    ) < 0.1 * np.var(vectors)


def test_large_components_are_exact_when_errors_do_not_overflow(spark):
    rows = list(enumerate(random_vectors(3, 200, 4)))
    quantiser = ProductQuantiser(parts=2, entries=16)
    rows[0][1][0], rows[1][1][3], rows[150][1][0], rows[151][1][2] = 2e6, 2e4, -2e6, 3e5
    codebooks, encoded_df = quantiser.fit(embeddings(spark, rows))
    expected_codebooks, expected = brute_force_quantise(rows, quantiser, 4)
    assert (
        collect_sorted_tuples(encoded_df) == expected
        and codebooks.entries.tolist() == expected_codebooks.tolist()
    )
    with pytest.raises(OverflowError, match="smaller scale"):
        quantiser.fit(embeddings(spark, [(0, [4e6] * 4)]))


def test_reloaded_codebooks_produce_same_codes(spark, tmp_path):
    embeddings_df = embeddings(spark, list(enumerate(random_vectors(2, 100, 6))))
    codebooks, encoded_df = ProductQuantiser(
        parts=3, entries=8, rounds=1, scale=64
    ).fit(embeddings_df)
    codebooks.save(spark, str(tmp_path))
    assert collect_sorted_tuples(
        Codebooks.load(spark, str(tmp_path)).encode(embeddings_df)
    ) == collect_sorted_tuples(encoded_df)
