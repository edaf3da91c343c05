"""Tests for metrics on small examples with hand-computed expected values."""

import math

import pytest

from nextshelf.metrics import binary, diversity, ranking
from tests.compare import collect_rows, collect_sorted_tuples


@pytest.fixture
def one_list(spark):
    rows = [
        (1, 1, 3.0, 0.0, None, [1.0, 0.0]),
        (1, 2, 2.0, 2.0, None, [1.0, 0.0]),
        (1, 3, 1.0, 1.0, None, [0.0, 1.0]),
    ]
    return spark.createDataFrame(
        rows,
        "list_id int, row_id int, score double, label double, weight double, subtopics array<double>",
    )


@pytest.mark.parametrize(
    "metric, expected",
    [
        (
            lambda df: ranking.relevance_metrics(df, [2]),
            {"reciprocal_rank": 0.5, "precision": 0.5},
        ),
        (
            lambda df: ranking.ranking_summary(df, [0]),
            {"map": 7 / 12, "dcg": 2.392789261, "ndcg": 0.659001805},
        ),
        (
            lambda df: ranking.dcg_metrics(
                df, [0], lambda label: label, lambda rank: 1 / rank
            ),
            {"dcg": 4 / 3, "ndcg": 8 / 15},
        ),
        (ranking.relevance_position, {"list_position": 7 / 3}),
        (
            lambda df: ranking.softmax_losses(df, raw_targets=True),
            {"loss": 4 + 3 * 0.407605964},
        ),
        (ranking.pair_accuracy, {"pair_weight": 3, "accuracy": 1 / 3}),
        (lambda df: diversity.intent_aware_precision(df, [3]), {"precision_ia": 0.5}),
        (lambda df: diversity.alpha_dcg(df, [3]), {"alpha_dcg": 1.815464877}),
    ],
)
def test_list_metrics(one_list, metric, expected):
    [row] = collect_rows(metric(one_list))
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def compute_exact_and_trapezoid_auc(spark, positive_scores, negative_scores):
    predictions_df = spark.createDataFrame(
        [(1, p) for p in positive_scores] + [(0, p) for p in negative_scores],
        "label int, prediction double",
    )
    return (
        binary.exact_auc(predictions_df, "prediction").first().auc,
        binary.trapezoid_auc(binary.threshold_histogram(predictions_df, 100))
        .first()
        .auc,
    )


def test_auc(spark):
    assert compute_exact_and_trapezoid_auc(
        spark, [0.3, 0.5, 0.7], [0.9, 0.8, 0.6, 0.4, 0.1, 0.2, 0.0]
    ) == pytest.approx((12 / 21, 12 / 21))
    assert compute_exact_and_trapezoid_auc(spark, [1.0], [1.0]) == (0.5, 0.5)
    assert compute_exact_and_trapezoid_auc(spark, [0.502], [0.501]) == (1.0, 0.5)
    assert compute_exact_and_trapezoid_auc(spark, [0.5], []) == (None, None)


def test_weighted_and_padded_lists(spark):
    rows = [
        (1, 3.0, 0.0, 1.0),
        (1, 2.0, 2.0, 3.0),
        (1, 1.0, 1.0, 7.0),
        (1, 0.0, 0.0, 1.0),
        (1, 9.0, -1.0, 5.0),
    ]
    rows += [(2, math.log(3), 1.0, 2.0), (2, 0.0, 0.0, 9.0), (3, 0.0, 0.0, 8.0)]
    schema = "row_id int, list_id int, score double, label double, weight double"
    lists_df = spark.createDataFrame(
        [(row_id, *row) for row_id, row in enumerate(rows)], schema
    )

    def collect_by_list_id(df, column):
        return dict(collect_sorted_tuples(df.select("list_id", column)))

    # List 1 averages its row weights using gains 3 and 1. List 3 has no relevant row, so it gets the others' mean.
    assert collect_by_list_id(
        ranking.dcg_metrics(lists_df, [0]), "list_weight"
    ) == pytest.approx({1: 4, 2: 2, 3: 3})
    assert collect_by_list_id(ranking.grouped_auc(lists_df), "grouped_auc")[
        1
    ] == pytest.approx((4 * 0.5 + 2 * 1) / 6)
    target = math.e / (1 + math.e)
    expected_loss = -target * math.log(3 / 4) - (1 - target) * math.log(1 / 4)
    assert collect_by_list_id(ranking.softmax_losses(lists_df), "loss")[
        2
    ] == pytest.approx(expected_loss)
