"""Tests for scoring and pooling against a NumPy reference network with random weights."""

from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from nextshelf.functions.encoders import bucketize
from nextshelf.operators.slots import FeatureSpec, Slot, encode_features
from nextshelf.runtime import measure
from nextshelf.sources.tables import load
from tests.compare import collect_rows, collect_sorted_tuples
from tests.rough_tables import ITEMS

VECTORS = dict(zip(ITEMS[::2], np.random.default_rng(0).normal(size=(len(ITEMS), 3))))
HISTORY = Slot("history", column="click_history", sequence=True, shares="item_id")


def random_layers(*sizes):
    return [
        np.random.default_rng(sizes).normal(size=(inputs + 1, units)) / 4
        for inputs, units in pairwise(sizes)
    ]


def forward_pass(layers, *inputs):
    activations = np.concatenate(inputs)
    for layer in layers:
        pre_activations = np.append(activations, 1) @ layer
        activations = np.maximum(pre_activations, 0)
    return pre_activations[0]


def pool_history(layers, attention_type, history, candidate):
    weights = np.array(
        [
            forward_pass(
                layers,
                h,
                h - candidate,
                candidate,
                h * candidate,
                *[h + candidate] * (attention_type == "raw"),
            )
            for h in history
        ]
    )
    weights = (
        weights if attention_type == "raw" else np.exp(weights) / np.exp(weights).sum()
    )
    return sum((weight * h for weight, h in zip(weights, history)), np.zeros(3))


def test_array_slots_mean_pool_their_embeddings(spark, rough_dir):
    fixed_slot_options = {
        "boundaries": (0, 5),
        "dimension": 1,
        "sequence": True,
        "length": 4,
        "fixed": True,
    }
    place_slot = Slot(
        "place",
        "int64",
        "identity",
        "click_places",
        buckets=20,
        default=7,
        dimension=1,
        sequence=True,
    )
    spec = FeatureSpec(
        (
            Slot("visit", "float64", "bucketize", "daily_visits", **fixed_slot_options),
            place_slot,
        )
    )
    rows = [
        (f"{name}:{index}", [float(index)])
        for name in ("visit", "place")
        for index in range(20)
    ]
    embeddings = spark.createDataFrame(rows, ["key", "values"])
    requests = load(spark, rough_dir, "ranking_requests")
    actual = dict(
        collect_sorted_tuples(
            encode_features(requests, spec, "request_id", parameters=embeddings)
        )
    )
    for request in collect_rows(requests):
        visit_counts = np.nan_to_num(
            np.array([*(request["daily_visits"] or []), 0, 0, 0, 0][:4], float)
        )
        visit_indices = np.searchsorted([0, 5], visit_counts, "right") + 3 * np.arange(
            4
        )
        place_indices = [
            place if place in range(20) else 7
            for place in request["click_places"] or []
        ]
        assert actual[request["request_id"]] == pytest.approx(
            [visit_indices.mean(), np.mean(place_indices or [0])]
        )


def test_bucketize_treats_scalar_nan_and_null_as_zero(spark):
    df = spark.createDataFrame(
        [(0, float("nan")), (1, None), (2, 0.0), (3, 9.0)], "id int, value double"
    )
    assert collect_sorted_tuples(df.select("id", bucketize("value", (-1, 2, 5)))) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 3),
    ]
