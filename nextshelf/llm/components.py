"""Distributed connected components using alternating small-star and large-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.llm.scratch import ScratchDirectory


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    Input edges must point from a ``node`` to a smaller ``root``. The number of iterations is
    logarithmic in the node count. A high-degree node's edges are only aggregated to a minimum or
    joined to a single row, so they need not be processed in one task.
    """
    edges = scratch.store(edges.filter("node > root").distinct())
    steps = cycle((_small_star, _large_star))
    while not _is_star_forest(edges):
        min_neighbours = scratch.store(
            edges.groupBy("node").agg(F.min("root").alias("least"))
        )
        edges = scratch.store(next(steps)(edges, min_neighbours).distinct())
    return edges


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(least, "node").select(
        source_node.alias("node"), F.col("least").alias("root")
    )


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = edges.join(least.withColumnRenamed("node", "root"), "root", "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("degree")
    )
    return degrees.filter("has_root = 1 and degree > 1").count() == 0
