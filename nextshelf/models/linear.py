"""Logistic regression and second-order factorization machines (Rendle 2010) on sparse samples.

Samples have a unique ``line_id``, a ``label`` (values above 0 are clicks), and parallel
``feature_names`` and ``feature_values`` arrays. Logistic regression is the case with no factors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions.columns import alias_columns
from nextshelf.functions.numeric import clamped_sigmoid
from nextshelf.operators.blocks import hash_to_block
from nextshelf.operators.skew import lookup_join
from nextshelf.runtime import MeasuredFrame, materialize, measure, estimate_task_count
from nextshelf.session import session_settings
from nextshelf.sources.model_store import load_model, save_model

# The bias is the weight of a constant feature added to every sample. Input feature names cannot contain a colon.
BIAS = ":bias"
# Lets Spark join tables that are co-partitioned on a subset of the join keys without another shuffle.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_KIND = "linear"
_FEATURES = ("feature_names", "feature_values")
_BLOCK = "_block"


def with_bias(samples: DataFrame) -> DataFrame:
    names = F.array_append("feature_names", BIAS)
    values = F.array_append("feature_values", 1.0)
    return samples.withColumns({"feature_names": names, "feature_values": values})


def feature_entries(samples: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode samples to one row per ``line_id`` and ``feature`` (including the bias), with its ``value``."""
    pairs = F.arrays_zip(
        F.col("feature_names").alias("feature"), F.col("feature_values").alias("value")
    )
    return with_bias(samples).select("line_id", *passthrough_cols, F.inline(pairs))


def logit_terms(factor_count: int) -> dict[str, Column]:
    """Build the terms to sum for ``logit_from_sums``, given feature entries joined to their parameters.

    The sum of pairwise interactions is half the difference between each factor's squared sum and
    its sum of squares, so the cost is linear in the number of features per sample.
    """
    products = {
        f"sum{n}": F.zeroifnull(F.get("factors", n) * F.col("value"))
        for n in range(factor_count)
    }
    self_interaction = sum(product * product for product in products.values()) / 2
    return {
        "own_sum": F.zeroifnull(F.col("weight") * F.col("value")) - self_interaction
    } | products


def logit_from_sums(factor_count: int) -> Column:
    return (
        F.col("own_sum")
        + sum(F.col(f"sum{n}") * F.col(f"sum{n}") for n in range(factor_count)) / 2
    )


@dataclass(frozen=True)
class LinearModel:
    """``table`` stores a ``weight`` and ``factor_count`` ``factors`` per ``feature``; the bias has no factors."""

    table: MeasuredFrame
    factor_count: int = 0

    def predict(self, samples: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``line_id``, ``passthrough_cols``, ``known_count`` and ``probability``, ignoring unknown features."""
        if self.table.fits_broadcast:
            return self._by_line(
                lookup_join(
                    feature_entries(samples, *passthrough_cols),
                    self.table,
                    ["feature"],
                    "left",
                ),
                *passthrough_cols,
            )
        # Partition whole samples into blocks of bounded size, so a feature's parameters are sent once per block.
        spark = samples.sparkSession
        inputs = samples.select(
            *dict.fromkeys(["line_id", *passthrough_cols, *_FEATURES])
        )
        inputs = measure(inputs, entries=F.sum(F.array_size("feature_names")))
        num_blocks = estimate_task_count(
            spark, inputs.bytes + (inputs.stats["entries"] or 0) * self.table.row_bytes
        )
        partitioned = inputs.frame.withColumn(
            _BLOCK, hash_to_block(num_blocks, "line_id")
        ).repartitionById(num_blocks, _BLOCK)
        entries = feature_entries(partitioned, *passthrough_cols, _BLOCK)
        block_features = materialize(entries.select(_BLOCK, "feature").distinct())
        block_params = block_features.join(
            self.table.frame.hint("merge"), "feature"
        ).repartitionById(num_blocks, _BLOCK)
        joined = entries.join(
            block_params.hint("shuffle_hash"), [_BLOCK, "feature"], "left"
        )
        with session_settings(spark, COPARTITIONED_JOIN_CONF):
            return materialize(
                self._by_line(joined, *passthrough_cols, _BLOCK).drop(_BLOCK)
            )

    def _by_line(self, entries: DataFrame, *passthrough_cols: str) -> DataFrame:
        known_count = F.count_if(
            F.col("weight").isNotNull() & (F.col("feature") != BIAS)
        ).cast("int")
        sums = {
            name: F.sum(term) for name, term in logit_terms(self.factor_count).items()
        }
        return (
            entries.groupBy("line_id", *passthrough_cols)
            .agg(*alias_columns(known_count=known_count, **sums))
            .withColumn(
                "probability", clamped_sigmoid(logit_from_sums(self.factor_count))
            )
            .drop(*sums)
        )

    def save(self, path: str, mode: str = "errorifexists") -> None:
        save_model(
            path, _KIND, self.table.frame, {"factor_count": self.factor_count}, mode
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        table, metadata = load_model(spark, path, _KIND)
        return cls(table, metadata["factor_count"])
