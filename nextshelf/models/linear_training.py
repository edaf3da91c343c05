"""Train a ``LinearModel`` with exact full-batch gradient descent or sharded SGD.

Both methods regularise a weight once per sample that contains its feature, including the bias.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextshelf.functions import arrow
from nextshelf.functions.draws import normal
from nextshelf.functions.numeric import LOGIT_BOUND, sigmoid
from nextshelf.functions.text import code_point_sum
from nextshelf.metrics.binary import logit_loss
from nextshelf.models.linear import (
    BIAS,
    COPARTITIONED_JOIN_CONF,
    LinearModel,
    feature_entries,
    logit_terms,
    logit_from_sums,
    with_bias,
)
from nextshelf.models.merging import DEFAULT_MOMENTUM, OuterOptimiser
from nextshelf.models.resuming import ResumableRun
from nextshelf.models.sharded import (
    DEFAULT_SHARDS,
    ShardedSamples,
    ShardRound,
    ShardUpdate,
    count_rounds,
)
from nextshelf.operators.blocks import BLOCK, hash_to_block
from nextshelf.runtime import materialize, measure, estimate_task_count
from nextshelf.session import session_settings
from nextshelf.sources.model_store import CheckpointStore

logger = logging.getLogger(__name__)

# The L1 penalty is not applied to weights within this tolerance of zero.
SIGN_TOLERANCE = 1e-6

_SAMPLE_COLUMNS = ("line_id", "label", "feature_names", "feature_values")
# Upper bound on the second derivative of the logistic loss with respect to the logit.
_MAX_CURVATURE = 0.25


def cosine_factors(count: int, scale: float) -> list[Column]:
    """Build deterministic initial factors per ``feature`` from cosines of multiples of its code point sum."""
    return [
        F.cos(multiplier * code_point_sum("feature")) * scale
        for multiplier in range(1, count + 1)
    ]


def fit_full_batch(
    samples: DataFrame,
    steps: int,
    rate: float,
    l1: float = 0.0,
    l2: float = 0.0,
    factors: Sequence[Column] = (),
) -> LinearModel:
    """Run gradient descent on the mean loss, starting from zero weights and the given ``factors``.

    The result does not depend on row order or cluster size.
    """
    samples = measure(samples.select(*_SAMPLE_COLUMNS))
    spark = samples.frame.sparkSession
    # Cache blocks of whole samples, so a step shuffles only one parameter row and one gradient per block and feature.
    num_blocks = estimate_task_count(spark, samples.bytes)
    partitioned = samples.frame.withColumn(
        BLOCK, hash_to_block(num_blocks, "line_id")
    ).repartitionById(num_blocks, BLOCK)
    entries = (
        feature_entries(partitioned, "label", BLOCK)
        .sortWithinPartitions(BLOCK, "line_id")
        .persist()
    )
    try:
        block_features = materialize(entries.select(BLOCK, "feature").distinct())
        initial_factors = (
            F.when(F.col("feature") != BIAS, F.array(*factors))
            .otherwise(F.array())
            .cast("array<double>")
        )
        table = measure(
            block_features.select("feature")
            .distinct()
            .withColumns({"weight": F.lit(0.0), "factors": initial_factors})
        )
        for step in range(steps):
            block_params = block_features.join(
                table.frame.hint("merge"), "feature"
            ).repartitionById(num_blocks, BLOCK)
            joined = entries.join(block_params.hint("shuffle_hash"), [BLOCK, "feature"])
            with session_settings(spark, COPARTITIONED_JOIN_CONF):
                updated_params = _run_gradient_step(
                    joined, len(factors), rate / max(samples.rows, 1), l1, l2
                )
                measured = measure(updated_params, loss=F.max("loss"))
            logger.info(
                "step %d of %d: loss %s", step + 1, steps, measured.stats["loss"]
            )
            table = measured.narrowed("feature", "weight", "factors")
    finally:
        entries.unpersist()
    return LinearModel(table, len(factors))


def _run_gradient_step(
    entries: DataFrame, factor_count: int, rate_per_sample: float, l1: float, l2: float
) -> DataFrame:
    """Return the parameters after one gradient step. The bias row also holds the mean ``loss`` before the step."""
    # Each window partition holds one sample's features, so it is bounded by the size of one input row.
    sample_window = Window.partitionBy(BLOCK, "line_id")
    terms = logit_terms(factor_count)
    entry_gradients = (
        entries.withColumns(
            {name: F.sum(term).over(sample_window) for name, term in terms.items()}
        )
        .withColumn("logit", logit_from_sums(factor_count))
        .withColumn(
            "slope",
            (sigmoid("logit") - (F.col("label") > 0).cast("double")) * F.col("value"),
        )
    )

    def apply_gradient(parameter: Column, gradient: Column) -> Column:
        return F.max(parameter) - rate_per_sample * F.sum(gradient)

    weight = F.col("weight")
    weight_grad = F.col("slope")
    sign = F.when(F.abs(weight) > SIGN_TOLERANCE, F.signum(weight)).otherwise(0.0)
    factors = [
        apply_gradient(
            F.get("factors", n), weight_grad * (F.col(f"sum{n}") - terms[f"sum{n}"])
        )
        for n in range(factor_count)
    ]
    return entry_gradients.groupBy("feature").agg(
        apply_gradient(weight, weight_grad + l1 * sign + l2 * weight).alias("weight"),
        F.array_compact(F.array(*factors).cast("array<double>")).alias("factors"),
        F.avg(F.when(F.col("feature") == BIAS, logit_loss("logit"))).alias("loss"),
    )


@dataclass(frozen=True)
class SGDTrainer:
    """Stochastic gradient descent trainer, where ``rate`` is the per-sample learning rate.

    Weights are initialised to zero and factors from a normal distribution centred on ``mean``.
    One shard with batch size 1 and no shuffling is standard SGD in ``line_id`` order. ``clip``
    enables per-sample gradient clipping, so one outlier cannot destabilise the model; it is off by default.

    Shard updates are merged after at most about ``steps_per_merge`` batches, with outer ``momentum``.
    """

    factor_count: int = 0
    rate: float = 0.01
    l1: float = 0.0
    l2: float = 0.0
    passes: int = 1
    mean: float = 0.0
    deviation: float = 0.1
    batch_size: int = 16
    shards: int = DEFAULT_SHARDS
    passes_per_merge: int = 1
    steps_per_merge: int = 4096
    momentum: float = DEFAULT_MOMENTUM
    shuffle: bool = True
    seed: int = 0
    clip: float | None = None

    def __post_init__(self):
        if (
            self.rate <= 0
            or min(
                self.passes,
                self.batch_size,
                self.passes_per_merge,
                self.steps_per_merge,
            )
            < 1
        ):
            raise ValueError("the rate, passes, steps and batch size must be positive")
        if self.shards < 1:
            raise ValueError(f"the shard count must be at least 1, not {self.shards}")
        if self.clip is not None and self.clip <= 0:
            raise ValueError(f"the gradient clip must be positive, not {self.clip}")
        if min(self.l1, self.l2, self.factor_count) < 0:
            raise ValueError("penalties and the factor count cannot be negative")

    def fit(
        self, samples: DataFrame, checkpoints: CheckpointStore | None = None
    ) -> LinearModel:
        """Train a model. With ``checkpoints``, resume an interrupted run that used the same samples and settings."""
        measured = measure(with_bias(samples).select(*_SAMPLE_COLUMNS))
        steps = measured.rows * self.passes_per_merge / (self.shards * self.batch_size)
        sharded_samples = ShardedSamples(
            measured.frame,
            unit=["line_id"],
            keys=F.col("feature_names"),
            shards=self.shards,
            waves=count_rounds(steps, self.steps_per_merge, self.shards),
            seed=self.seed,
            optimiser=OuterOptimiser(self.momentum),
        )
        is_bias = F.col("key") == BIAS
        initial_factors = [
            self.mean + self.deviation * normal(f"factor {n}", self.seed, "key")
            for n in range(self.factor_count)
        ]
        initial_values = F.array(
            F.lit(0.0),
            *(F.when(is_bias, 0.0).otherwise(factor) for factor in initial_factors),
        )

        run = ResumableRun(
            self,
            measured.frame,
            sharded_samples.keys.withColumn("values", initial_values),
            checkpoints,
        )
        for passes in run.missing(self.passes, self.passes_per_merge):
            loss = run.train(
                passes, sharded_samples, partial(self._train_shard, passes)
            )
            logger.info("pass %d of %d: loss %.6f", passes.stop, self.passes, loss)

        table = run.parameters.narrowed(
            F.col("key").alias("feature"),
            F.col("values")[0].alias("weight"),
            F.slice("values", 2, F.when(is_bias, 0).otherwise(self.factor_count)).alias(
                "factors"
            ),
        )
        return LinearModel(table, self.factor_count)

    def _train_shard(
        self, passes: range, lines: pa.Table, rows: pa.Table, shard_round: ShardRound
    ) -> ShardUpdate:
        lines = lines.sort_by("line_id")
        initial_params = arrow.to_matrix(rows["values"])
        params = initial_params.copy()
        has_factors = arrow.lookup_indices(rows["key"], pa.array([BIAS])) < 0
        lengths, names = arrow.unnest(lines["feature_names"])
        feature_indices = arrow.lookup_indices(names, rows["key"])
        offsets = arrow.offsets(lengths)
        values = arrow.numbers(arrow.unnest(lines["feature_values"])[1])
        clicked = arrow.numbers(lines["label"]) > 0

        loss = 0.0
        for pass_no in passes:
            order = np.arange(lines.num_rows)
            if self.shuffle:
                shard_round.random(self.seed, pass_no).shuffle(order)
            for batch_start in range(0, len(order), self.batch_size):
                batch = order[batch_start : batch_start + self.batch_size]
                entry_indices = arrow.concat_ranges(offsets[batch], lengths[batch])
                sample_indices = arrow.parent_indices(lengths[batch])
                batch_features = feature_indices[entry_indices]
                gradient, batch_loss = self._gradient(
                    params[batch_features],
                    values[entry_indices],
                    sample_indices,
                    clicked[batch],
                )
                gradient[:, 1:] *= has_factors[batch_features, None]
                if self.clip:
                    gradient = gradient.clip(-self.clip, self.clip)
                np.subtract.at(params, batch_features, self.rate * gradient)
                loss += batch_loss

        # All features of a sample reduce the same residual, so a weight converges faster with more co-occurring features.
        magnitudes = np.maximum(np.abs(values), SIGN_TOLERANCE)
        curvatures = (
            _MAX_CURVATURE
            * magnitudes
            * np.repeat(np.add.reduceat(magnitudes, offsets[:-1]), lengths)
            + self.l2
        )
        progress = np.minimum(
            np.bincount(feature_indices, curvatures, len(initial_params))
            * self.rate
            * len(passes),
            1.0,
        )
        return ShardUpdate(
            arrow.from_matrix(params - initial_params),
            progress,
            loss,
            lines.num_rows * len(passes),
        )

    def _gradient(
        self,
        rows: np.ndarray,
        values: np.ndarray,
        line: np.ndarray,
        clicked: np.ndarray,
    ) -> tuple[np.ndarray, float]:
        """Return the gradient for each entry's parameter row (weight, then factors) and the total batch loss."""
        weights = rows[:, 0]
        terms = rows * values[:, None]
        terms[:, 0] -= (terms[:, 1:] ** 2).sum(axis=1) / 2
        sums = arrow.sum_rows_by_group(line, terms, len(clicked))
        logits = (sums[:, 0] + (sums[:, 1:] ** 2).sum(axis=1) / 2).clip(
            -LOGIT_BOUND, LOGIT_BOUND
        )

        weight_grads = (1 / (1 + np.exp(-logits)) - clicked)[line] * values
        signs = np.sign(weights) * (np.abs(weights) > SIGN_TOLERANCE)
        gradient = weight_grads[:, None] * (sums[line] - terms)
        gradient[:, 0] = weight_grads + self.l1 * signs + self.l2 * weights
        return gradient, np.logaddexp(0.0, np.where(clicked, -logits, logits)).sum()
