"""Distributed listwise training for lists too large for one task, with the same result as single-task training.

When a batch contains a long list, the shard pauses at a sync point (``halt``) and emits its current
parameters. The list is split into chunks (``piece``), and its softmax is computed across tasks in two phases:

1. Each chunk runs a forward pass and returns the log-sum-exp of its logits and labels. Spark reduces
   these to the list's softmax normalisers.
2. Each chunk runs a backward pass with those normalisers, and Spark sums the gradients per parameter row.

The shard then resumes with those gradients added to its own. Its steps are deterministic and can be
replayed, so it keeps no state while paused. Parameter rows used only by long lists are updated
outside the shard's task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.functions import arrow
from nextshelf.functions.columns import collect_sorted, alias_columns
from nextshelf.functions.draws import RowRandomGenerator
from nextshelf.models import network
from nextshelf.models.local_ranker import Batch, LocalRanker
from nextshelf.models.ranker_design import RankerDesign
from nextshelf.models.ranker_learner import Adagrad, RankerLearner
from nextshelf.models.sharded import ShardRound, TrainingRound
from nextshelf.operators.blocks import BLOCK, hash_to_block
from nextshelf.operators.skew import lookup_join
from nextshelf.runtime import Limit, MeasuredFrame, materialize, measure, task_slots

# Maximum number of entries of one list per training task. Affects the execution plan, not the model.
LIST_ROWS = Limit("spark.nextshelf.listRows", 2000)

_ROW_KEY = [BLOCK, "key"]
_LOCAL_ROWS_SCHEMA = f"{BLOCK} int, key string, values array<double>"
_GRADIENTS_SCHEMA = (
    f"{BLOCK} int, key string, gradient array<double>, uses long, loss double"
)
_SCORE_COLUMNS = ("logits", "labels")


@dataclass(frozen=True)
class LongLists:
    """Training ``samples`` with the flags ``apart`` (in a long list) and ``holds`` (loaded by the shard's task)."""

    samples: DataFrame
    piece_rows: int

    @classmethod
    def find(cls, encoded: MeasuredFrame) -> LongLists | None:
        limit = LIST_ROWS.of(encoded.frame.sparkSession)
        list_sizes = encoded.frame.groupBy("unit").agg(
            F.count("*").alias("size"), F.min("place").alias("first_place")
        )
        if (
            encoded.rows <= limit
            or not (
                long_lists := measure(list_sizes.filter(F.col("size") > limit))
            ).rows
        ):
            return None
        joined = lookup_join(
            encoded.frame, long_lists, ["unit"], "left", row_key=["place"]
        )
        # The first entry of a long list is its placeholder in the shard's batch order.
        flags = {
            "apart": F.expr("size is not null"),
            "holds": F.expr("size is null or place = first_place"),
        }
        return cls(materialize(joined.withColumns(flags).drop("first_place")), limit)

    def changes(
        self, training_round: TrainingRound, learner: RankerLearner
    ) -> DataFrame:
        """Compute the same updates as ``training_round.changes(learner)``, splitting long lists across tasks."""
        training_round = training_round.opened()
        entries = measure(training_round.samples.filter("apart"))
        if entries.rows == 0:
            return training_round.changes(learner)
        shard_samples = training_round.samples.filter("holds")
        owned_keys = _wanted(shard_samples, learner.design, BLOCK).withColumn(
            "inside", F.lit(True)
        )
        rows = materialize(
            training_round.rows.join(owned_keys, _ROW_KEY, "left").fillna(
                False, ["inside"]
            )
        )
        training_round = replace(
            training_round, samples=shard_samples, rows=rows.filter("inside")
        )
        sync_points = measure(
            _get_sync_points(training_round, learner), last=F.max("halt")
        )
        gradients = []

        rows_with_gradients = rows
        for sync_index in range(sync_points.stats["last"] + 1):
            active_lists = sync_points.frame.filter(F.col("halt") == sync_index)
            paused_samples, paused_rows = (
                df.join(active_lists, BLOCK, "left_semi")
                for df in (shard_samples, rows_with_gradients)
            )
            paused_round = replace(
                training_round,
                samples=paused_samples,
                rows=paused_rows.filter("inside"),
            )
            local_params = paused_round.apply(
                partial(_get_rows_at_sync_point, learner, sync_index),
                _LOCAL_ROWS_SCHEMA,
            )
            local_params = measure(
                local_params.union(
                    _update_unowned_rows(
                        paused_rows, _build_local_rows, _LOCAL_ROWS_SCHEMA
                    )
                )
            )
            active_entries = lookup_join(
                entries.frame,
                active_lists.select("unit", "pass_no", "weight"),
                ["unit"],
                row_key=["place"],
            )
            summed_gradients = self._gradients(
                active_entries, entries.rows, local_params, learner.design
            )
            gradients.append(
                materialize(
                    summed_gradients.join(
                        active_lists.select(BLOCK, "step", "rate").distinct(), BLOCK
                    )
                )
            )
            step_gradients = F.collect_list(
                F.struct("step", "rate", "gradient", "uses", "loss")
            ).alias("supplied")
            rows_with_gradients = rows.join(
                reduce(DataFrame.union, gradients)
                .groupBy(*_ROW_KEY)
                .agg(step_gradients),
                _ROW_KEY,
                "left",
            )

        unowned_updates = _update_unowned_rows(
            rows_with_gradients,
            lambda moved, batch_rows: moved.update().changed_rows(batch_rows),
            training_round.change_schema,
        )
        return (
            replace(training_round, rows=rows_with_gradients.filter("inside"))
            .changes(learner)
            .union(unowned_updates)
        )

    def _gradients(
        self,
        entries: DataFrame,
        max_entries: int,
        local_params: MeasuredFrame,
        design: RankerDesign,
    ) -> DataFrame:
        """Compute the lists' ``gradient``, ``uses`` and ``loss`` per shard and key, evaluated at ``local_params``."""
        chunk_index = F.pmod(
            F.xxhash64("place"), F.ceil(F.col("size") / self.piece_rows)
        )
        entries = entries.withColumn("piece", F.xxhash64("unit", chunk_index))
        rows = materialize(
            lookup_join(
                _wanted(entries, design, BLOCK, "piece"),
                local_params,
                _ROW_KEY,
                row_key=["piece"],
            )
        )
        num_tasks = min(
            task_slots(entries.sparkSession),
            math.ceil(2 * max_entries / self.piece_rows),
        )

        def apply_per_chunk(
            chunks: DataFrame, func: Callable, schema: str
        ) -> DataFrame:
            inputs = (
                df.withColumn("task", hash_to_block(num_tasks, "piece"))
                for df in (chunks, rows)
            )
            left, right = (
                _realias_columns(df)
                .repartitionById(num_tasks, "task")
                .groupBy("task", "piece")
                for df in inputs
            )
            return left.cogroup(right).applyInArrow(
                lambda chunk, chunk_params: func(design, chunk, chunk_params), schema
            )

        partial_logsumexp = apply_per_chunk(
            entries,
            _compute_partial_logsumexp,
            f"unit {dict(entries.dtypes)['unit']}, logits double, labels double",
        )
        entries_with_normalisers = lookup_join(
            entries,
            _compute_normalisers(materialize(partial_logsumexp)),
            ["unit"],
            row_key=["place"],
        )
        exploded_gradients = apply_per_chunk(
            entries_with_normalisers, _compute_chunk_gradients, _GRADIENTS_SCHEMA
        ).select("*", F.posexplode("gradient"))
        sums = exploded_gradients.groupBy(*_ROW_KEY, "pos").agg(
            *(F.sum(name).alias(name) for name in ("col", "uses", "loss"))
        )
        gradient = collect_sorted("pos", "col")["col"]
        return sums.groupBy(*_ROW_KEY).agg(
            *alias_columns(gradient=gradient, uses=F.max("uses"), loss=F.max("loss"))
        )


def _realias_columns(df: DataFrame) -> DataFrame:
    """Re-alias all columns, since Spark prunes columns from a cogroup whose two sides share attributes."""
    return df.toDF(*df.columns)


def _wanted(samples: DataFrame, design: RankerDesign, *group_cols: str) -> DataFrame:
    keys = F.concat(*design.key_columns, F.lit(design.shared_keys))
    return samples.select(*group_cols, F.explode(keys).alias("key")).distinct()


def _get_sync_points(
    training_round: TrainingRound, learner: RankerLearner
) -> DataFrame:
    """Return the training ``step`` and the shard's sync point index (``halt``) for each long list and pass."""

    def list_shard_sync_points(
        samples: pa.Table, _: pa.Table, turn: ShardRound
    ) -> pa.Table:
        tables = []
        for sync_index, (step, units) in enumerate(learner.halts(samples, turn)):
            fields = {
                BLOCK: np.int32(turn.shard),
                "halt": sync_index,
                "step": step.number,
                "pass_no": step.pass_no,
            }
            fields |= {"rate": step.rate, "weight": step.weight}
            tables.append(
                pa.table(
                    {"unit": units}
                    | {name: np.full(len(units), fields[name]) for name in fields}
                )
            )
        return pa.concat_tables(tables)

    schema = f"unit {dict(training_round.samples.dtypes)['unit']}, {BLOCK} int, halt long, step long, pass_no long"
    affected_samples = training_round.samples.join(
        training_round.samples.filter("apart").select(BLOCK), BLOCK, "left_semi"
    )
    planning_round = replace(
        training_round, samples=affected_samples, rows=training_round.rows.limit(0)
    )
    return planning_round.apply(
        list_shard_sync_points, f"{schema}, rate double, weight double"
    )


def _get_rows_at_sync_point(
    learner: RankerLearner,
    halt: int,
    samples: pa.Table,
    rows: pa.Table,
    turn: ShardRound,
) -> pa.Table:
    return _build_local_rows(learner.up_to_halt(samples, rows, turn, halt), rows)


def _build_local_rows(moved: Adagrad, rows: pa.Table) -> pa.Table:
    return pa.table(
        {
            BLOCK: rows[BLOCK],
            "key": rows["key"],
            "values": arrow.nest(moved.widths, moved.values),
        }
    )


def _update_unowned_rows(
    rows: DataFrame, build_output: Callable[[Adagrad, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply the supplied gradients to parameter rows that no shard task owns, then call ``build_output`` on them."""

    def apply_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_rows in (pa.Table.from_batches([batch]) for batch in batches):
            yield from build_output(
                Adagrad(batch_rows).follow_supplied(), batch_rows
            ).to_batches()

    return rows.filter("not inside").mapInArrow(apply_gradients, schema)


def _forward(
    design: RankerDesign, piece: pa.Table, rows: pa.Table
) -> tuple[Batch, np.ndarray, Callable]:
    lengths, values = arrow.unnest(rows["values"])
    ranker = LocalRanker(design, rows["key"], lengths, arrow.numbers(values))
    batch = Batch.read(design, piece, rows["key"])
    return batch, *ranker.forward(
        batch,
        RowRandomGenerator(arrow.numbers(piece["draw"]), piece["pass_no"][0].as_py()),
    )


def _compute_partial_logsumexp(
    design: RankerDesign, piece: pa.Table, rows: pa.Table
) -> pa.Table:
    scores = _forward(design, piece, rows)[1], arrow.numbers(piece["label"])
    return pa.table(
        [piece["unit"][:1], *([np.logaddexp.reduce(score)] for score in scores)],
        ["unit", *_SCORE_COLUMNS],
    )


def _compute_normalisers(partial_logsumexp: DataFrame) -> DataFrame:
    """Combine the per-chunk log-sum-exp values into each list's softmax normalisers."""
    maxima = partial_logsumexp.groupBy("unit").agg(
        *(F.max(name).alias(f"peak_{name}") for name in _SCORE_COLUMNS)
    )
    normalisers = {
        name: F.expr(f"max(peak_{name}) + ln(sum(exp({name} - peak_{name})))")
        for name in _SCORE_COLUMNS
    }
    return (
        partial_logsumexp.join(maxima, "unit")
        .groupBy("unit")
        .agg(*alias_columns(**normalisers))
    )


def _compute_chunk_gradients(
    design: RankerDesign, piece: pa.Table, rows: pa.Table
) -> pa.Table:
    batch, logits, backward = _forward(design, piece, rows)
    labels, logit_normaliser, label_normaliser, weight = (
        arrow.numbers(piece[name]) for name in ("label", *_SCORE_COLUMNS, "weight")
    )
    loss, logit_grads = network.cross_entropy(
        logits - logit_normaliser, labels - label_normaliser
    )
    (param_indices, param_grads), widths = (
        backward(logit_grads * weight),
        arrow.unnest(rows["values"])[0],
    )
    gradient = arrow.nest(widths, np.bincount(param_indices, param_grads, widths.sum()))
    result_columns = {
        "gradient": gradient,
        "uses": batch.uses(len(rows)),
        "loss": loss * (np.arange(len(rows)) == 0),
    }
    return pa.table({BLOCK: rows[BLOCK], "key": rows["key"]} | result_columns)
