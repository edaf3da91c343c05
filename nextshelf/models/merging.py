"""Outer optimiser that merges the updates of parallel shards into one model update.

Each shard reports a *progress* value with each parameter row's update, from 0 (not trained) to 1
(converged on that shard). The updates are summed and divided by their total progress if it
exceeds 1. Updates to rows that converged on every shard are therefore averaged, while the small
updates to a rarely used row accumulate as they would on a single machine.

Averaging ``P`` shards scales each update by ``1 / P``. Block momentum (Chen and Huo 2016) recovers
the rest over later merges, so adding shards does not slow convergence. Momentum restarts for each
parameter whose update opposes its velocity (O'Donoghue and Candès 2015), which keeps converged
parameters from oscillating. With a single shard, none of this has any effect.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from nextshelf.functions import arrow
from nextshelf.operators.blocks import BLOCK, hash_to_block, by_block
from nextshelf.runtime import MeasuredFrame, measure

DEFAULT_MOMENTUM = 0.9

_METRIC_COLUMNS = ("loss", "examples")
# Number of parameter and update values merged per batch; small enough to fit in the CPU cache.
_VALUES_PER_BATCH = 2**18


@dataclass(frozen=True)
class OuterOptimiser:
    """Merges shard updates into the parameter table.

    ``momentum`` applies to the leading ``model_share`` fraction of each row; the rest is the shards'
    local optimiser state. With momentum, the table gains a ``velocity`` column, which is empty for
    rarely used rows and never sent to a shard. If the table has a ``tally`` column, the shards'
    counts are added to it.
    """

    momentum: float = 0.0
    model_share: float = 1.0

    def __post_init__(self):
        if not 0 <= self.momentum < 1:
            raise ValueError(
                f"the momentum must be at least 0 and below 1, not {self.momentum}"
            )

    def prepared(self, parameters: DataFrame) -> DataFrame:
        if not self.momentum or "velocity" in parameters.columns:
            return parameters
        return parameters.withColumn("velocity", F.slice("values", 1, 0))

    def merge(
        self, parameters: DataFrame, updates: DataFrame, num_blocks: int
    ) -> MeasuredFrame:
        """Return the updated parameters with the total ``loss`` and ``examples``. Expects one update per key and shard."""
        inputs = (parameters, updates.withColumnRenamed(BLOCK, "shard"))
        rows, updates = (
            by_block(df.withColumn(BLOCK, hash_to_block(num_blocks, "key")), num_blocks)
            for df in inputs
        )
        schema = StructType(
            [
                *parameters.schema,
                *(StructField(name, DoubleType()) for name in _METRIC_COLUMNS),
            ]
        )
        merged = rows.cogroup(updates).applyInArrow(
            lambda block_rows, block_updates: self._merge_block(
                block_rows, block_updates
            ),
            schema.toNullable(),
        )
        return measure(
            merged, **{name: F.sum(name) for name in _METRIC_COLUMNS}
        ).narrowed(*parameters.columns)

    def _merge_block(self, rows: pa.Table, updates: pa.Table) -> pa.Table:
        row_indices = arrow.lookup_indices(updates["key"], rows["key"])
        # Sum in shard order rather than arrival order, so the result is deterministic.
        order = np.lexsort((arrow.numbers(updates["shard"]), row_indices))
        counts = np.bincount(row_indices, minlength=rows.num_rows)
        updates = updates.drop_columns("key").combine_chunks()
        offsets = arrow.offsets(counts)
        merged = []
        for span in arrow.spans(
            (counts + 1) * arrow.numbers(pc.list_value_length(rows["values"])),
            _VALUES_PER_BATCH,
        ):
            update_indices = order[offsets[span.start] : offsets[span.stop]]
            merged.append(
                self._merge_rows(
                    rows[span],
                    updates.take(update_indices),
                    row_indices[update_indices] - span.start,
                )
            )
        return pa.concat_tables(merged)

    def _merge_rows(
        self, rows: pa.Table, updates: pa.Table, row_indices: np.ndarray
    ) -> pa.Table:
        """Apply ``updates`` to ``rows``, where ``row_indices`` maps each update to its target row."""
        lengths, values = arrow.unnest(rows["values"])
        offsets = arrow.offsets(lengths)[:-1]
        values = arrow.numbers(values)

        def sum_by_row(name: str) -> np.ndarray:
            return np.bincount(row_indices, arrow.numbers(updates[name]), rows.num_rows)

        progress = sum_by_row("progress")
        deltas = arrow.unpack_lists(updates["change"], values.dtype)
        step = np.bincount(
            arrow.concat_ranges(offsets[row_indices], lengths[row_indices]),
            deltas,
            len(values),
        )
        step = step / np.repeat(np.maximum(progress, 1.0), lengths)

        merged = {name: rows[name] for name in rows.column_names if name != BLOCK}
        if self.momentum:
            velocity_lengths, velocity = self._accelerate(
                step, offsets, lengths, progress, rows["velocity"]
            )
            merged["velocity"] = arrow.nest(
                velocity_lengths, velocity.astype(values.dtype)
            )
        if "tally" in merged:
            merged["tally"] = arrow.numbers(rows["tally"]) + sum_by_row("tally").astype(
                np.int64
            )
        merged["values"] = arrow.nest(lengths, (values + step).astype(values.dtype))
        return pa.table(
            merged
            | {name: sum_by_row(name).astype(np.float64) for name in _METRIC_COLUMNS}
        )

    def _accelerate(
        self,
        step: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        progress: np.ndarray,
        previous_velocity: arrow.ArrowColumn,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add momentum to ``step`` in place, and return the new velocity as per-row lengths and flattened values."""
        velocity_lengths, velocity_values = arrow.unnest(previous_velocity)
        velocity = np.zeros(len(step))
        velocity[arrow.concat_ranges(offsets, velocity_lengths)] = arrow.numbers(
            velocity_values
        )
        momentum_scale = 1 - 1 / np.maximum(progress, 1.0)
        step += (
            self.momentum
            * np.repeat(momentum_scale, lengths)
            * velocity
            * (velocity * step > 0)
        )

        is_updated = progress > 0
        velocity = np.where(np.repeat(is_updated, lengths), step, velocity)
        velocity_lengths = np.where(
            is_updated,
            (progress > 1) * (lengths * self.model_share).astype(np.int64),
            velocity_lengths,
        )
        return (
            velocity_lengths,
            velocity[arrow.concat_ranges(offsets, velocity_lengths)],
        )
