"""Data-parallel stochastic training with both the samples and the model distributed.

Parameters are a table of ``key`` and ``values``. Samples are partitioned into shards, and each pass is
split into rounds (the ``wave`` column) of a configured number of optimiser steps per shard. Rounds run
in groups of up to ``WAVES_PER_STRETCH``. At the start of a group, each parameter row is tagged with the
rounds and shards whose samples reference it. In each round, a shard receives its rows, trains on them
locally and returns its updates, which the outer optimiser merges by key. When a round touches a small
part of the model, only those rows are written, and the full table is rewritten at the end of the group.
Losing an executor costs at most one round.

The trained model depends only on the samples and settings. Cores and memory limits affect only the execution plan.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from nextshelf.functions import arrow
from nextshelf.functions.columns import alias_columns
from nextshelf.functions.draws import uniform_below
from nextshelf.models.merging import OuterOptimiser
from nextshelf.operators.blocks import BLOCK, by_block
from nextshelf.operators.bundles import (
    BUNDLE,
    LOOKUP_KEYS,
    pack_bundles,
    read_bundle_rows,
    unpack_bundles,
)
from nextshelf.operators.samples import assign_shard
from nextshelf.runtime import (
    CleanupTracker,
    MeasuredFrame,
    materialize,
    measure,
    create_scratch_dir,
    estimate_task_count,
    task_slots,
)

# Number of shards trained in parallel. Increase it with data volume, up to about the cluster's core count.
DEFAULT_SHARDS = 8
WAVES_PER_STRETCH = 16
# With up to this many rounds, each round filters the full table instead of reading its own partition directory.
_BASE_WAVE_COUNT = 4
# Avoid broadcast joins: even a tiny one takes a full memory page on the driver and holds it long after its round.
_JOIN_HINT = "shuffle_hash"
_TRACKING_COLUMNS = ("turns", "pending")


def count_rounds(steps: float, steps_per_merge: int, shards: int) -> int:
    """Return the number of rounds to split a shard's ``steps`` into.

    With more shards, each takes fewer steps and training relies more on the outer optimiser.
    There are therefore at least two merges above 16 shards, and four from about 150.
    """
    return max(math.ceil(steps / steps_per_merge), math.ceil(math.sqrt(shards) / 4))


@dataclass(frozen=True)
class ShardRound:
    """One shard's part of a training round."""

    shard: int
    wave: int
    waves: int

    def random(self, *seeds: int) -> np.random.Generator:
        """Return a random generator that is reproducible across task retries and resumed runs."""
        return np.random.default_rng([*seeds, self.wave, self.shard])

    def share_of_pass(self, round_fraction: float) -> float:
        return (self.wave + round_fraction) / self.waves


@dataclass(frozen=True)
class ShardUpdate:
    """A shard's training result: the ``change``, ``progress`` and optional count (``tally``) per parameter row."""

    change: pa.ListArray
    progress: np.ndarray
    loss: float
    examples: float
    tally: np.ndarray | int = 0

    def changed_rows(self, rows: pa.Table) -> pa.Table:
        """Return updates with positive ``progress`` or ``tally``. The first row is always kept and carries the loss."""
        is_first = np.arange(rows.num_rows) == 0
        delta = arrow.pack_lists(self.change.cast(rows["values"].type))
        updates = {
            "key": rows["key"],
            "change": delta,
            BLOCK: rows[BLOCK],
            "progress": self.progress,
        }
        metrics = {
            "loss": is_first * float(self.loss),
            "examples": is_first * float(self.examples),
        }
        counts = np.zeros(rows.num_rows, np.int64) + self.tally
        return pa.table(updates | metrics | {"tally": counts}).filter(
            is_first | (self.progress > 0) | (counts > 0)
        )


Learner = Callable[[pa.Table, pa.Table, ShardRound], ShardUpdate]
Implied = Callable[[np.ndarray], np.ndarray]
# Arguments: the tagged parameter rows, the same rows as they will be stored, their count and the round number.
_RoundTrainer = Callable[[DataFrame, DataFrame, float, int], MeasuredFrame]


@dataclass(frozen=True)
class TrainingRound:
    """One round's ``samples`` and parameter ``rows``, keyed by shard. Rows are replicated to each shard that needs them.

    Samples are packed in bundles; ``opened`` unpacks them.
    """

    number: int
    waves: int
    tasks: int
    samples: DataFrame
    rows: DataFrame
    sample_schema: StructType

    def opened(self) -> TrainingRound:
        """Return a copy of this round with bundles unpacked to one row per sample."""
        return replace(self, samples=unpack_bundles(self.samples, self.sample_schema))

    def apply(
        self, func: Callable[[pa.Table, pa.Table, ShardRound], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func`` once for every shard that has samples. Each task processes its shards sequentially."""
        number = self.number
        num_rounds = self.waves
        empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

        def process_shard(samples: pa.Table, rows: pa.Table) -> pa.Table:
            if not len(samples):
                return empty_table
            shard_round = ShardRound(samples[BLOCK][0].as_py(), number, num_rounds)
            return func(
                (
                    read_bundle_rows(samples)
                    if BUNDLE in samples.column_names
                    else samples
                ),
                rows,
                shard_round,
            )

        return (
            by_block(self.samples, self.tasks)
            .cogroup(by_block(self.rows, self.tasks))
            .applyInArrow(process_shard, schema)
        )

    @property
    def change_schema(self) -> str:
        metric_fields = "progress double, loss double, examples double, tally long"
        return f"key {dict(self.rows.dtypes)['key']}, change binary, {BLOCK} int, {metric_fields}"

    def changes(self, learner: Learner) -> DataFrame:
        return self.apply(
            lambda samples, rows, shard_round: learner(
                samples, rows, shard_round
            ).changed_rows(rows),
            self.change_schema,
        )


class ShardedSamples:
    """Samples partitioned once by shard and round, for reuse across passes.

    Rows with the same ``unit`` values go to the same shard and round. ``keys`` is the array of parameter
    keys that a sample needs. ``expand_keys`` maps integer keys to all the keys they imply, and every
    shard receives the ``shared_keys``.
    """

    def __init__(
        self,
        samples: DataFrame,
        *,
        unit: Sequence[str],
        keys: Column,
        shards: int,
        waves: int,
        seed: int,
        optimiser: OuterOptimiser = OuterOptimiser(),
        shared_keys: Sequence[str] = (),
        expand_keys: Implied | None = None,
    ):
        self.shards = shards
        self.waves = waves
        self._optimiser = optimiser
        self._backlog = CleanupTracker()
        partition_cols = {
            BLOCK: assign_shard(shards, seed, *unit),
            "wave": uniform_below(waves, "wave", seed, *unit),
        }
        partitioned = (
            samples.withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
            .sortWithinPartitions(*partition_cols)
        )
        self._schema, self._samples = partitioned.schema, self._by_wave(
            materialize(pack_bundles(partitioned, list(partition_cols), keys))
        )
        self._needs = ()
        self._rows_per_wave = 0.0
        self._copies_per_wave = 0.0
        self._route(_needs(self._samples, F.col(LOOKUP_KEYS), shared_keys, expand_keys))

    def also_needing(self, required_keys: DataFrame) -> ShardedSamples:
        """Return a copy that also sends each ``wave`` and shard in ``required_keys`` the row for that ``key``."""
        extended = copy.copy(self)
        extended._route(required_keys)
        return extended

    def _route(self, required_keys: DataFrame) -> None:
        """Register additional keys for the shards to read. Size estimates err high and affect only the execution plan."""
        required_keys = measure(
            required_keys, distinct=F.approx_count_distinct(F.xxhash64("wave", "key"))
        )
        self._needs, self._timetables = (
            *self._needs,
            self._by_wave(required_keys.frame),
        ), {}
        self._rows_per_wave += required_keys.stats["distinct"] / self.waves
        self._copies_per_wave += required_keys.rows / self.waves

    @property
    def _all_needs(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self._needs)

    def _by_wave(self, df: DataFrame) -> DataFrame:
        if self.waves <= _BASE_WAVE_COUNT:
            return df
        path = f"{create_scratch_dir(df.sparkSession, 'waves')}/table"
        df.hint("rebalance", "wave").write.partitionBy("wave").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    @property
    def keys(self) -> DataFrame:
        """The distinct ``key`` values required by the samples."""
        return self._all_needs.select("key").distinct()

    def train_pass(
        self,
        parameters: MeasuredFrame,
        learner: Learner,
        start_round: int = 0,
        on_checkpoint: Callable[[MeasuredFrame, int], None] | None = None,
        run: Callable[[TrainingRound, Learner], DataFrame] = TrainingRound.changes,
    ) -> tuple[MeasuredFrame, float]:
        """Train for one pass over the samples and return the updated parameters and the mean loss.

        Between round groups, ``on_checkpoint`` receives the parameters and the ``start_round`` to resume from.
        ``run`` computes a round's updates; override it for learners that need more than one task per shard.
        """
        spark = parameters.frame.sparkSession
        row_bytes = parameters.row_bytes
        round_stats = []

        def train_round(
            tagged: DataFrame, rows: DataFrame, row_count: float, number: int
        ) -> MeasuredFrame:
            num_blocks = estimate_task_count(
                spark,
                (row_count + self._copies_per_wave) * row_bytes,
                worthwhile_bytes=2**22,
            )
            merged = self._optimiser.merge(
                rows, run(self._wave(tagged, number, row_bytes), learner), num_blocks
            )
            if not math.isfinite(merged.stats["loss"] or 0.0):
                raise ArithmeticError(
                    "training diverged; lower the learning rate, or scale or clip the inputs"
                )
            round_stats.append(merged.stats)
            self._backlog.add(merged)
            return merged

        for start in range(start_round, self.waves, WAVES_PER_STRETCH):
            rounds = range(start, min(start + WAVES_PER_STRETCH, self.waves))
            # An incremental round scans everything its group has written, so long groups benefit only if they touch few rows.
            is_incremental = (
                len(rounds) > 1
                and max(2, len(rounds) / 4) * self._rows_per_wave < parameters.rows
            )
            prepared = replace(
                parameters, frame=self._optimiser.prepared(parameters.frame)
            )
            parameters = (self._train_routed if is_incremental else self._train_whole)(
                prepared, rounds, train_round
            )
            if on_checkpoint and rounds.stop < self.waves:
                on_checkpoint(parameters, rounds.stop)
        loss, examples = (
            sum(stats[name] or 0.0 for stats in round_stats)
            for name in ("loss", "examples")
        )
        return parameters, loss / max(examples, 1.0)

    def _timetable(self, rounds: range) -> DataFrame:
        """Return, per ``key``, the ids of the shard rounds that read it (``turns``) and a bitmask of ``pending`` rounds."""
        if rounds not in self._timetables:
            required_keys = self._all_needs.where(
                F.col("wave").between(rounds[0], rounds[-1])
            )
            shard_round_id = F.col("wave") * self.shards + F.col(BLOCK)
            round_bit = f"shiftleft(1L, int(wave) - {rounds.start})"
            aggregations = alias_columns(
                turns=F.collect_set(shard_round_id).cast("array<int>"),
                pending=F.bit_or(F.expr(round_bit)),
            )
            self._timetables[rounds] = materialize(
                required_keys.repartition("key").groupBy("key").agg(*aggregations)
            )
        return self._timetables[rounds].hint(_JOIN_HINT)

    def _train_whole(
        self, parameters: MeasuredFrame, rounds: range, train_round: _RoundTrainer
    ) -> MeasuredFrame:
        """Run ``rounds``, rewriting the full parameter table in each one."""
        tagged = parameters.frame.join(self._timetable(rounds), "key", "left")
        for number in rounds:
            rows = (
                parameters.frame.drop(*_TRACKING_COLUMNS)
                if number == rounds[-1]
                else tagged
            )
            parameters = train_round(tagged, rows, parameters.rows, number)
            tagged = parameters.frame
        return parameters

    def _train_routed(
        self, parameters: MeasuredFrame, rounds: range, train_round: _RoundTrainer
    ) -> MeasuredFrame:
        """Run ``rounds`` incrementally, each reading and writing only the rows it needs, and return the full table."""
        schedule = self._timetable(rounds)
        pending = F.col("pending")
        written = [measure(parameters.frame.join(schedule, "key"))]

        def filter_written_rows(condition: Column) -> DataFrame:
            num_tasks = estimate_task_count(
                schedule.sparkSession, sum(part.bytes for part in written)
            )
            return (
                reduce(DataFrame.unionByName, (part.frame for part in written))
                .where(condition)
                .coalesce(num_tasks)
            )

        for number in rounds:
            round_bit = 1 << (number - rounds.start)
            round_rows = filter_written_rows(
                pending % (2 * round_bit) == round_bit
            ).withColumn("pending", pending - round_bit)
            written.append(
                train_round(round_rows, round_rows, self._rows_per_wave, number)
            )
        unchanged = parameters.frame.join(schedule, "key", "left_anti")
        return measure(
            unchanged.unionByName(
                filter_written_rows(pending == 0).drop(*_TRACKING_COLUMNS)
            )
        )

    def _wave(self, tagged: DataFrame, number: int, row_bytes: float) -> TrainingRound:
        spark = tagged.sparkSession
        in_round = F.col("wave") == number
        replicated = tagged.withColumn("turn", F.explode("turns")).withColumn(
            BLOCK, F.col("turn") - number * self.shards
        )
        rows = replicated.where(F.col(BLOCK).between(0, self.shards - 1)).select(
            BLOCK, "key", "values"
        )
        # Each task sorts the rows of all its shards, so too many rows per task would spill an extra copy to disk.
        num_tasks = min(
            self.shards,
            max(
                task_slots(spark),
                estimate_task_count(spark, self._copies_per_wave * row_bytes),
            ),
        )
        return TrainingRound(
            number,
            self.waves,
            num_tasks,
            self._samples.where(in_round).select(BLOCK, BUNDLE),
            rows,
            self._schema,
        )


def _needs(
    samples: DataFrame,
    keys: Column,
    shared_keys: Sequence[str],
    expand_keys: Implied | None,
) -> DataFrame:
    """Return the distinct combinations of ``wave``, shard and ``key`` that the samples require."""
    sample_keys = samples.select(
        "wave",
        BLOCK,
        (F.concat(keys, F.lit(list(shared_keys))) if shared_keys else keys).alias(
            "key"
        ),
    )
    required_keys = sample_keys.withColumn("key", F.explode("key"))
    if expand_keys is None:
        return required_keys.where(F.col("key").isNotNull()).distinct()

    # Expanded keys repeat heavily within a shard round, so deduplicate them before emitting rows.
    def expand_group_keys(samples: pa.Table) -> pa.Table:
        unique_keys = np.unique(
            expand_keys(
                arrow.numbers(arrow.unnest(samples["key"])[1].drop_null().unique())
            )
        )
        return (
            samples.drop_columns("key")
            .take(np.zeros(len(unique_keys), np.int64))
            .append_column("key", pa.array(unique_keys))
        )

    by_shard_round = sample_keys.repartition(
        task_slots(samples.sparkSession), "wave", BLOCK
    ).groupBy("wave", BLOCK)
    return by_shard_round.applyInArrow(
        expand_group_keys, required_keys.schema.toNullable()
    )
