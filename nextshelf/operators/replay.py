"""Offline evaluation of a bandit policy by replaying logged random traffic (Li, Chu, Langford and Wang 2011).

The policy chooses an arm for every logged pull and observes the reward only if it matches the logged arm.
Because logged arms were sampled uniformly, the matched pulls are an unbiased sample of the policy's rewards.

Each choice depends on all previous ones, but an experiment may be too large for one task. It is therefore
split into *segments* (the ``stretch`` column) that are replayed in parallel, each starting from the arm
totals last computed for the preceding segments. Segments whose start state changed are replayed until
convergence. Every iteration finalizes at least one more segment, and once the best arm stops changing,
three consecutive iterations finalize the rest. Until then, replaying far ahead is wasted work, so a growing
share of iterations is limited to the next few segments.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextshelf.functions import arrow
from nextshelf.functions.columns import alias_columns
from nextshelf.functions.numeric import DECIMALS
from nextshelf.operators.bandits import ARMS, sample_exploration, filter_valid_pulls
from nextshelf.operators.skew import SkewAwareGroups, collect_groups, lookup_join
from nextshelf.runtime import (
    GROUP_ROWS,
    MeasuredFrame,
    materialize,
    measure,
    task_slots,
)

logger = logging.getLogger(__name__)

_SEGMENT_KEY = ["experiment_id", "stretch"]
_OUTCOME_SCHEMA = (
    "best_arm array<int>, policy_reward array<double>, gains array<double>"
)
_MIN_LOOKAHEAD = 32
# One iteration each to find the best arm, replay with it, and confirm the totals.
_FIXED_POINT_ITERATIONS = 3


def replay_epsilon_greedy(
    pull_log: DataFrame, epsilon: float = 0.1, arms: int = ARMS, seed: int = 0
) -> DataFrame:
    """Replay an epsilon-greedy policy per experiment, ordered by ``pulled_at`` and ``pull_id``.

    Returns one row per valid pull of the 'random' policy. ``best_arm`` has the highest mean reward over
    the previous ``matched`` pulls, rounded to nine decimals; unplayed arms score 0 and ties go to the
    lowest arm index. It is the ``chosen_arm`` unless the pull is ``explored``. ``random_reward`` is the
    running mean reward over all pulls, and ``policy_reward`` is the running mean over matched pulls
    (null before the first match).
    """
    explored, random_arm = sample_exploration("pull_id", epsilon, arms, seed)
    pulls = filter_valid_pulls(pull_log, arms).where(F.col("policy_name") == "random")
    pulls = pulls.select(
        "pull_id", "experiment_id", "arm", F.col("reward").cast("double"), "pulled_at"
    )
    pulls = measure(pulls.distinct())
    running_totals = SkewAwareGroups(pulls, ["experiment_id"], ["pull_id"]).running(
        pulls.frame,
        [F.unix_micros("pulled_at"), "pull_id"],
        number=F.lit(1),
        total=F.col("reward"),
    )
    segmented_pulls = running_totals.withColumn(
        "stretch", F.expr(f"(number - 1) div {GROUP_ROWS.of(pull_log.sparkSession)}")
    )
    arrays = {name: F.col(name) for name in ("pull_id", "arm", "reward")}
    arrays |= {
        "drawn": F.when(explored, random_arm).otherwise(-1),
        "random_reward": F.col("total") / F.col("number"),
    }
    segments = measure(
        collect_groups(segmented_pulls, _SEGMENT_KEY, ["number"], arrays),
        later=F.count_if(F.col("stretch") > 0),
    )

    replayed = _replayed(segments.frame, _compute_start_states(segments, arms))
    exploded = replayed.select(
        "experiment_id", F.inline(F.arrays_zip(*arrays, "best_arm", "policy_reward"))
    )
    chosen_arm = F.when(F.col("drawn") >= 0, F.col("drawn")).otherwise(
        F.col("best_arm")
    )
    decisions = alias_columns(
        explored=F.col("drawn") >= 0,
        chosen_arm=chosen_arm,
        matched=chosen_arm == F.col("arm"),
    )
    return exploded.select(
        "pull_id",
        "experiment_id",
        "best_arm",
        *decisions,
        "policy_reward",
        "random_reward",
    )


def _compute_start_states(stretches: MeasuredFrame, arms: int) -> MeasuredFrame:
    """Compute each segment's ``start`` state: per-arm counts of earlier matched pulls, followed by their reward sums."""
    zeros = F.lit([0.0] * 2 * arms)
    is_stale = F.col("stale")
    state = measure(
        stretches.frame.select(
            *_SEGMENT_KEY, *alias_columns(start=zeros, gains=zeros, stale=F.lit(True))
        )
    )
    preceding_window = (
        Window.partitionBy("experiment_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.array(
        *(
            F.zeroifnull(F.sum(F.col("gains")[i]).over(preceding_window))
            for i in range(2 * arms)
        )
    )
    is_next = F.count_if(is_stale).over(preceding_window) < task_slots(
        stretches.frame.sparkSession
    )
    pending_count = stretches.stats["later"]
    for iteration in count():
        if not pending_count:
            logger.info("the replay settled after %d iterations", iteration)
            return state
        should_replay = (
            is_stale if _looks_far_ahead(iteration) else is_stale & F.col("is_next")
        )
        replayed = _replayed(
            stretches.frame, replace(state, frame=state.frame.where(should_replay))
        )
        skipped = state.frame.where(~should_replay).select(
            *_SEGMENT_KEY, "start", "gains", is_stale
        )
        combined = materialize(
            skipped.union(
                replayed.select(*_SEGMENT_KEY, "start", "gains", F.lit(False))
            )
        )
        updated = combined.withColumns(
            {"start": start, "stale": is_stale | (start != F.col("start"))}
        )
        state = measure(
            updated.withColumn("is_next", is_next), unsettled=F.count_if(is_stale)
        )
        pending_count = state.stats["unsettled"]


def _looks_far_ahead(iteration: int) -> bool:
    """Return whether to replay all stale segments, which happens for a few iterations starting at each power of two."""
    return iteration - 2 ** iteration.bit_length() // 2 < _FIXED_POINT_ITERATIONS


def _replayed(stretches: DataFrame, starts: MeasuredFrame) -> DataFrame:
    joined = lookup_join(
        stretches,
        starts.narrowed(*_SEGMENT_KEY, "start"),
        _SEGMENT_KEY,
        row_key=_SEGMENT_KEY,
    )
    return joined.mapInArrow(
        _replay_segments, f"{joined.schema.toNullable().toDDL()}, {_OUTCOME_SCHEMA}"
    )


def _replay_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments = zip(*(batch[name] for name in ("start", "arm", "reward", "drawn")))
        outcomes = [
            _replay(*(arrow.numbers(column.values) for column in segment))
            for segment in segments
        ]
        for name, arrays in zip(("best_arm", "policy_reward", "gains"), zip(*outcomes)):
            values = pa.array(np.concatenate(arrays), from_pandas=True)
            batch = batch.append_column(
                name, arrow.nest(np.array(list(map(len, arrays))), values)
            )
        yield batch


def _replay(
    start: np.ndarray, arm: np.ndarray, reward: np.ndarray, drawn: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Replay one segment, returning the best arm and mean policy reward per pull, plus the increments to ``start``.

    Pulls are evaluated in vectorized batches, assuming the best arm stays the same. Results after the
    first pull that changes it are discarded and recomputed.
    """
    start = start.reshape(2, -1)
    best_arm = np.empty(len(arm), np.int32)
    policy_reward = np.empty(len(arm))
    gains = np.zeros_like(start)
    offset = 0
    lookahead = _MIN_LOOKAHEAD
    while offset < len(arm):
        batch = slice(offset, offset + lookahead)
        greedy_arm = _get_best_arm(start + gains)
        matched = np.where(drawn[batch] < 0, greedy_arm, drawn[batch]) == arm[batch]
        arm_mask = matched[:, None] & (arm[batch, None] == np.arange(start.shape[1]))
        running_gains = gains + np.cumsum(
            np.stack([arm_mask, arm_mask * reward[batch, None]], axis=1), axis=0
        )
        num_accepted = min(
            len(running_gains),
            1
            + np.append(
                _get_best_arm(start + running_gains) != greedy_arm, True
            ).argmax(),
        )
        pull_counts, reward_sums = (start + running_gains[:num_accepted]).sum(axis=2).T
        best_arm[offset : offset + num_accepted] = greedy_arm
        policy_reward[offset : offset + num_accepted] = reward_sums / np.where(
            pull_counts > 0, pull_counts, np.nan
        )
        gains = running_gains[num_accepted - 1]
        offset = offset + num_accepted
        lookahead = max(_MIN_LOOKAHEAD, 2 * num_accepted)
    return best_arm, policy_reward, gains.ravel()


def _get_best_arm(totals: np.ndarray) -> np.ndarray:
    return (
        (totals[..., 1, :] / np.maximum(totals[..., 0, :], 1))
        .round(DECIMALS)
        .argmax(axis=-1)
    )
