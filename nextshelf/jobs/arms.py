"""Maintain pull counts and rewards per bandit arm in a state table, and evaluate a policy on logged pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextshelf.operators import bandits
from nextshelf.operators.replay import replay_epsilon_greedy
from nextshelf.sources.state_table import KeyedTable
from nextshelf.sources.tables import write_table

_STATE_SCHEMA = "experiment_id long, arm int, pulls long, reward_sum double"


def arm_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _STATE_SCHEMA, bandits.ARM_KEY)


def merge_pulls(
    table: KeyedTable, pulls_df: DataFrame, increment: int, arms: int = bandits.ARMS
) -> None:
    """Merge new pulls into the state table. Idempotent for a given ``increment``.

    Only the experiments in ``pulls_df`` are rewritten, and historical pulls are never rescanned.
    """
    updates_df = bandits.compute_arm_state(pulls_df, arms)
    existing_df = table.read(before=increment).join(
        updates_df, bandits.ARM_KEY, "left_semi"
    )
    table.upsert(bandits.merge_states(existing_df, updates_df), increment)


def run_arm_merge(
    spark: SparkSession,
    source_table: str,
    state_path: str,
    increment: int,
    arms: int = bandits.ARMS,
) -> DataFrame:
    """Merge a table of new pulls into the arm state, and return each arm's pull count and mean reward."""
    table = arm_table(spark, state_path)
    merge_pulls(table, spark.table(source_table), increment, arms)
    return arm_means(table)


def arm_means(table: KeyedTable) -> DataFrame:
    return table.read().select(
        *bandits.ARM_KEY, "pulls", bandits.mean_reward().alias("mean_reward")
    )


def run_policy_replay(
    spark: SparkSession,
    source_table: str,
    result_table: str,
    epsilon: float = 0.1,
    arms: int = bandits.ARMS,
    seed: int = 0,
) -> DataFrame:
    """Replay the epsilon-greedy policy on a reward log's randomised traffic, overwriting the result table."""
    return write_table(
        replay_epsilon_greedy(spark.table(source_table), epsilon, arms, seed),
        result_table,
    )
