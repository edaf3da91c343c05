"""Bandit arm statistics and traffic assignment from the reward log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.jobs.arms import arm_means, arm_table, merge_pulls, run_policy_replay
from nextshelf.operators import bandits
from nextshelf.plans import inputs
from nextshelf.runtime import create_scratch_dir
from nextshelf.sources.tables import ScratchDatabase, load


def arm_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arm's state after incrementally merging holdout pulls into the stored pre-holdout state."""
    log_df = load(spark, data_dir, "reward_log")
    state_table = arm_table(spark, create_scratch_dir(spark, "arms"))
    is_before_holdout = F.col("pulled_at") < inputs.HOLDOUT_FROM
    merge_pulls(state_table, log_df.filter(is_before_holdout), increment=0)
    merge_pulls(state_table, log_df.filter(~is_before_holdout), increment=1)
    prior_df = state_table.read(before=1).select(
        *bandits.ARM_KEY, F.col("pulls").alias("prior_pulls")
    )
    merged_df = arm_means(state_table).join(prior_df, bandits.ARM_KEY, "left")
    return merged_df.select(
        *bandits.ARM_KEY,
        F.zeroifnull("prior_pulls").alias("prior_pulls"),
        "pulls",
        "mean_reward",
    )


def epsilon_greedy_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request an epsilon-greedy arm (epsilon = 0.1) and a random baseline arm."""
    log_df = load(spark, data_dir, "reward_log")
    return bandits.with_best_arm(
        log_df.select("pull_id", "experiment_id").distinct(),
        bandits.compute_arm_state(log_df),
    ).select(
        "pull_id",
        "experiment_id",
        "best_arm",
        bandits.epsilon_greedy_arm("pull_id", epsilon=0.1).alias("chosen_arm"),
        bandits.epsilon_greedy_arm("pull_id", epsilon=1.0, seed=1).alias("random_arm"),
    )


def epsilon_greedy_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay epsilon-greedy learning on logged random pulls and compare its mean reward with the logged mean."""
    database = ScratchDatabase(spark, data_dir)
    return run_policy_replay(
        spark, database.attach("reward_log"), database.table("replayed_pulls")
    )


def running_policy_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each policy's cumulative mean reward after every pull."""
    return bandits.running_reward(load(spark, data_dir, "reward_log"))


VALID_PULLS_SQL = "pulls AS (SELECT DISTINCT * FROM reward_log WHERE isfinite(reward) AND arm BETWEEN 0 AND 4)"

ARM_STATE_SQL = f"""
WITH {VALID_PULLS_SQL},
arms AS (SELECT DISTINCT experiment_id, number::INT AS arm FROM reward_log, range(5) numbers(number))
SELECT experiment_id, arm, count(*) FILTER (epoch(pulled_at) < {inputs.HOLDOUT_FROM.timestamp()}) AS prior_pulls,
       count(pull_id) AS pulls, coalesce(avg(reward), 0) AS mean_reward
FROM arms LEFT JOIN pulls USING (experiment_id, arm) GROUP BY experiment_id, arm"""

RUNNING_REWARD_SQL = f"""
WITH {VALID_PULLS_SQL}
SELECT pull_id, experiment_id, policy_name, count(*) OVER so_far AS pull_no, avg(reward) OVER so_far AS mean_reward
FROM pulls WHERE policy_name IS NOT NULL
WINDOW so_far AS (PARTITION BY experiment_id, policy_name ORDER BY pulled_at, pull_id)"""
