"""Multi-armed bandit exploration over a log of ``pull_id``, ``experiment_id``, ``arm`` and ``reward``.

Rows that share a ``pull_id`` are duplicate deliveries of the same pull and are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.draws import uniform, uniform_below
from nextshelf.functions.numeric import is_finite, safe_divide, round_decimals
from nextshelf.operators.skew import SkewAwareGroups, lookup_join

ARMS = 5
ARM_KEY = ["experiment_id", "arm"]
PULL_COLUMNS = ["pull_id", *ARM_KEY, "reward"]


def filter_valid_pulls(log: DataFrame, num_arms: int = ARMS) -> DataFrame:
    """Return rows with a finite reward and an in-range arm, without deduplicating."""
    return log.filter(is_finite("reward") & F.col("arm").between(0, num_arms - 1))


def count_pulls(pulls: DataFrame) -> DataFrame:
    """Aggregate ``pulls`` and ``reward_sum`` per arm. Expects valid, deduplicated pulls, batch or streaming."""
    return pulls.groupBy(*ARM_KEY).agg(
        F.count("*").alias("pulls"), F.sum("reward").alias("reward_sum")
    )


def compute_pulled_arm_state(log: DataFrame, num_arms: int = ARMS) -> DataFrame:
    """Compute the state of every arm with at least one valid pull."""
    return count_pulls(
        filter_valid_pulls(log, num_arms).select(*PULL_COLUMNS).distinct()
    )


def merge_states(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum two arm states. States store sums instead of means so that merging is lossless."""
    combined = left.unionByName(right)
    return combined.groupBy(*ARM_KEY).agg(
        F.sum("pulls").alias("pulls"), F.sum("reward_sum").alias("reward_sum")
    )


def compute_arm_state(log: DataFrame, num_arms: int = ARMS) -> DataFrame:
    """Like ``compute_pulled_arm_state``, but with a row for every arm of every experiment in the log."""
    initial_state = (
        log.select("experiment_id")
        .distinct()
        .withColumn("arm", F.explode(F.sequence(F.lit(0), F.lit(num_arms - 1))))
        .withColumns({"pulls": F.lit(0).cast("long"), "reward_sum": F.lit(0.0)})
    )
    return merge_states(compute_pulled_arm_state(log, num_arms), initial_state)


def mean_reward() -> Column:
    """Return an arm's mean reward, or 0 if it was never pulled."""
    return safe_divide("reward_sum", "pulls")


def with_best_arm(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Add the experiment's ``best_arm``, breaking ties by lowest arm. Unseen experiments default to arm 0."""
    best_arms = state.groupBy("experiment_id").agg(
        F.min(F.struct(-round_decimals(mean_reward()), "arm"))["arm"].alias("best_arm")
    )
    return lookup_join(requests, best_arms, ["experiment_id"], "left").fillna(
        0, ["best_arm"]
    )


def sample_exploration(
    request_id: str, epsilon: float, num_arms: int = ARMS, seed: int = 0
) -> tuple[Column, Column]:
    """Return an exploration flag (true with probability ``epsilon``) and the random arm to explore."""
    if not 0 <= epsilon <= 1:
        raise ValueError(f"epsilon must lie between 0 and 1, not {epsilon}")
    if num_arms < 1:
        raise ValueError(f"there must be at least one arm, not {num_arms}")
    return uniform("explore", seed, request_id) < epsilon, uniform_below(
        num_arms, "arm", seed, request_id
    ).cast("int")


def epsilon_greedy_arm(
    request_id: str, epsilon: float, num_arms: int = ARMS, seed: int = 0
) -> Column:
    """Choose a random arm with probability ``epsilon``, otherwise ``best_arm``. An epsilon of 1 is the random policy."""
    return F.when(*sample_exploration(request_id, epsilon, num_arms, seed)).otherwise(
        F.col("best_arm")
    )


def running_reward(log: DataFrame, num_arms: int = ARMS) -> DataFrame:
    """Compute ``pull_no`` and the cumulative ``mean_reward`` per experiment and policy, ordered by ``pulled_at``."""
    policy_key = ["experiment_id", "policy_name"]
    pulls = filter_valid_pulls(log, num_arms).filter(F.col("policy_name").isNotNull())
    pulls = pulls.select("pull_id", *policy_key, "reward", "pulled_at").distinct()
    totals = SkewAwareGroups(pulls, policy_key, ["pull_id"]).running(
        pulls,
        [F.unix_micros("pulled_at"), "pull_id"],
        pull_no=F.lit(1),
        reward_sum=F.col("reward"),
    )
    return totals.select(
        "pull_id",
        *policy_key,
        "pull_no",
        (F.col("reward_sum") / F.col("pull_no")).alias("mean_reward"),
    )
