import logging
import math
import re

import pytest

from nextshelf.jobs.arms import run_arm_merge
from nextshelf.operators import bandits, replay
from nextshelf.operators.replay import replay_epsilon_greedy
from nextshelf.runtime import GROUP_ROWS
from nextshelf.session import session_settings
from tests.brute_force import finite, group_by_key, index_by_key
from tests.compare import collect_rows, collect_sorted_tuples

PULL_SCHEMA = "pull_id long, experiment_id long, arm int, reward double"


def test_incremental_merge_upserts_and_is_idempotent(spark, tmp_path):
    def merge(increment, rows):
        spark.createDataFrame(rows, PULL_SCHEMA).createOrReplaceTempView("new_pulls")
        return collect_sorted_tuples(
            run_arm_merge(spark, "new_pulls", str(tmp_path), increment, arms=2)
        )

    assert merge(0, [(1, 1, 0, 1.0), (1, 1, 0, 1.0), (2, 2, 7, 1.0)]) == [
        (1, 0, 1, 1),
        (1, 1, 0, 0),
        (2, 0, 0, 0),
        (2, 1, 0, 0),
    ]
    new_pulls = [(3, 1, 0, 0.0), (4, 3, 1, 2.0)]
    expected = [
        (1, 0, 2, 0.5),
        (1, 1, 0, 0),
        (2, 0, 0, 0),
        (2, 1, 0, 0),
        (3, 0, 0, 0),
        (3, 1, 1, 2),
    ]
    assert merge(1, new_pulls) == expected
    assert merge(1, new_pulls) == expected


def test_unseen_experiment_defaults_to_lowest_arm(spark):
    state = bandits.compute_arm_state(
        spark.createDataFrame([(1, 1, 3, 1.0)], PULL_SCHEMA)
    )
    requests = bandits.with_best_arm(
        spark.createDataFrame([(7, 1), (8, 2)], "id long, experiment_id long"), state
    )
    assert collect_sorted_tuples(
        requests.select("id", bandits.epsilon_greedy_arm("id", epsilon=0))
    ) == [(7, 3), (8, 0)]
    with pytest.raises(ValueError, match="epsilon"):
        bandits.epsilon_greedy_arm("id", epsilon=1.5)


def assert_matches_sequential_replay(rows, log_rows):
    """Assert that `rows` match a sequential replay of the log. Random draws are taken from `rows`, not verified."""
    pulls = {
        row["pull_id"]: row for row in log_rows if row["policy_name"] == "random"
    }.values()
    pulls = [
        pull for pull in pulls if finite(pull["reward"]) and pull["arm"] in range(5)
    ]
    assert set(rows) == {pull["pull_id"] for pull in pulls}
    for experiment_pulls in group_by_key(pulls, "experiment_id").values():
        pull_counts, reward_sums, total_reward = [0] * 5, [0.0] * 5, 0.0
        for n_pulls, pull in enumerate(
            sorted(
                experiment_pulls, key=lambda pull: (pull["pulled_at"], pull["pull_id"])
            ),
            1,
        ):
            row, mean_rewards = rows[pull["pull_id"]], [
                round(reward_sum / max(count, 1), 9)
                for reward_sum, count in zip(reward_sums, pull_counts)
            ]
            assert row["best_arm"] == mean_rewards.index(max(mean_rewards))
            assert row["explored"] or row["chosen_arm"] == row["best_arm"]
            assert row["matched"] == (row["chosen_arm"] == pull["arm"])
            pull_counts[pull["arm"]] += row["matched"]
            reward_sums[pull["arm"]] += row["matched"] * pull["reward"]
            total_reward += pull["reward"]
            expected = total_reward / n_pulls, (
                sum(reward_sums) / sum(pull_counts) if sum(pull_counts) else None
            )
            assert (row["random_reward"], row["policy_reward"]) == pytest.approx(
                expected
            )


def test_long_experiment_converges_in_far_fewer_iterations_than_segments(spark, caplog):
    log_df = spark.range(30_000).selectExpr(
        "id as pull_id",
        "1L as experiment_id",
        "'random' as policy_name",
        "int(pmod(xxhash64(id), 5)) as arm",
        "double(pmod(xxhash64(id, 1), 10) < 2 * arm) as reward",
        "timestamp_seconds(id div 7) as pulled_at",
    )
    with session_settings(spark, {GROUP_ROWS.key: "1000"}), caplog.at_level(
        logging.INFO, "nextshelf"
    ):
        rows = index_by_key(collect_rows(replay_epsilon_greedy(log_df)), "pull_id")
    assert_matches_sequential_replay(rows, collect_rows(log_df))
    assert rows[29_999]["policy_reward"] > 0.7 > 0.45 > rows[29_999]["random_reward"]
    assert int(re.search(r"settled after (\d+)", caplog.text)[1]) <= 5


def test_replays_few_segments_per_iteration_when_best_arm_is_unstable(
    spark, monkeypatch
):
    # Rewards decrease monotonically, so pulling the best arm lowers its mean and another arm overtakes it.
    log_df = spark.range(700).selectExpr(
        "id as pull_id",
        "1L as experiment_id",
        "'random' as policy_name",
        "int(pmod(xxhash64(id), 5)) as arm",
        "double(-id) as reward",
        "timestamp_seconds(id) as pulled_at",
    )
    segment_counts = []
    original_replay = replay._replayed

    def replay_spy(segments, start_states):
        segment_counts.append(start_states.frame.count())
        return original_replay(segments, start_states)

    monkeypatch.setattr(replay, "_replayed", replay_spy)
    monkeypatch.setattr(replay, "_looks_far_ahead", lambda iteration: iteration == 0)
    monkeypatch.setattr(replay, "task_slots", lambda _: 2)
    with session_settings(spark, {GROUP_ROWS.key: "140"}):
        rows = index_by_key(collect_rows(replay_epsilon_greedy(log_df)), "pull_id")
    assert_matches_sequential_replay(rows, collect_rows(log_df))
    assert segment_counts == [5, 2, 2, 2, 1, 5]


def test_few_iterations_replay_all_segments():
    full_replay_iterations = list(filter(replay._looks_far_ahead, range(1000)))
    assert (
        full_replay_iterations[:10] == [0, 1, 2, 3, 4, 5, 6, 8, 9, 10]
        and len(full_replay_iterations) < 30
    )
