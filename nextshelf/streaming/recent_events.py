"""Track each user's latest events in Spark's keyed state, so a batch loads only the groups containing its users."""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from nextshelf.functions import arrow
from nextshelf.operators.blocks import hash_to_block

# Spark's overhead per state key is far higher than per event. Increase this for more than about ten million users.
USER_GROUPS = 4096

_EVENT_COLUMNS = ("ts", "event_id", "item_id")
_TAIL_SCHEMA = "user_id string, is_cut boolean, ts array<long>, event_id array<long>, item_id array<string>"
# Each user's events are serialized as one JSON string, which is parsed only when that user has new events.
_STATE_SCHEMA = "user_id array<string>, events array<string>"


def get_prior_events(
    events_df: DataFrame, depth: int, groups: int = USER_GROUPS
) -> DataFrame:
    """For each user in a batch, return those of their last ``depth`` prior events that the batch can affect.

    These are the events at or after the user's earliest timestamp in the batch, plus the preceding one.
    The last is flagged ``is_latest``. The first is flagged ``is_cut`` if the history in state does not go
    back that far. Redelivered events are harmless, so the input need not be deduplicated. Users are
    hashed into ``groups`` buckets, each stored as one state row.
    """

    def update_state(
        _: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        json_by_user = dict(zip(*state.get)) if state.exists else {}
        prior_events = {}
        latest_events = {}
        min_ts_by_user = {}
        for batch in batches:
            for user_id, new_events in _group_events_by_user(batch).items():
                if user_id not in prior_events:
                    prior_events[user_id] = latest_events[user_id] = list(
                        map(tuple, json.loads(json_by_user.get(user_id, "[]")))
                    )
                latest_events[user_id] = sorted({*latest_events[user_id], *new_events})[
                    -depth:
                ]
                min_ts_by_user[user_id] = min(
                    min_ts_by_user.get(user_id, math.inf), min(new_events)[0]
                )
        json_by_user |= {
            user_id: json.dumps(history) for user_id, history in latest_events.items()
        }
        state.update((list(json_by_user), list(json_by_user.values())))
        if rows := [
            (user_id, *_get_history_tail(history, min_ts_by_user[user_id], depth))
            for user_id, history in prior_events.items()
            if history
        ]:
            yield pd.DataFrame(rows, columns=["user_id", "is_cut", *_EVENT_COLUMNS])

    pruned_df = events_df.mapInArrow(
        lambda batches: (
            _keep_first_and_last_events(batch, depth) for batch in batches
        ),
        events_df.schema,
    )
    grouped = pruned_df.withColumn(
        "user_group", hash_to_block(groups, "user_id")
    ).groupBy("user_group")
    tails_df = grouped.applyInPandasWithState(
        update_state, _TAIL_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    exploded_df = tails_df.select(
        "*", F.posexplode(F.arrays_zip(*_EVENT_COLUMNS)).alias("place", "event")
    )
    flags = F.expr("place = size(ts) - 1 as is_latest"), F.expr(
        "is_cut and place = 0 as is_cut"
    )
    return exploded_df.select("user_id", "event.*", *flags)


def _group_events_by_user(batch: pd.DataFrame) -> dict[str, list[tuple]]:
    events_by_user = defaultdict(list)
    for user_id, event in zip(
        batch["user_id"].tolist(),
        zip(*(batch[name].tolist() for name in _EVENT_COLUMNS)),
    ):
        events_by_user[user_id].append(event)
    return events_by_user


def _get_history_tail(history: list[tuple], min_ts: int, depth: int) -> tuple:
    """Return a truncation flag and, as one list per column, the events from the last one before ``min_ts`` onwards.

    The flag is set if the history is full and contains no event before ``min_ts``.
    """
    num_unaffected = bisect_left(history, (min_ts,))
    return len(history) == depth and not num_unaffected, *map(
        list, zip(*history[max(num_unaffected - 1, 0) :])
    )


def _keep_first_and_last_events(batch: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Keep each user's earliest event and last ``depth`` distinct events.

    The others cannot affect the result, and dropping them limits the rows shuffled for very active users.
    """
    user_codes = arrow.numbers(batch["user_id"].dictionary_encode().indices)
    row_indices = np.unique(arrow.numbers(batch["event_id"]), return_index=True)[1]
    row_indices = row_indices[
        np.lexsort((arrow.numbers(batch["ts"])[row_indices], user_codes[row_indices]))
    ]
    event_counts = np.bincount(user_codes[row_indices])
    positions = arrow.concat_ranges(np.zeros_like(event_counts), event_counts)
    return batch.take(
        row_indices[
            (positions == 0)
            | (positions >= np.repeat(event_counts, event_counts) - depth)
        ]
    )
