"""Small skewed tables in which one hot key holds a third of the rows and edge-case values are common.

All content is synthetic test data, including the deliberately corrupted text.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ITEMS = [
    "0",
    "",
    "a",
    "A",
    "a ",
    "\u00e9",
    "e\u0301",
    "\uff5a",
    "\U0001f9ed",
    "x:y",
    *(f"i{n}" for n in range(140)),
]
USERS = ["", "u", "U", " u", *(f"u{n}" for n in range(26))]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
FEATURES = [
    (name, term)
    for name in ("town", "Town", "tag")
    for term in ("", "s\u00f8", *"abcdefgh")
]
START = datetime(2022, 1, 22, tzinfo=UTC)

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TIME = pa.timestamp("us", "UTC")
ATTRIBUTE = pa.struct({"name": TEXT, "term": TEXT, "value": DOUBLE})


class RandomDataGenerator(random.Random):
    def mostly(self, default, alternatives, alternative_probability=0.06):
        return (
            self.choice(alternatives)
            if self.random() < alternative_probability
            else default
        )

    def skewed(self, hot_value, other_values):
        return self.mostly(self.choice(other_values), [hot_value], 1 / 3)

    def item(self, n_items=30):
        return self.skewed("hot", ITEMS[:n_items])

    def user(self):
        return self.mostly(self.skewed("guest", USERS), [None])

    def number(self, *values):
        return self.mostly(self.choice(values), NON_FINITE_VALUES)

    def moment(self):
        return START + timedelta(
            hours=3 * self.randrange(96), microseconds=self.choice([0, 0, -1, 7])
        )

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * 40
        self.shuffle(rows)
        return rows


def behaviour_log(dice):
    def make_timestamp():
        return dice.mostly(int(dice.moment().timestamp()), [None, -1, -86_401, 0])

    rows = [
        (
            n,
            dice.user(),
            dice.mostly(dice.item(), [None]),
            dice.number(0, 1, 3),
            make_timestamp(),
        )
        for n in range(700)
    ]
    return dice.with_copies(rows), dict(
        event_id=LONG, user_id=TEXT, item_id=TEXT, relevance=DOUBLE, ts=LONG
    )


def ratings(dice):
    rows = [
        (
            dice.user(),
            dice.mostly(dice.item(80), [None]),
            dice.number(0.5, 3, 3, 5, -1, 99),
        )
        for _ in range(500)
    ]
    return dice.with_copies([*rows, ("loner", "a", 4.0)]), dict(
        user_id=TEXT, item_id=TEXT, rating=DOUBLE
    )


def baskets(dice):
    def make_item_text():
        separators = [
            " ",
            "  ",
            "\t",
            "\n",
            "\x0b",
            "\x0c",
            "\r",
            " ",
            " ",
            "\u00a0",
            "\u2028",
        ]
        return "".join(
            dice.item(18) + dice.choice(separators) for _ in range(dice.randrange(10))
        )

    rows = [
        (
            n,
            dice.mostly(
                dice.skewed("hot a A 0 i1 i2", [make_item_text()]), [None, " "]
            ),
        )
        for n in range(300)
    ]
    return rows, dict(basket_id=LONG, item_text=TEXT)


def item_sequences(dice):
    def make_sequence(length):
        return ",".join(dice.mostly(dice.item(), ITEMS) for _ in range(length))

    rows = [
        (user, dice.mostly(make_sequence(dice.randrange(40)), [None, ",,"], 0.15))
        for user in USERS
    ]
    return [*rows, ("long", make_sequence(2300)), ("rare", "once,twice,twice")], dict(
        user_id=TEXT, item_ids=TEXT
    )


def i2i_edges(dice):
    rows = [
        (
            dice.mostly(dice.item(), [None]),
            dice.choice([*ITEMS[:60], "hot", None]),
            dice.number(0.0, -0.0, 0.5, -2, dice.random()),
        )
        for _ in range(600)
    ]
    return dice.with_copies(rows), dict(item1=TEXT, item2=TEXT, score=DOUBLE)


def item_vectors(dice):
    def make_vector():
        return [dice.mostly(dice.gauss(0, 0.2), [0.0]) for _ in range(32)]

    hot_vector = make_vector()
    edge_cases = [
        [0.0] * 32,
        [-x for x in hot_vector],
        [2 * x for x in hot_vector],
        [],
        hot_vector[:31],
        [*hot_vector, 1.0],
    ]
    edge_cases += [[*hot_vector[:31], value] for value in NON_FINITE_VALUES]
    vectors = [dice.skewed(hot_vector, [make_vector()]) for _ in range(len(ITEMS) + 1)]
    vectors[12 : 12 + len(edge_cases)] = edge_cases
    rows = list(
        zip([*ITEMS, "hot"], dice.sample(range(-50, 1000), len(vectors)), vectors)
    )
    return rows, dict(item_id=TEXT, row_no=LONG, embedding=pa.list_(pa.float32()))


def member_bags(dice):
    def make_attribute():
        name, term = dice.mostly(
            dice.choice(FEATURES),
            [(None, "a"), ("tag", None), ("unlisted", "a"), ("tab\tin", "name")],
        )
        return dice.mostly(
            (name, term, dice.number(0.0, *(dice.uniform(-1, 1) for _ in range(5)))),
            [None],
        )

    hot_bag = [("town", "a", 0.5), ("tag", "", 0.5)]
    bags = [
        dice.mostly(
            dice.skewed(
                hot_bag, [[make_attribute() for _ in range(dice.randrange(9))]]
            ),
            [None],
        )
        for _ in range(360)
    ]
    cohorts = [
        dice.mostly("base", ["target", "target", "Target", None], 0.15) for _ in bags
    ]
    rows = list(zip(dice.sample(range(-500, 500), len(bags)), cohorts, bags))
    return rows, dict(member_id=LONG, cohort=TEXT, attributes=pa.list_(ATTRIBUTE))


def feature_list(dice):
    lines = ["\t".join(feature) for feature in FEATURES + FEATURES[:3]] + [
        "",
        "tag",
        "a",
        "tab\tin\tname",
    ]
    return list(zip(dice.sample(range(10**12), len(lines)), lines)), dict(
        line_no=LONG, line=TEXT
    )


def sparse_lines(dice):
    malformed_tokens = [
        "x",
        "x:",
        ":1",
        "x:1:2",
        "x:NaN",
        "x:0,5",
        "x:2d",
        "x:1e999",
        "x:.",
        "x:1\u2028",
        "x:\u0661",
        "x:0x1p3",
        "x:1e",
    ]

    def make_line(has_label):
        values = ["1", "1", "0", "-.5", "+2.", "1e-2", "3E0", "-0"]
        pairs = [
            f"{dice.item().strip() or 'blank'}:{dice.choice(values)}"
            for _ in range(dice.randrange(7))
        ]
        label = (
            [
                dice.mostly(
                    dice.choice(["0", "1", "-1", "0.5"]), ["n/a", "Infinity", "a:1"]
                )
            ]
            if has_label
            else []
        )
        return dice.choice([" ", "\t", "  ", "\x0b"]).join(
            [*label, *(dice.mostly(pair, malformed_tokens, 0.03) for pair in pairs)]
        )

    splits = [dice.choice(["train", "train", "eval", "predict"]) for _ in range(300)]
    rows = [
        (n, split, dice.mostly(make_line(split != "predict"), ["", " \t"]))
        for n, split in enumerate(splits)
    ]
    rows += [
        (1000 + n, "eval", f"1 {token}")
        for n, token in enumerate([*malformed_tokens, "hot:1e5", "hot:-1e5"])
    ]
    return rows, dict(line_id=LONG, line_set=TEXT, line=TEXT)


def impressions(dice):
    def make_row(impression_id):
        history = [
            dice.mostly(dice.item(), [None, "unknown"])
            for _ in range(dice.randrange(14))
        ]
        return (
            impression_id,
            dice.mostly(
                dice.skewed("busy", ["", "P", *(f"p{n}" for n in range(70))]), [None]
            ),
            dice.user(),
            dice.choice([None, -1, 0, 17, 18, 30, 80, 150]),
            dice.choice([None, "", "0", "1"]),
            dice.choice([None, "", "0", "phone", "Phone ", "\U0001f9ed"]),
            dice.mostly(history, [None]),
            dice.mostly(dice.item(), [None, "unknown"]),
            dice.mostly(dice.choice([0, 0, 0, 0, 1, 3]), [None, -1]),
            dice.choice([None, -1, 0, 1, 2, 19, 20]),
            dice.moment(),
        )

    user_columns = dict(
        user_id=TEXT, age=LONG, gender=TEXT, device=TEXT, click_history=pa.list_(TEXT)
    )
    columns = dict(
        impression_id=LONG,
        pv_id=TEXT,
        **user_columns,
        item_id=TEXT,
        relevance=LONG,
        pos=INT,
        shown_at=TIME,
    )
    return (
        dice.with_copies([make_row(impression_id) for impression_id in range(-5, 500)]),
        columns,
    )


def scored_lists(dice):
    def make_row(row_id, list_id):
        subtopics = [
            dice.number(0, 0, 1, 1, 0.5, 2, -1)
            for _ in range(dice.choice([0, 2, 6, 6, 9]))
        ]
        return (
            row_id,
            list_id,
            dice.number(
                0.0, -0.0, 1.5, 800, -800, *(dice.gauss(0, 1) for _ in range(5))
            ),
            dice.number(
                0,
                1,
                -1,
                1.5,
                0.29,
                0.57,
                0.58,
                math.nextafter(0.07, 0),
                dice.random(),
                dice.random(),
            ),
            dice.number(
                0, 0, -0.0, 0.5, 1, 2, 4, -1, -(2.0**32), round(dice.uniform(0, 4), 1)
            ),
            dice.number(1, 1, 0, -1, 2.5, 0.25),
            dice.mostly(subtopics, [None, [-1.0] * 6]),
            dice.mostly(dice.item(), [None]),
        )

    list_ids = [dice.skewed(7, range(-20, 60)) for _ in range(600)] + list(
        range(100, 130)
    )
    columns = dict(
        row_id=LONG,
        list_id=LONG,
        score=DOUBLE,
        prediction=DOUBLE,
        label=DOUBLE,
        weight=DOUBLE,
    )
    rows = [
        make_row(row_id, list_id)
        for row_id, list_id in zip(
            dice.sample(range(-999, 999), len(list_ids)), list_ids
        )
    ]
    return rows, dict(**columns, subtopics=pa.list_(DOUBLE), item_id=TEXT)


def reward_log(dice):
    def make_row(pull_id):
        policy = dice.mostly("epsilon_greedy", ["random", "", None], 0.4)
        arm = dice.choice([None, -1, 0, 1, 1, 2, 4, 5])
        return (
            pull_id,
            dice.skewed(1, range(2, 30)),
            policy,
            arm,
            dice.number(0, 1, -2.5, 19.75),
            dice.moment(),
        )

    rows = [
        *map(make_row, range(500)),
        (500, 99, None, None, None, START),
        (501, 98, "random", 0, -1.0, START + timedelta(days=9)),
    ]
    return dice.with_copies(rows), dict(
        pull_id=LONG,
        experiment_id=LONG,
        policy_name=TEXT,
        arm=INT,
        reward=DOUBLE,
        pulled_at=TIME,
    )


def ranking_requests(dice):
    def make_array(values, max_length):
        return dice.mostly(
            [dice.choice([*values, None]) for _ in range(dice.randint(0, max_length))],
            [None, []],
            0.1,
        )

    def make_row(request_id):
        user_fields = (
            dice.choice(["guest", "Guest", "", "ü", None]),
            dice.choice([None, -1, 30]),
            dice.choice(["f", None]),
        )
        arrays = (
            make_array(ITEMS, 6),
            make_array([-1, 0, 25], 3),
            make_array([math.nan, -1.0, 0.1, 7.0], 9),
            make_array(ITEMS, 9),
        )
        return request_id, *user_fields, dice.choice(["phone", " tv "]), *arrays

    return list(map(make_row, range(60))), dict(
        request_id=LONG,
        user_id=TEXT,
        age=LONG,
        gender=TEXT,
        device=TEXT,
        click_history=pa.list_(TEXT),
        click_places=pa.list_(LONG),
        daily_visits=pa.list_(DOUBLE),
        candidates=pa.list_(TEXT),
    )


BUILDERS = (
    behaviour_log,
    ratings,
    baskets,
    item_sequences,
    i2i_edges,
    item_vectors,
    member_bags,
    feature_list,
    sparse_lines,
    impressions,
    scored_lists,
    reward_log,
    ranking_requests,
)


def write(output_dir: Path, empty: bool = False, seed: int = 0) -> str:
    for builder in BUILDERS:
        rows, columns = builder(RandomDataGenerator(f"{builder.__name__} {seed}"))
        table = pa.table(
            {
                name: pa.array(values, data_type)
                for (name, data_type), values in zip(columns.items(), zip(*rows))
            }
        )
        # Disable statistics because DuckDB would rely on min/max values that exclude NaN.
        pq.write_table(
            table.slice(0, 0) if empty else table,
            output_dir / f"{builder.__name__}.parquet",
            write_statistics=False,
        )
    return str(output_dir)
