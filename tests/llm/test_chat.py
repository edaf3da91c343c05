import hashlib
import random
from collections import defaultdict
from itertools import groupby

import pyarrow.parquet as pq

from nextshelf.llm.chat import format_conversations
from nextshelf.llm.queries import chat_round_trip
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
# All turns in this file are synthetic. These fragments mimic the chat template's special tokens.
ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>assistant\n",
    "<|im_sep|>",
    "<|newline|>",
    "<\\|",
    "\\",
    "<",
    "|",
    "\n",
    "é🙂$1",
]


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        checksums = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        digests[conv_id] = (len(turns), checksums[0], len(loss_text), checksums[1])
    return digests


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "B <|x|>"),
        (1, 0, "user", "Hi \\"),
        (1, 1, "assistant", "A"),
        (1, 3, "user", None),
    ]
    (row,) = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row.formatted == (
        "<|im_start|>user\nHi \\<|im_end|>\n"
        "<|im_start|>assistant\nA<|im_sep|>B <\\|x|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == [
        "A",
        "B <\\|x|>",
    ]


def test_text_and_loss_spans_are_independent_of_part_size(spark):
    roles = [
        "user",
        *["assistant"] * 6,
        "tool",
        "user",
        "user",
        "assistant",
        "assistant",
    ]
    rows = [(1, turn, role, f"text {turn}") for turn, role in enumerate(roles)]
    messages = (
        (role, [row[3] for row in group])
        for role, group in groupby(rows, lambda row: row[2])
    )
    expected = "".join(
        f"<|im_start|>{role}\n{'<|im_sep|>'.join(texts)}<|im_end|>\n"
        for role, texts in messages
    )
    for part_turns in (1, 3, 4, 512):
        parts = sorted(
            format_conversations(
                spark.createDataFrame(rows, SCHEMA), part_turns=part_turns
            ).collect()
        )
        assert "".join(part.formatted for part in parts) == expected
        loss_texts = [
            part.formatted[start:stop]
            for part in parts
            for start, stop in part.loss_spans
        ]
        assert loss_texts == [text for *_, role, text in rows if role == "assistant"]
        digests = chat_round_trip(
            spark.createDataFrame(rows, SCHEMA), part_turns
        ).first()
        assert digests[1:] == (*expected_digests(rows)[1], len(expected))


def test_sample_conversations_round_trip(spark, sample_dir):
    path = f"{sample_dir}/conversations.parquet"
    rows = [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
    assert {
        row[0]: row[1:5] for row in chat_round_trip(spark.read.parquet(path)).collect()
    } == expected_digests(rows)


def test_round_trip_handles_adversarial_turns_edge_cases_and_skew(spark, tight_limits):
    rng = random.Random(0)

    def generate_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", None, "a\n<|newline|>b"]
    rows = [
        (rng.choice([0, 0, None, n % 40]), n // 2, rng.choice(roles), generate_text())
        for n in range(400)
    ]
    rows += [
        *rows[:20],
        (0, None, "assistant", "last"),
        (50, 0, "assistant", None),
        (51, 0, "assistant", "é" * 10**6),
    ]
    rows += [(53, 0, "assistant", "a flood of one row")] * 1200
    rows += [(52, turn, "user", "exactly one full part") for turn in range(7)]
    result = chat_round_trip(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), part_turns=7
    ).collect()
    assert (
        len(result) == len(expected := expected_digests(rows))
        and {row[0]: row[1:5] for row in result} == expected
    )


def test_empty_input_returns_no_conversations(spark):
    assert chat_round_trip(spark.createDataFrame([], SCHEMA)).collect() == []
