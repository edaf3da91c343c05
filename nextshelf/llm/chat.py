"""Format conversations as training text with loss masks, using Spark expressions.

The template is ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role are
merged into one message, with their texts separated by ``<|im_sep|>``. Roles and texts are escaped
by inserting a backslash between ``<`` and ``|`` (in addition to any already there), so content
cannot be mistaken for a special token. All other text is unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.columns import ColumnOrName, alias_columns
from nextshelf.llm.expressions import let, or_empty, expand_struct
from nextshelf.operators.skew import SkewAwareGroups
from nextshelf.runtime import measure, task_slots

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TURNS_PER_PART = 512

# A role ends at the first newline, so newlines within a role are replaced with this marker.
_ROLE_SEPARATOR = "<|newline|>"
_MESSAGES_SCHEMA = "array<struct<role: string, texts: array<string>, trained: boolean>>"
_LAYOUT_SCHEMA = (
    "struct<place: bigint, spans: array<struct<start: bigint, stop: bigint>>>"
)


def escape(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``, ignoring other columns.

    Returns ``conv_id``, ``part``, ``n_turns``, ``open_role``, ``formatted`` and ``loss_spans``, the
    code point ranges (``start``, ``stop``) of text from ``trained_roles``. Conversations longer than
    ``part_turns`` rows are split into parts so that no task holds one in full. Concatenating the parts
    gives the same text for any ``part_turns``. ``open_role`` is set when a part starts mid-message.

    Null roles and texts are treated as empty. Rows are ordered by ``turn`` (nulls last), role and text.
    Duplicates are kept, rows with a null ``conv_id`` form one conversation, and empty input yields no rows.
    """
    turns_df = turns.select(
        "conv_id",
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    indexed_df = _with_positions(turns_df)
    turn_columns = alias_columns(
        role=F.replace(escape("role"), F.lit("\n"), F.lit(_ROLE_SEPARATOR)),
        text=escape("text"),
        trained=F.col("role").isin(list(trained_roles)),
    )
    part_index = F.expr(f"place div {part_turns}")
    offset = F.col("place") % part_turns
    # Replicate each boundary turn's role to the adjacent part to detect messages that span parts.
    sides = F.array_compact(
        F.array(F.lit(0), F.when(offset == 0, -1), F.when(offset == part_turns - 1, 1))
    )
    exploded_df = indexed_df.select(
        "conv_id", "place", *turn_columns, F.explode(sides).alias("side")
    )
    side = F.col("side")
    exploded_df = exploded_df.withColumns(
        {"part": part_index + side, "text": F.when(side == 0, F.col("text"))}
    )
    parts = (
        exploded_df.filter("part >= 0")
        .groupBy("conv_id", "part")
        .agg(
            F.count_if(side == 0).alias("n_turns"),
            F.sort_array(
                F.collect_list(
                    F.when(side == 0, F.struct("place", "role", "text", "trained"))
                )
            ).alias("turns"),
            *alias_columns(
                before=F.max(F.when(side == 1, F.col("role"))),
                after=F.max(F.when(side == -1, F.col("role"))),
            ),
        )
    )
    starts_open = F.expr("before <=> turns[0].role")
    ends_open = F.expr("after <=> element_at(turns, -1).role")

    def build_output(messages: Column) -> Column:
        header_length = F.length(F.col("before")) + len(START) + 1
        text = _render_messages(messages, starts_open, ends_open)
        spans = _loss_spans(
            messages,
            origin=F.when(starts_open, len(SEPARATOR) - header_length).otherwise(0),
        )
        return F.struct(
            *alias_columns(
                open_role=F.when(starts_open, F.col("before")),
                formatted=text,
                loss_spans=spans,
            )
        )

    messages = F.aggregate("turns", F.array().cast(_MESSAGES_SCHEMA), _append_turn)
    return expand_struct(parts.filter("n_turns > 0"), let(messages, build_output)).drop(
        "turns", "before", "after"
    )


def parse_turns(
    formatted: ColumnOrName, open_role: ColumnOrName | None = None
) -> Column:
    """Parse a formatted conversation, or one part with its ``open_role``, back into turns (``role``, ``text``)."""
    if open_role is not None:
        body = F.substr(formatted, F.lit(len(SEPARATOR) + 1))
        formatted = F.coalesce(
            F.concat(F.lit(START), open_role, F.lit("\n"), body), formatted
        )

    def parse_message(message: Column) -> Column:
        fields = F.split(message, "\n", 2)
        role = unescape(
            F.replace(
                F.substr(fields[0], F.lit(len(START) + 1)),
                F.lit(_ROLE_SEPARATOR),
                F.lit("\n"),
            )
        )
        texts = F.split(fields[1], re.escape(SEPARATOR))
        return let(
            role,
            lambda role: F.transform(
                texts,
                lambda text: F.struct(*alias_columns(role=role, text=unescape(text))),
            ),
        )

    return F.flatten(
        F.transform(
            F.array_remove(F.split(formatted, re.escape(END)), ""), parse_message
        )
    )


def extract_masked_text(formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Unescape and concatenate all text covered by the loss mask, with no separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substring(formatted, span["start"] + 1, span["stop"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _with_positions(df: DataFrame) -> DataFrame:
    sort_keys = [F.col("turn").isNull(), "turn", "role", "text"]
    groups = SkewAwareGroups(df, ["conv_id"], None)
    if not groups.skewed:
        return groups.numbered(df, sort_keys, "place", start=0)
    # Range partitioning cannot split identical rows, so collapse them for numbering and expand them afterwards.
    counts = measure(df.groupBy(*df.columns).agg(F.count("*").alias("copies")))
    totals_df = SkewAwareGroups(counts, ["conv_id"], None).running(
        counts.frame, sort_keys, stop=F.col("copies")
    )
    chunks_df = totals_df.withColumn(
        "first",
        F.explode(F.expr(f"sequence(stop - copies, stop - 1, {TURNS_PER_PART})")),
    )
    positions = F.explode(
        F.expr(f"sequence(first, least(first + {TURNS_PER_PART}, stop) - 1)")
    )
    return chunks_df.repartition(
        task_slots(df.sparkSession), "conv_id", "first"
    ).withColumn("place", positions)


def _append_turn(messages: Column, turn: Column) -> Column:
    def make_message(texts: Column) -> Column:
        return F.array(
            F.struct(
                *alias_columns(role=turn["role"], texts=texts, trained=turn["trained"])
            )
        )

    last_message = F.try_element_at(messages, F.lit(-1))
    text = F.array(turn["text"])
    merged = F.concat(
        F.slice(messages, 1, F.size(messages) - 1),
        make_message(F.concat(last_message["texts"], text)),
    )
    return F.when(last_message["role"] == turn["role"], merged).otherwise(
        F.concat(messages, make_message(text))
    )


def _render_messages(
    messages: Column, starts_open: Column, ends_open: Column
) -> Column:
    def render_message(message: Column, index: Column) -> Column:
        header = F.concat(F.lit(START), message["role"], F.lit("\n"))
        return F.concat(
            F.when(starts_open & (index == 0), SEPARATOR).otherwise(header),
            F.array_join(message["texts"], SEPARATOR),
            F.when(ends_open & (index == F.size(messages) - 1), "").otherwise(END),
        )

    return F.array_join(F.transform(messages, render_message), "")


def _loss_spans(messages: Column, origin: Column) -> Column:
    def advance(layout: Column, delta: Column | int) -> Column:
        return F.struct(
            *alias_columns(place=layout["place"] + delta, spans=layout["spans"])
        )

    def add_message(layout: Column, message: Column) -> Column:
        def add_text(layout: Column, text: Column) -> Column:
            start = layout["place"]
            stop = layout["place"] + F.length(text)
            extended_spans = F.concat(
                layout["spans"],
                F.array(F.struct(*alias_columns(start=start, stop=stop))),
            )
            spans = F.when(message["trained"], extended_spans).otherwise(
                layout["spans"]
            )
            return F.struct(*alias_columns(place=stop + len(SEPARATOR), spans=spans))

        body_layout = advance(layout, len(START) + F.length(message["role"]) + 1)
        return F.aggregate(
            message["texts"],
            body_layout,
            add_text,
            lambda acc: advance(acc, len(END) - len(SEPARATOR)),
        )

    return F.aggregate(
        messages, F.struct(origin, F.array()).cast(_LAYOUT_SCHEMA), add_message
    )["spans"]
