"""Tokenisers for item lists stored as text. Tokens are never trimmed or normalised."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nextshelf.functions.columns import ColumnOrName

# Separator patterns. In Java, \s matches only ASCII whitespace, so a non-breaking space is part of a token.
WHITESPACE = r"\s+"
COMMA = ","


def split_items(
    text: ColumnOrName, separator: str = WHITESPACE, distinct: bool = False
) -> Column:
    """Split ``text`` into non-empty tokens, preserving order. Null text yields an empty array."""
    tokens = F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")
    return F.array_distinct(tokens) if distinct else tokens


def code_point_sum(text: ColumnOrName) -> Column:
    characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    return F.aggregate(
        characters, F.lit(0).cast("long"), lambda acc, char: acc + F.ascii(char)
    )
