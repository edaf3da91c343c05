"""Tests for similarity search settings and input parsing, with hand-computed expected values."""

import math

import numpy as np
import pytest
from nextshelf.sources.sparse_lines import parse_lines
from tests.compare import collect_sorted_tuples


def test_single_invalid_token_marks_line_as_malformed(spark):
    invalid_tokens = [
        "dwell",
        "dwell:",
        ":1",
        "seen:12:30",
        "dwell:NaN",
        "dwell:0,5",
        "dwell:2d",
        "n/a",
    ]
    lines = [
        "1\tb:2 a:-.5e1  b:3",
        " ",
        *(f"1 a:1 {token}" for token in invalid_tokens),
    ]
    parsed = collect_sorted_tuples(
        parse_lines(spark.createDataFrame(enumerate(lines), "id int, line string"))
    )
    assert parsed[0] == (0, "ok", 1.0, ["a", "b"], [-5.0, 3.0])
    assert [row[1] for row in parsed[1:]] == [
        "blank",
        *["malformed"] * len(invalid_tokens),
    ]
