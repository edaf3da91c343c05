import pytest
from pyspark.sql import functions as F

from nextshelf.llm.fingerprints import (
    NUM_SUBTABLES,
    WIDTH,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def make_paragraphs(*numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


PAIRS = {
    "small edit of a very long text": (
        make_paragraphs(*range(20_000)),
        make_paragraphs(*range(1, 20_001)),
    ),
    "large edit": (make_paragraphs(*range(900)), make_paragraphs(*range(300, 1500))),
    "reordered and repeated": (
        make_paragraphs(1, 2, 3),
        make_paragraphs(3, 3, 2, 1) + " \n\n",
    ),
    "nothing": (None, " \n"),
    "from nothing": ("", make_paragraphs(1)),
    **{
        f"size {size}": (
            make_paragraphs(*range(size)),
            make_paragraphs(*range(size // 2, 2 * size)),
        )
        for size in range(1, 40)
    },
    **{
        f"odd {i}": (text, EDGE_CASE_TEXTS[i - 1])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    },
}


@pytest.fixture(scope="module")
def compared(spark):
    versions = spark.createDataFrame(
        [(name, *pair) for name, pair in PAIRS.items()],
        "name string, a string, b string",
    )
    versions = with_conflicting_columns(versions).withColumns(
        {"old": fingerprint("a"), "new": fingerprint("b")}
    )
    diff = compare_versions("old", "new", "a", "b")
    digests = paragraph_digests("a").alias("of_old"), paragraph_digests("b").alias(
        "of_new"
    )
    return {
        row.name: row
        for row in versions.select(
            "name", "old", "new", diff.alias("change"), *digests
        ).collect()
    }


def test_peeling_recovers_exact_paragraph_diff(compared):
    for name, row in compared.items():
        old, new = (
            {line.strip() for line in (text or "").split("\n")} - {""}
            for text in PAIRS[name]
        )
        assert row.change.removed == sorted(set(row.of_old) - set(row.of_new))
        assert row.change.added == sorted(set(row.of_new) - set(row.of_old))
        assert row.change.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )


def test_cell_count_scales_with_diff_size_not_text_length(compared):
    assert (
        compared["small edit of a very long text"].change.n_cells
        == NUM_SUBTABLES * WIDTH
    )
    assert 900 < compared["large edit"].change.n_cells <= 8 * 900


def test_equal_paragraph_sets_have_equal_fingerprints(compared):
    assert all(
        (row.old == row.new) == (row.change.likeness == 1) for row in compared.values()
    )
    assert (
        compared["reordered and repeated"].change.likeness
        == compared["nothing"].change.likeness
        == 1
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert documents(spark, []).select(fingerprint(F.col("text"))).collect() == []
