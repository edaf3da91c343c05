"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "ü" * 300,
    "漢字かな 🙂 é\u0301 \x00 \r\n",
    "one two three",
    "one two three",
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id",
    "runs",
    "repeats",
    "fields",
    "assessment",
    "place",
    "kept",
    "node",
    "digest",
    "count",
    "a.b",
)


def generate_prose(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ré ö ban dor"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return (
        " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words)).rstrip(".")
        + "."
    )


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def load_sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(
        sorted(
            zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
        )
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
