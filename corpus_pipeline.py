"""Pipeline from raw documents to training sequences: clean, deduplicate, redact and pack.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
All but the last preserve the input columns and modify only ``text`` and ``n_chars``.
Long texts are processed without truncation, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.llm.jaccard_join import drop_near_duplicates
from nextshelf.llm.packing import packed_sequences, unpack_sequences
from nextshelf.llm.quality import clean_documents
from nextshelf.llm.queries import load_documents, training_pieces
from nextshelf.llm.repeats import remove_repeats
from nextshelf.llm.scratch import ScratchDirectory, materialize
from nextshelf.llm.secret_scan import SecretScanner


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove navigation, boilerplate and badly punctuated lines, and drop documents that fail the quality rules.

    Null, empty and blank texts are dropped. Rows are evaluated independently, so duplicates get the same outcome.
    """
    return _update_char_counts(clean_documents(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Null, empty and blank texts form one group. Rows sharing an id are reduced to one; rows with a null id are all kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated substring of at least 200 bytes, and drop documents that become blank.

    Null, empty and shorter texts are unchanged. The entire text of a duplicate row counts as duplicated.
    """
    return _update_char_counts(remove_repeats(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. Preserves all rows, including duplicates and null texts."""
    return _update_char_counts(
        docs.withColumn("text", SecretScanner.fit(docs).redacted("text"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents, materialize 2,048-token sequences, and return each chunk with its position and token ids.

    A null or empty text yields only the end-of-text token. Every row is packed, regardless of its id.
    """
    return unpack_sequences(
        materialize(packed_sequences(training_pieces(docs)), "sequences")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. The result is valid until the Spark application exits."""
    with ScratchDirectory(spark, "stages") as scratch:
        return STAGES[-1][1](
            spark, _run_cleaning_stages(spark, sf_dir, scratch), sf_dir
        )


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Like ``run``, but write one row per sequence, with its ``ids`` and ``pieces``, to a new Parquet directory."""
    with ScratchDirectory(spark, "stages") as scratch:
        packed_sequences(
            training_pieces(_run_cleaning_stages(spark, sf_dir, scratch))
        ).write.parquet(output, compression="zstd")


def _run_cleaning_stages(
    spark: SparkSession, sf_dir: str, scratch: ScratchDirectory
) -> DataFrame:
    """Run all stages before packing, materializing each intermediate result as Parquet."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        previous_docs = docs
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.discard(previous_docs)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, from ``text``."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
