"""A heavily duplicated row, such as one from a retrying writer, causes neither redundant work nor task skew."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from nextshelf.llm import repeats
from nextshelf.llm.packing import pack_pieces
from nextshelf.llm.token_files import read_token_files, write_token_files
from nextshelf.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from nextshelf.session import session_settings
from tests.llm.corpora import documents, generate_prose


@pytest.mark.parametrize("doc_id", [7, None])
def test_fragments_of_duplicate_rows_are_sorted_once(spark, monkeypatch, doc_id):
    text = generate_prose(0, 80)
    fragment_counts = Counter()
    original_sorted_blocks = repeats._sorted_blocks

    def sorted_blocks_spy(fragments, length):
        fragment_counts.update(bytes(row.id) for row in fragments.collect())
        return original_sorted_blocks(fragments, length)

    monkeypatch.setattr(repeats, "_sorted_blocks", sorted_blocks_spy)
    rows = repeats.find_repeats(
        documents(spark, [text] * 200, [doc_id] * 200)
    ).collect()
    assert [list(map(tuple, row.repeats)) for row in rows] == [
        [(0, len(text.encode()))]
    ] * 200
    assert set(fragment_counts.values()) == {1}


def test_pieces_of_duplicate_rows_are_distributed_across_pools(spark):
    is_duplicate = F.col("id") % 2 == 0
    pieces = spark.range(4000).select(
        F.when(~is_duplicate, F.col("id")).alias("doc_id"),
        F.lit(0).alias("piece"),
        F.when(is_duplicate, 60).otherwise(40).cast("long").alias("length"),
        F.lit(0).alias("ids_crc32"),
    )
    rows = pack_pieces(pieces, capacity=100, pool_pieces=400).collect()
    pool_sizes = Counter(row.sequence_id >> 32 for row in rows)
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert len(rows) == 4000 and max(pool_sizes.values()) <= 500
    assert max(sequence_lengths.values()) <= 100 and len(sequence_lengths) <= 2150


def test_duplicate_rows_are_encoded_by_multiple_tasks(spark, tmp_path):
    docs = spark.range(1200, numPartitions=12).select(
        F.lit(7).alias("doc_id"), F.lit("Once more.").alias("text")
    )
    encoder = DocumentEncoder(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "4"},
    ):
        write_token_files(docs, encoder, f"{tmp_path}/corpus")
    assert (
        max(
            row.n_documents
            for row in spark.read.parquet(f"{tmp_path}/corpus/index").collect()
        )
        <= 500
    )
    assert sorted(
        row.start for row in read_token_files(spark, f"{tmp_path}/corpus").collect()
    ) == [*range(0, 4800, 4)]
