import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nextshelf.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    pack_sum_of_squares,
)
from nextshelf.llm.queries import sequence_packing
from nextshelf.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)


def tokenize_and_chunk(text, tokenizer, capacity):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    return [ids[start : start + capacity] for start in range(0, len(ids), capacity)]


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def compute_placement_cost(target):
        gap_counts = Counter(
            gap - length * (sequence == target) for sequence, gap in gaps.items()
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    gaps = {}
    for length, sequence, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths, np.int64), 12)
    ):
        if candidates := [
            candidate for candidate, gap in gaps.items() if gap >= length
        ]:
            assert sequence in candidates and compute_placement_cost(sequence) == min(
                map(compute_placement_cost, candidates)
            )
        assert offset == 12 - gaps.setdefault(sequence, 12)
        gaps[sequence] -= length
        assert gaps[sequence] >= 0


def test_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="1 to 12"):
        pack_sum_of_squares(np.array([13]), 12)


def test_packs_all_sample_tokens_with_minimal_padding(spark, sample_dir):
    rows = sequence_packing(spark, sample_dir).collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    assert sorted(row[:5] for row in rows) == [
        (
            doc_id,
            chunk_index,
            2048 * chunk_index,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
        for doc_id, text in load_sample_texts(sample_dir).items()
        for chunk_index, ids in enumerate(tokenize_and_chunk(text, tokenizer, 2048))
    ]
    assert (
        count_gapless_sequences(rows, 2048)
        <= 1.005 * sum(row.length for row in rows) / 2048 + 1
    )


def test_preserves_token_ids_of_edge_case_rows_across_pools(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    encoder = DocumentEncoder(spark, path, end_id=0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 31,
        "a " * 32,
        generate_prose(0, 20_000),
        *(generate_prose(seed, seed % 17) for seed in range(90)),
    ]
    doc_ids = [None, 1, 2, 3, 4, 5, 6, 6, *range(7, len(texts) - 1)]
    chunks_df = chunk_documents(
        with_conflicting_columns(documents(spark, texts, doc_ids)), encoder, capacity=32
    )
    packed_df = pack_pieces(chunks_df, capacity=32, pool_pieces=500)
    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_gapless_sequences(packed_df.collect(), 32)
    assert Counter(
        (doc_id, tuple(row.ids[start:stop]))
        for row in sequences
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    ) == Counter(
        (doc_id, tuple(chunk))
        for doc_id, text in zip(doc_ids, texts)
        for chunk in tokenize_and_chunk(text, tokenizer, 32)
    )

    assert pack_pieces(chunk_documents(documents(spark, []), encoder)).collect() == []
