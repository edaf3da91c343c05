import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from nextshelf.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, PrefixTable, Vocabulary
from nextshelf.llm.queries import bpe_round_trip
from nextshelf.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)

NO_SPLIT_PATTERN = r"[\s\S]+"
TEXTS = st.text(max_size=40) | st.text("aeinst =-\n0é", max_size=60)


def read(filename):
    return Vocabulary.parse(Path(resolve_tokenizer_path(filename)).read_bytes())


def build_reference_encoder(vocabulary, pattern):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def coders(request):
    vocabulary = read(request.param)
    return vocabulary, build_reference_encoder(vocabulary, NO_SPLIT_PATTERN)


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_prefix_encodings_match_tiktoken(coders, text):
    vocabulary, reference_encode = coders
    table = PrefixTable(vocabulary)
    for character in text:
        table.append(character.encode())
    for prefix in (text[:end] for end in range(1, len(text) + 1)):
        assert (
            table.ids(len(prefix.encode()))
            == vocabulary.encode(prefix.encode())
            == reference_encode(prefix)
        )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.text("ab", min_size=1, max_size=30),
)
def test_matches_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(tokens, text):
    entries = [
        *(token.encode() for token in tokens),
        *(bytes([byte]) for byte in range(256)),
    ]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(entries)})
    assert vocabulary.encode(text.encode()) == build_reference_encoder(
        vocabulary, NO_SPLIT_PATTERN
    )(text)


@settings(deadline=None, max_examples=30)
@given(st.integers(0, 3000), st.integers(0, 50), TEXTS)
def test_edit_reencodes_only_nearby_bytes(coders, start, num_removed, replacement):
    vocabulary, _ = coders
    table = PrefixTable(vocabulary, generate_prose(0, 600).encode()[:3050])
    num_reencoded = table.replace(start, start + num_removed, replacement.encode())
    assert table.ids() == PrefixTable(vocabulary, table.data).ids()
    assert num_reencoded <= len(replacement.encode()) + 3 * vocabulary.longest


def test_cascading_edit_reencodes_to_end_of_text(coders):
    vocabulary, reference_encode = coders
    table = PrefixTable(vocabulary, b"a" * 2001)
    table.replace(0, 1, b"")
    assert table.ids() == reference_encode("a" * 2000)


def test_rejects_unknown_ids_and_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="not in the vocabulary"):
        Vocabulary({bytes([byte]): 2 * byte for byte in range(256)}).decode(
            pa.array([[1]])
        )


def test_sample_data_matches_tiktoken(spark, sample_dir):
    reference_encode = build_reference_encoder(
        read("byte_bpe_50k.tiktoken"), SPLIT_PATTERN
    )
    rows = collect_by_doc_id(bpe_round_trip(spark, sample_dir))
    for doc_id, text in load_sample_texts(sample_dir).items():
        ids = reference_encode(text)
        digests = (
            hashlib.sha256(data.encode()).hexdigest()
            for data in (" ".join(map(str, ids)), text)
        )
        assert rows[doc_id][1:] == (len(ids), *digests)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark):
    codec = ByteBpe(spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    reference_encode = build_reference_encoder(
        read("byte_bpe_50k.tiktoken"), SPLIT_PATTERN
    )
    whitespace_text = "".join(
        f"a{space} b {space}{space}c"
        for space in "\x0b\x1c\x1f\x85\xa0\u180e\u2028\u200b\u3000"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        whitespace_text,
        "<|endoftext|> it's  \n\n  x",
        "q" * 100_000,
        generate_prose(0, 100_000),
    ]
    encoded_df = with_conflicting_columns(documents(spark, texts)).withColumn(
        "ids", codec.encode("text")
    )
    rows = collect_by_doc_id(encoded_df.withColumn("data", codec.decode("ids")))
    for doc_id, text in enumerate(text or "" for text in texts):
        assert (rows[doc_id].ids, rows[doc_id].data) == (
            reference_encode(text),
            text.encode(),
        )
    assert documents(spark, []).select(codec.round_trip("text")).collect() == []
