import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from nextshelf.functions.arrow import nest
from nextshelf.llm.bit_packing import (
    TokenFileReader,
    TokenFileWriter,
    required_bits,
    pack_ids,
    unpack_ids,
)
from nextshelf.llm.queries import token_file_round_trip
from nextshelf.llm.token_files import read_token_files, write_token_files
from nextshelf.llm.tokenizing import (
    DocumentEncoder,
    WordCache,
    cached_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)

AWKWARD = st.lists(
    st.sampled_from(
        [
            *"aZé Σ \n\n\t\r.,'s1!\u00a0\u0301\u2003\u3000\x1c\x85漢🙂",
            "'ll",
            " the",
            "<|endoftext|>",
        ]
    ),
    max_size=30,
).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return reference_tokenizer, cached_tokenizer(reference_tokenizer.to_str())


@settings(deadline=None, max_examples=500)
@given(st.lists(st.none() | AWKWARD | st.text(max_size=20), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    reference_tokenizer, cached = tokenizers
    assert cached.by_words
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert cached.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    cached = cached_tokenizer(reference_tokenizer.to_str())
    text = "One, two.\nThree"
    assert not cached.by_words and cached.encode(pa.array([text])).to_pylist() == [
        reference_tokenizer.encode(text).ids
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("specials_as_text, ends", [(False, 2), (True, 1)])
def test_literal_end_token_can_be_encoded_as_text(spark, name, specials_as_text, ends):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    text = "One <|endoftext|> two."
    reference_tokenizer.encode_special_tokens, end_id = (
        specials_as_text,
        reference_tokenizer.token_to_id("<|endoftext|>"),
    )
    encoder = DocumentEncoder(
        spark, resolve_tokenizer_path(name), end_id, specials_as_text
    )
    ((_, _, ids),) = encoder.encode([pa.record_batch({"doc_id": [1], "text": [text]})])
    assert ids.tolist() == [
        *reference_tokenizer.encode(text, add_special_tokens=False).ids,
        end_id,
    ]
    assert ids.tolist().count(end_id) == ends


def test_word_cache_encodes_correctly_after_eviction():
    def encode_code_points(words):
        return nest(
            np.array([len(word) for word in words]),
            np.array(list(map(ord, "".join(words))), np.int32),
        )

    cache = WordCache(encode_code_points, capacity=500)
    for text in (generate_prose(seed % 3, 80) for seed in range(9)):
        assert cache.encode(pa.array([text])).to_pylist() == [list(map(ord, text))]


@pytest.mark.parametrize("bits", [1, 3, 7, 8, 15, 16, 17, 31, 32])
def test_ids_are_packed_at_exact_bit_width(bits):
    for count in (0, 1, 7, 8, 9, 100):
        ids = np.random.default_rng(count).integers(2**bits, size=count)
        expected_packed = sum(
            int(value) << bits * position for position, value in enumerate(ids)
        )
        assert pack_ids(ids, bits) == expected_packed.to_bytes(
            -(-count * bits // 8), "little"
        )
        assert unpack_ids(pack_ids(ids, bits), bits, count).tolist() == ids.tolist()
    assert required_bits(2**bits - 1) == bits
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(np.array([2**bits]), bits)


def test_token_file_supports_random_access_reads(tmp_path):
    lengths = np.array([3, 70_000, 1, 40_001, 30_000])
    path = tmp_path / "ids.bin"
    ids = np.random.default_rng(0).integers(2**17, size=lengths.sum())
    with path.open("wb") as sink:
        writer = TokenFileWriter(sink, 17)
        writer.add(pa.array([None, 5, 6, 7, 8]), lengths, ids)
        writer.finish()
    reader = TokenFileReader(pa.memory_map(str(path)))
    rng = random.Random(0)
    assert reader.doc_ids.to_pylist() == [None, 5, 6, 7, 8] and reader.document(
        2
    ).tolist() == [ids[70_003]]
    for start, stop in (
        sorted(rng.choices(range(len(ids) + 1), k=2)) for _ in range(50)
    ):
        assert np.array_equal(reader.ids(start, stop), ids[start:stop])
    # The file is deliberately truncated.
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(pa.BufferReader(path.read_bytes()[:-1]))


def test_sample_round_trips_in_doc_id_order(spark, sample_dir):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    rows = collect_by_doc_id(token_file_round_trip(spark, sample_dir))
    start = 0
    for doc_id, text in load_sample_texts(sample_dir).items():
        ids = [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert rows[doc_id][1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_round_trip_preserves_edge_case_rows_and_ignores_orphan_files(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 100_000)]
    doc_ids = [None, -5, 2**62, 3, 3, 1, 9, 9, 0]
    docs = with_conflicting_columns(documents(spark, texts, doc_ids))
    encoder = DocumentEncoder(spark, tokenizer_path, end_id=70_000)
    write_token_files(docs, encoder, f"{tmp_path}/corpus", file_ids=1)
    (tmp_path / "corpus" / "ids-of-a-failed-attempt.bin").write_bytes(
        b"made up for the test"
    )

    rows = read_token_files(spark, f"{tmp_path}/corpus").orderBy("start").collect()
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    assert [row.doc_id for row in rows] == [None, *sorted(doc_ids[1:])]
    assert [row.start for row in rows[1:]] == [
        row.start + row.n_tokens for row in rows[:-1]
    ]
    assert sorted(row.ids for row in rows) == sorted(
        [*reference_tokenizer.encode(text or "").ids, 70_000] for text in texts
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, encoder, f"{tmp_path}/corpus")

    write_token_files(documents(spark, []), encoder, f"{tmp_path}/empty")
    assert read_token_files(spark, f"{tmp_path}/empty").collect() == []
