"""Tokenization with a word-level cache, so tokenizer cost scales with the number of distinct words.

A tokenizer that never merges across word boundaries gives a word the same token ids in any context.
Texts are therefore split at those boundaries with array operations, and only words missing from
the worker's cache are passed to the tokenizer.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from nextshelf.functions.arrow import nest, numbers, offsets, lookup_indices, unnest
from nextshelf.llm.batches import WorkerCache, split_text_batches, to_utf8_buffer

SLICE_BYTES = 2**23

_IDS_TYPE = pa.list_(pa.int32())
_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Covers every kind of word boundary. If encoding it word by word changes the ids, fall back to whole texts.
_PROBE_TEXT = "It's 1,234.5 km,  e.g. to\tZürich.\n\nThen  we'll go...\n  on, (a.b) 漢字 x\r\n#1 of the\nend. \n"


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for space in (chr(code).encode() for code in range(0x3001) if chr(code).isspace()):
        table[space[-2] if len(space) > 1 else slice(None), space[-1]] = True
    return table


_IS_WHITESPACE_SUFFIX = _build_whitespace_suffix_table()


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that split UTF-8 texts into words.

    Texts are split where whitespace begins, and before a comma or full stop that follows an ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    is_boundary[spaces] = ~_IS_WHITESPACE_SUFFIX[
        data.take(spaces - 2, mode="clip"), data[spaces - 1]
    ]
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary[punctuation] = _ASCII_LETTER[data[punctuation - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Encodes texts with ``encode_batch``, which maps strings to token ids, caching up to ``capacity`` bytes."""

    def __init__(
        self,
        encode_batch: Callable[[list[str]], pa.ListArray],
        by_words: bool = True,
        capacity: int = 2**26,
    ):
        self._encode_each = encode_batch
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS_TYPE)
        self.by_words = by_words and self._encode_by_words(
            pa.array([_PROBE_TEXT])
        ).equals(encode_batch([_PROBE_TEXT]))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating nulls as empty strings."""
        return (
            self._encode_by_words(texts)
            if self.by_words
            else self._encode_each(texts.fill_null("").to_pylist())
        )

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_utf8_buffer(texts)
        boundaries = find_word_boundaries(data, text_offsets).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.string(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            numbers(ids.offsets)[
                boundaries.searchsorted(text_offsets.astype(np.int32))
            ],
            ids.values,
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        word_indices = lookup_indices(self._words, words)
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_each(words.take(misses).to_pylist())]
        )
        ids = self._ids.take(cache_indices)
        # Arrow's allocator would otherwise retain the memory of earlier copies of the cache.
        pa.default_memory_pool().release_unused()
        # Frequent words tend to be cached early, so evict the newer half.
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._capacity
        ):
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return ids


def cached_tokenizer(definition: str, specials_as_text: bool = False) -> WordCache:
    """Wrap a ``tokenizers`` tokenizer in a cache. Adds no special tokens and disables truncation and padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    letter_mapping = (
        {}
        if any(content.isalpha() for content in added_tokens)
        else _build_letter_mapping(tokenizer)
    )
    letters = "".join(map(chr, letter_mapping)).strip()
    is_plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
    tokenize = tokenizer.model.tokenize

    def encode_batch(words: list[str]) -> pa.ListArray:
        ids, token_offsets = [], [0]
        for word in words:
            if is_plain_word(word):
                ids += [token.id for token in tokenize(word.translate(letter_mapping))]
            else:
                ids += tokenizer.encode(word, add_special_tokens=False).ids
            token_offsets.append(len(ids))
        return nest(np.diff(token_offsets), np.array(ids, np.int32))

    return WordCache(
        encode_batch,
        by_words=not any(set(content) & set(" \n,.") for content in added_tokens),
    )


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and each Latin or Cyrillic letter to its normalized, pre-tokenized form.

    Returns an empty mapping if that form depends on context. The mapping lets words made of these
    letters be passed directly to the model, which takes a third of the time.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return (
            [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if tokenizer.pre_tokenizer
            else []
        )

    alphabet = filter(str.isalpha, map(chr, (*range(0x250), *range(0x400, 0x460))))
    letters = "".join(letter for letter in alphabet if len(pre_tokenize(letter)) == 1)
    mapping = {ord(" "): "".join(pre_tokenize(" a"))[:-1]} | {
        ord(letter): pre_tokenize(letter)[0] for letter in letters
    }
    samples = (letters, " " + letters[::-1])
    return (
        mapping
        if all(
            pre_tokenize(sample) == [sample.translate(mapping)] for sample in samples
        )
        else {}
    )


class DocumentEncoder:
    """Encodes documents with a ``tokenizers`` file, appending ``end_id`` to each. Only the driver needs the file.

    As in the library, a literal special token in the text is encoded as that token's id. Set
    ``specials_as_text`` for untrusted input to prevent injection of the end-of-document token.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        specials_as_text: bool = False,
    ):
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._cache = WorkerCache(
            spark,
            partial(cached_tokenizer, specials_as_text=specials_as_text),
            definition,
        )

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the ``doc_id`` values, token counts and concatenated token ids for each batch of documents."""
        for batch in split_text_batches(batches, "text", SLICE_BYTES):
            lengths, ids = unnest(self._cache.get().encode(batch["text"]))
            yield batch["doc_id"], lengths + 1, np.insert(
                numbers(ids), np.cumsum(lengths), self.end_id
            )


def checksums(lengths: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each sequence of token ids, encoded as little-endian unsigned 32-bit integers."""
    ids_u32 = ids.astype("<u4")
    return np.array(
        [
            zlib.crc32(ids_u32[start:stop])
            for start, stop in pairwise(offsets(lengths).tolist())
        ],
        np.int64,
    )
