"""Byte-level BPE by dynamic programming over prefixes (van Antwerpen and Neubeck 2024).

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: encoding the pair's bytes yields the same two tokens. So of all tokens that end a
prefix, exactly one is compatible with the last token of the preceding prefix. Storing that token
for every prefix gives each prefix's encoding and supports incremental appends and replacements.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions.arrow import to_binary_array, nest, offsets, spans, unnest
from nextshelf.functions.columns import ColumnOrName
from nextshelf.llm.batches import WorkerCache, map_texts, to_utf8_buffer
from nextshelf.llm.tokenizing import WordCache

# The pre-tokenization pattern that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = -1
_SLICE_BYTES = 2**22
_DECODE_BATCH_IDS = 2**20
_PAIR_CACHE_SIZE = 2**19


class Vocabulary:
    """A BPE vocabulary indexed by rank. A token's id is its rank, and lower ranks are merged first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        self._table = pa.array(self.tokens, pa.binary())
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._fitting: dict[int, bool] = {}

    @classmethod
    def parse(cls, content: bytes) -> Vocabulary:
        """Parse the ``base64-token rank`` lines of a tiktoken file."""
        entries = (line.split() for line in content.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, piece: bytes) -> list[int]:
        """Encode one match of the split pattern. As in tiktoken, a piece in the vocabulary maps directly to its id."""
        if (rank := self.ranks.get(piece)) is not None:
            return [rank]
        return self.backtrack(self.extend([_NO_TOKEN], piece, len(piece)), len(piece))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. A null list decodes to empty bytes."""
        lengths, flat_ids = unnest(ids)
        tokens = self._table.take(flat_ids)
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        data, byte_offsets = to_utf8_buffer(tokens)
        return to_binary_array(np.diff(byte_offsets[offsets(lengths)]), data)

    def extend(self, last_tokens: list[int], data: bytes, stop: int) -> list[int]:
        """Extend ``last_tokens``, the last token of each prefix, in place to cover prefixes up to ``stop`` bytes."""
        ranks = self.ranks
        pair_cache = self._fitting
        vocab_size = len(self.tokens)
        length = 0
        for end in range(len(last_tokens), stop + 1):
            # Usually the previous token just grows by one byte; otherwise try candidates shortest first.
            length, fallback_length = length + 1, 0
            while True:
                if (token := ranks.get(data[end - length : end])) is not None:
                    prev_token = last_tokens[end - length]
                    compatible = pair_cache.get(prev_token * vocab_size + token)
                    if (
                        compatible
                        or compatible is None
                        and self._fits(prev_token, token)
                    ):
                        break
                length = fallback_length = fallback_length + 1
            last_tokens.append(token)
        return last_tokens

    def backtrack(self, last_tokens: list[int], end: int) -> list[int]:
        ids = []
        while end:
            ids.append(last_tokens[end])
            end -= len(self.tokens[last_tokens[end]])
        return ids[::-1]

    def _fits(self, prev_token: int, token: int) -> bool:
        if len(self._fitting) >= _PAIR_CACHE_SIZE:
            self._fitting.clear()
        if (
            prev_token != _NO_TOKEN
            and self._is_orderly(prev_token)
            and self._is_orderly(token)
        ):
            compatible = self._never_merge(prev_token, token)
        else:
            pair = [
                self.tokens[rank] for rank in (prev_token, token) if rank != _NO_TOKEN
            ]
            compatible = self._merged(b"".join(pair), math.inf) == pair
        self._fitting[prev_token * len(self.tokens) + token] = compatible
        return compatible

    def _is_orderly(self, rank: int) -> bool:
        """Return whether the token is a single byte or, like trained tokens, is built by merges of increasing rank."""
        if len(self.tokens[rank]) == 1:
            return True
        if rank not in self._halves:
            parts = tuple(
                self.ranks[part] for part in self._merged(self.tokens[rank], rank)
            )
            self._halves[rank] = (
                parts if len(parts) == 2 and all(map(self._is_orderly, parts)) else None
            )
        return self._halves[rank] is not None

    def _never_merge(self, left: int, right: int) -> bool:
        """Undo the merges at the token boundary, latest first, checking that no merge across it takes priority."""
        rank_limit = math.inf
        while (
            self.ranks.get(self.tokens[left] + self.tokens[right], math.inf)
            >= rank_limit
        ):
            left_halves = self._halves.get(left)
            right_halves = self._halves.get(right)
            if left_halves and (not right_halves or left > right):
                rank_limit, left = left, left_halves[1]
            elif right_halves:
                # Merges of equal rank are applied left to right.
                rank_limit, right = right + 1, right_halves[0]
            else:
                return True
        return False

    def _merged(self, data: bytes, rank_limit: float) -> list[bytes]:
        """Apply naive BPE using only ranks below ``rank_limit``. Only called on the bytes of one or two tokens."""
        parts = [bytes([byte]) for byte in data]
        while len(parts) > 1:
            rank, index = min(
                (self.ranks.get(a + b, math.inf), i)
                for i, (a, b) in enumerate(pairwise(parts))
            )
            if rank >= rank_limit:
                break
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts


class PrefixTable:
    """Exact encodings of every prefix of a byte string, updated incrementally on appends and edits."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary, self.data = vocabulary, data
        self._last = vocabulary.extend([_NO_TOKEN], data, len(data))

    def ids(self, end: int | None = None) -> list[int]:
        """Return the token ids of the first ``end`` bytes, or of all bytes by default."""
        return self._vocabulary.backtrack(
            self._last, len(self.data) if end is None else end
        )

    def append(self, suffix: bytes) -> None:
        self.data += suffix
        self._vocabulary.extend(self._last, self.data, len(self.data))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Replace ``data[start:stop]`` with ``new`` and return the number of prefixes recomputed.

        An entry depends only on a lookback window the size of the longest token. Once a full window
        matches the old table, the rest of the old table can be reused.
        """
        window = self._vocabulary.longest
        old = self._last
        shift = len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self._last, end = old[: start + 1], start + len(new)
        while True:
            end = min(end + window, len(self.data))
            self._vocabulary.extend(self._last, self.data, end)
            if (
                end == len(self.data)
                or self._last[-window:]
                == old[end - shift + 1 - window : end - shift + 1]
            ):
                self._last += old[end - shift + 1 :]
                return end - start


class ByteBpe:
    """BPE column functions backed by a tiktoken rank file. Only the driver needs the file.

    Each match of ``pattern`` is encoded separately, and special-token strings are treated as
    ordinary text. Null text is treated as empty, and a null list of ids decodes to empty bytes.
    Rows are processed independently, in time linear in text length regardless of word length.
    Other columns are unaffected, and empty input yields empty output.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        self._codec = WorkerCache(spark, _codec, (Path(path).read_bytes(), pattern))

    def encode(self, text: ColumnOrName) -> Column:
        return map_texts(
            text,
            lambda texts: self._codec.get()[1].encode(texts),
            "array<int>",
            _SLICE_BYTES,
        )

    def decode(self, ids: ColumnOrName) -> Column:
        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary, _ = self._codec.get()
            for id_lists in batches:
                for row_slice in spans(unnest(id_lists)[0] + 1, _DECODE_BATCH_IDS):
                    yield vocabulary.decode(id_lists[row_slice])

        return F.arrow_udf(apply, "binary")(ids)

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode in a single Python UDF, returning a struct of token ``ids`` and ``decoded`` bytes."""

        def apply(texts: pa.Array) -> pa.Array:
            vocabulary, cache = self._codec.get()
            ids = cache.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["ids", "decoded"]
            )

        return map_texts(
            text, apply, "struct<ids: array<int>, decoded: binary>", _SLICE_BYTES
        )


def _codec(source: tuple[bytes, str]) -> tuple[Vocabulary, WordCache]:
    content, pattern = source
    vocabulary = Vocabulary.parse(content)
    find_matches = regex.compile(pattern).finditer

    def encode_batch(texts: list[str]) -> pa.ListArray:
        ids, row_offsets = [], [0]
        for text in texts:
            for match in find_matches(text):
                ids += vocabulary.encode(match[0].encode())
            row_offsets.append(len(ids))
        return nest(np.diff(row_offsets), np.array(ids, np.int32))

    return vocabulary, WordCache(encode_batch, by_words=pattern == SPLIT_PATTERN)
