"""Interpolated Kneser-Ney character language models (Chen and Goodman 1998), with n-gram counts computed in Spark.

A text is encoded as a sequence of symbols: the code points of its lowercased letters, with one separator
for each run of non-letters. An n-gram is stored as its last symbol and its *context*, the preceding
symbols packed into a long with the most recent in the lowest bits. No symbol is zero, so contexts of
different lengths never collide. Models keep every training n-gram, without pruning.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.arrow import numbers, offsets, concat_ranges
from nextshelf.llm.batches import mix_bits, to_utf8_buffer

ORDER = 4
SYMBOL_BITS = 21

_SEPARATOR_SYMBOL = 1
_DEFAULT_DISCOUNT = 0.75


class NGrams(NamedTuple):
    contexts: np.ndarray
    symbols: np.ndarray

    @property
    def keys(self) -> np.ndarray:
        """A 64-bit hash of each n-gram."""
        return (self.contexts.view(np.uint64) * np.uint64(0xD1B54A32D192ED03)).view(
            np.int64
        ) + self.symbols

    def endings(self, order: int) -> NGrams:
        return NGrams(
            self.contexts & (1 << (order - 1) * SYMBOL_BITS) - 1, self.symbols
        )

    def distinct(self) -> tuple[NGrams, np.ndarray]:
        """Return the distinct n-grams and the inverse indices that map each input n-gram to them."""
        encoded = pa.array(self.keys).dictionary_encode()
        inverse = numbers(encoded.indices).astype(np.intp)
        unique_indices = np.empty(len(encoded.dictionary), np.intp)
        unique_indices[inverse] = np.arange(len(inverse))
        return (
            NGrams(self.contexts[unique_indices], self.symbols[unique_indices]),
            inverse,
        )


def character_ngrams(texts: pa.Array) -> tuple[np.ndarray, NGrams]:
    """Return each text's symbol count (0 if it has no letters) and the n-gram ending at each symbol."""
    code_points = np.frombuffer(
        str(to_utf8_buffer(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    symbol_table = np.bincount(code_points)
    present = np.flatnonzero(symbol_table)
    symbol_table[present] = [
        _encode_character(chr(code_point)) for code_point in present
    ]
    stops = np.cumsum(numbers(pc.utf8_length(texts).fill_null(0)))
    symbols = np.insert(
        symbol_table.astype(np.int32)[code_points], stops, _SEPARATOR_SYMBOL
    )
    keep_mask = symbols != _SEPARATOR_SYMBOL
    keep_mask[1:] |= keep_mask[:-1].copy()
    lengths = np.add.reduceat(
        keep_mask, np.append(0, stops[:-1]) + np.arange(len(stops)), dtype=np.int64
    )

    symbols = symbols[keep_mask]
    starts = offsets(lengths)[:-1]
    contexts = np.zeros(len(symbols), np.int64)
    for lag in reversed(range(1, ORDER)):
        lagged_symbols = np.roll(symbols, lag)
        lagged_symbols[concat_ranges(starts, np.minimum(lengths, lag))] = (
            _SEPARATOR_SYMBOL
        )
        contexts <<= SYMBOL_BITS
        contexts |= lagged_symbols
    return lengths, NGrams(contexts, symbols)


def _encode_character(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else _SEPARATOR_SYMBOL


@dataclass(frozen=True)
class _HashTable:
    """A lookup table sorted by key hash and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> _HashTable:
        hashes = mix_bits(keys.view(np.uint64))
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(
            self.hashes[indices] == hashes, self.values[indices], np.float64(default)
        )


@dataclass(frozen=True)
class CharacterModel:
    """The discounted probability of each n-gram and the backoff weight of each context."""

    masses: _HashTable
    backoffs: _HashTable

    @classmethod
    def of(
        cls, orders: np.ndarray, ngrams: NGrams, counts: np.ndarray
    ) -> CharacterModel:
        discounts = np.array(
            [_estimate_discount(counts[orders == order]) for order in range(ORDER + 1)]
        )[orders]
        contexts, context_ids = np.unique(ngrams.contexts, return_inverse=True)
        totals = np.bincount(context_ids, counts)
        masses = (counts - discounts) / totals[context_ids]
        backoffs = np.bincount(context_ids, discounts) / totals
        return cls(
            _HashTable.of(ngrams.keys, masses), _HashTable.of(contexts, backoffs)
        )


def surprisals(models: list[CharacterModel], ngrams: NGrams) -> np.ndarray:
    """Return the surprisal in bits of each n-gram's last symbol, with one row per model."""
    probabilities = np.full((len(models), len(ngrams.symbols)), 2.0**-SYMBOL_BITS)
    for order in range(1, ORDER + 1):
        suffixes, suffix_ids = ngrams.endings(order).distinct()
        hashes, contexts = (
            mix_bits(values.view(np.uint64))
            for values in (suffixes.keys, suffixes.contexts)
        )
        for model, row in zip(models, probabilities):
            row *= model.backoffs.get(contexts, 1.0)[suffix_ids]
            row += model.masses.get(hashes, 0.0)[suffix_ids]
    return -np.log2(probabilities)


def estimate_models(counts: DataFrame, n_models: int) -> list[CharacterModel]:
    """Estimate models 0 to ``n_models - 1`` from the ``count`` per ``model``, ``context`` and ``symbol``."""
    table = _with_lower_orders(counts).toArrow().sort_by("model")
    model_ids, *columns = (
        numbers(table[name])
        for name in ("model", "order", "context", "symbol", "count")
    )
    by_model = zip(
        *(
            np.split(column, np.searchsorted(model_ids, np.arange(1, n_models)))
            for column in columns
        )
    )
    return [
        CharacterModel.of(orders, NGrams(*ngrams), counts)
        for orders, *ngrams, counts in by_model
    ]


def _with_lower_orders(counts: DataFrame) -> DataFrame:
    """Add the lower-order n-grams with their continuation counts (the number of distinct preceding symbols)."""

    def truncate_context(n_symbols: Column) -> Column:
        mask = F.call_function(
            "shiftright", F.lit(2**63 - 1), 63 - n_symbols * SYMBOL_BITS
        )
        return F.col("context").bitwiseAND(mask).alias("context")

    order = F.col("order")
    lower_orders = counts.withColumn(
        "order", F.explode(F.sequence(F.lit(1), F.lit(ORDER - 1)))
    )
    lower_orders = lower_orders.select(
        "model", order, truncate_context(order), "symbol"
    ).distinct()
    lower_orders = lower_orders.groupBy(
        "model", order, truncate_context(order - 1), "symbol"
    ).count()
    return lower_orders.unionByName(counts.withColumn("order", F.lit(ORDER)))


def _estimate_discount(counts: np.ndarray) -> float:
    n1 = np.count_nonzero(counts == 1)
    n2 = np.count_nonzero(counts == 2)
    return n1 / (n1 + 2 * n2) if n1 and n2 else _DEFAULT_DISCOUNT
