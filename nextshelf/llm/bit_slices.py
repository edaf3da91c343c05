"""Arithmetic on bit-sliced numbers (O'Neil and Quass 1997; Rinfret, O'Neil and O'Neil 2001).

A column of non-negative integers is stored as one bitmap per bit position, least significant first.
The first array axis indexes these *slices* and the last indexes the 64-bit words of a bitmap, so
one machine operation processes 64 rows. Intermediate axes hold additional columns.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

WORD_BITS = 64
# Attributes per subset-sum lookup table, chosen so that one byte of weight bits indexes a sum.
_GROUP_SIZE = 8


def pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack boolean flags along the last axis into 64-bit words."""
    padded = np.zeros(
        (*flags.shape[:-1], -(-flags.shape[-1] // WORD_BITS) * WORD_BITS), bool
    )
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def to_bit_slices(columns: np.ndarray) -> np.ndarray:
    """Convert non-negative integers to bit slices. The last axis of ``columns`` indexes the rows."""
    num_bits = max(1, int(columns.max(initial=0)).bit_length())
    return np.stack([pack_bitmaps(columns >> bit & 1) for bit in range(num_bits)])


def values_at(
    slices: np.ndarray, columns: np.ndarray, rows: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Decode the values at the given columns and rows. More than 63 slices need ``dtype=object`` (Python ints)."""
    bits = (
        slices[:, columns, rows // WORD_BITS] >> (rows % WORD_BITS).astype(np.uint64)
        & 1
    )
    return (bits.astype(dtype) << np.arange(len(slices)).astype(dtype)[:, None]).sum(
        axis=0
    )


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced numbers of equal width with a ripple-carry adder. The result is one slice wider."""
    total = np.zeros(
        (len(left) + 1, *np.broadcast_shapes(left.shape[1:], right.shape[1:])),
        np.uint64,
    )
    carry = total[-1]
    for total_slice, left_slice, right_slice in zip(total, left, right):
        half_sum = left_slice ^ right_slice
        np.bitwise_xor(half_sum, carry, out=total_slice)
        carry &= half_sum
        carry |= left_slice & right_slice
    return total


def _add_in_place(total: np.ndarray, term: Iterable[np.ndarray]) -> None:
    """Add ``term`` to ``total`` in place, overwriting the slices of ``term``. The sum must fit in ``total``."""
    total_slices = iter(total)
    carry = np.zeros_like(total[0])
    half_sum = np.empty_like(total[0])
    for term_slice, total_slice in zip(term, total_slices):
        np.bitwise_xor(total_slice, term_slice, out=half_sum)
        term_slice &= total_slice
        np.bitwise_xor(half_sum, carry, out=total_slice)
        carry &= half_sum
        carry |= term_slice
    for total_slice in total_slices:
        total_slice ^= carry
        carry &= ~total_slice


class WeightedSums:
    """Weighted sums of bit-sliced attributes for many integer weight vectors.

    Attributes are split into groups of eight, and all subset sums of each group are precomputed.
    Each bit position of a weight vector then needs only one addition per group.
    """

    def __init__(self, attributes: np.ndarray):
        num_bits, num_attributes, num_words = attributes.shape
        self._groups = -(-num_attributes // _GROUP_SIZE)
        self._words = num_words
        padded = np.zeros(
            (
                num_bits + (_GROUP_SIZE - 1).bit_length(),
                self._groups * _GROUP_SIZE,
                num_words,
            ),
            np.uint64,
        )
        padded[:num_bits, :num_attributes] = attributes
        grouped = padded.reshape(len(padded), self._groups, _GROUP_SIZE, num_words)
        self._subsets = np.zeros(
            (len(padded), self._groups, 2**_GROUP_SIZE, num_words), np.uint64
        )
        for index in range(_GROUP_SIZE):
            partial_sums = self._subsets[:, :, : 2**index]
            self._subsets[:, :, 2**index : 2 ** (index + 1)] = add(
                partial_sums, grouped[:, :, index, None]
            )[:-1]

    def of(self, weights: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the bit-sliced weighted sums for each row of ``weights``, and the constant offset they include.

        Weights are interpreted as two's complement. The sum for the sign bit is inverted instead of
        subtracted, which keeps all values non-negative and adds the same offset to every row.
        """
        sign_bit = int(np.maximum(weights, ~weights).max(initial=0)).bit_length()
        subset_masks = np.packbits(
            weights.T[:, None] >> np.arange(sign_bit + 1)[:, None] & 1,
            axis=0,
            bitorder="little",
        )
        num_bits = len(self._subsets)
        sums = np.zeros(
            (
                num_bits + (self._groups - 1).bit_length(),
                *subset_masks.shape[1:],
                self._words,
            ),
            np.uint64,
        )
        # Gather one slice of one group at a time to keep the working set in the CPU cache.
        for group, masks in enumerate(subset_masks):
            _add_in_place(
                sums[: num_bits + group.bit_length()],
                (bit_slice[masks] for bit_slice in self._subsets[:, group]),
            )
        sums_by_bit = np.ascontiguousarray(sums.swapaxes(0, 1))
        np.invert(sums_by_bit[sign_bit], out=sums_by_bit[sign_bit])

        low_slices = []
        acc = np.zeros_like(sums_by_bit[0])
        for term in sums_by_bit:
            total = add(acc, term)
            low_slices.append(total[:1])
            acc = total[1:]
        return np.concatenate([*low_slices, acc]), (2 ** len(sums) - 1) << sign_bit


def top_k_rows(
    slices: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column and row indices of the ``k`` largest ``eligible`` values in each column.

    Slices are scanned from the most significant bit, separating rows confirmed in the top ``k`` from
    rows that are still tied. Rows tied after the last slice are exactly at the cutoff; earlier rows win ties.
    """
    confirmed = np.zeros_like(eligible)
    tied = eligible
    for bit_slice in slices[::-1]:
        candidates = confirmed | tied & bit_slice
        exceeds_k = _counts(candidates) > k
        confirmed = np.where(exceeds_k, confirmed, candidates)
        tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)
    tie_mask = _unpack_bitmaps(tied)
    selected_ties = tie_mask & (
        np.cumsum(tie_mask, axis=1, dtype=np.int32) <= k - _counts(confirmed)
    )
    return np.nonzero(_unpack_bitmaps(confirmed) | selected_ties)


def _counts(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=-1, keepdims=True, dtype=np.int64)


def _unpack_bitmaps(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        np.ascontiguousarray(words).view(np.uint8), axis=-1, bitorder="little"
    ).view(bool)
