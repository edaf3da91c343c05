"""Conversions between Arrow list columns and NumPy, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def as_contiguous_array(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def numbers(column: ArrowColumn) -> np.ndarray:
    return as_contiguous_array(column).to_numpy(zero_copy_only=False)


def unnest(lists: ArrowColumn) -> tuple[np.ndarray, pa.Array]:
    """Return the length of each list (0 for null) and the flattened values."""
    lists = as_contiguous_array(lists)
    return (
        numbers(pc.list_value_length(lists).fill_null(0)).astype(np.int64),
        lists.flatten(),
    )


def nest(lengths: np.ndarray, flat_values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from lengths and flattened values; the inverse of ``unnest``."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), flat_values)


def to_matrix(lists: ArrowColumn, width: int | None = None) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    lengths, flat_values = unnest(lists)
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths != width).any():
        raise ValueError(f"every vector must have {width} values")
    return numbers(flat_values).astype(np.float64).reshape(len(lengths), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return nest(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def to_binary_array(lengths: np.ndarray, data: np.ndarray) -> pa.Array:
    """Split a byte buffer into a binary column with the given value lengths."""
    byte_offsets = pa.array(offsets(lengths), pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, byte_offsets.buffers()[1], pa.py_buffer(data)]
    )


def numbers_to_binary(values: np.ndarray) -> pa.Array:
    """Encode each number as its raw in-memory bytes."""
    return to_binary_array(np.full(len(values), values.itemsize), values.view(np.uint8))


def pack_lists(lists: ArrowColumn) -> pa.Array:
    """Pack each numeric list into one binary value, which Spark copies in bulk instead of element by element."""
    lengths, flat_values = unnest(lists)
    values = numbers(flat_values)
    return to_binary_array(lengths * values.itemsize, values.view(np.uint8))


def unpack_lists(packed: ArrowColumn, dtype: np.dtype) -> np.ndarray:
    """Decode the output of ``pack_lists`` into a single flat array."""
    packed = as_contiguous_array(packed).cast(pa.large_binary())
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(packed) + 1, 8 * packed.offset
    )
    return np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)


def concat_binary(*parts: pa.Array | pa.Scalar | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    range_offsets = offsets(lengths)
    return np.repeat(starts - range_offsets[:-1], lengths) + np.arange(
        range_offsets[-1]
    )


def bottom_n_mask(
    group_ids: np.ndarray, costs: np.ndarray, n: int, keep_ties: bool = False
) -> np.ndarray:
    """Return a mask of the ``n`` lowest costs per group. Ties at the cutoff are all kept or broken by input order."""
    # Sorting one integer key is much faster than sorting by two keys, so compare costs in float32
    # first and use full precision only for those that tie with the cutoff.
    bits = (costs.astype(np.float32) + np.float32(0)).view(np.int32)
    sort_keys = (group_ids.astype(np.int64) << 32) + (bits ^ (bits >> 31 & 0x7FFFFFFF))
    group_offsets = offsets(np.bincount(group_ids))
    cutoffs = np.sort(sort_keys)[
        np.minimum(group_offsets[:-1] + n, group_offsets[1:]) - 1
    ][group_ids]
    mask = sort_keys < cutoffs
    tie_idx = np.flatnonzero(sort_keys == cutoffs)

    tie_idx = tie_idx[np.lexsort((costs[tie_idx], group_ids[tie_idx]))]
    tie_offsets = offsets(
        np.bincount(group_ids[tie_idx], minlength=len(group_offsets) - 1)
    )
    remaining_slots = n - np.bincount(group_ids[mask], minlength=len(group_offsets) - 1)
    last_pos = (np.minimum(tie_offsets[:-1] + remaining_slots, tie_offsets[1:]) - 1)[
        group_ids[tie_idx]
    ]
    mask[tie_idx] = (
        costs[tie_idx] <= costs[tie_idx[last_pos]]
        if keep_ties
        else np.arange(len(tie_idx)) <= last_pos
    )
    return mask


def lookup_indices(
    keys: ArrowColumn, value_set: ArrowColumn, missing: int = -1
) -> np.ndarray:
    """Return the index of each key in ``value_set``, or ``missing`` if it is null or not found."""
    return numbers(
        pc.index_in(
            keys, value_set=as_contiguous_array(value_set), skip_nulls=True
        ).fill_null(missing)
    )


def sum_rows_by_group(
    group_ids: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows of a matrix by group id, returning ``num_groups`` rows."""
    width = rows.shape[1]
    flat_indices = (group_ids[:, None] * width + np.arange(width)).ravel()
    return (
        np.bincount(flat_indices, rows.ravel(), num_groups * width)
        .astype(np.float64)
        .reshape(num_groups, width)
    )


def spans(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices of consecutive rows, each with a total cost of about ``budget``, to bound memory usage."""
    cumulative_costs = offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop
