"""A bit-packed file format that stores token ids at the minimum bit width for the vocabulary.

All numbers are little-endian. A file contains, in order:

- byte-aligned blocks of whole documents, with ids packed least significant bit first;
- the byte offsets and then the token offsets of all blocks, each including the end offset, as 64-bit integers;
- the token offsets of all documents including the end offset, the document ids, and their null mask;
- a footer: the block count, the document count, the bits per id, and ``MAGIC``.

Every group of eight ids is byte-aligned, so any range of ids can be read without decoding the whole block.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from nextshelf.functions.arrow import numbers, offsets, spans

MAGIC = b"NSTOKEN1"
BLOCK_IDS = 2**16

_FOOTER, _FOOTER_BYTES = "<QQQ8s", 32
_GROUP_SIZE = 8


def required_bits(max_id: int) -> int:
    return max(1, max_id.bit_length())


def _lane_views(groups: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.uint64]]:
    """Return, for each of the eight lanes, a view of the word holding its id in every group and its bit shift."""
    positions = (divmod(lane * bits, 8) for lane in range(_GROUP_SIZE))
    return [
        (groups[:, byte : byte + 8].view("<u8")[:, 0], np.uint64(shift))
        for byte, shift in positions
    ]


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids of up to 32 bits into ``ceil(len(ids) * bits / 8)`` bytes."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 2**bits:
        raise ValueError(f"an id does not fit in {bits} bits")
    values = (
        np.pad(ids, (0, -len(ids) % _GROUP_SIZE))
        .astype(np.uint64)
        .reshape(-1, _GROUP_SIZE)
    )
    groups = np.zeros((len(values), bits + 8), np.uint8)
    for lane, (words, shift) in enumerate(_lane_views(groups, bits)):
        words |= values[:, lane] << shift
    return groups[:, :bits].tobytes()[: -(-len(ids) * bits // 8)]


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack ``count`` ids from bytes produced by ``pack_ids``."""
    groups = np.zeros((-(-count // _GROUP_SIZE), bits + 8), np.uint8)
    groups[:, :bits] = np.frombuffer(
        data.ljust(len(groups) * bits, b"\0"), np.uint8
    ).reshape(-1, bits)
    ids = np.empty((len(groups), _GROUP_SIZE), np.uint32)
    for lane, (words, shift) in enumerate(_lane_views(groups, bits)):
        ids[:, lane] = words >> shift & np.uint64(2**bits - 1)
    return ids.ravel()[:count]


class TokenFileWriter:
    """Streaming token file writer. Only the index (17 bytes per document) is buffered in memory."""

    def __init__(self, sink: BinaryIO, bits: int):
        self._sink, self._bits = sink, bits
        self._block_bytes, self._block_ids = [], []
        self._lengths = [np.zeros(0, np.int64)]
        self._doc_ids = [pa.array([], pa.int64())]
        self.n_documents = self.n_tokens = 0

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        doc_offsets = offsets(lengths)
        for rows in spans(lengths, BLOCK_IDS):
            block = ids[doc_offsets[rows.start] : doc_offsets[rows.stop]]
            self._block_bytes.append(self._sink.write(pack_ids(block, self._bits)))
            self._block_ids.append(len(block))
        self._lengths.append(lengths)
        self._doc_ids.append(doc_ids)
        self.n_documents += len(lengths)
        self.n_tokens += len(ids)

    def finish(self) -> None:
        for sizes in (
            self._block_bytes,
            self._block_ids,
            np.concatenate(self._lengths),
        ):
            self._sink.write(offsets(sizes).astype("<i8").tobytes())
        doc_ids = pa.concat_arrays(self._doc_ids)
        self._sink.write(
            numbers(doc_ids.fill_null(0)).astype("<i8").tobytes()
            + numbers(doc_ids.is_null()).tobytes()
        )
        self._sink.write(
            struct.pack(
                _FOOTER, len(self._block_ids), self.n_documents, self._bits, MAGIC
            )
        )


class TokenFileReader:
    """Random-access reader over an open PyArrow file or memory map, such as ``pyarrow.memory_map(path)``."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER_BYTES
        if footer_offset < 0 or not (
            footer := source.read_at(_FOOTER_BYTES, footer_offset)
        ).endswith(MAGIC):
            raise ValueError("not a complete token file")
        num_blocks, num_documents, self.bits, _ = struct.unpack(_FOOTER, footer)
        sizes = [num_blocks + 1, num_blocks + 1, num_documents + 1, num_documents]
        index_size = 8 * sum(sizes) + num_documents
        index_data = source.read_at(index_size, footer_offset - index_size)
        tables = np.split(
            np.frombuffer(index_data, "<i8", sum(sizes)), np.cumsum(sizes[:-1])
        )
        self._block_bytes, self._block_ids, self.document_edges, doc_ids = tables
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index_data, bool, num_documents, 8 * sum(sizes))
        )

    def __len__(self) -> int:
        return int(self._block_ids[-1])

    def document(self, index: int) -> np.ndarray:
        return self.ids(*self.document_edges[index : index + 2])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the required bytes."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"the file holds ids 0 to {len(self)}, not {start} to {stop}"
            )
        chunks = [np.zeros(0, np.uint32)]
        while start < stop:
            block = np.searchsorted(self._block_ids, start, "right") - 1
            end = min(stop, self._block_ids[block + 1])
            group, offset_in_group = divmod(
                int(start - self._block_ids[block]), _GROUP_SIZE
            )
            count = offset_in_group + int(end - start)
            data = self._source.read_at(
                -(-count * self.bits // 8),
                int(self._block_bytes[block]) + group * self.bits,
            )
            chunks.append(unpack_ids(data, self.bits, count)[offset_in_group:])
            start = end
        return np.concatenate(chunks)
