"""Bit-packed file format for token ids, using the minimum bit width for the vocabulary.

All numbers are little-endian. A shard consists of:

    blocks         ``block_ids`` ids each (the last may have fewer), LSB first, padded to a byte
    block offsets  uint64: the byte offset of each block, followed by the end of the last one
    checksums      uint32: the CRC-32 of each block
    doc ids        int64, ascending; null ids come first and are stored as 0
    doc offsets    uint64: the token offset of each document, followed by the end of the last one
    footer         see ``_FOOTER_FORMAT``
"""

import struct
import zlib
from typing import BinaryIO

import numpy as np

from loadbay.errors import LoadbayError
from loadbay.llm.batches import lengths_to_offsets

_MAGIC = b"LBTOKEN1"
# Bits per id, ids per block, block count, document count, null doc id count, magic bytes.
_FOOTER_FORMAT = "<IIQQQ8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


class CorruptShardError(LoadbayError):
    """A token shard failed an integrity check."""


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every id in the vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids using ``bits`` bits each (at most 32)."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 2**bits:
        raise ValueError(f"an id does not fit into {bits} bits")
    # Groups of eight ids are byte-aligned, so each id has a fixed bit offset within its group.
    id_groups = np.pad(ids.astype(np.uint64), (0, -len(ids) % 8)).reshape(-1, 8)
    packed_groups = np.zeros((len(id_groups), bits), np.uint8)
    for slot in range(8):
        byte_offset, shift = divmod(slot * bits, 8)
        shifted = id_groups[:, slot] << np.uint64(shift)
        for byte in range(_bits_to_bytes(shift + bits)):
            packed_groups[:, byte_offset + byte] |= (
                shifted >> np.uint64(8 * byte)
            ).astype(np.uint8)
    return packed_groups.tobytes()[: _bits_to_bytes(len(ids) * bits)]


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of :func:`pack`."""
    group_count = (count + 7) // 8
    padded = packed + bytes(2 * bits + 8)
    id_groups = np.empty((group_count, 8), np.uint32)
    for slot in range(8):
        byte_offset, shift = divmod(slot * bits, 8)
        windows = np.ndarray(
            group_count, "<u8", padded, offset=byte_offset, strides=bits
        )
        id_groups[:, slot] = windows >> np.uint64(shift) & np.uint64(2**bits - 1)
    return id_groups.ravel()[:count]


class ShardWriter:
    """Streams documents into a shard. Only its index stays in memory until :meth:`finish`."""

    def __init__(self, stream: BinaryIO, bits: int, block_ids: int):
        if block_ids <= 0 or block_ids % 8:
            raise ValueError("block_ids must be a positive multiple of 8")
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._waiting = np.empty(0, np.int32)
        self._block_sizes: list[int] = []
        self._block_sums: list[int] = []
        self._lengths = [np.empty(0, np.int64)]
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(
        self, doc_ids: list[int | None], token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents whose tokens are concatenated in ``token_ids``."""
        self.doc_ids += doc_ids
        self.n_tokens += len(token_ids)
        self._lengths.append(lengths)
        buffered_ids = np.concatenate([self._waiting, token_ids])
        flush_count = len(buffered_ids) - len(buffered_ids) % self._block_ids
        self._write_blocks(buffered_ids[:flush_count])
        self._waiting = buffered_ids[flush_count:]

    def finish(self) -> None:
        """Flush the last block, then write the index and footer."""
        self._write_blocks(self._waiting)
        for values, dtype in (
            (lengths_to_offsets(self._block_sizes), "<u8"),
            (self._block_sums, "<u4"),
            ([doc_id or 0 for doc_id in self.doc_ids], "<i8"),
            (lengths_to_offsets(np.concatenate(self._lengths)), "<u8"),
        ):
            self._stream.write(np.asarray(values, dtype).tobytes())
        counts = len(self._block_sums), len(self.doc_ids), self.doc_ids.count(None)
        self._stream.write(
            struct.pack(_FOOTER_FORMAT, self._bits, self._block_ids, *counts, _MAGIC)
        )

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        packed = pack(token_ids, self._bits)
        block_bytes = self._block_ids * self._bits // 8
        for start in range(0, len(packed), block_bytes):
            block = packed[start : start + block_bytes]
            self._block_sizes.append(len(block))
            self._block_sums.append(zlib.crc32(block))
        self._stream.write(packed)


class ShardReader:
    """Provides random access to a shard's token ids, reading only the required blocks."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_offset = stream.seek(0, 2) - _FOOTER_BYTES
        footer = self._read(max(footer_offset, 0), _FOOTER_BYTES)
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise CorruptShardError("the file does not end like a shard")
        self.bits, self._block_ids, block_count, doc_count, self.nameless, _ = (
            struct.unpack(_FOOTER_FORMAT, footer)
        )
        sections = (
            (block_count + 1, "<i8"),
            (block_count, "<u4"),
            (doc_count, "<i8"),
            (doc_count + 1, "<i8"),
        )
        offsets = lengths_to_offsets(
            [count * np.dtype(dtype).itemsize for count, dtype in sections]
        )
        index = self._read(footer_offset - offsets[-1], offsets[-1])
        self._block_offsets, self._block_sums, self.doc_ids, self.doc_offsets = (
            np.frombuffer(index, dtype, count, offset)
            for (count, dtype), offset in zip(sections, offsets)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.doc_offsets[-1]:
            raise IndexError(f"the shard has no ids from {start} to {stop}")
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        bounds = (
            self._block_offsets[start_block : stop_block + 1]
            - self._block_offsets[start_block]
        )
        packed = self._read(self._block_offsets[start_block], bounds[-1])
        for block, begin, end in zip(
            range(start_block, stop_block), bounds, bounds[1:]
        ):
            if zlib.crc32(packed[begin:end]) != self._block_sums[block]:
                raise CorruptShardError(f"block {block} fails its checksum")
        base_offset = start_block * self._block_ids
        return unpack(packed, self.bits, stop - base_offset)[start - base_offset :]

    def find(self, min_doc_id: int, max_doc_id: int) -> range:
        """Return the indices of documents with ids from ``min_doc_id`` to ``max_doc_id`` inclusive."""
        non_null_ids = self.doc_ids[self.nameless :]
        start = non_null_ids.searchsorted(min_doc_id)
        stop = non_null_ids.searchsorted(max_doc_id, "right")
        return range(self.nameless + start, self.nameless + max(start, stop))

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(int(offset))
        return self._stream.read(int(size))


def _bits_to_bytes(bits: int) -> int:
    return (bits + 7) // 8
