"""Read ZIP archives, and assemble them from chunks compressed by other tasks."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

# Exceptions the standard library raises for a corrupt or invalid archive.
DAMAGE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_HELD_AT_ONCE_BYTES = 32 * 2**20
_CHECKED_AT_ONCE_BYTES = 2**20
_COMPRESSION_LEVEL = 3
_SIZES_FOLLOW_DATA = 0x08
_CRC_POLYNOMIAL = 0xEDB88320


class CorruptArchiveError(Exception):
    """An archive cannot be opened, or one of its members cannot be extracted."""


class CompressedChunk(NamedTuple):
    """An independently compressed chunk of an archive member."""

    deflated: bytes
    size: int
    crc: int


def read_members(stream: BinaryIO) -> tuple[list[zipfile.ZipInfo], Iterator[BinaryIO]]:
    """Return the non-directory entries in archive order, and a byte stream for each.

    All checksums are verified before returning. Large archives are decompressed twice instead of
    being buffered in memory, so there is no limit on member size.
    """
    try:
        archive = zipfile.ZipFile(stream)
        entries = list_file_entries(archive)
        if sum(entry.file_size for entry in entries) <= _HELD_AT_ONCE_BYTES:
            return entries, iter([io.BytesIO(archive.read(entry)) for entry in entries])
        for entry in entries:
            with archive.open(entry) as member:
                while member.read(_CHECKED_AT_ONCE_BYTES):
                    pass
        return entries, map(archive.open, entries)
    except DAMAGE_ERRORS as error:
        raise CorruptArchiveError(str(error)) from error


def list_file_entries(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    """Return the archive's entries, excluding directories."""
    return [entry for entry in archive.infolist() if not entry.filename.endswith("/")]


def compress_piece(data: bytes) -> CompressedChunk:
    """Deflate data and flush to a byte boundary so that chunks can be concatenated."""
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=-zlib.MAX_WBITS)
    deflated = compressor.compress(data) + compressor.flush(zlib.Z_SYNC_FLUSH)
    return CompressedChunk(deflated, len(data), zlib.crc32(data))


def write_archive(
    stream: BinaryIO, members: Iterable[tuple[str, Iterable[CompressedChunk]]]
) -> int:
    """Stream members into an archive, one chunk in memory at a time. Return the member count."""
    entries = [_write_member(stream, name, chunks) for name, chunks in members]
    with zipfile.ZipFile(stream, "w") as central_directory:
        central_directory.filelist.extend(entries)
    return len(entries)


def _write_member(
    stream: BinaryIO, name: str, pieces: Iterable[CompressedChunk]
) -> zipfile.ZipInfo:
    entry = zipfile.ZipInfo(name)
    entry.compress_type = zipfile.ZIP_DEFLATED
    entry.flag_bits = _SIZES_FOLLOW_DATA
    entry.external_attr = 0o644 << 16
    entry.header_offset = stream.tell()
    stream.write(entry.FileHeader())

    data_offset, entry.CRC = stream.tell(), 0
    for chunk in pieces:
        stream.write(chunk.deflated)
        entry.CRC = _crc32_combine(entry.CRC, chunk)
        entry.file_size += chunk.size
    stream.write(zlib.compressobj(wbits=-zlib.MAX_WBITS).flush())
    entry.compress_size = stream.tell() - data_offset

    struct_fmt = (
        "<4sLQQ"
        if max(entry.file_size, entry.compress_size) >= 0xFFFFFFFF
        else "<4sLLL"
    )
    stream.write(
        struct.pack(
            struct_fmt, b"PK\x07\x08", entry.CRC, entry.compress_size, entry.file_size
        )
    )
    return entry


def _crc32_combine(crc: int, chunk: CompressedChunk) -> int:
    """Extend a CRC-32 without reading the chunk's data: shift by its size, then XOR its CRC."""
    byte_shift, remaining = 1 << 23, chunk.size
    while crc and remaining:
        if remaining & 1:
            crc = _crc32_multiply(crc, byte_shift)
        byte_shift = _crc32_multiply(byte_shift, byte_shift)
        remaining = remaining >> 1
    return crc ^ chunk.crc


def _crc32_multiply(left: int, right: int) -> int:
    """Multiply two polynomials modulo the CRC polynomial, in reflected order (x^0 is the MSB)."""
    product = 0
    for bit in reversed(range(32)):
        if left >> bit & 1:
            product ^= right
        right = right >> 1 ^ (_CRC_POLYNOMIAL if right & 1 else 0)
    return product
