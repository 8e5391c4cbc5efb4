"""Find record boundaries in a text file without reading it from the beginning.

A line either starts a record or continues a quoted field. A task that reads a single split cannot
tell which applies, so it computes the quote state at the end of the split for both cases.
"""

import codecs
import re
from dataclasses import dataclass
from typing import BinaryIO

_EMPTY_LINES = (b"\n", b"\r\n")
_INITIAL_TAIL_BYTES = 2**16


@dataclass(frozen=True)
class TextFraming:
    """Banner, header, trailer and quoting options for a file. ``quote=b""`` disables quoting."""

    banner_lines: int
    trailer_lines: int
    has_header: bool
    separator: bytes = b""
    quote: bytes = b""

    def body(self, stream: BinaryIO) -> tuple[bytes, int, int]:
        """Return the header bytes and the start and stop offsets of the data records."""
        if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
            stream.seek(0)
        for _ in range(self.banner_lines):
            stream.readline()
        start = stream.tell()
        stop = self._trailer_start(stream, start)
        stream.seek(start)
        in_quotes = False
        while self.has_header and stream.tell() < stop:
            line = stream.readline()
            in_quotes = self._ends_open(line, in_quotes)
            if not in_quotes and line not in _EMPTY_LINES:
                return (
                    read_byte_range(stream, start, stream.tell()),
                    stream.tell(),
                    stop,
                )
        return b"", start, stop

    def scan(
        self, stream: BinaryIO, start: int, stop: int, body_range: tuple[int, int]
    ) -> tuple:
        """Scan the lines that start within one split of the file body.

        Returns the offset of the first line; whether the split ends inside quotes if it starts
        outside them; the same flag if it starts inside them; and, for the latter case, the offset
        of the next record.
        """
        start, stop = (
            _find_line_start(stream, offset, *body_range) for offset in (start, stop)
        )
        lines = read_byte_range(stream, start, stop) if self.quote else b""
        remainder = self.quote and re.match(
            self._text(rb"\n") + rb"(?:\n|\Z)", self.quote + lines
        )
        next_record_start = start + remainder.end() - 1 if remainder else None
        return (
            start,
            self._ends_open(lines, False),
            self._ends_open(lines, True),
            next_record_start,
        )

    def _ends_open(self, lines: bytes, in_quotes: bool) -> bool:
        return bool(self.quote) and not re.fullmatch(
            self._text(), self.quote * in_quotes + lines
        )

    def _text(self, terminator: bytes = b"") -> bytes:
        """Build a regex matching unquoted text, complete quoted fields, and mid-field quotes."""
        tokens = {
            b"q": re.escape(self.quote),
            b"s": re.escape(self.separator),
            b"stop": terminator,
        }
        quoted = rb"(?<![^%(s)b\n])%(q)b(?:[^%(q)b]++|%(q)b%(q)b)*+%(q)b"
        return (
            rb"(?:[^%(q)b%(stop)b]++|" + quoted + rb"|(?<=[^%(s)b\n])%(q)b)*+"
        ) % tokens

    def _trailer_start(self, stream: BinaryIO, start: int) -> int:
        end = stream.seek(0, 2)
        tail_size = _INITIAL_TAIL_BYTES
        while self.trailer_lines:
            offset = max(start, end - tail_size)
            matches = re.finditer(
                rb"(?<![^\n])(?!\r\n)[^\n]", read_byte_range(stream, offset, end)
            )
            # The tail may begin mid-line, so it must contain one more line than the trailer.
            line_starts = [offset + match.start() for match in matches]
            if len(line_starts) > self.trailer_lines or offset == start:
                return line_starts[-self.trailer_lines :][0] if line_starts else end
            tail_size *= 2
        return end


def read_byte_range(stream: BinaryIO, start: int, stop: int) -> bytes:
    """Read the bytes in the range ``[start, stop)``."""
    stream.seek(start)
    return stream.read(stop - start)


def _find_line_start(
    stream: BinaryIO, offset: int, min_offset: int, max_offset: int
) -> int:
    if not min_offset < offset < max_offset:
        return min(offset, max_offset)
    stream.seek(offset - 1)
    stream.readline()
    return stream.tell()
