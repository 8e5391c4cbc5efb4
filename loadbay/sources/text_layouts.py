"""Parse delimited and fixed-width files in the JVM with Spark's string and array functions.

Spark's CSV reader is not used because it cannot skip preamble or footer lines, number records,
handle a different column order in each file, or reject a file as a whole.

Lines end with LF or CRLF; the final line ending is optional. Empty lines are skipped, and a leading
UTF-8 byte order mark (BOM) is stripped. All patterns use possessive quantifiers, so matching takes
linear time and constant stack space, regardless of cell length.
"""

import codecs
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    btrim,
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    try_element_at,
    try_validate_utf8,
    udf,
    when,
    zip_with,
)

from loadbay.functions.columns import bind_once
from loadbay.functions.text import LATIN_1, escape_regex
from loadbay.sources.records import RECORDS_PER_CHUNK, record_struct, parsed_file_struct

_LINE_END = r"(?:\r?\n|\z)"
_EMPTY_LINES = r"(?:\r?\n)*+"


@dataclass(frozen=True, kw_only=True)
class TextLayout(ABC):
    """Base class for text file layouts.

    Attributes:
        encoding: The name of any Python codec.
        skip_rows: Number of leading lines to skip, regardless of their content.
        skip_footer: Number of trailing non-empty lines to skip.
        names: Column names for files that have no header.
        ignore_header: Whether the files have a header line to skip when ``names`` is given.
    """

    encoding: str = "utf-8"
    skip_rows: int = 0
    skip_footer: int = 0
    names: Sequence[str] | None = None
    ignore_header: bool = False
    records_per_piece: int = RECORDS_PER_CHUNK

    def parse(self, content: Column) -> Column:
        def split_and_validate(text: Column, header: Column) -> Column:
            record_pattern = self._record_pattern_within(array_size(header))
            pattern_suffix = (
                f"{_LINE_END}){{1,{self.records_per_piece}}}+{_EMPTY_LINES}"
            )
            chunk_pattern = concat(
                lit(rf"\G(?:{_EMPTY_LINES}(?!\z)"), record_pattern, lit(pattern_suffix)
            )
            chunks = regexp_extract_all(text, chunk_pattern, 0)
            return bind_once(
                chunks, lambda bound_chunks: self._judge(text, header, bound_chunks)
            )

        def parse_body(text: Column) -> Column:
            return bind_once(
                self._header(text), lambda header: split_and_validate(text, header)
            )

        return bind_once(self._body(content), parse_body)

    def records(self, chunk: Column, chunk_index: Column) -> Column:
        first_record_no = chunk_index * self.records_per_piece + 1 - self._header_lines
        numbered_records = transform(
            self._record_texts(chunk),
            lambda text, index: record_struct(
                first_record_no + index, self._cells(text)
            ),
        )
        return F.filter(numbered_records, lambda record: record["record_no"] > 0)

    @property
    @abstractmethod
    def _record_pattern(self) -> str:
        """Regex for a well-formed record with any number of cells, excluding the line ending."""

    @abstractmethod
    def _cells(self, record: Column) -> Column:
        """Split a record's text into an array of cells."""

    def _record_pattern_within(self, max_cells: Column) -> Column:
        """Like ``_record_pattern``, but for records with at most ``max_cells`` cells."""
        return lit(self._record_pattern)

    @property
    def _header_lines(self) -> int:
        return int(self.names is None or self.ignore_header)

    def _body(self, content: Column) -> Column:
        """Decode the content and strip the preamble and footer. Return null if decoding fails."""
        text = _decode(content, self.encoding)
        if self.skip_rows:
            text = regexp_replace(text, rf"\A(?:[^\n]*+\n?+){{{self.skip_rows}}}+", "")
        if self.skip_footer:
            line_pattern = rf"(?!\r\n)[^\n]++{_EMPTY_LINES}"
            text = regexp_replace(
                text, rf"(?<![^\n])(?:{line_pattern}){{1,{self.skip_footer}}}+\z", ""
            )
        return text

    def _header(self, text: Column) -> Column:
        if not self._header_lines:
            return lit(list(self.names))

        def get_column_names(line: Column) -> Column:
            return self._cells(line) if self.names is None else lit(list(self.names))

        header_line = regexp_extract(
            text, rf"\A{_EMPTY_LINES}({self._record_pattern}){_LINE_END}", 1
        )
        return bind_once(
            header_line, lambda line: when(line != "", get_column_names(line))
        )

    def _judge(self, text: Column, header: Column, chunks: Column) -> Column:
        """Validate a file and build its parse result.

        Chunking stops at the first malformed record, so a valid file's chunks cover all its text.
        """
        parsed_bytes = aggregate(
            chunks, lit(0), lambda acc, chunk: acc + octet_length(chunk)
        )
        stopped_early = ~parsed_bytes.eqNullSafe(octet_length(text)) & ~text.rlike(
            rf"\A{_EMPTY_LINES}\z"
        )
        valid_record_pattern = rf"{_EMPTY_LINES}(?!\z){self._record_pattern}{_LINE_END}"
        quotes_closed = text.rlike(rf"\A(?:{valid_record_pattern})*+{_EMPTY_LINES}\z")
        error = when(text.isNull(), f"content is not {self.encoding} text").when(
            stopped_early & ~quotes_closed, "a quote stays open"
        )
        last_chunk_count = array_size(
            self._record_texts(try_element_at(chunks, lit(-1)))
        )
        total_count = (
            array_size(chunks) - 1
        ) * self.records_per_piece + last_chunk_count
        record_count = coalesce(total_count - self._header_lines, lit(0))
        return parsed_file_struct(
            header, chunks, record_count, error, too_wide=stopped_early
        )

    def _record_texts(self, chunk: Column) -> Column:
        record_pattern = rf"\G{_EMPTY_LINES}(?!\z)({self._record_pattern}){_LINE_END}"
        return regexp_extract_all(chunk, lit(record_pattern), 1)


@dataclass(frozen=True, kw_only=True)
class Delimited(TextLayout):
    """Layout for delimited text, such as CSV.

    A cell that starts with a quote may contain separators, line breaks and escaped (doubled)
    quotes. Text after the closing quote is appended to the cell. Quotes elsewhere are literal.

    Attributes:
        separator: A single character.
        quote: A single character, or ``None`` to disable quoting.
    """

    separator: str = ","
    quote: str | None = '"'

    def __post_init__(self) -> None:
        special_chars = (
            [self.separator] if self.quote is None else [self.separator, self.quote]
        )
        if (
            any(len(char) != 1 or char in "\r\n" for char in special_chars)
            or self.separator == self.quote
        ):
            raise ValueError("separator and quote must be different single characters")

    @property
    def _record_pattern(self) -> str:
        return f"{self._first_and_next_cell}*+"

    def _record_pattern_within(self, max_cells: Column) -> Column:
        return concat(lit(self._first_and_next_cell + "{0,"), max_cells - 1, lit("}+"))

    def _cells(self, record: Column) -> Column:
        plain_cells = split(record, _split_pattern(self.separator))
        if self.quote is None:
            return plain_cells
        separator = escape_regex(self.separator)
        cell_pattern = lit(
            rf"(?:{self._quoted_part('(')})?+([^{separator}]*+){separator}"
        )
        terminated_record = concat(record, lit(self.separator))
        unescaped_cells = zip_with(
            regexp_extract_all(terminated_record, cell_pattern, 1),
            regexp_extract_all(terminated_record, cell_pattern, 2),
            lambda quoted_text, unquoted_text: concat(
                replace(quoted_text, lit(self.quote * 2), lit(self.quote)),
                unquoted_text,
            ),
        )
        return when(record.contains(self.quote), unescaped_cells).otherwise(plain_cells)

    @property
    def _first_and_next_cell(self) -> str:
        """Regex for the first cell plus a group for later cells. Callers append the quantifier."""
        separator = escape_regex(self.separator)
        cell_pattern = _text_until_pattern(separator)
        if self.quote is not None:
            cell_pattern = rf"(?:{self._quoted_part('(?:')}|(?!{escape_regex(self.quote)})){cell_pattern}"
        return rf"{cell_pattern}(?:{separator}{cell_pattern})"

    def _quoted_part(self, group_start: str) -> str:
        quote = escape_regex(self.quote)
        return rf"{quote}{group_start}(?:[^{quote}]++|{quote}{quote})*+){quote}"


@dataclass(frozen=True, kw_only=True)
class FixedWidth(TextLayout):
    """Layout for fixed-width text. Text beyond the last column is ignored.

    Attributes:
        widths: The width of each cell in code points.
        padding: The characters to trim from both ends of a cell.
    """

    widths: Sequence[int]
    padding: str = " "

    def __post_init__(self) -> None:
        if not self.widths or min(self.widths) < 1:
            raise ValueError("widths must be positive")
        if self.names is not None and len(self.names) != len(self.widths):
            raise ValueError("there must be one name per width")

    def cut_line(self, line: Column) -> list[Column]:
        """Split a line into cells and trim their padding."""
        return [
            btrim(substring(line, start, width), lit(self.padding))
            for start, width in zip(accumulate(self.widths, initial=1), self.widths)
        ]

    @property
    def _record_pattern(self) -> str:
        return _text_until_pattern("")

    def _cells(self, record: Column) -> Column:
        return array(*self.cut_line(record))


def _text_until_pattern(stop_chars: str) -> str:
    """Return a regex for text up to a line ending or stop character. A lone CR counts as text."""
    return rf"(?:[^{stop_chars}\r\n]++|\r(?!\n))*+"


def _split_pattern(separator: str) -> str:
    """Escape a separator so that Java's ``String.split`` takes its non-regex fast path."""
    return separator if separator.isalnum() else "\\" + separator


def _decode(content: Column, encoding: str) -> Column:
    has_bom = substring(content, 1, 3) == lit(codecs.BOM_UTF8)
    content = when(has_bom, substr(content, lit(4))).otherwise(content)
    match codecs.lookup(encoding).name:
        case "utf-8":
            return try_validate_utf8(content.cast("string"))
        case "iso8859-1":
            return F.decode(content, LATIN_1)

    def decode(data: bytes | None) -> str | None:
        try:
            return None if data is None else bytes(data).decode(encoding)
        except UnicodeError:
            return None

    return udf(decode, "string", useArrow=True)(content)
