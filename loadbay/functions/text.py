"""String trimming, matching, encoding and quoting. Lengths are in code points."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    encode,
    greatest,
    length,
    like,
    lit,
    lpad,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    translate,
    trim,
    unhex,
    when,
    zip_with,
)

from loadbay.functions.columns import as_column, bind_once

# The characters with the Unicode property White_Space.
WHITE_SPACE = "".join(
    chr(code)
    for code in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

# Encodings of varchar and nvarchar database columns, respectively.
LATIN_1 = "ISO-8859-1"
UTF_16LE = "UTF-16LE"

# Java regex flags: "." and "$" treat only LF as a line ending; character classes are Unicode-aware.
_PYTHON_LIKE_FLAGS = "(?dU)"


def strip(text: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return btrim(as_column(text), lit(WHITE_SPACE))


def pad_with_zeros(text: str | Column, width: int) -> Column:
    """Left-pad an identifier with zeros, without truncating. Blank strings become null."""
    trimmed = nullif(trim(as_column(text)), lit(""))
    return lpad(trimmed, greatest(length(trimmed), lit(width)), lit("0"))


def contains_match(text: str | Column, pattern: str | Column) -> Column:
    """Check whether a regular expression matches anywhere in the text, like ``re.search``."""
    return regexp_like(as_column(text), concat(lit(_PYTHON_LIKE_FLAGS), lit(pattern)))


def contains_any_match(text: str | Column, patterns: Sequence[str] | None) -> Column:
    """Check whether any pattern matches. Always true if ``patterns`` is ``None``."""
    if patterns is None:
        return lit(True)
    return reduce(
        or_, (contains_match(text, pattern) for pattern in patterns), lit(False)
    )


def matches_glob(text: str | Column, glob: Column) -> Column:
    """Check whether a glob matches the entire text. ``*`` is the only supported wildcard."""
    escaped = regexp_replace(glob, r"[\\%_]", r"\\$0")
    return like(as_column(text), translate(escaped, "*", "%"))


def replace_matches(
    text: Column, pattern: str, replacement: Callable[[Column], Column], group: int = 0
) -> Column:
    """Replace every match with ``replacement(matched group)`` in a single left-to-right pass.

    Replacements are inserted literally and never rescanned. The pattern must not match ''.
    """

    def substitute(value: Column) -> Column:
        replacements = transform(
            regexp_extract_all(value, lit(pattern), group), replacement
        )
        segments = zip_with(
            split(value, pattern), replacements, lambda a, b: concat_ws("", a, b)
        )
        return array_join(segments, "")

    return bind_once(text, substitute)


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes once, as UTF-8.

    ``+`` and malformed escapes are left unchanged, and invalid bytes become U+FFFD.
    """
    return replace_matches(
        text,
        "(?:%[0-9A-Fa-f]{2})++",
        lambda escapes: make_valid_utf8(
            unhex(translate(escapes, "%", "")).cast("string")
        ),
    )


def fits_latin1(text: str | Column) -> Column:
    """Check whether the text can be stored losslessly in a Latin-1 (varchar) column."""
    return ~as_column(text).rlike(r"[^\x00-\xFF]")


def try_encode_latin1(text: str | Column) -> Column:
    """Encode as Latin-1, returning null if any character cannot be encoded."""
    return when(fits_latin1(text), encode(as_column(text), LATIN_1))


def sql_literal(text: str | Column) -> Column:
    """Format text as a standard SQL literal: quoted with embedded quotes doubled, or ``NULL``."""
    return coalesce(_quote_field(as_column(text), "'"), lit("NULL"))


def format_delimited_line(
    fields: Sequence[str | Column], separator: str = ","
) -> Column:
    """Format values as one LF-terminated line of a delimited file.

    Nulls become empty fields. Only fields containing the separator, a quote, CR or LF are quoted.
    """

    def format_field(value: str | Column) -> Column:
        text = coalesce(as_column(value).cast("string"), lit(""))
        needs_quotes = reduce(or_, map(text.contains, (separator, '"', "\r", "\n")))
        return when(needs_quotes, _quote_field(text, '"')).otherwise(text)

    return concat(concat_ws(separator, *map(format_field, fields)), lit("\n"))


def escape_regex(text: str) -> str:
    """Escape text to match literally in a Java regex, including inside a character class."""
    return "".join(rf"\x{{{ord(character):X}}}" for character in text)


def fingerprint(content: str | Column = "content") -> list[Column]:
    """Return the ``size_bytes`` and ``sha256`` columns for binary content."""
    content = as_column(content)
    return [
        octet_length(content).cast("bigint").alias("size_bytes"),
        sha2(content, 256).alias("sha256"),
    ]


def _quote_field(text: Column, quote: str) -> Column:
    return concat(lit(quote), replace(text, lit(quote), lit(quote * 2)), lit(quote))
