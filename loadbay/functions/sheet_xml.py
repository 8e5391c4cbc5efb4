"""The XML of spreadsheet cells, so that sheets are rendered by all tasks in the JVM."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, format_string, lit, replace, when
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from loadbay.functions.text import replace_matches
from loadbay.functions.times import at

_EXCEL_EPOCH = datetime(1899, 12, 30)
_ENTITIES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\r": "&#13;",
    "\n": "&#10;",
}

# Characters that XML cannot hold, and an underscore that would be read as the escape for one.
_ESCAPE_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]|_(?=x[0-9A-Fa-f]{4})"


def escape_xml(text: Column) -> Column:
    """Escape text so that it is read back unchanged. The result has no line breaks."""
    coded = replace_matches(
        text,
        _ESCAPE_PATTERN,
        lambda character: format_string("_x%04X_", F.ascii(character)),
    )
    escaped = when(text.rlike(_ESCAPE_PATTERN), coded).otherwise(text)
    for character, entity in _ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped


def default_format(data_type: DataType) -> str | None:
    """The format code without which a value of this type would show as a bare number."""
    if isinstance(data_type, DateType):
        return "yyyy-mm-dd"
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return "yyyy-mm-dd hh:mm:ss"
    return None


def cell_xml(value: Column, data_type: DataType, attributes: Column) -> Column:
    """Write a cell: numbers and times as numbers, other values as text, and null as empty."""
    kind, opening, closing = "", "<v>", "</v>"
    if isinstance(data_type, BooleanType):
        kind, stored = ' t="b"', value.cast("int")
    elif isinstance(data_type, (FloatType, DoubleType)):
        stored = when(F.abs(value) < float("inf"), value)
    elif isinstance(data_type, NumericType):
        stored = value
    elif default_format(data_type):
        seconds = (value.cast("timestamp_ntz") - at(_EXCEL_EPOCH)).cast("decimal(20,6)")
        stored = seconds.cast("double") / 86_400
    else:
        kind = ' t="inlineStr"'
        opening = '<is><t xml:space="preserve">'
        closing = "</t></is>"
        is_bytes = isinstance(data_type, BinaryType)
        stored = F.hex(value) if is_bytes else escape_xml(value.cast("string"))
    filled = concat(
        lit(f"{kind}>{opening}"), stored.cast("string"), lit(f"{closing}</c>")
    )
    return concat(lit("<c"), attributes, coalesce(filled, lit("/>")))
