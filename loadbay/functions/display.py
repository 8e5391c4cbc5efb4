"""Spreadsheet-style display formatting: named number formats and column letters."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char,
    concat,
    date_format,
    floor,
    format_number,
    lit,
    lpad,
    when,
)

from loadbay.functions.columns import as_column

# The spreadsheet format code of each named report style.
NUMBER_FORMATS = {
    "integer": "#,##0",
    "numeric": "#,##0.00",
    "percent": "0.00%",
    "dollar": "$#,##0.00",
    "dollar0": "$#,##0",
    "month": "mmm yyyy",
    "day": "m/dd/yyyy",
    "datetime": "dd/mm/yyyy hh:mm AM/PM",
}


def format_value(value: str | Column, style: str) -> Column:
    """Format a number or timestamp in a ``NUMBER_FORMATS`` style, in English regardless of locale.

    Numbers round half away from zero. The minus sign comes first and is omitted if the value
    rounds to zero.
    """
    value = as_column(value)
    match style:
        case "integer":
            return _format_number(value, places=0)
        case "numeric":
            return _format_number(value, places=2)
        case "percent":
            return concat((value * 100).cast("decimal(38,2)").cast("string"), lit("%"))
        case "dollar":
            return _format_number(value, places=2, symbol="$")
        case "dollar0":
            return _format_number(value, places=0, symbol="$")
        case "month":
            return date_format(value.cast("date"), "MMM yyyy")
        case "day":
            return date_format(value.cast("date"), "M/dd/yyyy")
        case "datetime":
            return concat(
                date_format(value.cast("date"), "dd/MM/yyyy "), _format_time_12h(value)
            )
    raise ValueError(
        f"unknown style {style!r}; choose one of {', '.join(NUMBER_FORMATS)}"
    )


def column_letters(number: str | Column) -> Column:
    """Convert a column number to spreadsheet letters: 1 is A, 26 is Z, 27 is AA, up to ZZZ."""
    remaining, letters = as_column(number), []
    for _ in range(3):
        letters.insert(
            0, when(remaining <= 0, "").otherwise(char(65 + (remaining - 1) % 26))
        )
        remaining = floor((remaining - 1) / 26)
    return concat(*letters)


def _format_number(number: Column, places: int, symbol: str = "") -> Column:
    rounded = F.round(number, places)
    prefix = when(rounded < 0, "-" + symbol).otherwise(symbol)
    return concat(prefix, format_number(F.abs(rounded), places))


def _format_time_12h(time: Column) -> Column:
    hour = (F.hour(time) + 11) % 12 + 1
    minute = F.minute(time)
    return concat(
        lpad(hour.cast("string"), 2, "0"),
        lit(":"),
        lpad(minute.cast("string"), 2, "0"),
        when(F.hour(time) < 12, " AM").otherwise(" PM"),
    )
