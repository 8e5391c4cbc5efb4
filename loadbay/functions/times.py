"""Parsing and formatting of UTC timestamps stored without a time zone (``timestamp_ntz``).

Spark's ``date_format`` and ``date_trunc`` convert these through the session time zone, which shifts
values in a daylight saving gap. The functions here are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    expr,
    format_string,
    hour,
    lit,
    minute,
    month,
    substring,
    substring_index,
    try_make_timestamp_ntz,
    when,
    year,
)

from loadbay.functions.columns import as_column
from loadbay.functions.text import replace_matches

# Default bounds for open-ended time ranges.
MIN_TIMESTAMP = datetime(1900, 1, 1)
MAX_TIMESTAMP = datetime(2999, 12, 31)

_SERVER_TIME_PATTERN = r"\A(?!0000)[0-9]{12}[0-5][0-9](\.[0-9]{1,6})?\z"
_EST_OFFSET = timedelta(hours=-5)


def at(time: datetime | Column) -> Column:
    """Create a ``timestamp_ntz`` literal. Timezone-aware datetimes are converted to UTC first."""
    if isinstance(time, Column):
        return time
    utc = time.replace(tzinfo=None) - (time.utcoffset() or timedelta())
    return lit(utc.isoformat(" ")).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Create an interval literal."""
    return expr(f"INTERVAL '{duration // timedelta(microseconds=1)}' MICROSECONDS")


def count_whole_intervals(duration: Column, unit: Column) -> Column:
    """Divide one interval by another, truncating towards zero."""
    return call_function("div", duration, unit)


def in_range(
    time: str | Column,
    after: datetime | Column = MIN_TIMESTAMP,
    until: datetime | Column = MAX_TIMESTAMP,
) -> Column:
    """Check ``after < time <= until``, so consecutive ranges have no gaps or overlaps."""
    return (as_column(time) > at(after)) & (as_column(time) <= at(until))


def parse_server_time(text: str | Column) -> Column:
    """Parse a ``yyyyMMddHHmmss[.ffffff]`` file server timestamp, returning null if invalid."""
    text = as_column(text)
    fields = [(1, 4), (5, 2), (7, 2), (9, 2), (11, 2)]
    components = [
        substring(text, start, width).try_cast("int") for start, width in fields
    ]
    seconds = substring(text, 13, 9).try_cast("decimal(8,6)")
    return when(
        text.rlike(_SERVER_TIME_PATTERN), try_make_timestamp_ntz(*components, seconds)
    )


def format_timestamp(time: str | Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(as_column(time).cast("string"), ".", 1)


def truncate_to_seconds(time: str | Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    time = as_column(time)
    second = interval(timedelta(seconds=1))
    elapsed = time.cast("timestamp_ntz") - at(datetime.min)
    return time - (elapsed - second * count_whole_intervals(elapsed, second))


def format_est_timestamp(time: str | Column) -> Column:
    """Format a UTC timestamp in Eastern Standard Time (fixed UTC-5, no daylight saving)."""
    return format_timestamp(as_column(time) + interval(_EST_OFFSET))


def strftime(time: Column, pattern: Column) -> Column:
    """Format a timestamp using a pattern that can vary per row.

    Supports the directives ``%Y %y %m %d %H %M %S %%``. All other text is left unchanged.
    """
    directives = {
        "Y": (year(time), 4),
        "y": (year(time) % 100, 2),
        "m": (month(time), 2),
        "d": (dayofmonth(time), 2),
        "H": (hour(time), 2),
        "M": (minute(time), 2),
        "S": (F.second(time), 2),
    }

    def format_directive(directive: Column) -> Column:
        text = when(directive == "%", "%")
        for code, (value, width) in directives.items():
            text = text.when(directive == code, format_string(f"%0{width}d", value))
        return text

    return replace_matches(
        pattern, f"%([%{''.join(directives)}])", format_directive, group=1
    )
