"""Profile columns before writing them to a report sheet or a table with length limits.

Each profile uses one scan and a single aggregation, regardless of the number of columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from loadbay.functions.columns import as_column, quote_columns
from loadbay.functions.text import fits_latin1

# Auto-fit settings for sheet columns: the fixed date length, the padding factors for numbers and
# short text, the length threshold for short text, and the maximum text width.
DATE_LENGTH = 10
NUMBER_FACTOR = 1.5
SHORT_TEXT_FACTOR = 1.25
SHORT_TEXT_LENGTH = 15
MAX_TEXT_WIDTH = 25


def compute_column_widths(
    rows: DataFrame, columns: Sequence[str], sheet_by: Sequence[str]
) -> DataFrame:
    """Compute each column's width per sheet from its longest cell, including the header.

    Returns the ``sheet_by`` columns, ``column_no`` (one-based), ``column_name``, ``longest``,
    ``longest_type`` ('text', 'number' or 'date'; the header is text and wins ties) and ``width``.
    """
    metrics = []
    for column_no, name in enumerate(columns, start=1):
        cell_type, length = _cell_kind_and_length(
            as_column(name), rows.schema[name].dataType
        )
        metrics.append(
            struct(
                lit(column_no).alias("column_no"),
                lit(name).alias("column_name"),
                greatest(F.max(length), lit(len(name))).alias("longest"),
                when(F.max(length) > len(name), cell_type)
                .otherwise("text")
                .alias("longest_type"),
            )
        )
    max_length = col("longest")
    cell_type = col("longest_type")
    width = (
        when(cell_type == "number", floor(max_length * NUMBER_FACTOR))
        .when(cell_type == "date", max_length)
        .when(max_length <= SHORT_TEXT_LENGTH, floor(max_length * SHORT_TEXT_FACTOR))
        .otherwise(least(max_length, lit(MAX_TEXT_WIDTH)))
    )
    return _aggregate_and_unpivot(rows, metrics, sheet_by).withColumn(
        "width", width.cast("int")
    )


def fit_audit(rows: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Count the values per column that a length-limited Latin-1 column would truncate or reject."""
    metrics = [
        struct(
            lit(name).alias("column_name"),
            lit(limit).alias("max_allowed"),
            count("*").alias("row_count"),
            count_if(as_column(name).isNull()).alias("null_count"),
            count_if(F.length(as_column(name)) > limit).alias("too_long_count"),
            count_if(~fits_latin1(name)).alias("not_latin1_count"),
            F.max(F.length(as_column(name))).alias("longest"),
        )
        for name, limit in max_lengths.items()
    ]
    return _aggregate_and_unpivot(rows, metrics)


def estimate_length_percentiles(
    rows: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate string length percentiles, with a relative rank error of at most ``1 / accuracy``.

    Returns ``column_name``, ``percentile``, ``value_count`` (exact) and ``width``.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    metrics = [
        struct(
            lit(name).alias("column_name"),
            lit(percentile).alias("percentile"),
            count(as_column(name)).alias("value_count"),
            percentile_approx(F.length(as_column(name)), quantiles, accuracy)[
                index
            ].alias("width"),
        )
        for name in columns
        for index, percentile in enumerate(percentiles)
    ]
    return _aggregate_and_unpivot(rows, metrics)


def _aggregate_and_unpivot(
    rows: DataFrame, metrics: Sequence[Column], group_by: Sequence[str] = ()
) -> DataFrame:
    group_columns = quote_columns(group_by)
    aggregated_df = rows.groupBy(*group_columns).agg(array(*metrics).alias("_measures"))
    return aggregated_df.select(*group_columns, inline("_measures"))


def _cell_kind_and_length(value: Column, data_type: DataType) -> tuple[str, Column]:
    """Return a cell's type and display length.

    Numbers get one extra character, and fractional numbers use one or two decimal places.
    """
    if isinstance(data_type, IntegralType):
        return "number", F.length(value.cast("string")) + 1
    if isinstance(data_type, FractionalType):
        text = bround(value, 2).try_cast("decimal(38,2)").cast("string")
        return "number", F.length(text) - text.endswith("0").cast("int") + 1
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return "date", when(value.isNotNull(), DATE_LENGTH)
    return "text", F.length(value.cast("string"))
