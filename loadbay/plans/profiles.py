"""Column profiling for report worksheets and length-limited database columns."""

from collections.abc import Callable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadbay.functions.display import column_letters
from loadbay.operators.profiling import (
    compute_column_widths,
    fit_audit,
    estimate_length_percentiles,
)
from loadbay.plans.desk import read_table

# Maximum lengths of the destination's Latin-1 columns, in code points.
DESTINATION_LENGTHS = {
    "postings": {"account_number": 10, "memo": 40},
    "account_versions": {"first_name": 20, "last_name": 20, "address": 40},
}
FREE_TEXT_COLUMNS = {
    "postings": ["memo"],
    "account_versions": ["first_name", "last_name", "address"],
}


def column_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute auto-fit column widths for each institution's postings worksheet."""
    columns = ["posting_id", "kind", "amount", "posted_at", "memo"]
    widths_df = compute_column_widths(
        read_table(spark, data_dir, "postings"), columns, ["institution_id"]
    )
    column_letter = column_letters("column_no").alias("column_letter")
    return widths_df.select(
        "institution_id",
        column_letter,
        "column_name",
        "longest",
        "longest_type",
        "width",
    )


COLUMN_WIDTH_PROFILE_SQL = """
    WITH rounded AS (
        SELECT *, (abs(amount) * 10000)::HUGEINT AS exact,
               exact // 100 + (exact % 100 > 50 OR exact % 200 = 150)::INT AS cents
        FROM postings),
    cells AS (
        SELECT institution_id, unnest(['A', 'B', 'C', 'D', 'E']) AS column_letter,
               unnest(['posting_id', 'kind', 'amount', 'posted_at', 'memo']) AS column_name,
               unnest(['number', 'text', 'number', 'date', 'text']) AS cell_type,
               unnest([length(posting_id::VARCHAR) + 1, length(kind),
                       (amount < 0 AND cents > 0)::INT + length((cents // 100)::VARCHAR)
                           + if(cents % 10 = 0, 3, 4),
                       if(posted_at IS NULL, 0, 10), length(memo)]) AS size
        FROM rounded),
    longest_cells AS (
        SELECT institution_id, column_letter, column_name,
               greatest(max(size), length(column_name))::INT AS longest,
               if(max(size) > length(column_name), cell_type, 'text') AS longest_type
        FROM cells GROUP BY institution_id, column_letter, column_name, cell_type)
    SELECT *, CASE WHEN longest_type = 'number' THEN longest * 3 // 2
                   WHEN longest_type = 'text' AND longest <= 15 THEN longest * 5 // 4
                   WHEN longest_type = 'text' AND longest > 25 THEN 25 ELSE longest END AS width
    FROM longest_cells
"""


def load_fit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the destination would truncate or fail to encode in a bulk load."""
    return _profile_tables(spark, data_dir, DESTINATION_LENGTHS, fit_audit)


LOAD_FIT_AUDIT_SQL = " UNION ALL ".join(
    rf"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS max_allowed,
           count(*) AS row_count, count(*) - count({column}) AS null_count,
           count(*) FILTER (length({column}) > {limit}) AS too_long_count,
           count(*) FILTER (regexp_matches({column}, '[^\x00-\xFF]')) AS not_latin1_count,
           max(length({column}))::INT AS longest
    FROM {table}
    """
    for table, limits in DESTINATION_LENGTHS.items()
    for column, limit in limits.items()
)


def approx_text_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate text length percentiles so that columns can be sized ignoring outliers."""
    return _profile_tables(
        spark,
        data_dir,
        FREE_TEXT_COLUMNS,
        lambda df, columns: estimate_length_percentiles(
            df, columns, percentiles=[50, 90, 99]
        ),
    )


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    columns_by_table: Mapping[str, Any],
    profile_fn: Callable[[DataFrame, Any], DataFrame],
) -> DataFrame:
    profile_dfs = []
    for table, columns in columns_by_table.items():
        profile_df = profile_fn(read_table(spark, data_dir, table), columns)
        profile_dfs.append(profile_df.select(lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profile_dfs)
