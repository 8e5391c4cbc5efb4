"""Reconcile the rows saved in a destination against their source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, lit, struct, when

from loadbay.errors import RowCountMismatchError
from loadbay.functions.columns import as_column, quote_columns
from loadbay.operators.ranking import first_per_key


def require_equal_counts(expected_count: int, saved_count: int, label: object) -> None:
    """Raise :class:`RowCountMismatchError`, reporting both counts, if they differ."""
    if expected_count != saved_count:
        raise RowCountMismatchError(
            f"{label}: {expected_count} rows expected, but {saved_count} rows saved"
        )


def reconcile(
    expected_df: DataFrame,
    saved_df: DataFrame,
    group_by: Sequence[str | Column],
    amount_column: str,
    strict: bool = False,
) -> DataFrame:
    """Compare row counts and amount totals for every group present on either side.

    Returns the groups with ``expected_rows``, ``saved_rows``, ``amount_gap`` (saved minus
    expected) and ``ok``, which is true if the counts match. The two sides are unioned and
    aggregated rather than outer-joined, so null group keys match without special handling.

    Raises:
        RowCountMismatchError: If ``strict`` is set and the counts of any group differ.
    """
    group_columns = quote_columns(group_by)
    group_names = expected_df.select(group_columns).columns

    def prepare_side(df: DataFrame, is_saved: bool) -> DataFrame:
        signed_amount = (
            as_column(amount_column) if is_saved else -as_column(amount_column)
        )
        return df.select(
            *group_columns,
            lit(is_saved).alias("_saved"),
            signed_amount.alias("_amount"),
        )

    result = (
        prepare_side(expected_df, is_saved=False)
        .unionByName(prepare_side(saved_df, is_saved=True))
        .groupBy(*quote_columns(group_names))
        .agg(
            count_if(~col("_saved")).alias("expected_rows"),
            count_if("_saved").alias("saved_rows"),
            coalesce(F.sum("_amount"), lit(0)).alias("amount_gap"),
        )
        .withColumn("ok", col("expected_rows") == col("saved_rows"))
    )
    if strict and (mismatch := result.where(~col("ok")).first()):
        group_label = ", ".join(f"{name}={mismatch[name]}" for name in group_names)
        require_equal_counts(
            mismatch["expected_rows"], mismatch["saved_rows"], group_label
        )
    return result


def find_drifted_rows(
    source_df: DataFrame, saved_df: DataFrame, key: str, version: str
) -> DataFrame:
    """Find the keys whose saved row differs from the latest version in the source.

    Returns the key, ``source_version``, ``saved_version`` and ``problem``: 'missing', 'orphaned'
    (the key is not in the source), 'stale', 'ahead', or 'edited' (same version but different
    values, in the columns listed in ``changed_columns``). ``saved_df`` must have one row per key.
    """
    common_columns = [name for name in source_df.columns if name in saved_df.columns]
    row_struct = struct(*quote_columns(common_columns))
    latest_df = first_per_key(source_df, [key], [as_column(version).desc()])
    joined_df = latest_df.select(as_column(key), row_struct.alias("_due")).join(
        saved_df.select(as_column(key), row_struct.alias("_held")), key, "full"
    )
    source_row = col("_due")
    saved_row = col("_held")
    drift_type = (
        when(saved_row.isNull(), "missing")
        .when(source_row.isNull(), "orphaned")
        .when(saved_row[version] < source_row[version], "stale")
        .when(saved_row[version] > source_row[version], "ahead")
        .otherwise("edited")
    )
    changed_columns = [
        when(~source_row[name].eqNullSafe(saved_row[name]), name)
        for name in common_columns
    ]
    return joined_df.where(~source_row.eqNullSafe(saved_row)).select(
        as_column(key),
        source_row[version].alias("source_version"),
        saved_row[version].alias("saved_version"),
        drift_type.alias("problem"),
        when(drift_type == "edited", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )
