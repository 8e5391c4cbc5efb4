"""Export the desk tables to delimited files and Excel workbooks."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    get,
    isnull,
    length,
    lit,
    nullif,
    size,
    trunc,
)
from pyspark.sql.types import StringType, StructField, StructType

from loadbay.functions.paths import join_path
from loadbay.plans.desk import account_files, amount_total, read_table
from loadbay.sinks.delimited import DatedFolders, export_query
from loadbay.sinks.files import write_files
from loadbay.sinks.reports import PlacedTable, write_reports
from loadbay.sinks.table import quarantine
from loadbay.sinks.workbooks import append_tab, write_workbooks
from loadbay.sources.large_text import read_delimited
from loadbay.sources.query import Query
from loadbay.sources.workbooks import read_stored_sheet_rows
from loadbay.workspace import cached, new_folder

_EXPORTED_COLUMNS = (
    "posting_id",
    "revision",
    "account_number",
    "amount",
    "posted_at",
    "memo",
)


def csv_export(spark: SparkSession, data_dir: str, separator: str = ",") -> DataFrame:
    """Export postings to delimited files and read them back with all columns as strings."""
    folder = f"{new_folder(spark, 'csv-export')}/postings"
    query = Query(
        f"SELECT {', '.join(_EXPORTED_COLUMNS)} FROM {{postings}}",
        tables={"postings": read_table(spark, data_dir, "postings")},
    )
    export_query(spark, query, folder, separator)
    string_schema = StructType(
        [StructField(name, StringType()) for name in _EXPORTED_COLUMNS]
    )
    return read_delimited(spark, folder, string_schema, separator)


CSV_EXPORT_SQL = """
    SELECT posting_id::VARCHAR AS posting_id, revision::VARCHAR AS revision,
           coalesce(account_number, '') AS account_number, coalesce(amount::VARCHAR, '') AS amount,
           coalesce(strftime(posted_at, '%Y-%m-%d %H:%M:%S.%f'), '') AS posted_at,
           coalesce(memo, '') AS memo
    FROM postings
"""


def land_by_date(
    spark: SparkSession, data_dir: str, corrected_day: date = date(2020, 4, 30)
) -> DataFrame:
    """Write postings partitioned by arrival date, then overwrite one date with only posted rows.

    Returns per-folder totals computed from the written files.
    """
    postings = read_table(spark, data_dir, "postings")
    folders = DatedFolders(
        spark, new_folder(spark, "landing"), "postings/<type>/date=<date>"
    )
    folders.land(postings, by="recorded_at")
    predicate = (col("recorded_at").cast("date") == corrected_day) & (
        col("status") == "posted"
    )
    folders.replace_date(postings.where(predicate), corrected_day)
    by_folder = folders.read(postings.schema).groupBy("folder")
    memo_length = F.sum(length("memo")).alias("memo_length")
    return by_folder.agg(count("*").alias("row_count"), amount_total(), memo_length)


LAND_BY_DATE_SQL = """
    SELECT 'postings/csv/date=' || recorded_at::DATE AS folder, count(*) AS row_count,
           sum(amount) AS amount_total, coalesce(sum(length(memo)), 0)::BIGINT AS memo_length
    FROM postings WHERE recorded_at::DATE <> '2020-04-30' OR status = 'posted' GROUP BY ALL
"""


def workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export account versions to one workbook per institution and read the rows back."""
    folder = new_folder(spark, "workbook-export")
    columns = ["version_id", "account_number", "last_name", "billing_cycle"]
    versions = read_table(spark, data_dir, "account_versions")
    export_df = versions.select(_workbook_name("accounts"), *columns)
    export = write_workbooks(
        export_df,
        "workbook",
        ["version_id"],
        f"{folder}/workbooks",
        f"{folder}/manifest",
    )
    cells = [
        coalesce(get("cells", i), lit("")).alias(name) for i, name in enumerate(columns)
    ]
    return (
        read_stored_sheet_rows(export.manifest)
        .where(col("row_no") > 1)
        .select(
            cells[0].cast("bigint").alias("version_id"),
            col("archive").alias("workbook_name"),
            "sheet_name",
            "row_no",
            *cells[1:],
        )
    )


WORKBOOK_EXPORT_SQL = """
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY institution_id ORDER BY version_id) - 1 AS place
        FROM account_versions)
    SELECT version_id,
           'accounts_' || coalesce(institution_id::VARCHAR, 'none') || '.xlsx' AS workbook_name,
           'Sheet' || (place // 1048575 + 1) AS sheet_name, (place % 1048575 + 2)::INT AS row_no,
           coalesce(account_number, '') AS account_number, coalesce(last_name, '') AS last_name,
           coalesce(billing_cycle::VARCHAR, '') AS billing_cycle
    FROM numbered
"""


def workbook_append_tab(
    spark: SparkSession, data_dir: str, sheet_name: str = "Summary"
) -> DataFrame:
    """Append a sheet of posting counts by kind to every account workbook.

    Returns the non-empty cell count and total text length of each written sheet.
    """
    folder = new_folder(spark, "append-tab")
    postings = read_table(spark, data_dir, "postings").where(col("kind") != "")
    summary = (
        postings.groupBy("kind").agg(count("*").alias("row_count")).orderBy("kind")
    )
    workbooks = account_files(spark, data_dir, "workbook")
    with cached(
        append_tab(workbooks, summary, sheet_name, f"{folder}/summary")
    ) as results:
        failed_df = results.dropna(subset="error").withColumnRenamed("error", "reason")
        quarantine(failed_df, f"{folder}/quarantine")
        key = join_path("file_id", "file_name")
        valid_df = results.where(isnull("error"))
        manifest = write_files(
            valid_df,
            f"{folder}/workbooks",
            key,
            f"{folder}/manifest",
            f"{folder}/unstorable",
        )
    return _summarize_sheets(manifest.select("file_id", "path"), "file_id").drop(
        "row_count"
    )


def styled_report_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a formatted postings report workbook for each institution.

    The Overview sheet shows totals by kind and by month side by side, and the Days sheet has one
    row per day. Returns the non-empty row and cell counts and total text length of each sheet.
    """
    folder = new_folder(spark, "reports")
    day = col("posted_at").cast("date").alias("day")
    kind = coalesce(nullif("kind", lit("")), lit("(none)")).alias("kind")
    totals = (
        read_table(spark, data_dir, "postings")
        .groupBy(_workbook_name("report"), day, kind)
        .agg(
            count("*").alias("rows"),
            amount_total(),
            F.max("recorded_at").alias("latest"),
        )
    )
    with cached(totals):
        manifest = write_reports(
            _build_report_tables(totals), f"{folder}/workbooks", f"{folder}/manifest"
        )
    workbooks = manifest.select(col("archive").alias("workbook_name"), "path")
    return _summarize_sheets(workbooks, "workbook_name")


def _build_report_tables(totals: DataFrame) -> list[PlacedTable]:
    """Build the report tables and their layout from totals by workbook, day and kind."""
    measures = [F.sum("rows").alias("Postings"), F.sum("amount_total").alias("Amount")]
    formats = {"Postings": "integer", "Amount": "dollar"}
    share = col("Postings") / F.sum("Postings").over(Window.partitionBy("workbook"))
    by_kind = totals.groupBy("workbook", col("kind").alias("Kind")).agg(*measures)
    by_month = totals.groupBy("workbook", trunc("day", "month").alias("Month")).agg(
        *measures
    )
    by_day = totals.groupBy("workbook", col("day").alias("Day")).agg(
        *measures, F.max("latest").alias("Last arrival")
    )
    return [
        PlacedTable(
            rows=by_kind.withColumn("Share", share),
            order_by=[-col("Postings"), "Kind"],
            sheet="Overview",
            top=2,
            left=2,
            formats={**formats, "Share": "percent"},
            row_fills={"fee": "Orange2", "refund": "Green2"},
            widths={"Share": 9},
        ),
        PlacedTable(
            rows=by_month,
            order_by=["Month"],
            sheet="Overview",
            top=2,
            left=7,
            formats={**formats, "Month": "month", "Amount": "dollar0"},
            fills={"Amount": "Blue3"},
        ),
        PlacedTable(
            rows=by_day,
            order_by=["Day"],
            sheet="Days",
            row_labels=False,
            full_border=True,
            formats={
                **formats,
                "Day": "day",
                "Amount": "numeric",
                "Last arrival": "datetime",
            },
            widths={"Last arrival": 21},
        ),
    ]


def _workbook_name(prefix: str) -> Column:
    institution = coalesce(col("institution_id").cast("string"), lit("none"))
    return concat(lit(f"{prefix}_"), institution, lit(".xlsx")).alias("workbook")


def _summarize_sheets(workbooks: DataFrame, key: str) -> DataFrame:
    """Return the non-empty row and cell counts and total text length of each stored sheet."""
    cells = coalesce("cells", array())
    return (
        read_stored_sheet_rows(workbooks)
        .groupBy(key, "sheet_index", "sheet_name")
        .agg(
            count("row_no").alias("row_count"),
            F.sum(size(array_remove(cells, ""))).alias("cell_count"),
            F.sum(length(array_join(cells, ""))).alias("text_length"),
        )
    )
