"""Plans that read and validate account files of each layout, quarantining invalid files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode, isnull, lit, size, when
from pyspark.sql.types import StructType

from loadbay.functions.text import fingerprint
from loadbay.operators.listings import find_duplicate_files
from loadbay.plans.desk import (
    ACCOUNT_COLUMNS,
    ANY_LAYOUT,
    LAYOUTS,
    account_files,
    read_table,
)
from loadbay.sinks.table import quarantine
from loadbay.sources.records import (
    HeaderRule,
    Layout,
    cast_records,
    explode_records,
    has_large_files,
    parse_files,
    clear_valid_file_content,
)
from loadbay.sources.workbooks import Worksheet, open_workbooks, explode_sheet_cells
from loadbay.workspace import new_folder, stage

_ACCOUNT_TARGET_SCHEMA = """
    AccountNumber string NOT NULL, Billingcycle string, FirstName string NOT NULL,
    LastName string NOT NULL, Address string NOT NULL, Balance string
"""
_LIMIT_COLUMNS = {
    "AccountNumber": "account_number",
    "CreditLimit": "credit_limit",
    "Note": "note",
}
_COLUMN_TYPES = {
    "AccountNumber": "string",
    "Billingcycle": "int",
    "Balance": "decimal(19,4)",
}


def read_banner_files(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUTS["pipe"]
) -> DataFrame:
    """Read the Latin-1, pipe-delimited account files, which have a banner and a trailer."""
    parsed_df = parse_files(_read_file_contents(spark, data_dir, "pipe"), layout)
    return _extract_valid_records(
        parsed_df, layout, ACCOUNT_COLUMNS, new_folder(spark, "pipe-files")
    )


def read_headerless_files(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUTS["tab"]
) -> DataFrame:
    """Read the tab-delimited account files, which have no header or quoting."""
    parsed_df = parse_files(_read_file_contents(spark, data_dir, "tab"), layout)
    return _extract_valid_records(
        parsed_df, layout, ACCOUNT_COLUMNS, new_folder(spark, "tab-files")
    )


def read_typed_columns(
    spark: SparkSession, data_dir: str, column_types: Mapping[str, str] = _COLUMN_TYPES
) -> DataFrame:
    """Read the CSV account files, cast their columns, and count cast failures per record.

    Raw values that fail to cast are written to a quarantine table.
    """
    folder = new_folder(spark, "typed-columns")
    rule = HeaderRule(
        list(column_types), required=list(column_types), allow_unknown=True
    )
    parsed_df = rule.apply(
        parse_files(_read_file_contents(spark, data_dir, "comma"), LAYOUTS["comma"])
    )
    column_map = {name: ACCOUNT_COLUMNS.get(name, name) for name in column_types}
    records_df = _extract_valid_records(parsed_df, LAYOUTS["comma"], column_map, folder)
    typed_df = cast_records(
        records_df, {column_map[name]: dtype for name, dtype in column_types.items()}
    )
    bad_cells_df = typed_df.select(
        "file_id", "record_no", explode("bad_cells").alias("column", "text")
    )
    quarantine(
        bad_cells_df.withColumn("reason", lit("does not convert")),
        f"{folder}/bad_cells",
    )
    return typed_df.withColumn("bad_cells", size("bad_cells"))


def read_all_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every non-empty cell and its cell reference from all sheets of the account workbooks."""
    workbooks_df = open_workbooks(_read_file_contents(spark, data_dir, "workbook"))
    return explode_sheet_cells(
        _quarantine_invalid_files(workbooks_df, new_folder(spark, "all-sheets"))
    )


def read_named_sheet(
    spark: SparkSession,
    data_dir: str,
    sheet: str = "Limits",
    skip_rows: int = 2,
    skip_footer: int = 1,
) -> DataFrame:
    """Read the credit limits sheet of each account workbook, skipping the title and total rows."""
    layout = Worksheet(
        sheet=sheet,
        skip_rows=skip_rows,
        skip_footer=skip_footer,
        check_shape=False,
        number_by_row=True,
    )
    parsed_df = parse_files(_read_file_contents(spark, data_dir, "workbook"), layout)
    records_df = _extract_valid_records(
        parsed_df, layout, _LIMIT_COLUMNS, new_folder(spark, "named-sheet")
    )
    return records_df.withColumnRenamed("record_no", "row_no")


def header_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate account file headers against the target schema before loading."""
    rule = HeaderRule.from_schema(StructType.fromDDL(_ACCOUNT_TARGET_SCHEMA))
    parsed_df = parse_files(
        account_files(spark, data_dir, "comma", "pipe", "workbook"), ANY_LAYOUT
    )
    is_parsed = isnull("error")
    return parsed_df.select(
        "file_id",
        "layout",
        when(is_parsed, array_join(rule.unknown_columns(), ",")).alias(
            "unknown_columns"
        ),
        when(is_parsed, array_join(rule.missing_columns(), ",")).alias(
            "missing_columns"
        ),
        rule.verdict().alias("verdict"),
    )


def repeated_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicates of earlier account files, which would be loaded twice."""
    files_df = read_table(spark, data_dir, "account_files")
    hashes_df = files_df.select("file_id", "file_name", *fingerprint())
    return find_duplicate_files(stage(hashes_df, new_folder(spark, "file-hashes")))


REPEATED_FILE_AUDIT_SQL = """
    SELECT file_id, file_name, octet_length(content) AS size_bytes, sha256(content) AS sha256,
           min(file_id) OVER same AS first_file_id, count(*) OVER same AS copies
    FROM account_files WINDOW same AS (PARTITION BY content) QUALIFY file_id > first_file_id
"""


def _read_file_contents(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    return account_files(spark, data_dir, layout).select("file_id", "content")


def _extract_valid_records(
    parsed_df: DataFrame, layout: Layout, column_map: Mapping[str, str], folder: str
) -> DataFrame:
    valid_df = _quarantine_invalid_files(parsed_df, folder)
    return explode_records(valid_df, layout, column_map, has_large_files(valid_df))


def _quarantine_invalid_files(parsed_df: DataFrame, folder: str) -> DataFrame:
    """Stage the files so parsing runs once, quarantine invalid files, and return the valid ones."""
    staged_df = stage(clear_valid_file_content(parsed_df), folder)
    invalid_df = staged_df.dropna(subset="error").select(
        "file_id", "content", col("error").alias("reason")
    )
    quarantine(invalid_df, f"{folder}/quarantine")
    return staged_df.where(isnull("error"))
