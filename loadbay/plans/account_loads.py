"""Plans that load account files into tables. Rejected files are quarantined with a reason."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, encode
from pyspark.sql.types import StructType

from loadbay.functions.text import UTF_16LE, strip
from loadbay.functions.times import interval
from loadbay.jobs.file_load import FileLoader
from loadbay.jobs.load import ReplacePartitions, Truncate
from loadbay.jobs.lookup_load import SplitTables
from loadbay.operators.asof import AsOfLookup
from loadbay.operators.steps import Compute, Constant, Drop, Filter, Rename, Step
from loadbay.plans.desk import (
    ACCOUNT_COLUMNS,
    ACCOUNT_HEADER,
    ANY_LAYOUT,
    INSTITUTION_ID,
    LAYOUTS,
    account_files,
    customer_name,
    read_table,
)
from loadbay.sinks.table import Table
from loadbay.sources.records import HeaderRule
from loadbay.sources.workbooks import Worksheet, Worksheets
from loadbay.workspace import new_folder

_RECORD_SCHEMA = """
    file_id bigint, record_no int, account_number string, billing_cycle string, first_name string,
    last_name string, address string, balance string, file_date date
"""
_CSV_TARGET_SCHEMA = """
    file_id bigint, record_no int, account_number string, billing_cycle string,
    institution_id bigint, customer_name string, address_hex string, balance string, file_date date
"""
_WORKBOOK_TARGET_SCHEMA = """
    file_id bigint, record_no int, account_number string, customer_name string,
    institution_id bigint, billing_cycle string, address string, balance string, file_date date
"""
_SHEETS_TARGET_SCHEMA = """
    file_id bigint, sheet_name string, row_no int, account_number string, balance string,
    credit_limit string, day_1 string
"""
_ACCOUNT_NUMBER_HEADER_RULE = HeaderRule(
    ACCOUNT_HEADER, required=["AccountNumber"], allow_unknown=True
)


def account_steps() -> list[Step]:
    """Return the common first steps: rename columns, trim account numbers and filter out blanks."""
    return [
        *_rename_steps(),
        Compute("account_number", strip("account_number")),
        Filter("has_number", col("account_number") != ""),
    ]


def csv_account_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the account table and load the CSV account files into it."""
    output_dir = new_folder(spark, "csv-load")
    loader = FileLoader(
        layout=LAYOUTS["comma"],
        header=HeaderRule(
            ACCOUNT_HEADER, ["AccountNumber", "FirstName", "LastName", "Address"]
        ),
        steps=[
            *account_steps(),
            Constant("institution_id", INSTITUTION_ID),
            Compute("customer_name", customer_name("first_name", "last_name")),
            Compute("address_hex", F.hex(encode("address", UTF_16LE))),
            Drop(["first_name", "last_name", "address"]),
        ],
        quarantine_path=f"{output_dir}/quarantine",
    )
    target = Table.create(spark, f"{output_dir}/accounts", _CSV_TARGET_SCHEMA)
    loader.load(account_files(spark, data_dir, "comma"), target, Truncate())
    return target.read()


def workbook_account_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the account table and load the first sheet of every account workbook into it."""
    output_dir = new_folder(spark, "workbook-load")
    loader = FileLoader(
        layout=LAYOUTS["workbook"],
        header=HeaderRule(ACCOUNT_HEADER, ["AccountNumber", "FirstName", "LastName"]),
        steps=[
            *account_steps(),
            Constant("institution_id", INSTITUTION_ID),
            Compute("customer_name", customer_name("first_name", "last_name")),
            Drop(["first_name", "last_name"]),
        ],
        quarantine_path=f"{output_dir}/quarantine",
    )
    target = Table.create(spark, f"{output_dir}/accounts", _WORKBOOK_TARGET_SCHEMA)
    loader.load(account_files(spark, data_dir, "workbook"), target, Truncate())
    return target.read()


def multi_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the target table and load the first, Daily and Limits sheets of every workbook."""
    output_dir = new_folder(spark, "sheets-load")
    column_mapping = {
        "AccountNumber": "account_number",
        "Balance": "balance",
        "CreditLimit": "credit_limit",
        "Day 1": "day_1",
    }
    sheets = [
        Worksheet(sheet=0, number_by_row=True),
        Worksheet(sheet="Daily", number_by_row=True),
        Worksheet(sheet="Limits", skip_rows=2, skip_footer=1, number_by_row=True),
    ]
    loader = FileLoader(
        layout=Worksheets(sheets),
        header=HeaderRule(
            list(column_mapping), required=["AccountNumber"], allow_unknown=True
        ),
        steps=[
            *(
                Rename(*names)
                for names in {**column_mapping, "record_no": "row_no"}.items()
            ),
            Compute("account_number", strip("account_number")),
            Filter("has_number", col("account_number") != ""),
        ],
        quarantine_path=f"{output_dir}/quarantine",
        log_path=f"{output_dir}/sheet_log",
    )
    target = Table.create(spark, f"{output_dir}/accounts", _SHEETS_TARGET_SCHEMA)
    loader.load(account_files(spark, data_dir, "workbook"), target, Truncate())
    return target.read()


def fixed_width_account_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fixed-width account files, overwriting the partitions for their file dates."""
    output_dir = new_folder(spark, "fixed-width-load")
    loader = FileLoader(
        layout=LAYOUTS["fixed"],
        header=HeaderRule(ACCOUNT_HEADER),
        steps=[*_rename_steps(), Filter("has_number", col("account_number") != "")],
        quarantine_path=f"{output_dir}/quarantine",
    )
    target = Table.create(
        spark, f"{output_dir}/accounts", _RECORD_SCHEMA, {"day": "file_date"}
    )
    loader.load(account_files(spark, data_dir, "fixed"), target, ReplacePartitions())
    return target.read()


def file_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all account files into one table and report rows read, written and filtered per file."""
    output_dir = new_folder(spark, "file-load-metrics")
    loader = FileLoader(
        layout=ANY_LAYOUT,
        header=_ACCOUNT_NUMBER_HEADER_RULE,
        steps=[*_rename_steps(), Filter("has_number", strip("account_number") != "")],
        quarantine_path=f"{output_dir}/quarantine",
        log_path=f"{output_dir}/file_log",
    )
    target = Table.create(spark, f"{output_dir}/accounts", _RECORD_SCHEMA)
    loader.load(account_files(spark, data_dir), target)

    written_counts = (
        target.read().groupBy("file_id").agg(count("*").alias("rows_written"))
    )
    file_log = Table.open(spark, loader.log_path).read()
    return (
        file_log.select("file_id", "layout", "status", "rows_read")
        .join(written_counts, "file_id", "left")
        .fillna({"rows_written": 0})
        .withColumn("rows_filtered", col("rows_read") - col("rows_written"))
    )


def file_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all account files into matched and unmatched tables, as of noon on each file date."""
    output_dir = new_folder(spark, "file-lookup-load")
    lookup = AsOfLookup(
        rows=read_table(spark, data_dir, "account_versions"),
        on=["account_number"],
        as_of=col("file_date").cast("timestamp_ntz") + interval(timedelta(hours=12)),
        valid_from="valid_from",
        columns=["version_id", "credit_limit"],
        order_by=[desc("version_id")],
    )
    loader = FileLoader(
        layout=ANY_LAYOUT,
        header=_ACCOUNT_NUMBER_HEADER_RULE,
        steps=account_steps(),
        quarantine_path=f"{output_dir}/quarantine",
    )
    tables = SplitTables.create(output_dir, StructType.fromDDL(_RECORD_SCHEMA), lookup)
    files = account_files(spark, data_dir)
    loader.load_through_lookup(files, lookup, tables.matched, tables.unmatched)
    return tables.read().select(
        "file_id", "record_no", "target", "account_number", "version_id", "credit_limit"
    )


def _rename_steps() -> list[Step]:
    return [
        Rename(source_name, target_name)
        for source_name, target_name in ACCOUNT_COLUMNS.items()
    ]
