"""Transformation plans: step chains, encoding, schema alignment, encryption and formatting."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, encode, lit, octet_length
from pyspark.sql.types import DateType, LongType, StructField, StructType

from loadbay.functions.crypto import EncryptionKey, seal_columns, decrypt_columns
from loadbay.functions.display import format_value
from loadbay.functions.text import (
    UTF_16LE,
    WHITE_SPACE,
    fits_latin1,
    sql_literal,
    strip,
    try_encode_latin1,
)
from loadbay.jobs.load import load
from loadbay.operators import schema
from loadbay.operators.steps import (
    Compute,
    Constant,
    Filter,
    Rename,
    RowFunction,
    apply_steps,
    steps_from_mapping,
    with_templated_steps,
)
from loadbay.plans.desk import (
    INSTITUTION_ID,
    LAST_NAME_LENGTH,
    SAMPLE_KEY,
    customer_name,
    read_table,
    utf16_hex_sql,
)
from loadbay.sinks.table import Table
from loadbay.workspace import new_folder

PII_COLUMNS = ("first_name", "last_name", "address")

_ACCOUNT_TARGET_SCHEMA = StructType(
    [
        schema.text_field("account_number", 10, required=True),
        StructField("version_id", LongType(), nullable=False),
        StructField("credit_limit", schema.MONEY),
        StructField("closed_on", DateType()),
        schema.text_field("address", 40),
        schema.text_field("last_name", 20),
    ]
)


def _strip_sql(expr: str) -> str:
    return f"trim({expr}, '{WHITE_SPACE}')"


def transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rename, constant, compute and filter steps to account versions without a shuffle."""
    steps = steps_from_mapping(
        {
            "RENAME:billing_cycle": "cycle_day",
            "loaded_for": INSTITUTION_ID,
            "account_number": strip("account_number"),
            "customer_name": customer_name("first_name", "last_name"),
            "address_hex": F.hex(encode("address", UTF_16LE)),
            "FILTER:has_number": col("account_number") != "",
        }
    )
    return apply_steps(read_table(spark, data_dir, "account_versions"), steps).select(
        "version_id",
        "account_number",
        "cycle_day",
        "loaded_for",
        "customer_name",
        "address_hex",
    )


TRANSFORM_CHAIN_SQL = f"""
    SELECT version_id, {_strip_sql("account_number")} AS account_number, billing_cycle AS cycle_day,
           1042 AS loaded_for,
           {_strip_sql("first_name")} || ' ' || {_strip_sql("last_name")}[:100] AS customer_name,
           {utf16_hex_sql("address")} AS address_hex
    FROM account_versions WHERE {_strip_sql("account_number")} <> ''
"""


def transform_templated(
    spark: SparkSession, data_dir: str, run_date: str = "2020-04-30"
) -> DataFrame:
    """Transform account versions, overriding or extending the base steps with per-run templates."""
    base_steps = [
        Rename("billing_cycle", "cycle_day"),
        Rename("branch", "branch_name"),
        Constant("source_tag", "manual"),
        Compute("batch_key", concat("source_tag", lit("-"), "account_number")),
        Constant("note", "upper(status)"),
        Filter("early_cycle", col("cycle_day") <= 15),
    ]
    templated_steps = [
        Constant("file_date", "{{ ds }}"),
        Constant("source_tag", "run_{{ ds }}"),
    ]
    merged_steps = with_templated_steps(base_steps, templated_steps, {"ds": run_date})
    return apply_steps(
        read_table(spark, data_dir, "account_versions"), merged_steps
    ).select("version_id", "cycle_day", "source_tag", "batch_key", "note", "file_date")


TRANSFORM_TEMPLATED_SQL = """
    SELECT version_id, billing_cycle AS cycle_day, 'run_2020-04-30' AS source_tag,
           'run_2020-04-30-' || account_number AS batch_key, 'upper(status)' AS note,
           '2020-04-30' AS file_date
    FROM account_versions WHERE billing_cycle <= 15
"""


def transform_user_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform account versions with steps defined as row-level Python functions."""

    def strip_or_empty(text: str | None) -> str:
        return (text or "").strip(WHITE_SPACE)

    def truncate_last_name(row: dict[str, Any]) -> str:
        return strip_or_empty(row["last_name"])[:LAST_NAME_LENGTH]

    def build_full_name(row: dict[str, Any]) -> str:
        return f"{strip_or_empty(row['first_name'])} {row['last_name']}"

    def is_valid_account(row: dict[str, Any]) -> bool:
        return (
            strip_or_empty(row["account_number"]) != "" and row["customer_name"] != " "
        )

    steps = [
        Compute("last_name", RowFunction(truncate_last_name)),
        Compute("customer_name", RowFunction(build_full_name)),
        Filter("usable", is_valid_account),
    ]
    versions_df = read_table(spark, data_dir, "account_versions")
    names_df = versions_df.select(
        "version_id", "account_number", "first_name", "last_name"
    )
    return apply_steps(names_df, steps).drop("first_name")


TRANSFORM_USER_FUNCTIONS_SQL = f"""
    SELECT version_id, account_number, surname AS last_name, customer_name FROM (
        SELECT *, coalesce({_strip_sql("last_name")}, '')[:100] AS surname,
               coalesce({_strip_sql("first_name")}, '') || ' ' || surname AS customer_name
        FROM account_versions)
    WHERE {_strip_sql("account_number")} <> '' AND customer_name <> ' '
"""


def encode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode addresses as UTF-16LE and Latin-1, flagging those Latin-1 cannot represent."""
    return read_table(spark, data_dir, "account_versions").select(
        "version_id",
        F.hex(encode("address", UTF_16LE)).alias("utf16_hex"),
        fits_latin1("address").alias("fits_latin1"),
        F.hex(try_encode_latin1("address")).alias("latin1_hex"),
    )


ENCODE_TEXT_SQL = rf"""
    SELECT version_id, {utf16_hex_sql("address")} AS utf16_hex,
           regexp_full_match(address, '[\x00-\xFF]*') AS fits_latin1,
           CASE WHEN address = '' THEN '' WHEN fits_latin1 THEN array_to_string(
               [printf('%02X', ord(c)) FOR c IN regexp_extract_all(address, '(?s).')], '')
           END AS latin1_hex
    FROM account_versions
"""


def sanitize_for_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize posting values for use as literals in an INSERT statement."""
    return schema.sanitize(read_table(spark, data_dir, "postings")).select(
        "posting_id",
        "revision",
        "fx_rate",
        "posted_at",
        sql_literal("memo").alias("memo_literal"),
    )


SANITIZE_FOR_LOAD_SQL = """
    SELECT posting_id, revision, if(isnan(fx_rate), NULL, fx_rate) AS fx_rate,
           date_trunc('second', posted_at) AS posted_at,
           coalesce('''' || replace(memo, '''', '''''') || '''', 'NULL') AS memo_literal
    FROM postings
"""


def align_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align account versions to the target's columns, order and length limits, then append them.

    Rows with null in a required column are quarantined.
    """
    folder = new_folder(spark, "align-to-schema")
    target = Table.create(spark, f"{folder}/accounts", _ACCOUNT_TARGET_SCHEMA)
    source_df = read_table(spark, data_dir, "account_versions").select(
        "version_id", "account_number", "last_name", "address", "credit_limit"
    )
    load(source_df, target, quarantine_path=f"{folder}/quarantine")
    return target.read()


ALIGN_TO_SCHEMA_SQL = """
    SELECT account_number[:10] AS account_number, version_id, credit_limit, NULL::DATE AS closed_on,
           address[:40] AS address, last_name[:20] AS last_name
    FROM account_versions WHERE account_number IS NOT NULL
"""


def encrypt_columns(
    spark: SparkSession, data_dir: str, key: EncryptionKey = SAMPLE_KEY
) -> DataFrame:
    """Write account versions with encrypted PII columns, then read them back and decrypt them."""
    encrypted_df = seal_columns(
        read_table(spark, data_dir, "account_versions"), PII_COLUMNS, key
    )
    table = Table.like(encrypted_df, new_folder(spark, "sealed-accounts"))
    table.append(encrypted_df)
    byte_sizes = [
        coalesce(octet_length(name), lit(0)).cast("bigint") for name in PII_COLUMNS
    ]
    stored_df = table.read().select(
        "version_id", *PII_COLUMNS, sum(byte_sizes).alias("sealed_size")
    )
    return decrypt_columns(stored_df, PII_COLUMNS, key)


ENCRYPT_COLUMNS_SQL = """
    SELECT version_id, first_name, last_name, address,
           coalesce(strlen(first_name) + 28, 0) + coalesce(strlen(last_name) + 28, 0)
           + coalesce(strlen(address) + 28, 0) AS sealed_size
    FROM account_versions
"""


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ledger entry's amount and timestamp using the eight named report styles."""
    styles_by_column = {
        "amount": ["integer", "numeric", "dollar", "dollar0", "percent"],
        "posted_at": ["month", "day", "datetime"],
    }
    formatted_columns = [
        format_value(column, style).alias(f"{style}_text")
        for column, styles in styles_by_column.items()
        for style in styles
    ]
    return read_table(spark, data_dir, "ledger_entries").select(
        "posting_id", *formatted_columns
    )


FORMAT_REPORT_SQL = """
    WITH parts AS (
        SELECT *, round(amount)::BIGINT AS units, (round(amount, 2) * 100)::BIGINT AS cents,
               if(units < 0, '-', '') AS units_sign, if(cents < 0, '-', '') AS cents_sign,
               format('{:,}', abs(units)) AS units_text,
               format('{:,}.{:02d}', abs(cents) // 100, abs(cents) % 100) AS cents_text
        FROM ledger_entries)
    SELECT posting_id, units_sign || units_text AS integer_text,
           cents_sign || cents_text AS numeric_text, cents_sign || '$' || cents_text AS dollar_text,
           units_sign || '$' || units_text AS dollar0_text,
           (amount * 100)::DECIMAL(38, 2) || '%' AS percent_text,
           strftime(posted_at, '%b %Y') AS month_text, strftime(posted_at, '%-m/%d/%Y') AS day_text,
           strftime(posted_at, '%d/%m/%Y %I:%M %p') AS datetime_text
    FROM parts
"""
