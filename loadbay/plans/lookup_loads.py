"""Load postings into matched and unmatched tables using the account lookup."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, decode, when
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from loadbay.functions.text import UTF_16LE, pad_with_zeros
from loadbay.functions.times import at
from loadbay.jobs.lookup_load import SplitTables, load_through_lookup, retry_unmatched
from loadbay.operators.schema import MONEY, text_field
from loadbay.plans.desk import (
    CURRENT_VERSIONS_SQL,
    current_version_lookup,
    read_table,
    utf16_hex_sql,
)
from loadbay.sinks.table import Table
from loadbay.workspace import new_folder

ACCOUNT_NUMBER_DIGITS = 10

_WIDE_TEXT_TARGET_SCHEMA = StructType(
    [
        StructField("posting_id", LongType(), nullable=False),
        StructField("revision", IntegerType(), nullable=False),
        text_field("account_number", encoding=UTF_16LE),
        StructField("institution_id", LongType()),
        StructField("amount", MONEY),
        StructField("version_id", LongType()),
        StructField("credit_limit", MONEY),
        text_field("branch", encoding=UTF_16LE),
        text_field("memo", 40, encoding=UTF_16LE),
        text_field("last_name", 20, encoding=UTF_16LE),
    ]
)


def lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load enriched postings that match an account into one table and the rest into another."""
    postings = read_table(spark, data_dir, "postings")
    columns = ["version_id", "billing_cycle", "last_name"]
    lookup = current_version_lookup(
        read_table(spark, data_dir, "account_versions"), *columns
    )
    tables = SplitTables.create(
        new_folder(spark, "lookup-load"), postings.schema, lookup
    )
    load_through_lookup(postings, lookup, tables.matched, tables.unmatched)
    return tables.read().select(
        "target", "posting_id", "revision", "account_number", "amount", *columns
    )


LOOKUP_LOAD_SQL = f"""
    SELECT if(v.version_id IS NULL, 'unmatched', 'matched') AS target,
           p.posting_id, p.revision, p.account_number, p.amount,
           v.version_id, v.billing_cycle, v.last_name
    FROM postings p LEFT JOIN ({CURRENT_VERSIONS_SQL}) v ON v.account_number = p.account_number
"""


def bulk_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings for open accounts, truncating text to fit and encoding it as UTF-16LE.

    Joins on account number and institution. Unmatched postings are dropped.
    """
    versions = read_table(spark, data_dir, "account_versions").where(
        col("status") == "open"
    )
    join_keys = ["account_number", "institution_id"]
    lookup = replace(
        current_version_lookup(versions, "version_id", "credit_limit", "last_name"),
        on=join_keys,
    )
    postings = read_table(spark, data_dir, "postings")
    source = postings.select("posting_id", "revision", "amount", "memo", *join_keys)
    target = Table.create(
        spark, new_folder(spark, "bulk-lookup-load"), _WIDE_TEXT_TARGET_SCHEMA
    )
    load_through_lookup(source, lookup, target)
    return target.read().select(
        "posting_id",
        "revision",
        "amount",
        "version_id",
        "credit_limit",
        decode("branch", UTF_16LE).alias("branch"),
        F.hex("memo").alias("memo_hex"),
        F.hex("last_name").alias("last_name_hex"),
    )


BULK_LOOKUP_LOAD_SQL = f"""
    WITH current AS (
        SELECT * FROM account_versions WHERE status = 'open'
        QUALIFY row_number() OVER (PARTITION BY account_number, institution_id
            ORDER BY valid_from DESC NULLS LAST, version_id DESC) = 1)
    SELECT posting_id, revision, amount, version_id, credit_limit, NULL::VARCHAR AS branch,
           {utf16_hex_sql("memo[:40]")} AS memo_hex,
           {utf16_hex_sql("last_name[:20]")} AS last_name_hex
    FROM postings JOIN current USING (account_number, institution_id)
"""


def no_match_retry(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2020, 4, 1)
) -> DataFrame:
    """Load postings with a stale lookup, then retry unmatched rows with normalized account numbers.

    The initial load uses only versions with ``valid_from`` before ``cutoff``. The retry uses all
    versions and restores missing leading zeros. Returns the outcome of every retried row.
    """
    postings = read_table(spark, data_dir, "postings")
    versions = read_table(spark, data_dir, "account_versions")
    stale_lookup = current_version_lookup(
        versions.where(col("valid_from") < at(cutoff)), "version_id"
    )
    tables = SplitTables.create(
        new_folder(spark, "no-match-retry"), postings.schema, stale_lookup
    )
    load_through_lookup(postings, stale_lookup, tables.matched, tables.unmatched)

    fresh_lookup = replace(
        stale_lookup, rows=versions, on={"clean_number": "account_number"}
    )
    normalized_keys = {
        "clean_number": pad_with_zeros("account_number", ACCOUNT_NUMBER_DIGITS)
    }
    return retry_unmatched(
        tables, fresh_lookup, normalized_keys, attempt="cleaned-numbers"
    ).select(
        "posting_id",
        "revision",
        "account_number",
        "clean_number",
        "version_id",
        when(col("matched"), "recovered").otherwise("unmatched").alias("outcome"),
    )


NO_MATCH_RETRY_SQL = f"""
    WITH misses AS (
        SELECT posting_id, revision, account_number, nullif(trim(account_number, ' '), '') AS bare,
               if(length(bare) < 10, lpad(bare, 10, '0'), bare) AS clean_number
        FROM postings p WHERE NOT EXISTS (
            FROM account_versions v
            WHERE v.account_number = p.account_number AND v.valid_from < '2020-04-01'))
    SELECT m.posting_id, m.revision, m.account_number, m.clean_number, v.version_id,
           if(v.version_id IS NULL, 'unmatched', 'recovered') AS outcome
    FROM misses m LEFT JOIN ({CURRENT_VERSIONS_SQL}) v ON v.account_number = m.clean_number
"""
