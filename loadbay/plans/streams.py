"""Structured Streaming versions of the load plans.

Each plan replays a full table in arrival order. The streaming query stops and restarts from its
checkpoint during the replay, which does not affect the result.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.crypto import EncryptionKey
from loadbay.jobs.file_load import FileLoader
from loadbay.jobs.lookup_load import SplitTables
from loadbay.operators.steps import Constant, Drop
from loadbay.plans.account_loads import account_steps
from loadbay.plans.desk import (
    ACCOUNT_HEADER,
    DAILY_AT_NOON,
    INSTITUTION_ID,
    LAYOUTS,
    SAMPLE_KEY,
    amount_total,
    current_version_lookup,
    read_table,
    window_end_sql,
    with_modified_at,
)
from loadbay.plans.drop_folders import create_account_drop_folder
from loadbay.plans.ledger import (
    PARTITION_BY_ID_RANGE,
    LEDGER_UPSERT_SQL,
    create_seeded_table,
)
from loadbay.plans.lookup_loads import LOOKUP_LOAD_SQL
from loadbay.sinks.table import Table
from loadbay.sources.records import HeaderRule
from loadbay.streaming import jobs
from loadbay.streaming.sources import run_backfill
from loadbay.workspace import new_folder, scratch_folder

RESTART_TIMES = (datetime(2020, 4, 20, 12), datetime(2020, 5, 10, 12))

_ACCOUNT_TARGET_SCHEMA = """
    file_id bigint, file_date date, account_number string, billing_cycle string, address string,
    balance string, institution_id bigint
"""
_TOTALS_TARGET_SCHEMA = """
    window_start timestamp_ntz, window_end timestamp_ntz, kind string, row_count bigint,
    amount_total decimal(38,4)
"""


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append records from incoming CSV files that have the expected header."""
    folder = new_folder(spark, "stream-csv")
    loader = FileLoader(
        layout=LAYOUTS["comma"],
        header=HeaderRule(ACCOUNT_HEADER, required=ACCOUNT_HEADER, ordered=True),
        steps=[
            *account_steps(),
            Constant("institution_id", INSTITUTION_ID),
            Drop(["first_name", "last_name"]),
        ],
        quarantine_path=f"{folder}/quarantine",
    )
    target = Table.create(spark, f"{folder}/accounts", _ACCOUNT_TARGET_SCHEMA)
    files_df = read_table(spark, data_dir, "account_files").where(
        col("layout") == "comma"
    )
    _replay_with_restarts(
        files_df,
        "file_date",
        partial(jobs.start_file_load, loader=loader, target=target),
    )
    return target.read()


def stream_drop_folder(
    spark: SparkSession, data_dir: str, key: EncryptionKey = SAMPLE_KEY
) -> DataFrame:
    """Land and import inbound files, including late arrivals, and return the arrival log."""
    workflow = create_account_drop_folder(spark, data_dir, key)
    inbound_df = with_modified_at(read_table(spark, data_dir, "inbound_files"))
    _replay_with_restarts(
        inbound_df, "arrived_at", partial(jobs.start_drop_folder, workflow=workflow)
    )
    return workflow.arrivals.read()


def stream_lookup_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each incoming posting's account and route it to the matched or unmatched table."""
    postings_df = read_table(spark, data_dir, "postings")
    lookup_columns = ["version_id", "billing_cycle"]
    lookup = current_version_lookup(
        read_table(spark, data_dir, "account_versions"), *lookup_columns
    )
    tables = SplitTables.create(
        new_folder(spark, "stream-lookup"), postings_df.schema, lookup
    )
    _replay_with_restarts(
        postings_df,
        "recorded_at",
        partial(jobs.start_lookup_split, lookup=lookup, tables=tables),
    )
    return tables.read().select(
        "target", "posting_id", "revision", "account_number", "amount", *lookup_columns
    )


STREAM_LOOKUP_SPLIT_SQL = f"SELECT * EXCLUDE last_name FROM ({LOOKUP_LOAD_SQL})"


def stream_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming postings into the ledger, keeping the highest revision of each."""
    ledger_df = read_table(spark, data_dir, "ledger_entries")
    target = create_seeded_table(ledger_df, "stream-upsert", PARTITION_BY_ID_RANGE)
    start_job = partial(
        jobs.start_upsert, target=target, keys=["posting_id"], version="revision"
    )
    _replay_with_restarts(
        read_table(spark, data_dir, "postings"), "recorded_at", start_job
    )
    return target.read().select(
        "posting_id", "revision", "status", "amount", "posted_at", "memo"
    )


STREAM_LEDGER_UPSERT_SQL = f"SELECT * EXCLUDE action FROM ({LEDGER_UPSERT_SQL})"


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain posting counts and totals per daily window and kind, including all late data."""
    target = Table.create(
        spark, new_folder(spark, "stream-totals"), _TOTALS_TARGET_SCHEMA
    )
    start_job = partial(
        jobs.start_window_totals,
        schedule=DAILY_AT_NOON,
        time="posted_at",
        group_by=["kind"],
        sums=[amount_total()],
        target=target,
    )
    postings_df = read_table(spark, data_dir, "postings")
    _replay_with_restarts(
        postings_df.select("recorded_at", "posted_at", "kind", "amount"),
        "recorded_at",
        start_job,
    )
    return target.read()


STREAM_WINDOW_COUNTS_SQL = f"""
    SELECT window_end - INTERVAL 1 DAY AS window_start, window_end, kind, count(*) AS row_count,
           sum(amount) AS amount_total
    FROM (SELECT *, {window_end_sql("posted_at")} AS window_end FROM postings)
    WHERE posted_at IS NOT NULL GROUP BY ALL
"""


def stream_new_names(
    spark: SparkSession, data_dir: str, mirror: str = "mirror_a"
) -> DataFrame:
    """Stream the origin's listings and emit one row per distinct file missing from the mirror."""
    listings_df = read_table(spark, data_dir, "site_listings")
    key_columns = ["folder", "file_name"]
    origin_df = listings_df.where(
        (col("site") == "origin") & (col("entry_type") == "file")
    )
    target = Table.like(
        origin_df.select(key_columns), new_folder(spark, "announcements")
    )
    mirror_df = listings_df.where(col("site") == mirror)
    _replay_with_restarts(
        origin_df,
        "listed_at",
        partial(jobs.start_new_keys, known=mirror_df, keys=key_columns, target=target),
    )
    return target.read()


STREAM_NEW_NAMES_SQL = """
    SELECT folder, file_name FROM site_listings WHERE site = 'origin' AND entry_type = 'file'
    EXCEPT SELECT folder, file_name FROM site_listings WHERE site = 'mirror_a'
"""


def _replay_with_restarts(
    df: DataFrame, arrival_column: str, start_job: Callable[..., StreamingQuery]
) -> None:
    config = jobs.StreamingConfig(new_folder(df.sparkSession, "progress"))
    with scratch_folder(df.sparkSession, "inbox") as input_folder:
        run_backfill(
            df,
            arrival_column,
            RESTART_TIMES,
            input_folder,
            partial(start_job, progress=config),
        )
