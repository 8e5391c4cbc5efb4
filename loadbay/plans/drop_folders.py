"""Drop-folder ingestion plans: routing, scheduled runs, backfills and audits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadbay.functions.crypto import EncryptionKey
from loadbay.jobs.catch_up import CatchUpJob
from loadbay.jobs.drop_folder import DropFolder
from loadbay.operators import routing
from loadbay.operators.schedule import missed_entries
from loadbay.plans.desk import (
    ACCOUNT_COLUMNS,
    DAILY_AT_NOON,
    LAYOUTS,
    MODIFIED_AT_SQL,
    SAMPLE_KEY,
    read_table,
    window_end_sql,
    with_modified_at,
)
from loadbay.tasks import ensure_min_partitions
from loadbay.workspace import new_folder


def create_account_drop_folder(
    spark: SparkSession, data_dir: str, key: EncryptionKey
) -> DropFolder:
    """Create the account drop-folder workflow in a new, empty root directory."""
    return DropFolder(
        specs=read_table(spark, data_dir, "file_specs"),
        schedule=DAILY_AT_NOON,
        root=new_folder(spark, "drop-folder"),
        columns=ACCOUNT_COLUMNS,
        layout=LAYOUTS["comma"],
        key=key,
    )


def drop_folder_ingest(
    spark: SparkSession, data_dir: str, key: EncryptionKey = SAMPLE_KEY
) -> DataFrame:
    """Route, unzip, decrypt, land and import all inbound files, and return the imported records."""
    workflow = create_account_drop_folder(spark, data_dir, key)
    workflow.run(ensure_min_partitions(_entries(spark, data_dir)))
    record_no = col("record_no").cast("int")
    return workflow.records.read().select(
        "spec_id", "file_date", "landed_name", record_no, *ACCOUNT_COLUMNS.values()
    )


def drop_folder_landing(
    spark: SparkSession, data_dir: str, key: EncryptionKey = SAMPLE_KEY
) -> DataFrame:
    """Unpack and land all inbound files under dated object keys, and return the landed objects."""
    workflow = create_account_drop_folder(spark, data_dir, key)
    workflow.land(ensure_min_partitions(_entries(spark, data_dir)))
    return workflow.landed_objects().select(
        "spec_id", "object_key", "file_id", "size_bytes", "sha256"
    )


def drop_folder_daily_run(
    spark: SparkSession,
    data_dir: str,
    execution_date: datetime = datetime(2020, 4, 30, 12),
    key: EncryptionKey = SAMPLE_KEY,
) -> DataFrame:
    """Run one scheduled window and report what each spec matched, landed and imported."""
    workflow = create_account_drop_folder(spark, data_dir, key)
    return workflow.run_window(_entries(spark, data_dir), execution_date)


def route_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inbound file with the specs it is routed to, including unrouted files."""
    routed = routing.route(
        _entries(spark, data_dir), read_table(spark, data_dir, "file_specs")
    )
    return routed.select("file_id", "spec", "feed", "file_name", "route").fillna(
        {"spec": ""}
    )


# DuckDB has no regex lookahead, so ^(?!a)b is evaluated as "matches ^b but not ^a".
_ROUTES_SQL = rf"""
    WITH files AS (
        SELECT file_id, feed, file_name, arrived_at, octet_length(content) AS size_bytes,
               {MODIFIED_AT_SQL} AS modified_at, {window_end_sql("modified_at")} AS window_end
        FROM inbound_files WHERE entry_type = 'file'),
    patterns AS (
        SELECT spec_id, feed, regexp_replace(search_expr, '^\^\(\?![^)]*\)', '^') AS wanted,
               '^' || nullif(regexp_extract(search_expr, '^\^\(\?!([^)]*)\)', 1), '') AS unwanted
        FROM file_specs),
    matches AS (
        SELECT file_id, spec_id, 'pattern' AS route FROM files JOIN patterns USING (feed)
        WHERE regexp_matches(file_name, wanted)
          AND regexp_matches(file_name, unwanted) IS NOT TRUE),
    routes AS (
        FROM matches UNION ALL
        SELECT file_id, spec_id, 'misc' FROM files JOIN file_specs USING (feed)
        WHERE search_expr IS NULL AND file_id NOT IN (SELECT file_id FROM matches))
"""

ROUTE_BY_SPEC_SQL = f"""
    {_ROUTES_SQL}
    SELECT file_id, coalesce(spec, '') AS spec, files.feed, file_name,
           coalesce(route, 'unrouted') AS route
    FROM files LEFT JOIN routes USING (file_id) LEFT JOIN file_specs USING (spec_id)
"""


def drop_folder_restart(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2020, 5, 1, 12),
    through: datetime = datetime(2020, 5, 31, 12),
) -> DataFrame:
    """Backfill all missed windows with a simulated failure and restart, and return the run log.

    The first attempt stores the window ending at ``stop_at`` but stops before logging it.
    """
    entries = _entries(spark, data_dir)
    specs = read_table(spark, data_dir, "file_specs")
    output_dir = new_folder(spark, "catch-up")
    first_attempt = CatchUpJob(entries, specs, DAILY_AT_NOON, output_dir)
    first_attempt.store(through=stop_at)
    first_attempt.log_stored(through=stop_at - DAILY_AT_NOON.period)

    second_attempt = CatchUpJob(entries, specs, DAILY_AT_NOON, output_dir)
    second_attempt.run(through)
    return second_attempt.run_log.read()


DROP_FOLDER_RESTART_SQL = f"""
    {_ROUTES_SQL},
    windows AS (
        SELECT DISTINCT feed, unnest(generate_series(
            TIMESTAMP '2020-03-27 12:00', TIMESTAMP '2020-05-31 12:00', INTERVAL 1 DAY
        )) AS window_end
        FROM file_specs)
    SELECT feed, window_end, count(file_id) AS file_count,
           coalesce(sum(size_bytes), 0)::BIGINT AS byte_count
    FROM windows LEFT JOIN (FROM files SEMI JOIN routes USING (file_id)) USING (feed, window_end)
    GROUP BY ALL
"""


def import_requests(
    spark: SparkSession, data_dir: str, landing_root: str = "s3://landing.example"
) -> DataFrame:
    """Build the parameters for every import that the daily runs need to trigger."""
    specs = read_table(spark, data_dir, "file_specs")
    return routing.build_import_requests(
        _entries(spark, data_dir), specs, DAILY_AT_NOON, landing_root
    )


IMPORT_REQUESTS_SQL = f"""
    {_ROUTES_SQL},
    counts AS (
        SELECT spec_id, window_end, count(*) AS file_count FROM files JOIN routes USING (file_id)
        WHERE modified_at > '2020-03-26 12:00' GROUP BY ALL)
    SELECT spec_id, window_end, file_count, config_path,
           coalesce(output_date_format, '%Y-%m').replace('%Y', strftime(window_end, '%Y'))
               .replace('%m', strftime(window_end, '%m'))
               .replace('%d', strftime(window_end, '%d')) AS file_date,
           's3://landing.example/'
               || ltrim(directory_pattern, '/').replace('<date>', file_date)
                   .replace('<type>', 'csv')
               || '/' || replace(coalesce(unzipped_search_expr, search_expr, '*'), '.*', '*')
               AS file_path
    FROM counts JOIN file_specs USING (spec_id) WHERE do_import IS NOT FALSE
"""


def late_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that match a spec but that a live daily schedule would miss, with the reason."""
    specs = read_table(spark, data_dir, "file_specs")
    missed = missed_entries(
        routing.filter_matched_entries(_entries(spark, data_dir), specs), DAILY_AT_NOON
    )
    return missed.select(
        "file_id", "feed", "file_name", "reason", "window_end", "seconds_late"
    )


LATE_FILE_AUDIT_SQL = f"""
    {_ROUTES_SQL}
    SELECT file_id, feed, file_name,
           CASE WHEN modified_at IS NULL THEN 'no_time'
                WHEN modified_at <= '2020-03-26 12:00' THEN 'before_start'
                WHEN arrived_at > window_end THEN 'late' END AS reason,
           window_end,
           if(reason = 'late', date_diff('microsecond', window_end, arrived_at) // 1000000, NULL)
               AS seconds_late
    FROM files SEMI JOIN routes USING (file_id) WHERE reason IS NOT NULL
"""


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_modified_at(read_table(spark, data_dir, "inbound_files"))
