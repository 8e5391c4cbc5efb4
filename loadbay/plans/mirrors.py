"""Search file server listings and compare the origin with its mirrors."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from loadbay.functions import times
from loadbay.operators.listings import (
    count_missing,
    deduplicate_file_versions,
    outcomes_by_policy,
    find_outdated_copies,
    plan_transfers,
    search,
)
from loadbay.operators.schedule import window_totals
from loadbay.plans.desk import (
    DAILY_AT_NOON,
    MODIFIED_AT_SQL,
    read_table,
    window_end_sql,
    with_modified_at,
)


def parse_server_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct server modification time string to a timestamp, or null if invalid."""
    return (
        read_table(spark, data_dir, "site_listings")
        .dropna(subset="modify_text")
        .groupBy("modify_text")
        .agg(count("*").alias("row_count"))
        .withColumn("modified_at", times.parse_server_time("modify_text"))
    )


PARSE_SERVER_TIME_SQL = f"""
    SELECT modify_text, count(*) AS row_count, {MODIFIED_AT_SQL} AS modified_at
    FROM site_listings WHERE modify_text IS NOT NULL GROUP BY modify_text
"""


def search_listing(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] | None = ("B.*CYCLE.*.ZIP", ".*ACCT.*", "daily_.*.csv"),
    after: datetime = datetime(2020, 4, 30, 12),
    until: datetime = datetime(2020, 5, 15, 12),
) -> DataFrame:
    """Find origin files that match any of ``patterns`` and were modified in the time range."""
    origin, _ = _read_origin_and_all_listings(spark, data_dir)
    return deduplicate_file_versions(
        search(with_modified_at(origin.where(_is_file())), patterns, after, until)
    )


_FILE_VERSIONS_SQL = f"""
    SELECT site, folder, file_name, {MODIFIED_AT_SQL} AS modified_at, max(size_bytes) AS size_bytes
    FROM site_listings WHERE entry_type = 'file' GROUP BY ALL
"""

SEARCH_LISTING_SQL = f"""
    SELECT folder, file_name, modified_at, size_bytes FROM ({_FILE_VERSIONS_SQL})
    WHERE site = 'origin' AND regexp_matches(file_name, 'B.*CYCLE.*.ZIP|.*ACCT.*|daily_.*.csv')
      AND modified_at > '2020-04-30 12:00' AND modified_at <= '2020-05-15 12:00'
"""


def schedule_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count file versions and total bytes per site and daily schedule window."""
    files = with_modified_at(
        read_table(spark, data_dir, "site_listings").where(_is_file())
    )
    aggregates = [
        count("*").alias("file_count"),
        coalesce(F.sum("size_bytes"), lit(0)).alias("byte_count"),
    ]
    totals = window_totals(
        deduplicate_file_versions(files, "site"),
        DAILY_AT_NOON,
        "modified_at",
        ["site"],
        aggregates,
    )
    return totals.select(
        "site", "window_start", "window_end", "file_count", "byte_count"
    )


SCHEDULE_WINDOW_COUNTS_SQL = f"""
    SELECT site, window_end - INTERVAL 1 DAY AS window_start, window_end, count(*) AS file_count,
           coalesce(sum(size_bytes), 0)::BIGINT AS byte_count
    FROM (SELECT *, {window_end_sql("modified_at")} AS window_end FROM ({_FILE_VERSIONS_SQL}))
    WHERE modified_at IS NOT NULL GROUP BY ALL
"""


def mirror_transfer_plan(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[str] = ("mirror_a", "mirror_b", "mirror_c"),
    overwrite: bool = False,
) -> DataFrame:
    """List the origin files to transfer to each mirror, excluding hidden and temporary files."""
    origin, listings = _read_origin_and_all_listings(spark, data_dir)
    file_name = col("file_name")
    file_filter = ~file_name.startswith(".") & ~file_name.endswith(".tmp")
    return plan_transfers(
        origin.where(_is_file()), listings, targets, file_filter, overwrite
    )


_IS_MISSING_SQL = """NOT EXISTS (
    FROM site_listings m
    WHERE m.site = t.target_site AND m.folder = o.folder AND m.file_name = o.file_name)"""

MIRROR_TRANSFER_PLAN_SQL = f"""
    SELECT DISTINCT target_site, folder, file_name, folder || '/' || file_name AS target_path
    FROM site_listings o, unnest(['mirror_a', 'mirror_b', 'mirror_c']) t(target_site)
    WHERE site = 'origin' AND entry_type = 'file' AND file_name NOT LIKE '.%'
      AND file_name NOT LIKE '%.tmp' AND {_IS_MISSING_SQL}
"""


def mirror_diff_check(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[str] = ("mirror_a", "mirror_b"),
) -> DataFrame:
    """Count missing files per origin folder and mirror, flagging folders with any missing."""
    origin, listings = _read_origin_and_all_listings(spark, data_dir)
    return count_missing(
        origin, listings, targets, _is_file() & ~col("file_name").endswith(".tmp")
    )


MIRROR_DIFF_CHECK_SQL = f"""
    WITH entries AS (
        SELECT folder, target_site, {_IS_MISSING_SQL} AS is_missing,
               if(entry_type = 'file' AND file_name NOT LIKE '%.tmp', file_name, NULL) AS name
        FROM site_listings o, unnest(['mirror_a', 'mirror_b']) t(target_site)
        WHERE site = 'origin'),
    counts AS (
        SELECT folder, target_site, count(DISTINCT name) AS source_count,
               count(DISTINCT name) FILTER (is_missing) AS missing_count
        FROM entries GROUP BY ALL)
    SELECT *, (sum(missing_count) OVER (PARTITION BY folder))::BIGINT AS missing_total,
           missing_total > 0 AS has_new
    FROM counts
"""


def stale_mirror_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mirrored files that have changed on the origin, which a name-only comparison misses."""
    files = with_modified_at(
        read_table(spark, data_dir, "site_listings").where(_is_file())
    )
    is_origin = col("site") == "origin"
    return find_outdated_copies(files.where(is_origin), files.where(~is_origin))


STALE_MIRROR_FILES_SQL = f"""
    WITH latest AS (
        FROM ({_FILE_VERSIONS_SQL}) QUALIFY row_number() OVER (
            PARTITION BY site, folder, file_name ORDER BY modified_at DESC NULLS LAST) = 1)
    SELECT m.site AS target_site, folder, file_name,
           CASE WHEN m.modified_at < o.modified_at THEN 'older'
                WHEN m.size_bytes <> o.size_bytes THEN 'other_size' END AS reason
    FROM latest o JOIN latest m USING (folder, file_name)
    WHERE o.site = 'origin' AND m.site <> 'origin' AND reason IS NOT NULL
"""


def copy_outcomes(
    spark: SparkSession, data_dir: str, target: str = "mirror_a"
) -> DataFrame:
    """Return the expected outcome of copying new account files to a mirror, by folder and policy."""
    origin, listings = _read_origin_and_all_listings(spark, data_dir)
    counts = count_missing(
        origin, listings, [target], _is_file() & col("file_name").contains("ACCT")
    )
    tasks = counts.withColumnsRenamed(
        {"source_count": "matched_count", "missing_count": "copy_count"}
    )
    outcomes = outcomes_by_policy(tasks, "copy_count")
    return outcomes.select("folder", "policy", "matched_count", "copy_count", "outcome")


COPY_OUTCOMES_SQL = f"""
    WITH entries AS (
        SELECT folder, {_IS_MISSING_SQL} AS is_missing,
               if(entry_type = 'file' AND contains(file_name, 'ACCT'), file_name, NULL) AS name
        FROM site_listings o, unnest(['mirror_a']) t(target_site) WHERE site = 'origin'),
    tasks AS (
        SELECT folder, count(DISTINCT name) AS matched_count,
               count(DISTINCT name) FILTER (is_missing) AS copy_count
        FROM entries GROUP BY ALL)
    SELECT folder, policy, matched_count, copy_count, if(copy_count > 0, 'success', idle) AS outcome
    FROM tasks,
         (VALUES ('fail', 'failed'), ('succeed', 'success'), ('skip', 'skipped')) p(policy, idle)
"""


def _read_origin_and_all_listings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    listings = read_table(spark, data_dir, "site_listings")
    return listings.where(col("site") == "origin"), listings


def _is_file() -> Column:
    return col("entry_type") == "file"
