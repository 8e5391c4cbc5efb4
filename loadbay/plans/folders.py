"""List, copy and zip folders materialized from the desk file tables."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, desc, explode, lit, when

from loadbay.functions.paths import join_path
from loadbay.functions.text import contains_match
from loadbay.functions.times import at
from loadbay.jobs.folder_copy import copy_files
from loadbay.operators.listings import EmptyPolicy
from loadbay.operators.ranking import first_per_key
from loadbay.plans.desk import read_table
from loadbay.sinks.archives import zip_files
from loadbay.sinks.files import write_files
from loadbay.sources.archives import hash_stored_members
from loadbay.sources.files import hash_files, list_files
from loadbay.workspace import new_folder


def folder_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write account files to a folder tree organized by layout and list it recursively."""
    folder = new_folder(spark, "folder-manifest")
    nested_path = when(col("layout") != "comma", join_path("layout", "file_name"))
    files = read_table(spark, data_dir, "account_files")
    keyed_files = files.withColumn("key", coalesce(nested_path, "file_name"))
    latest = first_per_key(keyed_files, ["key"], [desc("file_id")])
    write_files(
        latest, f"{folder}/tree", "key", f"{folder}/written", f"{folder}/quarantine"
    )

    listing = list_files(
        spark, f"{folder}/tree", recursive=True, manifest_folder=f"{folder}/manifest"
    )
    is_child = (col("relative_path") == col("file_name")).alias("is_child")
    return listing.select("relative_path", "file_name", "size_bytes", is_child)


FOLDER_MANIFEST_SQL = """
    SELECT if(layout = 'comma', '', layout || '/') || file_name AS relative_path, file_name,
           octet_length(content) AS size_bytes, layout = 'comma' AS is_child
    FROM account_files QUALIFY file_id = max(file_id) OVER (PARTITION BY layout, file_name)
"""


def folder_copy(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "csv|ZIP",
    last_sync: datetime = datetime(2020, 5, 1, 12),
    when_empty: EmptyPolicy = EmptyPolicy.FAIL,
) -> DataFrame:
    """Copy matching files from the feed folders to two targets, only one with overwrite enabled.

    The source holds the latest version of each file. Both targets are seeded with the earliest
    version, if it arrived by ``last_sync``. Returns the listing of each target after the copy.
    """
    folder = new_folder(spark, "folder-copy")
    targets = {True: "overwritten", False: "preserved"}
    _write_feed_folders(
        read_table(spark, data_dir, "inbound_files"),
        last_sync,
        [*targets.values()],
        folder,
    )

    source = list_files(spark, f"{folder}/source", recursive=True)
    file_filter = contains_match("file_name", pattern)
    results = []
    for overwrite, name in targets.items():
        target = f"{folder}/{name}"
        copy = copy_files(
            source, target, f"{target}-manifest", file_filter, overwrite, when_empty
        )
        hashes = hash_files(list_files(spark, target, recursive=True))
        actions = hashes.join(copy.manifest, "relative_path", "left").fillna(
            {"action": "untouched"}
        )
        results.append(actions.withColumn("overwrite", lit(overwrite)))
    return reduce(DataFrame.unionByName, results).select(
        "overwrite",
        col("folder").alias("feed"),
        "file_name",
        "action",
        "size_bytes",
        "sha256",
    )


FOLDER_COPY_SQL = """
    WITH names AS (
        SELECT feed, file_name, regexp_matches(file_name, 'csv|ZIP') AS is_wanted,
               min(arrived_at) <= '2020-05-01 12:00' AS on_target,
               first(content ORDER BY arrived_at, file_id) AS oldest,
               last(content ORDER BY arrived_at, file_id) AS newest
        FROM inbound_files WHERE entry_type = 'file' AND content IS NOT NULL
        GROUP BY feed, file_name),
    outcomes AS (
        SELECT *, CASE WHEN NOT is_wanted THEN 'untouched'
                       WHEN overwrite OR NOT on_target THEN 'copied' ELSE 'skipped' END AS action,
               if(action = 'copied', newest, oldest) AS content
        FROM names, unnest([true, false]) setting(overwrite) WHERE is_wanted OR on_target)
    SELECT overwrite, feed, file_name, action, octet_length(content) AS size_bytes,
           sha256(content) AS sha256
    FROM outcomes
"""


def zip_folders(spark: SparkSession, data_dir: str, suffix: str = ".csv") -> DataFrame:
    """Zip account files ending in ``suffix`` into one archive per day and list the members."""
    folder = new_folder(spark, "zip-folders")
    files = read_table(spark, data_dir, "account_files")
    latest = first_per_key(files, ["file_date", "file_name"], [desc("file_id")])
    archive_name = concat(
        lit("accounts_"), col("file_date").cast("string"), lit(".zip")
    )
    archives = zip_files(
        latest, archive_name, f"{folder}/archives", f"{folder}/manifest", suffix
    )
    return hash_stored_members(archives).select(
        col("archive").alias("archive_name"),
        coalesce("member_path", lit("")).alias("member_name"),
        "size_bytes",
        "sha256",
    )


ZIP_FOLDERS_SQL = """
    WITH members AS (
        SELECT * FROM account_files WHERE ends_with(file_name, '.csv')
        QUALIFY file_id = max(file_id) OVER (PARTITION BY file_date, file_name))
    SELECT 'accounts_' || file_date || '.zip' AS archive_name,
           coalesce(file_name, '') AS member_name,
           octet_length(content) AS size_bytes, sha256(content) AS sha256
    FROM (SELECT DISTINCT file_date FROM account_files) LEFT JOIN members USING (file_date)
"""


def _write_feed_folders(
    entries: DataFrame, last_sync: datetime, targets: list[str], folder: str
) -> None:
    """Write the source folders and seed the target folders."""
    files = entries.where((col("entry_type") == "file") & col("content").isNotNull())
    key_columns = ["feed", "file_name"]
    latest = first_per_key(files, key_columns, [desc("arrived_at"), desc("file_id")])
    synced = first_per_key(
        files.where(col("arrived_at") <= at(last_sync)),
        key_columns,
        ["arrived_at", "file_id"],
    )
    output_files = latest.withColumn("side", lit("source")).unionByName(
        synced.withColumn("side", explode(lit(targets)))
    )
    relative_path = join_path("side", *key_columns)
    write_files(
        output_files, folder, relative_path, f"{folder}/written", f"{folder}/quarantine"
    )
