"""Search and compare file listings without reading file contents.

A listing has ``folder`` and ``file_name``. Names are compared exactly; duplicate rows are allowed.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    bool_or,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    explode,
    inline,
    isnull,
    lit,
    struct,
    udf,
    when,
)

from loadbay.errors import EmptyInputError
from loadbay.functions.paths import base_name, child_name, join_path
from loadbay.functions.text import contains_any_match
from loadbay.functions.times import MIN_TIMESTAMP, MAX_TIMESTAMP, in_range
from loadbay.operators.ranking import first_per_key
from loadbay.operators.skew import skew_join

NameFilter = Column | Callable[[str], bool] | None


class EmptyPolicy(StrEnum):
    """Policy that determines a task's outcome when its input is empty."""

    FAIL = "fail"
    SUCCEED = "succeed"
    SKIP = "skip"

    @property
    def empty_outcome(self) -> str:
        """The outcome of a task that processed no items."""
        return {"fail": "failed", "succeed": "success", "skip": "skipped"}[self]

    def enforce(self, count: int, task: str) -> str:
        """Return the outcome of a task that processed ``count`` items, or raise if it failed."""
        if not count and self is EmptyPolicy.FAIL:
            raise EmptyInputError(f"nothing to do for {task}")
        return "success" if count else self.empty_outcome


def name_filter_to_column(name_filter: NameFilter) -> Column:
    """Convert a condition, Python predicate on ``file_name`` or ``None`` (match all) to a column."""
    if name_filter is None:
        return lit(True)
    if isinstance(name_filter, Column):
        return name_filter
    return udf(lambda name: bool(name_filter(name)), "boolean", useArrow=True)(
        "file_name"
    )


def search(
    listing: DataFrame,
    patterns: Sequence[str] | None = None,
    after: datetime = MIN_TIMESTAMP,
    until: datetime = MAX_TIMESTAMP,
) -> DataFrame:
    """Filter to entries whose name matches any pattern, with ``after < modified_at <= until``."""
    return listing.where(
        contains_any_match("file_name", patterns)
        & in_range("modified_at", after, until)
    )


def deduplicate_file_versions(listing: DataFrame, *group_by: str) -> DataFrame:
    """Deduplicate to one row per file and ``modified_at``, keeping the largest listed size."""
    by_version = listing.groupBy(*group_by, "folder", "file_name", "modified_at")
    return by_version.agg(F.max("size_bytes").alias("size_bytes"))


def list_children(objects: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """List the objects directly under each prefix, with their latest size and modification time.

    ``objects`` has ``uri``, ``size_bytes`` and ``modified_at``. The prefix filters are pushed down
    to the scan, so an inventory sorted by URI does not need a full scan.
    """
    matches_prefix = lit(False)
    for prefix in prefixes:
        matches_prefix |= col("uri").startswith(prefix + "/")
    children = (
        objects.where(matches_prefix)
        .withColumn("prefix", explode(lit(list(prefixes)).cast("array<string>")))
        .select(
            "prefix",
            child_name("uri", col("prefix")).alias("child_name"),
            "size_bytes",
            "modified_at",
        )
        .where(col("child_name").isNotNull())
    )
    latest_first = [desc_nulls_last("modified_at"), desc_nulls_last("size_bytes")]
    return first_per_key(children, ["prefix", "child_name"], latest_first)


def plan_moves(objects: DataFrame, source_prefix: str, dest_prefix: str) -> DataFrame:
    """Plan a recursive move that flattens all objects under ``source_prefix`` into ``dest_prefix``.

    Moves are applied in source URI order, so when several share a ``dest_uri``, ``survives`` is
    true only for the last. ``replaces_existing`` indicates that the destination already exists.
    """
    uri = col("uri")
    moves = (
        objects.where(uri.startswith(source_prefix + "/") & ~uri.endswith("/"))
        .select(uri.alias("source_uri"))
        .distinct()
        .withColumn("dest_uri", join_path(lit(dest_prefix), base_name("source_uri")))
    )
    existing = objects.where(uri.startswith(dest_prefix + "/")).select(
        uri.alias("dest_uri")
    )
    destinations = (
        moves.unionByName(existing, allowMissingColumns=True)
        .groupBy("dest_uri")
        .agg(
            F.count("source_uri").alias("sharing_count"),
            F.max("source_uri").alias("survivor"),
            bool_or(isnull("source_uri")).alias("replaces_existing"),
        )
    )
    return skew_join(moves, destinations, ["dest_uri"]).select(
        "source_uri",
        "dest_uri",
        "sharing_count",
        (col("source_uri") == col("survivor")).alias("survives"),
        "replaces_existing",
    )


def plan_transfers(
    source: DataFrame,
    mirrors: DataFrame,
    targets: Sequence[str],
    name_filter: NameFilter = None,
    overwrite: bool = False,
) -> DataFrame:
    """List the source files to transfer to each target: missing files, or all with ``overwrite``.

    ``mirrors`` holds the listings of all targets, identified by ``site``.
    """
    existing = mirrors.limit(0) if overwrite else mirrors
    files = _compare_listings(source, existing, targets, name_filter)
    return files.where("wanted").select(
        explode("missing_on").alias("target_site"),
        "folder",
        "file_name",
        join_path("folder", "file_name").alias("target_path"),
    )


def count_missing(
    source: DataFrame,
    mirrors: DataFrame,
    targets: Sequence[str],
    name_filter: NameFilter = None,
) -> DataFrame:
    """Count files matching the filter, and how many are missing, per source folder and target.

    ``has_new`` is true if any target is missing a file from the folder, which is the condition a
    sensor waits for. Folders with no matching files have counts of 0.
    """
    targets = list(dict.fromkeys(targets))
    missing_counts = [
        struct(
            lit(target).alias("target_site"),
            count_if(col("wanted") & array_contains("missing_on", target)).alias(
                "missing"
            ),
        )
        for target in targets
    ]
    missing_total = aggregate(
        "gaps.missing", lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    return (
        _compare_listings(source, mirrors, targets, name_filter)
        .groupBy("folder")
        .agg(
            count_if("wanted").alias("source_count"),
            array(*missing_counts).alias("gaps"),
        )
        .select(
            "folder",
            "source_count",
            missing_total.alias("missing_total"),
            inline("gaps"),
        )
        .select(
            "folder",
            "target_site",
            "source_count",
            col("missing").alias("missing_count"),
            "missing_total",
            (col("missing_total") > 0).alias("has_new"),
        )
    )


def find_outdated_copies(source: DataFrame, mirrors: DataFrame) -> DataFrame:
    """Find mirrored files that are older than the source file or differ in size.

    A name-only comparison never resends these files. Each side uses its latest listed version.
    """
    latest = F.max(struct("modified_at", "size_bytes"))
    originals = source.groupBy("folder", "file_name").agg(latest.alias("original"))
    copies = mirrors.groupBy("site", "folder", "file_name").agg(latest.alias("copy"))
    is_older = col("copy.modified_at") < col("original.modified_at")
    size_differs = col("copy.size_bytes") != col("original.size_bytes")
    reason = when(is_older, "older").when(size_differs, "other_size")
    return (
        copies.join(originals, ["folder", "file_name"])
        .select(
            col("site").alias("target_site"),
            "folder",
            "file_name",
            reason.alias("reason"),
        )
        .dropna(subset="reason")
    )


def find_duplicate_files(hashed_files: DataFrame) -> DataFrame:
    """Return the files whose ``sha256`` matches that of a file with a lower ``file_id``.

    Adds ``first_file_id`` and the total number of ``copies``. Each duplicate is paired only with
    the first file that has its hash, regardless of the group size.
    """
    duplicate_hashes = (
        hashed_files.groupBy("sha256")
        .agg(F.min("file_id").alias("first_file_id"), F.count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    joined = skew_join(hashed_files, duplicate_hashes, ["sha256"], "inner")
    return joined.where(col("file_id") > col("first_file_id"))


def outcomes_by_policy(tasks: DataFrame, count_col: str) -> DataFrame:
    """Return one row per task and ``policy``, with the ``outcome`` for the task's item count."""
    outcomes = [
        struct(
            lit(policy.value).alias("policy"),
            when(col(count_col) > 0, "success")
            .otherwise(policy.empty_outcome)
            .alias("outcome"),
        )
        for policy in EmptyPolicy
    ]
    return tasks.select("*", inline(array(*outcomes)))


def _compare_listings(
    source: DataFrame,
    mirrors: DataFrame,
    targets: Sequence[str],
    name_filter: NameFilter,
) -> DataFrame:
    """Return one row per source entry, with the ``wanted`` flag and its ``missing_on`` targets.

    A single aggregation by folder and file name covers all targets and avoids skew on hot folders.
    """
    matches_filter = coalesce(name_filter_to_column(name_filter), lit(False)).alias(
        "wanted"
    )
    copies = mirrors.where(col("site").isin(list(targets))).select(
        "folder", "file_name", "site"
    )
    missing_sites = [
        when(~bool_or(col("site").eqNullSafe(site)), site) for site in targets
    ]
    return (
        source.select("folder", "file_name", matches_filter)
        .unionByName(copies, allowMissingColumns=True)
        .groupBy("folder", "file_name")
        .agg(
            bool_or("wanted").alias("wanted"),
            array_except(array(*missing_sites), array(lit(None))).alias("missing_on"),
        )
        .where(col("wanted").isNotNull())
    )
