"""Incremental loads that rewrite only the parts of a table affected by new rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from loadbay.functions.columns import as_column, quote_columns
from loadbay.functions.times import MIN_TIMESTAMP, MAX_TIMESTAMP, at, in_range
from loadbay.jobs.load import LoadReport, Target, load
from loadbay.operators.ranking import first_per_key
from loadbay.operators.schema import align_to_schema
from loadbay.operators.skew import (
    HOT_SHARE,
    is_broadcastable_by_count,
    build_hot_key_predicate,
    is_broadcastable,
    split_by_bloom_filter,
)
from loadbay.sinks.table import FEW_FOLDERS, Table
from loadbay.workspace import scratch_folder, stage_with_metrics

log = logging.getLogger(__name__)

# A merge compacts the partitions that it rewrites once they have this many files on average.
_MANY_FILES = 32


@dataclass(frozen=True)
class MergeReport:
    """The number of rows that a merge inserted, updated and left unchanged."""

    rows_inserted: int
    rows_updated: int
    rows_kept: int


def get_high_watermark(target: Target, time: str) -> datetime:
    """Return the maximum value of a time column, or 1900-01-01 if the table is empty.

    The watermark is committed with the rows, so the two cannot get out of sync.
    """
    return target.latest(time) or MIN_TIMESTAMP


def append_new_rows(
    source: DataFrame, target: Target, time: str, until: datetime = MAX_TIMESTAMP
) -> LoadReport:
    """Append the source rows whose time is after the target's watermark, up to ``until``."""
    return load(
        source.where(in_range(time, get_high_watermark(target, time), until)), target
    )


def rebuild_touched_partitions(
    source: DataFrame, target: Table, time: str
) -> list[str]:
    """Fully reload each partition that has a source row after the target's watermark.

    This applies late-arriving rows and corrections to a table partitioned by business date. Files
    in other partitions are not modified. Returns the names of the rebuilt partitions.
    """
    new_rows = source.where(as_column(time) > at(get_high_watermark(target, time)))
    partitions = list(target.partitions_of(new_rows))
    if partitions:
        partition_rows = target.rows_in(source, partitions)
        # A literal lower bound, computed from two columns, lets the full scan skip older files.
        min_time = partition_rows.agg(F.min(as_column(time))).first()[0]
        bounded = partition_rows.where(
            as_column(time).isNull() | (as_column(time) >= at(min_time))
        )
        aligned = align_to_schema(bounded, target.schema)
        target.replace_partitions(aligned, partitions, verify=True)
    log.info("rebuilt %d partitions of %s: %s", len(partitions), target, partitions)
    return partitions


def upsert(
    source: DataFrame,
    target: Table,
    keys: Sequence[str],
    version: str,
    action_column: str | None = None,
) -> MergeReport:
    """Merge rows into a table that has one row per key. Key matching is null-safe.

    For each key, the source row with the highest version is inserted if the key is new, or replaces
    the entire stored row if its version is strictly higher, so the merge is idempotent.
    ``action_column``, if given, is set to 'inserted' or 'updated' in the changed rows.

    Changes are detected first, reading only the keys and versions of partitions that have source
    rows. Only partitions with an update are rewritten; other inserts are appended. Unchanged rows
    are copied from file to file, and only the few that may match an updated key are shuffled.
    """
    if not target.is_partitioned_by(keys):
        raise ValueError(f"{target} must be partitioned by its key columns alone")
    incoming = align_to_schema(source, target.schema)
    stored_count = target.count()
    use_range_shuffle = bool(target.partition_by) and not is_broadcastable(incoming)
    if use_range_shuffle:
        partitions, is_hot = _find_partitions_and_hot_keys(incoming, keys, target)
        stored = target.read(partitions)
        joined = _match_latest_to_stored(
            incoming, is_hot, stored, keys, version, target
        )
    else:
        partitions = target.partitions_of(incoming) if target.partition_by else [""]
        stored = target.read(partitions)
        latest = first_per_key(incoming, keys, [as_column(version).desc()])
        joined = latest.join(
            stored.select(_key_version_columns(keys, version)),
            _key_join_conditions(keys),
            "left",
        )

    is_update = col("_is_update")
    has_null_key = array_contains(array(*map(isnull, quote_columns(keys))), True)
    # Compare as structs so that a null version sorts below any other.
    is_newer = struct(as_column(version)) > struct(col("_version").alias(version))
    # A boolean column, unlike a struct predicate, lets Parquet skip pages with only inserts.
    changes = joined.withColumn("_is_update", isnotnull("_key")).where(
        ~is_update | is_newer
    )
    if action_column is not None:
        action = when(is_update, "updated").otherwise("inserted")
        changes = changes.withColumn(action_column, action)

    with scratch_folder(source.sparkSession, "upsert") as scratch:
        changes, metrics = stage_with_metrics(
            changes,
            scratch,
            inserted=count_if(~is_update),
            updated=count_if(is_update),
            null_keys=count_if(is_update & has_null_key),
            rewritten=collect_set(when(is_update, target.partition_of(changes))),
        )
        output, updated_partitions = changes.drop(
            "_key", "_version", "_is_update"
        ), list(metrics["rewritten"])
        if not use_range_shuffle and len(partitions) > FEW_FOLDERS:
            output = target.clustered(output)
        if updated_partitions:
            updated_keys = changes.where(is_update).select("_key")
            retained = _read_retained_rows(
                target,
                updated_partitions,
                updated_keys,
                keys,
                metrics["updated"],
                metrics["null_keys"] > 0,
            )
            output = output.unionByName(retained)
        if metrics["inserted"] or updated_partitions:
            target.clear_and_append(updated_partitions, output, cluster=False)
    report = MergeReport(
        metrics["inserted"], metrics["updated"], stored_count - metrics["updated"]
    )
    log.info(
        "merged into %s, rewriting %d partitions: %s",
        target,
        len(updated_partitions),
        report,
    )
    return report


def _find_partitions_and_hot_keys(
    incoming: DataFrame, keys: Sequence[str], target: Table
) -> tuple[list[str], Column]:
    """Return the target partitions of the incoming rows, and a predicate for their hot keys.

    The hot-key sketch has false positives, and deduplicating any keys separately costs an extra
    scan. Matching rows are therefore counted in the same pass as the partitions; if their share is
    below ``HOT_SHARE``, no key is treated as hot.
    """
    is_hot = build_hot_key_predicate(incoming, keys)
    observation = Observation()
    row_counts = target.partitions_of(
        incoming.observe(observation, count_if(is_hot).alias("rows"))
    )
    has_hot_key = row_counts and observation.get["rows"] >= HOT_SHARE * sum(
        row_counts.values()
    )
    return list(row_counts), is_hot if has_hot_key else lit(False)


def _match_latest_to_stored(
    incoming: DataFrame,
    is_hot: Column,
    stored: DataFrame,
    keys: Sequence[str],
    version: str,
    target: Table,
) -> DataFrame:
    """Return the latest incoming row for each key, with the stored ``_key`` and ``_version``.

    A single range shuffle deduplicates the incoming rows, co-locates them with the stored versions,
    and limits how many partitions each task writes. Hot keys are deduplicated before the shuffle.
    """
    latest_first = as_column(version).desc()
    candidates = incoming.where(~is_hot).union(
        first_per_key(incoming.where(is_hot), keys, [latest_first])
    )
    versions = stored.select(quote_columns(dict.fromkeys([*keys, version])))
    combined = candidates.withColumn("_is_stored", lit(False)).unionByName(
        versions.withColumn("_is_stored", lit(True)), allowMissingColumns=True
    )
    combined = combined.withColumn(
        "_partition", xxhash64(target.partition_of(combined))
    )
    key_window = Window.partitionBy(*quote_columns(keys), "_partition").orderBy(
        "_is_stored", latest_first
    )
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stored_key_versions = collect_list(
        when(col("_is_stored"), struct(_key_version_columns(keys, version)))
    )
    return (
        combined.repartitionByRange("_partition", *quote_columns(keys))
        .withColumns(
            {
                "_rank": row_number().over(key_window),
                "_stamps": stored_key_versions.over(unbounded_window),
            }
        )
        .where("_rank = 1 AND NOT _is_stored")
        .select(*quote_columns(incoming.columns), inline_outer("_stamps"))
    )


def _read_retained_rows(
    target: Table,
    partitions: Sequence[str],
    updated_keys: DataFrame,
    keys: Sequence[str],
    key_count: int,
    has_null_keys: bool,
) -> DataFrame:
    """Return the rows in ``partitions`` whose key is not in ``updated_keys``, ready to be written.

    If ``key_count`` is small enough for a broadcast join, the partitions are scanned only once.
    """
    stored = target.read(partitions)
    if is_broadcastable_by_count(updated_keys, key_count):
        # Spark uses its compact hash table for an integer key only if the join is not null-safe.
        equi_conditions = [as_column(name) == col("_key")[name] for name in keys]
        join_conditions = (
            _key_join_conditions(keys) if has_null_keys else equi_conditions
        )
        retained = stored.join(broadcast(updated_keys), join_conditions, "left_anti")
    else:
        possible_matches, unmatched = split_by_bloom_filter(
            stored, updated_keys.select("_key.*")
        )
        retained = unmatched.union(
            target.clustered(
                possible_matches.join(
                    updated_keys, _key_join_conditions(keys), "left_anti"
                )
            )
        )
    needs_compaction = len(stored.inputFiles()) >= _MANY_FILES * len(partitions)
    return target.clustered(retained) if needs_compaction else retained


def _key_version_columns(keys: Sequence[str], version: str) -> list[Column]:
    return [
        struct(*quote_columns(keys)).alias("_key"),
        as_column(version).alias("_version"),
    ]


def _key_join_conditions(keys: Sequence[str]) -> list[Column]:
    return [as_column(name).eqNullSafe(col("_key")[name]) for name in keys]
