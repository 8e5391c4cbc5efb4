"""Load rows into a Parquet or database table, first deleting any data they replace."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, lit

from loadbay.operators.schema import align_to_schema, null_violation
from loadbay.sinks.database import Database, DatabaseTable
from loadbay.sinks.table import Table, quarantine
from loadbay.sources.query import Query, Statement

log = logging.getLogger(__name__)

Target = Table | DatabaseTable


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load. ``rows_deleted`` is set only by modes that delete by condition."""

    rows_inserted: int
    rows_deleted: int | None = None
    rows_rejected: int = 0


@dataclass(frozen=True)
class Append:
    """Append to the target, keeping all existing rows."""

    def write(self, rows: DataFrame, target: Target) -> LoadReport:
        return LoadReport(target.append(rows, verify=True))


@dataclass(frozen=True)
class AppendBatch:
    """Append a batch to a Parquet table idempotently, replacing rows from any earlier attempt."""

    batch: str | int

    def write(self, rows: DataFrame, target: Table) -> LoadReport:
        return LoadReport(target.append(rows, self.batch, verify=True))


@dataclass(frozen=True)
class AppendBatches:
    """Like :class:`AppendBatch` for several batches in order; see :meth:`Table.append_batches`."""

    batches: Mapping[str, Column]
    after_each: Callable[[str, int], None]

    def write(self, rows: DataFrame, target: Table) -> LoadReport:
        return LoadReport(target.append_batches(rows, self.batches, self.after_each))


@dataclass(frozen=True)
class Truncate:
    """Truncate the target before loading."""

    def write(self, rows: DataFrame, target: Target) -> LoadReport:
        return LoadReport(target.replace(rows, verify=True))


@dataclass(frozen=True)
class ReplacePartitions:
    """Overwrite the Parquet partitions that receive new rows, plus those listed in ``also``."""

    also: Collection[str] = ()

    def write(self, rows: DataFrame, target: Table) -> LoadReport:
        return LoadReport(
            target.replace_partitions(rows, self.also, verify=True)["rows"]
        )


@dataclass(frozen=True)
class DeleteWhere:
    """Delete Parquet table rows that match a condition, keeping those where it evaluates to null.

    The delete and insert run as one write that rewrites only the affected partitions.
    The condition may also reference partition columns, as strings, to enable partition pruning.
    """

    condition: Column

    def write(self, rows: DataFrame, target: Table) -> LoadReport:
        delete_counts = target.partitions_of(
            target.read(labelled=True).where(self.condition)
        )
        affected_partitions = {*delete_counts, *target.partitions_of(rows)}
        if not affected_partitions:
            return LoadReport(0, 0)
        retained_df = target.read(affected_partitions, labelled=True).where(
            ~self.condition.eqNullSafe(True)
        )
        retained_df = retained_df.drop(*target.partition_by)
        combined_df = retained_df.withColumn("_is_new", lit(False)).unionByName(
            rows.withColumn("_is_new", lit(True))
        )
        metrics = target.replace_partitions(
            combined_df, affected_partitions, {"new": col("_is_new")}, verify=True
        )
        return LoadReport(metrics["new"], sum(delete_counts.values()))


@dataclass(frozen=True)
class RunStatement:
    """Execute and commit a parameterized statement in the target database before appending."""

    statement: str | Statement
    parameters: Sequence[Any] = ()

    def write(self, rows: DataFrame, target: DatabaseTable) -> LoadReport:
        deleted_count = target.database.execute(self.statement, self.parameters)
        return LoadReport(target.append(rows, verify=True), deleted_count)


LoadMode = (
    Append
    | AppendBatch
    | AppendBatches
    | Truncate
    | ReplacePartitions
    | DeleteWhere
    | RunStatement
)


def load(
    rows: DataFrame,
    target: Target,
    mode: LoadMode = Append(),
    quarantine_path: str | None = None,
) -> LoadReport:
    """Align rows to the target schema, write them, and verify the written row count.

    Rows with null in a required column go to the quarantine table; without one they fail the load.

    Raises:
        SchemaMismatchError: The columns do not match the target schema. The target is unchanged.
        CountMismatchError: The written and input row counts differ. A Parquet table is unchanged.
    """
    schema, rejected_count = target.schema, 0
    aligned_df = align_to_schema(rows, schema)
    if not all(field.nullable for field in schema):
        reason = null_violation(schema)
        if quarantine_path is None:
            aligned_df = aligned_df.where(assert_true(reason.isNull(), reason).isNull())
        else:
            invalid_df = aligned_df.where(reason.isNotNull()).withColumn(
                "reason", reason
            )
            rejected_count = quarantine(invalid_df, quarantine_path, get_batch_id(mode))
            aligned_df = aligned_df.where(reason.isNull())
    report = replace(mode.write(aligned_df, target), rows_rejected=rejected_count)
    log.info("loaded %s: %s", target, report)
    return report


def copy_query(
    spark: SparkSession, query: Query, target: Target, mode: LoadMode = Truncate()
) -> LoadReport:
    """Copy the result of a query into a table, truncating the table first by default."""
    return load(query.rows(spark), target, mode)


def copy_database_table(
    source: DatabaseTable,
    target: Target,
    where: Column | None = None,
    split_by: str | None = None,
    connections: int = 8,
    mode: LoadMode = Truncate(),
) -> LoadReport:
    """Copy rows between databases in parallel, range-partitioned on ``split_by``.

    Each task streams its range directly into batched inserts, so there is no shuffle, and neither
    database serves more than ``connections`` tasks.
    """
    source_df = source.read(split_by, connections)
    return load(source_df if where is None else source_df.where(where), target, mode)


def copy_database_query(
    source: Database,
    query: Statement,
    target: Target,
    split_by: str | None = None,
    connections: int = 8,
    mode: LoadMode = Truncate(),
) -> LoadReport:
    """Like :func:`copy_database_table`, for a query pushed down to the source database."""
    with source.selecting(query, split_by, connections) as source_df:
        return load(source_df, target, mode)


def get_batch_id(mode: LoadMode) -> str | int | None:
    """Return the batch id for a load's side outputs, so that a replay overwrites them too."""
    return mode.batch if isinstance(mode, AppendBatch) else None
