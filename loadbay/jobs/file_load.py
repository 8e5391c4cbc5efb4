"""Load delivered files into tables: parse, validate the header, transform, write and report."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from loadbay.functions.paths import base_name
from loadbay.functions.templates import render_argument
from loadbay.jobs.load import (
    Append,
    LoadMode,
    ReplacePartitions,
    Target,
    Truncate,
    get_batch_id,
    load,
)
from loadbay.jobs.lookup_load import LookupReport, load_through_lookup
from loadbay.operators.lookup import Lookup
from loadbay.operators.steps import Step, apply_steps, with_templated_steps
from loadbay.sinks.files import quarantine_stored_files
from loadbay.sinks.table import Table, quarantine
from loadbay.sources.records import (
    ABSENT,
    LARGE_FILE_RECORDS,
    HeaderRule,
    Layout,
    MultiTableLayout,
    file_columns,
    explode_records,
    parse_files,
    rejected_files,
    clear_valid_file_content,
)
from loadbay.sources.stored_text import StoredText
from loadbay.workspace import cached, qualify_path, scratch_folder

log = logging.getLogger(__name__)

_STORED_FILE_COLUMNS = ("path", "file_name")


@dataclass(frozen=True)
class FileLoadReport:
    """File and row counts for a file load."""

    files_rejected: int
    rows_read: int
    rows_inserted: int
    rows_filtered: int


@dataclass(frozen=True, kw_only=True)
class FileLoader:
    """Loads one type of file into a table. Each file is parsed once.

    A file that is malformed or fails header validation is rejected entirely. Records from valid
    files are passed to the steps with their file's columns, ``record_no`` and the header rule's
    columns. Any of these that the target lacks are dropped; columns added by a step must match the
    target schema.

    Attributes:
        quarantine_path: The table that stores rejected files, with their content and a reason.
        log_path: An audit table with one row per file, or per requested sheet, containing its
            ``rows_read`` and its ``status``: 'loaded', 'rejected' or 'absent'.
    """

    layout: Layout | MultiTableLayout
    header: HeaderRule
    steps: Sequence[Step] = ()
    quarantine_path: str
    log_path: str | None = None

    def load(
        self, files: DataFrame, target: Target, mode: LoadMode = Append()
    ) -> FileLoadReport:
        """Load the records of files into a table.

        If the table is partitioned by file-level columns, such as the file date, then
        ``ReplacePartitions`` clears the partition of every accepted file, even one with no rows.
        """
        with self._parsed(files) as parsed:
            totals = self._account_for_files(parsed, mode)
            accepted = parsed.where(isnull("error")).select(file_columns(parsed))
            if isinstance(mode, ReplacePartitions) and target.is_partitioned_by(
                accepted.columns
            ):
                mode = ReplacePartitions({*mode.also, *target.partitions_of(accepted)})
            rows_inserted = load(
                self._rows(parsed, totals, target), target, mode
            ).rows_inserted
        return _report(totals, rows_inserted)

    def load_path(
        self,
        spark: SparkSession,
        path: str,
        target: Target,
        mode: LoadMode = Append(),
        run_values: Mapping[str, Any] | None = None,
    ) -> FileLoadReport:
        """Load one stored text file of any size, splitting it across tasks.

        ``run_values`` are substituted into placeholders in the path and the steps. The file-level
        columns are ``path`` and ``file_name``. If the file is rejected, the target is unchanged.
        """
        path = lit(qualify_path(spark, render_argument(str(path), run_values or {})))
        steps = with_templated_steps([], self.steps, run_values or {})
        file_df = (
            spark.range(1, numPartitions=1)
            .select(path, base_name(path))
            .toDF(*_STORED_FILE_COLUMNS)
        )
        with scratch_folder(spark, "file-parts") as scratch:
            stored = StoredText.check(file_df, self.layout, scratch, self.header)
            totals = self._tally(stored.verdicts(), mode)
            if totals.rejected:
                rejected = stored.verdicts().select(
                    *_STORED_FILE_COLUMNS, col("error").alias("reason")
                )
                quarantine_stored_files(
                    rejected, self.quarantine_path, get_batch_id(mode)
                )
                return _report(totals, 0)
            transformed = _apply_steps(
                stored.records(self.header.columns), steps, target
            )
            return _report(totals, load(transformed, target, mode).rows_inserted)

    def load_through_lookup(
        self,
        files: DataFrame,
        lookup: Lookup,
        matched: Target,
        unmatched: Target,
        mode: LoadMode = Truncate(),
    ) -> tuple[FileLoadReport, LookupReport]:
        """Apply a lookup to the files' records, and load them into matched and unmatched tables."""
        with self._parsed(files) as parsed:
            totals = self._account_for_files(parsed, mode)
            transformed = self._rows(parsed, totals, unmatched)
            lookup_report = load_through_lookup(
                transformed, lookup, matched, unmatched, mode
            )
        return _report(totals, lookup_report.rows_total), lookup_report

    def _parsed(self, files: DataFrame) -> AbstractContextManager[DataFrame]:
        return cached(
            clear_valid_file_content(self.header.apply(parse_files(files, self.layout)))
        )

    def _rows(self, parsed: DataFrame, totals: Row, target: Target) -> DataFrame:
        records = explode_records(
            parsed, self.layout, self.header.columns, totals.large > 0
        )
        return _apply_steps(records, self.steps, target)

    def _account_for_files(self, parsed: DataFrame, mode: LoadMode) -> Row:
        quarantine(rejected_files(parsed), self.quarantine_path, get_batch_id(mode))
        return self._tally(parsed, mode)

    def _tally(self, parse_results: DataFrame, mode: LoadMode) -> Row:
        """Log each file, and count ``rejected`` files, ``large`` files and total ``records``."""
        error = col("error")
        status = (
            when(error.isNull(), "loaded")
            .when(error != ABSENT, "rejected")
            .otherwise(error)
        )
        rows_read = (
            when(error.isNull(), col("record_count")).otherwise(0).cast("bigint")
        )
        file_log = parse_results.select(
            *file_columns(parse_results),
            status.alias("status"),
            rows_read.alias("rows_read")
        )
        if self.log_path is not None:
            Table.like(file_log, self.log_path).append(file_log, get_batch_id(mode))
        return file_log.agg(
            count_if(col("status") == "rejected").alias("rejected"),
            count_if(col("rows_read") > LARGE_FILE_RECORDS).alias("large"),
            coalesce(F.sum("rows_read"), lit(0)).alias("records"),
        ).first()


def _apply_steps(
    records: DataFrame, steps: Sequence[Step], target: Target
) -> DataFrame:
    df = apply_steps(records, steps)
    return df.drop(*(set(records.columns) & set(df.columns) - set(target.schema.names)))


def _report(totals: Row, rows_inserted: int) -> FileLoadReport:
    report = FileLoadReport(
        totals.rejected, totals.records, rows_inserted, totals.records - rows_inserted
    )
    log.info("file load: %s", report)
    return report
