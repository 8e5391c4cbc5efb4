"""Resumable loading of large datasets in checkpointed batches."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_add, date_sub, datediff, lit, pmod

from loadbay import storage
from loadbay.functions.columns import as_column
from loadbay.jobs.load import AppendBatch, AppendBatches, load
from loadbay.sinks.table import Table
from loadbay.workspace import qualify_path

log = logging.getLogger(__name__)

_EPOCH_MONDAY = date(1900, 1, 1)


@dataclass(frozen=True)
class BatchLoad:
    """Appends a source to a table in one batch per period of a time column, oldest first.

    Each batch is written, counted, and then confirmed by a checkpoint file in ``receipt_folder``.
    A rerun overwrites unconfirmed batches and skips confirmed ones, so an interruption never loses
    or duplicates rows. A batch is identified by its start date; rows with a null timestamp form
    the batch ``None``. Weeks start on Monday.

    Time range filters rarely benefit from predicate pushdown, and never for ``timestamp_ntz`` in
    Parquet. Up to ``batches_per_scan`` batches therefore share one scan, and at most that many
    need reprocessing after an interruption.
    """

    source: DataFrame
    target: Table
    time: str
    receipt_folder: str
    days_per_batch: int = 7
    batches_per_scan: int = 16

    def run(self, batches: Sequence[date | None] | None = None) -> int:
        """Load and confirm all pending batches, or those in ``batches``; return the row count."""
        pending = self.pending() if batches is None else self._unconfirmed(batches)
        # A shared scan is split into batches by the time column as stored in the target.
        time_type = self.source.schema[self.time].dataType
        has_time_column = (self.time, time_type) in [
            (c.name, c.dataType) for c in self.target.schema
        ]
        scan_groups = batched(pending, self.batches_per_scan if has_time_column else 1)
        return sum(map(self._write_and_confirm, scan_groups))

    def pending(self) -> list[date | None]:
        """List the non-empty batches that have no checkpoint file."""
        day = as_column(self.time).cast("date")
        batch_start = date_sub(
            day, pmod(datediff(day, lit(_EPOCH_MONDAY)), self.days_per_batch)
        )
        batches = [
            row[0] for row in self.source.select(batch_start).distinct().collect()
        ]
        return self._unconfirmed(batches)

    def write(self, batch: date | None) -> int:
        """Write one batch, then validate and return the number of rows written."""
        batch_df = self.source.where(self._is_in(batch))
        return load(batch_df, self.target, AppendBatch(str(batch))).rows_inserted

    def confirm(self, batch: date | None, row_count: int) -> None:
        """Write the checkpoint file that marks a batch as complete."""
        storage.write_bytes(
            self._receipt(batch), json.dumps({"rows": row_count}).encode()
        )
        log.info("confirmed batch %s of %s with %d rows", batch, self.target, row_count)

    def _write_and_confirm(self, batches: Sequence[date | None]) -> int:
        """Load batches from a single scan, confirming each before the next is committed."""
        if len(batches) == 1:
            count = self.write(batches[0])
            self.confirm(batches[0], count)
            return count
        batches_by_name = {str(batch): batch for batch in batches}
        predicates = {
            name: self._is_in(batch) for name, batch in batches_by_name.items()
        }
        mode = AppendBatches(
            predicates, lambda name, count: self.confirm(batches_by_name[name], count)
        )
        return load(
            self.source.where(reduce(or_, predicates.values())), self.target, mode
        ).rows_inserted

    def _is_in(self, batch: date | None) -> Column:
        time = as_column(self.time)
        time_type = self.source.schema[self.time].dataType
        if batch is None:
            return time.isNull()
        start = lit(batch.isoformat()).cast("date")
        end = date_add(start, self.days_per_batch)
        return (time >= start.cast(time_type)) & (time < end.cast(time_type))

    def _unconfirmed(self, batches: Sequence[date | None]) -> list[date | None]:
        unconfirmed = [
            batch for batch in batches if not storage.exists(self._receipt(batch))
        ]
        return sorted(unconfirmed, key=lambda batch: batch or date.min)

    def _receipt(self, batch: date | None) -> str:
        return f"{qualify_path(self.target.spark, self.receipt_folder)}/{batch}.json"
