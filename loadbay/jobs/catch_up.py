"""Resumable backfill of missed feed ingestion windows."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, octet_length

from loadbay.functions.times import at, in_range
from loadbay.operators.routing import filter_matched_entries
from loadbay.operators.schedule import Schedule
from loadbay.operators.skew import skew_join
from loadbay.sinks.table import Table

log = logging.getLogger(__name__)

_WINDOW_KEYS = ["feed", "window_end"]
_WINDOW_SCHEMA = "feed string, window_end timestamp_ntz"
_FILE_SCHEMA = f"""
    {_WINDOW_SCHEMA}, file_id bigint, file_name string, size_bytes bigint, content binary
"""


@dataclass(frozen=True)
class CatchUpJob:
    """Ingests the files for every window missing from a feed's run log, then logs those windows.

    All missed windows are processed in one pass over the entries. Reprocessing a window overwrites
    its partition, and windows are logged together after all are stored. A window is therefore never
    logged before an earlier one, and an interruption never loses or duplicates a file.

    Attributes:
        entries, specs: See :class:`loadbay.jobs.drop_folder.DropFolder`.
        root: The directory containing the ``files`` and ``log`` tables.
    """

    entries: DataFrame
    specs: DataFrame
    schedule: Schedule
    root: str

    @property
    def files(self) -> Table:
        """The ingested files and their content, partitioned by feed and window."""
        partition_by = {"from_feed": "feed", "window": "window_end"}
        return Table.create(
            self.specs.sparkSession, f"{self.root}/files", _FILE_SCHEMA, partition_by
        )

    @property
    def run_log(self) -> Table:
        """The run log, with one row per feed and completed window, including empty windows."""
        schema = f"{_WINDOW_SCHEMA}, file_count bigint, byte_count bigint"
        return Table.create(self.specs.sparkSession, f"{self.root}/log", schema)

    def run(self, through: datetime) -> int:
        """Process all pending windows ending at or before ``through``; return the window count."""
        self.store(through)
        return self.log_stored(through)

    def store(self, through: datetime) -> int:
        """Store the files in pending windows that match a spec; return the file count."""
        in_range_df = self.entries.where(
            in_range("modified_at", self.schedule.start, through)
        )
        matched_df = filter_matched_entries(in_range_df, self.specs)
        windowed_df = matched_df.withColumn(
            "window_end", self.schedule.window_end("modified_at")
        )
        pending_files_df = skew_join(
            windowed_df, self._pending(through), _WINDOW_KEYS, "left_semi"
        )
        with_size_df = pending_files_df.withColumn(
            "size_bytes", octet_length("content")
        )
        return self.files.replace_partitions(with_size_df)["rows"]

    def log_stored(self, through: datetime) -> int:
        """Append pending windows to the run log with their stored file and byte counts."""
        files = self.files
        pending_df = self._pending(through)
        stats_df = (
            files.read(files.partitions_of(pending_df))
            .groupBy(_WINDOW_KEYS)
            .agg(
                F.count("*").alias("file_count"),
                F.sum("size_bytes").alias("byte_count"),
            )
        )
        count = self.run_log.append(
            pending_df.join(stats_df, _WINDOW_KEYS, "left").fillna(0).repartition(1)
        )
        log.info("logged %d windows through %s", count, through)
        return count

    def _pending(self, through: datetime) -> DataFrame:
        first_end = at(self.schedule.start + self.schedule.period)
        window_ends = explode(self.schedule.boundaries(first_end, at(through))).alias(
            "window_end"
        )
        windows_df = self.specs.select("feed").distinct().select("feed", window_ends)
        return windows_df.join(self.run_log.read(), _WINDOW_KEYS, "left_anti")
