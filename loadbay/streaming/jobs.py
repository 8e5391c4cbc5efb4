"""Structured Streaming load jobs.

After a failure, Spark replays the last micro-batch with the same batch ID. Every job here either
writes its rows under that ID or upserts them by version, so replays are idempotent. No job uses a
watermark, so late data is never dropped.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.columns import quote_columns
from loadbay.jobs.drop_folder import DropFolder
from loadbay.jobs.file_load import FileLoader
from loadbay.jobs.incremental import upsert
from loadbay.jobs.load import AppendBatch, load
from loadbay.jobs.lookup_load import SplitTables, load_through_lookup
from loadbay.operators.lookup import Lookup
from loadbay.operators.schedule import Schedule, window_totals
from loadbay.sinks.table import Table
from loadbay.workspace import cached, new_folder, stage


@dataclass(frozen=True)
class StreamingConfig:
    """Checkpoint location and trigger interval for a streaming job.

    Without an ``interval`` such as '5 minutes', the query processes all available data and then
    stops, which suits scheduled runs.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its batch ID."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(handler).outputMode(mode).trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()


def start_file_load(
    files: DataFrame, loader: FileLoader, target: Table, progress: StreamingConfig
) -> StreamingQuery:
    """Validate, transform and append each incoming file exactly once."""
    return progress.start(
        files, lambda df, batch_id: loader.load(df, target, AppendBatch(batch_id))
    )


def start_drop_folder(
    entries: DataFrame, workflow: DropFolder, progress: StreamingConfig
) -> StreamingQuery:
    """Land and import each incoming entry once per matching spec."""
    return progress.start(entries, workflow.handle_arrivals)


def start_lookup_split(
    rows: DataFrame, lookup: Lookup, tables: SplitTables, progress: StreamingConfig
) -> StreamingQuery:
    """Join a stream to a static lookup table and append rows to the matched or unmatched table.

    The lookup table is read and reduced once at query start, not once per micro-batch.
    """
    lookup = lookup.prepared(new_folder(rows.sparkSession, "stream-lookup"))

    def split_batch(df: DataFrame, batch_id: int) -> None:
        load_through_lookup(
            df, lookup, tables.matched, tables.unmatched, AppendBatch(batch_id)
        )

    return progress.start(rows, split_batch)


def start_upsert(
    rows: DataFrame,
    target: Table,
    keys: Sequence[str],
    version: str,
    progress: StreamingConfig,
) -> StreamingQuery:
    """Upsert a stream, keeping the highest version of each key regardless of arrival order."""
    return progress.start(rows, lambda df, _: upsert(df, target, keys, version))


def start_window_totals(
    rows: DataFrame,
    schedule: Schedule,
    time: str,
    group_by: Sequence[str],
    sums: Sequence[Column],
    target: Table,
    progress: StreamingConfig,
) -> StreamingQuery:
    """Maintain a table of ``row_count`` and other aggregates per schedule window and group.

    The state store holds one entry per window and group. Only the totals updated by a micro-batch
    are upserted, using the monotonically increasing ``row_count`` as the version.
    """
    totals = window_totals(
        rows, schedule, time, group_by, [count("*").alias("row_count"), *sums]
    )

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        # An upsert reads its source more than once only if the target is partitioned.
        with cached(updates_df) if target.partition_by else nullcontext():
            upsert(updates_df, target, ["window_start", *group_by], "row_count")

    return progress.start(totals, upsert_batch, mode="update")


def start_new_keys(
    rows: DataFrame,
    known: DataFrame,
    keys: Sequence[str],
    target: Table,
    progress: StreamingConfig,
) -> StreamingQuery:
    """Append each key missing from a static table exactly once, on its first occurrence.

    A key is new if its first and last occurrences are in the same micro-batch. Unlike
    ``dropDuplicates``, this aggregation combines duplicates before the shuffle. The static table
    is deduplicated once at query start, and its keys never enter the state store. State for other
    keys never expires, so use the RocksDB state store when key cardinality is high.
    """
    key_cols = quote_columns(keys)
    known = stage(
        known.select(key_cols).distinct(), new_folder(rows.sparkSession, "known-keys")
    )
    new_keys = (
        rows.join(known, list(keys), "left_anti")
        .select(*key_cols, current_timestamp().alias("_batch_time"))
        .groupBy(key_cols)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .select(key_cols)
    )
    return progress.start(
        new_keys,
        lambda df, batch_id: load(df, target, AppendBatch(batch_id)),
        mode="update",
    )
