"""Drop-folder ingestion: select, route, unzip, decrypt, land by date and import files.

*Entries* are the listing rows of the feed folders: ``file_id``, ``feed``, ``file_name``,
``entry_type``, ``modified_at``, and ``content`` or ``content_path``.

File content is never shuffled. The task that unpacks a file writes it to a staging folder,
deduplication runs on metadata only, and the selected files are then renamed into place.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from loadbay import storage
from loadbay.functions.columns import columns_except
from loadbay.functions.crypto import EncryptionKey
from loadbay.functions.paths import join_path
from loadbay.functions.text import matches_glob
from loadbay.functions.times import at, in_range
from loadbay.operators.ranking import first_per_key
from loadbay.operators.routing import (
    route_matched_files,
    filter_matched_entries,
    with_landing_folder,
)
from loadbay.operators.schedule import Schedule
from loadbay.operators.skew import skew_join
from loadbay.operators.unpack import unpack
from loadbay.sinks.files import quarantine_stored_files, write_files
from loadbay.sinks.table import Table
from loadbay.sources import files as file_sources
from loadbay.sources.files import (
    CONTENT,
    NO_CONTENT,
    fetch_files,
    list_feed_files,
    repartition_files,
)
from loadbay.sources.records import Layout, explode_records, parse_files
from loadbay.sources.stored_text import StoredText, is_splittable
from loadbay.sources.text_layouts import Delimited
from loadbay.tasks import flat_map
from loadbay.workspace import (
    cached,
    qualify_path,
    scratch_folder,
    stage,
    stage_with_count,
)

log = logging.getLogger(__name__)

_DELIVERY_KEYS = ["spec_id", "file_id"]
_OBJECT_KEYS = ["spec_id", "file_date", "object_key"]
_RECENCY_COLUMNS = ["modified_at", "tie_break", "file_id"]
_ORIGIN_SCHEMA = """
    spec_id bigint, object_key string, landed_name string, file_date string, run_date date,
    file_id bigint
"""
_MANIFEST_SCHEMA = f"""
    {_ORIGIN_SCHEMA}, modified_at timestamp_ntz, tie_break string, is_imported boolean,
    size_bytes bigint, sha256 string
"""
_RUN_SCHEMA = """
    run string, spec_id bigint, files_taken bigint, files_failed bigint, objects_landed bigint,
    rows_imported bigint, outcome string
"""
_ARRIVAL_SCHEMA = """
    file_id bigint, spec_id bigint, file_date string, status string, object_count int,
    rows_imported bigint
"""
_BY_RUN_DATE = {"day": "run_date"}
_BY_RUN_MONTH = {"month": "trunc(run_date, 'month')"}


class _LandingResult(NamedTuple):
    """The matched and failed deliveries, and the landed and unstorable objects."""

    taken: DataFrame
    failed: DataFrame
    landed: DataFrame
    unstorable: DataFrame
    has_large_imports: bool
    scratch: str


class _ImportResult(NamedTuple):
    """The ``record_count`` and ``error`` of each file to import, and the valid files' records."""

    verdicts: DataFrame
    records: DataFrame


@dataclass(frozen=True, kw_only=True)
class DropFolder:
    """The ingestion workflow for a set of feeds, with all output stored under ``root``.

    Files land in ``landing/``, next to the ``manifest``, ``records``, ``runs``, ``arrivals`` and
    ``quarantine`` tables. Use a root for either scheduled runs or arrivals, not both.

    Attributes:
        specs: Rules for matching and processing files, see :mod:`loadbay.operators.routing`.
        columns: Maps each header name to import to its column name in ``records``.
        layout: The format used to parse landed files.
        key: The encryption key for specs that decrypt.
    """

    specs: DataFrame
    schedule: Schedule
    root: str
    columns: Mapping[str, str]
    layout: Layout = Delimited()
    key: EncryptionKey | None = None

    @property
    def manifest(self) -> Table:
        """One row per spec, date and object key, describing its latest delivery."""
        return self._table("manifest", _MANIFEST_SCHEMA, _BY_RUN_MONTH)

    @property
    def records(self) -> Table:
        """The imported records of the objects in the manifest."""
        origin_fields = StructType.fromDDL(f"{_ORIGIN_SCHEMA}, record_no bigint").fields
        data_fields = [
            StructField(name, StringType()) for name in self.columns.values()
        ]
        return self._table(
            "records", StructType(origin_fields + data_fields), _BY_RUN_DATE
        )

    @property
    def runs(self) -> Table:
        """The counts and outcome of each scheduled run, per spec."""
        return self._table("runs", _RUN_SCHEMA)

    @property
    def arrivals(self) -> Table:
        """The counts and status recorded by :meth:`handle_arrivals`, per file and spec."""
        return self._table("arrivals", _ARRIVAL_SCHEMA)

    def landed_objects(self) -> DataFrame:
        """Return the latest manifest row for each spec and object key."""
        return first_per_key(
            self.manifest.read(), ["spec_id", "object_key"], _latest_first()
        )

    def pick_up(
        self, folders: Mapping[str, str], execution_date: datetime
    ) -> DataFrame:
        """Execute a scheduled run on source folders, keyed by feed; see :meth:`catch_up`."""
        until = execution_date + self.schedule.period
        return self.catch_up(folders, dict.fromkeys(folders, execution_date), until)

    def catch_up(
        self, folders: Mapping[str, str], after: Mapping[str, datetime], until: datetime
    ) -> DataFrame:
        """Execute :meth:`run` on source folders, with a separate start time for each feed.

        The folders are listed first, and only in-range files that match a spec are fetched. Ties
        on modification time are broken by file name, with the greater name treated as later.
        """
        spark = self.specs.sparkSession
        starts = (when(col("feed") == feed, at(start)) for feed, start in after.items())
        is_in_range = (col("modified_at") > coalesce(*starts)) & (
            col("modified_at") <= at(until)
        )
        with scratch_folder(spark, "pick-up") as scratch:
            entries = stage(
                list_feed_files(spark, folders).where(is_in_range), scratch
            ).withColumns(
                {
                    "file_id": xxhash64("feed", "file_name", "modified_at"),
                    "entry_type": lit("file"),
                    "tie_break": col("file_name"),
                }
            )
            matched = filter_matched_entries(entries, self.specs).withColumnRenamed(
                "path", "content_path"
            )
            return self.run(
                repartition_files(matched),
                min(after.values()),
                until,
                feeds=list(folders),
            )

    def run_window(self, entries: DataFrame, execution_date: datetime) -> DataFrame:
        """Execute the scheduled run whose window starts at ``execution_date``; see :meth:`run`."""
        return self.run(entries, execution_date, execution_date + self.schedule.period)

    def run(
        self,
        entries: DataFrame,
        after: datetime | None = None,
        until: datetime = datetime.max,
        feeds: Sequence[str] | None = None,
    ) -> DataFrame:
        """Land and import the files modified in a time range, by default since the schedule began.

        A file lands in the folder for the end of its window. Objects are deduplicated by spec, date
        and name, including across runs, preferring the latest modification time, then the highest
        file id, then the last archive member. The selected object's records replace those of the
        previous version, so runs are idempotent.

        Objects from different specs or dates may share an object key. Each is imported from its
        own content, and only the latest is kept in the landing area.

        Returns the run report, with one row per spec. A spec with no files is 'skipped'.
        """
        scope = _RunScope(after or self.schedule.start, until, feeds)
        with (
            self._landing(scope.select(entries)) as landing,
            self._importing(landing) as imported,
        ):
            self._quarantine(scope.name, landing, imported.verdicts)
            self._replace_objects(self.records, imported.records, landing.landed)
            self._replace_objects(self.manifest, landing.landed, landing.landed)
            counts = _aggregate_run_counts(landing, imported.verdicts, ["spec_id"])
            outcome = when(col("files_taken") > 0, "done").otherwise("skipped")
            report = (
                self.specs.where(scope.has_feed)
                .select("spec_id", lit(scope.name).alias("run"))
                .join(counts, "spec_id", "left")
                .fillna(0)
                .withColumn("outcome", outcome)
            )
            self.runs.append(report, scope.name)
        log.info("finished run %s below %s", scope.name, self.root)
        return self.runs.read().where(col("run") == scope.name).drop("run")

    def land(
        self,
        entries: DataFrame,
        after: datetime | None = None,
        until: datetime = datetime.max,
        feeds: Sequence[str] | None = None,
    ) -> None:
        """Land files as :meth:`run` does, for a root whose files are imported by another job."""
        scope = _RunScope(after or self.schedule.start, until, feeds)
        with self._landing(scope.select(entries)) as landing:
            self._quarantine(scope.name, landing)
            self._replace_objects(self.manifest, landing.landed, landing.landed)

    def handle_arrivals(self, entries: DataFrame, batch_id: int | str) -> None:
        """Land and import one batch of entries on arrival, regardless of modification time.

        A file lands in the folder for the end of its ``arrived_at`` window, under its file id, so
        redelivering a file name overwrites nothing. Replaying a batch replaces its earlier output.
        """
        with (
            self._landing(entries, on_arrival=True) as landing,
            self._importing(landing) as imported,
        ):
            self._quarantine(batch_id, landing, imported.verdicts)
            self.records.append(imported.records, batch_id)
            self.manifest.append(landing.landed, batch_id)
            counts = _aggregate_run_counts(
                landing, imported.verdicts, ["file_id", "spec_id", "file_date"]
            )
            status = when(col("files_failed") > 0, "failed").otherwise("landed")
            report = counts.withColumnRenamed("objects_landed", "object_count")
            self.arrivals.append(report.withColumn("status", status), batch_id)

    def _table(
        self,
        name: str,
        schema: StructType | str,
        partition_by: Mapping[str, str] | None = None,
    ) -> Table:
        return Table.create(
            self.specs.sparkSession, f"{self.root}/{name}", schema, partition_by
        )

    @contextmanager
    def _landing(
        self, entries: DataFrame, on_arrival: bool = False
    ) -> Iterator[_LandingResult]:
        """Land entries and yield the result, whose staged data is deleted when the context exits.

        If any part of a delivery fails to unpack, none of it is landed.
        """
        window_end = self.schedule.window_end(
            "arrived_at" if on_arrival else "modified_at"
        )
        routed = route_matched_files(entries, self.specs).withColumn(
            "window_end", window_end
        )
        with_folder = with_landing_folder(routed, col("window_end"))
        with (
            scratch_folder(entries.sparkSession, "landing") as scratch,
            scratch_folder(
                entries.sparkSession, "run", f"{self.root}/_incoming"
            ) as staging_folder,
        ):
            # Keep an archive's raw content only if it may need to be quarantined.
            needs_content = col("is_object") | col("decrypt") | isnotnull("error")
            unpacked = unpack(with_folder, self.key, staging_folder)
            unpacked = unpacked.withColumns(
                {c: when(needs_content, col(c)) for c in CONTENT}
            )
            unique_name = concat_ws("_", *_DELIVERY_KEYS, "member_no")
            staged = write_files(unpacked, staging_folder, unique_name, scratch)

            missing_error = when(col("is_object") & isnull("path"), NO_CONTENT)
            errors = staged.withColumn(
                "error", coalesce("error", missing_error)
            ).dropna(subset="error")
            failures = errors.groupBy(_DELIVERY_KEYS).agg(F.min("error").alias("error"))
            candidates = skew_join(
                staged.where("is_object"), failures, _DELIVERY_KEYS, "left_anti"
            )
            key_parts = (
                ["folder", "file_id", "name"] if on_arrival else ["folder", "name"]
            )
            latest = self._winners(
                candidates, join_path(*key_parts), with_earlier_runs=not on_arrival
            )
            moved, large_count = stage_with_count(
                self._moved(latest), scratch, self._is_large_import
            )

            matched = staged.where(col("member_no") == 0).drop("error")
            landed = moved.where(isnull("error"))
            unstorable = moved.dropna(subset="error")
            failed = matched.join(failures, _DELIVERY_KEYS)
            yield _LandingResult(
                matched,
                failed,
                landed.drop("error"),
                unstorable,
                large_count > 0,
                scratch,
            )

    def _winners(
        self, candidates: DataFrame, object_key: Column, with_earlier_runs: bool
    ) -> DataFrame:
        """Deduplicate object metadata; ``holds_key`` flags the object to store at each key."""
        tie_break = col("tie_break") if "tie_break" in candidates.columns else lit("")
        objects = candidates.select(
            "spec_id",
            object_key.alias("object_key"),
            col("name").alias("landed_name"),
            "file_date",
            col("window_end").cast("date").alias("run_date"),
            "file_id",
            "modified_at",
            tie_break.alias("tie_break"),
            (col("do_import") & matches_glob("name", col("import_glob"))).alias(
                "is_imported"
            ),
            "size_bytes",
            "sha256",
            "path",
            "member_no",
        )
        # Stored objects have a null member number, which ranks them last only in a tie with a
        # rerun of the same delivery.
        if with_earlier_runs and not self.manifest.is_new():
            existing = self.manifest.read().join(objects, "object_key", "left_semi")
            objects = objects.unionByName(existing, allowMissingColumns=True)
        latest_first = [*_latest_first(), desc("member_no")]
        key_window = Window.partitionBy("object_key").orderBy(*latest_first, "spec_id")
        return (
            first_per_key(objects, _OBJECT_KEYS, latest_first)
            .withColumn("holds_key", row_number().over(key_window) == 1)
            .dropna(subset="member_no")
            .drop("member_no")
        )

    def _moved(self, objects: DataFrame) -> DataFrame:
        """Move ``holds_key`` files into the landing area, and set ``error`` for invalid keys."""
        landing_root = qualify_path(objects.sparkSession, f"{self.root}/landing")

        def move(path: str, key: str, holds_key: bool) -> Iterator[tuple]:
            if not storage.is_valid_key(key):
                yield path, storage.UNSTORABLE
            elif holds_key:
                storage.move_file(path, storage.resolve_key(landing_root, key))
                yield storage.resolve_key(landing_root, key), None
            else:
                yield path, None

        inputs = ["path", "object_key", "holds_key"]
        passthrough = columns_except(objects, "path")
        return flat_map(
            repartition_files(objects),
            move,
            inputs,
            "path string, error string",
            passthrough,
        )

    @property
    def _is_large_import(self) -> Column:
        is_large = col("size_bytes") > file_sources.INLINE_BYTES
        return col("is_imported") & is_large & lit(is_splittable(self.layout))

    @contextmanager
    def _importing(self, landing: _LandingResult) -> Iterator[_ImportResult]:
        """Parse the files to import and yield the result. Large files are split across tasks."""
        small_files = landing.landed.where(col("is_imported") & ~self._is_large_import)
        with cached(
            parse_files(fetch_files(small_files), self.layout).drop("content")
        ) as parsed:
            parse_results = parsed.drop("header", "pieces")
            records = explode_records(parsed, self.layout, self.columns)
            if landing.has_large_imports:
                large_files = landing.landed.where(self._is_large_import)
                stored = StoredText.check(large_files, self.layout, landing.scratch)
                parse_results = parse_results.unionByName(stored.verdicts())
                records = records.unionByName(stored.records(self.columns))
            yield _ImportResult(parse_results, records)

    def _replace_objects(self, table: Table, df: DataFrame, landed: DataFrame) -> None:
        """Replace the landed objects' rows, rewriting only partitions with old or new rows.

        The manifest is used to locate the old rows, so it must be updated last. That way, retrying
        an interrupted run finds the same partitions.
        """
        if table.is_new():
            table.append(df)
            return
        keys = landed.select(_OBJECT_KEYS)
        replaced = self.manifest.read().join(keys, _OBJECT_KEYS, "left_semi")
        partitions = table.partitions_of(
            landed.select("run_date").union(replaced.select("run_date"))
        )
        retained = skew_join(table.read(partitions), keys, _OBJECT_KEYS, "left_anti")
        table.replace_partitions(
            retained.unionByName(df.select(retained.columns)), partitions
        )

    def _quarantine(
        self, batch_id: int | str, landing: _LandingResult, *parse_results: DataFrame
    ) -> None:
        renames = {"landed_name": "file_name"}
        stage_results = (
            df.withColumnsRenamed(renames)
            for df in (landing.failed, landing.unstorable, *parse_results)
        )
        columns = [
            "spec_id",
            "file_id",
            "file_name",
            "path",
            col("error").alias("reason"),
        ]
        rejected = [
            files.dropna(subset="error").select(columns) for files in stage_results
        ]
        combined = reduce(DataFrame.unionByName, rejected).hint("rebalance")
        quarantine_stored_files(combined, f"{self.root}/quarantine", batch_id)


@dataclass(frozen=True)
class _RunScope:
    """The feeds and modification time range that a run covers."""

    after: datetime
    until: datetime
    feeds: Sequence[str] | None

    @property
    def name(self) -> str:
        bounds = [f"{time:%Y%m%dT%H%M%S}" for time in (self.after, self.until)]
        return "_".join([*bounds, *sorted(self.feeds or ())])

    @property
    def has_feed(self) -> Column:
        return lit(True) if self.feeds is None else col("feed").isin(list(self.feeds))

    def select(self, entries: DataFrame) -> DataFrame:
        return entries.where(
            self.has_feed & in_range("modified_at", self.after, self.until)
        )


def _latest_first() -> list[Column]:
    return [desc(name) for name in _RECENCY_COLUMNS]


def _aggregate_run_counts(
    landing: _LandingResult, parse_results: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count files, failures, objects and records per key in a single aggregation."""
    metrics = {
        "files_taken": (landing.taken, lit(1)),
        "files_failed": (landing.failed, lit(1)),
        "objects_landed": (landing.landed, lit(1)),
        "rows_imported": (parse_results.where(isnull("error")), col("record_count")),
    }
    counts = (
        df.select(*keys, count.alias(name)) for name, (df, count) in metrics.items()
    )
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    return (
        combined.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .fillna(0)
    )
