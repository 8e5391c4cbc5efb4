"""Poll drop folders for new and modified files.

Spark's built-in file source skips empty files, hidden files, and files redelivered under the same
name. To avoid missing these, the watcher compares folder listings against an ingestion log.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, translate
from pyspark.sql.streaming import StreamingQuery

from loadbay import storage
from loadbay.functions.paths import join_path
from loadbay.sinks.files import write_files
from loadbay.sinks.table import Table
from loadbay.sources.files import fetch_files, list_feed_files, repartition_files
from loadbay.streaming.sources import read_parquet_stream
from loadbay.workspace import scratch_folder, stage_with_count

log = logging.getLogger(__name__)

_VERSION_COLUMNS = ["feed", "file_name", "modified_at", "size_bytes"]
_LOG_SCHEMA = """
    feed string, file_name string, modified_at timestamp_ntz, size_bytes bigint, sha256 string,
    path string
"""


@dataclass(frozen=True)
class FolderWatcher:
    """Ingests every version of every file in ``folders`` (keyed by feed) exactly once.

    A version is identified by feed, file name, modification time and size, with no age limit. Each
    version is copied to ``files`` and logged in the ``pickups`` table, both under ``root``. Files
    are copied before their log rows are committed, so an interrupted poll only causes some files
    to be copied again.
    """

    spark: SparkSession = field(repr=False)
    folders: Mapping[str, str]
    root: str

    @property
    def pickups(self) -> Table:
        """The log of ingested file versions, with the ``sha256`` and ``path`` of each copy."""
        return Table.create(self.spark, f"{self.root}/pickups", _LOG_SCHEMA)

    def poll(self) -> int:
        """Ingest all new file versions and return the number ingested."""
        ingestion_log = self.pickups
        with scratch_folder(self.spark, "watch") as scratch_dir:
            listing_df = list_feed_files(self.spark, self.folders)
            listing_df = listing_df.join(
                ingestion_log.read(), _VERSION_COLUMNS, "left_anti"
            )
            new_files_df, new_count = stage_with_count(
                listing_df, scratch_dir, lit(True)
            )
            if not new_count:
                return 0
            timestamp = translate(col("modified_at").cast("string"), " -:", "T")
            key = join_path(
                "feed", concat_ws("-", timestamp, "listed_bytes"), "file_name"
            )
            source_df = new_files_df.withColumnsRenamed(
                {"path": "content_path", "size_bytes": "listed_bytes"}
            )
            copied_df = write_files(
                repartition_files(source_df),
                f"{self.root}/files",
                key,
                scratch_dir,
                f"{self.root}/quarantine",
            )
            # Files modified or deleted since the listing are deferred to the next poll.
            ingested_count = ingestion_log.append(
                copied_df.where("size_bytes = listed_bytes")
            )
        log.info("picked up %d files into %s", ingested_count, self.root)
        return ingested_count

    def start(self, interval: str) -> StreamingQuery:
        """Poll at an interval such as '5 minutes', until the query is stopped."""
        rate_df = self.spark.readStream.load(format="rate", numPartitions=1)
        writer = rate_df.writeStream.foreachBatch(lambda *_: self.poll())
        writer = writer.option("checkpointLocation", f"{self.root}/clock")
        return writer.trigger(processingTime=interval).start()

    def stream(self) -> DataFrame:
        """Stream the ingested files with their ``content``, for a job with its own checkpoint."""
        data_dir = f"{self.pickups.path}/data"
        storage.make_folder(data_dir)
        return fetch_files(
            read_parquet_stream(
                self.spark, data_dir, _LOG_SCHEMA, recursiveFileLookup=True
            )
        )
