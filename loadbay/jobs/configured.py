"""Run drop folder jobs defined by layered YAML settings."""

import posixpath
import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, ltrim, map_from_arrays

from loadbay import storage
from loadbay.formats.settings import effective_settings, yaml_as_json
from loadbay.functions.paths import join_path
from loadbay.jobs.drop_folder import DropFolder
from loadbay.operators.schedule import Schedule
from loadbay.operators.settings import read_file_specs
from loadbay.workspace import qualify_path

# Config keys for the per-feed settings files, start date, schedule, inbound directory
# and bucket.
FEED_FILES = "config_filenames"
START_DATE = "dag_start_date"
SCHEDULE = "dag_schedule_interval"
INBOUND_PATH = "remote_inbound_path"
BUCKET = "s3_bucket"

_DAILY_AT_NOON = "0 12 * * *"


@dataclass(frozen=True)
class Feed:
    """Configuration for a single feed, excluding its file specs."""

    start: datetime
    inbound_path: str
    bucket: str

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "Feed":
        """Parse settings with a start date like '2020, 3, 26' and daily cron like '0 12 * * *'."""
        required_keys = START_DATE, INBOUND_PATH, BUCKET
        if missing := [name for name in required_keys if not settings.get(name)]:
            raise ValueError(f"these settings are missing: {', '.join(missing)}")
        cron_match = re.fullmatch(
            r"(\d+) (\d+) \* \* \*", settings.get(SCHEDULE, _DAILY_AT_NOON)
        )
        if cron_match is None:
            raise ValueError(f"{settings[SCHEDULE]!r} is no daily schedule")
        year, month, day = map(int, re.findall(r"\d+", settings[START_DATE]))
        start = datetime(year, month, day, int(cron_match[2]), int(cron_match[1]))
        return cls(start, settings[INBOUND_PATH].strip("/"), settings[BUCKET])


def run_configured(
    spark: SparkSession,
    base_file: str,
    environment: str,
    roots: Mapping[str, str],
    until: datetime,
    **options: Any,
) -> DropFolder:
    """Land and import the files of every configured feed, from its start up to ``until``.

    The base file lists one settings file per feed, in the same directory and named after the feed.
    Feed settings override base settings, and each file's environment section overrides DEFAULT.
    ``roots`` maps each feed to its server's mount point, which its inbound path is relative to.
    Files land in their feed's bucket. ``options`` are passed to the returned :class:`DropFolder`.
    """
    base_file = qualify_path(spark, base_file)

    def load_settings(*paths: str) -> dict[str, Any]:
        documents = [yaml_as_json(storage.read_bytes(path).decode()) for path in paths]
        return effective_settings(documents, environment)

    feed_files = {
        posixpath.splitext(name)[0]: storage.resolve_key(
            posixpath.dirname(base_file), name
        )
        for name in load_settings(base_file).get(FEED_FILES) or ()
    }
    feeds = {
        name: Feed.from_settings(load_settings(base_file, path))
        for name, path in feed_files.items()
    }
    names = lit(list(feeds))
    buckets = lit([feed.bucket for feed in feeds.values()])
    bucket = map_from_arrays(names, buckets).cast("map<string, string>")[col("feed")]
    landing_pattern = join_path(bucket, ltrim("directory_pattern", lit("/")))
    specs_df = read_file_specs(spark, base_file, feed_files, environment)
    workflow = DropFolder(
        specs=specs_df.withColumn("directory_pattern", landing_pattern),
        schedule=Schedule(until),
        **options,
    )

    # Feeds scheduled at the same time of day share windows, so process them in a single run.
    starts_by_time = defaultdict(dict)
    for name, feed in feeds.items():
        starts_by_time[feed.start.time()][name] = feed.start
    for feed_starts in starts_by_time.values():
        folders = {
            name: f"{roots[name]}/{feeds[name].inbound_path}" for name in feed_starts
        }
        replace(workflow, schedule=Schedule(min(feed_starts.values()))).catch_up(
            folders, feed_starts, until
        )
    return workflow
