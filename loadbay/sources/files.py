"""List folders and fetch files, with all storage I/O running on executors.

A file's bytes are stored inline in the ``content`` column. Jobs that accept files of any size leave
large files in storage and reference them by ``content_path`` instead.
"""

import hashlib
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from loadbay import storage
from loadbay.tasks import flat_map, get_task_count
from loadbay.workspace import new_folder, qualify_path, stage_with_count

INLINE_BYTES = 64 * 2**20
CONTENT = ("content", "content_path")
NO_CONTENT = "there is no content"

_ENTRY_FIELDS = """
    file_name string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz, path string
"""


def list_files(
    spark: SparkSession,
    root: str,
    recursive: bool = False,
    manifest_folder: str | None = None,
) -> DataFrame:
    """List the files in a folder, optionally recursively, without reading their contents.

    Returns ``path``, ``relative_path``, ``folder`` (also relative; '' for the root), ``file_name``,
    ``size_bytes`` and ``modified_at``. Empty and hidden files are included.

    The tree is traversed breadth-first, with each level's folders distributed across tasks. The
    listing is materialised in ``manifest_folder``, so later changes in storage do not affect it.
    """
    manifest_folder = manifest_folder or new_folder(spark, "listing")
    relative_path = concat_ws("/", "folder", "file_name")
    folders = spark.range(1, numPartitions=1).select(
        lit(None).cast("string").alias("folder"),
        lit(qualify_path(spark, root)).alias("path"),
    )
    listings = []
    while True:
        entries = flat_map(
            folders, storage.list_folder, ["path"], _ENTRY_FIELDS, keep=["folder"]
        )
        listing, subfolder_count = stage_with_count(
            entries, manifest_folder, col("is_folder")
        )
        listings.append(listing)
        if not (recursive and subfolder_count):
            break
        folders = listing.where("is_folder").select(
            relative_path.alias("folder"), "path"
        )
        folders = folders.repartition(min(subfolder_count, get_task_count(spark)))

    files = reduce(DataFrame.unionByName, listings).where(~col("is_folder"))
    return files.select(
        "path",
        relative_path.alias("relative_path"),
        coalesce("folder", lit("")).alias("folder"),
        "file_name",
        "size_bytes",
        "modified_at",
    )


def list_feed_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """List the files in each ``feed`` folder, non-recursively. Every action reruns the listing."""
    paths = [qualify_path(spark, folder) for folder in folders.values()]
    table = pa.table({"feed": list(folders), "path": paths})
    feeds_df = spark.createDataFrame(table, "feed string, path string")
    entries = flat_map(
        feeds_df, storage.list_folder, ["path"], _ENTRY_FIELDS, keep=["feed"]
    )
    return entries.where(~col("is_folder")).drop("is_folder")


def with_content_columns(files: DataFrame) -> DataFrame:
    """Add ``content`` or ``content_path`` as a null column if it is missing."""
    column_types = zip(CONTENT, ("binary", "string"))
    missing = {name: dtype for name, dtype in column_types if name not in files.columns}
    return files.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing.items()}
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition file rows across all tasks, since row size understates the work per file."""
    return files.repartition(get_task_count(files.sparkSession))


def fetch_files(manifest: DataFrame) -> DataFrame:
    """Read each row's ``path`` into ``content``, which is null if the file no longer exists.

    Filter the manifest first to avoid fetching unneeded files.
    """

    def fetch(path: str) -> Iterator[tuple]:
        try:
            yield (storage.read_bytes(path),)
        except FileNotFoundError:
            yield (None,)

    return flat_map(
        repartition_files(manifest), fetch, ["path"], "content binary", manifest.columns
    )


def hash_files(manifest: DataFrame) -> DataFrame:
    """Add the ``sha256`` of the file at each row's ``path``. Supports files of any size."""

    def hash_file(path: str) -> Iterator[tuple]:
        with storage.open_file(path) as stream:
            yield (sha256_of(stream),)

    return flat_map(
        repartition_files(manifest),
        hash_file,
        ["path"],
        "sha256 string",
        manifest.columns,
    )


def sha256_of(stream: BinaryIO) -> str:
    """Return the SHA-256 hex digest of a stream, reading it in chunks."""
    digest = hashlib.sha256()
    while chunk := stream.read(storage.CHUNK_BYTES):
        digest.update(chunk)
    return digest.hexdigest()
