"""Writing files under exact names, from the tasks that hold or stream their bytes."""

import hashlib
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from loadbay import storage
from loadbay.functions.columns import as_column, columns_except
from loadbay.sinks.table import quarantine
from loadbay.sources import files as file_sources
from loadbay.sources.files import CONTENT, with_content_columns
from loadbay.tasks import flat_map
from loadbay.workspace import qualify_path, stage_with_count

_WRITTEN_FIELDS = "size_bytes bigint, sha256 string, path string, _refused_key string"


def write_files(
    files: DataFrame,
    root: str,
    key: str | Column,
    manifest_folder: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Write each row's ``content``, or the file at its ``content_path``, to its key below ``root``.

    Keys must be unique. A file appears only when it is complete, replaces what is there, and never
    lies outside the root. One whose key is too long for any store goes to the quarantine table,
    with the ``key`` and a reason; without that table, it fails the job.

    Returns the manifest, which is kept in ``manifest_folder``: the rows without their content, and
    with its ``size_bytes``, ``sha256`` and ``path``. A row without content, or whose file has gone,
    writes nothing and has null in all three.
    """
    root = qualify_path(files.sparkSession, root)
    refuge = (
        quarantine_path and f"{qualify_path(files.sparkSession, quarantine_path)}/files"
    )

    def write(name: str, content: bytes | None, source: str | None) -> Iterator[tuple]:
        if content is None and not (source and storage.exists(source)):
            yield None, None, None, None
            return
        is_refused = bool(refuge) and not storage.is_valid_key(name)
        path = (
            f"{refuge}/{uuid.uuid4().hex}"
            if is_refused
            else storage.resolve_key(root, name)
        )
        if content is None:
            size, digest = storage.copy_file(source, path)
        else:
            storage.write_bytes(path, content)
            size = len(content)
            digest = hashlib.sha256(content).hexdigest()
        yield size, digest, path, name if is_refused else None

    carried = columns_except(files, *CONTENT, "size_bytes", "sha256", "path")
    inputs = [as_column(key), *CONTENT]
    written = flat_map(
        with_content_columns(files), write, inputs, _WRITTEN_FIELDS, carried
    )
    manifest, refusals = stage_with_count(
        written, manifest_folder, isnotnull("_refused_key")
    )
    if refusals:
        refused = manifest.select(col("_refused_key").alias("key"), "path").dropna()
        quarantine(
            refused.withColumn("reason", lit(storage.UNSTORABLE)), quarantine_path
        )
    return manifest.drop("_refused_key")


def quarantine_stored_files(
    files: DataFrame, table_path: str, batch: str | int | None = None
) -> int:
    """Keep the rejected files at each row's ``path`` in a table, and return their number.

    A small file becomes the row's ``content``. A large one is copied to its ``content_path``.
    """
    refuge = f"{qualify_path(files.sparkSession, table_path)}/files"
    limit = file_sources.INLINE_BYTES

    def keep(path: str | None) -> Iterator[tuple]:
        if path is None:
            yield None, None
        elif storage.get_file_size(path) <= limit:
            yield storage.read_bytes(path), None
        else:
            copy = f"{refuge}/{uuid.uuid4().hex}"
            storage.copy_file(path, copy)
            yield None, copy

    fields = "content binary, content_path string"
    carried = columns_except(files, "path")
    return quarantine(
        flat_map(files, keep, ["path"], fields, carried), table_path, batch
    )
