"""Jobs that encrypt, decrypt and extract files into a folder.

Input files have ``file_id``, ``file_name`` and ``content``. Names need not be unique, so each
file's output is written to ``<folder>/files/<file_id>/``. Next to ``files`` are ``manifest``, which
each job also returns, ``quarantine``, and ``unstorable`` for outputs whose names are too long. A
failure in one file does not affect the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, nullif, when

from loadbay.functions.crypto import EncryptionKey, seal, try_decrypt
from loadbay.functions.paths import base_name, join_path, encrypted_file_name, stem
from loadbay.operators.listings import NameFilter, name_filter_to_column
from loadbay.operators.unpack import MAX_DEPTH, unpack_nested
from loadbay.sinks.files import quarantine_stored_files, write_files
from loadbay.sinks.table import quarantine
from loadbay.sources.archives import with_members
from loadbay.sources.files import CONTENT, repartition_files
from loadbay.workspace import cached, scratch_folder

_FILE_COLUMNS = ["file_id", "file_name", "content"]
# Archives with more members than this are repartitioned to spread the writes across all tasks.
_MEMBERS_PER_TASK = 1000


def encrypt_to_folder(
    files: DataFrame, key: EncryptionKey, folder: str, name_filter: NameFilter = None
) -> DataFrame:
    """Encrypt each file with a fresh nonce. ``output_name`` is the file name plus '.gpg'."""
    encrypted = files.where(name_filter_to_column(name_filter)).select(
        "file_id",
        encrypted_file_name("file_name").alias("output_name"),
        seal("content", key.column(files.sparkSession)).alias("content"),
    )
    return _store_outputs(encrypted, folder)


def decrypt_to_folder(
    files: DataFrame, key: EncryptionKey, folder: str, name_filter: NameFilter = None
) -> DataFrame:
    """Decrypt each file. ``output_name`` is the file name without its extension.

    ``status`` is 'ok' or 'failed'. No plaintext is written for a file that fails authentication.
    """
    plaintext = try_decrypt("content", key.column(files.sparkSession))
    return _store_decrypted(
        files.where(name_filter_to_column(name_filter)).withColumn("plain", plaintext),
        folder,
    )


def extract_archives(files: DataFrame, folder: str) -> DataFrame:
    """Extract the members of ZIP archives, one level deep, preserving their paths.

    The manifest has a row per member with ``member_no`` (from 1), ``member_path`` and ``status``
    'ok', and a row with ``member_no`` 0 for each archive that is 'empty' or 'damaged'. If paths
    within an archive collide, each of its members is written to a numbered folder.
    """
    is_member = col("member_no") > 0
    is_corrupt = col("error").isNotNull()
    status = when(is_member, "ok").when(is_corrupt, "damaged").otherwise("empty")
    numbered_path = when(col("paths_clash"), join_path("member_no", "member_path"))
    with scratch_folder(files.sparkSession, "members") as scratch:
        items = with_members(files.select(_FILE_COLUMNS), scratch)
        with cached(
            items.where(is_member | (col("member_count") == 0))
        ) as manifest_items:
            _quarantine(manifest_items.where(is_corrupt), col("error"), folder)
            has_many_members = col("member_count") > _MEMBERS_PER_TASK
            repartitioned = repartition_files(manifest_items.where(has_many_members))
            outputs = repartitioned.unionByName(
                manifest_items.where(~has_many_members)
            ).select(
                "file_id",
                "member_no",
                "member_path",
                coalesce(numbered_path, "member_path").alias("output_name"),
                status.alias("status"),
                when(is_member, col("content")).alias("content"),
                "content_path",
            )
            return _store_outputs(outputs, folder)


def extract_nested(
    files: DataFrame, key: EncryptionKey, folder: str, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Recursively unzip and decrypt files, and write the resulting plain files.

    Returns ``trail``, ``depth``, ``status``, ``size_bytes`` and ``sha256`` for each leaf item (see
    :func:`loadbay.operators.unpack.unpack_nested`), plus ``path`` for the plain files.
    """
    metadata_columns = ["file_id", "trail", "depth", "status"]
    with scratch_folder(files.sparkSession, "nested") as scratch:
        items = unpack_nested(files.select(_FILE_COLUMNS), key, scratch, max_depth)
        index_path = concat_ws("_", col("place").cast("array<string>"))
        failed = items.where(col("status") == "failed")
        unique_name = concat_ws("-", "file_id", index_path)
        failures = write_files(failed, scratch, unique_name, f"{folder}/failures")
        rejected = failures.select("file_id", col("trail").alias("file_name"), "path")
        reason = lit("cannot be unwrapped")
        quarantine_stored_files(
            rejected.withColumn("reason", reason), f"{folder}/quarantine"
        )

        output_name = concat_ws("_", nullif(index_path, lit("")), base_name("name"))
        plain_files = items.where(col("status") == "plain")
        outputs = plain_files.select(
            *metadata_columns, output_name.alias("output_name"), *CONTENT
        )
        manifest = _store_outputs(outputs, folder)
    failures = failures.select(*metadata_columns, "size_bytes", "sha256")
    return manifest.unionByName(failures, allowMissingColumns=True)


def _store_decrypted(files: DataFrame, folder: str) -> DataFrame:
    """Write the decrypted content in ``plain``, and quarantine the files where it is null."""
    is_failed = isnull("plain")
    results = files.select(
        "file_id",
        "file_name",
        "plain",
        when(is_failed, col("content")).alias("content"),
    )
    with cached(results):
        _quarantine(results.where(is_failed), lit("does not decrypt"), folder)
        outputs = results.select(
            "file_id",
            stem("file_name").alias("output_name"),
            when(is_failed, "failed").otherwise("ok").alias("status"),
            col("plain").alias("content"),
        )
        return _store_outputs(outputs, folder)


def _store_outputs(outputs: DataFrame, folder: str) -> DataFrame:
    """Write each row's content under its ``output_name``, and return the manifest."""
    key = join_path("file_id", "output_name")
    return write_files(
        outputs, f"{folder}/files", key, f"{folder}/manifest", f"{folder}/unstorable"
    )


def _quarantine(files: DataFrame, reason: Column, folder: str) -> None:
    rejected = files.select(*_FILE_COLUMNS, reason.alias("reason"))
    quarantine(rejected, f"{folder}/quarantine")
