"""Archive extraction and decryption for delivered files. Decryption runs in the JVM."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    isnull,
    left,
    length,
    lit,
    when,
)

from loadbay.functions.columns import columns_except
from loadbay.functions.crypto import EncryptionKey, try_decrypt
from loadbay.functions.paths import ENCRYPTED_EXTENSION, base_name, stem
from loadbay.sources.archives import with_members
from loadbay.sources.files import CONTENT, with_content_columns
from loadbay.workspace import stage_with_count

MAX_DEPTH = 16


def has_suffix(name: Column, suffix: str) -> Column:
    """Return whether ``name`` ends with ``suffix``, ignoring ASCII case."""
    return name.rlike(rf"(?i)\Q{suffix}\E\z")


def unpack(
    deliveries: DataFrame, key: EncryptionKey | None, staging_dir: str
) -> DataFrame:
    """Unpack each file according to its ``unzip`` and ``decrypt`` flags.

    Unzipping replaces a file with its members, using their base names. Decryption runs next and
    strips the extension from each file it applies to.

    Returns one row per input file (``member_no`` 0) and one per archive member. ``is_object`` marks
    the output files, which have a ``name`` and either ``content`` or a ``content_path`` under
    ``staging_dir``. Failed rows keep their original bytes and have ``error`` set.
    """
    is_object = (col("member_no") > 0) | ~col("unzip")
    is_encrypted = is_object & col("decrypt")
    unzipped = with_members(
        deliveries, staging_dir, only=col("unzip"), sealed=col("decrypt")
    )
    name = coalesce(base_name("member_path"), "file_name")
    decryption_error = when(is_encrypted & isnull("plain"), "does not unseal")
    return _with_plaintext(unzipped, when(is_encrypted, col("content")), key).select(
        *columns_except(deliveries, *CONTENT),
        "member_no",
        is_object.alias("is_object"),
        when(is_encrypted, stem(name)).otherwise(name).alias("name"),
        coalesce("plain", "content").alias("content"),
        "content_path",
        coalesce("error", decryption_error).alias("error"),
    )


def unpack_nested(
    files: DataFrame, key: EncryptionKey, staging_dir: str, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Recursively extract '.zip' files and decrypt '.gpg' files until only plain files remain.

    Returns the other input columns plus ``name``, ``trail`` (the name at each nesting level from
    ``file_name`` down, joined by '!'), ``place`` (the member number at each level), ``depth``,
    ``content`` and ``status``. An item that is corrupt, cannot be decrypted or is still packed at
    ``max_depth`` is left unchanged and marked 'failed', without affecting its siblings. All other
    items are 'plain'.

    Each layer is staged in ``staging_dir``, which distributes the members of a large archive across
    tasks. Members with a ``content_path`` are stored there too. Each pass reads only pending items.
    """
    files = with_content_columns(files)
    items = files.select(
        *columns_except(files, "file_name"),
        col("file_name").alias("name"),
        col("file_name").alias("trail"),
        array().cast("array<int>").alias("place"),
        lit(0).alias("depth"),
        _unpack_status(col("file_name"), lit(0), max_depth).alias("status"),
    )
    is_pending = isnull("status")
    finished = [items.where(~is_pending)]
    pending = True
    while pending:
        next_layer = _unpack_layer(items.where(is_pending), key, staging_dir, max_depth)
        items, pending = stage_with_count(next_layer, staging_dir, is_pending)
        finished.append(items.where(~is_pending))
    return reduce(DataFrame.unionByName, finished)


def _with_plaintext(
    df: DataFrame, ciphertext: Column, key: EncryptionKey | None
) -> DataFrame:
    """Add a ``plain`` column of decrypted bytes, null if there is no key or decryption fails."""
    if key is None:
        return df.withColumn("plain", lit(None).cast("binary"))
    return df.withColumn("plain", try_decrypt(ciphertext, key.column(df.sparkSession)))


def _unpack_layer(
    items: DataFrame, key: EncryptionKey, staging_dir: str, max_depth: int
) -> DataFrame:
    """Replace each item with its extracted or decrypted contents, or mark it as failed."""
    name = col("name")
    is_archive = has_suffix(name, ".zip")
    ciphertext = when(~is_archive, col("content"))
    is_member = col("member_no") > 0
    is_unpacked = is_member | col("plain").isNotNull()
    inner_name = coalesce(
        "member_path", left(name, length(name) - len(ENCRYPTED_EXTENSION))
    )
    on_success = {
        "name": inner_name,
        "content": coalesce("plain", "content"),
        "trail": concat("trail", lit("!"), inner_name),
        "place": array_append("place", col("member_no")),
        "depth": col("depth") + 1,
        "status": _unpack_status(inner_name, col("depth") + 1, max_depth),
    }
    on_failure = {column: col(column) for column in on_success}
    on_failure["status"] = lit("failed")
    unzipped = with_members(items, staging_dir, only=is_archive, sealed=~is_archive)
    remaining = unzipped.where(~is_archive | is_member | col("error").isNotNull())
    updates = {
        column: when(is_unpacked, on_success[column]).otherwise(on_failure[column])
        for column in on_success
    }
    return (
        _with_plaintext(remaining, ciphertext, key)
        .withColumns(updates)
        .select(items.columns)
    )


def _unpack_status(name: Column, depth: Column, max_depth: int) -> Column:
    """Return 'plain', 'failed', or null if the item still needs unpacking."""
    needs_unpacking = has_suffix(name, ".zip") | has_suffix(name, ENCRYPTED_EXTENSION)
    return when(~needs_unpacking, "plain").when(depth >= max_depth, "failed")
