"""Outbound delivery of rows as delimited text in encrypted ZIP archives."""

import hashlib
import io
import logging
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from itertools import count, takewhile

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc,
    floor,
    lit,
    octet_length,
    when,
)

from loadbay import storage
from loadbay.functions.crypto import (
    EncryptionKey,
    require_encryptable_size,
    seal,
    try_decrypt,
)
from loadbay.functions.paths import ENCRYPTED_EXTENSION
from loadbay.functions.text import format_delimited_line
from loadbay.operators.ranking import sort_into_partitions
from loadbay.operators.reconcile import require_equal_counts
from loadbay.sinks.archives import build_archives, compress_parts
from loadbay.sinks.files import write_files
from loadbay.sources.files import fetch_files
from loadbay.tasks import flat_map
from loadbay.workspace import qualify_path, scratch_folder, stage

log = logging.getLogger(__name__)

_ARCHIVE_SUFFIX = f".zip{ENCRYPTED_EXTENSION}"
# Upper bound on the ZIP overhead per chunk, excluding the two copies of the member name.
_ZIP_OVERHEAD_BYTES = 200
_CHUNK_KEYS = ["archive", "member", "block", "piece_no"]
_MEMBER_FIELDS = (
    "member_name string, row_count bigint, size_bytes bigint, sha256 string"
)


def deliver_archives(
    df: DataFrame,
    *,
    archive: Column,
    member: Column,
    columns: Sequence[str],
    order_by: Sequence[str],
    key: EncryptionKey,
    root: str,
    manifest_folder: str,
    max_volume_bytes: int | None = None,
) -> DataFrame:
    """Write rows as CSV members of encrypted ZIP archives, overwriting archives of the same name.

    ``archive`` is each row's archive path relative to ``root``, without '.zip.gpg', and ``member``
    is its file in that archive. Sorting, formatting and compression are distributed across all
    tasks, regardless of member size. Each archive is one file, unless ``max_volume_bytes`` splits
    it into further volumes ('<archive>.part2.zip.gpg' and so on). A split member repeats its header
    in each volume. Stale parts from an earlier delivery are moved to ``_superseded/``.

    The written files are then read back and decrypted for verification. Returns a manifest of their
    contents, saved in ``manifest_folder``: ``delivery_path``, and each member's ``member_name``,
    ``row_count``, ``size_bytes`` and ``sha256``.

    Raises:
        LoadbayError: A file would exceed the ~2 GiB encryption limit. Nothing is overwritten.
        CountMismatch: The row count of the written files differs from that of the input.
    """
    spark = df.sparkSession
    secret = key.column(spark)
    routed_df = df.select(
        archive.alias("archive"),
        member.alias("member"),
        *dict.fromkeys([*columns, *order_by]),
    )
    lines_df = sort_into_partitions(routed_df, ["archive", "member", *order_by]).select(
        "archive",
        "member",
        col("_block").alias("block"),
        format_delimited_line(columns).alias("data"),
    )
    with scratch_folder(spark, "delivery") as scratch:
        chunks_df = stage(compress_parts(lines_df), scratch)
        volumes_df = _assign_volumes(chunks_df, columns, max_volume_bytes)
        volume_sizes_df = volumes_df.groupBy("volume").agg(
            F.sum("zipped_bytes").alias("size")
        )
        if largest := volume_sizes_df.orderBy(desc("size")).first():
            require_encryptable_size(largest["size"], largest["volume"])
        archives_df = build_archives(
            _build_volume_chunks(chunks_df, volumes_df, columns)
        )
        encrypted_df = archives_df.select(
            "archive", seal("content", secret).alias("content")
        )
        written_df = write_files(encrypted_df, root, "archive", scratch)
        _move_stale_parts(volumes_df, qualify_path(spark, root), scratch)

        decrypted_df = fetch_files(written_df).select(
            col("archive").alias("delivery_path"),
            try_decrypt("content", secret).alias("content"),
        )
        members_df = flat_map(
            decrypted_df,
            _describe_members,
            ["content"],
            _MEMBER_FIELDS,
            ["delivery_path"],
        )
        manifest_df = stage(members_df, manifest_folder)
    delivered_count = manifest_df.agg(F.sum("row_count")).first()[0] or 0
    require_equal_counts(df.count(), delivered_count, f"delivery to {root}")
    log.info("delivered %d rows to %s", delivered_count, root)
    return manifest_df


def _assign_volumes(
    chunks_df: DataFrame, columns: Sequence[str], max_volume_bytes: int | None
) -> DataFrame:
    """Assign each chunk a ``volume`` name and volume ``number``, using only chunk sizes."""
    overhead = _ZIP_OVERHEAD_BYTES + len(",".join(columns).encode())
    zip_size = octet_length("deflated") + 2 * octet_length("member") + overhead
    size = col("zipped_bytes")
    window = Window.partitionBy("archive").orderBy(_CHUNK_KEYS[1:])
    number = lit(1)
    if max_volume_bytes is not None:
        number += floor((F.sum(size).over(window) - size) / max_volume_bytes)
    suffix = when(col("number") > 1, concat(lit(".part"), "number"))
    numbered_df = chunks_df.select(
        *_CHUNK_KEYS, zip_size.alias("zipped_bytes")
    ).withColumn("number", number)
    return numbered_df.withColumn(
        "volume", concat_ws("", "archive", suffix, lit(_ARCHIVE_SUFFIX))
    )


def _build_volume_chunks(
    chunks_df: DataFrame, volumes_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Set each chunk's ``archive`` to its volume, and add a header chunk per member and volume."""
    header = format_delimited_line([lit(column) for column in columns])
    members_df = volumes_df.select(col("volume").alias("archive"), "member").distinct()
    headers_df = compress_parts(
        members_df.withColumns({"block": lit(-1), "data": header})
    )
    renamed_df = chunks_df.join(volumes_df, _CHUNK_KEYS).withColumn(
        "archive", col("volume")
    )
    return renamed_df.select(chunks_df.columns).unionByName(headers_df)


def _move_stale_parts(volumes_df: DataFrame, root: str, staging_folder: str) -> None:
    """Move parts beyond each archive's last volume, in reverse so an interruption leaves no gap."""
    superseded_folder = f"{root}/_superseded/{uuid.uuid4().hex}"

    def move_trailing_parts(archive: str, last: int) -> Iterator[tuple]:
        names = (
            f"{archive}.part{number}{_ARCHIVE_SUFFIX}" for number in count(last + 1)
        )
        for name in reversed(
            [*takewhile(lambda n: storage.exists(storage.resolve_key(root, n)), names)]
        ):
            storage.move_file(
                storage.resolve_key(root, name),
                storage.resolve_key(superseded_folder, name),
            )
            yield (name,)

    last_volumes_df = volumes_df.groupBy("archive").agg(F.max("number").alias("last"))
    stage(
        flat_map(
            last_volumes_df, move_trailing_parts, ["archive", "last"], "name string"
        ),
        staging_folder,
    )


def _describe_members(content: bytes) -> Iterator[tuple]:
    """Stream each member to compute its hash and row count (unquoted LFs, minus the header)."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for entry in archive.infolist():
            digest, line_count, in_quotes = hashlib.sha256(), 0, False
            with archive.open(entry) as member:
                while chunk := member.read(storage.CHUNK_BYTES):
                    digest.update(chunk)
                    byte_values = np.frombuffer(chunk, np.uint8)
                    quoted_mask = (
                        np.logical_xor.accumulate(byte_values == ord('"')) ^ in_quotes
                    )
                    line_count += int(
                        np.count_nonzero((byte_values == ord("\n")) & ~quoted_mask)
                    )
                    in_quotes = quoted_mask[-1]
            yield entry.filename, line_count - 1, entry.file_size, digest.hexdigest()
