"""ZIP archive writer that handles skew, where one archive may hold a large share of the data.

Compression is the expensive step, so it is distributed: each task deflates its partition's member
data into *chunks*. Only the compressed chunks are shuffled by archive, then streamed sequentially
to the output file.
"""

import io
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from loadbay import storage
from loadbay.formats.zips import CompressedChunk, compress_piece, write_archive
from loadbay.functions.columns import as_column
from loadbay.tasks import map_partitions, to_python_rows, get_task_count
from loadbay.workspace import qualify_path, stage

_CHUNK_FIELDS = """
    archive string, member string, block bigint, piece_no int,
    deflated binary, size bigint, crc bigint
"""


def compress_parts(parts_df: DataFrame) -> DataFrame:
    """Deflate the parts of archive members into compressed chunks, without a shuffle.

    ``parts_df`` has columns ``archive``, ``member``, ``block`` and ``data``. A member consists of
    its blocks in ascending order, and a block's parts must be consecutive rows in one partition.
    A row whose member is '' is a placeholder that only ensures its archive is created.
    """
    columns = [
        "archive",
        "member",
        col("block").cast("bigint"),
        col("data").cast("binary"),
    ]

    def compress_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        merged_rows = (row for batch in batches for row in _concat_adjacent_rows(batch))
        for chunk_index, (archive, member, block, data) in enumerate(merged_rows):
            yield archive, member, block, chunk_index, *compress_piece(data)

    return map_partitions(parts_df.select(columns), compress_partition, _CHUNK_FIELDS)


def write_archives(chunks_df: DataFrame, root: str, manifest_folder: str) -> DataFrame:
    """Write each archive under ``root``, overwriting any existing file with the same name.

    Returns the manifest, staged in ``manifest_folder``: ``archive``, ``path`` and ``size_bytes``.
    """
    root = qualify_path(chunks_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for archive, members in _group_chunks_by_archive(batches):
            path = storage.resolve_key(root, archive)
            with storage.create_file(path) as stream:
                write_archive(stream, members)
                size_bytes = stream.tell()
            yield archive, path, size_bytes

    schema = "archive string, path string, size_bytes bigint"
    return stage(
        map_partitions(_partition_and_sort_chunks(chunks_df), write_partition, schema),
        manifest_folder,
    )


def build_archives(chunks_df: DataFrame) -> DataFrame:
    """Build each ``archive`` in memory as binary ``content``. Callers must limit archive size."""

    def build_partition_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for archive, members in _group_chunks_by_archive(batches):
            stream = io.BytesIO()
            write_archive(stream, members)
            yield archive, stream.getvalue()

    return map_partitions(
        _partition_and_sort_chunks(chunks_df),
        build_partition_archives,
        "archive string, content binary",
    )


def zip_files(
    files_df: DataFrame,
    archive: str | Column,
    root: str,
    manifest_folder: str,
    ends_with: str = "",
) -> DataFrame:
    """Zip the files whose ``file_name`` has the suffix ``ends_with``, grouped by ``archive``.

    File names must be unique per archive. An archive with no matching files is written empty.
    Returns the manifest from :func:`write_archives`.
    """
    is_included = col("file_name").endswith(ends_with) & col("content").isNotNull()
    parts_df = files_df.select(
        as_column(archive).alias("archive"),
        when(is_included, col("file_name")).otherwise("").alias("member"),
        lit(0).alias("block"),
        when(is_included, col("content")).otherwise(b"").alias("data"),
    )
    return write_archives(compress_parts(parts_df), root, manifest_folder)


def _concat_adjacent_rows(batch: pa.RecordBatch) -> Iterable[tuple]:
    """Concatenate the data of consecutive rows that match on all other columns."""
    *keys, data = batch.columns
    is_group_start = np.ones(batch.num_rows, dtype=bool)
    key_changes = [
        pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False) for key in keys
    ]
    is_group_start[1:] = np.logical_or.reduce(key_changes)
    start_offsets = np.flatnonzero(is_group_start)
    grouped_data = pa.ListArray.from_arrays(
        np.append(start_offsets, batch.num_rows), data
    )
    concatenated_data = pc.binary_join(grouped_data, pa.scalar(b"", data.type))
    return to_python_rows(
        [*(key.take(start_offsets) for key in keys), concatenated_data]
    )


def _partition_and_sort_chunks(chunks_df: DataFrame) -> DataFrame:
    return (
        chunks_df.repartition(get_task_count(chunks_df.sparkSession), "archive")
        .sortWithinPartitions("archive", "member", "block", "piece_no")
        .select("archive", "member", "deflated", "size", "crc")
    )


def _group_chunks_by_archive(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator]]:
    """Lazily group a sorted stream of chunks by archive and member."""
    rows = (row for batch in batches for row in to_python_rows(batch.columns))
    for archive, archive_rows in groupby(rows, itemgetter(0)):
        members = groupby(archive_rows, itemgetter(1))
        yield archive, (
            (name, (CompressedChunk(*row[2:]) for row in chunk_rows))
            for name, chunk_rows in members
            if name
        )
