"""Write a corpus as a single stream of bit-packed token ids and read it back."""

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from loadbay import storage
from loadbay.llm.batches import (
    bounded_batches,
    to_list_array,
    cache_per_worker,
    find_run_boundaries,
    flatten_list_array,
    text_or_empty,
)
from loadbay.llm.bit_packing import ShardReader, ShardWriter, required_bit_width
from loadbay.llm.tokenizer import LibraryEncoder, read_tokenizer
from loadbay.operators.skew import shuffle_partition_count
from loadbay.tasks import map_partitions, get_task_count
from loadbay.workspace import qualify_path

_IDS_PER_BATCH = 2**20
_SHARD_FIELDS = """
    task int, serial int, file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint,
    n_tokens bigint
"""
_DOCUMENT_FIELDS = (
    "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>"
)


def write_token_files(
    docs: DataFrame,
    folder: str | os.PathLike,
    end_id: int,
    tokenizer_path: str | os.PathLike | None = None,
    block_ids: int = 2**14,
    shard_ids: int = 2**28,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and write the token ids in ``doc_id`` order.

    The texts are sorted with a single range shuffle. Each task tokenizes its partition and streams
    it into shards, rolling over after ``shard_ids`` tokens. Returns the ``manifest`` table, which
    lists each shard with its ``start`` offset in the global stream. The manifest is written last
    and only references files from successful tasks. Raises ``FileExistsError`` if it already exists.

    No rows are dropped. A null or empty text is stored as just ``end_id``. Null document ids sort
    first, and ties on ``doc_id`` are broken by a hash of the text. Empty input produces no shards.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if storage.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    get_encoder = cache_per_worker(
        spark, LibraryEncoder, read_tokenizer(tokenizer_path)
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = get_encoder()
        chunks = bounded_batches(batches, "text")
        bit_width = required_bit_width(max(encoder.vocabulary_size, end_id + 1))
        for shard_index, first_chunk in enumerate(chunks):
            task_id = first_chunk["task"][0].as_py()
            name = f"shard-{task_id:06d}-{shard_index:03d}-{uuid.uuid4().hex[:12]}.ids"
            with storage.create_file(f"{folder}/{name}") as stream:
                writer = ShardWriter(stream, bit_width, block_ids)
                for chunk in chain([first_chunk], chunks):
                    ids, offsets = flatten_list_array(encoder.encode(chunk["text"]))
                    terminated_ids = np.insert(ids, offsets[1:], end_id)
                    writer.add(
                        chunk["doc_id"].to_pylist(),
                        terminated_ids,
                        np.diff(offsets) + 1,
                    )
                    if writer.n_tokens >= shard_ids:
                        break
                writer.finish()
            doc_ids = writer.doc_ids
            yield task_id, shard_index, name, doc_ids[0], doc_ids[-1], len(
                doc_ids
            ), writer.n_tokens

    sorted_docs = (
        docs.select(
            "doc_id",
            text_or_empty().alias("text"),
            xxhash64(text_or_empty()).alias("tie"),
        )
        .repartitionByRange(shuffle_partition_count(spark), "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select(spark_partition_id().alias("task"), "doc_id", "text")
    )
    # An unpartitioned window is fine here because there is only one row per file.
    running_total = F.sum("n_tokens").over(Window.orderBy("task", "serial"))
    shards = map_partitions(sorted_docs, write_shards, _SHARD_FIELDS)
    manifest = shards.withColumn("start", running_total - col("n_tokens")).drop(
        "task", "serial"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str | os.PathLike,
    between: tuple[int, int] | None = None,
) -> DataFrame:
    """Read the stored documents, optionally filtered to the inclusive id range ``between``.

    Each row has ``doc_id``, its ``start`` offset in the global stream, ``n_tokens``, ``ids_crc32``
    (the CRC-32 of its token ids as little-endian int32) and ``ids``, all including the end token.
    Only shards and blocks containing the requested documents are read. A corrupt block fails the job.
    """
    folder = qualify_path(spark, folder)
    shards = spark.read.parquet(f"{folder}/manifest")
    if between:
        within_upper_bound = col("first_doc_id").isNull() | (
            col("first_doc_id") <= between[1]
        )
        shards = shards.where(within_upper_bound & (col("last_doc_id") >= between[0]))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with storage.open_file(
                storage.resolve_key(folder, shard["file"])
            ) as stream:
                reader = ShardReader(stream)
                doc_indices = (
                    reader.find(*between) if between else range(len(reader.doc_ids))
                )
                end_offsets = reader.doc_offsets[
                    doc_indices.start + 1 : doc_indices.stop + 1
                ]
                for start, stop in pairwise(
                    find_run_boundaries(end_offsets // _IDS_PER_BATCH)
                ):
                    yield _read_document_batch(
                        reader, doc_indices[start:stop], shard["start"]
                    )

    files = shards.select("file", "start").repartition(get_task_count(spark))
    return files.mapInArrow(read_shards, _DOCUMENT_FIELDS)


def _read_document_batch(
    reader: ShardReader, indices: range, shard_start: int
) -> pa.RecordBatch:
    positions = reader.doc_offsets[indices.start : indices.stop + 1]
    ids = reader.ids(positions[0], positions[-1]).astype("<i4")
    offsets = positions - positions[0]
    checksums = [
        zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets.tolist())
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array(
                reader.doc_ids[indices], mask=np.array(indices) < reader.nameless
            ),
            "start": shard_start + positions[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": pa.array(checksums, pa.int64()),
            "ids": to_list_array(ids, offsets),
        }
    )
