"""Test that token files pack IDs at the minimum bit width and support arbitrary range reads."""

import io
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from loadbay.llm import bit_packing, queries
from loadbay.llm.bit_packing import CorruptShardError, ShardReader, ShardWriter
from loadbay.llm.token_files import read_token_files, write_token_files
from tests.helpers import bag, session_settings
from tests.llm.corpora import make_docs_df, make_edge_case_rows, get_tokenizer_path


def encode_with_reference(texts, end_id=2):
    reference = Tokenizer.from_file(get_tokenizer_path())
    return [
        [*reference.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_matches_big_integer_reference(bits):
    for count in (0, 1, 7, 8, 9, 61):
        ids = np.random.default_rng(count).integers(0, 2**bits, count)
        expected_int = sum(
            int(token_id) << bits * pos for pos, token_id in enumerate(ids)
        )
        packed = bit_packing.pack(ids, bits)
        assert packed == expected_int.to_bytes((count * bits + 7) // 8, "little")
        assert bit_packing.unpack(packed, bits, count).tolist() == ids.tolist()


def test_uses_minimum_bit_width_and_rejects_out_of_range_ids():
    assert [
        bit_packing.required_bit_width(n) for n in (1, 2, 3, 32768, 32769, 65537)
    ] == [1, 1, 2, 15, 16, 17]
    for invalid_id in (8, -1):
        with pytest.raises(ValueError, match="3 bits"):
            bit_packing.pack(np.array([invalid_id]), 3)


def make_small_shard():
    stream = io.BytesIO()
    writer = ShardWriter(stream, bits=7, block_ids=16)
    writer.add([None, -4], np.arange(21), np.array([1, 20]))
    writer.add([9], np.arange(21, 50), np.array([29]))
    writer.finish()
    return stream.getvalue()


def test_shard_supports_arbitrary_range_reads():
    reader = ShardReader(io.BytesIO(make_small_shard()))
    for start in range(51):
        for stop in range(start, 51):
            assert reader.ids(start, stop).tolist() == list(range(start, stop))
    assert [list(reader.find(*id_range)) for id_range in ((-9, 9), (0, 9), (0, 0))] == [
        [1, 2],
        [2],
        [],
    ]
    with pytest.raises(IndexError):
        reader.ids(0, 51)


def test_detects_corruption_per_block():
    # Deliberately corrupt the first byte.
    reader = ShardReader(io.BytesIO(b"\xff" + make_small_shard()[1:]))
    assert reader.ids(16, 18).tolist() == [16, 17]
    with pytest.raises(CorruptShardError):
        reader.ids(15, 18)
    with pytest.raises(CorruptShardError):
        ShardReader(io.BytesIO(make_small_shard()[:-1]))


def test_edge_case_rows_are_stored_contiguously_in_doc_id_order(spark, tmp_path):
    rows = make_edge_case_rows()
    write_token_files(make_docs_df(spark, rows[::-1]), tmp_path, end_id=2, block_ids=8)
    stored_docs = sorted(
        read_token_files(spark, tmp_path).collect(), key=lambda doc: doc.start
    )
    doc_ids, texts = zip(*rows)
    assert bag((doc.doc_id, doc.ids) for doc in stored_docs) == bag(
        zip(doc_ids, encode_with_reference(texts))
    )
    assert [doc.doc_id for doc in stored_docs] == [None, None, *sorted(doc_ids[:-2])]
    assert [doc.start for doc in stored_docs] == [
        0,
        *np.cumsum([doc.n_tokens for doc in stored_docs])[:-1],
    ]
    filtered_df = read_token_files(spark, tmp_path, between=(0, 4))
    assert bag(filtered_df) == bag(doc for doc in stored_docs if doc.doc_id in range(5))


def test_full_shard_rolls_over_and_large_end_id_increases_bit_width(spark, tmp_path):
    texts = ["some words " * 100_000] * 5
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        shards = write_token_files(
            make_docs_df(spark, texts), tmp_path, 70_000, shard_ids=10
        ).collect()
    assert len(shards) > 1
    total_bytes = sum((tmp_path / shard.file).stat().st_size for shard in shards)
    assert total_bytes == pytest.approx(5 * 200_001 * 17 / 8, rel=0.002)
    result_df = read_token_files(spark, tmp_path).selectExpr(
        "doc_id", "start", "element_at(ids, -1)"
    )
    assert bag(result_df) == bag((n, n * 200_001, 70_000) for n in range(5))


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    assert write_token_files(make_docs_df(spark, []), tmp_path, 2).count() == 0
    assert read_token_files(spark, tmp_path).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(make_docs_df(spark, ["text"]), tmp_path, 2)
    assert not list(tmp_path.glob("*.ids"))


def test_stored_corpus_matches_reference_encoding(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    expected, start = [], 0
    for doc_id, ids in zip(
        docs["doc_id"].to_pylist(), encode_with_reference(docs["text"].to_pylist())
    ):
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert bag(queries.packed_token_files(spark, data_dir)) == bag(expected)
