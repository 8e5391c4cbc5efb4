import io
import random
import zipfile
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from loadbay.errors import LoadbayError
from loadbay.formats import zips
from loadbay.functions import crypto
from loadbay.jobs import extraction
from loadbay.jobs.delivery import deliver_archives
from loadbay.sinks.archives import zip_files
from loadbay.sinks.table import Table
from loadbay.sources import files as file_sources
from loadbay.sources.archives import extract_archive_members, hash_stored_members
from tests.brute_force import fingerprint
from tests.helpers import (
    KEY,
    OTHER_KEY,
    JvmAesGcm,
    bag,
    make_df,
    make_zip,
    read_file_tree,
)
from tests.plain_readers import read_zip, split_records

FILES = "file_id int, file_name string, content binary"
# Intentionally corrupted: the second member fails its checksum.
BAD_CHECKSUM_ZIP = make_zip({"a": b"fine", "b": b"sound"}, zipfile.ZIP_STORED).replace(
    b"sound", b"wrong"
)


def read_quarantined_files(spark, output_dir):
    return {
        row.file_id: row.content
        for row in Table.open(spark, output_dir / "quarantine").read().collect()
    }


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("aé/ ", min_size=1), st.lists(st.binary(max_size=300), max_size=4)
    )
)
def test_independently_compressed_chunks_form_valid_archive(members):
    stream = io.BytesIO()
    zips.write_archive(
        stream,
        ((name, map(zips.compress_piece, chunks)) for name, chunks in members.items()),
    )
    with zipfile.ZipFile(stream) as archive:
        extracted = {name: archive.read(name) for name in archive.namelist()}
    assert extracted == {name: b"".join(chunks) for name, chunks in members.items()}


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_byte_corruption_raises_only_corrupt_archive_error(method):
    valid_zip = make_zip({"folder/é": b"text" * 20}, method)
    for offset in range(len(valid_zip)):
        for mask in (0x01, 0xFF):
            # Intentionally corrupt a single byte.
            corrupt_zip = (
                valid_zip[:offset]
                + bytes([valid_zip[offset] ^ mask])
                + valid_zip[offset + 1 :]
            )
            try:
                _, members = zips.read_members(io.BytesIO(corrupt_zip))
                assert all(member.read() == b"text" * 20 for member in members)
            except zips.CorruptArchiveError:
                pass


def test_members_over_inline_limit_are_streamed_at_every_depth(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_sources, "INLINE_BYTES", 100)
    payload = random.Random(1).randbytes(3 * 2**20)
    members = {
        "big": payload,
        "small": b"1",
        "in.zip": make_zip({"x.gpg": JvmAesGcm(spark).seal(payload)}),
    }
    files_df = make_df(
        spark, FILES, [(1, "a.zip", make_zip({**members, "junk.zip": payload}))]
    )
    rows = extract_archive_members(files_df, tmp_path / "spilled").collect()
    assert [row.member_path for row in rows if row.content is not None] == ["small"]

    manifest_df = extraction.extract_archives(files_df, tmp_path / "once")
    assert read_file_tree(tmp_path / "once/files/1") == {**members, "junk.zip": payload}
    assert ("big", *fingerprint(payload)) in bag(
        manifest_df, "member_path", "size_bytes", "sha256"
    )
    extracted_df = extraction.extract_nested(files_df, KEY, tmp_path / "all").where(
        "size_bytes > 1"
    )
    assert bag(extracted_df, "depth", "status", "size_bytes", "sha256") == bag(
        (*outcome, *fingerprint(payload))
        for outcome in [(1, "plain"), (3, "plain"), (1, "failed")]
    )
    (quarantined_row,) = Table.open(spark, tmp_path / "all/quarantine").read().collect()
    assert Path(quarantined_row.content_path).read_bytes() == payload


def test_large_archive_is_verified_before_returning_members(monkeypatch):
    monkeypatch.setattr(zips, "_HELD_AT_ONCE_BYTES", 1)
    with pytest.raises(zips.CorruptArchiveError):
        zips.read_members(io.BytesIO(BAD_CHECKSUM_ZIP))
    _, members = zips.read_members(io.BytesIO(make_zip({"a": b"12", "b": b"3"})))
    assert [member.read() for member in members] == [b"12", b"3"]


def test_extract_archive_members_returns_one_row_per_file(spark, tmp_path):
    files_df = make_df(
        spark, FILES, [(1, "a.zip", make_zip({"d/": b"", "d/x": b"1"})), (2, "b", b"")]
    )
    assert extract_archive_members(files_df, tmp_path).collect() == [
        (1, "a.zip", 1, "d/x", b"1", None)
    ]


def test_extraction_reports_every_archive_and_prevents_path_traversal(spark, tmp_path):
    # Synthetic member paths that cover path traversal and name collisions.
    archives = [
        make_zip({"d/": b"", "d/x": b"1", "../../up": b"2"}),
        make_zip([("a", b"3"), ("a.txt", b"4"), ("a/b", b"5")]),
        make_zip([("same", b"6"), ("same", b"7")]),
        make_zip({}),
        BAD_CHECKSUM_ZIP,
        None,
    ]
    files_df = make_df(
        spark, FILES, [(n, "x.zip", content) for n, content in enumerate(archives, 1)]
    )
    manifest_df = extraction.extract_archives(files_df, tmp_path)
    non_colliding_df = manifest_df.where("file_id NOT IN (2, 3)")
    assert bag(non_colliding_df, "member_no", "member_path", "status") == bag(
        [
            (1, "d/x", "ok"),
            (2, "../../up", "ok"),
            (0, None, "empty"),
            *[(0, None, "damaged")] * 2,
        ]
    )
    output_files = read_file_tree(tmp_path / "files")
    assert sorted(
        (name[0], int(content)) for name, content in output_files.items()
    ) == list(zip("1122233", range(1, 8)))
    assert output_files["1/d/x"] == b"1"
    assert read_quarantined_files(spark, tmp_path) == {5: BAD_CHECKSUM_ZIP, 6: None}


def test_archive_with_many_members_extracts_each_exactly_once(spark, tmp_path):
    members = {f"{n}.txt": str(n).encode() for n in range(1, 1501)}
    files_df = make_df(
        spark, FILES, [(1, "a.zip", make_zip(members)), (2, "b.zip", make_zip({}))]
    )
    manifest_df = extraction.extract_archives(files_df, tmp_path)
    assert read_file_tree(tmp_path / "files/1") == members
    assert bag(manifest_df, "member_no", "member_path") == bag(
        [(0, None), *enumerate(members, 1)]
    )


def test_decryption_failure_quarantines_only_the_failed_file(spark, tmp_path):
    encrypt = JvmAesGcm(spark).seal
    wrong_key_ciphertext = JvmAesGcm(spark, OTHER_KEY).seal(b"x")
    files = [
        (1, "a.csv.gpg", encrypt(b"1")),
        (2, "a.csv.gpg", encrypt(b"")),
        (3, "b.gpg", wrong_key_ciphertext),
    ]
    manifest_df = extraction.decrypt_to_folder(
        make_df(spark, FILES, files), KEY, tmp_path
    )
    assert bag(manifest_df, "status", "size_bytes") == bag(
        [("ok", 1), ("ok", 0), ("failed", None)]
    )
    assert read_file_tree(tmp_path / "files") == {"1/a.csv": b"1", "2/a.csv": b""}
    assert read_quarantined_files(spark, tmp_path) == {3: wrong_key_ciphertext}


def test_encryption_does_not_leak_plaintext_or_key(spark, tmp_path):
    files_df = make_df(
        spark, FILES, [(1, "a", b"confidential"), (2, "a", b"confidential")]
    )
    extraction.encrypt_to_folder(files_df, KEY, tmp_path)
    output_files = read_file_tree(tmp_path)
    assert output_files["files/1/a.gpg"] != output_files["files/2/a.gpg"]
    assert JvmAesGcm(spark).unseal(output_files["files/2/a.gpg"]) == b"confidential"
    assert not any(
        b"confidential" in data or KEY.secret in data for data in output_files.values()
    )


def test_nested_files_are_extracted_up_to_max_depth(spark, tmp_path):
    encrypt = JvmAesGcm(spark).seal
    innermost_zip = make_zip({"deepest": b"0"})
    nested_zip = innermost_zip
    for _ in range(5):
        nested_zip = make_zip({"n.zip": nested_zip})
    inner_zip = make_zip([("same", b"1"), ("same", b"1")])
    members = {
        "d/in.Zip.GPG": encrypt(inner_zip),
        "bad.gpg": b"junk",
        "none.zip": make_zip({}),
        "x": b"",
    }
    files_df = make_df(
        spark,
        FILES,
        [(1, "a.ZIP", make_zip(members)), (2, "n.zip", nested_zip), (3, "p", b"2")],
    )
    extracted_df = extraction.extract_nested(files_df, KEY, tmp_path, max_depth=5)
    assert bag(extracted_df, "trail", "depth", "status", "size_bytes") == bag(
        [
            *[("a.ZIP!d/in.Zip.GPG!d/in.Zip!same", 3, "plain", 1)] * 2,
            ("a.ZIP!bad.gpg", 1, "failed", 4),
            ("a.ZIP!x", 1, "plain", 0),
            ("!".join(["n.zip"] * 6), 5, "failed", len(innermost_zip)),
            ("p", 0, "plain", 1),
        ]
    )
    assert sorted(read_file_tree(tmp_path / "files").values()) == [
        b"",
        b"1",
        b"1",
        b"2",
    ]
    assert read_quarantined_files(spark, tmp_path) == {1: b"junk", 2: innermost_zip}


def test_zip_files_overwrites_existing_and_writes_empty_archives(spark, tmp_path):
    members = {f"é{n}.csv": random.Random(n).randbytes(n * 100) for n in range(20)}
    rows = [("a.zip", *member) for member in members.items()]
    rows += [("a.zip", "x.CSV", b"1"), ("b.zip", "y.txt", b"2")]
    (tmp_path / "a.zip").write_bytes(b"earlier")
    files_df = make_df(spark, "into string, file_name string, content binary", rows)
    archives_df = zip_files(
        files_df, "into", tmp_path, tmp_path / "manifest", ends_with=".csv"
    )
    assert dict(read_zip((tmp_path / "a.zip").read_bytes())) == members
    assert read_zip((tmp_path / "b.zip").read_bytes()) == []
    expected = [
        ("a.zip", name, *fingerprint(content)) for name, content in members.items()
    ]
    hashes_df = hash_stored_members(archives_df, bytes_per_share=10)
    assert bag(hashes_df) == bag([*expected, ("b.zip", None, None, None)])


def deliver_rows(spark, tmp_path, row_count, max_volume_bytes=None):
    return deliver_archives(
        spark.range(row_count, numPartitions=5).selectExpr(
            "-id AS id", "'a\"\\n,' AS note"
        ),
        archive=lit("out/all"),
        member=lit("rows.csv"),
        columns=["id", "note"],
        order_by=["id"],
        key=KEY,
        root=tmp_path / "root",
        manifest_folder=tmp_path / "manifest",
        max_volume_bytes=max_volume_bytes,
    )


def test_redelivery_removes_stale_volumes_and_writes_nothing_if_too_large_to_encrypt(
    spark, tmp_path, monkeypatch
):
    assert deliver_rows(spark, tmp_path, 30_000, max_volume_bytes=20_000).count() > 2
    deliver_rows(spark, tmp_path, 10)
    delivered_files = read_file_tree(tmp_path / "root/out")
    assert list(delivered_files) == ["all.zip.gpg"]
    monkeypatch.setattr(crypto, "MAX_SEALED_BYTES", 20_000)
    with pytest.raises(LoadbayError, match="out/all.zip.gpg"):
        deliver_rows(spark, tmp_path, 30_000)
    assert read_file_tree(tmp_path / "root/out") == delivered_files


@pytest.mark.parametrize("max_volume_bytes", [None, 20_000])
def test_delivery_contains_all_rows_in_order(spark, tmp_path, max_volume_bytes):
    checkpoints_before = set(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("loadbay/*")
    )
    manifest_df = deliver_rows(spark, tmp_path, 30_000, max_volume_bytes)
    output_files = read_file_tree(tmp_path / "root")
    assert (len(output_files) == 1) == (max_volume_bytes is None)
    records, expected_manifest = [], []
    for path in sorted(output_files, key=lambda name: (len(name), name)):
        ((name, content),) = read_zip(JvmAesGcm(spark).unseal(output_files[path]))
        header, *data_rows = split_records(content.decode())
        assert header == ["id", "note"]
        records += data_rows
        expected_manifest.append((path, name, len(data_rows), *fingerprint(content)))
    assert records == [[str(n), 'a"\n,'] for n in range(-29_999, 1)]
    assert (
        bag(manifest_df) == bag(expected_manifest)
        and expected_manifest[0][0] == "out/all.zip.gpg"
    )
    assert (
        set(Path(spark.conf.get("spark.checkpoint.dir")).glob("loadbay/*"))
        == checkpoints_before
    )
