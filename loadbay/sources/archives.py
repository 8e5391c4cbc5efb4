"""Extract ZIP archive members (non-directory entries) in stored order."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from loadbay import storage
from loadbay.formats.zips import CorruptArchiveError, list_file_entries, read_members
from loadbay.functions.columns import columns_except
from loadbay.functions.crypto import require_encryptable_size
from loadbay.sources import files as file_sources
from loadbay.sources.files import (
    CONTENT,
    NO_CONTENT,
    sha256_of,
    repartition_files,
    with_content_columns,
)
from loadbay.tasks import flat_map, get_task_count
from loadbay.workspace import qualify_path

_MEMBER_FIELDS = """
    member_no int, member_path string, content binary, content_path string, member_count int,
    paths_clash boolean, error string
"""
_BYTES_PER_SPLIT = 64 * 2**20


def with_members(
    files: DataFrame,
    spill_folder: str,
    only: Column | None = None,
    sealed: Column | None = None,
) -> DataFrame:
    """Return each file with ``member_no`` 0, followed by one row per archive member.

    Each member has a 1-based number, a ``member_path`` and its own ``content``; large members are
    spilled to a ``content_path`` in ``spill_folder`` instead. Every row of an archive has its
    ``member_count``, and ``paths_clash`` is true if two members have conflicting paths. Archives
    are validated as a whole: if the content is missing or any member is corrupt, the archive
    produces a single row with an ``error``.

    Files for which ``only`` is false are not extracted, and stay in the JVM. Where ``sealed`` is
    true, the members, or the unextracted file, are always inlined in ``content`` for decryption.
    """
    spill_folder, limit = (
        qualify_path(files.sparkSession, spill_folder),
        file_sources.INLINE_BYTES,
    )

    def read_or_spill(
        stream: BinaryIO, size: int, encrypted: bool
    ) -> tuple[bytes | None, str | None]:
        if encrypted:
            require_encryptable_size(size)
        if encrypted or size <= limit:
            return stream.read(), None
        path = f"{spill_folder}/{uuid.uuid4().hex}"
        storage.write_stream(path, stream)
        return None, path

    def extract(
        unzip: bool, encrypted: bool, content: bytes | None, path: str
    ) -> Iterator[tuple]:
        if content is None and not storage.exists(path):
            yield 0, None, None, None, 0, False, NO_CONTENT
            return
        with (
            storage.open_file(path) if content is None else io.BytesIO(content)
        ) as stream:
            if not unzip:
                yield 0, None, *read_or_spill(
                    stream, storage.get_file_size(path), encrypted
                ), 0, False, None
                return
            try:
                entries, members = read_members(stream)
            except CorruptArchiveError as error:
                yield 0, None, content, path, 0, False, f"archive is damaged: {error}"
                return
            metadata = (
                len(entries),
                _has_path_conflict([entry.filename for entry in entries]),
                None,
            )
            yield 0, None, content, path, *metadata
            for i, (entry, member) in enumerate(zip(entries, members), start=1):
                yield i, entry.filename, *read_or_spill(
                    member, entry.file_size, encrypted
                ), *metadata

    files = with_content_columns(files)
    only = lit(True) if only is None else only
    sealed = lit(False) if sealed is None else sealed
    has_content_path = isnotnull("content_path")
    has_content = has_content_path | isnotnull("content")
    should_open = ((only & has_content) | (sealed & has_content_path)).eqNullSafe(True)
    passthrough = columns_except(files, *CONTENT)
    inputs = [only, sealed, *CONTENT]
    extracted_df = flat_map(
        files.where(should_open), extract, inputs, _MEMBER_FIELDS, passthrough
    )
    skipped_df = files.where(~should_open).withColumns(
        {
            "member_no": lit(0),
            "member_count": lit(0),
            "paths_clash": lit(False),
            "error": when(~has_content, NO_CONTENT),
        }
    )
    return extracted_df.unionByName(skipped_df, allowMissingColumns=True)


def extract_archive_members(files: DataFrame, spill_folder: str) -> DataFrame:
    """Return one file row per member of each valid archive, with ``member_no`` and ``member_path``."""
    members = with_members(files, spill_folder).where(col("member_no") > 0)
    return members.select(
        *columns_except(files, *CONTENT), "member_no", "member_path", *CONTENT
    )


def hash_stored_members(
    archives: DataFrame, bytes_per_share: int = _BYTES_PER_SPLIT
) -> DataFrame:
    """Extract and hash the members of stored archives of any size.

    The ``path`` and ``size_bytes`` columns of ``archives`` are replaced by each member's
    ``member_path``, ``size_bytes`` and ``sha256``. An empty archive produces one row with nulls.
    The members of a large archive are split across several tasks.
    """
    max_splits = get_task_count(archives.sparkSession)

    def hash_split(path: str, split_id: int, num_splits: int) -> Iterator[tuple]:
        with storage.open_file(path) as stream, zipfile.ZipFile(stream) as archive:
            entries = list_file_entries(archive)
            if not entries and split_id == 0:
                yield None, None, None
            start, end = (
                len(entries) * i // num_splits for i in (split_id, split_id + 1)
            )
            for entry in entries[start:end]:
                with archive.open(entry) as member:
                    yield entry.filename, entry.file_size, sha256_of(member)

    num_splits = least(floor(col("size_bytes") / bytes_per_share) + 1, lit(max_splits))
    split_id = explode(sequence(lit(0), num_splits - 1))
    return flat_map(
        repartition_files(
            archives.select("*", split_id.alias("_share"), num_splits.alias("_shares"))
        ),
        hash_split,
        ["path", "_share", "_shares"],
        "member_path string, size_bytes bigint, sha256 string",
        keep=columns_except(archives, "path", "size_bytes"),
    )


def _has_path_conflict(paths: list[str]) -> bool:
    """Return whether a path is a duplicate or a parent of another; sorting makes them adjacent."""
    prefixes = sorted(f"{path}/" for path in paths)
    return any(next_path.startswith(path) for path, next_path in pairwise(prefixes))
