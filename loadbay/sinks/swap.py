"""Update an output folder by staging new files and swapping them in. Old data is never deleted.

New files are written to ``_staging/`` and validated there. Only then are the files they replace
archived to ``_superseded/`` and the new files published. Readers ignore both folders. Superseded
files are retained for rollback until their owner or a storage lifecycle rule deletes them.
"""

import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from loadbay import storage

_JOURNAL_FILE = "_swap.json"


@dataclass(frozen=True)
class Swap:
    """A single staged update to the ``root`` folder."""

    spark: SparkSession
    root: str
    name: str

    @property
    def staged(self) -> str:
        """The staging path for new files. The folder does not exist yet."""
        return f"{self.root}/_staging/{self.name}/new"

    def commit(
        self,
        to_archive: Iterable[str],
        to_publish: Mapping[str, str],
        state: Any = None,
    ) -> None:
        """Archive superseded paths, then move staged paths to their destinations.

        Paths are relative to the root; a leading ``../`` refers to a sibling of it. Moves are
        journaled first so that :func:`finish_swap` can complete them after a crash. ``state`` is
        any JSON value that describes the result; see :func:`committed_state`.
        """
        existing = [
            path
            for path in to_archive
            if storage.exists(_resolve_path(self.root, path))
        ]
        staging_dir = self.staged.removeprefix(f"{self.root}/")
        moves = [
            (path, f"_superseded/{self.name}/{path.removeprefix('../')}")
            for path in existing
        ]
        moves += [
            (f"{staging_dir}/{path}".rstrip("/"), dest)
            for path, dest in to_publish.items()
        ]
        _write_journal(self.root, moves, state)
        finish_swap(self.spark, self.root)


@contextmanager
def swapping(spark: SparkSession, root: str) -> Iterator[Swap]:
    """Yield a :class:`Swap`. It has no effect unless committed before the context exits."""
    finish_swap(spark, root)
    swap = Swap(spark, root, f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}")
    swap_dir = posixpath.dirname(swap.staged)
    storage.make_folder(swap_dir)
    try:
        yield swap
    finally:
        if not pending_moves(root):
            fs, path = storage.open_store(swap_dir)
            fs.delete_dir(path)


def pending_moves(root: str) -> list[list[str]]:
    """Return the journaled moves of an incomplete swap."""
    return _read_journal(root).get("moves", [])


def committed_state(root: str) -> Any:
    """Return the state that the latest swap was committed with."""
    return _read_journal(root).get("state")


def finish_swap(spark: SparkSession, root: str) -> None:
    """Replay the journal, skipping moves that have already been applied."""
    journal = _read_journal(root)
    if not journal.get("moves"):
        return
    for source, dest in journal["moves"]:
        if not storage.exists(_resolve_path(root, dest)):
            move_folder(spark, _resolve_path(root, source), _resolve_path(root, dest))
    _write_journal(root, [], journal["state"])


def move_folder(spark: SparkSession, source: str, dest: str) -> None:
    """Rename a folder within its filesystem via Hadoop, as Arrow cannot do so on object stores."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(source).getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()
    )
    storage.make_folder(posixpath.dirname(dest))
    if not fs.rename(hadoop_path(source), hadoop_path(dest)):
        raise OSError(f"cannot move {source} to {dest}")


def _resolve_path(root: str, path: str) -> str:
    return (
        f"{posixpath.dirname(root)}/{path[3:]}"
        if path.startswith("../")
        else f"{root}/{path}"
    )


def _read_journal(root: str) -> dict:
    journal_path = f"{root}/{_JOURNAL_FILE}"
    return (
        json.loads(storage.read_bytes(journal_path))
        if storage.exists(journal_path)
        else {}
    )


def _write_journal(root: str, moves: list, state: Any) -> None:
    storage.write_bytes(
        f"{root}/{_JOURNAL_FILE}", json.dumps({"moves": moves, "state": state}).encode()
    )
