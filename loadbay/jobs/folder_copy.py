"""Copying files between folders of any two stores, with tasks streaming the bytes."""

import logging
import shutil
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadbay import storage
from loadbay.operators.listings import EmptyPolicy, NameFilter, name_filter_to_column
from loadbay.sources.files import repartition_files
from loadbay.tasks import flat_map
from loadbay.workspace import qualify_path, stage, stage_with_count

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CopyReport:
    """How a copy ended.

    ``manifest`` has the ``relative_path``, ``target_path`` and ``action`` of each file that passed
    the filter: 'copied', 'skipped', or 'unstorable' if its path is too long for the target.
    """

    outcome: str
    files_copied: int
    manifest: DataFrame


def copy_files(
    listing: DataFrame,
    target_root: str,
    manifest_folder: str,
    name_filter: NameFilter = None,
    overwrite: bool = True,
    when_empty: EmptyPolicy = EmptyPolicy.FAIL,
) -> CopyReport:
    """Copy listed files, byte for byte, to the same relative paths below another root.

    ``listing`` comes from :func:`loadbay.sources.files.list_files`. Without ``overwrite``, files
    that the target has are skipped. A file appears on the target only when it is complete.

    The plan is fixed before any file is copied, so a repeated task does not take its own earlier
    copies for files that were already there.

    Raises:
        NothingToDo: No file was copied, and ``when_empty`` makes that a failure.
    """
    target_root = qualify_path(listing.sparkSession, target_root)

    def decide(relative_path: str) -> Iterator[tuple]:
        if not storage.is_valid_key(relative_path):
            yield None, "unstorable"
            return
        target = storage.resolve_key(target_root, relative_path)
        yield target, "copied" if overwrite or not storage.exists(target) else "skipped"

    def copy(source: str, target: str) -> Iterator[tuple]:
        with storage.open_file(source) as reader, storage.create_file(target) as writer:
            shutil.copyfileobj(reader, writer, storage.CHUNK_BYTES)
        yield (target,)

    wanted = repartition_files(listing.where(name_filter_to_column(name_filter)))
    fields = "target_path string, action string"
    is_copied = col("action") == "copied"
    decided = flat_map(
        wanted, decide, ["relative_path"], fields, keep=["path", "relative_path"]
    )
    plan, to_copy = stage_with_count(decided, f"{manifest_folder}/planned", is_copied)
    outcome = when_empty.enforce(to_copy, f"the copy to {target_root}")

    due = repartition_files(plan.where(is_copied))
    stage(
        flat_map(due, copy, ["path", "target_path"], "path string"),
        f"{manifest_folder}/copied",
    )
    log.info("copied %d files to %s", to_copy, target_root)
    return CopyReport(outcome, to_copy, plan.drop("path"))
