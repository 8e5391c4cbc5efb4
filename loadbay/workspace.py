"""Working directories and staged intermediate results that survive executor loss.

Everything is stored under the shared directory configured in ``spark.checkpoint.dir``.
"""

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from loadbay import storage
from loadbay.errors import LoadbayError


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, running all tasks in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Fully qualify a path so that Spark and Python tasks resolve it to the same location."""
    path = os.fspath(path).rstrip("/")
    if storage.has_scheme(path):
        return path
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return os.path.abspath(path)
    if not path.startswith("/"):
        raise ValueError(f"{path!r} must be an absolute path or name its store")
    return default_fs.rstrip("/") + path


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory for intermediate data, shared by all cluster nodes."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_single_process(spark):
            raise LoadbayError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadbay-"))
        root = sc.getCheckpointDir()
    return qualify_path(spark, root)


def new_folder(spark: SparkSession, purpose: str, parent: str | None = None) -> str:
    """Create a unique, empty directory (under the shared root by default) and return its path."""
    parent = (
        qualify_path(spark, parent) if parent else f"{get_shared_root(spark)}/loadbay"
    )
    folder = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    storage.make_folder(folder)
    return folder


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Create a temporary directory and delete it when the context exits."""
    folder = new_folder(spark, purpose, parent)
    try:
        yield folder
    finally:
        fs, path = storage.open_store(folder)
        fs.delete_dir(path)


def stage(rows: DataFrame, folder: str) -> DataFrame:
    """Materialize a DataFrame as a new Parquet table under ``folder`` and read it back.

    This executes the plan exactly once, truncates lineage and gives Spark accurate size statistics.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, folder: str, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`stage`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return stage(rows.observe(observation, *metric_cols), folder), observation.get


def stage_with_count(
    rows: DataFrame, folder: str, condition: Column
) -> tuple[DataFrame, int]:
    """Like :func:`stage`, but also count the rows matching ``condition`` in the same pass."""
    staged_df, metrics = stage_with_metrics(rows, folder, rows=count_if(condition))
    return staged_df, metrics["rows"]


def stage_once(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Like :func:`stage`, but idempotent: later calls with the same name reuse the first result."""
    marker_path = storage.resolve_key(folder, f"{name}.staged")
    if not storage.exists(marker_path):
        table_id = uuid.uuid4().hex
        rows.write.parquet(f"{folder}/{table_id}")
        storage.write_bytes(marker_path, table_id.encode())
    path = storage.resolve_key(folder, storage.read_bytes(marker_path).decode())
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for multiple writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
