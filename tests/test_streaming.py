import os
import time
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import day

from loadbay.jobs.file_load import FileLoader
from loadbay.sinks.table import Table
from loadbay.sources.records import HeaderRule
from loadbay.sources.text_layouts import Delimited
from loadbay.streaming import jobs
from loadbay.streaming.folders import FolderWatcher
from loadbay.streaming.sources import run_backfill, read_parquet_stream
from tests.helpers import bag, make_df, session_settings


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class CrashBeforeCommitConfig(jobs.StreamingConfig):
    """Fail each query after it writes a micro-batch, but before Spark commits the checkpoint."""

    def start(self, stream_df, batch_handler, mode="append"):
        def write_and_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise InterruptedError("crash after writing")

        return super().start(stream_df, write_and_crash, mode)


def run_with_batch_replay(
    spark, tmp_path, schema, first_batch, second_batch, start_query
):
    """Stream two batches of rows, replaying the second after a simulated crash."""
    input_dir = f"{tmp_path}/inbox"
    checkpoint_dir = f"{tmp_path}/checkpoint"

    def run_query(config):
        start_query(
            read_parquet_stream(spark, input_dir, schema), progress=config
        ).awaitTermination()

    make_df(spark, schema, first_batch).write.parquet(input_dir)
    run_query(jobs.StreamingConfig(checkpoint_dir))
    make_df(spark, schema, second_batch).write.parquet(input_dir, mode="append")
    with pytest.raises(Exception, match="crash after writing"):
        run_query(CrashBeforeCommitConfig(checkpoint_dir))
    run_query(jobs.StreamingConfig(checkpoint_dir))


def test_upsert_handles_out_of_order_versions(spark, tmp_path):
    schema = "id int, version int"
    target = Table.create(spark, tmp_path / "target", schema, {"part": "id % 2"})
    start_query = partial(
        jobs.start_upsert, target=target, keys=["id"], version="version"
    )
    run_with_batch_replay(
        spark, tmp_path, schema, [(1, 3), (2, 1)], [(1, 2), (2, 2), (3, 1)], start_query
    )
    assert bag(target.read()) == bag([(1, 3), (2, 2), (3, 1)])


def test_new_keys_are_emitted_once_across_restarts(spark, tmp_path):
    known_df = make_df(spark, "name string", ["known"])
    target = Table.like(known_df, tmp_path / "target")
    start_query = partial(
        jobs.start_new_keys, known=known_df, keys=["name"], target=target
    )
    run_with_batch_replay(
        spark, tmp_path, "name string", ["a", "a"], ["a", "A", "known"], start_query
    )
    assert bag(target.read()) == bag([("a",), ("A",)])


def test_restart_loads_only_new_files_regardless_of_mtime(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    loader = FileLoader(
        layout=Delimited(), header=HeaderRule(["n"]), quarantine_path=f"{tmp_path}/bad"
    )
    target = Table.create(
        spark, tmp_path / "target", "file_name string, modified_at timestamp_ntz, n int"
    )
    config = jobs.StreamingConfig(f"{tmp_path}/checkpoint")
    for name, content, mtime in [
        ("new.csv", "n\n1", 10**9),
        ("a+b 5%.csv", "n\n2", 60),
        (None,) * 3,
    ]:
        if name:
            (input_dir / name).write_text(content)
            os.utime(input_dir / name, (mtime, mtime))
        watcher = FolderWatcher(spark, {"oak": input_dir}, tmp_path / "watched")
        watcher.poll()
        jobs.start_file_load(
            watcher.stream(), loader, target, config
        ).awaitTermination()
    assert bag(target.read()) == bag(
        [
            ("new.csv", datetime(2001, 9, 9, 1, 46, 40), 1),
            ("a+b 5%.csv", datetime(1970, 1, 1, 0, 1), 2),
        ]
    )


def test_empty_hidden_and_redelivered_files_are_ingested_once(
    spark, tmp_path, monkeypatch
):
    def write_and_watch(*files):
        for name, content, mtime in files:
            (tmp_path / name).write_bytes(content)
            os.utime(tmp_path / name, (mtime, mtime))
        return FolderWatcher(spark, {"oak": tmp_path}, tmp_path / "watched")

    initial_files = [
        ("empty", b"", 100),
        (".hidden", b"1", 100),
        ("_low [#%", b"2", 100),
        ("a", b"3", 100),
    ]
    redelivered_files = [("a", b"4", 50), ("empty", b"filled", 100)]
    assert write_and_watch(*initial_files).poll() == 4
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "append", lambda *_: 1 / 0)
        write_and_watch(*redelivered_files).poll()

    watcher = write_and_watch()
    query = watcher.start("1 second")
    deadline = time.monotonic() + 60
    while query.isActive and not query.lastProgress and time.monotonic() < deadline:
        time.sleep(0.2)
    query.stop()
    assert watcher.poll() == 0
    ingested_files = [
        (row.file_name, Path(row.path).read_bytes())
        for row in watcher.pickups.read().collect()
    ]
    assert bag(ingested_files) == bag(
        file[:2] for file in initial_files + redelivered_files
    )


def test_backfill_delivers_each_row_once_in_arrival_order(spark, tmp_path):
    days = [datetime(2020, 4, n) for n in (1, 2, 3)]
    batches = []

    def start_query(stream_df):
        config = jobs.StreamingConfig(f"{tmp_path}/checkpoint")
        return config.start(
            stream_df, lambda batch_df, _: batches.append(bag(batch_df, day("at")))
        )

    run_backfill(
        make_df(spark, "at timestamp_ntz", [None, *days]),
        "at",
        days[:2],
        f"{tmp_path}/inbox",
        start_query,
    )
    assert batches == [bag([(1,)]), bag([(2,)]), bag([(3,), (None,)])]
