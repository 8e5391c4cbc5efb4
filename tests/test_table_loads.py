from contextlib import suppress
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from loadbay import storage
from loadbay.errors import RowCountMismatchError, LoadbayError, SchemaMismatchError
from loadbay.jobs import incremental
from loadbay.jobs.batch_load import BatchLoad
from loadbay.jobs.file_load import FileLoader, FileLoadReport
from loadbay.jobs.incremental import (
    MergeReport,
    append_new_rows,
    get_high_watermark,
    rebuild_touched_partitions,
    upsert,
)
from loadbay.jobs.load import (
    AppendBatch,
    DeleteWhere,
    LoadReport,
    ReplacePartitions,
    Truncate,
    load,
)
from loadbay.operators import skew
from loadbay.operators.reconcile import find_drifted_rows, reconcile
from loadbay.operators.skew import split_by_bloom_filter
from loadbay.operators.steps import Constant, Filter
from loadbay.sinks import table as table_sink
from loadbay.sinks.table import Table, quarantine
from loadbay.sources.records import HeaderRule
from loadbay.sources.text_layouts import Delimited
from tests.helpers import (
    bag,
    with_read_counter,
    make_df,
    get_query_plan,
    session_settings,
    read_file_tree,
)

SCHEMA = "id int, version int, note string"
INITIAL_ROWS = [(1, 1, "a"), (2, 2, None), (11, 1, "b"), (21, 1, "")]
PARTITION_BY_TENS = {"tens": "id DIV 10"}


@pytest.fixture(params=[None, PARTITION_BY_TENS], ids=["whole", "partitioned"])
def table(request, spark, tmp_path):
    table = Table.create(spark, tmp_path / "table", SCHEMA, request.param)
    table.append(make_df(spark, SCHEMA, INITIAL_ROWS))
    return table


def make_failing_df(spark):
    note_expr = "if(id = 1, raise_error('disk on fire'), 'x') AS note"
    return spark.range(30, numPartitions=3).selectExpr(
        "int(id) AS id", "9 AS version", note_expr
    )


def is_partition_unchanged(before, table_path, partition):
    partition_files = {
        name: content for name, content in before.items() if partition in name
    }
    return partition_files and partition_files == {
        name: content
        for name, content in read_file_tree(table_path).items()
        if partition in name
    }


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each of the session's shuffle files, keyed by path."""
    sizes = {}
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


class TestTable:
    def test_persists_table_definition(self, spark, table):
        assert Table.open(spark, table.path) == table
        with pytest.raises(SchemaMismatchError):
            Table.create(spark, table.path, "id bigint")

    def test_never_adopts_or_deletes_unmanaged_files(self, spark, tmp_path):
        (tmp_path / "data").mkdir()
        (tmp_path / "data" / "notes.txt").write_text("mine")
        with pytest.raises(LoadbayError):
            Table.create(spark, tmp_path, SCHEMA)
        Table.create(spark, tmp_path / "data", SCHEMA).replace(
            make_df(spark, SCHEMA, INITIAL_ROWS)
        )
        assert (tmp_path / "data" / "notes.txt").read_text() == "mine"

    def test_supports_arbitrary_partition_values(self, spark, tmp_path):
        notes = [
            None,
            "",
            "(null)",
            "a/b",
            "../..",
            "a b",
            "a+b",
            "50%",
            "*[x]",
            "é=1",
            "_",
            ".",
        ]
        df = make_df(spark, "note string", notes)
        table = Table.like(df, tmp_path, {"of": "note"})
        table.append(df)
        partitions = table.partitions_of(df)
        assert len(partitions) == len(notes)
        assert bag(table.read(partitions)) == bag(df)

    def test_row_count_mismatch_fails_load(self, spark, table, monkeypatch):
        monkeypatch.setattr(
            Table, "_summarise_staged", lambda *_, **__: {"": {"rows": 3}}
        )
        before = read_file_tree(table.path)
        with pytest.raises(RowCountMismatchError, match="4 rows expected, but 3"):
            load(make_df(spark, SCHEMA, INITIAL_ROWS), table, Truncate())
        assert read_file_tree(table.path) == before

    def test_replaced_files_are_archived_and_hidden_from_parquet_readers(
        self, spark, table
    ):
        old_files = bag(read_file_tree(f"{table.path}/data").values())
        table.replace(table.read().where("id > 10"))
        table.append(make_df(spark, SCHEMA, INITIAL_ROWS[:1]), batch="a/b")
        parquet_df = spark.read.parquet(f"{table.path}/data")
        assert bag(parquet_df, *table.schema.names) == bag(
            [INITIAL_ROWS[0], *INITIAL_ROWS[2:]]
        )
        assert bag(read_file_tree(f"{table.path}/_superseded").values()) == old_files

    def test_interrupted_commit_is_detected_and_rolled_forward(
        self, spark, table, monkeypatch
    ):
        original_make_folder = storage.make_folder

        def crash_before_publishing(location):
            if location.startswith(f"{table.path}/data"):
                raise InterruptedError
            original_make_folder(location)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(storage, "make_folder", crash_before_publishing)
            table.replace(table.read().where("id > 10"))
        with pytest.raises(LoadbayError, match="middle of a change"):
            table.read()
        recovered_table = Table.create(spark, table.path, SCHEMA, table.partition_by)
        assert bag(recovered_table.read()) == bag(INITIAL_ROWS[2:])


class TestLoadModes:
    def test_append_batch_is_idempotent(self, spark, table):
        df = make_df(spark, SCHEMA, INITIAL_ROWS)
        for batch_id in (1, 2, 1):
            assert load(df, table, AppendBatch(batch_id)) == LoadReport(4)
        assert bag(table.read()) == bag(INITIAL_ROWS * 3)

    def test_batch_rerun_replaces_previous_attempt(self, spark, table):
        for rows in ([(5, 1, "x"), (55, 1, "x")], [(6, 1, "y")]):
            load(make_df(spark, SCHEMA, rows), table, AppendBatch("monday"))
        assert bag(table.read()) == bag([*INITIAL_ROWS, (6, 1, "y")])
        assert table.count() == 5

    def test_delete_by_partition_column_prunes_other_partitions(self, spark, tmp_path):
        table = Table.create(spark, tmp_path, SCHEMA, PARTITION_BY_TENS)
        load(make_df(spark, SCHEMA, INITIAL_ROWS), table)
        for path in tmp_path.glob("data/tens=0/*/*.parquet"):
            path.write_bytes(b"spoilt on purpose")
        predicate = col("tens") == "1"
        plan = get_query_plan(table.read(labelled=True).where(predicate), "formatted")
        assert "PartitionFilters: [isnotnull(tens" in plan
        assert load(
            make_df(spark, SCHEMA, []), table, DeleteWhere(predicate)
        ) == LoadReport(0, 1)
        assert table.count() == 3

    def test_rerun_without_rejects_clears_quarantined_batch(self, spark, tmp_path):
        rejected_df = make_df(spark, "reason string", ["wrong key"])
        for df in (rejected_df, rejected_df.limit(0)):
            quarantine(df, tmp_path, batch="monday")
        assert Table.open(spark, tmp_path).count() == 0

    def test_truncate_removes_all_rows_even_for_empty_input(self, spark, table):
        with pytest.raises(SchemaMismatchError):
            load(make_df(spark, "other int", [1]), table, Truncate())
        assert table.count() == 4
        assert load(make_df(spark, SCHEMA, []), table, Truncate()) == LoadReport(0)
        assert table.read().collect() == []

    def test_delete_keeps_rows_where_predicate_is_null(self, spark, table):
        mode = DeleteWhere(col("note") != "")
        assert load(
            make_df(spark, SCHEMA, [(31, 1, "c")] * 2), table, mode
        ) == LoadReport(2, 2)
        assert bag(table.read()) == bag(
            [(2, 2, None), (21, 1, ""), (31, 1, "c"), (31, 1, "c")]
        )

    def test_failed_rewrite_leaves_table_unchanged(self, spark, table):
        with pytest.raises(PySparkException, match="disk on fire"):
            load(make_failing_df(spark), table, DeleteWhere(lit(True)))
        with pytest.raises(PySparkException, match="disk on fire"):
            upsert(make_failing_df(spark), table, ["id"], "version")
        assert bag(table.read()) == bag(INITIAL_ROWS)

    def test_not_null_violation_is_quarantined_or_fails_load(self, spark, tmp_path):
        target = Table.create(
            spark, tmp_path / "target", "id int, version int, note string NOT NULL"
        )
        df = make_df(spark, SCHEMA, INITIAL_ROWS)
        with pytest.raises(PySparkException, match="null in required columns: note"):
            load(df, target)
        assert load(df, target, quarantine_path=f"{tmp_path}/bad") == LoadReport(
            3, None, 1
        )
        assert bag(Table.open(spark, tmp_path / "bad").read(), "id") == bag([(2,)])


class TestUpsert:
    SOURCE = [
        (1, 3, None),
        (1, 3, None),
        (1, 2, "late"),
        (2, 2, "same"),
        (3, 1, "new"),
        (None, 1, ""),
    ]

    def test_updates_only_on_strictly_higher_version(self, spark, table):
        source_df = make_df(spark, SCHEMA, self.SOURCE)
        before = read_file_tree(table.path)
        expected = bag([(1, 3, None), *INITIAL_ROWS[1:], (3, 1, "new"), (None, 1, "")])
        assert upsert(source_df, table, ["id"], "version") == MergeReport(2, 1, 3)
        assert bag(table.read()) == expected
        assert upsert(source_df, table, ["id"], "version") == MergeReport(0, 0, 6)
        assert upsert(source_df.limit(0), table, ["id"], "version") == MergeReport(
            0, 0, 6
        )
        assert bag(table.read()) == expected
        assert not table.partition_by or is_partition_unchanged(
            before, table.path, "tens=1"
        )

    def test_noop_writes_nothing_and_insert_preserves_existing_files(
        self, spark, table
    ):
        before = read_file_tree(table.path)
        upsert(make_df(spark, SCHEMA, INITIAL_ROWS), table, ["id"], "version")
        assert read_file_tree(table.path) == before
        before = read_file_tree(f"{table.path}/data")
        upsert(
            make_df(spark, SCHEMA, [*INITIAL_ROWS, (3, None, "new")]),
            table,
            ["id"],
            "version",
        )
        assert before.items() < read_file_tree(f"{table.path}/data").items()
        report = upsert(
            make_df(spark, SCHEMA, [(3, 0, "newer")]), table, ["id"], "version"
        )
        assert report == MergeReport(0, 1, 4)

    def test_large_source_has_same_merge_semantics(self, spark, table, large_inputs):
        source_df = make_df(spark, SCHEMA, [*self.SOURCE, (11, None, "unversioned")])
        assert upsert(source_df, table, ["id"], "version") == MergeReport(2, 1, 3)
        assert upsert(source_df, table, ["id"], "version") == MergeReport(0, 0, 6)
        upsert(make_df(spark, SCHEMA, [(None, 2, "null")]), table, ["id"], "version")
        expected = [(1, 3, None), *INITIAL_ROWS[1:], (3, 1, "new"), (None, 2, "null")]
        assert bag(table.read()) == bag(expected)

    def test_shuffles_source_rows_once_and_never_shuffles_unchanged_rows(
        self, spark, tmp_path, large_inputs, monkeypatch
    ):
        def make_payload_df(ids_df, version):
            hashes_expr = (
                "transform(sequence(1, 16), n -> sha2(concat(id, '/', n), 256))"
            )
            note_expr = f"array_join({hashes_expr}, '') AS note"
            return ids_df.selectExpr(
                "int(id) AS id", f"{version} AS version", note_expr
            )

        target = Table.create(spark, tmp_path, SCHEMA, {"part": "id % 10"})
        target.append(make_payload_df(spark.range(3000), 1))
        source_df = make_payload_df(spark.range(2990, 5000), 2)
        before = get_shuffle_file_sizes(spark)
        shuffle_sizes = {}
        original_write = type(source_df.write).parquet

        def write_and_capture_shuffle_sizes(*args):
            # Spark cleans up shuffle files soon after the job finishes.
            original_write(*args)
            shuffle_sizes.update(get_shuffle_file_sizes(spark))

        monkeypatch.setattr(
            type(source_df.write), "parquet", write_and_capture_shuffle_sizes
        )
        assert upsert(source_df, target, ["id"], "version") == MergeReport(
            2000, 10, 2990
        )
        shuffle_bytes = sum(
            size for path, size in shuffle_sizes.items() if path not in before
        )
        assert 0 < shuffle_bytes < 1.5 * 2010 * 1024
        assert bag(target.read()) == bag(
            make_payload_df(spark.range(2990), 1).union(source_df)
        )

    @pytest.mark.parametrize(("copies", "scans"), [(2, 4), (20_000, 5)])
    def test_only_hot_keys_require_an_extra_scan(
        self, spark, tmp_path, large_inputs, copies, scans
    ):
        df = spark.range(100_000).selectExpr(
            f"if(id < {copies}, NULL, id) AS id", "1 AS version"
        )
        source_df, read_counter = with_read_counter(df)
        target = Table.like(df, tmp_path, {"part": "id % 2"})
        report = upsert(source_df, target, ["id"], "version")
        assert report == MergeReport(100_000 - copies + 1, 0, 0)
        assert read_counter.value == scans * 100_000
        assert bag(target.read().where("id IS NULL")) == bag([(None, 1)])

    def test_large_input_path_handles_empty_source(self, spark, table, large_inputs):
        source_df = make_df(spark, SCHEMA, self.SOURCE)
        for empty_df in (source_df.limit(0), table.read().where("version > 9")):
            assert upsert(empty_df, table, ["id"], "version") == MergeReport(0, 0, 4)

    def test_insert_heavy_upsert_scans_unchanged_rows_once(
        self, spark, table, monkeypatch
    ):
        plans = []

        def capture_plan_and_write(
            self, partitions, df, cluster, original_write=Table.clear_and_append
        ):
            plans.append(get_query_plan(df, "formatted"))
            return original_write(self, partitions, df, cluster)

        monkeypatch.setattr(Table, "clear_and_append", capture_plan_and_write)
        ids_df = spark.range(21, 120, numPartitions=1)
        source_df = ids_df.selectExpr(
            "int(id) AS id", "2 AS version", "sha2(string(id), 512) AS note"
        )
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500"}):
            assert upsert(source_df, table, ["id"], "version") == MergeReport(98, 1, 3)
        assert plans[0].count(f"{table.path}/data") == 1
        assert "EqualTo(_is_update,true)" in plans[0]
        assert bag(table.read()) == bag(INITIAL_ROWS[:3]) + bag(source_df)

    def test_retains_bloom_filter_false_positives(
        self, spark, tmp_path, large_inputs, monkeypatch
    ):
        monkeypatch.setattr(skew, "_FILTER_WORDS", 1)
        existing_df = spark.range(200).selectExpr("id", "1 AS version")
        source_df = spark.range(40).selectExpr("id", "2 AS version")
        candidates, non_matches = map(
            bag, split_by_bloom_filter(existing_df, source_df.select("id"))
        )
        assert 40 < len(candidates) < 200 and candidates + non_matches == bag(
            existing_df
        )
        target = Table.like(existing_df, tmp_path, {"part": "id % 2"})
        target.append(existing_df)
        upsert(source_df, target, ["id"], "version")
        assert bag(target.read()) == bag((n, 2 if n < 40 else 1) for n in range(200))

    def test_compacts_rewritten_partition_with_many_files(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(incremental, "_MANY_FILES", 3)
        target = Table.create(spark, tmp_path, SCHEMA, PARTITION_BY_TENS)
        for n in range(3):
            target.append(make_df(spark, SCHEMA, [(n, 1, "a")]))
        upsert(make_df(spark, SCHEMA, [(0, 2, "b")]), target, ["id"], "version")
        assert bag(target.read()) == bag([(0, 2, "b"), (1, 1, "a"), (2, 1, "a")])
        assert len(target.read().inputFiles()) < 3

    def test_rejects_table_partitioned_by_non_key_columns(self, spark, tmp_path):
        target = Table.create(spark, tmp_path, SCHEMA, {"of": "note"})
        with pytest.raises(ValueError, match="key columns"):
            upsert(make_df(spark, SCHEMA, INITIAL_ROWS), target, ["id"], "version")


def day(day_of_month, hour=0):
    return datetime(2020, 4, day_of_month, hour)


def test_late_arriving_rows_rebuild_only_affected_partitions(spark, tmp_path):
    schema = "posted timestamp_ntz, recorded timestamp_ntz, note string"
    existing_rows = [
        (day(1), day(1), "edited"),
        (day(2), day(3), "stale"),
        (None, day(1), "stale"),
    ]
    rebuilt_rows = [
        (day(2), day(2), "old"),
        (day(2, 5), day(9), "late"),
        (None, day(4), "undated"),
    ]
    target = Table.create(spark, tmp_path, schema, {"day": "date(posted)"})
    target.append(make_df(spark, schema, existing_rows))
    source_df = make_df(spark, schema, [(day(1), day(3), "at the mark"), *rebuilt_rows])
    before = read_file_tree(tmp_path)
    assert rebuild_touched_partitions(source_df, target, "recorded") == [
        "day=(null)",
        "day=2020-04-02",
    ]
    assert rebuild_touched_partitions(source_df, target, "recorded") == []
    assert bag(target.read()) == bag([existing_rows[0], *rebuilt_rows])
    assert is_partition_unchanged(before, tmp_path, "2020-04-01")


def test_watermark_and_row_count_stay_current_without_a_scan(spark, tmp_path):
    schema = "part int, recorded timestamp_ntz"
    target = Table.create(spark, tmp_path, schema, {"of": "part"})
    load(
        make_df(spark, schema, [(1, day(1)), (2, day(9)), (2, day(8)), (3, None)]),
        target,
    )
    expected_watermark = day(2) + timedelta(microseconds=10)
    load(make_df(spark, schema, [(2, expected_watermark)]), target, ReplacePartitions())
    for path in tmp_path.glob("data/**/*.parquet"):
        path.write_bytes(b"spoilt on purpose")
    assert get_high_watermark(target, "recorded") == expected_watermark
    assert target.count() == 3


def test_incremental_append_loads_each_row_once(spark, tmp_path):
    timestamps = [day(1), day(2), day(2), day(2) + timedelta(microseconds=1)]
    source_df = make_df(spark, "recorded timestamp_ntz", timestamps)
    target = Table.like(source_df, tmp_path)
    reports = [
        append_new_rows(source_df, target, "recorded", cutoff)
        for cutoff in (day(2), day(9), day(9))
    ]
    assert [report.rows_inserted for report in reports] == [3, 1, 0]


def test_batch_load_resumes_from_checkpoint(spark, tmp_path):
    timestamps = [None, day(5, 23), day(6), day(6), day(20)]
    source_df = make_df(spark, "recorded timestamp_ntz", timestamps)
    job = BatchLoad(
        source_df, Table.like(source_df, tmp_path), "recorded", f"{tmp_path}/receipts"
    )
    assert job.pending() == [
        None,
        date(2020, 3, 30),
        date(2020, 4, 6),
        date(2020, 4, 20),
    ]
    job.confirm(date(2020, 3, 30), job.write(date(2020, 3, 30)))
    job.write(date(2020, 4, 6))
    before = read_file_tree(tmp_path)
    assert (job.run(), job.run()) == (4, 0)
    assert bag(job.target.read()) == bag(source_df)
    assert is_partition_unchanged(before, tmp_path, "2020-03-30")


class TestBatchesThatShareAScan:
    SCHEMA = "id int, recorded timestamp_ntz, note string"
    ROWS = [
        (1, day(20), "a"),
        (1, day(20), "a"),
        (None, day(5, 23), None),
        (2, None, ""),
        (11, day(6), "b"),
        (3, day(13) - timedelta(microseconds=1), "c"),
    ]

    def job(self, source_df, base_dir, partition_by=None, **options):
        target = Table.like(source_df, f"{base_dir}/target", partition_by)
        return BatchLoad(
            source_df, target, "recorded", f"{base_dir}/receipts", **options
        )

    def test_scans_source_once_to_list_batches_and_once_to_write(self, spark, tmp_path):
        source_df, read_counter = with_read_counter(
            make_df(spark, self.SCHEMA, self.ROWS)
        )
        assert self.job(source_df, tmp_path).run() == len(self.ROWS)
        assert read_counter.value == 2 * len(self.ROWS)
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"

    @pytest.mark.parametrize("partition_by", [None, PARTITION_BY_TENS])
    def test_resumed_run_loads_nulls_and_duplicates_exactly_once(
        self, spark, tmp_path, partition_by
    ):
        source_df = make_df(spark, self.SCHEMA, self.ROWS)
        job = self.job(source_df, tmp_path, partition_by, batches_per_scan=3)
        job.write(date(2020, 4, 6))
        assert (job.run(), job.run([None, date(2020, 4, 6)])) == (6, 0)
        assert bag(job.target.read()) == bag(self.ROWS)
        assert (job.target.count(), job.target.latest("recorded")) == (6, day(20))
        assert (
            read_file_tree(tmp_path / "receipts")["2020-04-06.json"] == b'{"rows": 2}'
        )
        assert not read_file_tree(f"{job.target.path}/_staging")

    def test_row_count_mismatch_fails_batch_and_keeps_earlier_batches(
        self, spark, tmp_path, monkeypatch
    ):
        def write_with_missing_row(
            df, *args, original_write=table_sink._write_side_by_side
        ):
            original_write(df.where("note IS DISTINCT FROM 'b'"), *args)

        job = self.job(make_df(spark, self.SCHEMA, self.ROWS), tmp_path)
        with monkeypatch.context() as patch, pytest.raises(
            RowCountMismatchError, match="2 rows expected"
        ):
            patch.setattr(table_sink, "_write_side_by_side", write_with_missing_row)
            job.run()
        assert job.pending() == [date(2020, 4, 6), date(2020, 4, 20)]
        assert bag(job.target.read()) == bag(self.ROWS[2:4])
        assert job.run() == 4
        assert bag(job.target.read()) == bag(self.ROWS)

    def test_target_can_store_timestamp_as_different_type(self, spark, tmp_path):
        target = Table.create(spark, tmp_path, "id int, recorded string, note string")
        source_df = make_df(spark, self.SCHEMA, self.ROWS)
        assert (
            BatchLoad(source_df, target, "recorded", f"{tmp_path}/receipts").run() == 6
        )
        assert bag(target.read(), "id", "note") == bag(source_df, "id", "note")

    def test_empty_source_produces_no_batches(self, spark, tmp_path):
        job = self.job(make_df(spark, self.SCHEMA, []), tmp_path)
        assert (job.run(), job.run([None, date(2020, 4, 6)])) == (0, 0)
        assert job.target.read().collect() == []


def test_reconcile_matches_null_keys_and_raises_in_strict_mode(spark):
    expected_df = make_df(
        spark, "bank int, amount decimal(5,1)", [(None, 1), (1, None), (1, 2)]
    )
    actual_df = make_df(spark, "bank int, amount decimal(5,1)", [(None, 3), (1, None)])
    assert bag(reconcile(expected_df, actual_df, ["bank"], "amount")) == bag(
        [(None, 1, 1, Decimal(2), True), (1, 2, 1, Decimal(-2), False)]
    )
    with pytest.raises(
        RowCountMismatchError, match="bank=1: 2 rows expected, but 1 rows saved"
    ):
        reconcile(expected_df, actual_df, ["bank"], "amount", strict=True)


def test_classifies_every_drift_type(spark):
    source_rows = [
        (1, 1, None),
        (1, 1, None),
        (2, 1, "a"),
        (2, 2, "a"),
        (3, 1, ""),
        (4, 1, ""),
        (6, 1, ""),
    ]
    target_rows = [(1, 1, None), (2, 1, "a"), (3, 1, None), (5, 1, ""), (6, 2, "")]
    drift_df = find_drifted_rows(
        make_df(spark, SCHEMA, source_rows),
        make_df(spark, SCHEMA, target_rows),
        "id",
        "version",
    )
    assert bag(drift_df, "id", "problem", "changed_columns") == bag(
        [(2, "stale", None), (3, "edited", "note"), (4, "missing", None)]
        + [(5, "orphaned", None), (6, "ahead", None)]
    )


class TestFileLoad:
    FILES = "file_date int, content binary"

    def loader(self, tmp_path, *steps):
        return FileLoader(
            layout=Delimited(),
            header=HeaderRule(["id", "note"], required=["id"]),
            steps=[Filter("has id", col("id") != ""), *steps],
            quarantine_path=f"{tmp_path}/quarantine",
        )

    def test_quarantines_rejected_files_and_reports_row_counts(self, spark, tmp_path):
        files = [(1, b"note,id\na,1\nb,\nc,3"), (1, b"note\na"), (1, b'id\n4\n"5')]
        target = Table.create(spark, tmp_path / "target", "record_no int, id int")
        report = self.loader(tmp_path).load(make_df(spark, self.FILES, files), target)
        assert report == FileLoadReport(
            files_rejected=2, rows_read=3, rows_inserted=2, rows_filtered=1
        )
        assert bag(target.read()) == bag([(1, 1), (3, 3)])
        assert bag(Table.open(spark, tmp_path / "quarantine").read()) == bag(
            [(*files[1], "missing_required: id"), (*files[2], "a quote stays open")]
        )

    def test_reload_overwrites_only_partitions_of_accepted_files(self, spark, tmp_path):
        target = Table.create(
            spark, tmp_path / "target", "file_date int, id int", {"day": "file_date"}
        )
        initial_files = [(1, b"id\n1"), (2, b"id\n2"), (3, b"id\n3"), (4, b"id\n4")]
        reloaded_files = [(2, b"id\n22"), (3, b"id\n"), (4, b"broken")]
        for files in (initial_files, reloaded_files):
            self.loader(tmp_path).load(
                make_df(spark, self.FILES, files), target, ReplacePartitions()
            )
        assert bag(target.read()) == bag([(1, 1), (2, 22), (4, 4)])

    def test_rejects_step_column_missing_from_target_schema(self, spark, tmp_path):
        target = Table.create(spark, tmp_path / "target", "id int")
        with pytest.raises(SchemaMismatchError, match="typo"):
            self.loader(tmp_path, Constant("typo", 1)).load(
                make_df(spark, self.FILES, []), target
            )
