import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from loadbay.errors import QueryFailedError
from loadbay.jobs.load import (
    LoadReport,
    RunStatement,
    copy_database_table,
    copy_query,
    load,
)
from loadbay.jobs.query_run import run_query
from loadbay.sinks.database import embedded_database
from loadbay.sources.query import Query, Statement
from tests.helpers import bag, make_df, get_query_plan

SCHEMA = "id bigint, note string, amount decimal(19,4), at timestamp_ntz"
ROWS = [
    (1, "open", Decimal("-0.0025"), datetime(2020, 3, 8, 2, 30, 0, 1)),
    (2, "open ", None, None),
    (90, "", Decimal("999999999999999.9999"), datetime(1900, 1, 1)),
    (None, " 岚🎁\n" * 20_000, Decimal(0), datetime(2020, 4, 1)),
    (None, None, None, None),
]


@pytest.fixture
def database(spark):
    with embedded_database(spark) as database:
        yield database


def test_copy_between_databases_preserves_values(spark, database, new_york_session):
    df = make_df(spark, SCHEMA, ROWS)
    source = database.create_table("accounts", df.schema)
    source.append(df)
    assert source.read("id", connections=3).rdd.getNumPartitions() == 3
    with embedded_database(spark) as target_database:
        target_database.create_table("accounts", df.schema)
        target = target_database.table("accounts", batch_rows=2)
        assert copy_database_table(
            source, target, split_by="id", connections=3
        ) == LoadReport(5)
        assert bag(target.read()) == bag(ROWS)
        copy_database_table(source, target, col("note") == "open")
        assert target.read().collect() == ROWS[:1]


def test_parameterized_statement_runs_before_load(spark, database):
    database.execute('CREATE TABLE notes ("day" DATE, "text" VARCHAR(3))')
    days = [date(2020, 4, 1), date(2020, 4, 2)]
    target = database.table("notes")
    load(
        make_df(spark, "day date, text string", [(days[0], "old"), (days[1], "old")]),
        target,
    )
    query = Query("SELECT :day AS day, 'newer' AS text", {"day": days[1]})
    delete_statement = RunStatement('DELETE FROM notes WHERE "day" = ?', days[1:])
    assert copy_query(spark, query, target, delete_statement) == LoadReport(1, 1)
    assert bag(target.read()) == bag([(days[0], "old"), (days[1], "new")])


def test_query_pushdown_supports_bound_parameters_and_partitioned_reads(
    spark, database
):
    df = make_df(spark, SCHEMA, ROWS)
    database.create_table("accounts", df.schema).append(df)
    # Simulated SQL injection attempt.
    params = {
        "text": "x' OR ''='岚",
        "least": 1,
        "at": datetime(2000, 1, 1),
        "none": None,
    }
    sql = """SELECT "id", :text AS t, ':text' AS u, :none AS v FROM accounts
              WHERE "id" > %(least)s AND "at" IS NULL OR "at" < :at -- or :at"""
    with database.selecting(
        Statement(sql, params), split_by="id", connections=3
    ) as result_df:
        assert bag(result_df) == bag(
            (n, params["text"], ":text", None) for n in (2, 90)
        )
        assert result_df.rdd.getNumPartitions() == 3
        assert "Filter " not in get_query_plan(
            result_df
        ) and "岚" not in get_query_plan(result_df, "formatted")
    assert (
        database.query("SELECT * FROM sys.systables WHERE tabletype = 'T'").count() == 1
    )


def test_parameters_are_bound_not_interpolated(spark, new_york_session):
    tables = {"rows": make_df(spark, SCHEMA, ROWS)}
    query = Query(
        "SELECT id FROM {rows} WHERE note = :note OR at = :at ORDER BY id",
        tables=tables,
    )
    # Simulated SQL injection attempt.
    injection_query = query.with_parameters(note="x' OR ''='", at=None)
    assert injection_query.first_row(spark).collect() == [(False, None)]
    assert query.with_parameters(note="", at=ROWS[0][3]).first_row(spark).collect() == [
        (True, 1)
    ]


def test_braces_and_parameter_markers_in_literals_are_not_substituted(spark):
    sql = r"SELECT '\' {rows} %(id)s' FROM {rows} WHERE id = %(id)s AND id RLIKE '^[0-9]{2}$' -- {"
    query = Query(sql, {"id": 90}, {"rows": make_df(spark, SCHEMA, ROWS)})
    assert query.rows(spark).collect() == [("' {rows} %(id)s",)]


def test_query_is_ready_only_if_first_value_is_one(spark):
    query = Query("SELECT id FROM range(3) WHERE id >= %(least)s ORDER BY id")
    ready = [query.with_parameters(least=min_id).is_ready(spark) for min_id in range(4)]
    assert ready == [False, True, False, False]


def test_run_query_uses_given_database_and_records_status(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS desk")
    spark.sql("CREATE OR REPLACE VIEW desk.notes AS VALUES (''), (NULL) t(note)")
    spark.range(1).createOrReplaceTempView("notes")
    execution = run_query(spark, Query("SELECT * FROM notes"), "desk", tmp_path)
    assert bag(spark.read.parquet(execution.result_path)) == bag([("",), (None,)])
    assert spark.catalog.currentDatabase() == "default"

    for sql in ("SELECT absent FROM notes", "SELECT raise_error(note) FROM notes"):
        with pytest.raises(QueryFailedError):
            run_query(spark, Query(sql), "desk", tmp_path)
    statuses = [
        json.loads(path.read_text())["status"] for path in tmp_path.glob("*.json")
    ]
    assert sorted(statuses) == ["FAILED", "FAILED", "SUCCEEDED"]
