from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StructField, StructType

from loadbay.errors import SchemaMismatchError
from loadbay.functions.text import LATIN_1, UTF_16LE, strip
from loadbay.operators.schema import MONEY, align_to_schema, sanitize, text_field
from loadbay.operators.steps import (
    Compute,
    Constant,
    Drop,
    Filter,
    Rename,
    RowFunction,
    apply_steps,
    steps_from_mapping,
    with_templated_steps,
)
from tests.helpers import make_df, get_query_plan


@pytest.fixture
def accounts(spark):
    # Synthetic data; all names are fictional.
    rows = [
        ("  12345 ", 6, "Ada", "Quill"),
        ("", 12, "Bo", "Reed"),
        ("\t1122", None, "Cy", ""),
    ]
    return make_df(spark, "Number string, Cycle int, First string, Last string", rows)


def test_steps_run_in_sequence_and_preserve_column_order(accounts):
    steps = steps_from_mapping(
        {
            "RENAME:Cycle": "Day",
            "RENAME:Absent": "First",
            "Note": "upper(First)",
            "Number": strip("Number"),
            "Name": lambda row: f"{row['First']} {row['Last']} {row['Day']}",
            "Last": RowFunction(lambda row: row["Last"].encode("utf-16le"), "binary"),
            "FILTER:has number": lambda row: row["Number"],
        }
    )
    result_df = apply_steps(accounts, [*steps, Drop(["First"])])
    assert result_df.columns == ["Number", "Day", "Last", "Note", "Name"]
    assert result_df.collect() == [
        ("12345", 6, "Quill".encode("utf-16le"), "upper(First)", "Ada Quill 6"),
        ("1122", None, b"", "upper(First)", "Cy  None"),
    ]
    assert apply_steps(accounts.limit(0), steps).collect() == []
    assert apply_steps(accounts, []) is accounts


def test_row_function_is_not_called_on_filtered_out_rows(accounts):
    steps = [
        Filter("guard", lambda row: row["Cycle"] is not None),
        Filter("late", lambda row: row["Cycle"] > 10),
    ]
    assert [row.Cycle for row in apply_steps(accounts, steps).collect()] == [12]


def test_rename_is_case_sensitive_and_rejects_duplicate_columns(accounts):
    assert apply_steps(accounts, [Rename("first", "x")]).columns == accounts.columns
    assert "first" in apply_steps(accounts, [Rename("First", "first")]).columns
    with pytest.raises(SchemaMismatchError):
        apply_steps(accounts, [Rename("First", "last")])


def test_rejects_unknown_step_types(accounts):
    with pytest.raises(ValueError, match="SORT"):
        steps_from_mapping({"SORT:Cycle": "up"})
    with pytest.raises(ValueError):
        apply_steps(accounts, ["Cycle > 3"])


def test_templated_step_replaces_step_with_same_name_in_place(spark):
    steps = [Compute("tag", lit("manual")), Filter("day", lit(True)), Rename("a", "b")]
    templated = [Constant("day", "{{ds}}"), Rename("a", "a{{ n }}"), Constant("tag", 7)]
    merged = with_templated_steps(steps, templated, {"ds": r"\1", "n": 2})
    assert merged.pop(1) is steps[1]
    assert merged == [Constant("tag", 7), Rename("a", "a2"), Constant("day", r"\1")]


@pytest.mark.parametrize("tag", ["{{ x }}", "{{ params.ds }}", "{% if ds %}"])
def test_rejects_unresolved_template_tags(tag):
    with pytest.raises(ValueError, match="cannot fill"):
        with_templated_steps([], [Constant("day", f"run {tag}")], {"ds": "2020-04-30"})


def test_row_function_uses_annotated_return_type_or_defaults_to_string(spark):
    def encode_name(row) -> bytes:
        return row["name"].encode("utf-16le")

    def get_name_length(row) -> "int | None":
        return len(row["name"])

    df = make_df(spark, "name string", ["é"])
    result_df = apply_steps(
        df, steps_from_mapping({"size": get_name_length, "name": encode_name})
    )
    assert result_df.dtypes == [("name", "binary"), ("size", "bigint")]
    assert result_df.collect() == [(b"\xe9\0", 1)]
    with pytest.raises(PySparkException, match="returned bytes instead of text"):
        apply_steps(df, steps_from_mapping({"name": lambda row: b"a\0"})).collect()


def test_column_steps_neither_shuffle_nor_block_pushdown(accounts, spark, tmp_path):
    accounts.write.parquet(f"{tmp_path}/accounts")
    steps = [Rename("Cycle", "Day"), Constant("Id", 1), Filter("early", col("Day") < 9)]
    plan = get_query_plan(
        apply_steps(spark.read.parquet(f"{tmp_path}/accounts"), steps).select("Id")
    )
    assert "Exchange" not in plan
    assert "LessThan(Cycle,9)" in plan and "ReadSchema: struct<Cycle:int>" in plan


TARGET_SCHEMA = StructType(
    [
        text_field("code", 2, required=True),
        StructField("closed", DateType()),
        text_field("wide", 2, encoding=UTF_16LE),
        text_field("narrow", encoding=LATIN_1),
        StructField("limit", MONEY),
    ]
)


def test_align_to_schema_enforces_column_order_types_and_lengths(spark):
    df = make_df(
        spark,
        "limit int, wide string, code string",
        [(5, "🎁🎁🎁", " ab"), (None, None, "")],
    )
    assert align_to_schema(df, TARGET_SCHEMA).collect() == [
        (" a", None, "🎁🎁".encode("utf-16le"), None, Decimal(5)),
        ("", None, None, None, None),
    ]


@pytest.mark.parametrize(
    "columns, problem",
    [
        (["code", "Wide"], "unknown"),
        (["wide"], "missing required"),
        (["code", "code"], "repeated"),
    ],
)
def test_align_to_schema_rejects_mismatched_columns(spark, columns, problem):
    df = spark.range(1).select([lit("x").alias(name) for name in columns])
    with pytest.raises(SchemaMismatchError, match=problem):
        align_to_schema(df, TARGET_SCHEMA)


def test_align_to_schema_rejects_unencodable_characters(spark):
    with pytest.raises(PySparkException):
        align_to_schema(
            make_df(spark, "code string, narrow string", [("a", "Œ")]), TARGET_SCHEMA
        ).collect()


def test_sanitize_changes_only_nan_and_fractional_seconds(spark):
    timestamp = datetime(2020, 1, 1, 0, 0, 59, 999999)
    rows = [(float("nan"), timestamp, "NaN"), (float("inf"), None, None)]
    assert sanitize(
        make_df(spark, "x double, t timestamp_ntz, s string", rows)
    ).collect() == [
        (None, timestamp.replace(microsecond=0), "NaN"),
        rows[1],
    ]
