"""Run every plan on full tables and compare it with a SQL or brute-force reference."""

import math
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from loadbay.errors import EmptyInputError
from loadbay.plans import exports
from loadbay.plans.catalog import all_plans, equivalent_sql
from loadbay.plans.desk import SAMPLE_KEY
from loadbay.plans.lookups import EXACT_UNMATCHED_KEYS_SQL, approx_unmatched_keys
from loadbay.plans.profiles import approx_text_widths
from tests import brute_force
from tests.helpers import JvmAesGcm, bag, connect_duckdb
from tests.odd_tables import write_edge_case_tables
from tests.plain_readers import read_workbook, group_cells_by_row

PLANS = all_plans()
WITH_SQL = [name for name, plan in PLANS.items() if equivalent_sql(plan)]
PLANS_WITH_DEDICATED_TESTS = [
    "approx_unmatched_keys",
    "approx_text_widths",
    "styled_report_workbooks",
]


@pytest.fixture(scope="module", params=["given tables", "odd rows"])
def tables(request, spark, data_dir, tmp_path_factory):
    """The folders on which the plans are checked."""
    if request.param == "given tables":
        return data_dir
    edge_case_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(edge_case_dir, JvmAesGcm(spark, SAMPLE_KEY).seal)
    return edge_case_dir


@pytest.fixture(scope="module")
def by_hand(spark, tables):
    return brute_force.BruteForceReference(tables, JvmAesGcm(spark, SAMPLE_KEY).unseal)


def assert_same_rows(actual, expected):
    actual, expected = bag(actual), bag(expected)
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def test_every_plan_has_test_coverage():
    assert sorted(PLANS) == sorted(
        [*WITH_SQL, *brute_force.PLANS, *PLANS_WITH_DEDICATED_TESTS]
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_matches_equivalent_sql(spark, tables, name):
    plan = PLANS[name]
    result_df = plan(spark, tables)
    expected = connect_duckdb(tables).sql(equivalent_sql(plan))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("name", brute_force.PLANS)
def test_plan_matches_brute_force_reference(spark, tables, by_hand, name):
    assert_same_rows(PLANS[name](spark, tables), getattr(by_hand, name)())


def test_key_estimates_are_close_to_exact_counts(spark, tables):
    exact_rows = connect_duckdb(tables).sql(EXACT_UNMATCHED_KEYS_SQL).fetchall()
    exact_counts = {row[0]: row[1:] for row in exact_rows}
    estimates = {
        row[0]: row[1:] for row in approx_unmatched_keys(spark, tables).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for institution, (row_count, *key_counts) in exact_counts.items():
        assert estimates[institution][0] == row_count
        for estimate, count in zip(estimates[institution][1:], key_counts):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_width_percentile_rank_error_is_within_half_percent(spark, tables):
    estimates = approx_text_widths(spark, tables).collect()
    assert len(estimates) == 12
    for table, column, percentile, count, width in estimates:
        query = (
            f"SELECT length({column}) AS n FROM {table} WHERE n IS NOT NULL ORDER BY n"
        )
        lengths = [row[0] for row in connect_duckdb(tables).sql(query).fetchall()]
        assert count == len(lengths) and width in (lengths or [None])
        assert bisect_right(lengths, width) >= math.floor(
            (percentile - 0.5) / 100 * count
        )
        assert bisect_left(lengths, width) <= math.ceil(
            (percentile + 0.5) / 100 * count
        )


def test_folder_copy_raises_when_no_files_match(spark, data_dir):
    with pytest.raises(EmptyInputError):
        PLANS["folder_copy"](spark, data_dir, pattern="no such name")


def test_reports_contain_totals_by_day_and_kind(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "new_folder", lambda *_: str(tmp_path))
    sheets_df = exports.styled_report_workbooks(spark, tables)
    row_counts = connect_duckdb(tables).sql("""
        SELECT 'report_' || coalesce(institution_id::VARCHAR, 'none') || '.xlsx', count(*) + 1
        FROM (SELECT DISTINCT institution_id, posted_at::DATE FROM postings) GROUP BY ALL
        """).fetchall()
    assert bag(
        sheets_df.where("sheet_name = 'Days'"), "workbook_name", "row_count"
    ) == bag(row_counts)
    assert bag(sheets_df, "sheet_index", "sheet_name") == bag(
        [(0, "Overview"), (1, "Days")] * len(row_counts)
    )

    def read_totals(sheet_name, header_rows, col_offset):
        for path in (tmp_path / "workbooks").iterdir():
            for row_no, cells in group_cells_by_row(
                read_workbook(path.read_bytes())[sheet_name]
            ).items():
                label, count, amount = [*cells, "", "", ""][col_offset : col_offset + 3]
                if row_no > header_rows and count:
                    yield path.stem[len("report_") :], label, int(
                        count
                    ), amount and Decimal(amount)

    def query_totals(group_expr):
        query = f"""
            SELECT coalesce(institution_id::VARCHAR, 'none'), {group_expr}, count(*), sum(amount)
            FROM postings GROUP BY ALL
        """
        rows = connect_duckdb(tables).sql(query).fetchall()
        return [["" if value is None else value for value in row] for row in rows]

    excel_date_expr = "(posted_at::DATE - DATE '1899-12-30')::DOUBLE::VARCHAR"
    assert_same_rows(read_totals("Days", 1, 0), query_totals(excel_date_expr))
    assert_same_rows(
        read_totals("Overview", 2, 1),
        query_totals("coalesce(nullif(kind, ''), '(none)')"),
    )
