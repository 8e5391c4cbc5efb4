import io
from datetime import date, datetime
from decimal import Decimal
from xml.etree import ElementTree

import pytest

from loadbay.formats.xlsx import Workbook
from loadbay.operators.profiling import compute_column_widths
from loadbay.sinks.reports import PlacedTable, write_reports
from loadbay.sinks.workbooks import append_tab, write_workbooks
from loadbay.sources.records import explode_records, parse_files
from loadbay.sources.workbooks import (
    Worksheet,
    Worksheets,
    open_workbooks,
    explode_sheet_cells,
    read_stored_sheet_rows,
)
from tests.helpers import (
    generate_all_texts,
    bag,
    make_df,
    make_workbook,
    make_zip,
    parse_whole_files,
)
from tests.plain_readers import read_workbook, read_zip, group_cells_by_row

MIXED_CELLS_XML = """
    <row r="2">
      <c r="B2" t="s"><v>0</v></c><c><v>1.50</v></c><c r="D2" t="s"><v>1</v></c>
      <c r="AA2" t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>no</t></rPh></is></c>
    </row>
    <row><c t="str"><f>A1</f><v>result</v></c><c/></row>
    <row r="9"><c r="A9" t="s"><v>1</v></c></row>
"""
SHARED_STRINGS_XML = '<si><t xml:space="preserve"> a_x000D_&amp; </t></si><si><t/></si>'


def read(spark, layout, *contents):
    return parse_whole_files(spark, layout, contents)


def parse_and_validate_parts(content):
    """Parse every XLSX part and assert that the package declares and references all its sheets."""
    parts = {name: ElementTree.fromstring(xml) for name, xml in read_zip(content)}
    relationships = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    assert all(
        f"xl/{target.removeprefix('/xl/')}" in parts
        for target in relationships.values()
    )
    sheets = parts["xl/workbook.xml"].findall(".//{*}sheet")
    sheet_ids = {sheet.get("sheetId") for sheet in sheets}
    assert len(sheet_ids) == len(sheets) == sum("worksheets/" in name for name in parts)
    assert all(
        entry.get("PartName", "/")[1:] in ["", *parts]
        for entry in parts["[Content_Types].xml"]
    )
    return parts


class TestReading:
    def test_preserves_text_and_address_for_all_cell_types(self, spark):
        content = make_workbook(
            {"Empty": "", "Data": MIXED_CELLS_XML}, SHARED_STRINGS_XML
        )
        cells_df = explode_sheet_cells(
            open_workbooks(make_df(spark, "content binary", [content, b"junk"]))
        )
        assert cells_df.collect() == [
            (1, "Data", 2, 2, "B", " a\r& "),
            (1, "Data", 2, 3, "C", "1.50"),
            (1, "Data", 2, 27, "AA", "rich"),
            (1, "Data", 3, 1, "A", "result"),
        ]

    def test_parses_first_sheet_or_reports_error(self, spark):
        # All sheets except the first are intentionally malformed.
        sheets = [
            [[], ["a", "b"], [""], ["1", "", ""]],
            [["a"], ["1", "2"]],
            [["a", "a"]],
            "",
            "<row>",
        ]
        contents = [make_workbook({"First": rows, "Other": [["x"]]}) for rows in sheets]
        table, *errors = read(spark, Worksheet(), *contents, make_zip({"a": b""}), None)
        assert table == [["a", "b"], (1, ["1"])]
        assert [error.split(":")[0] for error in errors] == [
            "a record has more cells than the header",
            "header repeats a name",
            "header is missing",
            *["workbook does not open"] * 2,
            "there is no content",
        ]

    def test_reads_named_sheet_skipping_title_and_footer_rows(self, spark):
        rows = [["Title"], [], [], ["a", "a"], ["1"], [], ["2", "", "x"], ["Total"], []]
        layout = Worksheet(
            sheet="Limits",
            skip_rows=2,
            skip_footer=1,
            check_shape=False,
            number_by_row=True,
        )
        workbooks = [
            {"First": "<row>", "Limits": rows},
            {"Limits": rows[:4]},
            {"limits": rows},
        ]
        assert read(spark, layout, *map(make_workbook, workbooks)) == [
            [["a", "a"], (5, ["1"]), (7, ["2", "", "x"])],
            [["a", "a"]],
            "there is no sheet 'Limits'",
        ]

    def test_parses_each_sheet_as_separate_table(self, spark):
        sheets = {"One": [["a", "b"], ["1", "2"]], "Empty": "", "Three": [["b"], ["3"]]}
        files_df = make_df(spark, "content binary", [make_workbook(sheets), b""])
        layout = Worksheets([Worksheet(sheet=None)])
        parsed_df = parse_files(files_df, layout)
        records_df = explode_records(parsed_df, layout, ["a", "b"])
        assert records_df.collect() == [("One", 1, "1", "2"), ("Three", 1, None, "3")]
        assert bag(parsed_df.dropna(subset="error"), "sheet_name") == bag(
            [("Empty",), (None,)]
        )
        requested_sheets = [Worksheet(sheet=sheet) for sheet in (2, 0, "Gone")]
        requested_sheets.append(Worksheet(sheet="One", skip_rows=1))
        selected_df = parse_files(files_df.limit(1), Worksheets(requested_sheets))
        assert bag(selected_df, "sheet_name", "header", "error") == bag(
            [
                ("One", ["1", "2"], None),
                ("Three", ["b"], None),
                ("Gone", None, "absent"),
            ]
        )

    def test_numbers_headerless_sheet_rows_consecutively_across_chunks(self, spark):
        rows = [[str(n), '"\\é'] for n in range(12_000)]
        layout = Worksheet(names=("a", "b"), skip_footer=2)
        (table,) = read(spark, layout, make_workbook({"Long": rows}))
        assert table == [["a", "b"], *enumerate(rows[:-2], start=1)]

    @pytest.mark.parametrize("numbered", [True, False])
    def test_large_sheet_splits_contain_each_row_once(self, numbered):
        row_tags = (f'<row r="{n}">' if numbered else "<row>" for n in range(1, 40_001))
        xml = "".join(
            f"{row_tag}<c><v>{n}</v></c></row>" for n, row_tag in enumerate(row_tags, 1)
        )
        workbook = Workbook(io.BytesIO(make_workbook({"Large": xml})))
        splits = [list(workbook.rows(0, split_index, 3)) for split_index in range(3)]
        assert sorted(sum(splits, [])) == [(n, [str(n)]) for n in range(1, 40_001)]
        assert all(splits) == numbered


class TestExport:
    def export(self, rows, tmp_path, **options):
        return write_workbooks(
            rows, "book", ["n"], tmp_path, tmp_path / "manifest", **options
        )

    def test_arbitrary_text_round_trips(self, spark, tmp_path):
        texts = generate_all_texts(
            ["0", " ", "<&\"'", "\r", "\n", "\x01", "_x0041", "_", "%s🎁", chr(0xFFFE)],
            3,
        )
        df = make_df(
            spark,
            "book string, n int, text string",
            [("a.xlsx", *e) for e in enumerate(texts)],
        )
        export = self.export(df, tmp_path)
        exported_rows = (
            read_stored_sheet_rows(export.manifest)
            .where("row_no > 1")
            .orderBy("row_no")
            .collect()
        )
        assert [(row.cells + [""])[1] for row in exported_rows] == texts
        assert export.rows_written == len(texts)

    def test_rows_overflow_to_additional_sheets(self, spark, tmp_path):
        df = spark.range(50_001, numPartitions=7).selectExpr(
            "if(id = 0, 'b', 'a') AS book", "-id AS n"
        )
        export = self.export(df, tmp_path, sheet_name="R&D", rows_per_sheet=45_000)
        exported_df = read_stored_sheet_rows(
            export.manifest, bytes_per_share=2**19
        ).dropna()
        expected = [("a", "R&D", n + 2, [str(n - 50_000)]) for n in range(45_000)]
        expected += [("a", "R&D2", n + 2, [str(n - 5000)]) for n in range(5000)]
        expected += [("a", "R&D", 1, ["n"]), ("a", "R&D2", 1, ["n"])]
        expected += [("b", "R&D", 1, ["n"]), ("b", "R&D", 2, ["0"])]
        assert bag(exported_df, "archive", "sheet_name", "row_no", "cells") == bag(
            expected
        )
        sheet = parse_and_validate_parts((tmp_path / "a").read_bytes())[
            "xl/worksheets/sheet1.xml"
        ]
        assert [int(row.get("r")) for row in sheet.findall(".//{*}row")] == list(
            range(1, 45_002)
        )

    def test_cell_types_match_column_types(self, spark, tmp_path, new_york_session):
        value_schema = (
            "n decimal(9,4), x double, b boolean, d date, t timestamp_ntz, s string"
        )
        values = (
            Decimal("-0.0025"),
            float("nan"),
            True,
            date(2020, 3, 8),
            datetime(2020, 3, 8, 18),
            "007",
        )
        self.export(
            make_df(spark, f"book string, {value_schema}", [("a.xlsx", *values)]),
            tmp_path,
        )
        sheet = parse_and_validate_parts((tmp_path / "a.xlsx").read_bytes())[
            "xl/worksheets/sheet1.xml"
        ]
        _, row = sheet.findall(".//{*}row")
        assert [(cell.get("t"), "".join(cell.itertext())) for cell in row] == [
            (None, "-0.0025"),
            (None, ""),
            ("b", "1"),
            (None, "43898.0"),
            (None, "43898.75"),
            ("inlineStr", "007"),
        ]


def test_append_tab_uses_unique_name_and_preserves_existing_sheets(spark, tmp_path):
    original = make_workbook(
        {"summary": MIXED_CELLS_XML, "Summary1": ""}, SHARED_STRINGS_XML
    )
    summary_df = make_df(
        spark, "kind string, n int", [("b\n", 2), (None, 3), ("a", 1)]
    ).orderBy("n")
    files_df = make_df(spark, "content binary", [original, b"junk"])
    updated_file, invalid_file = append_tab(
        files_df, summary_df, "Summary", tmp_path / "rows"
    ).collect()
    workbook = Workbook(io.BytesIO(updated_file.content))
    assert workbook.sheet_names == ["summary", "Summary1", "Summary2"]
    assert [cells for _, cells in workbook.rows(2)] == [
        ["kind", "n"],
        ["a", "1"],
        ["b\n", "2"],
        ["", "3"],
    ]
    assert len(set(read_zip(original)) - set(read_zip(updated_file.content))) == 3
    parse_and_validate_parts(updated_file.content)
    assert invalid_file.content == b"junk" and invalid_file.error


def test_append_tab_overflows_to_additional_sheets(spark, tmp_path):
    files_df = make_df(spark, "content binary", [make_workbook({"Old": ""})])
    name = "n" * 31
    (updated_file,) = append_tab(
        files_df, spark.range(5), name, tmp_path / "rows", rows_per_sheet=2
    ).collect()
    workbook = Workbook(io.BytesIO(updated_file.content))
    assert workbook.sheet_names == ["Old", name, name[:30] + "1", name[:30] + "2"]
    sheets = [[cell for _, (cell,) in workbook.rows(n)] for n in (1, 2, 3)]
    assert sheets == [["id", "0", "1"], ["id", "2", "3"], ["id", "4"]]
    parse_and_validate_parts(updated_file.content)


def test_column_widths_are_based_on_longest_value(spark):
    schema = "sheet int, n decimal(19,4), quite_a_long_header string, d date"
    rows = [
        (1, Decimal("-0.005"), "x" * 26, None),
        (2, Decimal("-12.505"), "🎁" * 19, date.max),
    ]
    widths_df = compute_column_widths(
        make_df(spark, schema, rows), ["n", "quite_a_long_header", "d"], ["sheet"]
    )
    assert bag(widths_df, "sheet", "longest", "longest_type", "width") == bag(
        [(1, 4, "number", 6), (1, 26, "text", 25), (1, 1, "text", 1)]
        + [(2, 6, "number", 9), (2, 19, "text", 19), (2, 10, "date", 10)]
    )


@pytest.fixture(scope="module")
def rows(spark):
    values = [
        ("a", "fee", 1.5),
        ("a", "tax", 2.0),
        ("a", "sum", 3.5),
        ("b", "fee", 9.0),
    ]
    return make_df(spark, "workbook string, Kind string, Amount double", values)


@pytest.fixture(scope="module")
def report(rows, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reports")
    common_kwargs = {"rows": rows, "order_by": ["Amount"], "sheet": "One"}
    tables = [
        PlacedTable(
            **common_kwargs,
            top=2,
            formats={"Amount": "dollar"},
            row_formats={"sum": "percent"},
            row_fills={"tax": "Red2"},
        ),
        PlacedTable(
            **common_kwargs,
            left=4,
            height=2,
            header=False,
            full_border=True,
            fills={"Amount": "Blue3"},
            widths={"Kind": 30},
        ),
    ]
    write_reports(tables, output_dir, output_dir / "manifest")
    return (output_dir / "a").read_bytes()


class TestReports:
    def test_tables_render_side_by_side_and_overflow_to_next_sheet(self, report):
        sheets = read_workbook(report)
        assert list(sheets) == ["One", "One 2"]
        assert group_cells_by_row(sheets["One"]) == {
            1: ["", "", "", "fee", "1.5"],
            2: ["Kind", "Amount", "", "tax", "2.0"],
            3: ["fee", "1.5"],
            4: ["tax", "2.0"],
            5: ["sum", "3.5"],
        }
        assert group_cells_by_row(sheets["One 2"]) == {1: ["", "", "", "sum", "3.5"]}

    @pytest.mark.parametrize(
        "address, code, fill, sides, indent",
        [
            ("A2", None, "FF444444", "left top", "0"),
            ("B3", "$#,##0.00", None, "right", "0"),
            ("A4", None, "FFE6B4B4", "left", "2"),
            ("B5", "0.00%", None, "right bottom", "0"),
            ("E1", None, "FFEFF3FF", "left right top bottom", "0"),
        ],
    )
    def test_applies_cell_styles(self, report, address, code, fill, sides, indent):
        parts = parse_and_validate_parts(report)
        styles = parts["xl/styles.xml"]
        cell = parts["xl/worksheets/sheet1.xml"].find(f".//{{*}}c[@r='{address}']")
        style = styles.find("{*}cellXfs")[int(cell.get("s"))]
        format_codes = {
            entry.get("numFmtId"): entry.get("formatCode")
            for entry in styles.find("{*}numFmts")
        }
        color = styles.find("{*}fills")[int(style.get("fillId"))].find(".//{*}fgColor")
        border = styles.find("{*}borders")[int(style.get("borderId"))]
        assert format_codes.get(style.get("numFmtId")) == code
        assert (None if color is None else color.get("rgb")) == fill
        assert [
            side.tag.partition("}")[2] for side in border if side.get("style")
        ] == sides.split()
        assert style[0].get("indent") == indent

    def test_applies_autofit_or_explicit_widths_and_hides_gridlines(self, report):
        sheet = parse_and_validate_parts(report)["xl/worksheets/sheet1.xml"]
        widths = {
            int(column.get("min")): float(column.get("width"))
            for column in sheet.find("{*}cols")
        }
        assert widths == {1: 5, 2: 7, 4: 30, 5: 7}
        assert sheet.find(".//{*}sheetView").get("showGridLines") == "0"

    def test_rejects_overlapping_tables_and_unknown_styles(self, rows, tmp_path):
        common_kwargs = {"rows": rows, "order_by": ["Kind"], "sheet": "One"}
        with pytest.raises(ValueError, match="overlap"):
            write_reports(
                [PlacedTable(**common_kwargs), PlacedTable(**common_kwargs, top=9)],
                tmp_path,
                tmp_path,
            )
        with pytest.raises(ValueError, match="Pink"):
            PlacedTable(**common_kwargs, fills={"Kind": "Pink"})
