from decimal import Decimal

import pytest
from pyspark.sql.functions import concat, lit
from loadbay.sources.records import (
    HeaderRule,
    LayoutByColumn,
    cast_records,
    explode_records,
    has_large_files,
    parse_files,
)
from loadbay.sources.text_layouts import Delimited, FixedWidth
from tests.helpers import (
    generate_all_texts,
    bag,
    make_df,
    largest_partition_share,
    parse_whole_files,
    get_query_plan,
)
from tests.plain_readers import (
    MalformedFileError,
    split_records,
    strip_banner_and_trailer,
)

COLUMN_NAMES = list("abcdefgh")


def read(spark, layout, *contents):
    """Parse each file and return its header and records, or its error message on failure."""
    contents = [c.encode() if isinstance(c, str) else c for c in contents]
    return [
        (
            result
            if isinstance(result, str)
            else [result[0], *(cells for _, cells in result[1:])]
        )
        for result in parse_whole_files(spark, layout, contents)
    ]


def parse_with_reference(text, separator=","):
    try:
        return [COLUMN_NAMES, *split_records(text, separator)]
    except MalformedFileError:
        return "a quote stays open"


@pytest.mark.parametrize("records_per_piece", [1, 2, 5000])
def test_matches_reference_parser_on_all_short_inputs(spark, records_per_piece):
    layout = Delimited(names=COLUMN_NAMES, records_per_piece=records_per_piece)
    texts = generate_all_texts('a",\r\n', 6)
    assert read(spark, layout, *texts) == [parse_with_reference(text) for text in texts]


def test_skip_rows_and_skip_footer_count_physical_lines(spark):
    texts = generate_all_texts(["a|", '"', "\r", "\n"], 7)
    layout = Delimited(separator="|", skip_rows=2, skip_footer=1, names=COLUMN_NAMES)
    expected = [
        parse_with_reference(strip_banner_and_trailer(text), "|") for text in texts
    ]
    assert read(spark, layout, *texts) == expected


def test_skips_multiline_footer(spark):
    results = read(spark, Delimited(skip_footer=2), "h\n1\nsum\n\nend\r\n\r\n", "only")
    assert results == [[["h"], ["1"]], "header is missing"]


def test_reports_errors_for_malformed_files(spark):
    # These inputs are intentionally malformed.
    contents = [
        b"a\n\xff",
        b"a\n\xed\xa0\x80",
        None,
        "\n\n",
        "a,a",
        "a,b\n1,,3",
        'a\n"x\ny',
    ]
    assert read(spark, Delimited(), *contents) == [
        *["content is not utf-8 text"] * 3,
        "header is missing",
        "header repeats a name",
        "a record has more cells than the header",
        "a quote stays open",
    ]


@pytest.mark.parametrize(
    "encoding", ["utf-8", "utf-8-sig", "latin-1", "cp1252", "utf-16"]
)
def test_encodings(spark, encoding):
    assert read(spark, Delimited(encoding=encoding), "é\nÿ".encode(encoding)) == [
        [["é"], ["ÿ"]]
    ]


def test_parses_quoted_field_after_byte_order_mark(spark):
    assert read(spark, Delimited(), b'\xef\xbb\xbf"a,b"\nNA') == [[["a,b"], ["NA"]]]


@pytest.mark.parametrize("separator", ["\t", "\\", "]", "^", "x", "§"])
def test_supports_any_separator_character(spark, separator):
    text = "a_b\n'1_''_'_\"".replace("_", separator)
    rows = [["a", "b"], [f"1{separator}'{separator}", '"']]
    assert read(spark, Delimited(separator=separator, quote="'"), text) == [rows]


def test_splits_on_every_separator_when_quoting_is_disabled(spark):
    layout = Delimited(separator="\t", quote=None, names=["a", "b"])
    assert read(spark, layout, '\n"x\ty"\r\n\r\r\n', "") == [
        [["a", "b"], ['"x', 'y"'], ["\r"]],
        [["a", "b"]],
    ]


def test_large_cells_and_wide_records_are_not_truncated(spark):
    cell = 'say "hi",\r\n' * 100_000
    column_names = [f"c{n}" for n in range(20_000)]
    results = read(
        spark,
        Delimited(),
        'a\n"' + cell.replace('"', '""') + '"',
        '"a",' + ",".join(column_names),
    )
    assert results == [[["a"], [cell]], [["a", *column_names]]]


def test_fixed_widths_count_code_points_and_strip_only_padding(spark):
    layout = FixedWidth(widths=[3, 4])
    text = "id name\n🎁é \t,b past the end\n\n1\n \r\n"
    assert read(spark, layout, text) == [
        [["id", "name"], ["🎁é", "\t,b"], ["1", ""], ["", ""]]
    ]


def test_ignore_header_still_requires_header_row(spark):
    layout = FixedWidth(
        widths=[2, 2], names=["a", "b"], ignore_header=True, padding="0"
    )
    assert read(spark, layout, "xxxx\n0120", "") == [
        [["a", "b"], ["1", "2"]],
        "header is missing",
    ]


@pytest.mark.parametrize(
    "make",
    [
        lambda: Delimited(separator="||"),
        lambda: Delimited(separator='"'),
        lambda: FixedWidth(widths=[1, 0]),
        lambda: FixedWidth(widths=[1], names=["a", "b"]),
    ],
)
def test_rejects_invalid_layouts(make):
    with pytest.raises(ValueError):
        make()


def test_maps_columns_using_per_file_header(spark):
    files_df = make_df(
        spark,
        "id int, kind string, content binary",
        [
            (1, "csv", b"a,b.c\n1,2\n3"),
            (2, "psv", b"x|b.c\n4|5"),
            (3, "csv", b"a\n1,2"),
            (4, None, b"a"),
        ],
    )
    layout = LayoutByColumn(
        "kind", {"csv": Delimited(), "psv": Delimited(separator="|")}
    )
    parsed_df = parse_files(files_df, layout)
    records_df = explode_records(parsed_df, layout, ["a", "b.c"]).drop("kind")
    assert bag(records_df) == bag(
        [(1, 1, "1", "2"), (1, 2, "3", ""), (2, 1, None, "5")]
    )
    assert parsed_df.where("id = 4").first().error == "unknown layout"


def test_large_file_is_validated_as_a_whole_and_split_across_tasks(spark):
    large_content = (
        "a\n" + "".join(f'"{n}\n"\n\n' for n in range(1, 100_001))
    ).encode()
    contents = [(1, large_content), (2, large_content + b"x,y"), (3, b"a\nsmall")]
    parsed_df = parse_files(
        make_df(spark, "id int, content binary", contents), Delimited()
    )
    assert has_large_files(parsed_df) and not has_large_files(parsed_df.where("id = 3"))
    records_df = explode_records(parsed_df, Delimited(), ["a"], share_large_files=True)
    assert bag(records_df) == bag(
        [(3, 1, "small"), *((1, n, f"{n}\n") for n in range(1, 100_001))]
    )
    assert (
        largest_partition_share(records_df)
        < 0.1 + 1 / spark.sparkContext.defaultParallelism
    )


def test_parses_once_in_jvm_without_shuffle(spark):
    files_df = spark.range(1).select(
        concat(lit("a\n"), "id").cast("binary").alias("content")
    )
    parsed_df = HeaderRule(["a"]).apply(parse_files(files_df, Delimited()))
    plan = get_query_plan(
        explode_records(parsed_df, Delimited(), ["a"]).where("a <> ''")
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("tryValidateUTF8String") == 1


def test_header_validation_reports_most_severe_error(spark):
    headers = ["a,b", "a", "b,a", "b", "b,A, a", "a,a"]
    parsed_df = parse_files(
        make_df(spark, "content binary", [h.encode() for h in headers]), Delimited()
    )
    rule = HeaderRule(["a", "b"], required=["a"], ordered=True)
    statuses = [row[0] for row in parsed_df.select(rule.verdict()).collect()]
    assert statuses == [
        "ok",
        "ok",
        "wrong_order",
        "missing_required",
        "unknown_column",
        "broken",
    ]
    assert rule.apply(parsed_df).collect()[4].error == "unknown_column: A,  a"


def test_failed_casts_preserve_raw_values(spark):
    records_df = make_df(
        spark, "id string, n string, x string", [("007", " 5", "1e3 "), (" ", "", "2")]
    )
    typed_df = cast_records(
        records_df, {"id": "string", "n": "int", "x": "decimal(5,1)"}
    )
    assert typed_df.collect() == [
        ("007", 5, None, {"x": "1e3 "}),
        (" ", None, Decimal(2), {}),
    ]
