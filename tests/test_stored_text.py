"""Test that reading a stored file in splits gives the same result as reading the whole file."""

import random

import pytest

from loadbay.jobs.file_load import FileLoader, FileLoadReport
from loadbay.jobs.load import Truncate
from loadbay.operators.steps import Constant
from loadbay.sinks.table import Table
from loadbay.sources.records import HeaderRule, explode_records, parse_files
from loadbay.sources.stored_text import StoredText
from loadbay.sources.text_layouts import Delimited, FixedWidth
from tests.helpers import bag, make_df

LAYOUTS = [
    Delimited(skip_rows=1, skip_footer=1),
    Delimited(names=("a", "b", "c", "d")),
    FixedWidth(widths=(1, 2), skip_footer=2),
]
TEXT_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    "\n",
    "\n",
    "\r\n",
    "x",
    "é",
    '"y\n"',
    "\N{ZERO WIDTH NO-BREAK SPACE}",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_split_reads_match_whole_file_records_and_validation(spark, tmp_path, layout):
    rng = random.Random(1)
    files = {f"{tmp_path}/empty": b"", f"{tmp_path}/bad": b"\na\n\xff\n.\n."}
    for file_index in range(600):
        header = rng.choice(['"\na,b,c,d\n', '\n\na,"b",c,"d\n"\r\n', "a1,b\n", ""])
        text = header + "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25)))
        files[f"{tmp_path}/{file_index}"] = text.encode()
    for path, content in files.items():
        with open(path, "wb") as file:
            file.write(content)

    files_df = make_df(spark, "path string, content binary", files.items())
    parsed_df = parse_files(files_df, layout)
    stored_text = StoredText.check(
        files_df.select("path"), layout, f"{tmp_path}/work", part_bytes=4
    )
    status_exprs = ["path", "if(error IS NULL, record_count, NULL)"]
    assert bag(stored_text.verdicts().selectExpr(status_exprs)) == bag(
        parsed_df.selectExpr(status_exprs)
    )
    records = bag(stored_text.records(["a", "b"]))
    assert (
        records == bag(explode_records(parsed_df, layout, ["a", "b"]))
        and records.total() > 300
    )


def test_file_at_templated_path_is_fully_loaded_or_quarantined(spark, tmp_path):
    content_by_day = {
        "1": b'title "\nn\n1\n\n2\nend',
        "2": b"title\nn\n3\n4,5\nend",
        "3": b"title\nm\n6\nend",
    }
    loader = FileLoader(
        layout=LAYOUTS[0],
        header=HeaderRule(["n"]),
        steps=[Constant("day", "{{ ds }}")],
        quarantine_path=f"{tmp_path}/rejected",
    )
    target = Table.create(
        spark, tmp_path / "target", "record_no bigint, n int, day int"
    )
    reports = []
    for day, content in content_by_day.items():
        (tmp_path / f"{day}.csv").write_bytes(content)
        reports.append(
            loader.load_path(
                spark, tmp_path / "{{ ds }}.csv", target, Truncate(), {"ds": day}
            )
        )
    assert reports == [FileLoadReport(0, 2, 2, 0), *[FileLoadReport(1, 0, 0, 0)] * 2]
    assert bag(target.read()) == bag([(1, 1, 1), (2, 2, 1)])
    assert bag(
        Table.open(spark, tmp_path / "rejected").read(), "content", "reason"
    ) == bag(
        [
            (content_by_day["2"], "a record has more cells than the header"),
            (content_by_day["3"], "unknown_column: m"),
        ]
    )
