import os
from datetime import UTC, datetime

import pytest

from loadbay import storage
from loadbay.jobs.configured import run_configured
from loadbay.operators.routing import SPEC_SCHEMA, build_import_requests, route
from loadbay.sinks.table import Table
from tests.helpers import bag, make_df, read_file_tree

ENTRIES_SCHEMA = """
    file_id bigint, feed string, file_name string, entry_type string, modified_at timestamp_ntz,
    content binary
"""
FILE_SPECS = [
    (
        1,
        "oak",
        "plain",
        "^day.*csv",
        "day.*",
        "/plain/<type>/<date>",
        None,
        None,
        None,
        None,
        "p",
    ),
    (2, "oak", "packs", "zip", "*.csv", "packs/<date>", "%d", True, True, None, None),
    (3, "oak", "copies", "day", None, "copies", None, None, None, False, None),
    (4, "oak", "misc", None, None, "misc", None, None, None, False, None),
    (5, "elm", "idle", "nothing", None, "idle", None, None, None, None, None),
]


def noon(day):
    return datetime(2020, 4, day, 12)


@pytest.fixture
def specs(spark):
    return make_df(spark, SPEC_SCHEMA, FILE_SPECS)


def make_entries_df(spark, *files):
    return make_df(
        spark,
        ENTRIES_SCHEMA,
        [(n, "oak", f[0], "file", *f[1:]) for n, f in enumerate(files, 1)],
    )


def test_routes_files_to_all_matching_specs_or_fallback(spark, specs, any_input_size):
    entries = [
        ("oak", "day.csv", "file"),
        ("oak", "DAY", "file"),
        ("elm", "day", "file"),
    ]
    entries += [("ash", "day", "file"), ("oak", "day", "dir"), ("oak", "day", None)]
    entries_df = make_df(
        spark,
        ENTRIES_SCHEMA,
        [(n, *entry, None, None) for n, entry in enumerate(entries, 1)],
    )
    assert bag(route(entries_df, specs), "file_id", "spec", "route") == bag(
        [(1, "plain", "pattern"), (1, "copies", "pattern"), (2, "misc", "misc")]
        + [(3, None, "unrouted"), (4, None, "unrouted")]
    )


BASE_SETTINGS = """
DEFAULT: {output_date_format: '%Y-%m', unzip: False, import: True}
PROD: {output_date_format: '%Y-%m-%d'}
"""
FEED_SETTINGS = """
DEFAULT:
  file_specs:
    packs:
      search_expr: PACK.*.zip
      unzipped_search_expr: .*.csv
      directory_pattern: /packs/date=<date>
      unzip: True
      gpg_decrypt: True
"""


def test_config_determines_file_selection_and_landing_path_per_feed(spark, tmp_path):
    pytest.importorskip("yaml")
    specs_template = "file_specs: {all: {directory_pattern: /%s/<date>}}"
    config_files = {
        "base.yaml": """
            DEFAULT:
              config_filenames: [oak.yaml, elm.yaml]
              dag_start_date: 2020, 4, 1
              remote_inbound_path: /in
              s3_bucket: dev
              import: true
            PROD: {s3_bucket: live}
        """,
        "oak.yaml": f"DEFAULT: {{{specs_template % 'oak'}}}",
        "elm.yaml": f"""
            DEFAULT: {{{specs_template % "elm"}, dag_schedule_interval: 30 6 * * *, import: false}}
            PROD: {{dag_start_date: '2020, 4, 3', remote_inbound_path: /gets}}
        """,
    }
    for name, text in config_files.items():
        (tmp_path / name).write_text(text)
    modified_day_by_path = {
        "oak/in/a": 2,
        "oak/in/b": 9,
        "elm/in/c": 3,
        "elm/gets/d": 2,
        "elm/gets/e": 3,
    }
    for path, day in modified_day_by_path.items():
        storage.write_bytes(f"{tmp_path}/{path}", b"N\n1")
        os.utime(tmp_path / path, (0, noon(day).replace(tzinfo=UTC).timestamp()))

    feed_roots = {feed: tmp_path / feed for feed in ("oak", "elm")}
    workflow = run_configured(
        spark,
        tmp_path / "base.yaml",
        "PROD",
        feed_roots,
        noon(5),
        root=tmp_path,
        columns={"N": "n"},
    )
    assert sorted(read_file_tree(tmp_path / "landing")) == [
        "live/elm/2020-04-04/e",
        "live/oak/2020-04-02/a",
    ]
    assert bag(workflow.records.read(), "landed_name") == bag([("a",)])
