"""Small, hand-written edge-case tables for the desk dataset.

All people, addresses and files are synthetic, and many are intentionally corrupted.
"""

import json
import zipfile
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.plans.desk import SCHEMAS, table_path
from tests.helpers import make_workbook, make_zip
from tests.plain_readers import ACCOUNT_COLUMNS

HEADER = ",".join(ACCOUNT_COLUMNS)
EDGE_CASE_CSV = (
    f'{HEADER}\r\n\xa0007\t, +5 ,Zoë,{"🎁" * 101},"1 ""A"" St,\r\nUp"per,-0.00005\n'
    '\n8,12.0,NA,null,,"1,204.50"\n8\n \n'
).encode()
FILE_DATE = date(2020, 4, 30)


def write_edge_case_tables(output_dir, encrypt):
    """Write every desk table as Parquet. Columns omitted from a row are null."""
    tables = {
        "account_files": _account_files(),
        "inbound_files": _make_inbound_files(encrypt),
        "file_specs": _make_file_specs(),
        "account_versions": _make_account_versions(),
        "postings": _make_postings(),
        "ledger_entries": _make_ledger_entries(),
        "fee_bands": _make_fee_bands(),
        "site_listings": _make_site_listings(),
        "workflow_runs": _make_workflow_runs(),
        "bucket_objects": _make_bucket_objects(),
        "workflow_settings": _make_workflow_settings(),
        "notices": _notices(),
    }
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            {schema.names[0]: n} | row
            for n, row in enumerate(tables.get(name, ()), start=1)
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(output_dir, name))


def _rows(column_names, *rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


def _make_sheet_xml(*rows):
    def make_cell_xml(row_number, column_index, text):
        return f'<c r="{"ABCDEFGH"[column_index]}{row_number}" t="inlineStr"><is><t>{text}</t></is></c>'

    return "".join(
        f'<row r="{n}">{"".join(make_cell_xml(n, *cell) for cell in enumerate(row))}</row>'
        for n, row in enumerate(rows, start=1)
    )


def _account_files():
    accounts = _make_sheet_xml(
        [], ACCOUNT_COLUMNS[:4], [" 007", "", "A", "B"], [], ["", "1"], ["8"]
    )
    limits = _make_sheet_xml(
        ["Title"], [], ["Note", "AccountNumber", "Note"], ["a"], [], ["", "7"], ["Sum"]
    )
    contents = {
        "comma": [
            EDGE_CASE_CSV,
            EDGE_CASE_CSV,
            b"\xef\xbb\xbf"
            + ",".join(reversed(ACCOUNT_COLUMNS)).encode()
            + b"\n1e3,a,b,c,,9",
            b"AccountNumber,FirstName,LastName,Address\n1",
            b"AccountNumber,firstname,\n1",
            HEADER.encode(),
            EDGE_CASE_CSV + b'9,"open',
            EDGE_CASE_CSV + b",,,,,,",
            EDGE_CASE_CSV + b"\xff",
            b"",
        ],
        "pipe": [
            b'\n"\nLastName|AccountNumber\n"\xe9|\n"|8\nend\n\n',
            b"a\nb\nAccountNumber",
        ],
        "tab": [b'\xef\xbb\xbf\n"8\t\\\r\n\t\n', b"\t" * 6, b""],
        "fixed": [
            f"header\n{'🎁':^16}{',1,':13}\t\n\n{' ' * 20}x\n{'9' * 200}".encode(),
            b"",
        ],
        "workbook": [
            make_workbook({"Accounts": accounts, "Summary": "", "Limits": limits}),
            make_workbook({"Limits": limits}),
            make_workbook({"Empty": ""}),
            b"PK\x03\x04",
        ],
        "unheard of": [EDGE_CASE_CSV],
    }
    files = (
        (layout, "same.name", FILE_DATE, c)
        for layout in contents
        for c in contents[layout]
    )
    return _rows("layout file_name file_date content", *files)


def _make_inbound_files(encrypt):
    minimal_csv = f"{HEADER}\n1".encode()
    archive = make_zip(
        [
            ("d/", b""),
            ("d/a.csv.gpg", encrypt(minimal_csv)),
            ("a.csv.gpg", encrypt(EDGE_CASE_CSV)),
        ]
    )
    bad_checksum_zip = make_zip({"a": b"sound"}, zipfile.ZIP_STORED).replace(
        b"sound", b"wrong"
    )
    nested_zip = b"core"
    for _ in range(17):
        nested_zip = make_zip({"n.zip": nested_zip, "side": b""})
    files = [
        ("day_1.csv", "20200501120000", minimal_csv),
        ("day_1.csv", "20200501120000.0", EDGE_CASE_CSV),
        ("day_1.csv", "20200430120000.000001", minimal_csv),
        ("day_1.csv", "20200430120000", minimal_csv),
        ("day_2.csv", "20200326120000", EDGE_CASE_CSV),
        ("day_3.csv", "20200431000000", EDGE_CASE_CSV),
        ("day_4.csv.bak", "20200501000000", EDGE_CASE_CSV),
        ("day_5.csv", "20200501000000", b'"open'),
        ("day_5.csv", "20200501000001", None),
        ("._[#%", "20200501000000", b""),
        ("PACK.zip", "20200501000000", archive),
        (
            "PACK.zip",
            "20200501000001",
            make_zip({"a.csv.gpg": encrypt(minimal_csv), "b.gpg": b"short"}),
        ),
        ("PACK2.zip", "20200501000000", make_zip({})),
        ("PACK3.zip", "20200501000000", bad_checksum_zip),
        ("deep.ZIP", None, nested_zip),
        ("gone.zip", None, None),
        (".gpg", None, encrypt(b"")),
        ("x.zip.gpg", None, encrypt(archive)),
        ("gone.gpg", None, None),
    ]
    arrival_times = [
        datetime(2020, month, 30, 12, 0, 0, month % 2) for month in (3, 4, 5)
    ]
    entries = [
        (*file, "oak", "file", arrival_times[n % 3]) for n, file in enumerate(files)
    ]
    entries += [
        (*files[0], "oak", None, arrival_times[0]),
        (*files[0], "elm", "file", arrival_times[0]),
    ]
    return _rows("file_name modify_text content feed entry_type arrived_at", *entries)


def _make_file_specs():
    return _rows(
        "feed spec directory_pattern search_expr do_import output_date_format "
        "unzipped_search_expr unzip decrypt",
        ("oak", "days", "/days/<type>/date=<date>", "day_.*.csv"),
        ("oak", "packs", "packs/<date>", "PACK", True, "%Y%m%d", ".*.csv", True, True),
        ("oak", "idle", "idle", "nothing"),
        ("oak", "misc", "misc/<date>", None, False),
    )


def _make_account_versions():
    noon = datetime(2020, 4, 30, 12)
    return _rows(
        "account_number valid_from credit_limit first_name status replaced_by billing_cycle "
        "institution_id last_name address",
        ("007", noon, Decimal(1), "", "open", None, 15, 1, "O'Neil\t", "é" * 300),
        ("007", noon, None, "🎁", "open "),
        (
            "007",
            noon.replace(microsecond=1),
            Decimal(3),
            None,
            "OPEN",
            "8",
            16,
            1,
            "",
            "",
        ),
        ("8", None, Decimal(4), " Bo", None, "007"),
        ("9", noon, Decimal("-0.005"), "Cy", "open", "gone", 1),
        (None, noon),
    )


def _make_postings():
    month_start = datetime(2020, 4, 1)
    noon = datetime(2020, 4, 8, 12)
    month_end = datetime(2020, 4, 30, 12)
    return 2 * _rows(
        "posting_id revision recorded_at kind institution_id account_number posted_at memo amount "
        "status fx_rate",
        (0, 1, month_start, "fee", 1, "007", month_start, "x" * 5000, Decimal(10)),
        (
            1,
            1,
            noon,
            "Fee & <co>",
            1,
            "",
            None,
            "",
            Decimal("-0.0025"),
            "posted",
            float("nan"),
        ),
        (
            2,
            1,
            noon.replace(microsecond=1),
            "",
            None,
            " 007 ",
            noon,
            ' "a",\r\n🎁',
            None,
            "posted",
        ),
        (3, 1, noon, None, 2, None),
        (
            0,
            2,
            month_end,
            "fee",
            1,
            "007",
            month_end,
            "\\",
            Decimal("9.9999"),
            "posted",
            0.5,
        ),
        (
            4,
            1,
            datetime(2020, 6, 1),
            "refund",
            1,
            "9",
            month_end,
            "#",
            Decimal(0),
            "Posted",
        ),
    )


def _make_ledger_entries():
    first, second, _, fourth, *_ = _make_postings()
    return [
        first,
        second | {"memo": "edited"},
        fourth | {"posting_id": 99, "account_number": "7 "},
    ]


def _make_fee_bands():
    return _rows(
        "institution_id kind priority min_amount max_amount fee_rate",
        (1, "fee", 1, None, Decimal(10), Decimal("0.5")),
        (1, "fee", 1, Decimal(5), None),
        (1, "refund", 0, Decimal(0), Decimal(0)),
    )


def _make_site_listings():
    listed_at = datetime(2020, 4, 20, 12)
    return 2 * _rows(
        "site folder file_name listed_at entry_type size_bytes modify_text",
        ("origin", "/in", "é.csv", listed_at, "file", 1, "20200420120000"),
        (
            "origin",
            "/in",
            "é.csv",
            datetime(2020, 5, 20),
            "file",
            2,
            "20200420120000.000001",
        ),
        ("origin", "/in", "b.csv", listed_at, "file", None, "20200231000000"),
        ("origin", "/only", ".c", listed_at, None),
        ("mirror_a", "/in", "e\N{COMBINING ACUTE ACCENT}.csv", listed_at, "file", 1),
        ("mirror_a", "/in", "b.csv", listed_at, "dir"),
        ("mirror_b", "/in", "é.csv", listed_at, "file", 1, "20200101000000"),
    )


def _make_workflow_runs():
    noon = datetime(2020, 4, 30, 12)
    return _rows(
        "workflow_id execution_date run_state started_at ended_at control_flag",
        (1, noon, "success", noon, noon.replace(microsecond=999_999), 1),
        (1, noon, "failed", None, None, 2),
        (2, noon.replace(hour=3), "running", noon),
        (99, noon),
    )


def _make_bucket_objects():
    uris = [
        "s3://B//k?x#y",
        "s3://b",
        "/b/%E5%A0/o/a+%2F%zz",
        "id/a/b",
        "//",
        "plain",
        "a?://b",
    ]
    store_types = ["s3", "gcs", "gcs_blob", "drive", "local", "tape"]
    return _rows(
        "uri store_type",
        *((uri, store_type) for uri in uris * 2 for store_type in store_types),
    )


def _make_workflow_settings():
    defaults = {
        "unzip": True,
        "output_date_format": None,
        "a/~": {"b": [1, {"é": None}]},
        "flat": {},
    }
    specs = {
        "own": {"unzip": None, "import": True},
        "empty": {},
        "gone": {"decrypt": True},
    }
    base = json.dumps({"DEFAULT": defaults, "PROD": {"file_specs": specs}})
    source = json.dumps(
        {"DEFAULT": [], "PROD": {"file_specs": {"gone": 1.5}, "a/~": {}}}
    )
    config_pairs = [
        (base, source),
        (base, None),
        ("[]", source),
        (base, source[:-1]),
        ("{}", "{}"),
    ]
    return _rows(
        "base_config source_config workflow_name",
        *((*pair, "w") for pair in config_pairs),
    )


def _notices():
    params = [("a", "old"), None, (None, "x"), ("a", "$1\\ {{ b }}"), ("b", None)]
    return _rows(
        "recipient subject body attachments params",
        (
            "a@test.example",
            "{{a}}{{\nA }}",
            "{{ open",
            ["{{ a }}", None, "{{ a }}"],
            params,
        ),
        (
            "b@test.example",
            "",
            "{% if a %}{{ a | upper }}{% endif %}",
            [],
            [("a", "x")],
        ),
        ("c@test.example", None, "{{ a }}", None, None),
    )
