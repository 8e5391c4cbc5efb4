"""Helpers for building test inputs and inspecting results."""

import contextlib
import io
import os
import warnings
import zipfile
from collections import Counter
from itertools import product
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import flatten, spark_partition_id, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.functions.crypto import EncryptionKey
from loadbay.plans.desk import SCHEMAS, table_path
from loadbay.sources.records import parse_files

# Dummy keys for testing only.
KEY = EncryptionKey(b"made-up-key-for-the-tests-000001")
OTHER_KEY = EncryptionKey(b"made-up-key-for-the-tests-000002")

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_df(spark, ddl, rows):
    """Create a DataFrame from tuples, or from bare values for a single-column schema."""
    schema = StructType.fromDDL(ddl)
    rows = [row if len(schema) > 1 else (row,) for row in rows]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def generate_all_texts(tokens, max_tokens):
    """Return every concatenation of up to ``max_tokens`` tokens, with repetition."""
    return [
        "".join(parts)
        for n in range(max_tokens + 1)
        for parts in product(tokens, repeat=n)
    ]


def evaluate(spark, ddl, rows, expr):
    """Return the value of an expression for each row, in order."""
    return [row[0] for row in make_df(spark, ddl, rows).select(expr).collect()]


def parse_whole_files(spark, layout, contents):
    """Parse each file and return either its error or its header and numbered records."""
    parsed_df = parse_files(make_df(spark, "content binary", contents), layout)
    records = flatten(transform("pieces", lambda chunk, i: layout.records(chunk, i)))
    files = parsed_df.select(
        "error", "header", "record_count", records.alias("records")
    ).collect()
    assert all(file.error or file.record_count == len(file.records) for file in files)
    return [file.error or [file.header, *map(tuple, file.records)] for file in files]


def bag(rows, *columns):
    """Return rows as a multiset of tuples for order-insensitive comparison."""
    if hasattr(rows, "collect"):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(_to_hashable(row) for row in rows)


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(sorted(value.items()))
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table in ``SCHEMAS``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def get_query_plan(rows, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()


def with_read_counter(rows):
    """Return an equivalent DataFrame and an accumulator that counts every row read from it."""
    counter = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), counter


def largest_partition_share(rows):
    sizes = Counter(
        rows.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(sizes.values()) / sizes.total()


@contextlib.contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def read_file_tree(root):
    """Map the relative path of every file under ``root`` to its bytes."""
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members.items() if isinstance(members, dict) else members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook(sheets, shared_strings=""):
    """Build an XLSX file. Each sheet is given as raw row XML or a list of rows of strings."""
    indexed_sheets = list(enumerate(sheets.items(), start=1))
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
        for n, (name, _) in indexed_sheets
    )
    rels = [
        (f"rId{n}", "worksheet", f"/xl/worksheets/sheet{99 - n}.xml")
        for n, _ in indexed_sheets
    ]
    parts = {
        "[Content_Types].xml": (
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>'
        ),
        "_rels/.rels": _relations([("rId1", "officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relations(
            [*rels, ("s", "sharedStrings", "strings.xml")]
        ),
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for n, (_, rows) in indexed_sheets:
        rows_xml = rows if isinstance(rows, str) else "".join(map(_row_xml, rows))
        sheet = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{99 - n}.xml"] = sheet
    return make_zip(parts)


def _row_xml(texts):
    cells = (f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>' for text in texts)
    return f"<row>{''.join(cells)}</row>"


def _relations(rels):
    entries = (
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in rels
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{"".join(entries)}</Relationships>'


class JvmAesGcm:
    """AES-GCM via ``javax.crypto``, to verify encryption independently of Spark's functions."""

    def __init__(self, spark, key=KEY):
        self._crypto = spark._jvm.javax.crypto
        self._cipher = self._crypto.Cipher.getInstance("AES/GCM/NoPadding")
        self._key = self._crypto.spec.SecretKeySpec(key.secret, "AES")
        self._parameters = self._crypto.spec.GCMParameterSpec

    def seal(self, plaintext):
        nonce = os.urandom(12)
        self._cipher.init(1, self._key, self._parameters(128, nonce))
        return nonce + bytes(self._cipher.doFinal(plaintext))

    def unseal(self, ciphertext):
        if ciphertext is None or len(ciphertext) < 28:
            return None
        self._cipher.init(2, self._key, self._parameters(128, ciphertext[:12]))
        try:
            return bytes(self._cipher.doFinal(ciphertext[12:]))
        except Py4JJavaError:
            return None
