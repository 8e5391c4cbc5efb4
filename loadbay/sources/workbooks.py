"""Read sheets from xlsx workbooks. Cells are read as strings; numbers keep their stored text."""

import io
import json
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loadbay import storage
from loadbay.formats.xlsx import WORKBOOK_ERRORS, Workbook
from loadbay.functions.columns import columns_except, with_struct_fields
from loadbay.functions.display import column_letters
from loadbay.sources.files import repartition_files
from loadbay.sources.records import (
    ABSENT,
    RECORDS_PER_CHUNK,
    record_struct,
    parsed_file_struct,
)
from loadbay.tasks import flat_map

_BYTES_PER_SPLIT = 16 * 2**20
_ROW_FIELDS = "row_no int, cells array<string>"
_TABLE_FIELDS = (
    "header array<string>, pieces array<string>, record_count int, widest int"
)
_SHEETS_FIELDS = (
    "sheets array<struct<sheet_index: int, sheet_name: string, pieces: array<string>>>"
)

_Row = tuple[int, list[str]]


@dataclass(frozen=True, kw_only=True)
class Worksheet:
    """Layout for a table on a single sheet. Empty rows are skipped.

    Attributes:
        sheet: The sheet's zero-based index in tab order, its exact name, or ``None`` for any sheet.
        skip_rows: Number of leading rows (such as titles) to skip, including empty ones.
        skip_footer: Number of trailing non-empty rows (such as totals) to skip.
        names: Column names for sheets that have no header.
        check_shape: Whether a duplicate column name or a cell beyond the header is an error.
        number_by_row: Whether ``record_no`` is the sheet row number instead of a 1-based sequence.
    """

    sheet: int | str | None = 0
    skip_rows: int = 0
    skip_footer: int = 0
    names: Sequence[str] | None = None
    check_shape: bool = True
    number_by_row: bool = False

    def parse(self, content: Column) -> Column:
        def read_selected_sheet(workbook: Workbook) -> dict:
            for index, name in enumerate(workbook.sheet_names):
                if self.sheet in (index, name, None):
                    return self._read_table(workbook, index)
            return {"error": f"there is no sheet {self.sheet!r}"}

        table = _parse_workbooks(content, read_selected_sheet, _TABLE_FIELDS)
        return _validate_table(table, self.check_shape)

    def records(self, chunk: Column, chunk_index: Column) -> Column:
        return _deserialize_rows(chunk)

    def _read_table(self, workbook: Workbook, sheet_index: int) -> dict:
        rows = (row for row in workbook.rows(sheet_index) if row[0] > self.skip_rows)
        header = self.names or next(rows, (None, None))[1]
        records = _skip_last_rows(rows, self.skip_footer)
        if not self.number_by_row:
            records = enumerate((cells for _, cells in records), start=1)
        return {"header": header, **_serialize_rows(records)}


@dataclass(frozen=True)
class Worksheets:
    """Layout for multiple sheets, each of which is validated as if it were a separate file.

    Parsing returns one row per sheet, with its ``sheet_name``. A sheet matched by several layouts
    is read once, and a match by name takes precedence over a match by index. A missing sheet gets
    the error ``ABSENT``. A workbook that cannot be opened yields a single row with its error.
    """

    sheets: Sequence[Worksheet]

    def parse_tables(self, content: Column) -> Column:
        layouts = {layout.sheet: layout for layout in self.sheets}

        def read_sheets(workbook: Workbook) -> dict:
            tables, names = [], workbook.sheet_names
            for index, name in enumerate(names):
                if (
                    layout := layouts.get(name)
                    or layouts.get(index)
                    or layouts.get(None)
                ):
                    table = layout._read_table(workbook, index)
                    tables.append(
                        {"name": name, "is_checked": layout.check_shape, **table}
                    )
            missing = [
                sheet
                for sheet in layouts
                if sheet not in (None, *names, *range(len(names)))
            ]
            return {
                "tables": tables
                + [{"name": str(sheet), "error": ABSENT} for sheet in missing]
            }

        def validate_sheet(table: Column) -> Column:
            result = when(table["is_checked"], _validate_table(table, True))
            result = result.otherwise(_validate_table(table, False))
            return result.withField("sheet_name", table["name"])

        sheet_schema = (
            f"struct<name string, is_checked boolean, {_TABLE_FIELDS}, error string>"
        )
        parsed = _parse_workbooks(content, read_sheets, f"tables array<{sheet_schema}>")
        error_fallback = array(
            from_json(lit("{}"), sheet_schema).withField("error", parsed["error"])
        )
        return transform(coalesce(parsed["tables"], error_fallback), validate_sheet)

    def records(self, chunk: Column, chunk_index: Column) -> Column:
        return _deserialize_rows(chunk)


def open_workbooks(files_df: DataFrame) -> DataFrame:
    """Add ``sheets`` for :func:`explode_sheet_cells`, or ``error`` if a workbook fails to open."""

    def read_sheets(workbook: Workbook) -> dict:
        sheets = enumerate(workbook.sheet_names)
        return {
            "sheets": [
                (i, name, _serialize_rows(workbook.rows(i))["pieces"])
                for i, name in sheets
            ]
        }

    return with_struct_fields(
        files_df, _parse_workbooks(col("content"), read_sheets, _SHEETS_FIELDS)
    )


def explode_sheet_cells(workbooks_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell of the opened workbooks, with its sheet and address."""
    metadata_cols = columns_except(workbooks_df, "content", "sheets", "error")
    sheet_cols = [*metadata_cols, "sheet_index", "sheet_name"]
    return (
        workbooks_df.select(*metadata_cols, inline("sheets"))
        .select(*sheet_cols, explode("pieces").alias("piece"))
        .select(
            *sheet_cols,
            inline(_deserialize_rows(col("piece"))).alias("row_no", "cells"),
        )
        .select(*sheet_cols, "row_no", posexplode("cells").alias("place", "cell_text"))
        .where(col("cell_text") != "")
        .withColumn("column_no", col("place") + 1)
        .withColumn("column_letters", column_letters("column_no"))
        .select(*sheet_cols, "row_no", "column_no", "column_letters", "cell_text")
    )


def read_stored_sheet_rows(
    workbooks_df: DataFrame, bytes_per_share: int = _BYTES_PER_SPLIT
) -> DataFrame:
    """Read workbooks of any size from each row's ``path``, splitting large sheets across tasks.

    Adds ``sheet_index``, ``sheet_name``, ``row_no`` and ``cells`` for each non-empty row. Each
    sheet also yields a placeholder row with null ``row_no`` and ``cells``, so that empty sheets
    still appear in the output.
    """

    def list_splits(path: str) -> Iterator[tuple]:
        with storage.open_file(path) as stream:
            workbook = Workbook(stream)
            for sheet_index, name in enumerate(workbook.sheet_names):
                num_splits = workbook.sheet_size(sheet_index) // bytes_per_share + 1
                yield from (
                    (sheet_index, name, i, num_splits) for i in range(num_splits)
                )

    def read_split(
        path: str, sheet_index: int, split_index: int, num_splits: int
    ) -> Iterator[tuple]:
        if split_index == 0:
            yield None, None
        with storage.open_file(path) as stream:
            yield from Workbook(stream).rows(sheet_index, split_index, num_splits)

    fields = "sheet_index int, sheet_name string, _share int, _shares int"
    splits_df = flat_map(
        repartition_files(workbooks_df),
        list_splits,
        ["path"],
        fields,
        workbooks_df.columns,
    )
    input_cols = ["path", "sheet_index", "_share", "_shares"]
    metadata_cols = columns_except(splits_df, "path", "_share", "_shares")
    return flat_map(
        repartition_files(splits_df), read_split, input_cols, _ROW_FIELDS, metadata_cols
    )


def _parse_workbooks(
    content: Column, reader: Callable[[Workbook], dict], fields: str
) -> Column:
    """Apply ``reader`` to each workbook and return a struct with its result or an ``error``."""
    result_type = StructType.fromDDL(f"{fields}, error string")
    arrow_type = to_arrow_type(result_type)

    def read_workbook(data: bytes | None) -> dict:
        if data is None:
            return {"error": "there is no content"}
        try:
            return reader(Workbook(io.BytesIO(data)))
        except WORKBOOK_ERRORS as error:
            return {"error": f"workbook does not open: {error}"}

    def read_batch(contents: pa.Array) -> pa.Array:
        return pa.array([read_workbook(data.as_py()) for data in contents], arrow_type)

    return arrow_udf(read_batch, result_type)(content)


def _validate_table(table: Column, check_shape: bool) -> Column:
    header, error = table["header"], table["error"]
    too_wide = table["widest"] > size(header) if check_shape else None
    return parsed_file_struct(
        header, table["pieces"], table["record_count"], error, too_wide
    )


def _skip_last_rows(rows: Iterable[_Row], count: int) -> Iterator[_Row]:
    buffer = deque()
    for row in rows:
        buffer.append(row)
        if len(buffer) > count:
            yield buffer.popleft()


def _serialize_rows(rows: Iterable[_Row]) -> dict:
    """Serialize rows into JSON chunks, which use far less memory than individual cells."""
    chunks, record_count, max_cells = [], 0, 0
    for batch in batched(rows, RECORDS_PER_CHUNK):
        chunks.append(json.dumps([[str(row_no), *cells] for row_no, cells in batch]))
        record_count += len(batch)
        max_cells = max(max_cells, *(len(cells) for _, cells in batch))
    return {"pieces": chunks, "record_count": record_count, "widest": max_cells}


def _deserialize_rows(chunk: Column) -> Column:
    rows = from_json(chunk, "array<array<string>>", {"mode": "FAILFAST"})
    return transform(
        rows, lambda row: record_struct(row[0].cast("int"), F.slice(row, 2, size(row)))
    )
