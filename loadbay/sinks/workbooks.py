"""Write query results to xlsx workbooks.

Rows may be heavily skewed towards one workbook. Row numbering, XML rendering and compression are
therefore distributed across all tasks, and only the compressed chunks are shuffled to the task that
writes the file.
"""

import io
import logging
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    format_string,
    inline,
    lag,
    lead,
    left,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType

from loadbay import storage
from loadbay.formats import xlsx_parts
from loadbay.formats.xlsx import WORKBOOK_ERRORS, Workbook
from loadbay.formats.xlsx_parts import CellStyle, StyleSheet
from loadbay.functions.columns import as_column, columns_except
from loadbay.functions.display import column_letters
from loadbay.functions.sheet_xml import cell_xml, default_format, escape_xml
from loadbay.operators.ranking import with_group_position
from loadbay.sinks.archives import compress_parts, write_archives
from loadbay.tasks import flat_map, get_task_count
from loadbay.workspace import qualify_path, scratch_folder

log = logging.getLogger(__name__)

MAX_DATA_ROWS = xlsx_parts.MAX_ROWS - 1

_ROWS_PER_BLOCK = 20_000
_SHEET_NAME = re.compile(r"(?!')[^\[\]:*?/\\\x00-\x1f]{1,31}(?<!')")


@dataclass(frozen=True)
class WorkbookExport:
    """The data row count and a manifest with each file's ``archive`` name, ``path`` and size."""

    rows_written: int
    manifest: DataFrame


def write_workbooks(
    rows: DataFrame,
    workbook: str,
    order_by: Sequence[str | Column],
    root: str,
    manifest_folder: str,
    sheet_name: str | None = None,
    rows_per_sheet: int = MAX_DATA_ROWS,
) -> WorkbookExport:
    """Write one workbook per file name in the ``workbook`` column, overwriting existing files.

    The remaining columns are written below a header row. Overflow rows go to additional sheets,
    each repeating the header. Sheets are named Sheet1, Sheet2 and so on, or ``sheet_name`` with the
    suffix 2, 3 and so on after the first.
    """
    if not 0 < rows_per_sheet <= MAX_DATA_ROWS:
        raise ValueError(f"a sheet holds 1 to {MAX_DATA_ROWS} data rows")
    fields = [rows.schema[name] for name in columns_except(rows, workbook)]
    styles, sheet_no = StyleSheet(), col("part")
    if sheet_name is None:
        name = concat(lit("Sheet"), sheet_no)
    else:
        name = continuation_sheet_name(validate_sheet_name(sheet_name), sheet_no)

    def get_style_id(data_type: DataType) -> Column:
        return lit(styles.index(CellStyle(number_format=default_format(data_type))))

    data_cells = [
        (as_column(f.name), f.dataType, get_style_id(f.dataType)) for f in fields
    ]
    header_cells = [(lit(f.name), StringType(), lit(0)) for f in fields]
    with scratch_folder(rows.sparkSession, "workbooks") as scratch:
        indexed = with_group_position(rows, [workbook], order_by, scratch)
        offset = col("_position") % rows_per_sheet
        sheet_key = [
            as_column(workbook).alias("workbook"),
            (call_function("div", col("_position"), lit(rows_per_sheet)) + 1).alias(
                "part"
            ),
        ]
        sheets = indexed.where(offset == 0).select(sheet_key)
        fragments = indexed.select(
            *sheet_key, *render_row_fragment(offset + 2, 1, data_cells)
        ).unionByName(sheets.select("*", *render_row_fragment(lit(1), 1, header_cells)))
        sheets = sheets.withColumns({"sheet_name": name, "settings": lit("")})
        manifest = write_sheets(sheets, fragments, styles, root, manifest_folder)
        export = WorkbookExport(indexed.count(), manifest)
    log.info("exported %d rows to workbooks in %s", export.rows_written, root)
    return export


def append_tab(
    files: DataFrame,
    result_df: DataFrame,
    sheet_name: str,
    folder: str,
    rows_per_sheet: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Append a sheet with a header and the rows of ``result_df``, in order, to each workbook.

    Existing sheets are unchanged. Overflow rows go to additional sheets, each with the header and
    the next available name. Returns the files with updated ``content``, or with their original
    content and an ``error`` if they cannot be opened. The result is rendered once into ``folder``,
    which must not exist yet, and read from there once per task. Dates and timestamps are written as
    text because the workbook's stylesheet is not modified.
    """
    validate_sheet_name(sheet_name)
    row_files = _render_rows(result_df, qualify_path(files.sparkSession, folder))
    cached_sheets = []

    def append_sheets(content: bytes | None) -> Iterator[tuple]:
        if not cached_sheets:
            cached_sheets.extend(_sheets_xml(row_files, rows_per_sheet))
        buffer = io.BytesIO(content or b"")
        try:
            Workbook(buffer).check()
            for sheet_xml in cached_sheets:
                workbook, buffer = Workbook(buffer), io.BytesIO()
                workbook.save_with_sheet(buffer, sheet_name, sheet_xml)
        except WORKBOOK_ERRORS as error:
            yield content, f"workbook does not open: {error}"
        else:
            yield buffer.getvalue(), None

    passthrough = columns_except(files, "content")
    return flat_map(
        files, append_sheets, ["content"], "content binary, error string", passthrough
    )


def validate_sheet_name(name: str) -> str:
    """Return ``name`` if spreadsheet applications accept it, otherwise raise ``ValueError``."""
    if not _SHEET_NAME.fullmatch(name):
        raise ValueError(f"{name!r} is no usable sheet name")
    return name


def continuation_sheet_name(name: str, sheet_no: Column, separator: str = "") -> Column:
    """Suffix ``name`` with the sheet number, except on the first sheet, truncating it to fit."""
    suffix = when(
        sheet_no > 1, concat(lit(separator), sheet_no.cast("string"))
    ).otherwise("")
    return concat(left(lit(name), xlsx_parts.MAX_SHEET_NAME - length(suffix)), suffix)


def render_row_fragment(
    row_no: Column, start_column: int, cells: Sequence[tuple[Column, DataType, Column]]
) -> list[Column]:
    """Render adjacent cells of one row as XML. Each cell is a (value, type, style ID) tuple."""
    rendered = []
    for column_no, (value, data_type, style_id) in enumerate(cells, start=start_column):
        cell_ref = concat(column_letters(lit(column_no)), row_no.cast("string"))
        attributes = concat(lit(' r="'), cell_ref, lit('" s="'), style_id, lit('"'))
        rendered.append(cell_xml(value, data_type, attributes))
    return [
        row_no.cast("int").alias("row_no"),
        lit(start_column).alias("left"),
        concat(*rendered).alias("xml"),
    ]


def write_sheets(
    sheets: DataFrame,
    fragments: DataFrame,
    styles: StyleSheet,
    root: str,
    manifest_folder: str,
) -> DataFrame:
    """Assemble workbooks from their sheets and row fragments, and return the manifest.

    Both DataFrames identify a sheet by ``workbook`` and ``part``, which sets the tab order.
    ``sheets`` also has ``sheet_name`` and ``settings``, the XML that precedes the cells.
    ``fragments`` has the columns of :func:`render_row_fragment`; a row may have several fragments.
    """
    block_key = ["workbook", "part", "block"]
    window = Window.partitionBy(*block_key).orderBy("row_no", "left")
    row_no = col("row_no")
    open_tag = when(
        ~lag(row_no).over(window).eqNullSafe(row_no),
        concat(lit('<row r="'), row_no, lit('">')),
    )
    close_tag = when(~lead(row_no).over(window).eqNullSafe(row_no), "</row>")
    rows = (
        fragments.withColumn("block", floor(row_no / _ROWS_PER_BLOCK))
        .repartition(get_task_count(fragments.sparkSession), *block_key)
        .withColumn("data", concat_ws("", open_tag, "xml", close_tag))
        .sortWithinPartitions(*block_key, "row_no", "left")
        .select(
            col("workbook").alias("archive"),
            _sheet_member(col("part")),
            "block",
            "data",
        )
    )
    chunks = compress_parts(rows.unionByName(_package_parts(sheets, styles)))
    return write_archives(chunks, root, manifest_folder)


def _sheet_member(sheet_no: Column) -> Column:
    prefix, suffix = xlsx_parts.SHEET_PART.split("%s")
    return concat(lit(prefix), sheet_no, lit(suffix)).alias("member")


def _package_parts(sheets: DataFrame, styles: StyleSheet) -> DataFrame:
    """Build each workbook's xlsx package parts, excluding the worksheet rows."""

    def to_part(member: Column, data: Column, block: int = 0) -> Column:
        return struct(
            member.alias("member"), lit(block).alias("block"), data.alias("data")
        )

    def render_list(wrapper: str, template: str) -> Column:
        entries = transform(
            "tabs",
            lambda tab, i: format_string(template, tab["part"], tab["name"], i + 1),
        )
        return format_string(wrapper, array_join(entries, ""))

    def wrap_sheet(tab: Column) -> Column:
        member = _sheet_member(tab["part"])
        start = to_part(
            member, format_string(xlsx_parts.SHEET_START, tab["settings"]), block=-1
        )
        return array(
            start, to_part(member, lit(xlsx_parts.SHEET_END), xlsx_parts.MAX_ROWS)
        )

    fixed = [to_part(lit(name), lit(xml)) for name, xml in styles.fixed_parts().items()]
    lists = [
        to_part(lit(name), render_list(*xml))
        for name, xml in xlsx_parts.SHEET_LISTS.items()
    ]
    parts = concat(array(*fixed, *lists), flatten(transform("tabs", wrap_sheet)))
    tab = struct("part", escape_xml(col("sheet_name")).alias("name"), "settings")
    return (
        sheets.groupBy(col("workbook").alias("archive"))
        .agg(sort_array(collect_list(tab)).alias("tabs"))
        .select("archive", inline(parts))
    )


def _render_rows(df: DataFrame, folder: str) -> list[str]:
    """Write the header and each row as one line of cell XML, and return the paths in order."""

    def render_line(cells: list[tuple[Column, DataType]]) -> Column:
        return concat(
            *(cell_xml(value, data_type, lit("")) for value, data_type in cells)
        )

    header_cells = [(lit(name), StringType()) for name in df.columns]
    data_cells = [
        (
            as_column(field.name),
            StringType() if default_format(field.dataType) else field.dataType,
        )
        for field in df.schema
    ]
    df.select(render_line(data_cells)).write.text(folder)
    header = (
        df.sparkSession.range(1, numPartitions=1)
        .select(render_line(header_cells))
        .first()[0]
    )
    storage.write_bytes(f"{folder}/header.txt", header.encode())
    names = sorted(entry.name for entry in storage.list_folder(folder))
    return [
        f"{folder}/{name}" for name in names if name.startswith(("header", "part-"))
    ]


def _sheets_xml(row_files: Sequence[str], rows_per_sheet: int) -> Iterator[list[bytes]]:
    header, *lines = (
        line for path in row_files for line in storage.read_bytes(path).splitlines()
    )
    for batch in list(batched(lines, rows_per_sheet)) or [()]:
        rows = (
            b'<row r="%d">%b</row>' % row
            for row in enumerate([header, *batch], start=1)
        )
        yield [
            (xlsx_parts.SHEET_START % "").encode(),
            *rows,
            xlsx_parts.SHEET_END.encode(),
        ]
