"""Write Excel reports made of positioned tables with headers, borders, fills and number formats."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    format_string,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField

from loadbay.formats.xlsx_parts import (
    BORDER_SIDES,
    MAX_ROWS,
    NO_GRIDLINES,
    CellStyle,
    StyleSheet,
)
from loadbay.functions.columns import as_column, columns_except, quote_columns
from loadbay.functions.display import NUMBER_FORMATS
from loadbay.functions.sheet_xml import default_format
from loadbay.operators.profiling import compute_column_widths
from loadbay.operators.ranking import with_group_position
from loadbay.sinks.workbooks import (
    validate_sheet_name,
    continuation_sheet_name,
    render_row_fragment,
    write_sheets,
)
from loadbay.workspace import scratch_folder

# Named fill colors for reports, as RRGGBB. Suffixes 2 and 3 are progressively lighter shades.
FILLS = {
    "Red": "A82F2F",
    "Red2": "E6B4B4",
    "Red3": "F0DCDC",
    "Orange": "E1640A",
    "Orange2": "FABE8C",
    "Orange3": "FAE6DC",
    "Yellow": "C9C900",
    "Yellow2": "F0F0AA",
    "Yellow3": "FFFFD6",
    "Green": "2CA25F",
    "Green2": "99D8C9",
    "Green3": "E5F5F9",
    "Blue": "2B8CBE",
    "Blue2": "A6BDDB",
    "Blue3": "EFF3FF",
    "Purple": "756BB1",
    "Purple2": "BCBDDC",
    "Purple3": "EFEDF5",
    "DarkBlue": "203764",
}
# Row label indent by fill suffix, used to show the row's nesting level.
SHADE_INDENTS = {"2": 2, "3": 4}
HEADER_STYLE = CellStyle(bold=True, font_color="FFFFFF", fill="444444")

_PAGES_PER_SHEET = 100_000


@dataclass(frozen=True, kw_only=True)
class PlacedTable:
    """A table with its position and styling in each workbook.

    Attributes:
        rows: The columns to display, plus a ``workbook`` column with the output file name.
        order_by: The sort keys, in ascending order.
        sheet: The sheet name.
        top, left: The 1-based row and column of the table's top-left cell.
        height: The maximum number of sheet rows the table may occupy. Extra rows overflow to the
            same position on a continuation sheet. Defaults to the rest of the sheet.
        header: Whether the first row shows the column names.
        row_labels: Whether the first column is styled like the header.
        full_border: Whether every cell has a border, rather than just the table outline.
        formats, fills: Names from ``NUMBER_FORMATS`` and ``FILLS``, keyed by column name.
        row_formats, row_fills: Per-row overrides, keyed by the text of the row's first cell.
        widths: Fixed widths, keyed by column name. Other columns are auto-fitted.
    """

    rows: DataFrame
    order_by: Sequence[str | Column]
    sheet: str
    top: int = 1
    left: int = 1
    height: int | None = None
    header: bool = True
    row_labels: bool = True
    full_border: bool = False
    formats: Mapping[str, str] = field(default_factory=dict)
    fills: Mapping[str, str] = field(default_factory=dict)
    row_formats: Mapping[str, str] = field(default_factory=dict)
    row_fills: Mapping[str, str] = field(default_factory=dict)
    widths: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        validate_sheet_name(self.sheet)
        unknown = (
            {*self.formats.values(), *self.row_formats.values()} - set(NUMBER_FORMATS)
            | {*self.fills.values(), *self.row_fills.values()} - set(FILLS)
            | {*self.formats, *self.fills, *self.widths} - set(self.names)
        )
        if unknown:
            raise ValueError(
                f"unknown columns, formats or fills: {', '.join(sorted(unknown))}"
            )
        if min(self.top, self.left, self.rows_per_page) < 1 or self.bottom > MAX_ROWS:
            raise ValueError("a table needs room for a data row within the sheet")

    @property
    def names(self) -> list[str]:
        """The names of the displayed columns."""
        return columns_except(self.rows, "workbook")

    @property
    def bottom(self) -> int:
        """The last sheet row that the table may occupy."""
        return MAX_ROWS if self.height is None else self.top + self.height - 1

    @property
    def right(self) -> int:
        """The table's last sheet column."""
        return self.left + len(self.names) - 1

    @property
    def rows_per_page(self) -> int:
        """The number of data rows that fit on one sheet."""
        return self.bottom - self.top + 1 - self.header

    def overlaps(self, other: "PlacedTable") -> bool:
        """Return whether the two tables' cell ranges overlap."""
        return (
            self.sheet == other.sheet
            and max(self.top, other.top) <= min(self.bottom, other.bottom)
            and max(self.left, other.left) <= min(self.right, other.right)
        )


def write_reports(
    tables: Sequence[PlacedTable],
    root: str,
    manifest_folder: str,
    gridlines: bool = False,
) -> DataFrame:
    """Write every workbook referenced by the tables under ``root`` and return the manifest.

    Sheets are ordered by first appearance in ``tables``. Each sheet column gets the maximum width
    required by any table on that sheet.
    """
    if any(first.overlaps(second) for first, second in combinations(tables, 2)):
        raise ValueError(
            "tables overlap; move one, or limit the height of the upper one"
        )
    sheet_names = list(dict.fromkeys(table.sheet for table in tables))
    styles = StyleSheet()
    fragment_dfs = []
    width_dfs = []
    with scratch_folder(tables[0].rows.sparkSession, "reports") as scratch_dir:
        for table, numbered_df in zip(
            tables, _number_rows_across_tables(tables, scratch_dir)
        ):
            paged_df = _paginate(table, numbered_df, sheet_names.index(table.sheet))
            fragment_dfs.append(_TableRenderer(table, styles).fragments(paged_df))
            width_dfs.append(_fit_column_widths(table, paged_df))
        sheets_df = _sheet_settings(reduce(DataFrame.unionByName, width_dfs), gridlines)
        return write_sheets(
            sheets_df,
            reduce(DataFrame.unionByName, fragment_dfs),
            styles,
            root,
            manifest_folder,
        )


def _number_rows_across_tables(
    tables: Sequence[PlacedTable], scratch_dir: str
) -> list[DataFrame]:
    """Assign row numbers per table and workbook, using a single sort for all tables."""
    tagged_dfs = [
        table.rows.select(
            "workbook",
            lit(n).alias("_table"),
            struct(*quote_columns(table.order_by)).alias(f"_order{n}"),
            struct(*quote_columns(table.names)).alias(f"_row{n}"),
        )
        for n, table in enumerate(tables)
    ]
    union_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
    )
    sort_keys = [f"_order{n}" for n in range(len(tables))]
    numbered_df = with_group_position(
        union_df, ["_table", "workbook"], sort_keys, scratch_dir
    )
    return [
        numbered_df.where(col("_table") == n).select(
            "workbook", f"_row{n}.*", "_position", "_group_size"
        )
        for n in range(len(tables))
    ]


def _paginate(table: PlacedTable, numbered_df: DataFrame, sheet_no: int) -> DataFrame:
    """Add each row's sheet, its data row offset on that sheet (``_place``) and a last-row flag."""
    position = col("_position")
    page_size = table.rows_per_page
    page = call_function("div", position, lit(page_size)) + 1
    offset = position % page_size
    return numbered_df.withColumns(
        {
            "_part": page + sheet_no * _PAGES_PER_SHEET,
            "_sheet_name": continuation_sheet_name(table.sheet, page, " "),
            "_place": offset,
            "_is_last": (offset == page_size - 1)
            | (position == col("_group_size") - 1),
        }
    )


def _fit_column_widths(table: PlacedTable, paged_df: DataFrame) -> DataFrame:
    sheet_keys = ["workbook", "_part", "_sheet_name"]
    column_no = col("column_no") + table.left - 1
    width = col("width").cast("double")
    for name, fixed_width in table.widths.items():
        width = when(col("column_name") == name, fixed_width).otherwise(width)
    widths_df = compute_column_widths(paged_df, table.names, sheet_keys)
    return widths_df.select(
        *sheet_keys, column_no.alias("column_no"), width.alias("width")
    )


def _sheet_settings(widths_df: DataFrame, gridlines: bool) -> DataFrame:
    """Return one row per sheet, with the XML for its view and each column's maximum width."""
    col_template = '<col min="%1$s" max="%1$s" width="%2$s" customWidth="1"/>'
    col_tags = transform(
        "widths", lambda x: format_string(col_template, x["column_no"], x["width"])
    )
    view_xml = lit("" if gridlines else NO_GRIDLINES)
    settings_xml = concat(
        view_xml, lit("<cols>"), array_join(col_tags, ""), lit("</cols>")
    )
    sheet_keys = ["workbook", "part", "sheet_name"]
    return (
        widths_df.withColumnsRenamed({"_part": "part", "_sheet_name": "sheet_name"})
        .groupBy(*sheet_keys, "column_no")
        .agg(F.max("width").alias("width"))
        .groupBy(*sheet_keys)
        .agg(sort_array(collect_list(struct("column_no", "width"))).alias("widths"))
        .select(*sheet_keys, settings_xml.alias("settings"))
    )


@dataclass(frozen=True)
class _TableRenderer:
    """Renders one table's cells, selecting each cell's style with a column expression."""

    table: PlacedTable
    styles: StyleSheet

    def fragments(self, paged_df: DataFrame) -> DataFrame:
        table = self.table
        fields = [paged_df.schema[name] for name in table.names]
        cells = [(as_column(f.name), f.dataType, self._style_number(f)) for f in fields]
        row_no = col("_place") + table.top + int(table.header)
        rows = array(struct(*render_row_fragment(row_no, table.left, cells)))
        if table.header:
            header_cells = [
                (lit(f.name), StringType(), self._heading_style(f)) for f in fields
            ]
            header = array(
                struct(*render_row_fragment(lit(table.top), table.left, header_cells))
            )
            rows = concat(rows, F.slice(header, 1, (col("_place") == 0).cast("int")))
        return paged_df.select("workbook", col("_part").alias("part"), inline(rows))

    def _heading_style(self, column: StructField) -> Column:
        style = replace(HEADER_STYLE, align=self._alignment(column))
        return self._bordered(style, column, is_first=True, is_last=False)

    def _style_number(self, column: StructField) -> Column:
        table = self.table
        style_index = self._by_place(self._style(column, None), column)
        for label in {**table.row_formats, **table.row_fills}:
            matches_label = as_column(table.names[0]).cast("string") == label
            override_index = self._by_place(self._style(column, label), column)
            style_index = when(matches_label, override_index).otherwise(style_index)
        return style_index

    def _style(self, column: StructField, label: str | None) -> CellStyle:
        table = self.table
        is_label = table.row_labels and column.name == table.names[0]
        format_name = table.formats.get(column.name)
        if not is_label:
            format_name = table.row_formats.get(label, format_name)
        style = replace(
            HEADER_STYLE if is_label else CellStyle(),
            number_format=NUMBER_FORMATS.get(format_name)
            or default_format(column.dataType),
            align=self._alignment(column),
        )
        if fill := table.row_fills.get(label, table.fills.get(column.name)):
            indent = (
                SHADE_INDENTS.get(fill[-1], 0)
                if is_label and label in table.row_fills
                else 0
            )
            style = replace(style, fill=FILLS[fill], font_color="000000", indent=indent)
        return style

    def _by_place(self, style: CellStyle, column: StructField) -> Column:
        """Select the style variant whose borders match the row's position in the table."""

        def select_variant(is_first: bool) -> Column:
            last, other = (
                self._bordered(style, column, is_first, edge) for edge in (True, False)
            )
            return when(col("_is_last"), last).otherwise(other)

        if self.table.header:
            return select_variant(False)
        return when(col("_place") == 0, select_variant(True)).otherwise(
            select_variant(False)
        )

    def _bordered(
        self, style: CellStyle, column: StructField, is_first: bool, is_last: bool
    ) -> Column:
        names = self.table.names
        on_edge = (column.name == names[0], column.name == names[-1], is_first, is_last)
        sides = [
            side
            for side, edge in zip(BORDER_SIDES, on_edge)
            if edge or self.table.full_border
        ]
        return lit(self.styles.index(replace(style, borders=frozenset(sides))))

    def _alignment(self, column: StructField) -> str:
        return "left" if column.name == self.table.names[0] else "right"
