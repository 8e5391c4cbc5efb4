"""Parse files into records, independently of the file layout.

Reading has two stages. :func:`parse_files` validates each file within its own row, so the whole
file is accepted or rejected without a shuffle, and splits it into chunks of a few thousand records
(the ``pieces`` column). :func:`explode_records` then parses one chunk at a time into cells, which
are non-null strings. As a result, no task holds all cells of a large file in memory, and its chunks
can be distributed across tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, StructType

from loadbay.functions.columns import (
    as_column,
    columns_except,
    quote_columns,
    with_struct_fields,
)
from loadbay.functions.conversion import convert_cell, is_invalid_cell
from loadbay.tasks import get_task_count

RECORDS_PER_CHUNK = 5000
LARGE_FILE_RECORDS = 10 * RECORDS_PER_CHUNK
# Error value for a requested table that is missing from its file.
ABSENT = "absent"

_PARSED_TYPE = """
    struct<header: array<string>, pieces: array<string>, record_count: int, error: string>
"""
_FILE_ONLY_COLUMNS = ("content", "header", "pieces", "record_count", "error")


class Layout(Protocol):
    """Defines how to parse a file's bytes into a header and records."""

    def parse(self, content: Column) -> Column:
        """Validate a file and split it into chunks; see :func:`parsed_file_struct`."""

    def records(self, chunk: Column, chunk_index: Column) -> Column:
        """Parse a chunk into an array of :func:`record_struct`. ``chunk_index`` is zero-based."""


@runtime_checkable
class MultiTableLayout(Protocol):
    """A layout for files with multiple tables, each of which is validated independently."""

    def parse_tables(self, content: Column) -> Column:
        """Return an array with one :func:`parsed_file_struct` per table, plus identifying fields."""

    def records(self, chunk: Column, chunk_index: Column) -> Column:
        """See :class:`Layout`."""


@dataclass(frozen=True)
class LayoutByColumn:
    """Selects each file's layout by a column value, reading all files in a single scan."""

    column: str
    layouts: Mapping[str, Layout]

    def parse(self, content: Column) -> Column:
        parsed = expr("struct(NULL, NULL, 0, 'unknown layout')").cast(_PARSED_TYPE)
        for name, layout in self.layouts.items():
            is_match = as_column(self.column) == name
            parsed = when(is_match, layout.parse(when(is_match, content))).otherwise(
                parsed
            )
        return parsed

    def records(self, chunk: Column, chunk_index: Column) -> Column:
        return coalesce(
            *(
                when(as_column(self.column) == name, layout.records(chunk, chunk_index))
                for name, layout in self.layouts.items()
            )
        )


@dataclass(frozen=True)
class HeaderRule:
    """Validation rule for a file's header. Column names must match exactly.

    Attributes:
        columns: The expected columns.
        required: The subset of ``columns`` that every file must have.
        allow_unknown: Whether unknown columns are ignored rather than rejected.
        ordered: Whether the expected columns must appear in the given order.
    """

    columns: Sequence[str]
    required: Sequence[str] = ()
    allow_unknown: bool = False
    ordered: bool = False

    @classmethod
    def from_schema(cls, schema: StructType) -> "HeaderRule":
        """Build a rule that allows only the schema's columns and requires the non-nullable ones."""
        return cls(schema.names, [field.name for field in schema if not field.nullable])

    def unknown_columns(self) -> Column:
        """Return the unexpected column names in ``header``, in header order."""
        return array_except("header", _string_array_literal(self.columns))

    def missing_columns(self) -> Column:
        """Return the expected columns missing from ``header``, including optional ones."""
        return array_except(_string_array_literal(self.columns), "header")

    def verdict(self) -> Column:
        """Return a file's validation status.

        One of 'broken', 'unknown_column', 'missing_required', 'wrong_order' or 'ok'.
        """
        header_status = coalesce(substring_index(self._problem(), ":", 1), lit("ok"))
        return when(col("error").isNotNull(), "broken").otherwise(header_status)

    def apply(self, parsed_df: DataFrame) -> DataFrame:
        """Set ``error`` on files whose header violates this rule, keeping any existing error."""
        return parsed_df.withColumn("error", coalesce("error", self._problem()))

    def _problem(self) -> Column:
        known_columns = array_intersect("header", _string_array_literal(self.columns))
        in_order = known_columns == array_intersect(
            _string_array_literal(self.columns), "header"
        )
        violations = {
            "unknown_column": when(lit(not self.allow_unknown), self.unknown_columns()),
            "missing_required": array_except(
                _string_array_literal(self.required), "header"
            ),
            "wrong_order": when(lit(self.ordered) & ~in_order, known_columns),
        }
        return coalesce(
            *(
                when(size(names) > 0, concat(lit(f"{kind}: "), array_join(names, ", ")))
                for kind, names in violations.items()
            )
        )


def parse_files(files_df: DataFrame, layout: Layout | MultiTableLayout) -> DataFrame:
    """Add ``header``, ``pieces``, ``record_count`` and ``error``. Bad files never fail the job."""
    if isinstance(layout, MultiTableLayout):
        return files_df.select("*", inline(layout.parse_tables(col("content"))))
    return with_struct_fields(files_df, layout.parse(col("content")))


def file_columns(parsed_df: DataFrame) -> list[str]:
    """Return the file metadata columns, excluding the content and parse results."""
    return columns_except(parsed_df, *_FILE_ONLY_COLUMNS)


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files, with their raw content and their ``error`` as ``reason``."""
    rejected_df = parsed_df.where(col("error") != ABSENT)
    return rejected_df.select(
        *file_columns(parsed_df), "content", col("error").alias("reason")
    )


def clear_valid_file_content(parsed_df: DataFrame) -> DataFrame:
    """Keep ``content`` only for rejected files, to avoid storing valid files twice."""
    return parsed_df.withColumn("content", when(col("error") != ABSENT, col("content")))


def has_large_files(parsed_df: DataFrame) -> bool:
    """Return whether any of the cached or staged files is large enough to cause task skew."""
    return parsed_df.where(col("record_count") > LARGE_FILE_RECORDS).count() > 0


def explode_records(
    parsed_df: DataFrame,
    layout: Layout,
    columns: Sequence[str] | Mapping[str, str],
    share_large_files: bool = False,
) -> DataFrame:
    """Return one row per record for the files that have no ``error``.

    Each row has the file metadata columns, ``record_no`` and the requested ``columns``, selected by
    header name. Pass a mapping to rename them as well. Short records are padded with ''. A value is
    null only if the column is missing from the file's header; column order may vary between files.

    With ``share_large_files``, only the chunks of large files are repartitioned across all tasks.
    This scans ``parsed_df`` twice, so check :func:`has_large_files` first.
    """
    aliases = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    metadata_cols = quote_columns(file_columns(parsed_df))
    positions = array(*(array_position("header", name).cast("int") for name in aliases))

    def explode_chunks(condition: Column) -> DataFrame:
        chunks = posexplode(when(isnull("error") & condition, col("pieces")))
        return parsed_df.select(
            *metadata_cols, positions.alias("_places"), chunks.alias("_no", "_piece")
        )

    def get_cell(index: int) -> Column:
        position = col("_places")[index]
        return when(position > 0, coalesce(get("cells", position - 1), lit("")))

    if share_large_files:
        is_large = col("record_count") > LARGE_FILE_RECORDS
        repartitioned_df = explode_chunks(is_large).repartition(
            get_task_count(parsed_df.sparkSession)
        )
        chunks_df = explode_chunks(~is_large).unionByName(repartitioned_df)
    else:
        chunks_df = explode_chunks(lit(True))
    records = inline(layout.records(col("_piece"), col("_no")))
    cells = [get_cell(index).alias(name) for index, name in enumerate(aliases.values())]
    return chunks_df.select(*metadata_cols, "_places", records).select(
        *metadata_cols, "record_no", *cells
    )


def cast_records(records_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given DDL types. Values that fail to cast become null.

    Adds ``bad_cells``, a map from column name to raw value for each failed cast.
    """
    data_types = {name: DataType.fromDDL(ddl) for name, ddl in column_types.items()}
    bad_cells = [
        when(
            is_invalid_cell(name, dtype),
            struct(lit(name), as_column(name).alias("text")),
        )
        for name, dtype in data_types.items()
    ]
    cast_cols = {name: convert_cell(name, dtype) for name, dtype in data_types.items()}
    bad_cells_map = map_from_entries(array_compact(array(*bad_cells)))
    return records_df.withColumns({**cast_cols, "bad_cells": bad_cells_map})


def parsed_file_struct(
    header: Column,
    chunks: Column,
    record_count: Column,
    error: Column,
    too_wide: Column | None,
) -> Column:
    """Build the parse result struct for a file, applying the checks common to all layouts.

    ``too_wide`` indicates whether any record has more cells than the header. Pass ``None`` to skip
    both that check and the check for duplicate column names.
    """
    shape_error = when(header.isNull(), "header is missing")
    if too_wide is not None:
        shape_error = shape_error.when(
            header != array_distinct(header), "header repeats a name"
        )
        shape_error = shape_error.when(
            too_wide, "a record has more cells than the header"
        )
    return struct(
        header.alias("header"),
        chunks.alias("pieces"),
        record_count.alias("record_count"),
        coalesce(error, shape_error).alias("error"),
    )


def record_struct(record_no: Column, cells: Column) -> Column:
    """Build the struct that a layout returns for each record."""
    return struct(record_no.alias("record_no"), cells.alias("cells"))


def _string_array_literal(names: Sequence[str]) -> Column:
    return lit(list(names)).cast("array<string>")
