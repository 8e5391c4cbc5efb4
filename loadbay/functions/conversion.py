"""Strict casting of string columns to typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, trim, when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

from loadbay.functions.columns import as_column

# Accepted input formats per type. Spark's built-in cast also accepts "1e3", "12." or a bare year.
_TYPE_PATTERNS = (
    (IntegralType, r"\A[+-]?[0-9]+\z"),
    (DecimalType, r"\A[+-]?[0-9]+(\.[0-9]+)?\z"),
    (DateType, r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
)


def convert_cell(cell: str | Column, data_type: DataType) -> Column:
    """Trim and cast a cell, returning null if it is empty, malformed or out of range.

    Decimals are rounded half away from zero. For ``StringType``, the cell is returned unchanged.
    """
    if isinstance(data_type, StringType):
        return as_column(cell)
    trimmed = trim(as_column(cell))
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return when(trimmed.rlike(pattern), trimmed.try_cast(data_type))
    return trimmed.try_cast(data_type)


def is_invalid_cell(cell: str | Column, data_type: DataType) -> Column:
    """Return whether a cell has a non-blank value that :func:`convert_cell` cannot cast."""
    has_text = coalesce(trim(as_column(cell)) != "", lit(False))
    return has_text & convert_cell(cell, data_type).isNull()
