"""Align DataFrames to a destination schema, which determines column names and types."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    concat_ws,
    encode,
    isnan,
    lit,
    nullif,
    substring,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loadbay.errors import SchemaMismatchError
from loadbay.functions.columns import as_column, find_ambiguous_names, quoted
from loadbay.functions.times import truncate_to_seconds

MONEY = DecimalType(19, 4)

# Metadata key where Spark stores the declared type of a CHAR/VARCHAR column read as a string.
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def text_field(
    name: str,
    max_length: int | None = None,
    *,
    encoding: str | None = None,
    required: bool = False,
) -> StructField:
    """Define a text column that holds up to ``max_length`` code points.

    If ``encoding`` is set, the column is binary and stores the encoded text.
    """
    constraints = {"max_length": max_length, "encoding": encoding}
    metadata = {key: value for key, value in constraints.items() if value is not None}
    return StructField(
        name, BinaryType() if encoding else StringType(), not required, metadata
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to fit a schema, matching them by exact name.

    Missing nullable columns are filled with null, and text over the length limit is truncated. A
    character that a column's encoding cannot represent fails the job instead of being replaced.

    Raises:
        SchemaMismatchError: If a column is duplicated or unknown, or a required one is missing.
    """
    required = [field.name for field in schema if not field.nullable]
    violations = {
        "repeated columns": find_ambiguous_names(df.columns),
        "unknown columns": [name for name in df.columns if name not in schema.names],
        "missing required columns": [
            name for name in required if name not in df.columns
        ],
    }
    if errors := [
        f"{violation}: {', '.join(names)}"
        for violation, names in violations.items()
        if names
    ]:
        raise SchemaMismatchError("; ".join(errors))
    source_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        [_conform_column(field, source_types.get(field.name)) for field in schema]
    )


def null_violation(schema: StructType) -> Column:
    """Return an error message listing a row's null required columns, or null if there are none."""
    null_columns = [
        when(as_column(f.name).isNull(), f.name) for f in schema if not f.nullable
    ]
    joined_names = nullif(concat_ws(", ", *null_columns), lit(""))
    return concat(lit("null in required columns: "), joined_names)


def sanitize(df: DataFrame) -> DataFrame:
    """Replace NaN with null and truncate timestamps to seconds, for use as SQL literals."""
    sanitized_columns = {}
    for field in df.schema:
        if isinstance(field.dataType, (FloatType, DoubleType)):
            sanitized_columns[field.name] = when(
                ~isnan(as_column(field.name)), as_column(field.name)
            )
        elif isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            sanitized_columns[field.name] = truncate_to_seconds(field.name)
    return df.withColumns(sanitized_columns)


def _conform_column(field: StructField, source_type: DataType | None) -> Column | str:
    max_length = _max_length(field)
    if source_type == field.dataType and max_length is None:
        return quoted(field.name)
    value = lit(None) if source_type is None else as_column(field.name)
    if max_length is not None:
        value = substring(value.cast("string"), 1, max_length)
    if "encoding" in field.metadata:
        value = encode(value.cast("string"), field.metadata["encoding"])
    return value.cast(field.dataType).alias(field.name)


def _max_length(field: StructField) -> int | None:
    type_match = re.fullmatch(
        r"(?:var)?char\((\d+)\)", field.metadata.get(_DECLARED_TYPE_KEY, "")
    )
    return int(type_match[1]) if type_match else field.metadata.get("max_length")
