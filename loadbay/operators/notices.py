"""Render notice templates using each notice's parameters. This module does not send notices.

A notice has the templates ``subject``, ``body`` and ``attachments`` (an array), plus ``params``,
an array of structs with ``param_name`` and ``param_value``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    inline,
    lit,
    map_entries,
    size,
    struct,
    transform,
    when,
)

from loadbay.functions.columns import build_last_wins_map
from loadbay.functions.templates import render, render_elements, render_values

_MESSAGE_FIELDS = ("subject", "body")


def with_param_values(notices: DataFrame) -> DataFrame:
    """Add ``values``, a map from each parameter name to its last value."""
    param_map = build_last_wins_map(col("params.param_name"), col("params.param_value"))
    return notices.withColumn("values", coalesce(param_map, create_map()))


def render_messages(notices: DataFrame) -> DataFrame:
    """Render ``subject`` and ``body``.

    Notices with parameters get a second pass to resolve placeholders inside parameter values.
    """
    param_map = col("values")

    def render_column(name: str) -> Column:
        first_pass = render(col(name), param_map)
        return when(size("params") > 0, render(first_pass, param_map)).otherwise(
            first_pass
        )

    rendered_columns = {name: render_column(name) for name in _MESSAGE_FIELDS}
    return with_param_values(notices).withColumns(rendered_columns).drop("values")


def render_fields(notices: DataFrame) -> DataFrame:
    """Render attachment names and parameter values in a single pass, returning one row for each.

    Adds ``field`` ('attachments' or 'params'), ``slot`` (the zero-based attachment index or the
    parameter name) and ``rendered``.
    """
    param_map = col("values")
    entries = _entries(
        render_elements(col("attachments"), param_map),
        render_values(param_map, param_map),
    )
    fields_df = with_param_values(notices).select(*notices.columns, inline(entries))
    return fields_df.withColumnRenamed("text", "rendered")


def _entries(attachments: Column, params: Column) -> Column:
    """Combine the attachments array and the params map into a single array of entry structs."""
    attachment_entries = transform(
        attachments, lambda text, index: _entry("attachments", index, text)
    )
    param_entries = transform(
        map_entries(params), lambda p: _entry("params", p["key"], p["value"])
    )
    return concat(coalesce(attachment_entries, array()), param_entries)


def _entry(field: str, slot: Column, text: Column) -> Column:
    return struct(
        lit(field).alias("field"), slot.cast("string").alias("slot"), text.alias("text")
    )
