"""Substitution of ``{{ name }}`` placeholders in strings, arrays and maps."""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    map_contains_key,
    transform,
    transform_values,
    try_element_at,
    when,
)

from loadbay.functions.columns import bind_once
from loadbay.functions.text import replace_matches

PLACEHOLDER_PATTERN = (
    r"\{\{[ \t\n\x0B\f\r]*([A-Za-z_][A-Za-z0-9_]*)[ \t\n\x0B\f\r]*\}\}"
)
_UNSUPPORTED_TAG_PATTERN = r"\{\{.*?\}\}|\{%.*?%\}"

# Rendered in place of a variable that is defined but null.
NULL_TEXT = "None"


def render_argument(template: str, variables: Mapping[str, Any]) -> str:
    """Substitute placeholders in a job argument, such as a path, query or constant.

    Raises:
        ValueError: A tag is unsupported or undefined, and would otherwise leak into the data.
    """

    def resolve(match: re.Match) -> str:
        if match[1] not in variables:
            raise ValueError(
                f"cannot fill {match[0]!r}; known values: {', '.join(sorted(variables))}"
            )
        return str(variables[match[1]])

    return re.sub(
        rf"{PLACEHOLDER_PATTERN}|{_UNSUPPORTED_TAG_PATTERN}",
        resolve,
        template,
        flags=re.DOTALL,
    )


def render(template: Column, variables: Column) -> Column:
    """Substitute placeholders from a map in a single pass. Undefined variables render as ''.

    Values are inserted literally, and anything other than a simple placeholder is left unchanged.
    """

    def substitute(text: Column, context: Column) -> Column:
        def resolve(name: Column) -> Column:
            fallback = when(map_contains_key(context, name), NULL_TEXT).otherwise("")
            return coalesce(try_element_at(context, name), fallback)

        return replace_matches(text, PLACEHOLDER_PATTERN, resolve, group=1)

    def substitute_if_needed(text: Column) -> Column:
        rendered = bind_once(variables, lambda context: substitute(text, context))
        return when(text.contains("{{"), rendered).otherwise(text)

    return bind_once(template, substitute_if_needed)


def render_elements(templates: Column, variables: Column) -> Column:
    """Render every element of an array."""
    return bind_once(
        variables,
        lambda context: transform(templates, lambda text: render(text, context)),
    )


def render_values(templates: Column, variables: Column) -> Column:
    """Render every value of a map, leaving the keys unchanged."""
    return bind_once(
        variables,
        lambda context: transform_values(
            templates, lambda _, text: render(text, context)
        ),
    )
