"""Substitute placeholders in SQL text, skipping literals, quoted identifiers and comments."""

import re
from collections.abc import Callable, Collection

_COMMENTS = r"--[^\n]*|/\*.*?\*/"
_STANDARD_QUOTES = r"""'[^']*'|"[^"]*\""""
_SPARK_QUOTES = r"""\b[rR]'[^']*'|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_PARAMETER_PATTERN = r"%\((\w+)\)s|(?<![:\w]):(\w+)"
_TABLE_PATTERN = r"\{(\w+)\}"


def replace_parameters(
    sql: str,
    names: Collection[str],
    replacer: Callable[[str], str],
    spark_sql: bool = False,
) -> str:
    """Replace each ``:name`` and ``%(name)s`` for ``names`` with ``replacer(name)``, in order."""
    return _replace(sql, _PARAMETER_PATTERN, names, replacer, spark_sql)


def as_format_string(sql: str, tables: Collection[str]) -> str:
    """Escape braces in Spark SQL by doubling them, except in placeholders for ``tables``."""
    marked_sql = _replace(
        sql, _TABLE_PATTERN, tables, lambda name: f"\0{name}\0", spark_sql=True
    )
    return re.sub(
        "\0(\\w+)\0", r"{\1}", marked_sql.replace("{", "{{").replace("}", "}}")
    )


def _replace(
    sql: str,
    pattern: str,
    names: Collection[str],
    replacer: Callable[[str], str],
    spark_sql: bool,
) -> str:
    def replace_match(match: re.Match) -> str:
        name = match.lastindex and match[match.lastindex]
        return replacer(name) if name in names else match[0]

    quote_pattern = _SPARK_QUOTES if spark_sql else _STANDARD_QUOTES
    return re.sub(
        f"{quote_pattern}|{_COMMENTS}|{pattern}", replace_match, sql, flags=re.DOTALL
    )
