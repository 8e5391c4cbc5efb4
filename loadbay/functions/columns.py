"""Helpers for handling column names, evaluating expensive expressions once, and building maps."""

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    element_at,
    inline_outer,
    map_from_arrays,
    reverse,
    transform,
)


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def as_column(col: str | Column) -> Column:
    """Convert a literal column name to a Column. Column inputs are returned unchanged."""
    return F.col(quoted(col)) if isinstance(col, str) else col


def quote_columns(cols: Iterable[str | Column]) -> list[str | Column]:
    """Quote column names for ``select``, ``groupBy`` or ``orderBy``, leaving Columns unchanged."""
    return [quoted(col) if isinstance(col, str) else col for col in cols]


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names of ``df`` that are not in ``excluded``."""
    return [name for name in df.columns if name not in excluded]


def find_ambiguous_names(names: Iterable[str]) -> list[str]:
    """Return the names that collide under Spark's case-insensitive column resolution."""
    names = list(names)
    counts = Counter(name.lower() for name in names)
    return sorted({name for name in names if counts[name.lower()] > 1})


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once per row however often it is referenced.

    Spark does not eliminate common subexpressions in higher-order function lambdas, so an
    expression used inside a lambda would otherwise be recomputed for every array element.
    """
    return transform(array(expr), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct once per row.

    Uses a generator because, unlike a projection, it is not inlined into downstream filters.
    """
    return df.select("*", inline_outer(array(struct_col)))


def build_last_wins_map(keys: Column, values: Column) -> Column:
    """Build a map from parallel arrays, keeping the last value per key and dropping null keys."""

    def build_map(reversed_keys: Column, all_values: Column) -> Column:
        def get_last_value(key: Column) -> Column:
            return element_at(
                all_values, -array_position(reversed_keys, key).cast("int")
            )

        distinct_keys = array_distinct(array_compact(reversed_keys))
        return map_from_arrays(distinct_keys, transform(distinct_keys, get_last_value))

    return bind_once(
        reverse(keys), lambda k: bind_once(values, lambda v: build_map(k, v))
    )
