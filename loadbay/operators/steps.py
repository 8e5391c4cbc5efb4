"""Ordered row-level transformation steps: rename, set a constant, compute, filter and drop.

Each step receives the output of the previous one. No step shuffles, so a chain runs in the same
stage as the read and also supports streaming DataFrames.
"""

import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Any, get_args

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loadbay.errors import SchemaMismatchError
from loadbay.functions.columns import find_ambiguous_names
from loadbay.functions.templates import render_argument
from loadbay.tasks import to_python_rows

_COLUMN_TYPES = {
    str: "string",
    bytes: "binary",
    bool: "boolean",
    int: "bigint",
    float: "double",
    date: "date",
    datetime: "timestamp_ntz",
}


@dataclass(frozen=True)
class RowFunction:
    """A Python UDF that takes a whole row as a dict and returns a single value.

    Rows are transferred in Arrow batches. Column expressions are much faster and allow column
    pruning, so use this only for logic that Spark's built-in functions cannot express.

    If ``result_type`` (DDL) is omitted, the type is inferred from the function's return annotation
    and defaults to string. Returning any other type fails the job.
    """

    function: Callable[[dict[str, Any]], Any]
    result_type: str | None = None

    def column(self) -> Column:
        """Return a column expression that applies the function to each row."""
        function = self.function
        ddl = self.result_type or _infer_return_type(self.function)
        data_type = DataType.fromDDL(ddl)
        arrow_type = to_arrow_type(data_type)

        def evaluate_batch(batch: pa.Array) -> pa.Array:
            names = [field.name for field in batch.type]
            results = [
                function(dict(zip(names, row)))
                for row in to_python_rows(batch.flatten())
            ]
            if ddl == "string" and (
                invalid_types := set(map(type, results)) - {str, type(None)}
            ):
                raise TypeError(
                    f"a row function returned {invalid_types.pop().__name__} instead of text; annotate "
                    "its result, or wrap it in a RowFunction with a result_type"
                )
            return pa.array(results, arrow_type)

        # Mark the UDF non-deterministic so it runs once per row, after all preceding filters.
        return arrow_udf(evaluate_batch, data_type).asNondeterministic()(struct("*"))


@dataclass(frozen=True)
class Rename:
    """Rename a column, preserving its position. A no-op if no column name matches exactly."""

    name: str
    new_name: str

    def apply(self, df: DataFrame) -> DataFrame:
        names = [self.new_name if name == self.name else name for name in df.columns]
        if self.name in df.columns and self.new_name in find_ambiguous_names(names):
            raise SchemaMismatchError(
                f"cannot rename {self.name}: column {self.new_name} exists"
            )
        return df.toDF(*names)


@dataclass(frozen=True)
class Constant:
    """Set a column to a literal value. Strings are never parsed as expressions."""

    name: str
    value: Any

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.name, lit(self.value))


@dataclass(frozen=True)
class Compute:
    """Overwrite an existing column with a computed value, or append it as a new column."""

    name: str
    value: Column | RowFunction

    def apply(self, df: DataFrame) -> DataFrame:
        value = (
            self.value.column() if isinstance(self.value, RowFunction) else self.value
        )
        return df.withColumn(self.name, value)


@dataclass(frozen=True)
class Filter:
    """Keep rows that satisfy a column condition or Python predicate. ``name`` is only a label."""

    name: str
    condition: Column | Callable[[dict[str, Any]], Any]

    def apply(self, df: DataFrame) -> DataFrame:
        condition = self.condition
        if isinstance(condition, Column):
            return df.where(condition)
        return df.where(
            RowFunction(lambda row: bool(condition(row)), "boolean").column()
        )


@dataclass(frozen=True)
class Drop:
    """Drop columns that only earlier steps needed."""

    names: Sequence[str]

    def apply(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.names)


Step = Rename | Constant | Compute | Filter | Drop


def apply_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the steps in order."""
    _validate_step_types(steps)
    for step in steps:
        df = step.apply(df)
    return df


def steps_from_mapping(transformations: Mapping[str, Any]) -> list[Step]:
    """Parse steps from the shorthand mapping used in configuration.

    ``"RENAME:old"`` maps to the new name and ``"FILTER:label"`` to a condition. Any other key is
    a column name, mapped to an expression, a :class:`RowFunction`, a callable or a constant.
    """
    return [_step_from_entry(key, value) for key, value in transformations.items()]


def with_templated_steps(
    steps: Sequence[Step], templated_steps: Sequence[Step], context: Mapping[str, Any]
) -> list[Step]:
    """Render the ``{{ name }}`` placeholders in templated steps and merge them into ``steps``.

    A templated step replaces the last step that sets the same column (or renames the same column,
    or has the same filter label). The rest are appended.

    Raises:
        ValueError: A step has a template tag that cannot be resolved from ``context``.
    """
    _validate_step_types([*steps, *templated_steps])
    merged = list(steps)
    index_by_key = {_step_key(step): index for index, step in enumerate(steps)}
    for step in templated_steps:
        if _step_key(step) in index_by_key:
            merged[index_by_key[_step_key(step)]] = _render_step(step, context)
        else:
            merged.append(_render_step(step, context))
    return merged


def _step_from_entry(key: str, value: Any) -> Step:
    match key.split(":", 1):
        case ["RENAME", name]:
            return Rename(name, value)
        case ["FILTER", label]:
            return Filter(label, value)
        case [kind, _]:
            raise ValueError(f"unknown step kind {kind!r} in {key!r}")
    if isinstance(value, (Column, RowFunction)):
        return Compute(key, value)
    return Compute(key, RowFunction(value)) if callable(value) else Constant(key, value)


def _infer_return_type(function: Callable) -> str:
    annotation = inspect.signature(function, eval_str=True).return_annotation
    if annotation is inspect.Signature.empty:
        return "string"
    py_type, *extra_types = {*(get_args(annotation) or [annotation])} - {
        type(None)
    } or [None]
    if (
        extra_types
        or py_type not in _COLUMN_TYPES
        or annotation not in (py_type, py_type | None)
    ):
        raise TypeError(
            f"{annotation} names no column type; give the RowFunction a result_type"
        )
    return _COLUMN_TYPES[py_type]


def _validate_step_types(steps: Sequence[Step]) -> None:
    for step in steps:
        if not isinstance(step, Step):
            raise ValueError(f"unknown step kind: {step!r}")


def _step_key(step: Step) -> tuple:
    """Return a step's merge key. Constant and Compute steps on the same column share a key."""
    if isinstance(step, Drop):
        return Drop, *step.names
    return (Compute if isinstance(step, Constant) else type(step)), step.name


def _render_step(step: Step, context: Mapping[str, Any]) -> Step:
    if isinstance(step, Rename):
        return replace(step, new_name=render_argument(step.new_name, context))
    if isinstance(step, Constant) and isinstance(step.value, str):
        return replace(step, value=render_argument(step.value, context))
    return step
