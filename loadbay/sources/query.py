"""Parameterised SQL sources for copy and export jobs."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, lit, struct

from loadbay import storage
from loadbay.formats.sql_text import as_format_string, replace_parameters
from loadbay.functions.templates import render_argument
from loadbay.workspace import qualify_path


@dataclass(frozen=True)
class Statement:
    """A SQL statement and its bind parameters.

    Attributes:
        text: The SQL text, with ``:name`` or ``%(name)s`` placeholders.
        parameters: Bind values, never interpolated into the SQL. Naive datetimes are UTC.
    """

    text: str
    parameters: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str | os.PathLike, /, **parameters: Any
    ) -> Self:
        """Read the SQL from a file on any storage backend, stripping a trailing semicolon."""
        sql = storage.read_bytes(qualify_path(spark, path)).decode("utf-8-sig")
        return cls(sql.rstrip().removesuffix(";"), parameters)

    def with_parameters(self, **parameters: Any) -> Self:
        """Return a copy with the given parameters added or overridden."""
        return replace(self, parameters={**self.parameters, **parameters})

    def for_run(self, context: Mapping[str, Any]) -> Self:
        """Render run variables, such as ``{{ ds }}``, in the SQL and its string parameters."""
        templates = {
            name: val for name, val in self.parameters.items() if isinstance(val, str)
        }
        rendered = {
            name: render_argument(text, context) for name, text in templates.items()
        }
        return replace(self, text=render_argument(self.text, context)).with_parameters(
            **rendered
        )


@dataclass(frozen=True)
class Query(Statement):
    """A Spark SQL query.

    Attributes:
        tables: DataFrames the SQL can reference as ``{name}``, in addition to catalog tables. Spark
            applies predicate pushdown and column pruning to them.
    """

    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the full query result."""
        args = {
            name: _bind_parameter(spark, value)
            for name, value in self.parameters.items()
        }
        sql = replace_parameters(
            self.text, args, lambda name: f":{name}", spark_sql=True
        )
        sql = as_format_string(sql, self.tables) if self.tables else sql
        return spark.sql(sql, args=args, **self.tables)

    def first_row(self, spark: SparkSession) -> DataFrame:
        """Return exactly one row: a ``found`` flag and the first result row, or nulls if empty.

        For an ordered query, each task keeps only its top row, avoiding a full sort.
        """
        first_df = self.rows(spark).limit(1).agg(first(struct("*")).alias("_row"))
        return first_df.select(col("_row").isNotNull().alias("found"), "_row.*")

    def is_ready(self, spark: SparkSession) -> bool:
        """Run a readiness check: return whether a first row exists and its first column is 1."""
        row = self.rows(spark).first()
        return row is not None and row[0] == 1


def _bind_parameter(spark: SparkSession, value: Any) -> Any:
    """Bind a naive datetime as ``timestamp_ntz``; PySpark would assume the system time zone."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return lit(spark._jvm.java.time.LocalDateTime.parse(value.isoformat()))
    return value
