"""JDBC source and sink for relational database tables, with parallel reads and batched writes."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from loadbay.errors import LoadbayError
from loadbay.formats.sql_text import replace_parameters
from loadbay.operators.reconcile import require_equal_counts
from loadbay.sources.query import Statement
from loadbay.workspace import is_single_process

DEFAULT_BATCH_ROWS = 5000

_DATABASE_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """A relational database accessed over JDBC.

    Attributes:
        url: The JDBC URL.
        options: Credentials and any other Spark JDBC options, such as ``queryTimeout``.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table(self, name: str, batch_rows: int = DEFAULT_BATCH_ROWS) -> "DatabaseTable":
        """Reference an existing table. ``batch_rows`` sets the fetch size and insert batch size."""
        return DatabaseTable(self, name, batch_rows)

    def create_table(
        self,
        name: str,
        schema: StructType,
        if_not_exists: bool = False,
        column_types: str = "",
    ) -> "DatabaseTable":
        """Create an empty table. ``column_types`` (DDL) overrides the dialect's default types."""
        type_options = {"createTableColumnTypes": column_types} if column_types else {}
        options = {**self.options, **type_options}
        empty_df = self.spark.createDataFrame([], schema).limit(0)
        empty_df.write.jdbc(
            self.url, name, "ignore" if if_not_exists else "error", options
        )
        return self.table(name)

    def query(self, sql: str) -> DataFrame:
        """Run a query in the database's SQL dialect. One task reads the result; keep it small."""
        return self.reader().option("query", sql).load()

    @contextmanager
    def selecting(
        self, query: Statement, split_by: str | None = None, connections: int = 8
    ) -> Iterator[DataFrame]:
        """Push a query down to the database and yield the result; see :meth:`DatabaseTable.read`.

        Spark tasks cannot bind parameters, so the query reads their values from a single-row table
        that is dropped when the context exits.
        """
        params_table = f"loadbay_{uuid.uuid4().hex[:16]}"
        params = query.parameters
        sql = replace_parameters(
            query.text, params, lambda name: f'(SELECT "{name}" FROM {params_table})'
        )
        with ExitStack() as cleanup:
            if params:
                self._create_holder(params_table, params)
                cleanup.callback(self.execute, f"DROP TABLE {params_table}")
                placeholders = ", ".join("?" * len(params))
                self.execute(
                    f"INSERT INTO {params_table} VALUES ({placeholders})",
                    list(params.values()),
                )
            yield self.table(f"(\n{sql}\n) selected").read(split_by, connections)

    def execute(
        self, statement: str | Statement, parameters: Sequence[Any] = ()
    ) -> int:
        """Execute and commit a single statement; see :meth:`Transaction.execute`."""
        with self.transaction() as transaction:
            return transaction.execute(statement, parameters)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction that commits on success and rolls back on error."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(jvm, connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def reader(self) -> DataFrameReader:
        """Return a Spark JDBC reader that reads timestamps without time zone conversion."""
        options = {"url": self.url, "preferTimestampNTZ": "true", **self.options}
        return self.spark.read.format("jdbc").options(**options)

    def _create_holder(self, name: str, params: Mapping[str, Any]) -> None:
        """Create a parameter table. Strings and nulls use VARCHAR so they can be compared."""
        params = {
            column: "" if value is None else value for column, value in params.items()
        }
        types = (
            from_arrow_type(pa.scalar(value).type, True) for value in params.values()
        )
        strings = {
            column: value for column, value in params.items() if isinstance(value, str)
        }
        varchars = (
            f"`{key}` VARCHAR({len(text.encode()) + 1})"
            for key, text in strings.items()
        )
        schema = StructType(list(map(StructField, params, types)))
        self.create_table(name, schema, column_types=", ".join(varchars))


@dataclass(frozen=True)
class Transaction:
    """Executes SQL statements with positional (``?``) or named parameters."""

    jvm: Any
    connection: Any

    def execute(
        self, statement: str | Statement, parameters: Sequence[Any] = ()
    ) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._prepared(statement, parameters) as prepared:
            return prepared.executeUpdate()

    def first_row(
        self, query: str | Statement, parameters: Sequence[Any] = ()
    ) -> tuple | None:
        """Return the first result row, or ``None``. Supports numeric and string columns."""
        with self._prepared(query, parameters) as prepared:
            result = prepared.executeQuery()
            num_cols = result.getMetaData().getColumnCount()
            return (
                tuple(map(result.getObject, range(1, num_cols + 1)))
                if result.next()
                else None
            )

    @contextmanager
    def _prepared(
        self, statement: str | Statement, parameters: Sequence[Any]
    ) -> Iterator[Any]:
        if isinstance(statement, Statement):
            named_params, parameters = statement.parameters, []

            def bind_parameter(name: str) -> str:
                parameters.append(named_params[name])
                return "?"

            statement = replace_parameters(statement.text, named_params, bind_parameter)
        with closing(self.connection.prepareStatement(statement)) as prepared:
            for index, value in enumerate(parameters, start=1):
                if isinstance(value, datetime):
                    value = self.jvm.java.sql.Timestamp.valueOf(value.isoformat(" "))
                elif isinstance(value, date):
                    value = self.jvm.java.sql.Date.valueOf(value.isoformat())
                prepared.setObject(index, value)
            yield prepared


@dataclass(frozen=True)
class DatabaseTable:
    """A database table used as the source or target of a load."""

    database: Database
    name: str
    batch_rows: int = DEFAULT_BATCH_ROWS

    @property
    def schema(self) -> StructType:
        """The table schema, as declared in the database."""
        return self.read().schema

    def read(self, split_by: str | None = None, connections: int = 8) -> DataFrame:
        """Read the table, in parallel if ``split_by`` names a numeric partition column.

        The bounds only set the partition stride: out-of-range and null values are still read.
        """
        reader = self.database.reader().options(
            dbtable=self.name, fetchsize=self.batch_rows
        )
        if split_by is not None:
            column = quote_identifier(split_by)
            bounds_sql = (
                f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self.name}"
            )
            lower_bound, upper_bound = self.database.query(bounds_sql).first()
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=int(lower_bound),
                    upperBound=int(upper_bound),
                    numPartitions=connections,
                )
        return reader.load()

    def count(self) -> int:
        """Return the row count, computed in the database."""
        count_sql = f"SELECT SUM(CAST(1 AS DECIMAL(19, 0))) AS total FROM {self.name}"
        return int(self.database.query(count_sql).first()[0] or 0)

    def latest(self, time: str) -> datetime | None:
        """Return the maximum value of a timestamp column, computed in the database."""
        max_sql = f"SELECT MAX({quote_identifier(time)}) AS latest FROM {self.name}"
        return self.database.query(max_sql).first()[0]

    def append(self, rows: DataFrame, verify: bool = False) -> int:
        """Insert rows, matching columns by name, and return the number inserted.

        Each task commits its rows in one transaction, so retrying a task that failed just after
        its commit inserts duplicates. ``verify`` detects this by counting the table before and
        after the write, and raises ``RowCountMismatchError``.
        """
        count_before = self.count() if verify else 0
        observation = Observation()
        options = {"batchsize": str(self.batch_rows), **self.database.options}
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        observed_df.write.jdbc(self.database.url, self.name, "append", options)
        if verify:
            require_equal_counts(
                observation.get["rows"], self.count() - count_before, self.name
            )
        return observation.get["rows"]

    def replace(self, rows: DataFrame, verify: bool = False) -> int:
        """Truncate the table, preserving its definition, then insert the rows."""
        self.database.execute(f"TRUNCATE TABLE {self.name}")
        return self.append(rows, verify)


def quote_identifier(name: str) -> str:
    """Quote a column name as an ANSI SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database that needs no server, port or files.

    It is visible only to this process, so it is intended for running jobs locally.
    """
    if not is_single_process(spark):
        raise LoadbayError(
            "executors cannot see an embedded database; configure a connection"
        )
    jvm = spark._jvm
    url = f"jdbc:derby:memory:loadbay_{uuid.uuid4().hex}"
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        # Spark stores strings in Derby as CLOB, which Derby cannot compare without a cast. To run
        # a filter in Derby, put it in the query's SQL instead; see ``Database.selecting``.
        yield Database(spark, url, {"pushDownPredicate": "false"})
    finally:
        try:
            jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DATABASE_DROPPED_SQLSTATE:
                raise
