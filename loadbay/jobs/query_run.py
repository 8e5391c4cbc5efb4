"""Run caller-supplied SQL in a named database and store the result."""

import json
import logging
import uuid
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from loadbay import storage
from loadbay.errors import QueryFailedError
from loadbay.sources.query import Query
from loadbay.workspace import qualify_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QueryExecution:
    """The outcome of a query execution. ``status`` is 'SUCCEEDED' or 'FAILED'."""

    execution_id: str
    status: str
    result_path: str
    error: str | None = None


def run_query(
    spark: SparkSession, query: Query, database: str, output_location: str
) -> QueryExecution:
    """Run a query with ``database`` as the current database, and write its result as Parquet.

    The result is written to ``<output_location>/<execution id>``, with the final status next to it
    in ``<execution id>.json``. The query runs in an isolated session, so it neither changes the
    caller's current database nor sees the caller's temporary views.

    Raises:
        QueryFailedError: The query failed. Its status is still recorded.
    """
    execution_id = str(uuid.uuid4())
    result_path = f"{qualify_path(spark, output_location)}/{execution_id}"
    session = _create_isolated_session(spark)
    try:
        session.catalog.setCurrentDatabase(database)
        query.rows(session).write.parquet(result_path)
    except (PySparkException, Py4JJavaError) as error:
        _record_execution(
            QueryExecution(execution_id, "FAILED", result_path, str(error))
        )
        raise QueryFailedError(f"execution {execution_id} failed") from error
    return _record_execution(QueryExecution(execution_id, "SUCCEEDED", result_path))


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same catalog and configuration but separate session state."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _record_execution(execution: QueryExecution) -> QueryExecution:
    storage.write_bytes(
        f"{execution.result_path}.json", json.dumps(asdict(execution)).encode()
    )
    log.info("execution %s ended as %s", execution.execution_id, execution.status)
    return execution
