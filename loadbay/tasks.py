"""Arrow-based helpers for running Python file readers and writers over DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.functions.columns import as_column, quote_columns
from loadbay.workspace import is_single_process

_BATCH_BYTES = 32 * 2**20
_BATCH_ROWS = 10_000


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    inputs: Sequence[str | Column],
    output_ddl: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Call ``func(*inputs)`` for each row and return one row per tuple that it yields.

    The result has the ``keep`` columns, passed through in Arrow format, followed by the columns in
    ``output_ddl``. Output batches are bounded in size, however much a single row expands.
    """
    num_passthrough = len(keep)
    input_cols = [
        as_column(value).alias(f"_input{i}") for i, value in enumerate(inputs)
    ]
    source_df = df.select(*quote_columns(keep), *input_cols)
    added_schema = StructType.fromDDL(output_ddl)
    schema = StructType(source_df.schema.fields[:num_passthrough] + added_schema.fields)
    names = schema.names
    added_types = to_arrow_schema(added_schema).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = to_python_rows(batch.columns[num_passthrough:])
            results = (
                (i, *result) for i, row in enumerate(rows) for result in func(*row)
            )
            for chunk in _iter_bounded_chunks(results):
                row_indices, *columns = _to_arrow_arrays(
                    chunk, [pa.int32(), *added_types]
                )
                passthrough = [
                    column.take(row_indices)
                    for column in batch.columns[:num_passthrough]
                ]
                yield pa.record_batch(passthrough + columns, names=names)

    return source_df.mapInArrow(map_batches, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return one row per yielded tuple."""
    schema = StructType.fromDDL(output_ddl)
    names = schema.names
    types = to_arrow_schema(schema).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_bounded_chunks(func(batches)):
            yield pa.record_batch(_to_arrow_arrays(chunk, types), names=names)

    return df.mapInArrow(map_batches, schema)


def to_python_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    """Convert Arrow columns to row tuples of Python values."""
    return zip(*map(_to_python_values, columns))


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for work Spark cannot estimate, such as reading files by path."""
    cores = spark.sparkContext.defaultParallelism
    if is_single_process(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions for costly per-row work.

    Large inputs already have enough partitions and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() > cores else df.repartition(cores)


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, via NumPy (several times faster) when that is lossless."""
    is_string_or_binary = pa.types.is_string(column.type) or pa.types.is_binary(
        column.type
    )
    if is_string_or_binary or (
        pa.types.is_integer(column.type) and not column.null_count
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _to_arrow_arrays(
    chunk: list[tuple], types: Sequence[pa.DataType]
) -> list[pa.Array]:
    return [
        pa.array(values, dtype)
        for values, dtype in zip(zip(*chunk), types, strict=True)
    ]


def _iter_bounded_chunks(results: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, chunk_bytes = [], 0
    for result in results:
        chunk.append(result)
        chunk_bytes += _estimate_payload_size(result)
        if chunk_bytes >= _BATCH_BYTES or len(chunk) >= _BATCH_ROWS:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _estimate_payload_size(value: object) -> int:
    if isinstance(value, (str, bytes)):
        return len(value)
    return (
        sum(map(_estimate_payload_size, value))
        if isinstance(value, (list, tuple))
        else 8
    )
