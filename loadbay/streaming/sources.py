"""Streaming sources and backfill support."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadbay.functions.columns import as_column
from loadbay.functions.times import at

DEFAULT_BATCH_BYTES = 256 * 2**30


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    **options: str | bool,
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    # By default, Spark ignores files more than a week older than the newest file.
    read_options = {
        "maxBytesPerTrigger": batch_bytes,
        "maxFileAge": "36500d",
        **options,
    }
    return spark.readStream.schema(schema).options(**read_options).parquet(input_dir)


def run_backfill(
    df: DataFrame,
    arrival_col: str,
    cutoffs: Sequence[datetime],
    input_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Backfill a streaming job by replaying a table in arrival-time order.

    Rows are appended to ``input_dir`` in batches: one per cutoff, then one for the remaining rows.
    After each write, ``start_query`` is called with the stream and must run the job until it has
    caught up. Every batch after the first therefore restarts the job from its checkpoint.
    """
    arrival_time = as_column(arrival_col)
    remaining_df = df
    for cutoff in [*sorted(cutoffs), None]:
        batch_df = (
            remaining_df
            if cutoff is None
            else remaining_df.where(arrival_time <= at(cutoff))
        )
        batch_df.write.parquet(input_dir, mode="append")
        start_query(
            read_parquet_stream(df.sparkSession, input_dir, df.schema)
        ).awaitTermination()
        if cutoff is not None:
            remaining_df = df.where(arrival_time.isNull() | (arrival_time > at(cutoff)))
