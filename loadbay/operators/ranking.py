"""Deduplicate and number rows per group without shuffling an entire group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from loadbay.functions.columns import quote_columns
from loadbay.workspace import stage


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row for each key. ``order_by`` should break all ties between distinct rows.

    Spark plans this filter as a partial ``WindowGroupLimit``: each task keeps only its first
    row per key before the shuffle, so a hot key shuffles just one row per task.
    """
    window = Window.partitionBy(*quote_columns(keys)).orderBy(*quote_columns(order_by))
    return (
        df.withColumn("_rank", row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )


def sort_into_partitions(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort rows into range partitions of similar size and add the partition ID as ``_block``.

    Partition IDs follow the sort order. Tied rows may be split across partitions, so even a
    large number of exact duplicates does not end up in a single task.
    """
    order_by = quote_columns(order_by)
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
        .withColumn("_block", spark_partition_id())
    )


def with_group_position(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    staging_dir: str,
) -> DataFrame:
    """Add ``_position``, the row's zero-based index within its group, and ``_group_size``.

    A window over the group would sort it in a single task. Instead, each task sorts and counts its
    own partition, and only the per-partition counts go into a running total. The sorted rows are
    staged in ``staging_dir`` to keep row numbers stable across task retries.
    """
    sorted_df = sort_into_partitions(df, [*group_by, *order_by])
    staged_df = stage(
        sorted_df.withColumn("_serial", monotonically_increasing_id()), staging_dir
    )
    staged_df = staged_df.withColumn("_group", struct(*quote_columns(group_by)))

    group_window = Window.partitionBy("_group")
    preceding_count = F.sum("_rows").over(group_window.orderBy("_block")) - col("_rows")
    offsets = (
        staged_df.groupBy("_group", "_block")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            "_group",
            "_block",
            (preceding_count - col("_first")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("_group_size"),
        )
    )
    position = (col("_serial") + col("_shift")).alias("_position")
    return staged_df.join(offsets, ["_group", "_block"]).select(
        *quote_columns(df.columns), position, "_group_size"
    )
