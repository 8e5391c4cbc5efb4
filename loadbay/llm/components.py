"""Distributed connected components, implemented with DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from loadbay.operators.skew import skew_join
from loadbay.workspace import stage_with_metrics

_ROWS_PER_FILE = 200_000


def compact(df: DataFrame, estimated_rows: int | None) -> DataFrame:
    """Coalesce based on ``estimated_rows`` to avoid writing one small file per shuffle partition."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if estimated_rows is None
        else df.coalesce(max(parallelism, estimated_rows // _ROWS_PER_FILE))
    )


def connected_components(
    pairs_df: DataFrame, staging_dir: str, estimated_edges: int | None = None
) -> DataFrame:
    """Return ``id`` and ``component_id`` for every node except the smallest in each component.

    ``pairs_df`` is an edge list with integer columns ``left`` and ``right``; ``component_id`` is
    the smallest reachable node. In each iteration, every node takes its smallest neighbour as its
    parent, edges to parents are shortcut to grandparents, and all other edges move to the parents
    of their endpoints (based on Liu and Tarjan, 2019). The edge count never grows, and path lengths
    halve until only star graphs remain. Each iteration is checkpointed to ``staging_dir``, so
    losing an executor only reruns its own tasks. ``estimated_edges`` is the approximate edge
    count, if known.
    """
    updated_df = pairs_df.select("left", "right", lit(True).alias("changed"))
    while True:
        edges_df = compact(_distinct_edges(updated_df), estimated_edges)
        edges_df, metrics = stage_with_metrics(
            edges_df, staging_dir, size=count("*"), moves=count_if("changed")
        )
        estimated_edges = metrics["size"]
        if not metrics["moves"]:
            return edges_df.select(
                col("high").alias("id"), col("low").alias("component_id")
            )
        parents_df = edges_df.groupBy("high").agg(F.min("low").alias("parent"))
        joined_df = skew_join(edges_df, parents_df, ["high"], "inner")
        joined_df = skew_join(joined_df, parents_df.toDF("low", "low_parent"), ["low"])
        is_parent_edge = col("low") == col("parent")
        updated_df = joined_df.select(
            when(is_parent_edge, col("high")).otherwise(col("parent")).alias("left"),
            coalesce("low_parent", "low").alias("right"),
            (~is_parent_edge | col("low_parent").isNotNull()).alias("changed"),
        )


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = greatest("left", "right").alias("high"), least("left", "right").alias(
        "low"
    )
    no_self_loops_df = edges_df.where(col("left") != col("right"))
    return no_self_loops_df.groupBy(*endpoints).agg(F.max("changed").alias("changed"))
