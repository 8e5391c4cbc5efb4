"""Iterative resolution of successor chains, such as reissued account numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from loadbay.functions.columns import as_column
from loadbay.operators.skew import prefilter_by_keys, skew_join
from loadbay.workspace import new_folder, scratch_folder, stage, stage_with_count


def resolve_chains(links: DataFrame, key: str, successor: str) -> DataFrame:
    """Resolve each key to the final key in its successor chain.

    ``links`` has one row per non-null key. The result has the key, ``outcome``, ``final_key`` and
    ``hops``. The outcome is 'current' if the final key has no successor, 'unknown' if it has no
    row, and 'loop' (with null ``final_key`` and ``hops``) if the chain enters a cycle.

    Uses pointer jumping, which doubles the length of each unresolved path per iteration, so a
    chain of a million keys takes twenty iterations. Every terminating path contains a key that
    resolves in the next iteration, so if an iteration makes no progress, only cycles remain.
    """
    with scratch_folder(links.sparkSession, "walks") as scratch:
        return stage(
            _traverse_links(links, key, successor, scratch),
            new_folder(links.sparkSession, "chains"),
        )


def _traverse_links(
    links: DataFrame, key: str, successor: str, folder: str
) -> DataFrame:
    is_unresolved = col("outcome").isNull()
    key_col = as_column(key)
    successor_col = as_column(successor)
    first_hop = links.select(
        key_col.alias("start"),
        coalesce(successor_col, key_col).alias("reached"),
        successor_col.isNotNull().cast("bigint").alias("hops"),
        when(successor_col.isNull(), "current").alias("outcome"),
    )
    paths, unresolved_count = stage_with_count(first_hop, folder, is_unresolved)
    resolved = paths.where(~is_unresolved)
    while unresolved_count:
        unresolved = paths.where(is_unresolved)
        previous_count = unresolved_count
        extended = _pointer_jump(unresolved, unresolved.unionByName(resolved))
        paths, unresolved_count = stage_with_count(extended, folder, is_unresolved)
        resolved = resolved.unionByName(paths.where(~is_unresolved))
        if unresolved_count == previous_count:
            break

    cycles = paths.where(is_unresolved).select("start", lit("loop").alias("outcome"))
    return resolved.unionByName(cycles, allowMissingColumns=True).select(
        col("start").alias(key), "outcome", col("reached").alias("final_key"), "hops"
    )


def _pointer_jump(unresolved: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its ``reached`` key."""
    next_paths = all_paths.select(
        col("start").alias("reached"),
        struct("reached", "hops", "outcome").alias("onward"),
    )
    candidates = prefilter_by_keys(next_paths, unresolved.select("reached"))
    return skew_join(unresolved, candidates, ["reached"]).select(
        "start",
        coalesce("onward.reached", "reached").alias("reached"),
        (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        when(isnull("onward"), "unknown")
        .otherwise(col("onward.outcome"))
        .alias("outcome"),
    )
