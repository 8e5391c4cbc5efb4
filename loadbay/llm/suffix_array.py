"""Generalized suffix array and longest common prefix (LCP) array, using DataFrame operations."""

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    expr,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from loadbay.workspace import stage, stage_with_count

_INITIAL_DEPTH = 8
# monotonically_increasing_id stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def build_suffix_array(
    sequences: DataFrame, folder: str, first_depth: int = _INITIAL_DEPTH
) -> DataFrame:
    """Sort all suffixes of the sequences, each a unique ``sequence`` id with integer ``symbols``.

    Returns one row per suffix with its ``sequence``, ``offset``, ``index`` in the sort order,
    ``block`` (a contiguous range of that order that fits in one task) and ``lcp``, the length of
    its longest common prefix with the previous suffix. A suffix sorts before longer suffixes that
    start with it, and ties are broken by sequence. Intermediate results are staged in ``folder``.
    """
    ranked = _rank_by_prefix_doubling(sequences, folder, first_depth)
    return _with_lcp(_sort_and_index(ranked, folder), sequences, folder)


def _rank_by_prefix_doubling(
    sequences: DataFrame, folder: str, depth: int
) -> DataFrame:
    """Compute each suffix's sort key, ``ranks``, and the prefix ``depth`` needed to resolve it.

    The first iteration ranks suffixes by their first ``depth`` symbols. Each later one ranks them
    by the pair of their own rank and the rank ``depth`` symbols ahead, doubling the depth (Manber
    and Myers, 1993). Sequences with no remaining ties are excluded, so later iterations process
    less data.
    """
    window = Window.partitionBy("sequence")
    prefixes = transform(
        "symbols", lambda _, offset: F.slice("symbols", offset + 1, depth)
    )
    # Compute the length before exploding to avoid copying the sequence into every suffix row.
    suffixes = sequences.withColumn("length", size("symbols")).select(
        "sequence",
        "length",
        posexplode(prefixes).alias("offset", "key"),
        array().cast("array<bigint>").alias("ranks"),
        lit(0).alias("depth"),
        lit(True).alias("tied"),
    )
    suffixes = suffixes.withColumn("head", col("key")[0])
    resolved = []
    while True:
        # Sort only distinct keys to avoid skew. Ranks must be ordered but need not be consecutive.
        keys = (
            suffixes.groupBy("key")
            .count()
            .repartitionByRange("key")
            .sortWithinPartitions("key")
        )
        ranked = suffixes.join(
            keys.withColumn("rank", monotonically_increasing_id()), "key"
        )
        ranked = ranked.select(
            "sequence",
            "length",
            "offset",
            "head",
            array("rank", lead("rank", depth, -1).over(window.orderBy("offset"))).alias(
                "key"
            ),
            _update_if_tied(array_append("ranks", col("rank")), "ranks"),
            _update_if_tied(lit(depth), "depth"),
            ((col("count") > 1) & (col("length") - col("offset") > depth)).alias(
                "tied"
            ),
        ).withColumn("goes_on", F.max("tied").over(window))
        ranked, num_ties = stage_with_count(ranked, folder, col("tied"))
        resolved.append(
            ranked.where("NOT goes_on").drop("length", "key", "tied", "goes_on")
        )
        if not num_ties:
            return reduce(DataFrame.union, resolved)
        suffixes, depth = ranked.where("goes_on"), 2 * depth


def _update_if_tied(value: Column, col_name: str) -> Column:
    return when(col("tied"), value).otherwise(col(col_name)).alias(col_name)


def _sort_and_index(ranked: DataFrame, folder: str) -> DataFrame:
    """Sort the suffixes and assign a global index. Only block sizes are collected to the driver."""
    sort_cols = "ranks", "sequence", "offset"
    ordered = (
        ranked.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("ranks")
    )
    ordered = stage(ordered.withColumn("serial", monotonically_increasing_id()), folder)
    ordered = ordered.withColumn("block", shiftright("serial", _ROW_BITS).cast("int"))
    sizes = dict(ordered.groupBy("block").count().collect())
    starts = accumulate(
        (sizes.get(block, 0) for block in range(max(sizes, default=0))), initial=0
    )
    block_start = expr(f"array({', '.join(map(str, starts))})[block]")
    return ordered.withColumn(
        "index", block_start + col("serial") % 2**_ROW_BITS
    ).drop("serial")


def _with_lcp(suffixes: DataFrame, sequences: DataFrame, folder: str) -> DataFrame:
    """Add ``lcp``, comparing symbols only where it cannot be derived from the previous offset.

    If two adjacent suffixes share their first symbol and are still adjacent without it, their LCP
    decreases by one. Computing the remaining, irreducible LCP values takes O(n log n) in total
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    previous = suffixes.select(
        (col("index") + 1).alias("index"),
        "head",
        col("sequence").alias("other"),
        col("offset").alias("other_offset"),
    )
    window = Window.partitionBy("sequence").orderBy("offset")
    alignment = struct("other", (col("other_offset") - col("offset")).alias("shift"))
    irreducible = col("other").isNotNull() & ~lag(alignment).over(window).eqNullSafe(
        alignment
    )
    pairs = suffixes.join(previous, ["index", "head"], "left").withColumn(
        "unknown", irreducible
    )
    pairs = stage(pairs.drop("head"), folder)

    def slice_symbols(offset_col: str) -> Column:
        return F.slice("symbols", col(offset_col) + 1, col("depth"))

    matches = zip_with(
        "own", slice_symbols("other_offset"), lambda a, b: a.eqNullSafe(b)
    )
    prefix_length = array_position(array_append(matches, False), False).cast("int") - 1
    compared = (
        pairs.where(col("unknown"))
        .join(sequences.select("sequence", "symbols"), "sequence")
        .select(*pairs.columns, slice_symbols("offset").alias("own"))
        .join(sequences.select(col("sequence").alias("other"), "symbols"), "other")
        .select(*pairs.columns, (col("offset") + prefix_length).alias("end"))
    )
    remaining_length = last("end", ignorenulls=True).over(window) - col("offset")
    lcp = when(col("other").isNull(), 0).otherwise(remaining_length)
    return compared.unionByName(
        pairs.where(~col("unknown")), allowMissingColumns=True
    ).select("sequence", "offset", "index", "block", lcp.alias("lcp"))
