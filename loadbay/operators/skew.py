"""Skew-aware joins and writes, for data where a few keys account for most rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from loadbay.functions.columns import as_column, columns_except, quote_columns

# Fraction of all rows at which a key counts as hot. There are at most 1 / HOT_SHARE hot keys.
HOT_SHARE = 0.005

_SALTED_JOINS = ("inner", "left", "left_semi", "left_anti")
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_FILTER_WORDS = 2**20
# Approximate per-row overhead of a broadcast hash table, in bytes.
_ROW_OVERHEAD = 64


def is_broadcastable(rows: DataFrame) -> bool:
    """Tell whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def is_broadcastable_by_count(rows: DataFrame, row_count: int) -> bool:
    """Like :func:`is_broadcastable`, but also use a row count: Spark's estimate ignores filters."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return row_count * (
        _ROW_OVERHEAD + rows._jdf.schema().defaultSize()
    ) <= threshold or is_broadcastable(rows)


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, over which each hot key is spread."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that matches the hot keys of ``rows`` on either side of a join.

    Scans the key columns once with a fixed-size sketch per task. There are no false negatives.
    False positives add a little work but do not affect results.

    Equal values of different types hash differently, so the predicate casts keys to their types
    in ``rows``. Those types must be wide enough for every side of the join.
    """
    key_hash = _key_hash(rows, keys)
    sketch = rows.select(key_hash.alias("key_hash")).stat.freqItems(
        ["key_hash"], HOT_SHARE
    )
    return key_hash.isin(sketch.first()[0])


def build_oversized_key_predicate(
    rows: DataFrame, keys: Sequence[str], most_rows: int
) -> tuple[Column, int]:
    """Like :func:`build_hot_key_predicate`, but also match keys with more than ``most_rows`` rows.

    Window functions need this because AQE splits skewed partitions only for joins. Counts are
    exact, and one is collected per oversized key. Also returns the total row count of those keys.
    """
    key_hash = _key_hash(rows, keys)
    threshold = max(min(most_rows, HOT_SHARE * rows.count()), 1)
    key_counts = dict(
        rows.groupBy(key_hash).count().where(col("count") > threshold).collect()
    )
    return key_hash.isin(list(key_counts)), sum(key_counts.values())


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join a possibly skewed ``left`` with a ``right`` that has few rows per key.

    If either side is broadcastable, a regular join cannot overload a task. Otherwise hot keys,
    including null, are salted: their left rows are spread over all tasks and their right rows are
    replicated to each. The salt is the input partition ID. Unlike a random number, it is stable
    across task retries, and unlike a hash, it also separates exact duplicates.

    Returns the left columns, followed by the non-key right columns for inner and left joins.
    """
    if how not in _SALTED_JOINS:
        raise ValueError(f"how must be one of {', '.join(_SALTED_JOINS)}, not {how!r}")
    on = list(on)
    right_columns = columns_except(right, *on) if how in ("inner", "left") else []
    output_columns = quote_columns(left.columns + right_columns)
    if is_broadcastable(right) or is_broadcastable(left):
        return left.join(right, on, how).select(output_columns)

    widened_keys = left.select(quote_columns(on)).union(
        right.select(quote_columns(on)).limit(0)
    )
    is_hot = build_hot_key_predicate(widened_keys, on)
    num_salts = shuffle_partition_count(left.sparkSession)
    left_salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    right_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return (
        left.withColumn("_salt", left_salt)
        .join(right.withColumn("_salt", explode(right_salts)), [*on, "_salt"], how)
        .select(output_columns)
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large table with ``keys`` to drop unmatched rows ahead of a join.

    The keys are broadcast, so the large table is scanned but little of it is shuffled. Returns
    ``rows`` unchanged if it is already broadcastable or the keys are too large to broadcast.
    """
    if is_broadcastable(rows) or not is_broadcastable(keys):
        return rows
    return rows.join(keys.distinct(), keys.columns, "left_semi").select(
        quote_columns(rows.columns)
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches.

    Only a Bloom filter of the keys is broadcast, so ``rows`` is not shuffled. The false positive
    rate is about 1 in 70 per million keys.
    """
    key_hash = _key_hash(rows, keys.columns)
    word_index = pmod(shiftright(key_hash, 6), _FILTER_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    columns = quote_columns(rows.columns)
    return joined.where(might_match).select(columns), joined.where(~might_match).select(
        columns
    )


def rebalance_for_write(rows: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns in ``folders`` to write few files per partition.

    The rebalance hint splits skewed partitions and coalesces small ones. It would coalesce a small
    input into one task that writes every file sequentially, so those are repartitioned instead.
    """
    if is_broadcastable(rows):
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *folders
        )
    return rows.hint("rebalance", *folders)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    return xxhash64(*(as_column(key).cast(rows.schema[key].dataType) for key in keys))
