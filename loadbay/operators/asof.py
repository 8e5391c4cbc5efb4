"""As-of (point-in-time) lookup of the version valid at each source row's timestamp."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    get,
    last,
    lead,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    spark_partition_id,
    split,
    when,
)
from pyspark.sql.types import ArrayType

from loadbay.functions.columns import as_column, quote_columns
from loadbay.operators.lookup import Lookup
from loadbay.operators.ranking import first_per_key
from loadbay.operators.skew import (
    is_broadcastable,
    build_oversized_key_predicate,
    shuffle_partition_count,
)
from loadbay.workspace import stage


@dataclass(frozen=True, kw_only=True)
class AsOfLookup(Lookup):
    """Match the lookup row with equal keys and the latest ``valid_from`` at or before ``as_of``.

    A join would pair every source row with every version of its key. Instead, both sides are
    unioned into one sorted timeline per key, and versions are forward-filled onto the source rows.
    Hot keys are split into time slices that are processed by separate tasks.

    Attributes:
        as_of: The source timestamp column. Nulls never match.
        valid_from: The lookup column with each version's start time. Nulls never match.
        order_by: Tie-breaker for versions with equal ``valid_from``; the first is used.
        rows_per_slice: Approximate maximum rows per slice. Larger timelines are split.
    """

    as_of: str | Column
    valid_from: str
    rows_per_slice: int = 10_000_000

    def prepared(self, folder: str) -> Lookup:
        return replace(self, rows=stage(self._candidates(), folder))

    def _attach_match(self, source: DataFrame) -> DataFrame:
        keys = self._source_keys
        valid_from = as_column(self.valid_from)
        candidates = self._candidates().where(valid_from.isNotNull())
        versions = first_per_key(
            candidates, [*self._lookup_keys, valid_from], self.order_by
        ).select(*self._renamed_keys, valid_from.alias("_time"), self._match)
        probes = source.withColumn("_time", as_column(self.as_of))
        if is_broadcastable(probes) and is_broadcastable(versions):
            partition_keys = keys
        else:
            version_starts = candidates.select(
                *self._renamed_keys, valid_from.alias("_time")
            )
            events = probes.select(quote_columns(version_starts.columns)).unionByName(
                version_starts
            )
            probes, versions = _split_hot_keys_by_time(
                probes, versions, events, keys, self.rows_per_slice
            )
            partition_keys = [*keys, "_slice"]

        timeline = probes.withColumn("_is_probe", lit(True)).unionByName(
            versions.withColumn("_is_probe", lit(False)), allowMissingColumns=True
        )
        window = (
            Window.partitionBy(*quote_columns(partition_keys))
            .orderBy(col("_time").asc_nulls_first(), "_is_probe")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        latest_match = last("_match", ignorenulls=True).over(window)
        return timeline.withColumn("_match", latest_match).where("_is_probe")


def _split_hot_keys_by_time(
    probes: DataFrame,
    versions: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    max_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_slice`` to both sides so that each slice has every version its probes can match.

    ``events`` holds the keys and timestamps of both sides. Slice boundaries are time quantiles of
    the hot keys. A version goes to the first slice covering its timestamp. A probe may go to any
    slice covering its timestamp, which also spreads probes with identical or null timestamps.
    """
    is_hot, hot_row_count = build_oversized_key_predicate(events, keys, max_rows)
    last_slice = max(
        shuffle_partition_count(probes.sparkSession), hot_row_count // max_rows
    )
    bounds = _time_quantiles(events.where(is_hot), last_slice)
    time = col("_time")

    lower_slice = _bisect_count(bounds, last_slice, lambda bound: bound < time)
    upper_slice = _bisect_count(
        bounds, last_slice, lambda bound: bound <= coalesce(time, bound)
    )
    salted_slice = lower_slice + spark_partition_id() % (upper_slice - lower_slice + 1)
    probes = probes.withColumn("_slice", when(is_hot, salted_slice).otherwise(0))
    versions = versions.withColumn("_slice", when(is_hot, lower_slice).otherwise(0))
    return probes, versions.unionByName(
        _carry_forward(versions.where(is_hot), keys, last_slice)
    )


def _carry_forward(
    versions: DataFrame, keys: Sequence[str], last_slice: int
) -> DataFrame:
    """Copy each slice's latest version into later slices, through the next that has a version."""
    latest_versions = first_per_key(versions, [*keys, "_slice"], [col("_time").desc()])
    window = Window.partitionBy(*quote_columns(keys)).orderBy("_slice")
    return (
        latest_versions.withColumn(
            "_until", lead("_slice", default=last_slice).over(window)
        )
        .where(col("_slice") < col("_until"))
        .withColumn("_slice", explode(sequence(col("_slice") + 1, "_until")))
        .drop("_until")
    )


def _time_quantiles(events: DataFrame, count: int) -> Column:
    """Return ``count`` evenly spaced quantiles of ``_time`` as a constant, sorted array."""
    probabilities = expr(
        f"array({', '.join(f'{(n + 1) / (count + 1)}D' for n in range(count))})"
    )
    quantiles = percentile_approx("_time", probabilities, max(10_000, 4 * count))
    serialized = events.agg(array_join(quantiles.cast("array<string>"), ",")).first()[0]
    bounds = split(lit(serialized).cast("string"), ",")
    return sort_array(bounds.cast(ArrayType(events.schema["_time"].dataType)))


def _bisect_count(
    bounds: Column, size: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading elements of a sorted array that satisfy ``predicate``, by binary search."""
    strides = lit([2**power for power in reversed(range(size.bit_length()))])
    return aggregate(
        strides,
        lit(0),
        lambda n, stride: when(
            predicate(get(bounds, n + stride - 1)), n + stride
        ).otherwise(n),
    )
