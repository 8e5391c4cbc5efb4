"""Look up the first range that contains a value, among any number of overlapping ranges."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    inline,
    lit,
    struct,
    transform,
    when,
)

from loadbay.functions.columns import as_column, quote_columns
from loadbay.operators.lookup import ConditionalLookup
from loadbay.operators.ranking import first_per_key, with_group_position
from loadbay.operators.skew import skew_join
from loadbay.workspace import new_folder

_BLOCK_KEY_COLUMNS = ["_key", "_size", "_number"]


@dataclass(frozen=True, kw_only=True)
class RangeLookup(ConditionalLookup):
    """Match the first lookup row with the same join key and ``low <= value < high``.

    A hot key's values are never cross-joined with its ranges. Instead, values and bounds are
    indexed in sort order, and each range is split into aligned power-of-two blocks of indexes, as
    in a segment tree. Each block keeps its first range, and a value probes one block of each size.

    Attributes:
        value: The source column. Null values never match.
        low: The lookup column with the inclusive lower bound. Null means unbounded.
        high: The lookup column with the exclusive upper bound. Null means unbounded.
    """

    value: str
    low: str
    high: str
    probe: Sequence[str] = field(init=False)
    where: Callable[[Column], Column] = field(init=False, repr=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "probe", [self.value])
        object.__setattr__(self, "where", self._holds_value)

    def _holds_value(self, candidate: Column) -> Column:
        value = as_column(self.value)
        low = candidate[self.low]
        high = candidate[self.high]
        is_in_range = (low.isNull() | (low <= value)) & (high.isNull() | (value < high))
        return value.isNotNull() & is_in_range

    def _match_probes(self, probes: DataFrame, candidates: DataFrame) -> DataFrame:
        keys = self._source_keys
        point_keys = [*self._source_keys, "_point"]
        ranges = candidates.select(*self._renamed_keys, struct("*").alias("_row"))
        probe_values = probes.select(
            "_probe", *quote_columns(keys), as_column(self.value).alias("_point")
        )
        bounds = explode(array(col("_row")[self.low], col("_row")[self.high]))
        points = probe_values.drop("_probe").union(
            ranges.select(*quote_columns(keys), bounds)
        )
        points = points.dropna().distinct()
        indexed_points = with_group_position(
            points, keys, ["_point"], new_folder(probes.sparkSession, "ranges")
        )

        def with_bound_index(
            df: DataFrame, bound_column: str, output_column: str, default_index: int
        ) -> DataFrame:
            df = df.withColumn("_point", col("_row")[bound_column])
            index = coalesce("_position", lit(default_index))
            return skew_join(
                df, indexed_points.drop("_group_size"), point_keys
            ).withColumn(output_column, index)

        tree_height = (
            indexed_points.agg(F.max("_group_size")).first()[0] or 0
        ).bit_length()
        block_sizes = lit([2**level for level in range(tree_height + 1)]).cast(
            "array<bigint>"
        )
        ranges = with_bound_index(ranges, self.low, "_first", 0).drop("_position")
        ranges = with_bound_index(ranges, self.high, "_after", 2**tree_height)
        range_blocks = ranges.select(
            struct(*quote_columns(keys)).alias("_key"),
            _covering_blocks(block_sizes),
            "_row.*",
        )
        first_per_block = first_per_key(range_blocks, _BLOCK_KEY_COLUMNS, self.order_by)
        first_per_block = first_per_block.select(
            *_BLOCK_KEY_COLUMNS, struct("*").alias("_row")
        )

        probe_blocks = (
            probe_values.join(indexed_points, point_keys)
            .withColumn("_size", explode(block_sizes))
            .withColumns(
                {
                    "_key": struct(*quote_columns(keys)),
                    "_number": expr("_position DIV _size"),
                }
            )
        )
        matched_df = skew_join(
            probe_blocks.select("_probe", *_BLOCK_KEY_COLUMNS),
            first_per_block,
            _BLOCK_KEY_COLUMNS,
            "inner",
        )
        first_matches = first_per_key(
            matched_df.select("_probe", "_row.*"), ["_probe"], self.order_by
        )
        return first_matches.select("_probe", self._match)


def _covering_blocks(block_sizes: Column) -> Column:
    """Cover the interval ``[_first, _after)`` with the first and last full block of each size."""

    def get_boundary_blocks(size: Column) -> Column:
        first_block = call_function("div", col("_first") + size - 1, size)
        last_block = call_function("div", col("_after"), size) - 1
        blocks = (
            struct(size.alias("_size"), index.alias("_number"))
            for index in (first_block, last_block)
        )
        return when(first_block <= last_block, array_distinct(array(*blocks)))

    return inline(flatten(array_compact(transform(block_sizes, get_boundary_blocks))))
