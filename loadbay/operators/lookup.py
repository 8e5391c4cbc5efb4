"""First-match lookups: each source row is enriched with the columns of at most one lookup row.

A lookup never adds or drops source rows, and null keys never match.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadbay.errors import SchemaMismatchError
from loadbay.functions.columns import as_column, find_ambiguous_names, quote_columns
from loadbay.operators.ranking import first_per_key
from loadbay.operators.skew import prefilter_by_keys, skew_join
from loadbay.workspace import stage

MATCHED = "matched"

_ANTI_AND_SEMI_JOINS = ("left_anti", "left_semi")


@dataclass(frozen=True, kw_only=True)
class Lookup:
    """Match each source row to the first lookup row with the same join key.

    The lookup table is deduplicated to one row per key and joined once, so either side may be
    large and either may have skewed keys.

    Attributes:
        rows: The lookup table, filtered to the rows eligible to match.
        on: The join keys, as shared names or as a mapping from source name to lookup name.
        columns: The columns to add from the matching lookup row.
        order_by: The sort order that ranks a key's candidates. Leave empty if keys are unique.
    """

    rows: DataFrame
    on: Sequence[str] | Mapping[str, str]
    columns: Sequence[str | Column]
    order_by: Sequence[str | Column]

    @property
    def schema(self) -> StructType:
        """The schema of the columns that the lookup adds to each source row."""
        return self.rows.select(*quote_columns(self.columns)).schema.toNullable()

    def prepared(self, staging_dir: str) -> "Lookup":
        """Return an equivalent lookup for reuse, with its table reduced once and staged."""
        staged_df = stage(self._firsts(self._candidates()), staging_dir)
        columns = [col("_match")[name].alias(name) for name in self.schema.names]
        return Lookup(
            rows=staged_df, on=self._source_keys, columns=columns, order_by=()
        )

    def enrich(self, source: DataFrame) -> DataFrame:
        """Return the source columns, the lookup columns (null if unmatched) and ``matched``."""
        self._refuse_clashes(source)
        return self._attach_match(source).select(
            *quote_columns(source.columns),
            "_match.*",
            col("_match").isNotNull().alias(MATCHED),
        )

    def _attach_match(self, source: DataFrame) -> DataFrame:
        """Add the ``_match`` struct, which is null for unmatched rows."""
        source_keys_df = source.select(quote_columns(self._source_keys)).toDF(
            *self._lookup_keys
        )
        deduped_df = self._firsts(prefilter_by_keys(self._candidates(), source_keys_df))
        return skew_join(source, deduped_df, self._source_keys)

    def _firsts(self, candidates: DataFrame) -> DataFrame:
        if self.order_by:
            candidates = first_per_key(candidates, self._lookup_keys, self.order_by)
        return candidates.select(*self._renamed_keys, self._match)

    def _refuse_clashes(self, source: DataFrame) -> None:
        if conflicts := find_ambiguous_names(
            [*source.columns, *self.schema.names, MATCHED]
        ):
            raise SchemaMismatchError(
                f"source and lookup columns clash: {', '.join(conflicts)}"
            )

    def _candidates(self) -> DataFrame:
        candidates = self.rows
        for key in self._lookup_keys:
            candidates = candidates.where(as_column(key).isNotNull())
        return candidates

    @property
    def _source_keys(self) -> list[str]:
        return list(self.on)

    @property
    def _lookup_keys(self) -> list[str]:
        return list(self.on.values() if isinstance(self.on, Mapping) else self.on)

    @property
    def _renamed_keys(self) -> list[Column]:
        key_pairs = zip(self._lookup_keys, self._source_keys)
        return [
            as_column(lookup_key).alias(source_key)
            for lookup_key, source_key in key_pairs
        ]

    @property
    def _match(self) -> Column:
        return struct(*quote_columns(self.columns)).alias("_match")


@dataclass(frozen=True, kw_only=True)
class ConditionalLookup(Lookup):
    """Match the first lookup row with the same join key that meets a condition, such as a range.

    Designed for rule tables with few candidates per key. Candidates are collected into one sorted
    array per key, from which each source row selects its match, so source rows are neither fanned
    out nor re-aggregated. For hot keys with more than ``max_inline_candidates`` candidates, the
    match is instead computed once per distinct combination of ``probe`` values and joined back.

    Attributes:
        probe: The source columns referenced by the condition.
        where: Takes a candidate, as a struct of all lookup columns, and returns the condition.
    """

    probe: Sequence[str]
    where: Callable[[Column], Column]
    max_inline_candidates: int = 64

    def prepared(self, staging_dir: str) -> "Lookup":
        return replace(self, rows=stage(self._candidates(), staging_dir))

    def _attach_match(self, source: DataFrame) -> DataFrame:
        keys = self._lookup_keys
        candidates = self._candidates()
        key_counts = candidates.groupBy(*quote_columns(keys)).agg(
            count("*").alias("_size")
        )
        is_hot_key = col("_size") > self.max_inline_candidates
        max_inline_size = coalesce(F.max(when(~is_hot_key, col("_size"))), lit(1))
        max_array_size, hot_key_count = key_counts.agg(
            max_inline_size, count_if(is_hot_key)
        ).first()
        if not hot_key_count:
            return self._pick_from_arrays(source, candidates, max_array_size)

        hot_keys_df = key_counts.where(is_hot_key).drop("_size")
        inline_candidates, hot_candidates = (
            skew_join(candidates, hot_keys_df, keys, how)
            for how in _ANTI_AND_SEMI_JOINS
        )
        hot_keys_df = hot_keys_df.toDF(*self._source_keys)
        inline_source, hot_source = (
            skew_join(source, hot_keys_df, self._source_keys, how)
            for how in _ANTI_AND_SEMI_JOINS
        )
        probe = struct(
            *quote_columns(dict.fromkeys([*self._source_keys, *self.probe]))
        ).alias("_probe")
        probes = hot_source.select(probe).distinct().select("_probe", "_probe.*")
        joined_df = skew_join(
            hot_source.select("*", probe),
            self._match_probes(probes, hot_candidates),
            ["_probe"],
        )
        return self._pick_from_arrays(
            inline_source, inline_candidates, max_array_size
        ).unionByName(joined_df.drop("_probe"))

    def _pick_from_arrays(
        self, source: DataFrame, candidates: DataFrame, max_array_size: int
    ) -> DataFrame:
        window = Window.partitionBy(*quote_columns(self._lookup_keys))
        rank = row_number().over(window.orderBy(*quote_columns(self.order_by)))
        entry_struct = struct(
            rank.alias("rank"), struct("*").alias("candidate"), self._match
        )
        candidate_arrays = (
            candidates.select(*self._renamed_keys, entry_struct.alias("_entry"))
            .groupBy(*quote_columns(self._source_keys))
            .agg(sort_array(collect_list("_entry")).alias("_entries"))
        )
        # Checking each index in turn generates code that stops at the first match; a lambda does not.
        entries = [get("_entries", index) for index in range(max_array_size)]
        matches = [
            when(self.where(entry["candidate"]), entry["_match"]) for entry in entries
        ]
        joined_df = skew_join(source, candidate_arrays, self._source_keys)
        return joined_df.withColumn("_match", coalesce(*matches)).drop("_entries")

    def _match_probes(self, probes: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return ``_probe`` and ``_match`` for each distinct hot-key probe that has a match."""
        candidates = candidates.select(*self._renamed_keys, struct("*").alias("_row"))
        matched_df = (
            skew_join(probes, candidates, self._source_keys, "inner")
            .where(self.where(col("_row")))
            .select("_probe", "_row.*")
        )
        return first_per_key(matched_df, ["_probe"], self.order_by).select(
            "_probe", self._match
        )


def flag_matches(source: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add only the ``matched`` flag, which is true if the join key exists in the lookup table."""
    keys_df = (
        lookup.select(*quote_columns(on)).distinct().withColumn(MATCHED, lit(True))
    )
    return skew_join(source, keys_df, on).fillna({MATCHED: False})


def match_count_aggregates() -> list[Column]:
    """Return the row count aggregates reported by a lookup load. Requires a ``matched`` column."""
    return [
        count("*").alias("rows_total"),
        count_if(MATCHED).alias("rows_total_match"),
        count_if(~col(MATCHED)).alias("rows_total_no_match"),
    ]


def estimate_distinct_keys(
    flagged_df: DataFrame, key: str, group_by: Sequence[str]
) -> DataFrame:
    """Estimate the number of distinct source keys and distinct unmatched keys per group.

    HyperLogLog sketches with a standard error of 0.4 percent are merged instead of the keys
    themselves. Keys are hashed first because the sketch would ignore empty strings.
    """
    key_hash = when(as_column(key).isNotNull(), xxhash64(as_column(key)))

    def estimate_cardinality(values: Column) -> Column:
        # Union the sketch with itself: only a merged sketch gives an order-independent estimate.
        sketch = hll_sketch_agg(values, lgConfigK=16)
        return hll_sketch_estimate(hll_union(sketch, sketch))

    key_estimate = estimate_cardinality(key_hash)
    unmatched_estimate = estimate_cardinality(when(~col(MATCHED), key_hash))
    return flagged_df.groupBy(*quote_columns(group_by)).agg(
        count("*").alias("row_count"),
        key_estimate.alias("key_estimate"),
        least(unmatched_estimate, key_estimate).alias("unmatched_estimate"),
    )
