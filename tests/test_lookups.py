import random
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, desc, desc_nulls_last

from loadbay.errors import SchemaMismatchError
from loadbay.operators.asof import AsOfLookup
from loadbay.operators.chains import resolve_chains
from loadbay.operators.lookup import (
    ConditionalLookup,
    Lookup,
    estimate_distinct_keys,
    flag_matches,
)
from loadbay.operators.ranges import RangeLookup
from loadbay.operators.ranking import (
    first_per_key,
    with_group_position,
    sort_into_partitions,
)
from loadbay.operators.skew import build_oversized_key_predicate, skew_join
from tests.helpers import (
    bag,
    make_df,
    largest_partition_share,
    get_query_plan,
    session_settings,
)

SKEWED_KEYS = ["hot"] * 8 + [None, None, "", "a", "A", "a ", "b"]


def draw(seed, num_rows, *column_choices):
    """Generate rows with a sequential ID and one random value from each list of choices."""
    rng = random.Random(seed)
    return [(row_id, *map(rng.choice, column_choices)) for row_id in range(num_rows)]


@pytest.fixture
def unmerged_partitions(spark, large_inputs):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.mark.usefixtures("any_input_size")
class TestAgainstNestedLoops:
    def test_lookup_returns_first_match(self, spark):
        source_rows = draw(1, 200, [*SKEWED_KEYS, "unknown"]) * 2
        versions = draw(2, 60, SKEWED_KEYS, [None, 1, 2], [None, "x"])
        lookup = Lookup(
            rows=make_df(
                spark, "id int, number string, rank int, name string", versions
            ),
            on={"key": "number"},
            columns=[col("id").alias("version"), "name"],
            order_by=[desc_nulls_last("rank"), "id"],
        )
        expected = []
        for row in source_rows:
            matches = sorted(
                (-(v[2] or 0), v[0], v[3])
                for v in versions
                if v[1] == row[1] is not None
            )
            expected.append(
                (*row, *(matches[0][1:] if matches else (None, None)), bool(matches))
            )
        assert bag(
            lookup.enrich(make_df(spark, "id int, key string", source_rows))
        ) == bag(expected)

    @pytest.mark.parametrize("distinct_times", [2, 500])
    def test_as_of_lookup_returns_effective_version(
        self, spark, new_york_session, distinct_times
    ):
        start = datetime(2020, 3, 8, 1, 59, 0, 1)
        timestamps = [start + timedelta(minutes=n) for n in range(distinct_times)]
        timestamps += [None] * (1 + distinct_times // 10)
        source_rows = draw(3, 600, [*SKEWED_KEYS, "unknown"], timestamps) * 2
        versions = draw(4, 40, SKEWED_KEYS, timestamps, [None, "x"])
        lookup = AsOfLookup(
            rows=make_df(
                spark,
                "version int, key string, since timestamp_ntz, name string",
                versions,
            ),
            on=["key"],
            as_of="at",
            valid_from="since",
            columns=["version", "name"],
            order_by=[desc("version")],
        )
        expected = []
        for row_id, key, as_of in source_rows:
            candidates = [v for v in versions if v[1] == key is not None]
            matches = [
                (v[2], v[0], v[3])
                for v in candidates
                if as_of and v[2] and v[2] <= as_of
            ]
            expected.append(
                (
                    row_id,
                    key,
                    as_of,
                    *(max(matches)[1:] if matches else (None, None)),
                    bool(matches),
                )
            )
        source_df = make_df(spark, "id int, key string, at timestamp_ntz", source_rows)
        assert bag(lookup.enrich(source_df)) == bag(expected)
        assert (
            replace(lookup, rows=lookup.rows.limit(0))
            .enrich(source_df.limit(0))
            .count()
            == 0
        )

    @pytest.mark.parametrize("max_inline_candidates", [256, 1])
    def test_conditional_lookup_handles_range_overlaps_and_gaps(
        self, spark, max_inline_candidates
    ):
        source_rows = draw(5, 200, SKEWED_KEYS, [None, *range(12)]) * 2
        bands = draw(6, 30, SKEWED_KEYS, range(10), range(10), [1, 2])
        lookup = ConditionalLookup(
            rows=make_df(
                spark, "band int, key string, low int, high int, priority int", bands
            ),
            on=["key"],
            probe=["amount"],
            where=lambda band: col("amount").between(band["low"], band["high"]),
            columns=["band"],
            order_by=[desc("priority"), "band"],
            max_inline_candidates=max_inline_candidates,
        )
        expected = []
        for row_id, key, amount in source_rows:
            candidates = [band for band in bands if band[1] == key is not None]
            matches = [
                (-b[4], b[0]) for b in candidates if amount in range(b[2], b[3] + 1)
            ]
            expected.append(
                (
                    row_id,
                    key,
                    amount,
                    min(matches)[1] if matches else None,
                    bool(matches),
                )
            )
        source_df = make_df(spark, "id int, key string, amount int", source_rows)
        assert bag(lookup.enrich(source_df)) == bag(expected)

    def test_range_lookup_returns_first_match_for_keys_over_inline_limit(self, spark):
        source_rows = draw(10, 300, SKEWED_KEYS, [None, *range(-1, 42)]) * 2
        bands = draw(11, 90, SKEWED_KEYS, [None, *range(40)], range(-1, 9), [1, 2, 3])
        bands = [
            (
                band_id,
                key,
                low,
                None if band_id % 29 == 0 else (low or 0) + width,
                priority,
            )
            for band_id, key, low, width, priority in bands
        ]
        lookup = RangeLookup(
            rows=make_df(
                spark, "band int, kind string, low int, high int, priority int", bands
            ),
            on={"key": "kind"},
            value="amount",
            low="low",
            high="high",
            columns=["band"],
            order_by=["priority", "band"],
            max_inline_candidates=7,
        )
        expected = []
        for row_id, key, amount in source_rows:
            candidates = [
                band
                for band in bands
                if band[1] == key is not None and amount is not None
            ]
            low_matches = [
                band for band in candidates if band[2] is None or band[2] <= amount
            ]
            matches = [
                (band[4], band[0])
                for band in low_matches
                if band[3] is None or amount < band[3]
            ]
            expected.append(
                (
                    row_id,
                    key,
                    amount,
                    min(matches)[1] if matches else None,
                    bool(matches),
                )
            )
        source_df = make_df(spark, "id int, key string, amount int", source_rows)
        assert bag(lookup.enrich(source_df)) == bag(expected)

    def test_resolve_chains_handles_cycles_and_dangling_references(self, spark):
        links = {n: n + 1 for n in range(9)} | {9: None, 20: 21, 21: 22, 22: 99}
        links |= {30: 30, 31: 32, 32: 33, 33: 34, 34: 32} | {
            n: 3 for n in range(100, 160)
        }
        expected = []
        for start_key in links:
            visited, key = [], start_key
            while links.get(key) is not None and key not in visited:
                visited, key = [*visited, key], links[key]
            resolution = ("current" if key in links else "unknown", key, len(visited))
            expected.append(
                (start_key, *(("loop", None, None) if key in visited else resolution))
            )
        links_df = make_df(spark, "key int, next int", links.items())
        assert bag(resolve_chains(links_df, "key", "next")) == bag(expected)


def test_lookup_row_with_null_values_counts_as_match(spark):
    lookup_df = make_df(spark, "key int, name string", [(1, None)])
    lookup = Lookup(rows=lookup_df, on=["key"], columns=["name"], order_by=["name"])
    enriched_df = lookup.enrich(make_df(spark, "key int", [1, 2]))
    assert bag(enriched_df) == bag([(1, None, True), (2, None, False)])
    with pytest.raises(SchemaMismatchError, match="NAME"):
        lookup.enrich(make_df(spark, "key int, NAME string", []))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, large_inputs, how):
    left_df = make_df(
        spark, "id int, a string, b int", draw(7, 300, SKEWED_KEYS, [1, 2, None]) * 2
    )
    right_df = make_df(
        spark, "other int, a string, b int", draw(8, 12, SKEWED_KEYS, [1, None])
    )
    joined_df = skew_join(left_df, right_df, ["a", "b"], how)
    assert bag(joined_df) == bag(
        left_df.join(right_df, ["a", "b"], how), *joined_df.columns
    )


def test_oversized_keys_are_detected_by_absolute_row_count(spark):
    df = spark.range(100_000).selectExpr("if(id < 300, id DIV 150, id) AS key")
    assert build_oversized_key_predicate(df, ["key"], most_rows=1000)[1] == 0
    is_oversized, row_count = build_oversized_key_predicate(df, ["key"], most_rows=100)
    assert row_count == df.where(is_oversized).count() == 300


def test_prepared_lookup_is_not_deduplicated_again(spark, tmp_path):
    lookup_df = make_df(
        spark, "number int, name string", [(1, "b"), (1, "a"), (None, "c")]
    )
    lookup = Lookup(
        rows=lookup_df, on={"key": "number"}, columns=["name"], order_by=["name"]
    )
    enriched_df = lookup.prepared(tmp_path).enrich(make_df(spark, "key int", [1, None]))
    assert bag(enriched_df) == bag([(1, "a", True), (None, None, False)])
    assert "Window" not in get_query_plan(enriched_df)


def test_hot_keys_match_across_numeric_types(spark, large_inputs):
    source_df = spark.range(100, numPartitions=4).selectExpr(
        "int(id % 2) AS key", "id AS at"
    )
    versions_df = spark.range(2).selectExpr(
        "decimal(id) + 0.0 AS key", "0 AS since", "id AS version"
    )
    settings = {
        "rows": versions_df,
        "on": ["key"],
        "columns": ["version"],
        "order_by": ["version"],
    }
    for lookup in (
        Lookup(**settings),
        AsOfLookup(**settings, as_of="at", valid_from="since"),
    ):
        assert bag(lookup.enrich(source_df), "version") == bag([(0,), (1,)] * 50)


def test_distinct_key_estimates_ignore_duplicates_and_row_order(spark):
    keys_df = spark.range(100_000, numPartitions=1).withColumn(
        "matched", col("id") % 4 == 0
    )
    variants = (keys_df, keys_df.union(keys_df).repartition(5), keys_df.repartition(40))
    assert (
        len({estimate_distinct_keys(df, "id", []).first()[1:] for df in variants}) == 1
    )


def test_distinct_key_estimates_count_empty_string_but_not_null(spark):
    df = make_df(
        spark, "bank int, key string", [(1, ""), (1, ""), (1, "a"), (None, None)]
    )
    flagged_df = flag_matches(
        df, make_df(spark, "key string", ["a", "a", None]), ["key"]
    )
    assert bag(estimate_distinct_keys(flagged_df, "key", ["bank"])) == bag(
        [(1, 3, 2, 1), (None, 1, 0, 0)]
    )


def test_row_numbers_are_consecutive_within_each_group(
    spark, unmerged_partitions, tmp_path
):
    rows = draw(9, 500, SKEWED_KEYS)
    numbered_df = with_group_position(
        make_df(spark, "id int, key string", rows), ["key"], [desc("id")], tmp_path
    )
    groups = {
        key: [n for n, row_key in reversed(rows) if row_key == key]
        for key in SKEWED_KEYS
    }
    assert bag(numbered_df) == bag(
        (n, key, groups[key].index(n), len(groups[key])) for n, key in rows
    )


@pytest.mark.usefixtures("unmerged_partitions")
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
class TestSkewFromDuplicateRows:
    @pytest.fixture
    def source(self, spark, hot_key):
        df = spark.range(40_000, numPartitions=16)
        return df.selectExpr(
            f"if(id % 2 = 0, {hot_key}, id) AS key", "if(id % 2 = 0, 5, id) AS at"
        )

    @pytest.fixture
    def settings(self, spark):
        versions_df = spark.range(40_000).selectExpr(
            "id AS key", "0L AS since", "id AS version"
        )
        return {
            "rows": versions_df,
            "on": ["key"],
            "columns": ["version"],
            "order_by": ["version"],
        }

    def test_lookup_balances_partitions(self, source, settings):
        assert largest_partition_share(Lookup(**settings).enrich(source)) < 0.33

    def test_as_of_lookup_balances_partitions_without_join(self, source, settings):
        enriched_df = AsOfLookup(**settings, as_of="at", valid_from="since").enrich(
            source
        )
        assert largest_partition_share(enriched_df) < 0.33
        assert "Join" not in get_query_plan(enriched_df)

    def test_sort_balances_partitions(self, source):
        assert largest_partition_share(sort_into_partitions(source, ["key"])) < 0.33


def test_lookup_is_broadcast_only_when_small(spark, request):
    lookup_df = spark.range(100).withColumn("name", col("id"))
    lookup = Lookup(rows=lookup_df, on=["id"], columns=["name"], order_by=["name"])
    assert "BroadcastHashJoin" in get_query_plan(lookup.enrich(spark.range(10**12)))
    request.getfixturevalue("large_inputs")
    assert "Broadcast" not in get_query_plan(lookup.enrich(spark.range(100)))


def test_small_source_filters_large_lookup_before_shuffle(spark):
    lookup_df = spark.range(3_000_000).selectExpr("id DIV 2 AS key", "id AS name")
    lookup = Lookup(
        rows=lookup_df, on=["key"], columns=["name"], order_by=[desc("name")]
    )
    enriched_df = lookup.enrich(make_df(spark, "key bigint", [7, 7, -1, None]))
    assert (
        "LeftSemi, BuildRight"
        in get_query_plan(enriched_df).rpartition("WindowGroupLimit")[2]
    )
    assert bag(enriched_df, "key", "name") == bag(
        [(7, 15), (7, 15), (-1, None), (None, None)]
    )


def test_first_per_key_applies_group_limit_before_shuffle(spark):
    plan = get_query_plan(
        first_per_key(
            spark.range(100).withColumn("key", col("id") % 3), ["key"], ["id"]
        )
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
