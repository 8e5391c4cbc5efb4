import json
from datetime import datetime, timedelta

import pytest

from loadbay.operators import listings
from loadbay.operators.profiling import fit_audit, estimate_length_percentiles
from loadbay.operators.settings import (
    file_specs,
    merge_spec_settings,
    resolve_settings,
    setting_rows,
    yaml_to_json,
)
from tests.helpers import bag, evaluate, make_df, get_query_plan

ONE_MICROSECOND = timedelta(microseconds=1)


def noon(day):
    return datetime(2020, 3, day, 12)


class TestListings:
    @pytest.fixture
    def sites(self, spark):
        source = [("in", "a"), ("in", "a"), ("in", "é"), ("out", "a"), ("tmp", "x.tmp")]
        mirrors = [
            ("m1", "in", "a"),
            ("m1", "in", "e\N{COMBINING ACUTE ACCENT}"),
            ("m1", "out", "A"),
        ]
        mirrors += [("m1", "extra", "a"), ("other", "out", "a")]
        return (
            make_df(spark, "folder string, file_name string", source),
            make_df(spark, "site string, folder string, file_name string", mirrors * 2),
        )

    def test_transfers_skip_only_exact_name_matches(self, sites):
        def get_transfers(overwrite):
            transfers_df = listings.plan_transfers(
                *sites, ["m1", "m2"], lambda name: "." not in name, overwrite
            )
            return bag(transfers_df, "target_site", "target_path")

        all_transfers = bag(
            (site, path) for site in ("m1", "m2") for path in ("in/a", "in/é", "out/a")
        )
        assert get_transfers(overwrite=True) == all_transfers
        assert get_transfers(overwrite=False) == all_transfers - bag([("m1", "in/a")])

    def test_missing_count_is_zero_for_folder_without_matching_files(self, sites):
        counts_df = listings.count_missing(
            *sites, ["m1", "m2"], lambda name: "." not in name
        )
        assert bag(counts_df.where("target_site = 'm1'").drop("target_site")) == bag(
            [("in", 2, 1, 3, True), ("out", 1, 1, 2, True), ("tmp", 0, 0, 0, False)]
        )

    def test_copy_is_outdated_only_if_older_or_size_differs(self, spark):
        schema = (
            "site string, file_name string, modified_at timestamp_ntz, size_bytes int"
        )
        originals = [("o", name, noon(2), 1) for name in "abcd"] + [
            ("o", "a", noon(1), 5)
        ]
        copies = [("m", "a", noon(3), 1), ("m", "b", noon(1), 1), ("m", "c", None, 2)]
        listing_dfs = (
            make_df(spark, schema, rows)
            for rows in (originals, [*copies, ("m", "d", None, None)])
        )
        outdated_df = listings.find_outdated_copies(
            *(df.selectExpr("*", "'' AS folder") for df in listing_dfs)
        )
        assert bag(outdated_df, "file_name", "reason") == bag(
            [("b", "older"), ("c", "other_size")]
        )

    def test_duplicate_files_reference_first_file_with_same_hash(
        self, spark, any_input_size
    ):
        hashes_df = make_df(
            spark,
            "file_id int, sha256 string",
            [(3, "a"), (1, "a"), (2, "b"), (4, "a")],
        )
        assert bag(listings.find_duplicate_files(hashes_df)) == bag(
            [(3, "a", 1, 3), (4, "a", 1, 3)]
        )

    def test_search_returns_all_timestamped_files_by_default(self, spark):
        files_df = make_df(
            spark,
            "file_name string, modified_at timestamp_ntz",
            [("a", noon(1)), ("b", None)],
        )
        assert bag(listings.search(files_df), "file_name") == bag([("a",)])
        assert listings.search(files_df, patterns=[]).collect() == []

    def test_move_collision_keeps_last_source_in_code_point_order(
        self, spark, any_input_size
    ):
        last = "in/🎁/x"
        first = "in/\N{FULLWIDTH TILDE}/x"
        uris = [
            last,
            first,
            first,
            "in/y",
            "in/d/",
            "in_old/x",
            "out/y",
            "out/y",
            "out/z",
        ]
        assert bag(
            listings.plan_moves(make_df(spark, "uri string", uris), "in", "out")
        ) == bag(
            [(last, "out/x", 2, True, False), (first, "out/x", 2, False, False)]
            + [("in/y", "out/y", 1, True, True)]
        )

    def test_list_children_returns_latest_size_and_pushes_down_prefix(
        self, spark, tmp_path
    ):
        rows = [
            ("a_/x", 9, None),
            ("a_/x", None, noon(2)),
            ("a_/x", 1, noon(2)),
            ("ab/x", 1, None),
        ]
        objects_df = make_df(
            spark, "uri string, size_bytes bigint, modified_at timestamp_ntz", rows
        )
        objects_df.write.parquet(f"{tmp_path}/objects")
        children_df = listings.list_children(
            spark.read.parquet(f"{tmp_path}/objects"), ["a_"]
        )
        assert children_df.collect() == [("a_", "x", 1, noon(2))]
        assert "StringStartsWith(uri,a_/)" in get_query_plan(children_df, "formatted")


def test_profiling_handles_null_columns_and_empty_input(spark):
    df = make_df(
        spark, "a string, b string", [("🎁🎁", None), ("ÿ", None), (None, None)]
    )
    assert fit_audit(df, {"a": 1, "b": 1}).collect() == [
        ("a", 1, 3, 1, 1, 1, 2),
        ("b", 1, 3, 3, 0, 0, None),
    ]
    assert estimate_length_percentiles(df.limit(0), ["a"], [50]).collect() == [
        ("a", 50, 0, None)
    ]


class TestSettings:
    def resolve(self, spark, *layer_pairs):
        documents = [
            [d if isinstance(d, str | None) else json.dumps(d) for d in pair]
            for pair in layer_pairs
        ]
        workflows_df = make_df(spark, "base string, own string", documents)
        return resolve_settings(workflows_df, ["base", "own"], "PROD").drop(
            "base", "own"
        )

    def test_deep_merges_objects_and_overwrites_other_values(self, spark):
        defaults = {
            "deep": {"a": {"x": 1, "y": 2}},
            "list": [1, 2],
            "gone": {"x": 1},
            "flat": 1,
        }
        base = {
            "DEFAULT": {**defaults, "back": {"old": True}},
            "PROD": {"deep": {"a": {"y": 3}}},
        }
        overrides = {
            "DEFAULT": {
                "deep": {},
                "list": [],
                "gone": None,
                "flat": {"~/": {}},
                "back": "scalar",
            },
            "PROD": {"back": {"new": ""}},
            "LOCAL": {"flat": 9},
        }
        assert bag(setting_rows(self.resolve(spark, (base, overrides)))) == bag(
            [
                ("/deep/a/x", "number", "1"),
                ("/deep/a/y", "number", "3"),
                ("/list", "list", "[]"),
                ("/gone", "null", None),
                ("/flat/~0~1", "map", "{}"),
                ("/back/old", "boolean", "true"),
                ("/back/new", "string", ""),
            ]
        )

    def test_preserves_number_literals_and_key_order(self, spark):
        document = (
            r'{"PROD": {"a": 0, "a": [1.50, -0, 1E400, "\/é\n", {"z": null, "b": 1}]}}'
        )
        settings_df = setting_rows(self.resolve(spark, ('{"DEFAULT": 5}', document)))
        assert settings_df.collect() == [
            ("/a", "list", r'[1.50,-0,1E400,"/é\n",{"z":null,"b":1}]')
        ]

    def test_invalid_documents_return_error_and_null_settings(self, spark):
        # These documents are intentionally malformed.
        documents = [None, "", "[]", '{"DEFAULT": {', '{"a": NaN}', "[" * 100_000]
        resolved_df = self.resolve(
            spark, *(({"DEFAULT": {"a": 1}}, text) for text in documents)
        )
        assert all(row.error and row.settings is None for row in resolved_df.collect())

    def test_file_specs_inherit_only_missing_keys(self, spark):
        specs = {
            "empty": {},
            "own": {
                "unzip": None,
                "import": "true",
                "search_expr": {"a": "b"},
                "output_date_format": 5,
            },
            "no object": "text",
        }
        defaults = {
            "unzip": True,
            "import": True,
            "search_expr": "x",
            "directory_pattern": "d",
        }
        base = json.dumps({"DEFAULT": defaults})
        overrides = json.dumps({"PROD": {"file_specs": specs}})
        documents = [
            ('{"DEFAULT": 1, ' + base[1:], overrides),
            ("{}", "{}"),
            (base, f"{overrides} x"),
        ]
        workflows_df = make_df(spark, "base string, own string", documents)
        resolved_df = merge_spec_settings(workflows_df, ["base", "own"], "PROD")
        assert resolved_df.dropna(subset="error").count() == 1
        columns = [
            "spec",
            "search_expr",
            "output_date_format",
            "unzip",
            "do_import",
            "directory_pattern",
        ]
        assert bag(file_specs(resolved_df), *columns) == bag(
            [
                ("empty", "x", "%Y-%m-%d", True, True, None),
                ("own", None, None, False, False, None),
            ]
        )

    def test_yaml_to_json_converts_valid_yaml_and_returns_null_otherwise(self, spark):
        pytest.importorskip("yaml")
        documents = ["DEFAULT:\n  unzip: True\n  search_expr:\n", "a: [unclosed"]
        converted = evaluate(spark, "t string", documents, yaml_to_json("t"))
        assert converted == ['{"DEFAULT": {"unzip": true, "search_expr": null}}', None]
