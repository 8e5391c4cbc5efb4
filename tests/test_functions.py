import posixpath
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal
from itertools import product
from urllib.parse import unquote

import pytest
import regex
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, lit, map_from_arrays, struct
from pyspark.sql.types import DataType

from loadbay.functions import paths, text, times
from loadbay.functions.columns import build_last_wins_map
from loadbay.functions.conversion import convert_cell, is_invalid_cell
from loadbay.functions.crypto import (
    EncryptionKey,
    seal,
    seal_columns,
    try_decrypt,
    decrypt_columns,
)
from loadbay.functions.display import column_letters, format_value
from loadbay.functions.templates import render, render_elements, render_values
from tests import brute_force
from tests.helpers import (
    KEY,
    OTHER_KEY,
    JvmAesGcm,
    generate_all_texts,
    evaluate,
    make_df,
    get_query_plan,
)


def evaluate_on_texts(spark, texts, column_fn):
    return evaluate(spark, "t string", texts, column_fn(col("t")))


class TestText:
    def test_whitespace_matches_unicode_property(self):
        all_chars = "".join(map(chr, range(0x110000)))
        assert list(text.WHITE_SPACE) == regex.findall(r"\p{White_Space}", all_chars)

    def test_strip_removes_only_leading_and_trailing_whitespace(self, spark):
        texts = [
            f"{text.WHITE_SPACE}a \xa0b{text.WHITE_SPACE}",
            "\N{ZERO WIDTH SPACE}",
            " ",
            None,
        ]
        assert evaluate_on_texts(spark, texts, text.strip) == [
            "a \xa0b",
            texts[1],
            "",
            None,
        ]

    def test_zero_padding_does_not_truncate(self, spark):
        texts = [" 42 ", "123456", "  ", "", None, "\t1"]
        padded = evaluate_on_texts(spark, texts, lambda t: text.pad_with_zeros(t, 4))
        assert padded == ["0042", "123456", None, None, None, "00\t1"]

    def test_regex_is_unanchored_and_treats_only_lf_as_line_terminator(self, spark):
        texts = ["xa-bx", "a\rb", "a\nb", "A-B", None]
        matches = evaluate_on_texts(
            spark, texts, lambda t: text.contains_match(t, "a.b")
        )
        assert matches == [True, True, False, False, None]

    def test_glob_treats_only_asterisk_as_wildcard(self, spark):
        cases = {
            ("a_1.csv", "a_*.csv"): True,
            ("ab1.csv", "a_*.csv"): False,
            ("a.csv.bak", "*.csv"): False,
            ("50%\\[x]\n", "50%\\[x]*"): True,
            ("500", "5%"): False,
        }
        matches = evaluate(
            spark, "t string, g string", cases, text.matches_glob("t", col("g"))
        )
        assert matches == list(cases.values())

    def test_percent_decode_matches_urllib(self, spark):
        texts = generate_all_texts(
            ["%", "%25", "%E5", "%A0", "%B1", "%ED", "%f0", "%9F", "%C0", "+", "é"], 4
        )
        assert evaluate_on_texts(spark, texts, text.percent_decode) == [
            unquote(t) for t in texts
        ]

    def test_latin1_encoding_returns_null_for_unencodable_text(self, spark):
        encoded = evaluate_on_texts(
            spark, ["Zoë ÿ", "Œ", "🎁", "", None], text.try_encode_latin1
        )
        assert encoded == ["Zoë ÿ".encode("latin-1"), None, None, b"", None]

    def test_sql_literals(self, spark):
        literals = evaluate_on_texts(
            spark, ["it's \\", "", "NULL", None], text.sql_literal
        )
        assert literals == ["'it''s \\'", "''", "'NULL'", "NULL"]

    def test_fields_are_quoted_only_when_required(self, spark):
        texts = [" a\\ ", 'a"b', "a,b", "a\rb", "", None]
        lines = evaluate_on_texts(
            spark, texts, lambda t: text.format_delimited_line([t, lit(1)])
        )
        assert lines == [
            " a\\ ,1\n",
            '"a""b",1\n',
            '"a,b",1\n',
            '"a\rb",1\n',
            ",1\n",
            ",1\n",
        ]


@pytest.mark.usefixtures("new_york_session")
class TestTimes:
    IN_GAP = datetime(2020, 3, 8, 2, 30, 59, 999999)

    def test_parse_server_time_requires_valid_timestamp_and_strict_format(self, spark):
        dates = [
            "20200229",
            "20190229",
            "20200431",
            "20201301",
            "00000101",
            "15821010",
            "20200308",
        ]
        times_of_day = [
            "023000",
            "235959",
            "240000",
            "126000",
            "120060",
            "1200",
            "12000٠",
            "+20000",
        ]
        suffixes = ["", ".5", ".000001", ".1234567", ".", " ", "\n"]
        texts = ["", None, *map("".join, product(dates, times_of_day, suffixes))]
        parsed = evaluate_on_texts(spark, texts, times.parse_server_time)
        assert parsed == [brute_force.parse_server_time(t) for t in texts]

    def test_truncates_fractional_seconds_including_before_epoch(self, spark):
        timestamps = [self.IN_GAP, datetime(1969, 12, 31, 23, 59, 59, 500000)]
        truncated = evaluate(
            spark,
            "t timestamp_ntz",
            [*timestamps, None],
            times.truncate_to_seconds("t"),
        )
        assert truncated == [
            *(timestamp.replace(microsecond=0) for timestamp in timestamps),
            None,
        ]

    def test_est_ignores_daylight_saving(self, spark):
        timestamps = [datetime(2020, 7, 1, 3), self.IN_GAP + timedelta(hours=5), None]
        formatted = evaluate(
            spark, "t timestamp_ntz", timestamps, times.format_est_timestamp("t")
        )
        assert formatted == ["2020-06-30 22:00:00", "2020-03-08 02:30:59", None]

    def test_strftime_supports_per_row_patterns(self, spark):
        patterns = ["%Y-%m", "day=%Y%m%d", "%y%%d %H:%M:%S", "", "yyyy"]
        formatted = evaluate_on_texts(
            spark, patterns, lambda p: times.strftime(times.at(self.IN_GAP), p)
        )
        assert formatted == [self.IN_GAP.strftime(pattern) for pattern in patterns]

    def test_range_excludes_start_and_includes_end(self, spark):
        start = datetime(2020, 1, 1)
        end = datetime(2020, 1, 2)
        epsilon = timedelta(microseconds=1)
        end_in_other_tz = end.replace(tzinfo=UTC).astimezone(
            timezone(timedelta(hours=9))
        )
        timestamps = [start, start + epsilon, end, end + epsilon]
        in_range = evaluate(
            spark,
            "t timestamp_ntz",
            timestamps,
            times.in_range("t", start, end_in_other_tz),
        )
        assert in_range == [False, True, True, False]


class TestPaths:
    def test_path_components_match_posixpath(self, spark):
        texts = generate_all_texts(["/", ".", "a", "🎁", "\n"], 5)
        functions = (paths.dir_name, paths.base_name, paths.stem, paths.extension)
        parts = evaluate_on_texts(
            spark, texts, lambda t: array(*(function(t) for function in functions))
        )
        assert parts == [
            [*posixpath.split(t), *posixpath.splitext(posixpath.basename(t))]
            for t in texts
        ]

    def test_parses_object_uris_for_every_store_type(self, spark):
        uris = [
            *generate_all_texts(["s3://", "/", "B", "?", "#", "%2F"], 4),
            "/b/x%20y/o/a%2Fb+%zz",
        ]
        cases = list(product(uris, ["s3", "gcs", "gcs_blob", "drive", "local", "tape"]))
        parsed = evaluate(
            spark, "u string, s string", cases, paths.parse_object_uri("u", "s")
        )
        expected = [brute_force.split_uri(*case) for case in cases]
        assert [tuple(uri_parts or (None, None)) for uri_parts in parsed] == expected

    def test_child_name_excludes_directory_markers_nested_keys_and_similar_prefixes(
        self, spark
    ):
        object_keys = ["in/a", "in/", "in/a/b", "in//a", "in_old/a", "in"]
        names = evaluate_on_texts(
            spark, object_keys, lambda t: paths.child_name(t, lit("in"))
        )
        assert names == ["a", None, None, None, None, None]


class TestPlaceholders:
    VALUES = {"a": "$1 \\ {{ b }}", "b": "B", "none": None}

    def values(self):
        return map_from_arrays(lit(list(self.VALUES)), lit(list(self.VALUES.values())))

    def test_render_substitutes_values_literally_in_single_pass(self, spark):
        templates = [
            None,
            *generate_all_texts(
                ["{{", "}}", "{", " \n", "a", "none", "A", "1", "|"], 4
            ),
        ]
        templates += ["{{a}}{{ b }}{{a", "{{{ b }}}", "{{\xa0b }}"]
        rendered = evaluate_on_texts(
            spark, templates, lambda t: render(t, self.values())
        )
        assert rendered == [brute_force.fill(t, self.VALUES) for t in templates]

    def test_arrays_and_maps_are_rendered_one_level_deep(self, spark):
        row = (["{{ b }}", None], {"{{ b }}": "x{{ b }}", "n": None})
        struct_col = struct(
            render_elements(col("l"), self.values()),
            render_values(col("m"), self.values()),
        )
        rendered = evaluate(
            spark, "l array<string>, m map<string,string>", [row], struct_col
        )
        assert rendered == [(["B", None], {"{{ b }}": "xB", "n": None})]

    def test_duplicate_map_keys_keep_last_value(self, spark):
        rows = [(["a", None, "b", "a"], ["1", "2", "3", None]), ([], [])]
        map_col = build_last_wins_map(col("n"), col("v"))
        maps = evaluate(spark, "n array<string>, v array<string>", rows, map_col)
        assert maps == [{"a": None, "b": "3"}, {}]


class TestDisplay:
    @pytest.mark.parametrize(
        "style, expected",
        [
            ("integer", ["1,235", "-3", "0", "0"]),
            ("numeric", ["1,234.50", "-2.50", "0.00", "0.13"]),
            ("dollar", ["$1,234.50", "-$2.50", "$0.00", "$0.13"]),
            ("dollar0", ["$1,235", "-$3", "$0", "$0"]),
            ("percent", ["123450.00%", "-250.00%", "-0.49%", "12.50%"]),
        ],
    )
    def test_rounds_half_away_from_zero_without_negative_zero(
        self, spark, style, expected
    ):
        amounts = [*map(Decimal, ["1234.5", "-2.5", "-0.0049", "0.125"]), None]
        formatted = evaluate(
            spark, "a decimal(19,4)", amounts, format_value("a", style)
        )
        assert formatted == [*expected, None]

    def test_formats_timestamps(self, spark, new_york_session):
        timestamps = [
            datetime(2020, 3, 8, 2, 7, 59),
            datetime(2020, 4, 5),
            datetime(2020, 12, 5, 12),
        ]
        formatted_col = array(
            *(format_value("t", style) for style in ("month", "day", "datetime"))
        )
        assert evaluate(spark, "t timestamp_ntz", timestamps, formatted_col) == [
            ["Mar 2020", "3/08/2020", "08/03/2020 02:07 AM"],
            ["Apr 2020", "4/05/2020", "05/04/2020 12:00 AM"],
            ["Dec 2020", "12/05/2020", "05/12/2020 12:00 PM"],
        ]

    def test_rejects_unknown_style(self, spark):
        with pytest.raises(ValueError, match="euro"):
            format_value("a", "euro")

    def test_converts_all_excel_column_numbers_to_letters(self, spark):
        numbers = range(1, len(brute_force.EXCEL_COLUMN_LETTERS) + 1)
        assert (
            evaluate(spark, "n int", numbers, column_letters("n"))
            == brute_force.EXCEL_COLUMN_LETTERS
        )


@pytest.mark.parametrize(
    "ddl, good, bad",
    [
        (
            "int",
            {" +007 ": 7, "-2147483648": -(2**31)},
            ["12.0", "2147483648", "\t1", "1\n", "٣"],
        ),
        (
            "decimal(19,4)",
            {
                "-1.00005": Decimal("-1.0001"),
                "0." + "4" * 60: Decimal("0.4444"),
                "0" * 50: 0,
            },
            ["1e3", "NaN", "1,204.50", ".5", "5.", "999999999999999.99995", "9" * 60],
        ),
        ("date", {"2020-02-29": datetime(2020, 2, 29).date()}, ["2020", "2019-02-29"]),
    ],
)
def test_cell_conversion_requires_strict_format(spark, ddl, good, bad):
    data_type = DataType.fromDDL(ddl)
    results = evaluate_on_texts(
        spark,
        [*good, *bad, "", " "],
        lambda t: struct(convert_cell(t, data_type), is_invalid_cell(t, data_type)),
    )
    expected_valid = [(value, False) for value in good.values()]
    assert results == expected_valid + [(None, True)] * len(bad) + [(None, False)] * 2


class TestSeals:
    def test_encryption_uses_standard_gcm_with_unique_nonces(self, spark):
        ciphertexts = evaluate(
            spark, "c binary", [b"same"] * 50 + [b""], seal("c", KEY.column(spark))
        )
        assert len({ciphertext[:12] for ciphertext in ciphertexts}) == 51
        assert list(map(JvmAesGcm(spark).unseal, ciphertexts)) == [b"same"] * 50 + [b""]

    def test_try_decrypt_returns_null_for_wrong_key_or_corrupt_ciphertext(self, spark):
        valid = JvmAesGcm(spark).seal(b"text")
        wrong_key_ciphertext = JvmAesGcm(spark, OTHER_KEY).seal(b"text")
        # Intentionally corrupted ciphertexts.
        corrupted = [
            valid[:-1],
            valid[:5],
            b"",
            valid[:13] + bytes([valid[13] ^ 1]) + valid[14:],
        ]
        inputs = [valid, wrong_key_ciphertext, None, *corrupted]
        decrypted = evaluate(
            spark, "c binary", inputs, try_decrypt("c", KEY.column(spark))
        )
        assert decrypted == [b"text"] + [None] * 6

    def test_key_is_not_exposed_in_query_plans_or_repr(self, spark):
        df = seal_columns(
            spark.range(1).selectExpr("string(id) AS name"), ["name"], KEY
        )
        debug_output = (
            get_query_plan(df, "extended") + get_query_plan(df, "formatted") + repr(KEY)
        ).lower()
        assert (
            KEY.secret.decode() not in debug_output
            and KEY.secret.hex() not in debug_output
        )

    def test_column_decryption_requires_matching_key(self, spark):
        names = ["Zoë 🎁", "", None]
        encrypted_df = seal_columns(make_df(spark, "name string", names), ["name"], KEY)
        assert [
            row.name for row in decrypt_columns(encrypted_df, ["name"], KEY).collect()
        ] == names
        with pytest.raises(PySparkException):
            decrypt_columns(encrypted_df, ["name"], OTHER_KEY).collect()

    def test_rejects_short_keys(self):
        with pytest.raises(ValueError):
            EncryptionKey(b"short")
