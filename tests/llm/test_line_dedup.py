"""Test suffix array construction and line deduplication against brute-force implementations."""

import os
import random

import pytest

from loadbay.llm.line_dedup import remove_repeated_runs, repeated_runs
from loadbay.llm.suffix_array import build_suffix_array
from tests.helpers import bag, make_df, get_query_plan, session_settings
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, TextGenerator, make_docs_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def deduplicate_lines_brute_force(texts, min_chars):
    seen_suffixes = []
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            runs = (
                os.path.commonprefix([lines[start:], suffix])
                for suffix in seen_suffixes
            )
            longest_run = max(runs, key=len, default=[])
            if sum(len(line) + 1 for line in longest_run) >= min_chars:
                removed_indices.update(range(start, start + len(longest_run)))
            seen_suffixes.append(lines[start:])
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        ), len(removed_indices)


def test_suffix_array_matches_naive_suffix_sort(spark, tmp_path):
    rng = random.Random(1)
    sequences = [
        rng.choices([-5, 0, 7], [6, 3, 1], k=rng.randint(1, 14)) for _ in range(40)
    ]
    sequences += [[1] * 12, [1, 2] * 6, sequences[0], []]
    sequences_df = make_df(
        spark, "sequence bigint, symbols array<bigint>", list(enumerate(sequences))
    )
    with session_settings(spark, NO_COALESCE_CONF):
        actual = build_suffix_array(sequences_df, str(tmp_path), first_depth=2)
        actual = sorted(actual.select("index", "sequence", "offset", "lcp").collect())
    sorted_suffixes = sorted(
        (seq[offset:], n, offset)
        for n, seq in enumerate(sequences)
        for offset in range(len(seq))
    )
    assert actual == [
        (
            index,
            n,
            offset,
            (
                len(os.path.commonprefix([suffix, sorted_suffixes[index - 1][0]]))
                if index
                else 0
            ),
        )
        for index, (suffix, n, offset) in enumerate(sorted_suffixes)
    ]


def test_line_deduplication_matches_brute_force(spark, large_inputs, jvm_only):
    generator = TextGenerator(2)
    common_lines = [
        "",
        "}",
        "ok",
        "née",
        "a middling line",
        "a line that is long enough alone",
        "x\r",
    ]
    texts = [
        "\n".join(
            (
                generator.choice(common_lines)
                if generator.random() < 0.9
                else generator.prose(3)
            )
            for _ in range(generator.randint(1, 14))
        )
        for _ in range(70)
    ]
    texts += texts[:5] + [f"{text}\n}}" for text in texts[5:10]]
    with session_settings(spark, NO_COALESCE_CONF):
        deduped_df = remove_repeated_runs(make_docs_df(spark, texts), min_chars=20)
    jvm_only.append(get_query_plan(deduped_df))
    expected = bag(deduplicate_lines_brute_force(texts, 20))
    assert bag(deduped_df, "doc_id", "text", "n_lines_removed") == expected


def test_runs_are_maximal_and_reference_first_occurrence(spark):
    passage = "\n".join(
        [TextGenerator(3).prose(60), "", TextGenerator(4).prose(20), "end"]
    )
    texts = [
        f"intro\n{passage}\nyes",
        f"{passage}\nno",
        f"one\ntwo\n{passage}",
        "yes\nno",
    ]
    runs_df = repeated_runs(make_docs_df(spark, texts)).drop("text_hash")
    assert bag(runs_df) == bag([(1, 0, 4, 0, 1), (2, 2, 4, 0, 1)])


def test_handles_edge_case_rows(spark):
    line, long_line = "x" * 60, "y" * 200_000
    long_doc = "\n".join(f"line {n}" for n in range(30_000))
    cases = [
        (None, line, line),
        (1, None, None),
        (2, "", ""),
        (3, "", ""),
        (4, long_line, long_line),
        (4, long_line, long_line),
        (5, f"{long_line}\nown\n{line}", "own"),
        (5, "shares an id", "shares an id"),
        (6, long_doc, long_doc),
        (7, f"title\n{long_doc}", "title"),
        (8, line, ""),
    ]
    docs_df = make_docs_df(spark, [case[:2] for case in cases]).selectExpr(
        "*", "1 n_lines_removed", "2 row"
    )
    deduped_df = remove_repeated_runs(docs_df)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "row",
        "n_lines_removed",
    ]
    assert bag(deduped_df, "doc_id", "text", "cuts") == bag(
        (n, expected_text, "extra") for n, _, expected_text in cases
    )


def test_handles_empty_input_and_rejects_invalid_min_chars(spark):
    assert remove_repeated_runs(make_docs_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_chars"):
        repeated_runs(make_docs_df(spark, []), 0)
