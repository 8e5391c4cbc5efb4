"""Test that raked sampling probabilities and the resulting sample match the target token shares."""

import random
from collections import Counter

import pytest

from loadbay.llm import mixing
from loadbay.llm.mixing import Mixture, TemperatureWeights, add_token_counts_and_topics
from tests.helpers import bag, make_df
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

TARGETS = {
    "source": {"web": 2, "books": 1, None: 1, "absent": 5},
    "lang": TemperatureWeights(0.5),
    "topic": TemperatureWeights(0),
}


def tagged(spark, rows):
    schema = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"
    return with_conflicting_columns(make_df(spark, schema, rows))


def corpus(n_docs):
    rng = random.Random(1)
    for doc_id in range(n_docs):
        source = rng.choices(["web", "books", None, "spam"], [6, 2, 2, 1])[0]
        lang = rng.choices(["en", "fr"], [4, 1] if source == "web" else [1, 1])[0]
        yield doc_id, source, lang, rng.choices([0, 1, 2], [3, 2, 2])[0], rng.randint(
            1, 99
        )


def shares(rows, column, weight_fn):
    token_counts = Counter()
    for row in rows:
        token_counts[row[column]] += row.n_tokens * weight_fn(row)
    return {
        value: count / token_counts.total() for value, count in token_counts.items()
    }


def test_expected_and_sampled_token_shares_match_target_marginals(spark):
    docs_df = tagged(spark, list(corpus(20_000)))
    mixture = Mixture(TARGETS, token_share=0.4)
    rows = mixture.sample(docs_df).collect()
    lang_weights = {
        lang: share**0.5 for lang, share in shares(rows, "lang", lambda row: 1).items()
    }
    expected_shares = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25, "spam": 0},
        "lang": {
            lang: weight / sum(lang_weights.values())
            for lang, weight in lang_weights.items()
        },
        "topic": dict.fromkeys(range(3), 1 / 3),
    }
    for column, target in expected_shares.items():
        assert shares(rows, column, lambda row: row.probability) == pytest.approx(
            target, abs=1e-3
        )
        assert shares(rows, column, lambda row: row.sampled) == pytest.approx(
            target, abs=0.02
        )
    assert shares(rows, "sampled", lambda row: 1)[True] == pytest.approx(0.4, abs=0.015)
    assert bag(mixture.sample(docs_df.repartition(3))) == bag(rows)


def test_distributed_raking_matches_in_memory_raking(spark, monkeypatch):
    docs_df = tagged(spark, list(corpus(300)))
    mixture = Mixture(
        {name: TARGETS[name] for name in ("source", "lang")}, 0.7, max_sweeps=3
    )
    in_memory_probs = dict(
        mixture.sample(docs_df).select("doc_id", "probability").collect()
    )
    monkeypatch.setattr(mixing, "_CELLS_IN_MEMORY", 0)
    distributed_probs = dict(
        mixture.sample(docs_df).select("doc_id", "probability").collect()
    )
    assert distributed_probs == pytest.approx(in_memory_probs)
    assert {0, 1} < set(distributed_probs.values())


def test_fully_samples_undersized_source_and_preserves_edge_case_rows(spark):
    rows = [
        (1, "small", None, None, 10),
        (1, "small", None, None, 10),
        (2, "small", "x", 0, None),
    ]
    rows += [(None, "large", None, None, 980), (3, "empty", None, None, -5)]
    mixture = Mixture({"source": TemperatureWeights(0)})
    result_df = mixture.sample(tagged(spark, rows))
    assert bag(result_df.where("source = 'small'"), "probability", "sampled") == {
        (1, True): 3
    }
    source_probs = dict(result_df.select("source", "probability").collect())
    assert source_probs == pytest.approx({"small": 1, "large": 250 / 980, "empty": 0})
    assert mixture.sample(tagged(spark, [])).count() == 0


def test_texts_with_same_keyword_get_same_topic(spark):
    texts = [
        "Planets and planets orbit",
        "the planets, yes planets planets",
        "a few short words",
    ]
    results = add_token_counts_and_topics(
        make_docs_df(spark, [*texts, *make_edge_case_rows()]), ["doc_id"], topics=1000
    ).collect()
    assert [row.n_tokens for row in results[:7]] == [4, 5, 4, 0, 0, 0, 1]
    assert results[0].topic == results[1].topic is not None
    assert results[2].topic is None and len(results) == 3 + len(make_edge_case_rows())
