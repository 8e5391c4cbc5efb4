"""Test SpotSigs signature extraction and matching against a pure-Python reference."""

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from loadbay.llm.spot_signatures import (
    ANCHORS,
    STOPWORDS,
    SpotSigs,
    signatures_to_hex,
    jaccard,
)
from tests.helpers import bag, evaluate
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_docs_df,
    find_connected_components,
)

COMMON_WORDS = {*ANCHORS, *STOPWORDS}


def signatures(text, chain_length=3, distance=2):
    words = re.findall(r"(?:[^\W_]|[̀-ͯ])+", (text or "").lower())
    content_words = [word for word in words if word not in COMMON_WORDS]
    chains = set()
    for pos, word in enumerate(words):
        if word in ANCHORS:
            following_words = [
                token for token in words[pos:] if token not in COMMON_WORDS
            ]
            if chain := following_words[distance - 1 :: distance][:chain_length]:
                chains.add((word, *chain))
    for pos in range(1 if chains else len(content_words)):
        chains.add(
            tuple(content_words[pos : pos + chain_length * distance + 1 : distance])
        )
    return chains or {text or ""}


def likeness(left, right):
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(("length", "distance"), [(3, 2), (2, 1)])
def test_signature_jaccard_similarity_matches_reference(spark, length, distance):
    generator = TextGenerator(1)
    spot_sigs = SpotSigs(chain_length=length, distance=distance)
    texts = [generator.prose(size) for size in (1, 2, 3, 5, 8, 30, 100, 300)]
    pairs = [(text, generator.edit(text, 1)) for text in texts] + [
        (text, text) for text in EDGE_CASE_TEXTS
    ]
    pairs += [
        (None, ""),
        ("the of", "a is"),
        ("?!", "!?"),
        ("The CAT, it sat.", "the cat\nsat"),
    ]
    left = spot_sigs.signatures("a")
    right = spot_sigs.signatures("b")
    metrics_col = struct(
        F.size(left), jaccard(left, right), spot_sigs.matches(left, right)
    )
    signature_pairs = [
        [signatures(text, length, distance) for text in pair] for pair in pairs
    ]
    assert evaluate(spark, "a string, b string", pairs, metrics_col) == [
        (len(a), likeness(a, b), likeness(a, b) >= 0.75) for a, b in signature_pairs
    ]


def test_fingerprint_includes_trailing_prose_but_ignores_navigation_menu(spark):
    prose = TextGenerator(2).prose(5000) + " end" * 6
    texts = [
        prose,
        prose + " Home | Sports | Weather | Contact",
        prose + " and the story goes further",
    ]
    baseline, with_menu, with_extra_prose = evaluate(
        spark, "text string", texts, signatures_to_hex(SpotSigs().signatures())
    )
    assert baseline == with_menu != with_extra_prose
    assert len(baseline) == 16 * len(signatures(prose))


def test_near_duplicates_match_brute_force_including_edge_cases(spark, jvm_only):
    generator, texts = TextGenerator(3), [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    footer = generator.prose(25)
    for size in (12, 40, 90, 200):
        words = generator.prose(size).split()
        texts += [generator.edit(" ".join(words), n_edits) for n_edits in range(8)]
        texts += [" ".join(words[: size * tenths // 10]) for tenths in range(3, 10)]
        texts += [f"{generator.prose(size // 6)} {footer}" for _ in range(5)]
    generator.shuffle(texts)

    signature_sets = [signatures(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if likeness(signature_sets[a], signature_sets[b]) >= 0.75
    ]
    components = find_connected_components(range(len(texts)), edges)
    expected = [
        (n, len(signature_sets[n]), min_id, n == min_id)
        for n, min_id in components.items()
    ]
    result_df = SpotSigs().near_duplicates(
        make_docs_df(spark, [*enumerate(texts), (0, texts[0]), (None, "one")])
    )
    assert bag(result_df) == bag([*expected, expected[0], (None, 1, None, True)])


def test_handles_empty_input(spark):
    assert SpotSigs().near_duplicates(make_docs_df(spark, [])).count() == 0
