"""Test MinHash near-duplicate clustering against brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loadbay.llm import linking
from loadbay.llm.components import connected_components
from loadbay.llm.minhash import BitMinHash
from tests.helpers import bag, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_docs_df,
    find_connected_components,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def jaccard(left, right):
    return len(left & right) / max(len(left | right), 1)


def test_connected_components_of_chain_star_and_random_graphs(
    spark, tmp_path, large_inputs
):
    rng = random.Random(1)
    edges = [*pairwise(rng.sample(range(20), 20)), *((199, n) for n in range(100, 199))]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    edges_df = make_df(
        spark, "left bigint, right bigint", [*edges, edges[0], (7, 7), (None, 3)]
    )
    expected = {
        n: min_id
        for n, min_id in find_connected_components(range(260), edges).items()
        if min_id < n
    }
    assert bag(connected_components(edges_df, str(tmp_path))) == bag(expected.items())


def test_tiling_skewed_bucket_preserves_all_links(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(linking, "_TILE_SIDE", 4)
    monkeypatch.setattr(linking, "_BROADCAST_IDS", 0)
    sketches = (
        [0] * 500
        + [1, 2, 3]
        + [5 + 3 * n + step for n in range(7) for step in (0, 1)]
        + [-2]
    )
    sketches_df = make_df(spark, "id bigint, sketch bigint", list(enumerate(sketches)))
    linker = linking.BucketLinker(
        lambda a, b: -F.abs(a - b), -2, lambda a, b: F.abs(a - b) <= 1
    )
    components_df = linker.groups(
        sketches_df.selectExpr("id", "0 AS bucket"),
        sketches_df,
        lambda ids_df: sketches_df.toDF("id", "content").join(
            ids_df, "id", "left_semi"
        ),
        str(tmp_path),
    )
    expected = dict.fromkeys(range(1, 503), 0) | {n + 1: n for n in range(503, 517, 2)}
    assert dict(components_df.collect()) == expected


def test_near_duplicates_match_brute_force_including_edge_cases(spark):
    generator, texts = TextGenerator(5), [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É b",
        "é b",
        "a b c d",
        "a b c d e",
    ]
    for length in (9, 20, 60, 150, 400):
        revisions = [generator.prose(length)]
        for _ in range(6):
            revisions.append(generator.edit(revisions[-1], 1 + length // 45))
        texts += revisions + [
            generator.edit(revisions[0], n_edits) for n_edits in range(9)
        ]
    # A Jaccard similarity of 6/8 exactly meets the threshold; 5/7 falls below it.
    for length in (11, 10):
        words = generator.words(length)
        texts += [" ".join(words), "\n".join([*words[:-1], "else"]).upper()]
    generator.shuffle(texts)

    shingle_sets = [shingles(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.75
    ]
    components = find_connected_components(range(len(texts)), edges)
    expected = [
        (n, len(shingle_sets[n]), min_id, n == min_id)
        for n, min_id in components.items()
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "one")]
    result_df = BitMinHash().near_duplicates(make_docs_df(spark, rows))
    assert bag(result_df) == bag([*expected, expected[0], (None, 1, None, True)])


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimate_corrects_for_random_collisions(spark, bits):
    generator = TextGenerator(bits)
    minhash = BitMinHash(bits=bits)
    texts = [generator.prose(300)]
    texts += [generator.edit(texts[0], n_edits) for n_edits in range(0, 300, 6)]
    signatures_df = minhash.signatures(make_docs_df(spark, texts))
    base_signature = signatures_df.first().signature
    assert len(base_signature) * 64 == 256 * bits
    estimates = signatures_df.select(
        minhash.estimate(col("signature"), lit(base_signature))
    ).collect()
    exact_similarities = [jaccard(shingles(texts[0]), shingles(text)) for text in texts]
    errors = [
        row[0] - similarity for row, similarity in zip(estimates, exact_similarities)
    ]
    assert errors[0] == 0
    assert max(map(abs, errors)) < 0.25
    assert abs(sum(errors) / len(errors)) < 0.03


def test_handles_empty_input_and_rejects_invalid_bit_width(spark):
    assert BitMinHash().near_duplicates(make_docs_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="bits"):
        BitMinHash(bits=3)
