"""Test the backtracking encoder and offset table against naive BPE and the tokenizers library."""

import hashlib
import json
import random
import time
import tracemalloc
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadbay.llm import bpe, queries, tokenizer
from loadbay.llm.tokenizer import LibraryEncoder, read_tokenizer
from tests.helpers import generate_all_texts, bag, make_df, get_query_plan
from tests.llm.corpora import make_docs_df, make_edge_case_rows, get_tokenizer_path

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@cache
def tools(name):
    tokenizer_json = read_tokenizer(get_tokenizer_path(name))
    encoders = bpe.BacktrackingEncoder(tokenizer_json), LibraryEncoder(tokenizer_json)
    return Tokenizer.from_str(tokenizer_json), encoders, bpe.OffsetTable(tokenizer_json)


def reference_round_trip(text, name=FILES[0]):
    reference = tools(name)[0]
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def apply_merges_naively(word, merges, word_end):
    tokens = [*word[:-1], word[-1] + word_end]
    while True:
        pairs = enumerate(zip(tokens, tokens[1:]))
        candidates = [
            (merges.index(pair), pos) for pos, pair in pairs if pair in merges
        ]
        if not candidates:
            return tokens
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = ["".join(tokens[pos : pos + 2])]


@pytest.mark.parametrize("word_end", ["", "</w>"])
@pytest.mark.parametrize("seed", range(10))
def test_backtracking_matches_naive_bpe_for_random_merge_tables(seed, word_end):
    rng = random.Random(seed)
    tokens = list(dict.fromkeys(["a", "b", f"a{word_end}", f"b{word_end}"]))
    merges = []
    while len(merges) < 20:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if "</w>" not in left and left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    table = bpe.MergeTable(
        {token: n for n, token in enumerate(tokens)}, merges, word_end
    )
    for word in generate_all_texts("ab", 8)[1:]:
        assert [tokens[n] for n in table.encode(word)] == apply_merges_naively(
            word, merges, word_end
        )


TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "'s", "the", "ING", "́", "<|endoftext|>", "!,", "É", "İ"]
)


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.text(max_size=6) | TEXT_FRAGMENTS).map("".join), max_size=3)
)
def test_round_trip_matches_reference_for_arbitrary_text(name, texts):
    _, encoders, offset_table = tools(name)
    for encoder in encoders:
        ids = encoder.encode(pa.array(texts, pa.string()))
        actual = list(zip(ids.to_pylist(), offset_table.decode(ids).to_pylist()))
        assert actual == [reference_round_trip(text, name) for text in texts]


def test_encoding_matches_reference_for_entire_vocabulary():
    reference, (encoder, _), _ = tools(FILES[0])
    words = sorted(token.removesuffix("</w>") for token in reference.get_vocab())
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(words, add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(words)).to_pylist() == expected


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_WORDS", 4)
    for text in (
        "One, two, three!",
        "four Two one",
        "three; five.",
        "One, two, three!",
    ):
        for encoder in tools(FILES[0])[1]:
            assert (
                encoder.encode(pa.array([text]))[0].as_py()
                == reference_round_trip(text)[0]
            )


def measure_encoder_memory_growth(texts):
    """Encode texts one at a time and return the encoder's memory growth in bytes."""
    encoder = bpe.BacktrackingEncoder(read_tokenizer())
    encoder.encode(pa.array(["first"]))
    tracemalloc.start()
    try:
        baseline_bytes = pa.total_allocated_bytes()
        for text in texts:
            encoder.encode(pa.array([text]))
        return (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()


def test_word_cache_has_low_memory_overhead_per_entry():
    numbers = range(10_000, 30_000)
    assert measure_encoder_memory_growth([" ".join(map(str, numbers))]) < 50 * len(
        numbers
    )


def test_word_cache_enforces_byte_limit_for_long_words(monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 50_000, raising=False)
    assert (
        measure_encoder_memory_growth(str(number) * 200 for number in range(100, 400))
        < 400_000
    )


def test_encodes_long_word_in_subquadratic_time():
    word = "ab" * 50_000 + "a" * 100_001
    encoder = tools(FILES[0])[1][0]
    start_time = time.process_time()
    ids = encoder.encode(pa.array([word]))[0].as_py()
    assert time.process_time() - start_time < 20
    assert ids == reference_round_trip(word)[0]


def test_round_trip_preserves_edge_case_rows_without_shuffle(spark):
    decoded_df = bpe.decode(bpe.encode(make_docs_df(spark, make_edge_case_rows())))
    assert bag(decoded_df) == bag(
        (n, *reference_round_trip(text)) for n, text in make_edge_case_rows()
    )
    assert "Exchange" not in get_query_plan(decoded_df)
    assert bpe.decode(bpe.encode(make_docs_df(spark, []))).count() == 0


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = make_df(
        spark,
        "ids array<int>, text int",
        [(None, 1), ([], 1), ([0, None, -1, 99999, 1], 1)],
    )
    assert [row.text for row in bpe.decode(encoded_df).collect()] == ["", "", '! "']


def test_rejects_options_that_alter_merges():
    config = json.loads(read_tokenizer())
    config["model"]["dropout"] = 0.5
    with pytest.raises(ValueError, match="dropout"):
        bpe.BacktrackingEncoder(json.dumps(config))


def test_corpus_digests_match_reference(spark, data_dir):
    def compute_digests(doc):
        ids, decoded = reference_round_trip(doc["text"])
        texts = " ".join(map(str, ids)), decoded
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    assert bag(queries.bpe_round_trip(spark, data_dir)) == bag(
        map(compute_digests, docs)
    )
