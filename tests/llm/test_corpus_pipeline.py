"""Test that each pipeline stage handles its target documents and leaves clean ones unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loadbay.workspace import stage
from tests.helpers import bag
from tests.llm.corpora import (
    TextGenerator,
    get_tokenizer_path,
    with_conflicting_columns,
)

JUNK = range(80, 100)
SHARING = 100
EXACT_COPY = 101
NEAR_COPY = 102
NO_TEXT = {103, 104}


@pytest.fixture(scope="module")
def texts():
    generator = TextGenerator(1)
    texts = [
        "\n".join(generator.prose(generator.randint(60, 150)) for _ in "ab")
        for _ in range(80)
    ]
    texts += [
        " | ".join(generator.words(generator.randint(20, 200))).upper() for _ in JUNK
    ]
    texts.append(f"{generator.prose(90)}\n{texts[0].splitlines()[0]}")
    texts.append(texts[1])
    texts.append("\n".join(generator.edit(line, 1) for line in texts[2].splitlines()))
    return [*texts, None, ""]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, texts):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": ("en", "en", None)[n % 3],
            "source": ("big", "big", "big", "small", None)[n % 5],
            "n_chars": None if text is None else len(text),
        }
        for n, (doc_id, text) in enumerate(
            [*enumerate(texts), (5, texts[5]), (None, "no id")]
        )
    ]
    labels = [{"doc_id": n, "quality": int(n not in JUNK)} for n in range(0, 100, 2)]
    pq.write_table(pa.Table.from_pylist(docs), corpus_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, folder, texts, tmp_path):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    stage_dfs = [docs_df]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], folder), str(tmp_path)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    _, filtered, line_deduped, doc_deduped, sampled, encoded = (
        df.collect() for df in stage_dfs
    )

    def get_doc_ids(rows):
        return {row.doc_id for row in rows} - NO_TEXT

    assert get_doc_ids(filtered) == {*range(80), SHARING, EXACT_COPY, NEAR_COPY, None}
    assert get_doc_ids(line_deduped) == get_doc_ids(filtered) - {EXACT_COPY}
    changed = {r.doc_id: (r.text, r.n_chars) for r in line_deduped if r not in filtered}
    unique_line = texts[SHARING].splitlines()[0]
    assert changed == {SHARING: (unique_line, len(unique_line))}
    assert get_doc_ids(doc_deduped) == get_doc_ids(line_deduped) - {NEAR_COPY}
    assert [row.doc_id for row in doc_deduped].count(5) == 1
    assert (
        set(sampled) < set(doc_deduped) and 0.3 < len(sampled) / len(doc_deduped) < 0.7
    )

    reference = Tokenizer.from_file(get_tokenizer_path())
    expected = bag(
        (r.doc_id, reference.encode(r.text or "", add_special_tokens=False).ids)
        for r in sampled
    )
    assert bag(row[:2] for row in encoded) == expected


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{folder}/{name}").slice(0, 0), tmp_path / name)
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.count(), result_df.columns[:2]) == (0, ["doc_id", "ids"])
