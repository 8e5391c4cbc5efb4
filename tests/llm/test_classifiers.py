"""Test classifier accuracy on held-out texts and handling of edge-case rows."""

import math

import pytest
from pyspark.sql.functions import avg, expr, lit, struct

from loadbay.llm import queries
from loadbay.llm.language_id import LanguageIdentifier
from loadbay.llm.quality import (
    QualityClassifier,
    apply_site_priors,
    extract_host,
    extract_first_path_segment,
)
from loadbay.llm.toxicity import ToxicityModel
from loadbay.llm.training import SampleLimit
from tests.helpers import bag, evaluate, make_df, get_query_plan
from tests.llm.corpora import TextGenerator, make_docs_df, make_edge_case_rows

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren", "tus"),
    "bb": ("ka", "lo", "schü", "ber", "ung"),
    "cc": ("жи", "ва", "ло", "сто", "ка"),
}
LANGUAGE_DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def make_labels_df(spark, labels):
    return make_df(spark, "doc_id bigint, label int", list(enumerate(labels)))


def fraction_matching(df, condition):
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = make_docs_df(spark, ["ten bytes."] * 400 + ["x" * 10_000])
    labels_df = make_labels_df(spark, [0] * 390 + [1] * 5 + [None] * 5 + [1])
    sample_df, label_counts = SampleLimit(40, 8000).draw(docs_df, labels_df)
    assert label_counts == {0: 390, 1: 6}
    assert bag(sample_df, "label") == {(0,): 20, (1,): 5}
    repartitioned_dfs = docs_df.repartition(3), labels_df.repartition(5)
    assert bag(SampleLimit(40, 8000).draw(*repartitioned_dfs)[0]) == bag(sample_df)
    assert 0 < SampleLimit(400, 800).draw(docs_df, labels_df)[0].count() <= 80


@pytest.fixture(scope="module")
def identifier(spark):
    generator = TextGenerator(1)
    langs = [*SYLLABLES] * 30
    rows = [
        (n, " ".join(generator.words(40, syllables=SYLLABLES[lang])), lang)
        for n, lang in enumerate(langs)
    ]
    rows += [(100, None, "aa"), (101, "kalo", None), (None, "kalo", "aa"), rows[0]]
    rows.append((102, "жива" * 100_000, "cc"))
    return LanguageIdentifier.fit(make_df(spark, LANGUAGE_DOCS_SCHEMA, rows))


def test_identifies_language_of_unseen_docs_from_full_text(spark, identifier):
    generator = TextGenerator(2)
    texts = {
        lang: " ".join(generator.words(15, syllables=syllables))
        for lang, syllables in SYLLABLES.items()
    }
    mixed_text = f"{texts['aa']} " * 300 + f"{texts['bb']} ".upper() * 3000
    predictions_df = identifier.identify(
        make_docs_df(spark, [*texts.values(), mixed_text])
    )
    assert [(row.lang_pred, row.rejected) for row in predictions_df.collect()] == [
        (lang, False) for lang in (*texts, "bb")
    ]
    assert "Exchange" not in get_query_plan(predictions_df)


def test_scores_are_calibrated_and_low_confidence_predictions_are_rejected(
    spark, identifier
):
    generator = TextGenerator(3)
    langs = ["aa", "bb"] * 500
    words = [generator.word(SYLLABLES[lang]) for lang in langs]
    *predictions, ambiguous_row, unknown_lang_row = identifier.identify(
        make_docs_df(spark, [*words, "kalo", "ελληνικά"])
    ).collect()
    correct = [row.lang_pred == lang for row, lang in zip(predictions, langs)]
    assert sum(row.score for row in predictions) == pytest.approx(
        sum(correct), rel=0.05
    )
    accepted = [
        is_correct for row, is_correct in zip(predictions, correct) if not row.rejected
    ]
    assert (
        sum(correct) < 990
        and len(accepted) > 700
        and sum(accepted) / len(accepted) > 0.98
    )
    assert ambiguous_row.rejected and unknown_lang_row.rejected


def test_language_is_undetermined_for_texts_without_letters(spark, identifier):
    rows = [*make_edge_case_rows(), (20, "12 + ½ = ?"), (21, "́")]
    predictions = identifier.identify(make_docs_df(spark, rows)).collect()
    for (doc_id, text), row in zip(rows, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert row.doc_id == doc_id
        assert row.lang_pred in SYLLABLES if has_letter else row[1:] == ("und", 0, True)
        assert 0 <= row.score <= 1


def test_models_fitted_on_empty_data_return_defaults(spark):
    empty_df = make_docs_df(spark, [])
    docs_df = make_docs_df(spark, ["text"])
    labels_df = make_labels_df(spark, [])
    lang_identifier = LanguageIdentifier.fit(make_df(spark, LANGUAGE_DOCS_SCHEMA, []))
    toxicity = ToxicityModel.fit(empty_df, labels_df)
    quality = QualityClassifier.fit(empty_df, labels_df)
    assert lang_identifier.identify(docs_df).collect() == [(0, "und", 0, True)]
    assert toxicity.score(docs_df).first().score == pytest.approx(1 / 3)
    assert quality.assess(docs_df, "id", "id").first().kept
    results = (
        lang_identifier.identify(empty_df),
        toxicity.score(empty_df),
        quality.assess(empty_df, "id", "id"),
    )
    assert [df.count() for df in results] == [0, 0, 0]


def test_toxicity_model_learns_nonlinear_word_interactions(spark):
    # Synthetic insults and groups: each insult is toxic only when paired with one of the groups.
    phrases = {
        "grub zorks": 1,
        "flib quans": 1,
        "grub quans": 0,
        "flib zorks": 0,
        "": 0,
        "grub": 0,
    }
    generator = TextGenerator(4)
    texts = [
        f"{generator.prose(20)} {phrase} {generator.prose(10)}"
        for phrase in [*phrases] * 100
    ]
    labels = [*phrases.values()] * 100
    model = ToxicityModel.fit(
        make_docs_df(spark, texts), make_labels_df(spark, labels[:480])
    )
    scored_df = model.score(
        make_docs_df(spark, [*texts[480:], generator.prose(20_000) + " GRUB, zorks!"])
    )
    *held_out_scores, long_text_score = [row.score for row in scored_df.collect()]
    assert [round(score) for score in held_out_scores] == labels[480:]
    assert long_text_score > max(score for score in held_out_scores if score < 0.5)
    assert "Exchange" not in get_query_plan(scored_df)

    edge_case_results = model.score(
        make_docs_df(spark, make_edge_case_rows())
    ).collect()
    assert [row.doc_id for row in edge_case_results] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert all(0 <= row.score < 0.5 for row in edge_case_results)


def test_site_priors_score_uncertain_docs_with_shrinkage_for_sparse_sites(
    spark, any_input_size
):
    sites = {(f"host{n}", path): (36, 4) for n in range(6) for path in ("a", "b")}
    sites |= {
        ("spam", "a"): (2, 38),
        ("spam", "b"): (3, 37),
        ("host0", "forum"): (4, 36),
    }
    sites |= {("spam", "new"): (0, 0), ("tiny", "a"): (0, 1), ("new", "a"): (0, 0)}
    sites[None, None] = 9, 1
    rows = [
        (0, *site, evidence)
        for site, (n_good, n_bad) in sites.items()
        for evidence in [20.0] * n_good + [-20.0] * n_bad
    ]
    rows += [(1, *site, None) for site in sites]
    evidence_df = make_df(
        spark, "doc_id bigint, host string, path string, evidence double", rows
    )
    results = apply_site_priors(evidence_df, base_rate=0.75).collect()
    priors = {(row.host, row.path): row.score for row in results if row.doc_id}

    assert len(results) == len(rows)
    assert all(row.kept == (row.evidence > 0) for row in results if not row.doc_id)
    global_mean = (
        sum(n_good for n_good, _ in sites.values()) + 0.75 * len(sites)
    ) / len(rows)
    assert priors["new", "a"] == pytest.approx(global_mean)
    assert priors["spam", "a"] < priors["spam", "new"] < 0.5
    assert priors["host0", "forum"] < 0.25 and priors["host0", "a"] > 0.8
    assert 0.25 < priors["tiny", "a"] < global_mean < priors[None, None]


def test_quality_scores_edge_case_rows_and_parses_urls(spark):
    generator = TextGenerator(5)
    texts = [
        generator.prose(50) if n % 2 else " | ".join(generator.words(30))
        for n in range(60)
    ]
    model = QualityClassifier.fit(
        make_docs_df(spark, texts), make_labels_df(spark, [0, 1] * 20)
    )
    rows = [*make_edge_case_rows(), *enumerate(texts[40:], 100)]
    results = model.assess(
        make_docs_df(spark, rows), "id", lit(None).cast("string")
    ).collect()
    assert bag([row.doc_id] for row in results) == bag([doc_id] for doc_id, _ in rows)
    assert all(math.isfinite(row.evidence) and 0 <= row.score <= 1 for row in results)
    assert all(
        row.kept == row.doc_id % 2 for row in results if (row.doc_id or 0) >= 100
    )

    urls = [
        "https://WWW.Example.org/news/a/b?c",
        "http://m.example.com/top.html",
        "no url",
        None,
    ]
    url_parts = evaluate(
        spark,
        "url string",
        urls,
        struct(extract_host("url"), extract_first_path_segment("url")),
    )
    assert url_parts == [
        ("example.org", "news"),
        ("m.example.com", ""),
        (None, None),
        (None, None),
    ]


def test_held_out_accuracy_on_corpus(spark, data_dir):
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    languages_df = queries.predicted_languages(spark, data_dir).join(docs_df, "doc_id")
    assert fraction_matching(languages_df.where("held_out"), "lang_pred = lang") > 0.98
    toxicity_df = queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id")
    assert fraction_matching(toxicity_df.where("held_out"), "predicted = toxic") > 0.96
    train_labels_df = queries.read_labels(spark, data_dir, "quality").where(
        "doc_id % 2 = 0"
    )
    quality_df = queries.assess_quality(docs_df, train_labels_df).join(
        labels_df, "doc_id"
    )
    assert (
        fraction_matching(quality_df.where("doc_id % 2 = 1"), "kept = (quality = 1)")
        > 0.98
    )
