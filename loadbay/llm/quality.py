"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each document from its text features. Other documents with the same path and
host provide the prior, which shrinks towards the corpus mean when there are few of them.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
)

from loadbay.functions.columns import as_column
from loadbay.llm.batches import (
    Words,
    to_code_points,
    map_texts,
    segment_sum,
    flatten_list_array,
)
from loadbay.llm.training import SampleLimit, sigmoid
from loadbay.operators.skew import skew_join
from loadbay.workspace import new_folder, scratch_folder, stage

SAMPLE_LIMIT = SampleLimit(docs=10_000, text_bytes=64 * 2**20)

_NUM_FEATURES = 12
_KNOTS = (0.1, 0.3, 0.5, 0.7, 0.9)
_NEWTON_STEPS = 20
# Clip site priors away from 0 and 1 so that strong text evidence can always outweigh them.
_RATE_MARGIN = 1e-3
# Bounds on prior strength, as an equivalent number of documents.
_WEAKEST, _STRONGEST = 1.0, 1e9


def extract_host(url: str | Column) -> Column:
    """Return the lowercased host of a URL, without a leading ``www.``."""
    return regexp_replace(
        lower(try_parse_url(as_column(url), lit("HOST"))), r"^www\.", ""
    )


def extract_first_path_segment(url: str | Column) -> Column:
    """Return the first directory in a URL's path, or an empty string if there is none."""
    return regexp_extract(try_parse_url(as_column(url), lit("PATH")), "^/([^/]*)/", 1)


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model over text statistics, piecewise linear in each feature."""

    knots: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    base_rate: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_limit: SampleLimit = SAMPLE_LIMIT,
    ) -> "QualityClassifier":
        """Train on a sample of the documents with a 0 or 1 ``label``, capped by ``sample_limit``.

        Unless the sample contains both classes, the model gives every text zero evidence.
        """
        sample, label_counts = sample_limit.draw(docs, labels)
        base_rate = (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 1.5)
        table = map_texts(
            sample, _extract_features, "traits array<double>", ["doc_id", "label"]
        ).toArrow()
        table = table.sort_by("doc_id")
        is_positive = table["label"].to_numpy() == 1
        features = flatten_list_array(table["traits"])[0].reshape(-1, _NUM_FEATURES)
        weights = np.zeros(1 + _NUM_FEATURES * (1 + len(_KNOTS)))
        if is_positive.all() or not is_positive.any():
            return cls(
                np.zeros((len(_KNOTS), _NUM_FEATURES)),
                np.ones(_NUM_FEATURES),
                weights,
                base_rate,
            )

        model = cls(
            np.quantile(features, _KNOTS, axis=0),
            features.std(0) + 0.01,
            weights,
            base_rate,
        )
        design = model._design(features)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design @ weights)
            hessian = (design.T * probs * (1 - probs)) @ design + np.eye(len(weights))
            weights -= np.linalg.solve(
                hessian, design.T @ (probs - is_positive) + weights
            )
        # Subtract the sample log-odds to get a log-likelihood ratio that works with any prior.
        weights[0] -= log(is_positive.sum() / (~is_positive).sum())
        return model

    def assess(
        self, docs: DataFrame, host: str | Column, path: str | Column
    ) -> DataFrame:
        """Score each document's full text, then adjust the score with :func:`apply_site_priors`.

        Texts are read once and never shuffled. Null text is scored as an empty string. Returns one
        row per input row, including duplicates and rows with a null id. Other columns are ignored.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [self._design(*_extract_features(texts)) @ self.weights]

        keep = ["doc_id", as_column(host).alias("host"), as_column(path).alias("path")]
        return apply_site_priors(
            map_texts(docs, score_batch, "evidence double", keep), self.base_rate
        )

    def _design(self, features: np.ndarray) -> np.ndarray:
        deltas = (features - self.knots[:, None]) / self.scales
        return np.hstack(
            [
                np.ones((len(features), 1)),
                deltas[len(deltas) // 2],
                *np.maximum(deltas, 0),
            ]
        )


def apply_site_priors(docs: DataFrame, base_rate: float) -> DataFrame:
    """Add ``host_rate``, ``path_rate``, ``score`` and ``kept`` to classifier output.

    ``docs`` has ``doc_id``, ``host``, ``path`` and ``evidence``, the log-likelihood ratio of being
    high quality (null is treated as 0). Combined with ``base_rate``, it gives each document a soft
    label, and these are summed per path and host. Host rates are shrunk towards the corpus rate,
    and path rates towards the rate of the rest of their host. Lower between-group variance means
    stronger shrinkage. ``path_rate`` is the document's leave-one-out prior, ``score`` is its
    posterior, and it is kept if ``score >= 0.5``. A null host or path is treated as a regular
    group. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    evidence = coalesce("evidence", lit(0.0))
    prob = _posterior(evidence, lit(base_rate))
    with scratch_folder(spark, "quality") as folder:
        site = struct("host", "path").alias("site")
        docs = stage(docs.select("doc_id", site, "evidence"), folder)
        aggs = (
            count("*").alias("n"),
            F.sum(prob).alias("good"),
            F.sum(prob**2).alias("squares"),
        )
        path_stats = (
            docs.groupBy("site").agg(*aggs).withColumn("host", struct("site.host"))
        )
        priors = stage(_estimate_path_priors(stage(path_stats, folder), folder), folder)
        path_rate = (col("good") - prob) / (col("n") - 1)
        scored = skew_join(docs, priors, ["site"], "inner").select(
            "doc_id",
            "site.*",
            "evidence",
            "host_rate",
            path_rate.alias("path_rate"),
            _posterior(evidence, path_rate).alias("score"),
        )
        return stage(
            scored.withColumn("kept", col("score") >= 0.5), new_folder(spark, "quality")
        )


def _estimate_path_priors(path_stats: DataFrame, folder: str) -> DataFrame:
    """Return ``host_rate`` per ``site``, plus ``good`` and ``n`` with prior pseudo-counts added.

    The prior strength at each level is the ratio of document-level variance to between-group
    variance. Both are estimated with a nested ANOVA, which needs only a few aggregates.
    """
    n = col("n").cast("double")
    positives = col("good")
    host_stats = path_stats.groupBy("host").agg(
        F.sum(n).alias("n"),
        F.sum(positives).alias("good"),
        F.sum("squares").alias("squares"),
        count("*").alias("paths"),
        F.sum(positives**2 / n).alias("path_squares"),
        F.sum(n**2).alias("path_sizes"),
    )
    host_stats = stage(host_stats, folder)
    totals = host_stats.agg(
        *(F.sum(name).alias(name) for name in host_stats.columns[1:]),
        count("*").alias("hosts"),
        F.sum(positives**2 / n).alias("host_squares"),
        F.sum(n**2).alias("host_sizes"),
        F.sum(col("path_sizes") / n).alias("nested_sizes"),
    ).first()
    mean, host_strength, path_strength = (
        _variance_ratios(totals) if totals.hosts else (0.5, 1, 1)
    )

    host_stats = host_stats.select(
        "host",
        (n + host_strength).alias("host_n"),
        (positives + mean * host_strength).alias("host_good"),
    )
    other_paths_n = col("host_n") - n
    # The prior is weaker when paths vary widely or the rest of the host has little data.
    strength = 1 / (1 / path_strength + 1 / other_paths_n)
    return skew_join(path_stats, host_stats, ["host"], "inner").select(
        "site",
        (col("host_good") / col("host_n")).alias("host_rate"),
        (positives + strength * (col("host_good") - positives) / other_paths_n).alias(
            "good"
        ),
        (n + strength).alias("n"),
    )


def _variance_ratios(totals: Row) -> tuple[float, float, float]:
    """Return the corpus mean and the host and path prior strengths, in equivalent documents."""

    def estimate_variance(sum_squares: float, divisor: float) -> float:
        return max(sum_squares, 0) / divisor if divisor > 1e-6 else 0.0

    def prior_strength(between: float) -> float:
        is_estimable = between > 1e-12 and totals.n > totals.paths
        return (
            min(max(within / between, _WEAKEST), _STRONGEST)
            if is_estimable
            else _STRONGEST
        )

    within = estimate_variance(
        totals.squares - totals.path_squares, totals.n - totals.paths
    )
    between_paths = estimate_variance(
        totals.path_squares
        - totals.host_squares
        - within * (totals.paths - totals.hosts),
        totals.n - totals.nested_sizes,
    )
    noise_term = within * (totals.hosts - 1)
    path_term = between_paths * (totals.nested_sizes - totals.path_sizes / totals.n)
    between_hosts = estimate_variance(
        totals.host_squares - totals.good**2 / totals.n - noise_term - path_term,
        totals.n - totals.host_sizes / totals.n,
    )
    return (
        totals.good / totals.n,
        prior_strength(between_hosts),
        prior_strength(between_paths),
    )


def _posterior(evidence: Column, prior: Column) -> Column:
    prior = least(greatest(prior, lit(_RATE_MARGIN)), lit(1 - _RATE_MARGIN))
    return prior / (prior + (1 - prior) * exp(-evidence))


def _extract_features(texts: pa.Array) -> list[np.ndarray]:
    """Compute length, word shape and repetition features for each text."""
    words = Words.of(texts)
    vocabulary = words.vocabulary
    counts = np.maximum(words.counts, 1)
    code_points, offsets = to_code_points(vocabulary)
    lengths = np.diff(offsets)
    num_letters = segment_sum(
        np.strings.isalpha(code_points.view("<U1")).astype(np.int64), offsets
    )
    text_indices, codes, freqs = words.tally()

    def normalized_sum(
        values: np.ndarray, indices: np.ndarray = text_indices
    ) -> np.ndarray:
        return np.bincount(indices, values, len(texts)) / counts

    def mean(word_values: np.ndarray | pa.Array) -> np.ndarray:
        return normalized_sum(np.asarray(word_values)[codes] * freqs)

    word_rows = words.owners
    is_repeat = (words.codes[1:] == words.codes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    features = (
        np.log1p(words.counts),
        np.log1p(mean(lengths)),
        mean(np.asarray(pc.utf8_is_upper(vocabulary)) & (num_letters > 1)),
        mean(pc.utf8_is_title(vocabulary)),
        mean(num_letters == 0),
        mean((num_letters > 0) & (lengths - num_letters > 1)),
        mean((num_letters == lengths) & (lengths <= 3)),
        mean(pc.ends_with(vocabulary, ".")),
        mean(pc.ends_with(vocabulary, ",")),
        normalized_sum(is_repeat, word_rows[1:]),
        normalized_sum(np.ones(len(freqs))),
        np.sqrt(normalized_sum(freqs * (freqs - 1.0)) / counts),
    )
    return [np.column_stack(features)]
