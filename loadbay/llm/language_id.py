"""Language identification using averaged subword embeddings and softmax (Joulin et al., 2017)."""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from loadbay.llm.batches import (
    Words,
    to_code_points,
    normalize_letters,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    segment_sum,
    text_or_empty,
)
from loadbay.llm.training import SampleLimit

UNDETERMINED = "und"
SAMPLE_LIMIT = SampleLimit(docs=2000, text_bytes=8 * 2**20)

_BUCKET_BITS = 17
_MAX_SUBWORD_LENGTH = 4
_SNIPPETS_PER_STEP = 64
# A word with more subwords than this contributes a random contiguous slice to a snippet.
_SUBWORDS_PER_WORD = 128
_CALIBRATION_SNIPPETS = 4000


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier. Create one with :meth:`fit`.

    The logits for a text with ``n`` subwords are scaled by ``sharpness * n ** growth``, since a
    mean embedding alone does not reflect how much evidence the text provides.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample: SampleLimit = SAMPLE_LIMIT,
        dimensions: int = 12,
        steps: int = 1000,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and non-null ``lang`` of a bounded ``sample`` of ``docs``.

        Gradient descent runs on random snippets of one or more words, so the model also handles
        short texts. A fifth of the sample is held out to calibrate the scores, so that a score is
        the probability that the prediction is correct.
        """
        sampled, _ = sample.draw(
            docs, docs.select("doc_id", col("lang").alias("label"))
        )
        table = sampled.toArrow().sort_by(
            [(name, "ascending") for name in sampled.columns]
        )
        encoded = pc.dictionary_encode(table["label"].combine_chunks())
        rng = np.random.default_rng(seed)
        weights = rng.normal(0, dimensions**-0.5, (dimensions, len(encoded.dictionary)))
        embeddings = np.zeros((dimensions, 2**_BUCKET_BITS), np.float32)
        model = cls(tuple(encoded.dictionary.to_pylist()), embeddings, weights)

        words = Words.of(normalize_letters(table["text"].combine_chunks()))
        examples = _TrainingExamples(
            words, *_hash_subwords(words.vocabulary), encoded.indices.to_numpy()
        )
        doc_indices = np.flatnonzero(words.counts)
        if not len(doc_indices):
            return model
        doc_indices = doc_indices[
            np.argsort(examples.labels[doc_indices], kind="stable")
        ]
        labels = examples.labels[doc_indices]
        is_holdout = (
            np.arange(len(doc_indices)) - labels.searchsorted(labels)
        ) % 5 == 4
        for step in range(steps):
            snippets = examples.snippets(
                doc_indices[~is_holdout], _SNIPPETS_PER_STEP, 16, rng
            )
            model._descend(*snippets, rate=1 - step / steps)
        calibration_indices = (
            doc_indices[is_holdout] if is_holdout.any() else doc_indices
        )
        snippets = examples.snippets(
            calibration_indices, _CALIBRATION_SNIPPETS, 64, rng
        )
        return model._calibrated(*snippets)

    def identify(self, docs: DataFrame, reject_below: float = 0.9) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, its ``score`` from 0 to 1, and ``rejected``.

        Prediction uses the full text and no other features, and needs no shuffle. ``lang_pred`` is
        the most probable language, with ties going to the one seen first in training; ``rejected``
        flags low-confidence predictions. A text that is null or has no letters is labelled ``und``
        with score 0 and rejected, as is every text if the model has no languages. Each input row
        produces one output row, including duplicates and rows with a null id.
        """
        passthrough = ["doc_id", text_or_empty().rlike(r"\p{L}").alias("has_letter")]
        predictions = map_texts(
            docs, self._guess, "guess string, confidence double", passthrough
        )
        return predictions.select(
            "doc_id",
            when(col("has_letter"), col("guess"))
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            when(col("has_letter"), col("confidence")).otherwise(0.0).alias("score"),
        ).withColumn("rejected", col("score") < reject_below)

    def _guess(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        words = Words.of(normalize_letters(texts))
        buckets, offsets = _hash_subwords(words.vocabulary)
        sums = _sum_pool(
            _sum_pool(self.embeddings, buckets, offsets), words.codes, words.offsets
        )
        subword_counts = segment_sum(np.diff(offsets)[words.codes], words.offsets)
        probs = self._probabilities(sums, subword_counts)
        return pa.array(self.languages).take(probs.argmax(1)), probs.max(1)

    def _probabilities(
        self, sums: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        scale = self.sharpness * np.maximum(subword_counts, 1) ** (self.growth - 1)
        logits = (sums * scale).T @ self.weights
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return exp_logits / exp_logits.sum(1, keepdims=True)

    def _descend(
        self, buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray, rate: float
    ) -> None:
        """Run one gradient descent step on the cross-entropy loss of a batch of snippets."""
        sums = _sum_pool(self.embeddings, buckets, offsets)
        subword_counts = np.diff(offsets)
        errors = self._probabilities(sums, subword_counts)
        errors[np.arange(len(labels)), labels] -= 1
        # Each subword gets only a fraction of its snippet's gradient, so raise its learning rate.
        updates = (-4 * rate * self.weights @ errors.T / subword_counts).astype(
            np.float32
        )
        for dimension, update in zip(self.embeddings, updates):
            np.add.at(dimension, buckets, np.repeat(update, subword_counts))
        self.weights[:] -= rate * (sums / subword_counts) @ errors / len(labels)

    def _calibrated(
        self, buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> "LanguageIdentifier":
        sums = _sum_pool(self.embeddings, buckets, offsets)
        subword_counts = np.diff(offsets)

        def log_loss(model: LanguageIdentifier) -> float:
            label_probs = model._probabilities(sums, subword_counts)[
                np.arange(len(labels)), labels
            ]
            return -np.log(label_probs + 1e-12).mean()

        grid = product(2 ** np.arange(-7, 2, 0.5), (0.0, 0.25, 0.5))
        return min(
            (replace(self, sharpness=s, growth=g) for s, g in grid), key=log_loss
        )


@dataclass(frozen=True)
class _TrainingExamples:
    """Tokenized, labelled texts and the hashed subwords of each vocabulary word."""

    words: Words
    buckets: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray

    def snippets(
        self,
        doc_indices: np.ndarray,
        batch_size: int,
        max_words: int,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample random, mostly short word spans and return their subwords, offsets and labels."""
        doc_indices = rng.choice(doc_indices, batch_size)
        word_counts = self.words.counts[doc_indices]
        lengths = np.minimum(
            (max_words ** rng.random(batch_size)).astype(np.int64), word_counts
        )
        starts = self.words.offsets[doc_indices] + rng.integers(
            word_counts - lengths + 1
        )
        codes = self.words.codes[concat_ranges(starts, lengths)]
        full_sizes = self.offsets[codes + 1] - self.offsets[codes]
        sizes = np.minimum(full_sizes, _SUBWORDS_PER_WORD)
        subwords = concat_ranges(
            self.offsets[codes] + rng.integers(full_sizes - sizes + 1), sizes
        )
        return (
            self.buckets[subwords],
            lengths_to_offsets(sizes)[lengths_to_offsets(lengths)],
            self.labels[doc_indices],
        )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-grams of each ``<word>``, and the per-word offsets."""
    codes, bounds = to_code_points(pc.binary_join_element_wise("<", words, ">", ""))
    remaining_chars = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(codes))
    is_valid = remaining_chars[:, None] > np.arange(_MAX_SUBWORD_LENGTH)
    is_valid[bounds[:-1], 0] = is_valid[bounds[1:] - 1, 0] = False
    buckets = np.empty(is_valid.shape, np.int64)
    rolling_hash = np.zeros(len(codes), np.uint64)
    for shift in range(_MAX_SUBWORD_LENGTH):
        rolling_hash = (rolling_hash + np.roll(codes, -shift)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        buckets[:, shift] = rolling_hash >> 64 - _BUCKET_BITS
    return (
        buckets[is_valid],
        lengths_to_offsets(is_valid.ravel())[bounds * _MAX_SUBWORD_LENGTH],
    )


def _sum_pool(
    vectors: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the selected columns between consecutive offsets, one row at a time to save memory."""
    indices = indices.astype(np.intp, copy=False)
    return np.stack([segment_sum(row.take(indices), offsets) for row in vectors])
