"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010)."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadbay.llm.batches import (
    Words,
    to_code_points,
    hash_strings,
    normalize_letters,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    segment_sum,
    flatten_list_array,
)
from loadbay.llm.training import SampleLimit, sigmoid

SAMPLE_LIMIT = SampleLimit(docs=8000, text_bytes=32 * 2**20)

_TERM_BITS = 31
_STEM_LENGTHS = range(3, 8)
# A word or stem is prominent if it occurs at least once per this many words of a text.
_PROMINENCE_CUTOFF = 200
_DOCS_PER_STEP = 128
# Critical value of the likelihood-ratio statistic at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine. Create one with :meth:`fit`.

    The terms of a text are its lowercased words and their stems. Features are binary, so a long
    text does not dilute an insult, and each has a second feature indicating prominence. The logit
    is the sum of the bias, the term weights and the pairwise dot products of the term factors. The
    interactions let a word be harmless alone but toxic when a group is also mentioned.
    """

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_limit: SampleLimit = SAMPLE_LIMIT,
        rank: int = 8,
        max_terms: int = 4096,
        steps: int = 800,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Fit the model on a bounded sample of the documents that have a 0 or 1 ``label``.

        Up to ``max_terms`` terms whose frequency differs most significantly between the classes
        get a weight and ``rank`` factors. If no term qualifies, every text is scored with the
        toxic class prior, which is 1/3 when there are no labels.
        """
        sample, label_counts = sample_limit.draw(docs, labels)
        table = map_texts(
            sample, _extract_term_lists, "terms array<int>", ["doc_id", "label"]
        ).toArrow()
        table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
        toxic = table["label"].to_numpy() == 1
        hashes, offsets = flatten_list_array(table["terms"])

        rng = np.random.default_rng(seed)
        terms = _select_informative_terms(hashes, offsets, toxic, max_terms)
        factors = rng.normal(0, 0.05, (len(terms), rank))
        model = cls(
            terms, np.zeros(len(terms)), factors, _log_odds(toxic.sum(), (~toxic).sum())
        )
        # The sample overrepresents the minority class, so correct the bias to the true prior.
        prior_correction = (
            _log_odds(label_counts.get(1, 0), label_counts.get(0, 0)) - model.bias
        )
        if len(terms):
            model = model._trained(*model._slots(hashes, offsets), toxic, steps, rng)
        return replace(model, bias=model.bias + prior_correction)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the full text is toxic.

        Returns one row per input row without a shuffle, including duplicates and null ids. A null
        or empty text scores the same as any text with no known terms. Other columns are ignored.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [
                sigmoid(self._logits(*self._slots(*_hash_terms(texts, self.terms)))[0])
            ]

        return map_texts(docs, score_batch, "score double")

    def _slots(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map hashes to their indices in ``terms``, dropping unknown ones and adjusting offsets."""
        indices = pc.index_in(hashes, pa.array(self.terms)).fill_null(-1).to_numpy()
        return indices[indices >= 0], lengths_to_offsets(indices >= 0)[offsets]

    def _logits(
        self, indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return logits and factor sums. Squaring the sum covers all pairs in linear time."""
        sums = segment_sum(self.factors[indices], offsets)
        linear = self.weights - 0.5 * np.square(self.factors).sum(1)
        return (
            self.bias
            + segment_sum(linear[indices], offsets)
            + 0.5 * np.square(sums).sum(1),
            sums,
        )

    def _trained(
        self,
        indices: np.ndarray,
        offsets: np.ndarray,
        toxic: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> "ToxicityModel":
        """Minimize the logistic loss with AdaGrad and an L1 penalty on weights and factors.

        The penalty zeroes out uninformative terms, whose noise would accumulate in long texts.
        """
        model = self
        lengths = np.diff(offsets)
        penalty = 0.3 / len(toxic)
        bias_opt = _AdaGrad(1.0, 0)
        weight_opt = _AdaGrad(2.0, penalty)
        factor_opt = _AdaGrad(0.2, penalty)
        for _ in range(steps):
            batch = rng.integers(len(toxic), size=_DOCS_PER_STEP)
            batch_terms = indices[concat_ranges(offsets[batch], lengths[batch])]
            logits, sums = model._logits(
                batch_terms, lengths_to_offsets(lengths[batch])
            )
            errors = (sigmoid(logits) - toxic[batch]) / len(batch)

            def sum_by_term(values: np.ndarray) -> np.ndarray:
                return np.bincount(
                    batch_terms, np.repeat(values, lengths[batch]), len(self.terms)
                )

            weight_grads = sum_by_term(errors)
            factor_grads = -weight_grads[:, None] * model.factors
            for dim, factor_sum in enumerate(sums.T):
                factor_grads[:, dim] += sum_by_term(errors * factor_sum)
            model = replace(
                model,
                bias=float(bias_opt.step(model.bias, errors.sum())),
                weights=weight_opt.step(model.weights, weight_grads),
                factors=factor_opt.step(model.factors, factor_grads),
            )
        return model


class _AdaGrad:
    def __init__(self, rate: float, penalty: float):
        self._rate = rate
        self._penalty = penalty
        self._squares = 1e-3

    def step(self, params: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        self._squares = self._squares + np.square(gradient)
        learning_rates = self._rate / np.sqrt(self._squares)
        updated = params - learning_rates * gradient
        return np.sign(updated) * np.maximum(
            np.abs(updated) - learning_rates * self._penalty, 0
        )


def _hash_terms(
    texts: pa.Array, known_terms: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return each text's distinct terms (at least those in ``known_terms``) and the text offsets.

    A term is the hash of a word or stem, with the lowest bit used as a prominence flag.
    """
    words = Words.of(normalize_letters(texts))
    doc_keys = words.owners << _TERM_BITS
    occurrences = []
    for hashes, vocab_mask in _hash_word_forms(words.vocabulary):
        terms = (hashes >> 65 - _TERM_BITS << 1).astype(np.int64)
        if known_terms is not None:
            vocab_mask &= np.asarray(
                pc.is_in(terms, pa.array(known_terms & ~1, pa.int64()))
            )
        word_mask = vocab_mask[words.codes]
        occurrences.append(doc_keys[word_mask] | terms[words.codes[word_mask]])
    entries, term_counts = np.unique(np.concatenate(occurrences), return_counts=True)
    prominent = entries[
        term_counts * _PROMINENCE_CUTOFF >= words.counts[entries >> _TERM_BITS]
    ]
    entries = np.sort(np.concatenate([entries, prominent | 1]))
    offsets = entries.searchsorted(np.arange(len(texts) + 1) << _TERM_BITS)
    return (entries & 2**_TERM_BITS - 1).astype(np.int32), offsets


def _hash_word_forms(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and a validity mask, first for whole words and then for each stem length."""
    code_points, offsets = to_code_points(words)
    lengths = np.diff(offsets)
    hashes = np.zeros(len(words), np.uint64)
    yield hash_strings(words), lengths > 0
    for length in range(1, _STEM_LENGTHS.stop):
        mask = lengths > length
        hashes[mask] = mix64(
            hashes[mask] + code_points[offsets[:-1][mask] + length - 1]
        )
        if length in _STEM_LENGTHS:
            yield hashes.copy(), mask


def _extract_term_lists(texts: pa.Array) -> list[pa.Array]:
    return [to_list_array(*_hash_terms(texts))]


def _select_informative_terms(
    hashes: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, max_terms: int
) -> np.ndarray:
    """Return the terms most strongly associated with the label according to a G-test."""
    terms, doc_freq = np.unique(hashes, return_counts=True)
    toxic_hashes = np.sort(hashes[np.repeat(toxic, np.diff(offsets))])
    toxic_freq = toxic_hashes.searchsorted(terms, "right") - toxic_hashes.searchsorted(
        terms
    )

    def log_likelihood(positives: np.ndarray, total: np.ndarray) -> np.ndarray:
        outcomes = positives, total - positives
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(total, 1)) for n in outcomes
        )

    split_ll = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        toxic.sum() - toxic_freq, len(toxic) - doc_freq
    )
    g_statistic = 2 * (split_ll - log_likelihood(toxic.sum(), len(toxic)))
    top_indices = np.argsort(-g_statistic, kind="stable")[:max_terms]
    return terms[top_indices[g_statistic[top_indices] >= _G_TEST_CRITICAL_VALUE]]


def _log_odds(toxic_count: int, clean_count: int) -> float:
    return float(np.log((toxic_count + 0.5) / (clean_count + 1)))
