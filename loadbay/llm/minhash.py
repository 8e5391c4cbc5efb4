"""Near-duplicate document detection with b-bit MinHash (Li and König, 2010)."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    sha2,
    shiftrightunsigned,
    size,
    unhex,
    when,
)

from loadbay.llm.batches import (
    Words,
    hash_strings,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    find_run_boundaries,
    mix64,
    concat_ranges,
    text_or_empty,
)
from loadbay.llm.linking import BucketLinker
from loadbay.workspace import new_folder, scratch_folder, stage

# Chunk size that keeps the shingle hashes in CPU cache while all permutations are applied.
_SHINGLES_AT_ONCE = 2**15
# Prune a candidate pair only if its estimate is this many standard errors below the threshold.
_SAFETY_MARGIN = 5


@dataclass(frozen=True)
class BitMinHash:
    """Matches documents whose word shingle sets have a Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Each LSH band has ``band_rows`` MinHash values, and
    documents that share a band are candidates. Only the lowest ``bits`` of each value are stored
    for estimating similarity, 64 bytes per document by default. Likely matches are verified on
    their full sets of 64-bit shingle hashes. With the defaults, the false negative rate is about
    two in a million for pairs exactly at the threshold.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    permutations: int = 256
    band_rows: int = 5
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a signature must fill 64-bit words"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

        ``component_id`` is the minimum id in the connected component, and that document is kept.
        Identical texts are deduplicated before the search, and groups of near-duplicates are not
        expanded into all pairs.

        Null texts and texts without words match nothing. Rows with a null id also match nothing
        and are kept. Duplicate rows get the same result; different texts with the same id may merge
        their components. Empty input returns an empty DataFrame. Other columns are ignored.
        """
        spark = docs.sparkSession
        with scratch_folder(spark, "minhash") as folder:
            doc_signatures = stage(self.signatures(docs), folder)
            eligible = doc_signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
            min_id = F.min("doc_id").alias("id")
            unique_texts = eligible.groupBy("digest", "bands", "signature").agg(min_id)
            unique_texts = stage(unique_texts, folder)
            groups = BucketLinker(
                self.estimate, self._lowest_estimate(), self._is_similar
            ).groups(
                entries=unique_texts.select("id", explode("bands").alias("bucket")),
                sketches=unique_texts.select("id", col("signature").alias("sketch")),
                contents_of=partial(self._full_sets, docs),
                folder=folder,
            )
            components = unique_texts.join(groups, "id", "left").select(
                "digest", coalesce("component_id", "id").alias("smallest")
            )
            component_id = when(
                col("doc_id").isNotNull(), coalesce("smallest", "doc_id")
            )
            result = doc_signatures.join(components, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
            return stage(result, new_folder(spark, "near-duplicates"))

    def signatures(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a text ``digest``, ``n_shingles``, ``bands`` and ``signature``."""
        digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
        schema = "n_shingles bigint, bands array<bigint>, signature array<bigint>"
        return map_texts(docs, self._sign, schema, keep=["doc_id", digest])

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signatures, correcting for random collisions."""
        lsb_mask = (
            np.uint64(sum(1 << i for i in range(0, 64, self.bits)))
            .view(np.int64)
            .item()
        )
        mismatches = lit(0)
        for word_index in range(self.permutations * self.bits // 64):
            diff = left[word_index].bitwiseXOR(right[word_index])
            shift = 1
            while shift < self.bits:
                diff = diff.bitwiseOR(shiftrightunsigned(diff, shift))
                shift = 2 * shift
            mismatches += bit_count(diff.bitwiseAND(lsb_mask))
        collision_prob = 2.0**-self.bits
        return (1 - mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    def _lowest_estimate(self) -> float:
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_error = sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return self.threshold - _SAFETY_MARGIN * std_error

    def _sign(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingles, offsets = self._shingle_sets(texts)
        minhashes = self._minima(shingles, offsets)

        num_bands = self.permutations // self.band_rows
        bands = mix64(np.arange(num_bands, dtype=np.uint64))
        for row in range(self.band_rows):
            bands = mix64(bands + minhashes[:, row * num_bands : (row + 1) * num_bands])
        low_bits = (minhashes & np.uint64(2**self.bits - 1)).reshape(
            len(texts), -1, 64 // self.bits
        )
        packed = np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, np.uint64), axis=2
        )
        return np.diff(offsets), bands.view(np.int64), packed.view(np.int64)

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles, and the per-text offsets."""
        words = Words.of(pc.ascii_lower(texts))
        pad_width = self.shingle_words - 1
        # Zero-pad each text so shingles never span two texts and a short text still yields one.
        hashes = hash_strings(words.vocabulary)[words.codes]
        padded = np.insert(hashes, np.repeat(words.offsets[1:], pad_width), 0)
        rolling = np.zeros(len(padded) - pad_width, np.uint64)
        for position in range(self.shingle_words):
            rolling *= np.uint64(0x9E3779B97F4A7C15)
            rolling += padded[position : position + len(rolling)]
        counts = np.maximum(words.counts - pad_width, words.counts > 0)
        starts = words.offsets[:-1] + pad_width * np.arange(len(counts))
        shingles = mix64(rolling[concat_ranges(starts, counts)])
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's MinHash values, one per multiply-shift hash function."""
        factors = mix64(
            np.arange(1, self.permutations + 1, dtype=np.uint64) + (self.seed << 32)
        )
        minhashes = np.zeros((len(offsets) - 1, self.permutations), np.uint64)
        non_empty = np.flatnonzero(np.diff(offsets))
        for start, stop in pairwise(
            find_run_boundaries(offsets[non_empty] // _SHINGLES_AT_ONCE)
        ):
            rows = non_empty[start:stop]
            chunk = shingles[offsets[rows[0]] : offsets[rows[-1] + 1]]
            starts, products = offsets[rows] - offsets[rows[0]], np.empty_like(chunk)
            minhashes[rows] = np.transpose(
                [
                    np.minimum.reduceat(np.multiply(chunk, f, products), starts)
                    for f in factors | 1
                ]
            )
        return minhashes >> 16

    def _full_sets(self, docs: DataFrame, ids: DataFrame) -> DataFrame:
        def hash_shingles(texts: pa.Array) -> list[pa.Array]:
            shingles, offsets = self._shingle_sets(texts)
            return [to_list_array(shingles.view(np.int64), offsets)]

        candidates = docs.select(col("doc_id").alias("id"), "text").join(
            ids, "id", "left_semi"
        )
        return map_texts(
            candidates, hash_shingles, "content array<bigint>", keep=["id"]
        )

    def _is_similar(self, left: Column, right: Column) -> Column:
        """Check whether Jaccard similarity is at least ``threshold``, using integer arithmetic."""
        numer, denom = Fraction(self.threshold).limit_denominator().as_integer_ratio()
        overlap = size(array_intersect(left, right)).cast("bigint")
        return (
            overlap * (denom + numer)
            >= (size(left).cast("bigint") + size(right)) * numer
        )
