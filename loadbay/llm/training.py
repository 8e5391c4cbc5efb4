"""Bounded sampling of labelled documents for classifier training."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from loadbay.llm.batches import text_or_empty

_LANES = 8
_DOCS_PER_DRAW = 50


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text size in bytes of a training sample."""

    docs: int
    text_bytes: int

    def draw(self, docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict]:
        """Return a stratified sample (``doc_id``, ``label``, full ``text``) and total label counts.

        ``labels`` has ``doc_id`` and ``label``; rows with a null in either are dropped. Each label
        gets an equal quota, so rare labels are kept in full. Documents are sampled by a hash of
        their id, so the result does not depend on partitioning. Only the sample is shuffled.
        """
        labels = labels.select("doc_id", "label").dropna()
        counts = dict(labels.groupBy("label").count().limit(self.docs + 1).collect())
        if len(counts) > self.docs:
            raise ValueError(
                f"a sample of {self.docs} documents cannot hold every label"
            )
        quota = self.docs // max(len(counts), 1)

        # Downsample the labels first, then fill a large quota from many small hash buckets.
        id_hash = pmod(xxhash64("doc_id"), lit(2**53))
        n_buckets = max(quota // _DOCS_PER_DRAW, 1)
        count_map = create_map(
            *(lit(value) for pair in counts.items() for value in pair)
        )
        fraction = (2 * quota + 20) / count_map[col("label")] if counts else lit(0)
        rank = row_number().over(
            Window.partitionBy("label", id_hash % n_buckets).orderBy(id_hash, "doc_id")
        )
        sampled_labels = labels.where(id_hash < fraction * 2**53).withColumn(
            "place", rank
        )
        sampled_labels = sampled_labels.where(col("place") <= quota // n_buckets)

        byte_budget = self.text_bytes // _LANES
        size = octet_length("text") + 1
        budget_window = Window.partitionBy(id_hash % _LANES).orderBy(
            "place", "label", "text"
        )
        texts = docs.select("doc_id", text_or_empty().alias("text")).where(
            size <= byte_budget
        )
        sample = texts.join(broadcast(sampled_labels), "doc_id")
        sample = sample.withColumn("used", F.sum(size).over(budget_window))
        return (
            sample.where(col("used") <= byte_budget).select("doc_id", "label", "text"),
            counts,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
