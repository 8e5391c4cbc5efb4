"""Corpus sampling to target token shares, using iterative proportional fitting (raking).

Documents with the same values in all target columns form a cell. Each iteration rescales the cell
weights one column at a time to match that column's target marginals (Deming and Stephan, 1940).
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from loadbay.functions.columns import as_column, quote_columns
from loadbay.llm.batches import Words, hash_strings, map_texts
from loadbay.operators.skew import skew_join
from loadbay.workspace import new_folder, scratch_folder, stage, stage_with_count

_KEYWORD_LETTERS = 6
# Fit up to this many cells on the driver, saving a few jobs per iteration. Otherwise use Spark.
_CELLS_IN_MEMORY = 200_000
# Weight cap that prevents divergence when a value has too few tokens to reach its target share.
_HEAVIEST = 1e9


@dataclass(frozen=True)
class TemperatureWeights:
    """Target shares proportional to ``current_share ** exponent``: 1 is unchanged, 0 is uniform."""

    exponent: float


@dataclass(frozen=True)
class Mixture:
    """Target token shares per column value, and the overall fraction of tokens to sample.

    Each target is a :class:`TemperatureWeights` or a mapping from values to weights, which need not
    sum to 1. Unlisted values get zero weight, and values missing from the corpus are ignored. A
    value with too few tokens to reach its share is sampled in full. If targets conflict, the last
    one takes precedence.
    """

    targets: Mapping[str, TemperatureWeights | Mapping[Hashable, float]]
    token_share: float = 0.5
    tolerance: float = 1e-4
    max_sweeps: int = 100
    seed: int = 0

    def sample(
        self, docs: DataFrame, tokens_col: str | Column = "n_tokens"
    ) -> DataFrame:
        """Return every row with its calibrated sampling ``probability`` and a ``sampled`` flag.

        Sampling uses a hash of ``doc_id``, so task retries and reruns select the same rows. Rows
        with the same id, including null, get the same random value. Null is treated as a regular
        value in target columns, and null or negative token counts are treated as 0. Empty input
        returns an empty DataFrame. Other columns are passed through unless their names collide
        with the new columns. ``docs`` is scanned more than once, and is shuffled only if there are
        too many cells to broadcast.
        """
        spark = docs.sparkSession
        values = (struct(as_column(name).alias("value")) for name in self.targets)
        cell = struct(
            *(value.alias(f"key{n}") for n, value in enumerate(values))
        ).alias("cell")
        tokens = greatest(as_column(tokens_col).cast("double"), lit(0.0))
        with scratch_folder(spark, "mixing") as folder:
            cells = (
                docs.groupBy(cell)
                .agg(F.sum(tokens).alias("tokens"))
                .select("cell.*", "tokens")
            )
            cells, num_cells = stage_with_count(cells, folder, lit(True))
            cells = self._with_goals(cells, folder)
            if 0 < num_cells <= _CELLS_IN_MEMORY:
                fitted = self._rake_in_memory(cells)
            else:
                fitted = self._rake_in_spark(cells, folder)
            # Round off the last digits, which depend on floating-point summation order.
            probability = F.round(least("weight", lit(1.0)), 12)
            cell_probs = fitted.select(struct(*self._keys), probability)
            cell_probs = stage(
                cell_probs.toDF("cell", "probability"), new_folder(spark, "mixture")
            )

        columns = [
            name
            for name in docs.columns
            if name.lower() not in ("probability", "sampled")
        ]
        rand = pmod(xxhash64(lit(f"mixture {self.seed}"), "doc_id"), lit(2**53)) / 2**53
        rows = docs.select(
            struct(*quote_columns(columns)).alias("row"), cell, rand.alias("lot")
        )
        joined = skew_join(rows, cell_probs, ["cell"], "inner")
        joined = joined.withColumn("sampled", col("lot") < col("probability"))
        return joined.select("row.*", "probability", "sampled")

    @property
    def _keys(self) -> list[str]:
        return [f"key{n}" for n in range(len(self.targets))]

    def _with_goals(self, cells: DataFrame, folder: str) -> DataFrame:
        """Add a column per key with the target token count for the cell's value of that key."""
        result = cells
        for key, target in zip(self._keys, self.targets.values()):
            weight = when(
                col("tokens") > 0, _target_weight(target, col(key).value)
            ).otherwise(0.0)
            marginals = cells.groupBy(key).agg(F.sum("tokens").alias("tokens"))
            marginals = stage(marginals.withColumn("wish", weight), folder)
            token_sum, weight_sum = marginals.agg(
                F.sum("tokens"), F.sum("wish")
            ).first()
            target_count = col("wish") * (
                self.token_share * token_sum / weight_sum if weight_sum else 0.0
            )
            target_counts = marginals.select(key, target_count.alias(f"{key}_goal"))
            result = skew_join(result, target_counts, [key], "inner")
        return result

    def _rake_in_memory(self, cells: DataFrame) -> DataFrame:
        table = cells.withColumns(
            {f"{key}_code": to_json(key) for key in self._keys}
        ).toArrow()
        tokens = table["tokens"].to_numpy()
        weights = np.full(len(table), float(self.token_share))
        codes = (
            table[f"{key}_code"].combine_chunks().dictionary_encode()
            for key in self._keys
        )
        marginals = [
            (code.indices.to_numpy(), table[f"{key}_goal"].to_numpy())
            for key, code in zip(self._keys, codes)
        ]
        for _ in range(self.max_sweeps):
            prev_probs = np.minimum(weights, 1)
            for group_ids, targets in marginals:
                totals = np.bincount(group_ids, tokens * np.minimum(weights, 1))[
                    group_ids
                ]
                factors = np.divide(
                    targets, totals, out=np.zeros(len(targets)), where=totals > 0
                )
                weights = np.minimum(weights * factors, _HEAVIEST)
            if np.all(
                np.abs(np.minimum(weights, 1) - prev_probs)
                <= self.tolerance * prev_probs
            ):
                break
        fitted = table.select(self._keys).append_column("weight", pa.array(weights))
        return cells.sparkSession.createDataFrame(fitted)

    def _rake_in_spark(self, cells: DataFrame, folder: str) -> DataFrame:
        prob = least("weight", lit(1.0))
        has_changed = F.abs(prob - col("before")) > self.tolerance * col("before")
        cells = cells.withColumn("weight", lit(float(self.token_share)))
        for _ in range(self.max_sweeps):
            cells = cells.withColumn("before", prob)
            for key in self._keys:
                totals = cells.groupBy(key).agg(
                    F.sum(col("tokens") * prob).alias("reached")
                )
                factor = coalesce(try_divide(f"{key}_goal", "reached"), lit(0.0))
                scaled = skew_join(cells, totals, [key], "inner").withColumn(
                    "weight", least(col("weight") * factor, lit(_HEAVIEST))
                )
                cells, num_changed = stage_with_count(
                    scaled.drop("reached"), folder, has_changed
                )
            if not num_changed:
                break
        return cells


def add_token_counts_and_topics(
    docs: DataFrame, keep: Sequence[str], topics: int = 8
) -> DataFrame:
    """Return the ``keep`` columns with ``n_tokens`` and ``topic``, for a corpus that has neither.

    Tokens are whitespace-separated words. The topic is a hash bucket of the text's keyword, its
    most frequent word of at least six letters, so texts on the same subject tend to share a topic.
    Ties are broken by the highest hash. The topic is null if the text has no such word.
    """

    def annotate_batch(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        words = Words.of(pc.ascii_lower(texts))
        is_long = pc.greater_equal(pc.utf8_length(words.vocabulary), _KEYWORD_LETTERS)
        is_eligible = np.asarray(pc.and_(is_long, pc.utf8_is_alpha(words.vocabulary)))
        hashes = (hash_strings(words.vocabulary) >> 32).astype(np.int64)
        text_indices, codes, freqs = words.tally()
        top_scores = np.zeros(len(texts), np.int64)
        np.maximum.at(
            top_scores, text_indices, (freqs << 32 | hashes[codes]) * is_eligible[codes]
        )
        return words.counts, pa.array(
            (top_scores & 0xFFFFFFFF) % topics, mask=top_scores == 0
        )

    return map_texts(docs, annotate_batch, "n_tokens bigint, topic int", keep)


def _target_weight(
    target: TemperatureWeights | Mapping[Hashable, float], value: Column
) -> Column:
    if isinstance(target, TemperatureWeights):
        return col("tokens") ** target.exponent
    weight_expr = when(lit(False), 0.0)
    for category, weight in target.items():
        if weight < 0:
            raise ValueError(f"the weight of {category!r} is negative")
        weight_expr = weight_expr.when(value.eqNullSafe(lit(category)), float(weight))
    return weight_expr.otherwise(0.0)
