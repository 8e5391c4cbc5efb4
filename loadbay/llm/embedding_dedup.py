"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, 2002)."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, pairwise
from math import acos, ceil, cos, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    bit_count,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loadbay.functions.columns import bind_once
from loadbay.llm.batches import (
    to_list_array,
    find_run_boundaries,
    mix64,
    flatten_list_array,
)
from loadbay.llm.components import compact, connected_components
from loadbay.workspace import new_folder, scratch_folder, stage

_TILE_SIDE = 512
_TILES_PER_BATCH = 256
_VECTORS_AT_ONCE = 1024
_SKETCH_BITS = 128
_SKETCH_WORDS = [f"sketch{n}" for n in range(_SKETCH_BITS // 64)]
_NO_CORE = -1
# A pair skips exact verification only if the Hamming distance between its sketches exceeds the
# expected distance at the threshold by this many standard errors.
_SAFETY_MARGIN = 4.5

Tile = dict[str, np.ndarray]
_Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HyperplaneLSH:
    """Links vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Each hash table assigns vectors to the same bucket if they lie on the same side of all its
    hyperplanes. The number of hyperplanes targets about ``bucket_size`` vectors per bucket, and the
    number of tables is chosen so that a pair exactly at the threshold is found with probability
    ``recall``. Recall is higher for more similar pairs, and there are no false positives.
    """

    threshold: float = 0.9
    recall: float = 0.999
    bucket_size: int = 128
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    def near_duplicates(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

        ``component_id`` is the smallest id in the connected component, and that vector is the one
        kept. Identical vectors are deduplicated before the search. Buckets are prefiltered using
        16-byte sketches, so a full vector is shuffled only to buckets where it has a candidate
        match, and without its bucket list, which grows with the input. Tasks return counts and
        spanning trees, never pairs, and links within a dense cluster of near-duplicates are counted
        without pairwise comparison.

        An ``embedding`` that is null, empty or zero, or contains a null or non-finite value, has no
        links. A row with a null id also has no links, and is kept. Vectors of different lengths are
        not linked. Duplicate rows are linked to each other, and different vectors that share an id
        may merge their components. Empty input gives empty output. Other columns are ignored.
        """
        spark = vectors.sparkSession
        is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
        is_valid = (
            is_finite & exists("embedding", lambda x: x != 0) & isnotnull("vec_id")
        )
        vectors = vectors.select(
            "vec_id", when(is_valid, col("embedding")).alias("embedding")
        )
        num_vectors = vectors.count()
        layout = self.layout(num_vectors)
        with scratch_folder(spark, "hyperplanes") as folder:

            def materialize(df: DataFrame) -> DataFrame:
                return stage(compact(df, num_vectors), folder)

            hashed = stage(self._hashed(vectors.dropna(), *layout), folder)
            cores = self._cores(hashed, materialize)
            links = self._links_across_cores(hashed, cores, layout, materialize, folder)
            links = materialize(
                links.union(_links_within_cores(hashed, cores, materialize))
            )
            edges = links.select("id", "root").toDF("left", "right")
            degrees = links.groupBy("row").agg(F.sum("links").alias("links"))
            clustered = hashed.join(degrees, "row", "left").join(
                connected_components(edges, folder, num_vectors), "id", "left"
            )
            # Use a hash as the first join key so the sort compares integers, not whole vectors.
            digest = {"digest": xxhash64("embedding")}
            joined = (
                vectors.withColumns(digest)
                .join(clustered.withColumns(digest), ["digest", "embedding"], "left")
                .fillna({"links": 0, "copies": 1})
            )
            component_id = coalesce("component_id", "id", "vec_id")
            result = joined.select(
                "vec_id",
                (col("links") + col("copies") - 1).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
            return stage(result, new_folder(spark, "near-vectors"))

    def layout(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and of hyperplanes per table for ``num_vectors``."""
        planes = max(4, ceil(log2(max(num_vectors, 1) / self.bucket_size)))
        collision_prob = (1 - self._flip_chance) ** planes
        return ceil(log(1 - self.recall) / log(1 - collision_prob)), planes

    @property
    def _flip_chance(self) -> float:
        """The probability that a hyperplane separates two vectors exactly at the threshold."""
        return acos(self.threshold) / pi

    def _sign(
        self, normed: np.ndarray, tables: int, planes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit sketch words and the bucket ids of each unit vector."""
        normals, salts = _generate_hyperplanes(
            self.seed, normed.shape[1], tables, planes
        )
        signs = normed @ normals > 0
        sketches = np.packbits(signs[:, :_SKETCH_BITS], axis=1).view(np.int64)
        codes = signs[:, _SKETCH_BITS:].reshape(-1, tables, planes) @ (
            1 << np.arange(planes)
        )
        return sketches, mix64(codes.astype(np.uint64) + salts).view(np.int64)

    def _hashed(self, vectors: DataFrame, tables: int, planes: int) -> DataFrame:
        """Return each distinct ``embedding`` with its ``buckets`` and a sketch of extra sign bits.

        Each also has a unique ``row`` id, its number of ``copies``, and their smallest ``id``.
        """

        def hash_batch(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
            normed = _l2_normalize(
                flatten_list_array(batch["embedding"])[0].reshape(-1, length)
            )
            sketches, buckets = self._sign(normed, tables, planes)
            rows = np.arange(len(batch) + 1)
            batch = batch.append_column(
                "buckets", to_list_array(buckets.ravel(), rows * tables)
            )
            for name, words in zip(_SKETCH_WORDS, sketches.T):
                batch = batch.append_column(name, pa.array(words))
            return batch

        def hash_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = pc.list_value_length(batch["embedding"])
                for length in lengths.unique().to_pylist():
                    same_length = batch.filter(pc.equal(lengths, length))
                    for start in range(0, len(same_length), _VECTORS_AT_ONCE):
                        yield hash_batch(
                            same_length.slice(start, _VECTORS_AT_ONCE), length
                        )

        hash_cols = {"buckets": lit(None).cast("array<bigint>")}
        hash_cols |= dict.fromkeys(_SKETCH_WORDS, lit(None).cast("bigint"))
        aggs = F.min("vec_id").alias("id"), count("*").alias("copies")
        distinct = vectors.groupBy("embedding").agg(*aggs)
        hashed = distinct.mapInArrow(
            hash_partition, distinct.withColumns(hash_cols).schema
        )
        return hashed.withColumn("row", monotonically_increasing_id())

    def _cores(self, hashed: DataFrame, keep: _Materializer) -> DataFrame:
        """Return ``row`` and ``core`` for vectors near the first vector of an oversized bucket.

        Members of a core are within half the threshold angle of that centre vector, so every pair
        of them is linked.
        """
        entries = hashed.select(
            "row", *_SKETCH_WORDS, explode("buckets").alias("bucket")
        )
        sketch = [col(name) for name in _SKETCH_WORDS]
        centre_sketch = (
            min_by(word, "row").alias(f"word{n}") for n, word in enumerate(sketch)
        )
        bucket_stats = entries.groupBy("bucket").agg(
            count("*").alias("n"), F.min("row").alias("core"), *centre_sketch
        )
        hamming_distance = sum(
            bit_count(word.bitwiseXOR(col(f"word{n}"))) for n, word in enumerate(sketch)
        )
        nearby = (
            entries.join(keep(bucket_stats.where(col("n") > _TILE_SIDE)), "bucket")
            .where(hamming_distance <= _SKETCH_BITS * self._flip_chance)
            .groupBy("row")
            .agg(F.min("core").alias("core"))
        )
        vectors = hashed.select("row", "embedding")
        nearby = (
            keep(nearby)
            .join(vectors, "row")
            .join(vectors.toDF("core", "centre"), "core")
        )
        is_close = (
            _cosine_similarity("embedding", "centre")
            > cos(acos(self.threshold) / 2) + 1e-9
        )
        return keep(nearby.where(is_close).select("row", "core"))

    def _links_across_cores(
        self,
        hashed: DataFrame,
        cores: DataFrame,
        layout: tuple[int, int],
        keep: _Materializer,
        folder: str,
    ) -> DataFrame:
        """Search all buckets; return ``id``, ``row``, a connected ``root`` and ``links`` count."""
        entries = (
            hashed.join(cores, "row", "left")
            .fillna({"core": _NO_CORE})
            .select("row", "core", *_SKETCH_WORDS, explode("buckets").alias("bucket"))
        )
        names = ["bucket", "row", "core"]
        screened = _map_tiles(
            entries, keep(_find_oversized_buckets(entries)), self._screen, names
        )
        candidates = stage(screened.distinct(), folder)
        verified = _map_tiles(
            candidates.join(hashed.select("row", "id", "copies", "embedding"), "row"),
            keep(_find_oversized_buckets(candidates)),
            partial(self._verify, layout=layout),
            ["id", "row", "links", "root"],
        )
        return verified.groupBy("id", "row", "root").agg(F.sum("links").alias("links"))

    def _screen(self, tile: Tile, pair_mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the entries whose sketch is within the Hamming distance cutoff of another."""
        expected = _SKETCH_BITS * self._flip_chance
        max_distance = (
            expected + _SAFETY_MARGIN * sqrt(expected * (1 - self._flip_chance)) + 1
        )
        words = (tile[name].view(np.uint64) for name in _SKETCH_WORDS)
        distances = sum(np.bitwise_count(word[:, None] ^ word) for word in words)
        is_candidate = (pair_mask & (distances <= int(max_distance))).any(1)
        return (
            tile["bucket"][is_candidate],
            tile["row"][is_candidate],
            tile["core"][is_candidate],
        )

    def _verify(
        self, tile: Tile, pair_mask: np.ndarray, layout: tuple[int, int]
    ) -> tuple[np.ndarray, ...]:
        """Return each linked vector with its link count and smallest connected id in this tile."""
        normed = _l2_normalize(tile["embedding"])
        left, right = np.nonzero(
            np.triu(pair_mask & (normed @ normed.T >= self.threshold))
        )
        # To avoid double counting, count a link only in the first table where the pair collides.
        buckets_by_table = self._sign(normed, *layout)[1].T if len(left) else []
        for buckets in buckets_by_table:
            if not len(left) or buckets[0] == tile["bucket"][0]:
                break
            is_new = buckets[left] != buckets[right]
            left, right = left[is_new], right[is_new]
        left, right = np.concatenate([left, right]), np.concatenate([right, left])
        degrees = np.bincount(left, tile["copies"][right], len(normed)).astype(np.int64)
        roots = tile["id"].copy()
        while np.any(roots[left] != roots[right]):
            np.minimum.at(roots, left, roots[right])
        return tuple(
            values[degrees > 0] for values in (tile["id"], tile["row"], degrees, roots)
        )


def _links_within_cores(
    hashed: DataFrame, cores: DataFrame, keep: _Materializer
) -> DataFrame:
    members = hashed.select("id", "row", "copies").join(cores, "row")
    totals = members.groupBy("core").agg(
        F.min("id").alias("root"), F.sum("copies").alias("size")
    )
    link_count = col("size") - col("copies")
    return members.join(keep(totals), "core").select("id", "row", "root", link_count)


@lru_cache(maxsize=4)
def _generate_hyperplanes(
    seed: int, length: int, tables: int, planes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate random hyperplane normals for the sketch and all tables, and a salt per table."""
    rng = np.random.default_rng([seed, length])
    normals = rng.standard_normal((length, _SKETCH_BITS + tables * planes))
    return normals, rng.integers(2**63, size=tables, dtype=np.uint64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, in two steps to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarity(left: str, right: str) -> Column:
    def max_abs_scale(vector: str) -> Column:
        max_abs = array_max(transform(vector, lambda x: F.abs(x).cast("double")))
        return bind_once(max_abs, lambda scale: transform(vector, lambda x: x / scale))

    def dot(a: Column, b: Column) -> Column:
        return aggregate(
            zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
        )

    a, b = max_abs_scale(left), max_abs_scale(right)
    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))


def _find_oversized_buckets(entries: DataFrame) -> DataFrame:
    """Return buckets exceeding a tile: ``size``, largest core (``main``) and its ``count``."""
    return (
        entries.groupBy("bucket", when(col("core") >= 0, col("core")).alias("main"))
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(when(isnotnull("main"), struct("count", "main"))).alias("largest"),
        )
        .where(col("size") > _TILE_SIDE)
        .select("bucket", "size", "largest.*")
    )


def _map_tiles(
    entries: DataFrame,
    crowded: DataFrame,
    function: Callable[[Tile, np.ndarray], tuple[np.ndarray, ...]],
    names: list[str],
) -> DataFrame:
    """Apply ``function`` to tiles covering each pair in a bucket once, except same-core pairs.

    Oversized buckets are hash-partitioned into blocks, and each pair of blocks forms a tile that
    any task can process. A bucket's largest core gets separate blocks, with no tiles between them.
    ``function`` takes a tile's columns and a boolean matrix of the pairs to compare, and returns
    integer columns.
    """
    n_main = F.ceil(coalesce("count", lit(0)) / _TILE_SIDE)
    n_rest = F.ceil((coalesce("size", lit(1)) - coalesce("count", lit(0))) / _TILE_SIDE)
    is_main = col("core") == col("main")
    salt = xxhash64("row")
    tiled = (
        entries.join(crowded, "bucket", "left")
        .where(n_rest > 0)
        .withColumn(
            "block",
            when(is_main, n_rest + pmod(salt, n_main)).otherwise(pmod(salt, n_rest)),
        )
        .withColumn("blocks", when(is_main, n_rest).otherwise(n_rest + n_main))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*entries.columns, "block", "low", "high")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
    )

    def build_pair_mask(tile: Tile) -> np.ndarray:
        # Give vectors without a core unique negative core ids so they are still compared.
        core = np.where(tile["core"] == _NO_CORE, -1 - tile["row"], tile["core"])
        mask, block = core[:, None] != core, tile["block"]
        return (
            mask
            if tile["low"][0] == tile["high"][0]
            else mask & (block[:, None] != block)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            function(tile, build_pair_mask(tile)) for tile in _iter_tiles(batches)
        )
        for chunk in batched(results, _TILES_PER_BATCH):
            columns = [np.concatenate(parts, dtype=np.int64) for parts in zip(*chunk)]
            yield pa.record_batch(columns, names)

    return tiled.mapInArrow(
        process_partition, ", ".join(f"{name} bigint" for name in names)
    )


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tile]:
    """Split sorted batches into tiles. A tile may span batch boundaries."""
    carryover = last_tile = None
    for batch in batches:
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        nested = {
            f.name: flatten_list_array(batch[f.name])
            for f in batch.schema
            if pa.types.is_list(f.type)
        }
        flat = {
            name: batch[name].to_numpy()
            for name in batch.schema.names
            if name not in nested
        }
        for start, stop in pairwise(
            find_run_boundaries(flat["bucket"], flat["low"], flat["high"])
        ):
            tile = {name: values[start:stop] for name, values in flat.items()}
            for name, (values, offsets) in nested.items():
                tile[name] = values[offsets[start] : offsets[stop]].reshape(
                    stop - start, -1
                )
            if stop < len(batch):
                yield tile
            else:
                carryover, last_tile = batch.slice(start), tile
    if last_tile is not None:
        yield last_tile
