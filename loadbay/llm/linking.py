"""Cluster bucketed candidates into groups of similar items without enumerating each group's pairs.

Only DataFrame operations are used. Both sides of each join are materialized so that adaptive query
execution can split skewed partitions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from loadbay.llm.components import compact, connected_components
from loadbay.workspace import stage, stage_with_count

_FIRST_TRIES = 3
_TILE_SIDE = 256
_BROADCAST_IDS = 1_000_000

_Materializer = Callable[[DataFrame], DataFrame]


def broadcast_if_small(ids: DataFrame, folder: str) -> DataFrame:
    """Stage a column of ids for a semi join, and broadcast it if it has at most a million rows.

    Broadcasting avoids shuffling the other side of the join.
    """
    staged, count = stage_with_count(ids, folder, lit(True))
    return broadcast(staged) if count <= _BROADCAST_IDS else staged


@dataclass(frozen=True)
class BucketLinker:
    """Finds the connected components of the graph linking similar items that share a bucket.

    ``likeness`` cheaply estimates similarity from two sketches, and pairs scoring below ``floor``
    are pruned. ``similar`` is the exact check on the contents of two items.

    The first pass compares each item with at most three others: the most similar leaders (smallest
    ids) of its buckets. This groups large clusters of near-duplicates in linear time. The second
    pass handles the items outside each bucket's largest group. Those with a candidate match in that
    group are compared with it until a link is found, and those with candidate matches among
    themselves are compared with each other. No link that could affect the components is lost, and
    no pair is emitted unless it is a link. These comparisons are split into tiles of bounded size,
    regardless of group size.
    """

    likeness: Callable[[Column, Column], Column]
    floor: float
    similar: Callable[[Column, Column], Column]

    def groups(
        self,
        entries: DataFrame,
        sketches: DataFrame,
        contents_of: Callable[[DataFrame], DataFrame],
        folder: str,
    ) -> DataFrame:
        """Return ``id`` and ``component_id`` for every item except the smallest id in each group.

        ``entries`` has ``id`` and ``bucket``, and ``sketches`` has ``id`` and ``sketch``.
        ``contents_of`` takes the ids that share a bucket and returns their ``id`` and ``content``.
        """
        leader = F.min("id").alias("leader")
        buckets = entries.groupBy("bucket").agg(leader, F.count("*").alias("n"))
        shared = stage(buckets.where("n > 1").drop("n"), folder)
        members, n_rows = stage_with_count(
            entries.join(shared, "bucket"), folder, lit(True)
        )

        def materialize(df: DataFrame) -> DataFrame:
            return stage(compact(df, n_rows), folder)

        member_ids = broadcast_if_small(
            compact(members.select("id").distinct(), n_rows), folder
        )
        contents = stage(contents_of(member_ids), folder)
        pairs = _join_pair_items(
            materialize(self._likeliest_leaders(members, sketches)), contents
        )
        initial = connected_components(pairs.where(self._is_similar), folder, n_rows)
        candidates = materialize(
            self._suspects(_with_group(members, initial), sketches, materialize)
        )
        links = self._further_links(
            candidates, contents.join(sketches, "id"), initial, folder
        )
        return connected_components(
            initial.union(links).toDF("left", "right"), folder, n_rows
        )

    @property
    def _likeness(self) -> Column:
        return self.likeness(col("left_sketch"), col("right_sketch"))

    @property
    def _is_similar(self) -> Column:
        return self.similar(col("left_content"), col("right_content"))

    def _likeliest_leaders(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        pairs = members.where("id != leader").select("id", "leader").distinct()
        scored = _join_pair_items(pairs.toDF("left", "right"), sketches)
        scored = scored.select("left", "right", self._likeness.alias("likeness"))
        rank = row_number().over(
            Window.partitionBy("left").orderBy(desc("likeness"), "right")
        )
        ranked = scored.where(col("likeness") >= self.floor).withColumn("n", rank)
        return ranked.where(col("n") <= _FIRST_TRIES).drop("n")

    def _suspects(
        self, members: DataFrame, sketches: DataFrame, keep: _Materializer
    ) -> DataFrame:
        """Return items outside a bucket's largest (``main``) group that have a candidate match.

        There is one row per item and ``main`` group. ``near_main`` and ``near_others`` flag whether
        the match is inside or outside that group.
        """
        n_others = col("size") - col("largest.count")
        mixed_buckets = (
            members.groupBy("bucket", "group")
            .count()
            .groupBy("bucket")
            .agg(
                F.sum("count").alias("size"),
                F.max(struct("count", "group")).alias("largest"),
            )
            .where(n_others > 0)
            .select(
                "bucket",
                col("largest.group").alias("main"),
                *_tile_grid_shape(n_others, col("size")),
            )
        )
        enriched = keep(
            members.join(keep(mixed_buckets), "bucket").join(sketches, "id")
        )
        others = enriched.where("group != main")
        may_match = (col("left_group") != col("right_group")) & (
            self._likeness >= self.floor
        )

        def match_to(targets: DataFrame, is_main: bool) -> DataFrame:
            matched = _tiled_join(others, targets, "bucket", may_match, "left_semi")
            return matched.select("left_id", "left_group", "left_main", lit(is_main))

        candidates = match_to(enriched.where("group = main"), True).union(
            match_to(others, False)
        )
        return (
            candidates.toDF("id", "group", "main", "is_main")
            .groupBy("id", "group", "main")
            .agg(
                F.max("is_main").alias("near_main"),
                F.max(~col("is_main")).alias("near_others"),
            )
        )

    def _further_links(
        self, candidates: DataFrame, items: DataFrame, groups: DataFrame, folder: str
    ) -> DataFrame:
        """Link each candidate's group to the groups in which it has a verified match."""
        members = groups.toDF("id", "main")
        candidate_counts = candidates.groupBy("main").count()
        sizes = members.groupBy("main").agg(F.count("*").alias("size"))
        sizes = candidate_counts.join(sizes, "main", "left")
        grids = sizes.select(
            "main", *_tile_grid_shape(col("count"), greatest("count", "size"))
        )
        grids = stage(grids, folder)
        main_ids = members.join(grids, "main").unionByName(
            grids.withColumn("id", col("main"))
        )
        all_ids = candidates.join(grids, "main").unionByName(
            main_ids, allowMissingColumns=True
        )
        enriched = stage(all_ids.join(items, "id"), folder)

        is_link = (self._likeness >= self.floor) & self._is_similar
        main_items = enriched.where(isnull("group"))
        others = enriched.where("near_others")
        matched = _tiled_join(
            enriched.where("near_main"), main_items, "main", is_link, "left_semi"
        )
        is_ordered = col("left_group") > col("right_group")
        other_pairs = _tiled_join(others, others, "main", is_ordered & is_link, "inner")
        main_links = matched.select("left_group", "left_main")
        return main_links.union(other_pairs.select("left_group", "right_group"))


def _tile_grid_shape(left_size: Column, right_size: Column) -> list[Column]:
    """Return the number of partitions on each side of a tiled join."""
    sizes = {"left_parts": left_size, "right_parts": right_size}
    return [ceil(size / _TILE_SIDE).alias(name) for name, size in sizes.items()]


def _tiled_join(
    left: DataFrame, right: DataFrame, key: str, condition: Column, how: str
) -> DataFrame:
    """Run a salted join on ``key``, prefixing all column names with ``left_`` or ``right_``.

    Each row is hashed to one partition of its own side and replicated to every partition of the
    other side.
    """

    def salt_and_replicate(df: DataFrame, side: str, other: str) -> DataFrame:
        salt = pmod(xxhash64("id"), f"{side}_parts")
        other_salts = explode(sequence(lit(0), col(f"{other}_parts") - 1))
        salted = df.select("*", salt.alias("part"), other_salts.alias("partner"))
        return salted.toDF(*(f"{side}_{name}" for name in salted.columns))

    same_tile = f"""
        left_{key} = right_{key} AND left_part = right_partner AND left_partner = right_part
    """
    return salt_and_replicate(left, "left", "right").join(
        salt_and_replicate(right, "right", "left"), expr(same_tile) & condition, how
    )


def _with_group(members: DataFrame, groups: DataFrame) -> DataFrame:
    group = coalesce("component_id", "id").alias("group")
    return members.join(groups, "id", "left").select("bucket", "id", group)


def _join_pair_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Join item columns onto both sides of each pair, prefixed with ``left_`` or ``right_``."""
    for side in ("left", "right"):
        names = [side if name == "id" else f"{side}_{name}" for name in items.columns]
        pairs = pairs.join(items.toDF(*names), side)
    return pairs
