"""Test hyperplane LSH near-duplicate detection against brute-force pairwise comparison."""

import numpy as np
import pytest

from loadbay.llm import embedding_dedup
from loadbay.llm.embedding_dedup import HyperplaneLSH
from tests.helpers import bag, make_df, get_query_plan, session_settings
from tests.llm.corpora import find_connected_components, with_conflicting_columns


def make_embeddings_df(spark, rows, element_type="float"):
    return with_conflicting_columns(
        make_df(spark, f"vec_id bigint, embedding array<{element_type}>", rows)
    )


def rotate_to_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(1, keepdims=True) * vectors
    return cosine * vectors + (1 - cosine**2) ** 0.5 * normalize_vectors(orthogonal)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_links_and_components_match_brute_force_with_many_near_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_TILE_SIDE", 32)
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(100, 24)))
    chain = [originals[:5]]
    for _ in range(4):
        chain.append(rotate_to_cosine(chain[-1], 0.92, rng))
    loose_cluster = rotate_to_cosine(np.repeat(originals[5:6], 80, axis=0), 0.955, rng)
    dense_clusters = rotate_to_cosine(np.repeat(originals[5:7], 90, axis=0), 0.987, rng)
    parts = [
        originals,
        *chain[1:],
        loose_cluster,
        dense_clusters,
        dense_clusters[:3],
        rotate_to_cosine(originals[10:40], 0.899, rng),
    ]
    vectors = rng.permutation(np.vstack(parts)).astype(np.float32)

    adjacency = (
        normalize_vectors(vectors.astype(float))
        @ normalize_vectors(vectors.astype(float)).T
        >= 0.9
    )
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        result_df = HyperplaneLSH(recall=1 - 1e-8).near_duplicates(embeddings_df)
    assert bag(result_df) == bag(
        (n, adjacency[n].sum() - 1, min_id, n == min_id)
        for n, min_id in components.items()
    )


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    comparison_count = spark.sparkContext.accumulator(0)
    dense_cluster = rotate_to_cosine(
        np.repeat(normalize_vectors(rng.normal(size=(1, 32))), 4000, axis=0),
        0.99999,
        rng,
    )

    def spy_on_screen(self, tile, pairs, original_screen=HyperplaneLSH._screen):
        comparison_count.add(int(pairs.sum()))
        return original_screen(self, tile, pairs)

    monkeypatch.setattr(HyperplaneLSH, "_screen", spy_on_screen)
    result_df = HyperplaneLSH().near_duplicates(
        make_embeddings_df(spark, [*enumerate(dense_cluster.tolist())])
    )
    assert bag(result_df, "n_links", "component_id") == {(3999, 0): 4000}
    assert comparison_count.value == 0


def test_recall_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.normal(size=(1500, 64)))
    vectors = np.vstack([originals, rotate_to_cosine(originals, 0.901, rng)])
    result_df = HyperplaneLSH(bucket_size=8).near_duplicates(
        make_embeddings_df(spark, [*enumerate(vectors.tolist())])
    )
    duplicates = result_df.where("NOT kept").collect()
    assert all(
        row.component_id == row.vec_id - 1500 and row.n_links == 1 for row in duplicates
    )
    assert len(duplicates) >= 0.995 * 1500


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
    ]
    rows += [
        (2, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
        (4, [1.0, 1.0, 1.0]),
        (5, [-1.0, -1.0]),
    ]
    expected = [(n, 0, n, True) for n in (*range(100, 112), None, 4, 5)]
    expected += [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False)]
    assert bag(
        HyperplaneLSH().near_duplicates(make_embeddings_df(spark, rows, "double"))
    ) == bag(expected)


def test_vectors_differing_only_by_signed_zero_are_duplicates(spark, large_inputs):
    rows = [
        (1, [0.0, 1.0]),
        (2, [-0.0, 1.0]),
        (2, [-0.0, 1.0]),
        (3, None),
        (None, [0.0, 1.0]),
    ]
    expected = [
        (1, 2, 1, True),
        *[(2, 2, 1, False)] * 2,
        (3, 0, 3, True),
        (None, 0, None, True),
    ]
    assert bag(HyperplaneLSH().near_duplicates(make_embeddings_df(spark, rows))) == bag(
        expected
    )


def test_bucketed_row_width_is_independent_of_hash_table_count(
    spark, large_inputs, monkeypatch
):
    array_columns, plans = [], []

    def spy_on_map_tiles(
        entries_df, *args, original_map_tiles=embedding_dedup._map_tiles
    ):
        array_columns.append(
            [name for name, dtype in entries_df.dtypes if dtype.startswith("array")]
        )
        return original_map_tiles(entries_df, *args)

    def spy_on_stage(df, folder, original_stage=embedding_dedup.stage):
        assert not {"bucket", "embedding"} <= set(df.columns)
        plans.append(get_query_plan(df))
        return original_stage(df, folder)

    monkeypatch.setattr(embedding_dedup, "_map_tiles", spy_on_map_tiles)
    monkeypatch.setattr(embedding_dedup, "stage", spy_on_stage)
    result_df = HyperplaneLSH().near_duplicates(
        make_embeddings_df(spark, [(1, [1.0, 1.0]), (2, [1.0, 1.1])])
    )
    assert bag(result_df) == bag([(1, 1, 1, True), (2, 1, 1, False)])
    assert array_columns == [[], ["embedding"]]
    assert "SortMergeJoin [digest" in plans[-1]


def test_handles_empty_input_and_rejects_invalid_recall(spark):
    assert HyperplaneLSH().near_duplicates(make_embeddings_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="between"):
        HyperplaneLSH(recall=1)
