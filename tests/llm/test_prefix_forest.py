from dataclasses import replace

import numpy as np
import pytest

from shelfline.llm import queries
from shelfline.llm.hash_trees import BANDS_PER_DIMENSION, LSHForest, sort_keys
from shelfline.llm.prefix_forest import ForestSettings, find_nearest_neighbours
from tests.llm.corpus import make_corpus_df, read_table_rows, with_extra_columns


def brute_force_knn(
    rows: list[tuple], k: int = 20
) -> dict[tuple[int, int], tuple[int, float]]:
    """Return the rank and inner product of the exact top-k neighbours of each ID divisible by 20."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    neighbours = {}
    for query_id, query in zip(ids[ids % 20 == 0], vectors[ids % 20 == 0]):
        scores = (vectors * query).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        neighbours |= {
            (query_id, ids[i]): (rank, scores[i]) for rank, i in enumerate(top_k, 1)
        }
    return neighbours


def search(spark, rows, **settings) -> dict[tuple[int, int], tuple[int, float]]:
    vectors_df = with_extra_columns(
        make_corpus_df(spark, rows, "embeddings"), "id", "vector", "shard", "score"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        settings=ForestSettings(**settings),
    )
    return {
        (row.query_id, row.vec_id): (row.rank, row.score)
        for row in neighbours_df.collect()
    }


def test_recall_exceeds_90_percent_and_scores_are_exact(spark, data_root):
    expected = brute_force_knn(read_table_rows(data_root / "sf0.1", "embeddings"))
    actual = queries.embedding_neighbours(spark, str(data_root / "sf0.1")).collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert len(actual) == len(expected) and len(hits) > 0.9 * len(expected)
    assert [row.score for row in hits] == pytest.approx(
        [expected[row.query_id, row.vec_id][1] for row in hits], abs=1e-14
    )


def test_recall_holds_across_shards_with_widely_varying_norms(spark):
    rng = np.random.default_rng(1)
    rows = list(
        enumerate(
            (rng.normal(size=(3_000, 24)) * rng.lognormal(size=(3_000, 1))).tolist()
        )
    )
    expected = brute_force_knn(rows)
    assert len(
        expected.keys() & search(spark, rows, shard_rows=800, block_rows=60)
    ) > 0.9 * len(expected)


def test_full_recall_is_exact_and_breaks_ties_by_smallest_id(spark):
    rng = np.random.default_rng(2)
    rows = [
        (vec_id, [3.0] * 4 if vec_id % 3 == 0 else rng.integers(1, 4, 4).tolist())
        for vec_id in range(400)
    ]
    assert search(spark, rows, recall=1, shard_rows=150) == brute_force_knn(rows)


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
    ]
    rows = [
        *[
            (0, [1, 0]),
            (0, [1, 0]),
            (1, [-2, 0]),
            (2, [3, 5]),
            (2, [4, 0]),
            (None, [9, 9]),
            (3, [1, 1, 1]),
        ],
        *[(20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)],
    ]
    assert search(spark, rows) == {(0, 2): (1, 3.0), (0, 1): (2, -2.0)}


def make_clustered_vectors(size: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    vectors = rng.choice(rng.normal(size=(size // 40, 32)), size) + rng.normal(
        0, 0.15, (size, 32)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_scores_few_pairs_on_clustered_data_even_with_large_norm_outlier(spark):
    vectors = make_clustered_vectors(16_000)
    scored_fractions = []
    for scale in (1, 10):
        vectors[1] *= scale
        rows = list(enumerate(vectors.tolist()))
        pair_counter = spark.sparkContext.accumulator(0)
        vectors_df = make_corpus_df(spark, rows, "embeddings")
        settings = ForestSettings(shard_rows=2_000)
        actual_df = find_nearest_neighbours(
            vectors_df,
            vectors_df.filter("vec_id % 20 = 0"),
            settings=settings,
            scored_pairs=pair_counter,
        )
        expected = brute_force_knn(rows)
        assert len(
            expected.keys()
            & {(row.query_id, row.vec_id) for row in actual_df.collect()}
        ) > 0.9 * len(expected)
        scored_fractions.append(pair_counter.value / (len(rows) ** 2 / 20))
    print(
        f"Share of all pairs scored, without and with the long vector: {scored_fractions}"
    )
    assert (
        scored_fractions[0] < 0.08 and scored_fractions[1] < 1.1 * scored_fractions[0]
    )


def test_query_probes_about_one_shard_per_tree_regardless_of_shard_count():
    band = 32 * BANDS_PER_DIMENSION
    ones = np.ones(1)
    shards_per_query = []
    for size in (10_000, 50_000):
        vectors, forest = make_clustered_vectors(size), LSHForest(
            12, 0.93, 0, np.array([band]), ones, ones, []
        )
        keys = [
            sort_keys(band, forest.strings(tree, vectors), np.arange(size))
            for tree in range(forest.trees)
        ]
        forest = replace(
            forest, cuts=[np.sort(tree_keys)[1_000::1_000] for tree_keys in keys]
        )
        shards_per_query.append(
            len(
                forest.routes(
                    np.arange(500), vectors[:500], np.full(500, 0.97)
                ).flatten()
            )
            / 500
        )
    assert all(12 <= shards < 13 for shards in shards_per_query)
