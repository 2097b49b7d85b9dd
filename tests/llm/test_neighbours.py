"""Test approximate nearest neighbour search against brute-force results."""

from collections import defaultdict

import numpy as np
import pytest

from tallyline.llm import queries
from tallyline.llm.neighbours import SearchConfig, find_nearest_neighbours
from tallyline.llm.prefix_forest import PrefixForest
from tests.llm.support import read_sample_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def recall(result_df, vectors: np.ndarray, query_ids: range) -> float:
    """Validate ranks, ordering and scores, then return recall@20."""
    rows_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(query_ids)
    hits = 0
    for query_id, rows in rows_by_query.items():
        assert [
            row.rank for row in sorted(rows, key=lambda row: (-row.score, row.vec_id))
        ] == [*range(1, 21)]
        nearest = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
        hits += len(
            {row.vec_id for row in rows} & set(nearest[nearest != query_id][:20])
        )
    return hits / (20 * len(rows_by_query))


def test_recall_on_sample_embeddings(spark, large_tables):
    rows = sorted(
        read_sample_rows(large_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        recall(
            queries.embedding_neighbours(spark, large_tables),
            vectors,
            range(0, len(rows), 20),
        )
        > 0.95
    )


def test_recall_across_shards_and_blocks_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 16)) * rng.lognormal(0, 0.6, (3000, 1))
    vectors[::3] = vectors[0]
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    config = SearchConfig(shard_rows=1000, block_rows=200, probes=32)
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), config
    )
    assert recall(neighbours_df, vectors, range(0, 3000, 10)) > 0.95


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.standard_normal((100, 32)), 50, axis=0) + rng.normal(
        0, 0.2, (5000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = PrefixForest(vectors, trees=32, seed=0)
    query_vectors = vectors[::100]
    true_neighbours = np.argsort(-query_vectors @ vectors.T, axis=1)[:, :20]
    candidates = list(
        forest.candidates(
            query_vectors,
            forest.entries_to_reach(query_vectors, true_neighbours).max(),
            rows=20,
        )
    )
    assert all(
        set(expected) <= set(rows)
        for expected, rows in zip(true_neighbours, candidates)
    )
    assert np.mean([len(rows) for rows in candidates]) < 100


def test_skips_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        *[(2, [2.0, -1.0])] * 2,
        (1, [-1.0, 0.0]),
        (4, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [9.0, None],
        [9.0, float("nan")],
        [float("inf"), 1.0],
    ]
    embeddings_df = spark.createDataFrame(
        rows + list(enumerate(invalid_vectors, 5)) + [(None, [9.0, 9.0])],
        EMBEDDINGS_SCHEMA,
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)")
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
