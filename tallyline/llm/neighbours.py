"""Approximate maximum inner product search using sharded hash-prefix forests.

Vectors are hash-partitioned by ID into shards, and queries into blocks, so dense regions and
duplicate vectors do not cause skew. Each task indexes one shard, searches it for one block of
queries, and emits only the top k rows per query.

The number of candidates needed depends on how clustered the vectors are. Each task therefore runs
a brute-force search on a sample of its queries first, and picks the smallest candidate count that
reaches the target recall.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.functions.columns import is_finite, alias_columns
from tallyline.llm.prefix_forest import PrefixForest
from tallyline.llm.workers import distribute_library
from tallyline.operators.keyed import top_n_per_group

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchConfig:
    """Search settings, including the number of ``neighbours`` to return and the target ``recall``.

    Each task calibrates on at most ``probes`` queries. ``shard_rows`` and ``block_rows`` bound
    its memory usage.
    """

    neighbours: int = 20
    recall: float = 0.97
    trees: int = 96
    probes: int = 64
    shard_rows: int = 16_384
    block_rows: int = 16_384
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the top matches found per query: ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The score is the exact inner product in double
    precision, ties go to the lower ID, and a query never matches its own ID. Rows are excluded if
    their ID is null, or their vector is null, empty, zero or has a null or non-finite component.
    IDs are deduplicated, keeping the greatest vector. Only vectors of equal dimension are compared.
    """
    distribute_library(vectors.sparkSession)
    n_shards = max(1, math.ceil(vectors.count() / config.shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / config.block_rows))
    vector_shards = _filter_valid_vectors(vectors).select(
        "*",
        *alias_columns(
            shard=_hash_partition_id(n_shards), block=_explode_partition_ids(n_blocks)
        ),
    )
    query_blocks = _filter_valid_vectors(queries).select(
        "*",
        *alias_columns(
            shard=_explode_partition_ids(n_shards), block=_hash_partition_id(n_blocks)
        ),
    )
    group_keys = ("shard", "block", "dimensions")
    matches = (
        vector_shards.groupBy(*group_keys)
        .cogroup(query_blocks.groupBy(*group_keys))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, config),
            "query_id long, vec_id long, score double",
        )
    )
    top_matches = top_n_per_group(
        matches, ["query_id"], "score DESC, vec_id", config.neighbours
    )
    return top_matches.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _hash_partition_id(n_partitions: int) -> str:
    return f"pmod(xxhash64(vec_id), {n_partitions}L)"


def _explode_partition_ids(n_partitions: int) -> str:
    return f"explode(sequence(0L, {n_partitions - 1}L))"


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr("CAST(vec_id AS bigint) AS vec_id", "embedding")
        .filter(f"vec_id IS NOT NULL AND forall(embedding, x -> {is_finite('x')})")
        .filter("exists(embedding, x -> x != 0)")
        .groupBy("vec_id")
        .agg(*alias_columns(embedding="max(embedding)"))
        .selectExpr("*", "size(embedding) AS dimensions")
    )


def _search_shard(shard: pa.Table, block: pa.Table, config: SearchConfig) -> pa.Table:
    if not shard.num_rows or not block.num_rows:
        return _MATCH_SCHEMA.empty_table()
    (ids, vectors), (query_ids, queries) = _to_matrix(shard), _to_matrix(block)
    forest = PrefixForest(vectors, config.trees, config.seed)

    sample = slice(None, None, math.ceil(len(queries) / config.probes))
    inner_products = np.where(
        query_ids[sample, None] == ids, -np.inf, queries[sample] @ vectors.T
    )
    ground_truth = np.argsort(-inner_products, axis=1, kind="stable")[
        :, : config.neighbours
    ]
    search_budget = np.quantile(
        forest.entries_to_reach(queries[sample], ground_truth),
        config.recall,
        method="higher",
    )

    max_norm = np.linalg.norm(vectors, axis=1).max()
    candidates = forest.candidates(queries, search_budget, rows=config.neighbours + 1)
    matches = []
    for query_id, query, indices in zip(query_ids, queries, candidates):
        indices, scores = _select_top_k(
            vectors,
            indices[ids[indices] != query_id],
            query,
            config.neighbours,
            max_norm,
        )
        matches.append((np.full(len(indices), query_id), ids[indices], scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)], schema=_MATCH_SCHEMA
    )


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.astype(np.float64).reshape(
        table.num_rows, -1
    )


def _select_top_k(
    vectors: np.ndarray, indices: np.ndarray, query: np.ndarray, k: int, max_norm: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` candidate indices and their scores. ``indices`` must be sorted ascending.

    Matrix multiplication rounds differently across rows, which could give equal vectors different
    scores. It is only used to build a shortlist, which is then rescored with a fixed summation order.
    """
    if len(indices) > k:
        approx_scores = vectors[indices] @ query
        tolerance = 1e-9 * max_norm * np.linalg.norm(query)
        indices = indices[
            ~(approx_scores < np.partition(approx_scores, -k)[-k] - tolerance)
        ]
    scores = np.cumsum(vectors[indices] * query, axis=1)[:, -1]
    order = np.argsort(-scores, kind="stable")[:k]
    return indices[order], scores[order]
