"""Jaccard similarity self-join of documents on word n-grams, using MinHash LSH banding.

1. Documents with identical n-gram sets collapse into one *node*, so duplicates add no further cost.
2. Nodes are shuffled by band hash. Nodes that share a *bucket* are candidates.
3. Candidate pairs are never materialized. Nodes are grouped by *anchor* (``home``), the lowest
   nearby node, and split into *blocks* of bounded size. Two blocks sharing a bucket form a *tile*.
4. A task verifies a tile against the full n-gram sets and returns one row per node: its link
   count within the tile, and the lowest node reachable through those links.
5. An anchor group spanning several blocks has a *core*, whose blocks need no pairwise comparison:
   a clique when links are counted, and otherwise a star (see :mod:`tallyline.llm.cliques`).
6. The connected components of all links are the near-duplicate clusters.

No bucket is capped or skipped. The core of a large near-duplicate group takes linear time. Nodes
outside it are compared with all their candidates, using matrix products distributed across tiles.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import alias_columns
from tallyline.llm.cliques import build_core_links, find_cliques, find_stars
from tallyline.llm.corpus import DOCUMENT_KEY, TEXT, pack_row, unpack_row
from tallyline.llm.ngram_sets import (
    MinHasher,
    choose_banding,
    compute_jaccard_matrix,
    hash_ngrams,
)
from tallyline.llm.workers import distribute_library, iter_slices
from tallyline.operators.graphs import connected_components
from tallyline.operators.keyed import join_lookup
from tallyline.sources.scratch import materialize, temporary_tables

# Number of n-grams per block slot. Larger nodes use more slots, which bounds the text size of a tile.
NGRAMS_PER_PLACE = 2048

CoreFinder = Callable[[DataFrame, int, float], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and tuning parameters for the similarity join.

    ``recall`` is the probability of finding a pair exactly at ``threshold``; it rises steeply above it.
    ``block_size`` controls task size: a task holds two blocks of about that many nodes at a time.
    """

    words_per_ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 256
    block_size: int = 512


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each input row.

    ``n_links`` counts the other rows at or above the threshold. A cluster is a connected component
    of these links, identified by its lowest ``doc_id`` (nulls first). Full texts are compared in
    lowercase. Texts shorter than an n-gram match only if all their words do, so null, empty and
    blank texts form one cluster. Repeated rows are treated like any other duplicates.
    """
    with temporary_tables(docs.sparkSession) as persist_result:
        signatures, nodes, verified_links = _cluster_documents(
            docs, config, find_cliques
        )
        link_counts = verified_links.groupBy("node").agg(
            *alias_columns(links="sum(links)")
        )
        nodes = materialize(
            nodes.join(link_counts, "node", "left").selectExpr(
                "fingerprint",
                "key",
                "copies",
                "component",
                "copies - 1 + coalesce(links, 0) AS n_links",
            )
        )
        clusters = nodes.groupBy("component").agg(
            *alias_columns(first="min(key)", class_size="sum(copies)")
        )
        clustered_nodes = join_lookup(nodes.drop("key"), clusters, ["component"])
        rows = join_lookup(
            signatures.select("key", "fingerprint"), clustered_nodes, ["fingerprint"]
        )
        return persist_result(
            rows.selectExpr(
                "key.doc_id", "first.doc_id AS class_id", "class_size", "n_links"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with the lowest ``doc_id``, per :func:`cluster_near_duplicates` cluster.

    Links are not counted, so documents already known to share a cluster are never compared.
    """
    with temporary_tables(docs.sparkSession) as persist_result:
        _, nodes, _ = _cluster_documents(docs, config, find_stars)
        canonical_keys = persist_result(
            nodes.groupBy("component").agg(*alias_columns(key="min(key)")).select("key")
        )
    rows = pack_row(docs, *alias_columns(key=DOCUMENT_KEY)).dropDuplicates(["key"])
    return unpack_row(rows.join(canonical_keys, "key"))


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, find_cores: CoreFinder
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row signatures, the nodes with their component IDs, and the verified links."""
    distribute_library(docs.sparkSession)
    texts = docs.select(*alias_columns(key=DOCUMENT_KEY, text=TEXT))
    signatures = materialize(_compute_signatures(texts, config))
    nodes = materialize(
        signatures.groupBy("fingerprint").agg(
            *alias_columns(node="min(number)", key="min(key)", copies="count(*)"),
            *alias_columns(places="first(places)", bands="first(bands)"),
        )
    )
    verified_links = materialize(_find_verified_links(texts, nodes, config, find_cores))
    components = connected_components(
        verified_links.filter("node != leader").selectExpr(
            "node AS source", "leader AS target"
        )
    )
    clustered_nodes = nodes.join(components, "node", "left").selectExpr(
        "node", "fingerprint", "key", "copies", "coalesce(component, node) AS component"
    )
    return signatures, clustered_nodes, verified_links


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    hasher = MinHasher(
        *choose_banding(config.threshold, config.recall, config.max_hashes)
    )

    def compute_signature(text: str) -> dict:
        ngrams = hash_ngrams(text, config.words_per_ngram)
        return {
            "fingerprint": xxhash.xxh3_128_digest(ngrams),
            "places": 1 + len(ngrams) // NGRAMS_PER_PLACE,
            "bands": hasher.band_hashes(ngrams),
        }

    @F.arrow_udf("fingerprint binary, places long, bands array<long>")
    def signature_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        struct_type = pa.struct(
            {
                "fingerprint": pa.binary(),
                "places": pa.int64(),
                "bands": pa.list_(pa.int64()),
            }
        )
        for batch in iter_slices(batches):
            yield pa.array(
                [compute_signature(text) for text in batch.to_pylist()], struct_type
            )

    return texts.select("key", signature_udf("text").alias("signature")).selectExpr(
        "key", "signature.*", "monotonically_increasing_id() AS number"
    )


def _find_verified_links(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig, find_cores: CoreFinder
) -> DataFrame:
    """Return edges from ``node`` to a connected root (``leader``), each with a partial ``links`` count."""
    node_buckets = nodes.selectExpr("node", "explode(bands) AS bucket")
    buckets = (
        node_buckets.groupBy("bucket")
        .agg(*alias_columns(lowest="min(node)", size="count(*)"))
        .filter("size > 1")
    )
    members = materialize(
        join_lookup(node_buckets, buckets.drop("size"), ["bucket"], "inner")
    )
    anchored_nodes = materialize(
        _assign_anchors(members).join(
            nodes.select("node", "key", "copies", "places"), "node"
        )
    )
    candidates = materialize(
        texts.dropDuplicates(["key"]).join(anchored_nodes, "key").drop("key")
    )

    group_sizes = anchored_nodes.groupBy("home").agg(*alias_columns(size="sum(places)"))
    large_groups = materialize(group_sizes.filter(f"size > {config.block_size:d}"))
    large_group_nodes = join_lookup(candidates, large_groups, ["home"], "left_semi")
    cores = find_cores(large_group_nodes, config.words_per_ngram, config.threshold)

    blocks = _assign_blocks(
        anchored_nodes.join(cores.drop("copies"), "node", "left"), config.block_size
    )
    return (
        candidates.select("node", "copies", "text")
        .join(materialize(_tile_visits(members, blocks)), "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "side", "node")
        .mapInArrow(
            lambda batches: _verify_candidates(batches, config),
            "node long, leader long, links long",
        )
        .unionByName(build_core_links(cores))
    )


def _assign_anchors(members: DataFrame) -> DataFrame:
    """Assign each ``node`` an anchor (``home``): the lowest node within two bucket hops.

    A single hop would split a group whose lowest node is an outlier, forcing comparisons between its parts.
    """
    node_minima = members.groupBy("node").agg(*alias_columns(home="min(lowest)"))
    anchors = (
        members.join(node_minima, "node")
        .groupBy("bucket")
        .agg(*alias_columns(home="min(home)"))
    )
    return (
        join_lookup(members, anchors, ["bucket"], "inner")
        .groupBy("node")
        .agg(*alias_columns(home="min(home)"))
    )


def _assign_blocks(anchored_nodes: DataFrame, block_size: int) -> DataFrame:
    """Return each ``node`` with its nullable ``core`` and a ``block`` within its anchor and core group."""
    group_keys = ["home", "core"]
    block_counts = anchored_nodes.groupBy(*group_keys).agg(
        *alias_columns(blocks=f"ceil(sum(places) / {block_size:d})")
    )
    return join_lookup(anchored_nodes, block_counts, group_keys).selectExpr(
        "node",
        "core",
        "xxhash64(home, core IS NULL, pmod(xxhash64(node), blocks)) AS block",
    )


def _tile_visits(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the tiles where each ``node`` has a candidate outside its core, and its ``side`` in each.

    The side is 0 when a block is paired with itself, and otherwise -1 or 1. Each node pair is
    compared in at most one tile, so a pair that shares many bands is still counted once.
    """
    block_members = materialize(
        members.join(blocks, "node").select("node", "bucket", "core", "block")
    )
    bucket_blocks = block_members.selectExpr(
        "bucket", "core AS other_core", "block AS other"
    ).distinct()
    # Filter out a node's own core while it is a single row, before the join fans it out into blocks.
    candidate_cores = join_lookup(
        block_members, bucket_blocks.drop("other").distinct(), ["bucket"], "inner"
    ).filter("coalesce(core != other_core, true)")
    return (
        join_lookup(candidate_cores, bucket_blocks, ["bucket", "other_core"], "inner")
        .select(
            "node",
            *alias_columns(
                tile="array(least(block, other), greatest(block, other))",
                side="int(block > other) - int(block < other)",
            ),
        )
        .distinct()
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    records = chain.from_iterable(batch.to_pylist() for batch in iter_slices(batches))
    tiles = (list(tile) for _, tile in groupby(records, itemgetter("tile")))
    linked_nodes = chain.from_iterable(
        _find_linked_nodes(tile, config) for tile in tiles if len(tile) > 1
    )
    while rows := list(islice(linked_nodes, 10_000)):
        yield pa.record_batch(list(zip(*rows)), names=["node", "leader", "links"])


def _find_linked_nodes(
    tile: list[dict], config: SimilarityConfig
) -> Iterator[tuple[int, int, int]]:
    """Yield each linked node in a tile with its local component root and its number of linked rows."""
    ngram_sets = [hash_ngrams(row["text"], config.words_per_ngram) for row in tile]
    if n_left := sum(row["side"] < 0 for row in tile):
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[:n_left, n_left:] = (
            compute_jaccard_matrix(ngram_sets[:n_left], ngram_sets[n_left:])
            >= config.threshold
        )
        adjacency |= adjacency.T
    else:
        adjacency = compute_jaccard_matrix(ngram_sets) >= config.threshold
    link_counts = adjacency @ np.array([row["copies"] for row in tile])
    roots = _find_component_roots(adjacency)
    for index in np.flatnonzero(link_counts):
        yield tile[index]["node"], tile[roots[index]]["node"], int(link_counts[index])


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return, for each row of an adjacency matrix, the lowest index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
