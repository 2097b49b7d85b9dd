"""Link clusters of near-duplicates without pairwise comparison.

Variants of one text, such as a form letter, are all similar to the n-grams they share: their
*centroid*. Each variant's full n-gram set is compared with the centroid once. Variants close
enough to it are guaranteed to meet the threshold with each other, so they form a *clique*.

When link counts are not needed, a weaker condition suffices. The variant nearest the centroid is
the cluster's *hub*, and all variants linked to it form one component, a *star*, regardless of
their similarity to each other. A star has about twice the radius of a clique.

Both guarantees hold for any centroid, so a poor one increases runtime but never loses a link.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import alias_columns
from tallyline.llm.ngram_sets import (
    jaccard,
    find_majority_ngrams,
    hash_ngrams,
    similarity_floor,
)
from tallyline.llm.workers import iter_slices
from tallyline.operators.keyed import join_lookup, top_n_per_group
from tallyline.sources.scratch import materialize

# Number of members sampled per cluster. The centroid consists of the n-grams found in most of them.
CENTROID_SAMPLE_SIZE = 7

# Called with the n-grams of a member and of its centroid.
SimilarityMetric = Callable[[np.ndarray, np.ndarray], float]


def find_cliques(
    crowds: DataFrame, words_per_ngram: int, threshold: float
) -> DataFrame:
    """Return ``node``, ``copies`` and ``core`` for the members that form a clique in each cluster.

    ``crowds`` has one row per ``node``, with its ``text``, its ``copies`` and its cluster id,
    ``home``.
    """
    return _select_core_members(
        _add_centroid_similarity(
            crowds, _sample_cluster_members(crowds), similarity_floor, words_per_ngram
        ),
        threshold,
    )


def find_stars(crowds: DataFrame, words_per_ngram: int, threshold: float) -> DataFrame:
    """Like :func:`find_cliques`, but return each cluster's hub and the members linked to it."""
    scored_members = _add_centroid_similarity(
        crowds, _sample_cluster_members(crowds), jaccard, words_per_ngram
    )
    hubs = top_n_per_group(scored_members, ["home"], "closeness DESC, node", 1)
    return _select_core_members(
        _add_centroid_similarity(crowds, hubs, jaccard, words_per_ngram), threshold
    )


def build_core_links(cores: DataFrame) -> DataFrame:
    """Return each ``node`` with its core's minimum node (``leader``) and the other nodes' row count (``links``).

    ``links`` is the exact link count in a clique, but only an upper bound in a star.
    """
    core_stats = cores.groupBy("core").agg(
        *alias_columns(leader="min(node)", size="sum(copies)")
    )
    return join_lookup(cores, core_stats, ["core"]).selectExpr(
        "node", "leader", "size - copies AS links"
    )


def _sample_cluster_members(crowds: DataFrame) -> DataFrame:
    return top_n_per_group(crowds, ["home"], "xxhash64(node)", CENTROID_SAMPLE_SIZE)


def _add_centroid_similarity(
    crowds: DataFrame,
    samples: DataFrame,
    metric: SimilarityMetric,
    words_per_ngram: int,
) -> DataFrame:
    """Add ``closeness``, each member's similarity to the centroid of its cluster's ``samples``."""

    def compute_centroid(texts: list[str]) -> bytes:
        return find_majority_ngrams(
            [hash_ngrams(text, words_per_ngram) for text in texts]
        ).tobytes()

    def compute_similarity(text: str, centre: bytes) -> float:
        return metric(
            hash_ngrams(text, words_per_ngram), np.frombuffer(centre, np.uint64)
        )

    @F.arrow_udf("binary")
    def centroid_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_slices(batches):
            yield pa.array(map(compute_centroid, batch.to_pylist()), pa.binary())

    @F.arrow_udf("double")
    def similarity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_slices(batches):
            yield pa.array(
                [compute_similarity(**member) for member in batch.to_pylist()],
                pa.float64(),
            )

    sample_texts = samples.groupBy("home").agg(
        *alias_columns(texts="collect_list(text)")
    )
    centroids = materialize(
        sample_texts.select("home", centroid_udf("texts").alias("centre"))
    )
    return join_lookup(crowds, centroids, ["home"], "inner").select(
        *crowds.columns, similarity_udf(F.struct("text", "centre")).alias("closeness")
    )


def _select_core_members(scored_members: DataFrame, threshold: float) -> DataFrame:
    core_members = scored_members.filter(F.col("closeness") >= threshold)
    return materialize(core_members.selectExpr("node", "copies", "home AS core"))
