"""Tests that large near-duplicate clusters get exact link counts without all-pairs comparison."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyline.llm import jaccard_join
from tallyline.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallyline.llm.ngram_sets import find_majority_ngrams, similarity_floor
from tests.llm.support import collect_by_id, create_documents_df, generate_words


def make_hash_array(values) -> np.ndarray:
    return np.array(sorted(values), np.uint64)


def make_near_duplicate(words: list[str], variant_id: int, edits: int) -> str:
    edit_positions = {
        (7 * variant_id + 31 * edit) % len(words) for edit in range(edits)
    }
    return " ".join(
        f"edit{variant_id}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def count_links_brute_force(texts: list[str]) -> list[int]:
    ngram_sets = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    return [
        sum(len(left & right) / len(left | right) >= 0.8 for right in ngram_sets) - 1
        for left in ngram_sets
    ]


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Record the number of text-to-tile assignments for each join the test runs."""
    visit_counts = []
    original_tile_visits = jaccard_join._tile_visits

    def spy_tile_visits(*args):
        assignments = original_tile_visits(*args)
        visit_counts.append(assignments.count())
        return assignments

    monkeypatch.setattr(jaccard_join, "_tile_visits", spy_tile_visits)
    return visit_counts


@given(st.integers(0, 30), *[st.sets(st.integers(0, 40), max_size=6)] * 2)
def test_min_similarity_floor_is_jaccard_lower_bound(size, left_edits, right_edits):
    centroid = set(range(size))
    left = centroid ^ left_edits or {99}
    right = centroid ^ right_edits or {99}
    lower_bounds = [
        similarity_floor(make_hash_array(ngrams), make_hash_array(centroid))
        for ngrams in (left, right)
    ]
    assert len(left & right) / len(left | right) >= min(lower_bounds)


def test_majority_ngrams_require_strict_majority():
    assert find_majority_ngrams(
        [
            make_hash_array([1, 2, 3]),
            make_hash_array([2, 3, 4]),
            make_hash_array([3, 5]),
        ]
    ).tolist() == [2, 3]
    assert (
        find_majority_ngrams([make_hash_array([1]), make_hash_array([2])]).tolist()
        == []
    )


def test_dense_cluster_is_compared_only_with_outliers(spark, visits):
    base_a = generate_words(1, 120)
    base_b = generate_words(2, 150)
    texts = [make_near_duplicate(base_a, i, edits=1) for i in range(300)]
    texts += [make_near_duplicate(base_a, 300 + i, edits=2) for i in range(5)]
    texts += [make_near_duplicate(base_b, i, edits=1) for i in range(100)]
    texts += [*texts[295:310], " ".join(generate_words(3, 120))]

    actual = collect_by_id(
        cluster_near_duplicates(
            create_documents_df(spark, texts), SimilarityConfig(block_size=8)
        )
    )

    assert [
        actual[doc_id].n_links for doc_id in range(len(texts))
    ] == count_links_brute_force(texts)
    assert {(row.class_id, row.class_size) for row in actual.values()} == {
        (0, 315),
        (305, 105),
        (420, 1),
    }
    # Comparing every pair of blocks in a cluster would take over 12,000 tile assignments.
    assert visits[0] < 600


def test_dedup_compares_sparse_cluster_only_with_hub_and_outliers(spark, visits):
    base_words = generate_words(1, 120)
    # With two edits, a variant is linked to the base text but to few of the other variants.
    texts = [make_near_duplicate(base_words, i, edits=2) for i in range(300)] + [
        " ".join(base_words)
    ]
    transitively_linked = make_near_duplicate(texts[3].split(), 1000, edits=2)
    unlinked = make_near_duplicate(base_words, 1001, edits=4)
    texts += [transitively_linked, unlinked]
    assert count_links_brute_force(texts)[-3:] == [300, 1, 0]

    deduplicated = collect_by_id(
        drop_near_duplicates(
            create_documents_df(spark, texts), SimilarityConfig(block_size=8)
        )
    )

    assert sorted(deduplicated) == [0, 302]
    # Comparing every pair of blocks in the cluster would take over 10,000 tile assignments.
    assert visits[0] < 2500
