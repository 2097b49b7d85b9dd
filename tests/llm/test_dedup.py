"""Tests for exact, line-level and near-duplicate removal against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallyline.llm import ngram_sets, queries
from tallyline.llm.exact_dedup import drop_exact_duplicates, mark_copies
from tallyline.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallyline.llm.line_dedup import remove_repeated_lines
from tallyline.llm.ngram_sets import (
    MinHasher,
    choose_banding,
    compute_jaccard_matrix,
    hash_ngrams,
)
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_words,
    read_sample_rows,
)


def test_exact_dedup_distinguishes_texts_at_chunk_boundaries(spark):
    # Chunks (radix digits) of 8, 64 and 512 bytes end at 8, 72 and 584. Some split the two-byte "é".
    prefixes = ["x" * length for length in (0, 1, 7, 8, 9, 71, 72, 73, 584, 20_000)]
    texts = [
        prefix + suffix
        for prefix in prefixes
        for suffix in ("", "", "é", "è", "é", " ", "\0", "X")
    ] + [None]
    random.Random(0).shuffle(texts)
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text or ""].append(doc_id)
    actual = collect_by_id(
        mark_copies(create_documents_df(spark, texts), first_digit_bytes=1)
    )
    for doc_id, text in enumerate(texts):
        duplicate_ids = ids_by_text[text or ""]
        assert actual[doc_id][1:] == (
            text,
            max(duplicate_ids),
            len(duplicate_ids),
            doc_id == max(duplicate_ids),
        )


def test_exact_dedup_keeps_one_row_per_text_with_duplicate_or_null_ids(spark):
    a = "x" * 5 + "a" + "x" * 30
    b = "x" * 5 + "b" + "x" * 30
    docs = create_documents_df(
        spark, [a, a, a, b, b, "c", "c", "d", "d"], [7, 7, 1, 7, 2, None, None, None, 3]
    )
    assert Counter(drop_exact_duplicates(docs, 1).collect()) == Counter(
        [(7, a), (7, b), (None, "c"), (3, "d")]
    )


def remove_duplicate_windows(texts, window_size=3):
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        removed_indices = set()
        for window_indices in zip(
            *(non_blank_indices[offset:] for offset in range(window_size))
        ):
            window = tuple(lines[i].strip(" \t\r") for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        results.append(("\n".join(remaining_lines), len(lines), len(removed_indices)))
    return results


def test_line_dedup_merges_and_removes_repeated_windows(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\n\n c\r\nd\ny\nb\nc\nd", "a\nb", "a\nb\nc", None]
    actual = collect_by_id(remove_repeated_lines(create_documents_df(spark, texts)))
    assert [actual[doc_id][1:] for doc_id in range(5)] == [
        ("a\nb\nc\nd", 4, 0, []),
        ("x\ny", 10, 8, [(1, 5), (7, 9)]),
        ("a\nb", 2, 0, []),
        ("", 3, 3, [(0, 2)]),
        ("", 1, 0, []),
    ]


@pytest.mark.parametrize("size", [1, 3])
def test_line_dedup_matches_brute_force_on_random_and_long_texts(spark, size):
    rng = random.Random(size)
    texts = [
        "\n".join(rng.choices(["", " ", "ab", *"abcde"], k=rng.randint(0, 14)))
        for _ in range(80)
    ]
    texts.append("\n".join(str(i % 70_000) for i in range(150_000)))
    actual = collect_by_id(
        remove_repeated_lines(create_documents_df(spark, texts), size)
    )
    assert [
        actual[doc_id][1:4] for doc_id in range(len(texts))
    ] == remove_duplicate_windows(texts, size)


def test_line_dedup_treats_identical_rows_as_one_document(spark):
    docs = create_documents_df(spark, ["a\nb\nc"] * 4, [None, None, 1, 1])
    actual = Counter(remove_repeated_lines(docs).select("doc_id", "text").collect())
    assert actual == {(None, "a\nb\nc"): 2, (1, ""): 2}


def test_line_dedup_matches_brute_force_on_sample_documents(spark, small_tables):
    docs = sorted(
        read_sample_rows(small_tables, "documents"), key=lambda doc: doc["doc_id"]
    )
    actual = collect_by_id(queries.deduplicated_lines(spark, small_tables))
    assert [actual[doc["doc_id"]][1:4] for doc in docs] == remove_duplicate_windows(
        d["text"] for d in docs
    )


def cluster_brute_force(texts: dict) -> dict:
    words_by_id = {
        doc_id: (text or "").lower().split() for doc_id, text in texts.items()
    }
    ngrams = {
        d: {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for d, words in words_by_id.items()
    }
    clusters, link_counts = {doc_id: {doc_id} for doc_id in texts}, Counter()
    for a, b in combinations(texts, 2):
        if 5 * (overlap := len(ngrams[a] & ngrams[b])) >= 4 * (
            len(ngrams[a]) + len(ngrams[b]) - overlap
        ):
            link_counts.update((a, b))
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return {
        doc_id: (doc_id, min(cluster), len(cluster), link_counts[doc_id])
        for doc_id, cluster in clusters.items()
    }


@pytest.mark.parametrize("block_size", [8, 512])
def test_links_are_counted_once_regardless_of_block_size(spark, block_size):
    rng = random.Random(3)
    base_words = generate_words(1, 110)
    chain_words = generate_words(2, 400)
    shared_prefix = generate_words(3, 60)
    variants = [
        [word if rng.random() > 0.012 else f"edit{n}" for word in base_words]
        for n in range(70)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 8)]
    prefixed = [shared_prefix + generate_words(100 + n, 4 + n) for n in range(25)]
    at_threshold = [
        generate_words(4, 104),
        generate_words(4, 84),
        generate_words(5, 104),
        generate_words(5, 83),
    ]
    texts = [
        " ".join(words)
        for words in variants
        + chain
        + prefixed
        + at_threshold
        + [generate_words(6, 30_000)] * 2
    ]
    texts += [
        None,
        "",
        " \n",
        "two words",
        "TWO\twords",
        "two words more",
        texts[-1] + " end",
    ]
    actual = collect_by_id(
        cluster_near_duplicates(
            create_documents_df(spark, texts), SimilarityConfig(block_size=block_size)
        )
    )
    assert actual == cluster_brute_force(dict(enumerate(texts)))


def test_near_dedup_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    a = " ".join(generate_words(1, 100))
    b = " ".join(generate_words(2, 100))
    docs = create_documents_df(
        spark, [a, a, a + " more", b, "c", "c"], [3, 3, 5, 3, None, 1]
    )
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(
        [(3, a), (3, b), (None, "c")]
    )


def test_clustering_matches_brute_force_on_sample_documents(spark, small_tables):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_sample_rows(small_tables, "documents")
    }
    assert collect_by_id(
        queries.near_duplicates(spark, small_tables)
    ) == cluster_brute_force(texts)


def test_lsh_banding_meets_target_recall():
    bands, rows = choose_banding(0.8, 0.9, 128)
    assert (
        1 - (1 - 0.8**rows) ** bands >= 0.9 > 1 - (1 - 0.8**rows) ** (bands - 1)
        and bands * rows <= 128
    )
    hasher = MinHasher(bands, rows)
    pairs = (
        [
            hash_ngrams(" ".join(generate_words(seed, num_words)), 5)
            for num_words in (104, 84)
        ]
        for seed in range(600)
    )
    is_candidate = [
        (hasher.band_hashes(a) == hasher.band_hashes(b)).any() for a, b in pairs
    ]
    assert 0.87 < np.mean(is_candidate) < 0.95
    with pytest.raises(ValueError):
        choose_banding(0.1, 0.999, 8)


def test_jaccard_matrix_is_independent_of_chunk_size(monkeypatch):
    hash_sets = [
        hash_ngrams(" ".join(generate_words(1, num_words)), 5)
        for num_words in (24, 44, 84)
    ]
    monkeypatch.setattr(ngram_sets, "_CELLS_PER_PRODUCT", 20)
    assert compute_jaccard_matrix(hash_sets).tolist() == [
        [0, 0.5, 0.25],
        [0.5, 0, 0.5],
        [0.25, 0.5, 0],
    ]
    assert compute_jaccard_matrix(hash_sets[:1], hash_sets[1:]).tolist() == [
        [0.5, 0.25]
    ]
