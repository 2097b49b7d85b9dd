"""Hashing, MinHash signatures and exact Jaccard similarity for sets of word n-grams."""

import math
from collections.abc import Sequence

import numpy as np
import xxhash

# The odd 64-bit integer nearest to 2**64 divided by the golden ratio.
_MIXER = np.uint64(0x9E3779B97F4A7C15)

_NGRAMS_PER_STEP = 1024
_CELLS_PER_PRODUCT = 2**22


def hash_ngrams(text: str, words_per_ngram: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct n-grams.

    The text is lowercased and split on whitespace. A text with too few words, including an
    empty one, is padded to a single n-gram.
    """
    words = text.lower().split()
    words += [""] * (words_per_ngram - len(words))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    ngrams = np.zeros(len(words) - words_per_ngram + 1, np.uint64)
    for offset in range(words_per_ngram):
        ngrams ^= word_hashes[offset : offset + len(ngrams)]
        ngrams *= _MIXER
    ngrams.sort()
    return ngrams[np.concatenate([[True], ngrams[1:] != ngrams[:-1]])]


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the LSH band count and rows per band that achieve ``recall`` for pairs at ``threshold``.

    A pair with similarity s shares a band with probability 1 - (1 - s**rows)**bands. More rows per
    band give fewer false positives, so this uses as many as ``max_hashes`` allows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1).")
    for rows in range(max_hashes, 0, -1):
        miss_probability = 1 - threshold**rows
        if miss_probability ** (max_hashes // rows) <= 1 - recall:
            return (
                math.ceil(math.log(1 - recall, miss_probability))
                if miss_probability
                else 1
            ), rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}."
    )


class MinHasher:
    """Computes LSH signatures of ``bands`` hashes, each combining ``rows`` MinHash values."""

    def __init__(self, bands: int, rows: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        # Multiplying by an odd number permutes fixed-width integers.
        self._permutations = (
            rng.integers(2**32, size=(bands * rows, 1), dtype=np.uint32) | 1
        )
        self._band_weights = (
            rng.integers(2**64, size=(bands, rows), dtype=np.uint64) | 1
        )

    def band_hashes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit hash per band, using a different hash function for each band."""
        values = (ngrams >> 32).astype(np.uint32)
        min_hashes = np.full(len(self._permutations), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _NGRAMS_PER_STEP):
            permuted = self._permutations * values[start : start + _NGRAMS_PER_STEP]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (
            (min_hashes.reshape(self._band_weights.shape) * self._band_weights)
            .sum(axis=1)
            .view(np.int64)
        )


def find_majority_ngrams(ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the n-grams that appear in more than half of ``ngram_sets``."""
    ngrams, counts = np.unique(np.concatenate(ngram_sets), return_counts=True)
    return ngrams[2 * counts > len(ngram_sets)]


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Jaccard similarity of two sets. At least one must be non-empty."""
    n_shared = len(np.intersect1d(left, right, assume_unique=True))
    return n_shared / (len(left) + len(right) - n_shared)


def similarity_floor(ngrams: np.ndarray, centre: np.ndarray) -> float:
    """Return a per-set bound such that any two sets' similarity is at least the lower of their bounds.

    In the worst case, two sets are missing different n-grams of ``centre`` and add different ones.
    Their similarity is then (centre - total missing) / (centre + total added), which lies between
    the two values obtained by counting each set's differences twice.
    """
    n_shared = len(np.intersect1d(ngrams, centre, assume_unique=True))
    n_missing = len(centre) - n_shared
    n_added = len(ngrams) - n_shared
    return (len(centre) - 2 * n_missing) / (len(centre) + 2 * n_added)


def compute_jaccard_matrix(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None = None
) -> np.ndarray:
    """Return the pairwise Jaccard similarities between the ``left`` and ``right`` sets.

    Without ``right``, the sets are compared with each other and the diagonal is 0. Intersection sizes
    come from multiplying incidence matrices restricted to n-grams shared by at least two sets.
    """
    if right is None:
        ngrams = np.sort(np.concatenate(left))
        shared_ngrams = np.unique(ngrams[1:][ngrams[1:] == ngrams[:-1]])
    else:
        shared_ngrams = np.intersect1d(np.concatenate(left), np.concatenate(right))
    right_sets = left if right is None else right
    overlap = np.zeros((len(left), len(right_sets)))
    chunk_size = max(1, _CELLS_PER_PRODUCT // max(len(left), len(right_sets)))
    for start in range(0, len(shared_ngrams), chunk_size):
        columns = shared_ngrams[start : start + chunk_size]
        incidence = _build_incidence_matrix(left, columns)
        overlap += (
            incidence
            @ (
                incidence if right is None else _build_incidence_matrix(right, columns)
            ).T
        )
    if right is None:
        np.fill_diagonal(overlap, 0)
    return overlap / (
        np.add.outer([len(s) for s in left], [len(s) for s in right_sets]) - overlap
    )


def _build_incidence_matrix(
    ngram_sets: Sequence[np.ndarray], columns: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((len(ngram_sets), len(columns)), np.float32)
    for row, ngrams in zip(matrix, ngram_sets):
        in_range = ngrams[
            ngrams.searchsorted(columns[0]) : ngrams.searchsorted(columns[-1], "right")
        ]
        indices = columns.searchsorted(in_range)
        row[indices[columns[indices] == in_range]] = 1
    return matrix
