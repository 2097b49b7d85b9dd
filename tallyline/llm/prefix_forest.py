"""LSH forest index over one shard of vectors (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to 64 bits, one sign bit per random hyperplane, and is stored as a sorted
array of these hashes. Vectors with a longer common prefix are likely to be closer in angle. A
search starts from the longest prefix matched in any tree, then shortens it in all trees at once
until it matches enough entries.

Maximum inner product search reduces to angular search when all indexed vectors have the same norm,
so each is padded to the maximum norm with one extra component (Neyshabur and Srebro, 2015).
"""

from collections.abc import Iterator

import numpy as np

HASH_BITS = 64

# Bitmask of the remaining suffix bits, indexed by prefix length.
_SUFFIX_MASKS = np.array(
    [2 ** (HASH_BITS - depth) - 1 for depth in range(HASH_BITS + 1)], np.uint64
)


class PrefixForest:
    """LSH forest over the rows of ``vectors``, which must be finite and non-zero."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self.size, dimensions = vectors.shape
        shape = (trees, dimensions + 1, HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        scaled = vectors / np.abs(vectors).max()
        sq_norms = np.square(scaled).sum(axis=1)
        self._hashes = self._hash(
            np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)])
        )
        self._rows = np.argsort(self._hashes, axis=1).astype(np.int32)
        self._sorted = np.take_along_axis(self._hashes, self._rows, axis=1)

    def candidates(
        self, queries: np.ndarray, min_entries: int, rows: int
    ) -> Iterator[np.ndarray]:
        """Return the candidate row indices for each query.

        Uses the longest prefix that matches at least ``min_entries`` entries across all trees and at
        least ``rows`` distinct rows in one tree, falling back to the empty prefix.
        """
        hashes = self._hash_queries(queries)
        depths = self._descend(hashes)
        starts, ends = np.zeros((2, *hashes.shape), np.int64)
        pending = np.arange(len(queries))
        while len(pending):
            starts[:, pending], ends[:, pending] = self._below(
                hashes[:, pending], depths[pending]
            )
            sizes = ends[:, pending] - starts[:, pending]
            has_enough = (sizes.sum(axis=0) >= min_entries) & (
                sizes.max(axis=0) >= rows
            )
            pending = pending[~has_enough & (depths[pending] > 0)]
            depths[pending] -= 1
        return map(self._rows_between, starts.T, ends.T)

    def entries_to_reach(
        self, queries: np.ndarray, target_rows: np.ndarray
    ) -> np.ndarray:
        """Return the ``min_entries`` that each query needs to retrieve each of its ``target_rows``."""
        hashes = np.repeat(self._hash_queries(queries), target_rows.shape[1], axis=1)
        depths = _common_prefix_length(
            hashes, self._hashes[:, target_rows.ravel()]
        ).max(axis=0)
        starts, ends = self._below(hashes, np.minimum(depths + 1, HASH_BITS))
        return np.where(depths < HASH_BITS, (ends - starts).sum(axis=0) + 1, 1).reshape(
            target_rows.shape
        )

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """Hash the vectors, returning one row of hashes per tree."""
        vectors = vectors.astype(np.float32)
        bits = [np.packbits(vectors @ planes > 0, axis=1) for planes in self._planes]
        return np.stack(bits).view(">u8")[..., 0].astype(np.uint64)

    def _hash_queries(self, queries: np.ndarray) -> np.ndarray:
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return self._hash(np.column_stack([scaled, np.zeros(len(queries))]))

    def _descend(self, hashes: np.ndarray) -> np.ndarray:
        """Return each query's longest prefix match length, checking both sides of its insertion point."""
        positions = np.stack(
            [tree.searchsorted(keys) for tree, keys in zip(self._sorted, hashes)]
        )
        adjacent = np.clip([positions - 1, positions], 0, self.size - 1)
        adjacent_hashes = (
            np.take_along_axis(self._sorted, side, axis=1) for side in adjacent
        )
        return np.maximum(
            *(_common_prefix_length(hashes, side) for side in adjacent_hashes)
        ).max(axis=0)

    def _below(
        self, hashes: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index range in each tree that matches the first ``depths`` bits of each hash."""
        masks = _SUFFIX_MASKS[depths]
        starts = [
            tree.searchsorted(keys & ~masks) for tree, keys in zip(self._sorted, hashes)
        ]
        ends = [
            tree.searchsorted(keys | masks, "right")
            for tree, keys in zip(self._sorted, hashes)
        ]
        return np.stack(starts), np.stack(ends)

    def _rows_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        is_candidate = np.zeros(self.size, bool)
        ranges = [rows[start:end] for rows, start, end in zip(self._rows, starts, ends)]
        is_candidate[np.concatenate(ranges)] = True
        return np.flatnonzero(is_candidate)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return HASH_BITS - _SUFFIX_MASKS[::-1].searchsorted(left ^ right)
