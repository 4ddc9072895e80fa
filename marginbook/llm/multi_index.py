"""Inverted multi-index quantiser (Babenko and Lempitsky, 2012) for inner product search.

Each half of a vector has its own codebook, and a *cell* is a pair of centroids, one from each. The
distance from a query to a cell is the sum of its distances to both centroids, where distance is the
negated inner product.
"""

import heapq
from collections.abc import Sequence
from typing import Self

import numpy as np

_LLOYD_STEPS = 12
_ASSIGN_BATCH_SIZE = 2**12
_HALF_KEY_BITS = 58
_SENTINEL_KEY = 2 ** (_HALF_KEY_BITS + 2)


class Quantiser:
    """Two equal-sized codebooks, one per vector half. Vectors are divided by ``scale`` first."""

    def __init__(self, codebooks: Sequence[np.ndarray], scale: float):
        self.codebooks, self.scale = codebooks, scale
        self.dimensions = sum(codebook.shape[1] for codebook in codebooks)
        self.n_centroids = len(codebooks[0])
        self.n_cells = self.n_centroids**2
        self._number_bits = self.n_centroids.bit_length()

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Self:
        """Fit each codebook with k-means. The number of centroids is capped at the sample size."""
        scale = float(np.median(np.abs(sample).max(axis=1)))
        size = min(n_centroids, len(sample))
        return cls(
            [
                _sort_by_locality(_k_means(half, size))
                for half in _split_and_scale(sample, scale)
            ],
            scale,
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        row_ids, column_ids = map(
            _nearest_centroids, _split_and_scale(vectors, self.scale), self.codebooks
        )
        return row_ids * self.n_centroids + column_ids

    def traverse(self, query: np.ndarray, n_cells: int) -> np.ndarray:
        """Return the cells nearest to a query, closest first, using the multi-sequence algorithm.

        With each half's centroids sorted by distance, cell distances are non-decreasing along each
        row, so the heap only needs to hold the next cell of each row.
        """
        n_cells, mask = min(n_cells, self.n_cells), 2**self._number_bits - 1
        row_keys, column_keys = map(np.sort, self._keys(query))
        deltas = np.empty_like(column_keys)
        deltas[column_keys & mask] = np.append(np.diff(column_keys), _SENTINEL_KEY)
        heap, deltas = (row_keys[:n_cells] + column_keys[0]).tolist(), deltas.tolist()
        heapreplace = heapq.heapreplace
        cell_keys = [
            heapreplace(heap, heap[0] + deltas[heap[0] & mask]) for _ in range(n_cells)
        ]
        visited = np.array(cell_keys, np.int64)
        return ((visited >> self._number_bits) & mask) * self.n_centroids + (
            visited & mask
        )

    def depths(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return each cell's probe depth: the number of cells a traversal visits to reach it."""
        row_keys, column_keys = self._keys(query)
        cell_keys = (
            row_keys[cells // self.n_centroids] + column_keys[cells % self.n_centroids]
        )
        return np.searchsorted(
            np.sort(column_keys), cell_keys[:, None] - row_keys, "right"
        ).sum(axis=1)

    def _keys(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column keys that sum to each cell's sort key.

        A sort key packs the cell's fixed-point distance and then its two centroid ids into one
        integer, which the heap compares much faster than a tuple.
        """
        halves = np.array_split(query / np.abs(query).max(), 2)
        distances = np.stack(
            [-(codebook @ half) for half, codebook in zip(halves, self.codebooks)]
        )
        distances -= distances.min()
        id_bits = 2 * self._number_bits
        centroid_ids = np.arange(self.n_centroids)
        fixed_point = np.ldexp(
            distances / (distances.max() or 1), _HALF_KEY_BITS - id_bits
        )
        row_keys, column_keys = fixed_point.astype(np.int64) << id_bits
        return (
            row_keys + (centroid_ids << self._number_bits),
            column_keys + centroid_ids,
        )


def _split_and_scale(vectors: np.ndarray, scale: float) -> list[np.ndarray]:
    """Split vectors into halves, clipped and scaled to avoid overflow or underflow when squared."""
    limit = 1e6 * scale
    return np.array_split(vectors.clip(-limit, limit) / scale, 2, axis=1)


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[:n_centroids].copy()
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=n_centroids)
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _sort_by_locality(centroids: np.ndarray) -> np.ndarray:
    """Order centroids for locality by recursively bisecting along their principal axis."""
    if len(centroids) <= 2 or not centroids.shape[1]:
        return centroids
    _, _, axes = np.linalg.svd(centroids - centroids.mean(axis=0), full_matrices=False)
    halves = np.array_split(
        centroids[np.argsort(centroids @ axes[0], kind="stable")], 2
    )
    return np.concatenate(list(map(_sort_by_locality, halves)))


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.split(
        points, range(_ASSIGN_BATCH_SIZE, len(points), _ASSIGN_BATCH_SIZE)
    )
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )
