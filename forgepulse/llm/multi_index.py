"""An inverted multi-index for inner product search (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors that are quantised separately, and the pair of centroids
identifies its cell. Two small codebooks therefore define many cells, and a query can traverse
them nearest first using only its distances to the centroids.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Lloyd's algorithm stops when the relative decrease in squared error falls below this value.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class MultiIndex:
    """The two subvector codebooks. Cell ``i * len(second) + j`` pairs centroids ``i`` and ``j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int, seed: int) -> "MultiIndex":
        """Train a k-means codebook on each half of the sample vectors."""
        rng = np.random.default_rng(seed)
        return cls(
            *[
                _k_means(subvectors, n_centroids, rng)
                for subvectors in _split_subvectors(sample)
            ]
        )

    @property
    def n_cells(self) -> int:
        """The number of centroid pairs."""
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = _split_subvectors(vectors)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by increasing summed distance (negative inner product) from the query.

        Each codebook is sorted by distance, and a centroid pair is pushed onto the heap when its
        predecessor is popped.
        """
        ranked = []
        for subvector, centroids in zip(
            _split_subvectors(query), (self.first, self.second)
        ):
            distances = -(centroids @ subvector)
            order = np.argsort(distances, kind="stable")
            ranked.append((order.tolist(), distances[order].tolist()))
        (rows, row_distances), (columns, column_distances) = ranked

        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, [vectors.shape[-1] // 2], axis=-1)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _k_means(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    # Deduplicate so a repeated vector cannot take several centroids and leave too few for the rest.
    points = np.unique(points, axis=0)
    centroids = rng.choice(points, min(n_centroids, len(points)), replace=False)
    error = np.inf
    while True:
        labels = _find_nearest_centroids(points, centroids)
        previous_error = error
        error = ((points - centroids[labels]) ** 2).sum()
        if not error < previous_error * (1 - _TOLERANCE):
            return centroids
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
