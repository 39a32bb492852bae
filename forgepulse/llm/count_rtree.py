"""An R-tree over count vectors that generates candidate pairs for a set similarity join.

Within a hash bucket, the overlap of two shingle sets is at most the smaller of their counts, so
the sum of the element-wise minima is an upper bound on their total overlap. The same sum over the
upper corners of two bounding boxes bounds the overlap for all pairs of points in them (based on
Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search", 2020).
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from forgepulse.llm.shingles import SimilarityConfig

_FAN_OUT = 8
_BYTES_PER_STEP = 1024 * 1024

Pairs = tuple[np.ndarray, np.ndarray]


class _Level(NamedTuple):
    """Bounding boxes of one tree level: upper corners of the counts, and size and tile ranges."""

    corners: np.ndarray
    min_sizes: np.ndarray
    max_sizes: np.ndarray
    min_tiles: np.ndarray
    max_tiles: np.ndarray

    def parents(self) -> "_Level":
        offsets = np.arange(0, len(self.corners), _FAN_OUT)
        ufuncs = np.maximum, np.minimum, np.maximum, np.minimum, np.maximum
        return _Level(
            *[ufunc.reduceat(column, offsets) for ufunc, column in zip(ufuncs, self)]
        )


class CountRTree:
    """A bulk-loaded R-tree that only pairs points within the same tile.

    The tile is an extra dimension, so many small tiles share one tree and one traversal.
    """

    def __init__(self, counts: np.ndarray, tiles: np.ndarray) -> None:
        sizes = counts.sum(axis=1, dtype=np.int64)
        # Set size is the most selective key. The sum over half the buckets breaks ties.
        half_sums = counts[:, : counts.shape[1] // 2].sum(axis=1, dtype=np.int64)
        self._points = np.lexsort((half_sums, sizes, tiles))
        leaves = [
            column[self._points] for column in (counts, sizes, sizes, tiles, tiles)
        ]
        self._levels = [_Level(*leaves)]
        while len(self._levels[-1].corners) > 1:
            self._levels.append(self._levels[-1].parents())

    def candidate_pairs(
        self,
        similarity: SimilarityConfig,
        pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[Pairs]:
        """Self-join the tree and yield batches of the pairs that remain after pruning.

        ``pair_filter`` runs just before each batch is pruned, so it can use earlier batches' results.
        """
        batch_size = max(1, _BYTES_PER_STEP // self._levels[0].corners[0].nbytes)
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            if height == 0:
                mask = (left != right) & pair_filter(
                    self._points[left], self._points[right]
                )
                left, right = _prune_box_pairs(
                    self._levels[0], left[mask], right[mask], similarity
                )
                yield self._points[left], self._points[right]
                continue
            left, right = _prune_box_pairs(
                self._levels[height], left, right, similarity
            )
            left, right = _expand_child_pairs(
                left, right, len(self._levels[height - 1].corners)
            )
            stack += [
                (
                    height - 1,
                    left[start : start + batch_size],
                    right[start : start + batch_size],
                )
                for start in range(0, len(left), batch_size)
            ]


def _prune_box_pairs(
    level: _Level, left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
) -> Pairs:
    """Return the box pairs that may contain similar sets. Requires ``left <= right``."""
    size_sums = level.min_sizes[left] + level.min_sizes[right]
    size_bound = np.minimum(level.max_sizes[left], level.max_sizes[right])
    mask = (level.max_tiles[left] >= level.min_tiles[right]) & similarity.suffices(
        size_bound, size_sums
    )
    left, right = left[mask], right[mask]
    count_bound = np.minimum(level.corners[left], level.corners[right]).sum(
        axis=1, dtype=np.int64
    )
    mask = similarity.suffices(count_bound, size_sums[mask])
    return left[mask], right[mask]


def _expand_child_pairs(left: np.ndarray, right: np.ndarray, n_children: int) -> Pairs:
    left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    left = (left[:, None] * _FAN_OUT + left_offsets).ravel()
    right = (right[:, None] * _FAN_OUT + right_offsets).ravel()
    is_valid = (left <= right) & (right < n_children)
    return left[is_valid], right[is_valid]
