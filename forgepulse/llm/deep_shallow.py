"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across groups.

Suffixes are bucketed by their first two bytes, and each bucket is sorted with multikey quicksort.
This is fast when suffixes differ early but slow on long common prefixes, so it stops at a shallow
depth. Groups that are still tied are then sorted with blind tries, which store only the depth and
byte of each branch point and skip the bytes in between.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from forgepulse.llm.arrays import sizes_to_offsets, concat_ranges, find_run_offsets
from forgepulse.llm.symbols import sliding_uint64

SHALLOW_DEPTH = 18

_BUCKET_BYTES = 2
_KEY_BYTES = 8
_BYTES_PER_COMPARISON = 512 * 1024


class SuffixArray(NamedTuple):
    """Start offsets of the sorted suffixes, and whether each suffix ties with the previous one."""

    starts: np.ndarray
    tied: np.ndarray


class _Groups(NamedTuple):
    """Unsorted ranges of the suffix array, each with a common prefix of ``depths`` bytes."""

    begins: np.ndarray
    sizes: np.ndarray
    depths: np.ndarray

    def where(self, mask: np.ndarray) -> "_Groups":
        indices = np.flatnonzero(mask)
        return _Groups(*[column[indices] for column in self])


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    max_depth: int,
    classes: np.ndarray | int = 0,
    shallow_depth: int = SHALLOW_DEPTH,
) -> SuffixArray:
    """Sort suffixes by class, then by their first ``max_depth`` bytes.

    Every suffix must be at least ``max_depth`` bytes long.
    """
    depth = min(_BUCKET_BYTES, max_depth)
    keys = np.zeros(len(starts), np.int64) + classes
    for offset in range(depth):
        keys = keys << 8 | data[starts + offset]
    order = np.argsort(keys)
    bounds = find_run_offsets(keys[order])
    buckets = _Groups(bounds[:-1], np.diff(bounds), np.full(len(bounds) - 1, depth))

    result = SuffixArray(starts[order], np.zeros(len(starts), bool))
    # Random pivots guard against worst-case inputs. They do not affect the sort order.
    rng = np.random.default_rng(0)
    depth_limit = max(depth, min(shallow_depth, max_depth))
    tied_groups = _multikey_quicksort(data, result.starts, buckets, depth_limit, rng)
    _blind_trie_sort(data, result, tied_groups, depth_limit, max_depth, rng)
    return result


def _multikey_quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    groups: _Groups,
    depth_limit: int,
    rng: np.random.Generator,
) -> _Groups:
    """Sort each group in place on the first ``depth_limit`` bytes and return the tied groups.

    Each iteration partitions every group three ways around a pivot's next eight bytes. Only the
    partition equal to the pivot advances to the following bytes.
    """
    words, tied_groups = sliding_uint64(data), []
    while True:
        groups = groups.where(groups.sizes > 1)
        tied_groups.append(groups.where(groups.depths >= depth_limit))
        begins, sizes, depths = groups.where(groups.depths < depth_limit)
        if not len(sizes):
            return _Groups(*map(np.concatenate, zip(*tied_groups)))

        indices = concat_ranges(begins, sizes)
        suffixes = starts[indices]
        excess_bits = 8 * np.maximum(depths + _KEY_BYTES - depth_limit, 0).view(
            np.uint64
        )
        keys = words[suffixes + np.repeat(depths, sizes)].byteswap()
        keys >>= np.repeat(excess_bits, sizes)
        pivots = np.repeat(keys[_choose_random_pivots(sizes, rng)], sizes)
        partitions = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (keys >= pivots)
            + (keys > pivots)
        )
        starts[indices] = suffixes[np.argsort(partitions, kind="stable")]

        n_less, n_equal, n_greater = (
            np.bincount(partitions, minlength=3 * len(sizes)).reshape(-1, 3).T
        )
        groups = _Groups(
            np.concatenate([begins, begins + n_less, begins + n_less + n_equal]),
            np.concatenate([n_less, n_equal, n_greater]),
            np.concatenate([depths, depths + _KEY_BYTES, depths]),
        )


def _blind_trie_sort(
    data: np.ndarray,
    result: SuffixArray,
    groups: _Groups,
    depth: int,
    max_depth: int,
    rng: np.random.Generator,
) -> None:
    """Sort groups with a common prefix of ``depth`` bytes into blind trie leaf order.

    Each iteration adds one path to every trie, with a pivot suffix as its leaf. One comparison with
    the leaf gives the node and byte at which each other suffix branches off. That is enough to
    order the branches: left branches top-down, then the leaf, then right branches bottom-up.
    Suffixes on the same branch form a subtrie for the next iteration.
    """
    begins, sizes, _ = groups
    width = max_depth - depth
    while len(sizes):
        indices = concat_ranges(begins, sizes)
        suffixes = result.starts[indices]
        leaves = np.repeat(suffixes[_choose_random_pivots(sizes, rng)], sizes)
        lcp = _common_prefix_lengths(data, suffixes + depth, leaves + depth, width)

        branches = np.zeros(len(suffixes), np.int64)
        diverged = np.flatnonzero(lcp < width)
        suffix_byte, leaf_byte = (
            data[starts[diverged] + depth + lcp[diverged]]
            for starts in (suffixes, leaves)
        )
        branches[diverged] = (
            np.where(suffix_byte < leaf_byte, -256, 256) * (width - lcp[diverged])
            + suffix_byte
        )

        keys = np.repeat(np.arange(len(sizes)) * 512 * (width + 1), sizes) + branches
        order = np.argsort(keys, kind="stable")
        result.starts[indices] = suffixes[order]
        bounds = find_run_offsets(keys[order])
        begins = indices[bounds[:-1]]
        sizes = np.diff(bounds)
        at_leaf = branches[order[bounds[:-1]]] == 0
        result.tied[concat_ranges(begins[at_leaf] + 1, sizes[at_leaf] - 1)] = True
        is_unsorted = ~at_leaf & (sizes > 1)
        begins = begins[is_unsorted]
        sizes = sizes[is_unsorted]


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix pair, capped at ``width``."""
    lengths = np.full(len(left), width)
    if width:
        windows = sliding_window_view(data, width)
        pairs = np.flatnonzero(left != right)
        batch_size = max(1, _BYTES_PER_COMPARISON // width)
        for start in range(0, len(pairs), batch_size):
            batch = pairs[start : start + batch_size]
            mismatches = windows[left[batch]] != windows[right[batch]]
            first_mismatch = mismatches.argmax(axis=1)
            lengths[batch] = np.where(
                (first_mismatch > 0) | mismatches[:, 0], first_mismatch, width
            )
    return lengths


def _choose_random_pivots(sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    return sizes_to_offsets(sizes)[:-1] + (rng.random(len(sizes)) * sizes).astype(
        np.int64
    )
