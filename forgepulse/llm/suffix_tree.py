"""Memory-bounded suffix tree construction, one group of subtrees at a time.

Suffixes are partitioned by prefix, and the prefix of an oversized partition is extended until its
suffixes fit. The subtrees are independent, so each can be built, queried and released separately;
small ones are batched together (based on Mansour et al., "ERA: Efficient Serial and Parallel Suffix
Tree Construction for Very Long Strings", 2011).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from forgepulse.llm.arrays import sizes_to_offsets, chunk_runs, find_run_offsets


class PrefixGroup(NamedTuple):
    """Suffixes in runs of the given ``sizes``, each run sharing a prefix of ``length`` symbols."""

    suffixes: np.ndarray
    sizes: np.ndarray
    length: int


class Subtrees(NamedTuple):
    """The path-compressed subtrees of a prefix group, under a common root (node 0).

    ``parents`` and ``depths`` describe the internal nodes, with depth measured in symbols from the
    root. The suffix starting at ``leaves[i]`` is a child of node ``leaf_parents[i]``.
    """

    parents: np.ndarray
    depths: np.ndarray
    leaves: np.ndarray
    leaf_parents: np.ndarray

    def later_occurrences(self, depth: int) -> np.ndarray:
        """Return the offsets of repeats of length ``depth``, excluding each first occurrence."""
        reaches_depth = self.depths[self.leaf_parents] >= depth
        leaves = self.leaves[reaches_depth]
        nodes = self.leaf_parents[reaches_depth]
        first_occurrences = np.full(len(self.depths), np.iinfo(np.int64).max)
        np.minimum.at(first_occurrences, nodes, leaves)
        return leaves[leaves > first_occurrences[nodes]]


def group_suffixes_by_prefix(
    text: np.ndarray, suffixes: np.ndarray, capacity: int, max_depth: int
) -> Iterator[PrefixGroup]:
    """Partition suffixes by prefix into groups of at most ``capacity``.

    Symbol values must be less than ``len(text)``. A group can exceed ``capacity`` only if its
    suffixes share all ``max_depth`` symbols, in which case they need no subtree.
    """
    sizes = np.array([len(suffixes)])
    for prefix_length in range(1, max_depth + 1):
        suffixes, sizes, _ = _split_runs_by_symbol(
            text, suffixes, sizes, prefix_length - 1
        )
        is_final = (sizes <= capacity) | (prefix_length == max_depth)
        in_final_run = np.repeat(is_final, sizes)
        final_suffixes = suffixes[in_final_run]
        run_sizes = sizes[is_final]
        offsets = sizes_to_offsets(run_sizes)
        for start, end in chunk_runs(offsets, capacity):
            yield PrefixGroup(
                final_suffixes[offsets[start] : offsets[end]],
                run_sizes[start:end],
                prefix_length,
            )
        suffixes = suffixes[~in_final_run]
        sizes = sizes[~is_final]


def build_subtrees(text: np.ndarray, group: PrefixGroup, max_depth: int) -> Subtrees:
    """Build a group's subtrees by extending all edges one symbol at a time, up to ``max_depth``.

    An edge is a run of suffixes with a common prefix. It ends in a leaf if it has a single suffix,
    or in an internal node where its suffixes diverge or reach ``max_depth``.
    """
    suffixes, sizes, edge_parents = (
        group.suffixes,
        group.sizes,
        np.zeros(len(group.sizes), np.int64),
    )
    parents, depths, leaves, leaf_parents, n_nodes = [[-1]], [[0]], [], [], 1

    def add_nodes(edges: np.ndarray, depth: int) -> None:
        nonlocal n_nodes
        parents.append(edge_parents[edges])
        depths.append(np.full(len(edges), depth))
        edge_parents[edges] = n_nodes + np.arange(len(edges))
        n_nodes += len(edges)

    for depth in range(group.length, max_depth):
        is_singleton = sizes == 1
        is_leaf = np.repeat(is_singleton, sizes)
        leaves.append(suffixes[is_leaf])
        leaf_parents.append(edge_parents[is_singleton])
        edge_parents = edge_parents[~is_singleton]
        suffixes, sizes, parent_runs = _split_runs_by_symbol(
            text, suffixes[~is_leaf], sizes[~is_singleton], depth
        )
        add_nodes(np.flatnonzero(np.bincount(parent_runs) > 1), depth)
        edge_parents = edge_parents[parent_runs]

    add_nodes(np.flatnonzero(sizes > 1), max_depth)
    leaves.append(suffixes)
    leaf_parents.append(np.repeat(edge_parents, sizes))
    return Subtrees(*map(np.concatenate, (parents, depths, leaves, leaf_parents)))


def _split_runs_by_symbol(
    text: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs by the symbol at ``depth``; return sorted suffixes, new sizes and parent runs."""
    keys = np.repeat(np.arange(len(sizes)) * len(text), sizes) + text[suffixes + depth]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    offsets = find_run_offsets(keys)
    return suffixes[order], np.diff(offsets), keys[offsets[:-1]] // len(text)
