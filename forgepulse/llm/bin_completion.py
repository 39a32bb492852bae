"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

The branch-and-bound search fills one bin at a time, starting from the longest remaining item and
branching over its undominated completions, fullest first. Best-fit decreasing provides the initial
solution. Improving on the best solution imposes a waste budget, and a branch is pruned as soon as
its accumulated waste plus a lower bound on its remaining waste exceeds that budget.

Items are identified only by length. Sets of lengths or sums are stored as integer bitsets.
"""

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

Bin = tuple[int, ...]


class Packing(NamedTuple):
    """The item lengths in each bin, and whether the bin count is proven optimal."""

    bins: list[Bin]
    optimal: bool


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for length in sorted(lengths, reverse=True):
        if feasible_mask := free_space_mask >> length:
            free_space = length + _lowest_bit(feasible_mask)
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_free_space[free_space - length].append(target_bin)
        free_space_mask |= 1 << (free_space - length)
    return list(map(tuple, bins))


def pack_by_bin_completion(
    lengths: Sequence[int], capacity: int, max_steps: int
) -> Packing:
    """Pack items of length 1 to ``capacity`` into the fewest bins found within ``max_steps``.

    At the step limit, every item is still packed, in no more bins than best-fit decreasing uses.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"Lengths must lie between 1 and {capacity}")
    return _BinCompletionSearch(lengths, capacity, max_steps).run()


class _StepLimitExceeded(Exception):
    pass


class _BinCompletionSearch:
    """Depth-first search with one generator per bin, which reserves its items while suspended."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int) -> None:
        self._lengths = lengths
        self._capacity = capacity
        self._steps_left = max_steps
        self._counts = array("q", bytes(8 * (capacity + 1)))
        self._in_stock = 0
        self._reachable = 1
        capacity_mask = (2 << capacity) - 1
        for length in lengths:
            self._restock(length, 1)
            self._reachable |= (self._reachable << length) & capacity_mask
        self._accept(best_fit_decreasing(lengths, capacity))

    def run(self) -> Packing:
        min_waste = self._waste_to_come()
        stack, bins = [self._completions(0)], []
        try:
            while stack and min_waste <= self._affordable:
                del bins[len(stack) - 1 :]
                completed_bin, waste = next(stack[-1], (None, None))
                if completed_bin is None:
                    stack.pop()
                    continue
                bins.append(completed_bin)
                if waste + self._waste_to_come() > self._affordable:
                    continue
                if self._in_stock:
                    stack.append(self._completions(waste))
                else:
                    self._accept(bins)
        except _StepLimitExceeded:
            unpacked = Counter(self._lengths) - Counter(chain.from_iterable(bins))
            bins += best_fit_decreasing(unpacked.elements(), self._capacity)
            self._accept(min(self._best, bins, key=len))
            return Packing(self._best, min_waste > self._affordable)
        return Packing(self._best, True)

    def _accept(self, bins: list[Bin]) -> None:
        """Record the best packing and set the waste budget for a packing with one fewer bin."""
        self._best = list(bins)
        self._affordable = (len(bins) - 1) * self._capacity - sum(self._lengths)

    def _waste_to_come(self) -> int:
        """Return a lower bound on the waste from packing the remaining items.

        Each item over half the capacity leaves a gap that only items up to the gap's size can fill.
        """
        counts = np.frombuffer(self._counts, np.int64)
        half = (self._capacity + 1) // 2
        return int(
            (np.arange(half) * (counts[::-1][:half] - counts[:half])).cumsum().max()
        )

    def _completions(self, waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield each undominated bin containing the longest item, with the cumulative waste."""
        max_length = self._in_stock.bit_length() - 1
        free_space = target_sum = self._capacity - max_length
        self._restock(max_length, -1)
        if self._counts[free_space]:
            # An item that fills the free space exactly dominates every other completion.
            self._restock(free_space, -1)
            yield (max_length, free_space), waste
            self._restock(free_space, 1)
            target_sum = -1
        while target_sum >= 0:
            target_sum = self._possible_total(target_sum)
            if waste + free_space - target_sum > self._affordable:
                break
            for subset in self._fillings(target_sum, max_length):
                if not self._is_dominated(subset, free_space - target_sum):
                    yield (max_length, *subset), waste + free_space - target_sum
            target_sum -= 1
        self._restock(max_length, 1)

    def _possible_total(self, limit: int) -> int:
        """Return a cheap upper bound on the largest subset sum that is at most ``limit``."""
        if not self._in_stock or limit < 2 * _lowest_bit(self._in_stock):
            return _highest_bit(self._in_stock, limit)
        return _highest_bit(self._reachable, limit)

    def _fillings(self, target_sum: int, max_length: int) -> Iterator[Bin]:
        """Yield subsets of items up to ``max_length`` that sum to ``target_sum``.

        Longer items are tried first.
        """
        self._steps_left -= 1
        if self._steps_left < 0:
            raise _StepLimitExceeded
        if target_sum == 0:
            yield ()
        length = _highest_bit(self._in_stock, min(target_sum, max_length))
        while length:
            for copies in range(min(self._counts[length], target_sum // length), 0, -1):
                self._restock(length, -copies)
                for rest in self._fillings(target_sum - copies * length, length - 1):
                    yield (length,) * copies + rest
                self._restock(length, copies)
            length_limit = target_sum - _lowest_bit(self._in_stock)
            length = _highest_bit(self._in_stock, min(length - 1, length_limit))

    def _is_dominated(self, subset: Bin, slack: int) -> bool:
        """Return whether an unpacked item could be added or replace items of no greater sum."""
        subset_sums, multi_item_sums = 1, 0
        for length in subset:
            multi_item_sums |= (subset_sums - 1) << length
            subset_sums |= subset_sums << length
        within_slack = subset_sums << 1 if slack else 0
        covered = 1
        while covered < slack:
            step = min(covered, slack - covered)
            within_slack |= within_slack << step
            covered += step
        return bool((multi_item_sums | within_slack) & self._in_stock)

    def _restock(self, length: int, delta: int) -> None:
        old_count = self._counts[length]
        self._counts[length] = old_count + delta
        if not (old_count and old_count + delta):
            self._in_stock ^= 1 << length


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _highest_bit(bits: int, limit: int) -> int:
    """Return the index of the highest set bit up to ``limit``, or 0 if there is none."""
    return ((bits & ((2 << limit) - 1)) | 1).bit_length() - 1
