"""Bin packing by bin completion (Korf, "A new algorithm for optimal bin packing", 2002).

The search fills one bin at a time. It takes the largest remaining item and branches on the
undominated completions of its bin, fullest first. Best-fit decreasing gives the first incumbent,
and a branch is pruned once its accumulated waste, plus a lower bound on its remaining waste, rules
out beating the incumbent. Items of equal size are interchangeable, so only sizes are handled here.
"""

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np

Bin = list[int]

# Maximum number of cached subset-sum tables. A branch can be thousands of bins deep, so older
# tables are evicted and recomputed if the search backtracks to them.
HELD_TABLES = 32


def pack_sizes(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack all sizes into as few bins as possible, examining at most ``max_steps`` completions.

    The result is never worse than best-fit decreasing, and is optimal given enough steps.
    """
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"sizes must be between 1 and {capacity}")
    return _BinCompletionSearch(sizes, capacity, max_steps).improve(
        best_fit_decreasing(sizes, capacity)
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each size, largest first, to the bin where it leaves the least free space."""
    bins: list[Bin] = []
    bins_by_free_space: list[list[Bin]] = [[] for _ in range(capacity + 1)]
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        if fit_mask := free_space_mask >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << (free_space - size)
    return bins


class _BinCompletionSearch:
    """Search state tracking the unpacked items. Sets of sizes and sums are integer bitsets."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self._capacity = capacity
        self._total = sum(sizes)
        self._steps_left = max_steps
        self._counts = np.bincount(np.array(sizes, np.int64), minlength=capacity + 1)
        self._present = sum(1 << size for size in set(sizes))
        self._tables: deque[list[int]] = deque()

    def improve(self, best: list[Bin]) -> list[Bin]:
        """Run a depth-first search for packings with fewer bins than ``best``."""
        lower_bound = -(-(self._total + self._unavoidable_waste()) // self._capacity)
        path: list[Bin] = []
        cumulative_waste = [0]
        branches = [self._completions()]
        while branches and len(best) > lower_bound and self._steps_left > 0:
            waste_budget = (
                (len(best) - 1) * self._capacity - self._total - cumulative_waste[-1]
            )
            completion = next(branches[-1], None)
            if (
                completion is None
                or (waste := self._capacity - sum(completion)) > waste_budget
            ):
                branches.pop()
                cumulative_waste.pop()
                if path:
                    self._move(path.pop(), +1)
                continue
            self._move(completion, -1)
            if not self._present:
                best = [*path, completion]
            elif waste + self._unavoidable_waste() <= waste_budget:
                path.append(completion)
                cumulative_waste.append(cumulative_waste[-1] + waste)
                branches.append(self._completions())
                continue
            self._move(completion, +1)
        return best

    def _move(self, sizes: Bin, delta: int) -> None:
        for size in sizes:
            self._counts[size] += delta
            self._present = (
                self._present & ~(1 << size) | bool(self._counts[size]) << size
            )

    def _unavoidable_waste(self) -> int:
        """Return the Martello-Toth lower bound on wasted space.

        The gap left by an item larger than half a bin can only hold items no larger than the gap.
        """
        sizes = np.arange((self._capacity + 1) // 2)
        surplus = sizes * (
            self._counts[::-1][: len(sizes)] - self._counts[: len(sizes)]
        )
        return int(surplus.cumsum().max())

    def _completions(self) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest item, in order of increasing waste.

        Backtracking ensures that the remaining items are the same whenever the generator resumes.
        """
        largest = self._present.bit_length() - 1
        free_space = self._capacity - largest
        reachable: list[int] = []
        self._fill_table(reachable, free_space, largest)
        for total in _iter_set_bits_descending(reachable[-1]):
            for subset in self._fillings(total, free_space, largest, reachable):
                self._steps_left -= 1
                if not self._is_dominated(subset, free_space - total, largest):
                    yield [largest, *subset]
                if self._steps_left <= 0:
                    return
                if not reachable:
                    self._fill_table(reachable, free_space, largest)

    def _fill_table(self, table: list[int], free_space: int, largest: int) -> None:
        """Populate an empty subset-sum table, evicting the oldest table if the cache is full."""
        table.extend(self._reachable_sums(free_space, largest))
        self._tables.append(table)
        if len(self._tables) > HELD_TABLES:
            self._tables.popleft().clear()

    def _spare(self, size: int, largest: int) -> int:
        return int(self._counts[size]) - (size == largest)

    def _reachable_sums(self, free_space: int, largest: int) -> list[int]:
        """Return a table of subset-sum bitsets, limited to sums up to ``free_space``.

        Entry ``s`` holds the sums reachable with items of size at most ``s``. The table ends once
        larger sizes cannot add new sums.
        """
        full_mask = (2 << free_space) - 1
        reachable = [sums := 1]
        while sums != full_mask and (
            remaining := (self._present & full_mask) >> len(reachable)
        ):
            size = len(reachable) + _lowest_set_bit(remaining)
            reachable.extend([sums] * (size - len(reachable)))
            for _ in range(min(self._spare(size, largest), free_space // size)):
                sums |= sums << size & full_mask
            reachable.append(sums)
        return reachable

    def _fillings(
        self, total: int, max_size: int, largest: int, reachable: list[int]
    ) -> Iterator[Bin]:
        """Yield every multiset of items up to ``max_size`` summing to ``total``, largest first."""
        if not total:
            yield []
        for size in _iter_set_bits_descending(
            self._present & (2 << min(total, max_size)) - 1
        ):
            smaller_item_sums = reachable[min(size - 1, len(reachable) - 1)]
            for n in range(min(self._spare(size, largest), total // size), 0, -1):
                if smaller_item_sums >> (total - n * size) & 1:
                    for rest in self._fillings(
                        total - n * size, size - 1, largest, reachable
                    ):
                        yield [size] * n + rest

    def _is_dominated(self, items: Bin, waste: int, largest: int) -> bool:
        """Return whether one excluded item could replace a subset of ``items`` and be no worse.

        The replacement must fit. It must also be strictly larger than a subset of zero or one
        items, or at least as large as the sum of a subset of several items.
        """
        excluded = self._present
        single_item_sums = 1
        multi_item_sums = 0
        for size in set(items) | {largest}:
            if items.count(size) == self._spare(size, largest):
                excluded ^= 1 << size
        for size in items:
            multi_item_sums |= (multi_item_sums | single_item_sums & ~1) << size
            single_item_sums |= 1 << size
        larger_sizes = _dilate_bits((single_item_sums | multi_item_sums) << 1, waste)
        return bool(excluded & (multi_item_sums | larger_sizes))


def _dilate_bits(bits: int, width: int) -> int:
    """Expand each set bit into a run of ``width`` bits towards the most significant bit."""
    run_length = 1
    while run_length < width:
        step = min(run_length, width - run_length)
        bits = bits | bits << step
        run_length = run_length + step
    return bits if width else 0


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _iter_set_bits_descending(bits: int) -> Iterator[int]:
    while bits:
        highest = bits.bit_length() - 1
        yield highest
        bits ^= 1 << highest
