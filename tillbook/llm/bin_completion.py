"""Bin completion: a branch-and-bound bin packing search for a single pool of items.

Based on Korf, "A new algorithm for optimal bin packing" (AAAI 2002). Items of equal size are
interchangeable, so the search operates on sizes and never explores equivalent packings twice.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bin = Sequence[int]


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, into the fullest bin that has enough free space."""
    bins: list[Bin] = []
    bins_by_space: dict[int, list[list[int]]] = {}
    space_mask = 0
    for size in sorted(sizes, reverse=True):
        if space_mask >> size:
            space = size + _lowest_set_bit(space_mask >> size)
            best_bin = bins_by_space[space].pop()
            if not bins_by_space[space]:
                space_mask ^= 1 << space
        else:
            space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(size)
        bins_by_space.setdefault(space - size, []).append(best_bin)
        space_mask |= 1 << (space - size)
    return bins


class _RemainingItems:
    """Multiset of unpacked items. Bit ``s`` of ``present`` is set if any item has size ``s``."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.items = len(sizes)
        self.counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
        self.present = sum(1 << size for size in set(sizes))
        self._all_sizes = np.arange(capacity + 1)

    def add(self, sizes: Bin, copies: int) -> None:
        """Add ``copies`` of each item, or remove them if ``copies`` is negative."""
        self.items += copies * len(sizes)
        for size in sizes:
            self.counts[size] += copies
            bit = 1 << size
            self.present = (
                self.present | bit if self.counts[size] else self.present & ~bit
            )

    def sizes(self) -> list[int]:
        """Return the size of each remaining item."""
        return np.repeat(self._all_sizes, self.counts).tolist()

    def volume(self) -> int:
        """Return the total size of the remaining items."""
        return int(self.counts @ self._all_sizes)

    def unavoidable_waste(self) -> int:
        """Return a lower bound on wasted space in bins with an item over half the capacity."""
        half = (self.capacity + 1) // 2
        surplus = (self.counts[::-1][:half] - self.counts[:half]) * self._all_sizes[
            :half
        ]
        return int(surplus.cumsum().max())

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest item, fullest first."""
        largest = self.present.bit_length() - 1
        space = self.capacity - largest
        for waste in range(min(max_waste, space) + 1):
            self.steps_left -= 1
            for completion in self._extend((largest,), space - waste, largest):
                self.steps_left -= 1
                if not self._is_dominated(completion, waste):
                    yield completion

    def _extend(self, packed: Bin, space: int, max_size: int) -> Iterator[Bin]:
        """Yield every way to fill ``space`` exactly with items no larger than ``max_size``."""
        if not space:
            yield packed
            return
        size_mask = self.present & ((2 << min(space, max_size)) - 1)
        smallest = _lowest_set_bit(size_mask)
        while size_mask and self.steps_left > 0:
            self.steps_left -= 1
            size = size_mask.bit_length() - 1
            size_mask ^= 1 << size
            if -(-space // size) * smallest > space:
                return
            available = int(self.counts[size]) - (size == packed[0])
            for copies in range(min(available, space // size), 0, -1):
                yield from self._extend(
                    (*packed, *[size] * copies), space - copies * size, size - 1
                )

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether adding or swapping in one unpacked item gives an equal or better bin."""
        unpacked_mask = self.present
        for size in set(completion):
            if self.counts[size] == completion.count(size):
                unpacked_mask ^= 1 << size
        single_sums = multi_sums = 0
        for size in completion[1:]:
            multi_sums |= (single_sums | multi_sums) << size
            single_sums |= 1 << size
        better_mask = (1 | single_sums | multi_sums) << 1 if waste else 0
        width = 1
        while width < waste:
            better_mask |= better_mask << min(width, waste - width)
            width *= 2
        return bool(unpacked_mask & (multi_sums | better_mask))


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of sizes 1 to ``capacity`` into as few bins as can be found in ``max_steps``.

    Best-fit decreasing provides the initial incumbent, and is rerun to complete the partial packing
    each time the number of remaining items halves. A branch is pruned when its lower bound on waste
    shows that it cannot beat the incumbent. The result is optimal if the step budget is not
    exhausted, and never worse than best-fit decreasing.
    """
    pool = _RemainingItems(sizes, capacity, max_steps)
    incumbent = best_fit_decreasing(sizes, capacity)
    best_fit_threshold = pool.items // 2
    path: list[Bin] = []

    def iter_branches() -> Iterator[Bin]:
        max_waste = (len(incumbent) - 1 - len(path)) * capacity - pool.volume()
        if pool.items and max_waste >= pool.unavoidable_waste():
            upper_bound = len(incumbent)
            for packed in pool.completions(max_waste):
                if (
                    capacity - sum(packed)
                    > max_waste - (upper_bound - len(incumbent)) * capacity
                ):
                    return
                yield packed

    lower_bound = -(-(pool.volume() + pool.unavoidable_waste()) // capacity)
    stack = [iter_branches()]
    while stack and len(incumbent) > lower_bound and pool.steps_left > 0:
        packed = next(stack[-1], None)
        if packed is None:
            stack.pop()
            if path:
                pool.add(path.pop(), 1)
            continue
        pool.add(packed, -1)
        path.append(packed)
        if pool.items <= best_fit_threshold:
            best_fit_threshold = pool.items // 2
            incumbent = min(
                incumbent, path + best_fit_decreasing(pool.sizes(), capacity), key=len
            )
        stack.append(iter_branches())
    return incumbent
