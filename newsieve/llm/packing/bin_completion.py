"""Bin completion (Korf 2002, 2003) for one bounded group of pieces.

The search fills one bin at a time with the largest remaining piece plus an undominated completion of the free space.
A packing can only beat the incumbent within a waste budget, so branches that exceed it are pruned. Pieces of the same
size are interchangeable, so the search operates on counts per size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


class SizeMultiset:
    """A multiset of sizes up to ``capacity``, with a bitmask of the sizes present."""

    def __init__(self, sizes: Iterable[int], capacity: int):
        self.counts = [0] * (capacity + 1)
        self.present = 0
        for size in sizes:
            self.add(size, 1)

    def add(self, size: int, count: int) -> None:
        if not self.counts[size] or not self.counts[size] + count:
            self.present ^= 1 << size
        self.counts[size] += count

    def largest(self, max_size: int) -> int:
        """Return the largest size that is at most ``max_size``, or -1 if there is none."""
        return (self.present & (1 << max_size + 1) - 1).bit_length() - 1

    def smallest(self, min_size: int) -> int:
        """Return the smallest size that is at least ``min_size``, or -1 if there is none."""
        candidates = self.present >> min_size << min_size
        return (candidates & -candidates).bit_length() - 1

    def sizes(self) -> list[int]:
        return [size for size, count in enumerate(self.counts) for _ in range(count)]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each piece, largest first, in the fullest bin that can hold it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residuals = SizeMultiset((), capacity)
    for size in sorted(sizes, reverse=True):
        if (residual := residuals.smallest(size)) < 0:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            target_bin = bins_by_residual[residual].pop()
            residuals.add(residual, -1)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residuals.add(residual - size, 1)
    return list(map(tuple, bins))


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total size plus unavoidable waste.

    Unavoidable waste is the space next to large pieces that smaller pieces could not fill even if they were split.
    """
    counts = np.bincount(np.array(sizes, np.int64), minlength=capacity + 1)
    residuals = np.arange((capacity + 1) // 2)
    min_waste = np.cumsum(
        residuals * (counts[capacity - residuals] - counts[residuals])
    ).max()
    return -(-(sum(sizes) + int(min_waste)) // capacity)


class Search:
    """Depth-first branch and bound. Pieces taken by a suspended generator stay out of ``stock`` until it resumes."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: float):
        self.capacity = capacity
        self.steps = steps
        self.total = sum(sizes)
        self.stock = SizeMultiset(sizes, capacity)
        self.least = lower_bound(sizes, capacity)
        self.incumbent = best_fit_decreasing(sizes, capacity)

    def _adding_up_to(
        self, target: int, size_limit: int, infeasible: dict[int, int]
    ) -> Iterator[Bin]:
        """Yield every multiset of sizes below ``size_limit`` summing to ``target``. ``infeasible`` caches failures."""
        if target == 0:
            yield ()
            return
        size = self.stock.largest(min(target, size_limit - 1))
        found = False
        while size >= infeasible.get(target, 1) and self.steps > 0:
            for count in range(min(self.stock.counts[size], target // size), 0, -1):
                self.steps -= 1
                self.stock.add(size, -count)
                for rest in self._adding_up_to(target - count * size, size, infeasible):
                    found = True
                    yield (size,) * count + rest
                self.stock.add(size, count)
            size = self.stock.largest(size - 1)
        if not found:
            infeasible[target] = max(size_limit, infeasible.get(target, 1))

    def _dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether an unpacked piece could extend the completion, or improve it by replacing some pieces."""
        single_sizes = subset_sums = 0
        for size in completion:
            subset_sums |= (subset_sums | single_sizes) << size
            single_sizes |= 1 << size
        larger_sizes = (subset_sums | single_sizes | 1) << 1 if waste else 0
        shift = 1
        while shift < waste:
            larger_sizes |= larger_sizes << min(shift, waste - shift)
            shift *= 2
        return bool((subset_sums | larger_sizes) & self.stock.present)

    def _fillings(self, largest: int, total_waste: int) -> Iterator[Bin]:
        """Yield completions for the largest piece's bin within the remaining waste budget, fullest first.

        A single piece whose waste is within the average per-bin budget is tried first, since it saves small pieces.
        """
        residual, infeasible, tried = self.capacity - largest, {}, None
        best_single = self.stock.largest(residual)
        if (
            best_single > 0
            and (residual - best_single) * len(self.incumbent) <= self._allowed_waste()
        ):
            self.stock.add(best_single, -1)
            yield (tried := (best_single,))
            self.stock.add(best_single, 1)
        for waste in range(residual + 1):
            if total_waste + waste > self._allowed_waste() or self.steps <= 0:
                return
            yield from (
                subset
                for subset in self._adding_up_to(
                    residual - waste, largest + 1, infeasible
                )
                if subset != tried
            )

    def _completions(self, total_waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield each undominated bin containing the largest piece, along with the cumulative waste."""
        largest = self.stock.largest(self.capacity)
        self.stock.add(largest, -1)
        for completion in self._fillings(largest, total_waste):
            waste = self.capacity - largest - sum(completion)
            if not self._dominated(completion, waste):
                yield (largest, *completion), total_waste + waste
        self.stock.add(largest, 1)

    def _allowed_waste(self) -> int:
        return (len(self.incumbent) - 1) * self.capacity - self.total

    def run(self) -> list[Bin]:
        stack = [self._completions(0)]
        bins = []
        max_depth = 0
        while stack and len(self.incumbent) > self.least:
            del bins[len(stack) - 1 :]
            bin_, total_waste = next(stack[-1], ((), 0))
            if not bin_:
                stack.pop()
                # Completing the deepest partial solution so far with best fit may still beat the incumbent.
                if len(bins) > max_depth:
                    max_depth = len(bins)
                    remaining = self.stock.sizes()
                    self.incumbent = min(
                        self.incumbent,
                        bins + best_fit_decreasing(remaining, self.capacity),
                        key=len,
                    )
                    self.steps -= len(remaining)
                if self.steps <= 0:
                    break
            elif total_waste <= self._allowed_waste():
                bins.append(bin_)
                if self.stock.present:
                    stack.append(self._completions(total_waste))
                else:
                    self.incumbent = list(bins)
        return self.incumbent


def pack_sizes(
    sizes: Sequence[int], capacity: int, steps: float = float("inf")
) -> list[Bin]:
    """Return an optimal packing, or the best found within ``steps``. Never worse than best-fit decreasing."""
    return Search(sizes, capacity, steps).run()
