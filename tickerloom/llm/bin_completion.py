"""Bin packing within a single task: best-fit decreasing refined by bin completion (Korf, 2002)."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    bins: list[list[int]] = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        pos = bisect_left(residuals, (size, 0))
        if pos == len(residuals):
            bins.append([])
        residual, bin_index = (
            residuals.pop(pos) if pos < len(residuals) else (capacity, len(bins) - 1)
        )
        bins[bin_index].append(size)
        insort(residuals, (residual - size, bin_index))
    return [tuple(items) for items in bins]


class BinCompletion:
    """Depth-first branch and bound that fills one bin at a time around the largest remaining item.

    Using fewer bins than the incumbent puts an upper bound on total wasted capacity, and branches
    that exceed it are pruned. The initial incumbent is best-fit decreasing, so the result is never
    worse. The search stops once the incumbent is proven optimal or `steps` completions were tried.
    """

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self.capacity, self.steps = capacity, steps
        self.incumbent = best_fit_decreasing(sizes, capacity)
        self._total = sum(sizes)
        self._left = Counter(sizes)
        self._sizes = sorted(self._left)

    def solve(self) -> list[Bin]:
        path: list[Bin] = []
        branches = [self._branch(0)] if self._sizes else []
        waste = 0
        while branches and self.steps > 0:
            if len(path) == len(branches):
                waste -= self.capacity - sum(path[-1])
                self._adjust(path.pop(), +1)
            candidate = next(branches[-1], None)
            if (
                candidate is None
                or waste + self.capacity - sum(candidate) > self._allowed_waste()
            ):
                branches.pop()
                continue
            path.append(candidate)
            waste += self.capacity - sum(candidate)
            self._adjust(candidate, -1)
            if self._sizes:
                branches.append(self._branch(waste))
            else:
                self.incumbent = list(path)
        return self.incumbent

    def _allowed_waste(self) -> int:
        return (len(self.incumbent) - 1) * self.capacity - self._total

    def _adjust(self, items: Bin, delta: int) -> None:
        for size in items:
            if not self._left[size]:
                insort(self._sizes, size)
            self._left[size] += delta
            if not self._left[size]:
                del self._sizes[bisect_left(self._sizes, size)]

    def _branch(self, waste: int) -> Iterator[Bin]:
        # Nodes are rarely revisited, so free the subset-sum tables after the first completion.
        if first := next(self._completions(waste), None):
            yield first
            yield from islice(self._completions(waste), 1, None)

    def _completions(self, waste: int) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest item, in order of increasing waste."""
        largest = self._sizes[-1]
        residual = self.capacity - largest
        size_counts = [
            (size, count)
            for size in reversed(self._sizes[: bisect_right(self._sizes, residual)])
            if (count := self._left[size] - (size == largest))
        ]
        sums = _SubsetSums(size_counts, residual)
        for slack in range(min(residual, self._allowed_waste() - waste) + 1):
            for completion in sums.subsets(residual - slack, len(size_counts)):
                self.steps -= 1
                if self.steps < 0:
                    return
                if not self._dominated(largest, completion, slack):
                    yield (largest, *completion)

    def _dominated(self, largest: int, completion: Bin, slack: int) -> bool:
        """Check if an unpacked item fits in the slack or can replace a subset that it dominates."""
        packed = (largest, *completion)
        subset_sums = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= subset_sums << size
            subset_sums |= (subset_sums | 1) << size
        size_ranges = [(size + 1, size + slack) for size in {0, *completion}]
        size_ranges += [
            (total, total + slack) for total in _iter_set_bits(multi_item_sums)
        ]
        for min_size, max_size in size_ranges:
            candidates = self._sizes[
                bisect_left(self._sizes, min_size) : bisect_right(self._sizes, max_size)
            ]
            if any(self._left[size] > packed.count(size) for size in candidates):
                return True
        return False


class _SubsetSums:
    """Enumerates subsets with a given sum from (size, count) pairs sorted by descending size."""

    def __init__(self, size_counts: list[tuple[int, int]], limit: int):
        self._stock, self._limit = size_counts, limit
        # Bit s of entry n is set if the sum s is reachable using the n largest sizes.
        self._reach = [1]

    def subsets(self, total: int, n_sizes: int) -> Iterator[Bin]:
        """Yield subsets summing to `total`, largest minimum first to save small items for last."""
        if not total:
            yield ()
            return
        if len(self._reach) > n_sizes and not self._reach[n_sizes] >> total & 1:
            return
        reachable = self._reach
        mask = (2 << self._limit) - 1
        for n, (size, count) in enumerate(self._stock[:n_sizes]):
            if len(reachable) == n + 1:
                sums = reachable[n]
                for _ in range(min(count, self._limit // size)):
                    sums |= sums << size
                reachable.append(sums & mask)
            if reachable[n + 1] >> total & 1:
                for n_used in range(1, min(count, total // size) + 1):
                    if reachable[n] >> (remainder := total - n_used * size) & 1:
                        yield from (
                            prefix + (size,) * n_used
                            for prefix in self.subsets(remainder, n)
                        )


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (highest_bit := bits.bit_length() - 1)
        bits ^= 1 << highest_bit
