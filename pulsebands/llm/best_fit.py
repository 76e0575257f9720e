"""Best-fit-decreasing packing of a histogram of sizes into bins."""

from __future__ import annotations

import random
from collections.abc import Iterable

# Items of one size in one bin: size, rank of the first, number of items, bin.
Run = tuple[int, int, int, int]


class CapacityTree:
    """Bins by remaining capacity, in a search tree kept balanced by random priorities."""

    def __init__(self):
        self.root = None
        self.random = random.Random(0)

    def put(self, remaining: int, number: int) -> None:
        key = (remaining, number)
        less, more = self._split(self.root, key)
        self.root = self._join(self._join(less, [key, self.random.random(), None, None]), more)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the bin with the least remaining capacity that is enough, and return capacity and number."""
        found, node = None, self.root
        while node:
            if node[0][0] >= size:
                found, node = node[0], node[2]
            else:
                node = node[3]
        if found:
            less, more = self._split(self.root, found)
            self.root = self._join(less, self._split(more, (found[0], found[1] + 1))[1])
        return found

    def _split(self, node, key):
        """The keys below ``key``, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], more = self._split(node[3], key)
            return node, more
        less, node[2] = self._split(node[2], key)
        return less, node

    def _join(self, less, more):
        if less is None or more is None:
            return less or more
        if less[1] > more[1]:
            less[3] = self._join(less[3], more)
            return less
        more[2] = self._join(less, more[2])
        return more


def best_fit_decreasing(sizes: Iterable[tuple[int, int]], capacity: int, most: float = float("inf")) -> list[Run] | None:
    """Where the items of each size go; ``sizes`` are pairs of size and count, largest first.

    Equal items that follow each other enter the same bin until it is full, as it stays
    the tightest; so a run is placed in one step. An item above the capacity gets a
    bin of its own. None if more than ``most`` bins are needed.
    """
    tree, bins, runs = CapacityTree(), 0, []
    for size, count in sizes:
        rank = 0
        while rank < count:
            remaining, number = tree.take_tightest(size) or (max(capacity, size), bins)
            if number == bins:
                bins += 1
                if bins > most:
                    return None
            taken = min(count - rank, remaining // size)
            runs.append((size, rank, taken, number))
            rank += taken
            tree.put(remaining - taken * size, number)
    return runs


def into_equal_bins(sizes: list[tuple[int, int]], bins: int) -> list[Run]:
    """The packing into at most ``bins`` bins with the smallest capacity that a bisection finds."""
    total = sum(size * count for size, count in sizes)
    low = -(-total // bins)
    # Two bins together hold more than the capacity, so twice the mean is always enough.
    high = max(2 * low, sizes[0][0]) if sizes else 0
    best = best_fit_decreasing(sizes, high)
    while low < high:
        middle = (low + high) // 2
        found = best_fit_decreasing(sizes, middle, bins)
        if found is None:
            low = middle + 1
        else:
            best, high = found, middle
    return best
