"""Best-fit-decreasing bin packing in O(log capacity) time per item.

See Ding et al., "Fewer truncations improve language modeling" (2024).
"""

from collections import defaultdict
from collections.abc import Sequence


class CapacityTree:
    """Open bins indexed by remaining capacity, with a segment tree that tracks the maximum in each range."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def put(self, bin_index: int, remaining: int) -> None:
        self._bins[remaining].append(bin_index)
        self._set(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` and return its index and remaining capacity, or None if no bin fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._leaves
        if len(self._bins[remaining]) == 1:
            self._set(remaining, 0)
        return self._bins[remaining].pop(), remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices in each bin. Sizes must be between 1 and ``capacity``; ties keep their input order."""
    bins: list[list[int]] = []
    tree = CapacityTree(capacity)
    for item_index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bin_index, remaining = tree.take_tightest(sizes[item_index]) or (
            len(bins),
            capacity,
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item_index)
        if remaining > sizes[item_index]:
            tree.put(bin_index, remaining - sizes[item_index])
    return bins
