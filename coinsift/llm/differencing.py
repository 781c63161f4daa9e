"""Multiway number partitioning using the largest differencing method (Karmarkar and Karp, 1982)."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

# A window's total size and the indexes of its items.
Window = tuple[int, list[int]]


def karmarkar_karp_partition(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition items with positive `sizes` into at most `num_windows` balanced windows.

    Each item starts as its own partial partition. The two most imbalanced partitions are merged,
    pairing the largest window of one with the smallest of the other, until one partition remains.
    Each partition is a heap of non-empty windows, so a merge only combines windows that overlap.
    """
    partitions = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_total, windows = heappop(partitions)
        _, _, other_max_total, other_windows = heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        max_total = max(max_total, other_max_total)
        to_merge = [
            heappop(windows)
            for _ in range(len(windows) + len(other_windows) - num_windows)
        ]
        for total, items in reversed(to_merge):
            other_total, other_items = heappop(other_windows)
            items += other_items
            max_total = max(max_total, total + other_total)
            heappush(windows, (total + other_total, items))
        for window in other_windows:
            heappush(windows, window)
        min_total = windows[0][0] if len(windows) == num_windows else 0
        heappush(partitions, (min_total - max_total, partition_id, max_total, windows))
    return partitions[0][-1] if partitions else []


def fit_windows(
    sizes: Sequence[int], capacity: int, most: int
) -> list[list[int]] | None:
    """Return the item indexes of each window, or None if more than `most` windows are needed.

    The window count starts at its lower bound and grows by the overflow until all fit `capacity`.
    """
    num_windows, overflow, windows = 0, sum(sizes), []
    while overflow:
        num_windows += -(-overflow // capacity)
        if num_windows > most:
            return None
        windows = karmarkar_karp_partition(sizes, num_windows)
        overflow = sum(total - capacity for total, _ in windows if total > capacity)
    return [items for _, items in windows]
