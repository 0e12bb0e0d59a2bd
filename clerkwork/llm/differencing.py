"""Partition sizes into balanced windows by largest differencing (Karmarkar and Karp, 1982)."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from math import ceil

Window = tuple[int, list[int]]
"""A window's total load and the indices of the sizes assigned to it."""


def partition_by_differencing(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition ``sizes`` into at most ``num_windows`` windows, sorted by descending load.

    Each size starts as its own partition. The two most imbalanced partitions are merged, pairing
    the heaviest windows of one with the lightest of the other, until one remains. Each partition
    is stored as a min-heap of its non-empty windows.
    """
    queue = [(-size, n, size, [(size, [n])]) for n, size in enumerate(sizes)]
    heapify(queue)
    while len(queue) > 1:
        (_, partition_id, max_load, first), (_, _, other_max_load, second) = heappop(
            queue
        ), heappop(queue)
        smaller, larger = sorted((first, second), key=len)
        smaller.sort(reverse=True)
        num_empty = min(num_windows - len(larger), len(smaller))
        lightest = [(0, [])] * num_empty + [
            heappop(larger) for _ in smaller[num_empty:]
        ]
        max_load = max(max_load, other_max_load)
        for (load, indices), (other_load, other_indices) in zip(smaller, lightest):
            heappush(larger, (load + other_load, other_indices + indices))
            max_load = max(max_load, load + other_load)
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heappush(queue, (min_load - max_load, partition_id, max_load, larger))
    return sorted(queue[0][3], reverse=True) if queue else []


def fit(sizes: Sequence[int], capacity: int) -> list[Window]:
    """Pack sizes, each from 1 to ``capacity``, into balanced windows within that capacity.

    The window count starts at its theoretical minimum and grows by exponential search until no
    window overflows. A binary search then corrects any overshoot from the last step.
    """
    if not sizes:
        return []
    lower_bound = ceil(sum(sizes) / capacity) - 1
    step = 1
    while (best := partition_by_differencing(sizes, lower_bound + step))[0][
        0
    ] > capacity:
        lower_bound, step = lower_bound + step, 2 * step
    while step := step // 2:
        if (windows := partition_by_differencing(sizes, lower_bound + step))[0][
            0
        ] > capacity:
            lower_bound += step
        else:
            best = windows
    return best
