"""Bin packing within a partition, and lower bounds on the number of bins required."""

from bisect import bisect_left, insort

import numpy as np

DUAL_FEASIBLE_PARAMS = range(1, 21)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, largest first, to the fullest bin they fit in. Return zero-based bin IDs."""
    bin_ids = np.empty(len(sizes), np.int64)
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        position = bisect_left(open_bins, (size, 0))
        if position < len(open_bins):
            free_space, bin_id = open_bins.pop(position)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bin_ids[item] = bin_id
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bin_ids


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function transforms sizes so that items that fit in a bin still do. The total
    transformed size divided by the transformed capacity then bounds the bin count. Two families
    are evaluated (Fekete and Schepers, "New classes of fast lower bounds for bin packing").
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)

    # Threshold functions: sizes below the threshold map to 0, and sizes above
    # capacity - threshold map to a full bin.
    items_below = np.concatenate([[0], np.cumsum(counts)])
    volume_below = np.concatenate([[0], np.cumsum(counts * size)])
    threshold = np.arange(capacity // 2 + 1)
    min_large_size = capacity - threshold + 1
    full_bins = len(sizes) - items_below[min_large_size]
    volume = (
        full_bins * capacity + volume_below[min_large_size] - volume_below[threshold]
    )
    bounds = [_ceil_div(volume.max(), capacity)]

    # Step functions: split the capacity into k + 1 steps. A size between two steps maps to
    # 1 / k of a bin per step below it.
    for k in DUAL_FEASIBLE_PARAMS:
        steps, remainder = np.divmod(size * (k + 1), capacity)
        transformed_sizes = np.where(remainder == 0, size * k, steps * capacity)
        bounds.append(_ceil_div(counts @ transformed_sizes, capacity * k))
    return max(bounds)


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-int(dividend) // divisor)
