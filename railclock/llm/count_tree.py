"""An R-tree over the count vectors of sets.

Each set maps to a point: its elements are hashed into buckets, with one count per coordinate.
For two sets, the sum of element-wise minima is an upper bound on the intersection size, and the
sum of maxima is a lower bound on the union size. The corners of a bounding box give the same
bounds for every set inside it
(Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search").
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

FANOUT = 16
MIN_DIMENSIONS = 32
ELEMENTS_PER_DIMENSION = 2


def build_count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a count vector per hash set. Dimensions grow with mean set size to keep bounds tight."""
    mean_size = sum(map(len, sets)) // len(sets)
    dimensions = max(MIN_DIMENSIONS, mean_size // ELEMENTS_PER_DIMENSION)
    bucket_ids = ((hashes % np.uint64(dimensions)).view(np.int64) for hashes in sets)
    return np.array(
        [np.bincount(ids, minlength=dimensions) for ids in bucket_ids], np.int32
    )


class CountTree:
    """A bulk-loaded R-tree. Each node covers ``FANOUT`` consecutive entries of the level below."""

    def __init__(self, points: np.ndarray):
        self.order = _leaf_order(points, np.arange(len(points)))
        low = high = points[self.order]
        self.levels = [(low, high)]
        while len(low) > FANOUT:
            starts = np.arange(0, len(low), FANOUT)
            low = np.minimum.reduceat(low, starts)
            high = np.maximum.reduceat(high, starts)
            self.levels.append((low, high))

    def candidates(self, point: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the indices of points whose Jaccard upper bound is at least ``threshold``."""
        nodes = np.zeros(1, np.int64)
        for low, high in reversed(self.levels):
            nodes = (FANOUT * nodes[:, None] + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(low)]
            max_overlap = np.minimum(high[nodes], point).sum(axis=1)
            min_union = np.maximum(low[nodes], point).sum(axis=1)
            nodes = nodes[
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            ]
        return self.order[nodes]


def _leaf_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order point indices by recursively splitting along the highest-variance dimension."""
    if len(indices) <= FANOUT:
        return indices
    split_dim = points[indices].var(axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    # Split at a power of two to align with node boundaries.
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [_leaf_order(points, part) for part in (indices[:split], indices[split:])]
    )
