"""Shingle sets as sorted arrays of 64-bit hashes, and their blocking keys for similarity joins."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railclock.llm.batches import split_words

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB

# Minimum number of hash groups for each shingle by which a similar set may differ.
GROUPS_PER_DIFFERENCE = 1.25


class PartitionScheme(NamedTuple):
    """Blocking keys (``cells``) of a set partitioned into ``2 ** level`` groups.

    Any ``spare`` of the keys may be dropped.
    """

    level: int
    spare: int
    cells: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words uses its whole word sequence as one shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    # Pad each text with zeros so that no shingle spans two texts.
    pad_indices = np.repeat(words.starts[1:], shingle_words)
    hashes = np.insert(words.vocabulary_hashes()[words.ids], pad_indices, 0)
    num_shingles = max(len(hashes) - shingle_words + 1, 0)
    shingles = np.zeros(num_shingles, np.uint64)
    for offset in range(shingle_words):
        shingles *= np.uint64(GOLDEN)
        shingles += hashes[offset : offset + num_shingles]
    shingles = _mix_hash(shingles)
    starts = words.starts[:-1] + shingle_words * np.arange(len(texts))
    word_counts = np.diff(words.starts)
    sizes = np.maximum(word_counts - shingle_words + 1, np.minimum(word_counts, 1))
    return [
        _deduplicate_sorted(shingles[start : start + size])
        for start, size in zip(starts, sizes)
    ]


def is_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    """Return whether the Jaccard similarity of two sets is at least ``threshold``."""
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    union_size = len(left) + len(right) - intersection_size
    return intersection_size * threshold.denominator >= union_size * threshold.numerator


def routes(shingles: np.ndarray, threshold: Fraction) -> Iterator[PartitionScheme]:
    """Yield a non-empty set's blocking keys for each level where it could match a similar set.

    Shingles are hash-partitioned into groups, and each key (cell) represents the exact contents
    of one group. Similar sets differ in at most ``d`` shingles, and so in at most ``d`` groups.
    In any fixed order, a set's first ``d + 1`` keys therefore include the first key that it
    shares with a similar set (prefix filtering).

    Two sets are matched at the level of the larger one. Sets with so few groups that all of them
    may differ also get one shared fallback key per level.
    """
    size = len(shingles)
    max_match_size = size * threshold.denominator // threshold.numerator
    max_differences = max_match_size - size
    for level in range(
        _partition_level(size, threshold),
        _partition_level(max_match_size, threshold) + 1,
    ):
        group_ids = shingles >> np.uint64(1) >> np.uint64(63 - level)
        group_hashes = np.add.reduceat(
            shingles, np.flatnonzero(_run_start_mask(group_ids))
        )
        if len(group_hashes) <= max_differences:
            group_hashes = np.append(group_hashes, np.uint64(0))
        cells = (group_hashes + np.uint64(level)).view(np.int64)
        yield PartitionScheme(level, max(len(cells) - max_differences - 1, 0), cells)


def _partition_level(size: int, threshold: Fraction) -> int:
    max_differences = size * threshold.denominator // threshold.numerator - size
    min_groups = int((max_differences + 1) * GROUPS_PER_DIFFERENCE)
    return min_groups.bit_length()


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[_run_start_mask(values)]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * np.uint64(MIX_1)
    values = (values ^ values >> np.uint64(27)) * np.uint64(MIX_2)
    return values ^ values >> np.uint64(31)
