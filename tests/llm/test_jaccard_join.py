"""Tests for the Jaccard join, R-tree and routing against brute-force pairwise comparison."""

import random
import string
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from railclock.llm.count_tree import CountTree, build_count_vectors
from railclock.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from railclock.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from railclock.llm.queries import near_copy_groups
from railclock.llm.shingles import is_similar, routes, build_shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    create_documents_df,
    replace_random_words,
    generate_words,
    build_shingles,
    run_sql,
)
from tests.support import to_multiset

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@cache
def lowered_shingles(text: str | None, size: int) -> set:
    return build_shingles((text or "").translate(ASCII_LOWER), size)


@pytest.mark.parametrize("size", [1, 4, 5])
def test_hashing_preserves_shingle_overlap(size):
    texts = [
        *EDGE_CASE_TEXTS,
        "one TWO three",
        "two one three",
        "éà ÉÀ",
        " ".join(generate_words(1, 300, 3)),
    ]
    hashed_sets = [
        set(values.tolist()) for values in build_shingle_sets(pa.array(texts), size)
    ]
    reference_sets = [lowered_shingles(text, size) for text in texts]
    overlaps = [
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    ]
    assert overlaps[0] == overlaps[1]


@pytest.mark.parametrize("threshold", [*map(Fraction, ("1/3", "0.8", "0.85", "1"))])
def test_sets_at_threshold_share_a_cell_when_common_shingles_come_last(threshold):
    rng = np.random.default_rng(1)
    for size in [*range(1, 260), 5000]:
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        num_differing = int(size * (1 - threshold))
        for split in {0, num_differing // 2}:
            left, right = np.sort(union[split:]), np.sort(
                np.delete(union, range(split, num_differing))
            )
            assert is_similar(left, right, threshold)
            assert any(
                a.level == b.level
                and len(np.intersect1d(a.cells, b.cells)) > max(a.spare, b.spare)
                for a in routes(left, threshold)
                for b in routes(right, threshold)
            )


def test_tree_returns_exactly_the_points_within_jaccard_bound():
    rng = np.random.default_rng(2)
    base_sets = [
        rng.integers(2**64, size=size, dtype=np.uint64) for size in range(20, 320, 3)
    ]
    points = build_count_vectors(
        [base[start:] for base in base_sets for start in range(0, 12, 2)]
    )
    tree, num_candidates = CountTree(points), 0
    for point in points:
        within_bound = 5 * np.minimum(points, point).sum(1) >= 4 * np.maximum(
            points, point
        ).sum(1)
        assert sorted(tree.candidates(point, Fraction(4, 5))) == list(
            np.flatnonzero(within_bound)
        )
        num_candidates += within_bound.sum()
    assert len(tree.levels) == 3 and num_candidates <= 6 * len(points)


def test_groups_match_reference_sql(spark, sample):
    groups_df = near_copy_groups(spark, sample)
    assert {dtype for _, dtype in groups_df.dtypes} == {"bigint"}
    assert to_multiset(groups_df) == to_multiset(
        run_sql(NEAR_DUPLICATE_GROUPS_SQL, sample)
    )


def test_splitting_neighbourhoods_into_blocks_preserves_groups(spark):
    base = generate_words(1, 90)
    passage = generate_words(2, 60)
    chain = [generate_words(3, 70)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 1))
    near_duplicates = [replace_random_words(base, n, 1 + n % 3) for n in range(250)]
    shared_passage_docs = [
        passage + generate_words(100 + n, 6 + n % 9) for n in range(60)
    ]
    texts = [
        " ".join(words)
        for words in [*chain, *near_duplicates, *shared_passage_docs, *[base] * 250]
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE"]
    random.Random(4).shuffle(texts)

    def is_near_duplicate(left: int, right: int) -> bool:
        a = lowered_shingles(texts[left], 5)
        b = lowered_shingles(texts[right], 5)
        return bool(a) and 5 * len(a & b) >= 4 * len(a | b)

    components = find_connected_components(range(len(texts)), is_near_duplicate)
    docs_df = create_documents_df(spark, enumerate(texts))
    groups_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(shingles_per_block=4000)
    )
    assert to_multiset(groups_df) == to_multiset(
        (
            doc_id,
            len(lowered_shingles(text, 5)),
            min(components[doc_id]),
            len(components[doc_id]),
        )
        for doc_id, text in enumerate(texts)
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    long_doc = generate_words(5, 100_000)
    words = generate_words(6, 14)
    expected = [
        (1, " ".join(long_doc)),
        (3, " ".join(words)),
        (5, "twice"),
        (5, "same id"),
        (6, None),
    ]
    expected += [(7, ""), (None, "no id"), (8, " ".join(words[:10]))]
    # Sharing 8 of 10 shingles exactly meets the similarity threshold.
    duplicates = [
        (2, " ".join(replace_random_words(long_doc, 1, 900))),
        (4, " ".join(words[:12])),
    ]
    duplicates += [(5, "twice"), (None, "TWICE")]
    docs_df = create_documents_df(
        spark, [(*row, 1, 2) for row in duplicates + expected], "document int, node int"
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        (*row, 1, 2) for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
