"""Tests for SimHash, pigeonhole search and line deduplication against brute-force comparison."""

import random
import re
import unicodedata
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col, xxhash64

from railclock.frames import create_local_dataframe
from railclock.llm import line_dedup
from railclock.llm.letter_profiles import (
    edit_distance_lower_bound,
    find_frequent_letters,
    build_letter_profiles,
)
from railclock.llm.line_dedup import (
    LineSimilarityConfig,
    dedup_lines,
    tokenize_line,
    similar_pairs,
)
from railclock.llm.simhash import (
    find_near_duplicate_pairs,
    build_pigeonhole_masks,
    simhash,
)
from tests.llm.corpora import (
    find_connected_components,
    create_documents_df,
    replace_random_words,
    generate_words,
)
from tests.support import to_multiset, evaluate

UINT64_MASK = 2**64 - 1


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def compute_bitwise_majority(hashes: list[int]) -> int:
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def all_in_one_bucket(contents, _):
    return contents.selectExpr("1L AS bucket", "digest", "length(content) AS length")


def test_tokenization_is_independent_of_other_characters_in_line(spark):
    lines = [
        f"A{chr(code)}b, Ét.é{suffix}"
        for code in range(256)
        for suffix in ("", "?", "—中")
    ]
    normalized_lines = (
        "".join(
            char if unicodedata.category(char)[0] in "LMN" else " "
            for char in line.lower()
        )
        for line in lines
    )
    tokens = evaluate(spark, tokenize_line(col("line")), "line string", lines)
    assert tokens == [line.split() for line in normalized_lines]


def test_simhash_matches_bitwise_majority(spark):
    words = ["same"] * 20 + generate_words(1, 999)
    sizes = (1, 2, 6, 7, 8, 14, 25, 60, 999)
    hashes = evaluate(spark, xxhash64("word"), "word string", words)
    spans = [slice(start, start + size) for start in (0, 20) for size in sizes]
    rows = [(-1, []), *((n, words[span]) for n, span in enumerate(spans))]
    signatures_df = simhash(
        create_local_dataframe(spark, rows, "n int, features array<string>"), ["n"]
    )
    assert to_multiset(signatures_df) == to_multiset(
        (n, to_signed_int64(compute_bitwise_majority(hashes[span])))
        for n, span in enumerate(spans)
    )


@pytest.mark.parametrize("signatures", [0, 10**6, 10**12])
def test_any_three_bits_are_excluded_by_some_mask(signatures):
    masks = build_pigeonhole_masks(3, signatures)
    for bits in combinations(range(64), 3):
        differing_bits = sum(1 << bit for bit in bits)
        assert any(mask & differing_bits == 0 for mask in masks)


@pytest.mark.parametrize("max_distance", range(9))
def test_differing_bits_are_excluded_by_some_mask_in_every_layout(max_distance):
    rng = random.Random(max_distance)
    for num_signatures in (10**power for power in range(13)):
        masks = build_pigeonhole_masks(max_distance, num_signatures)
        for _ in range(300):
            differing_bits = sum(
                1 << bit for bit in rng.sample(range(64), max_distance)
            )
            assert any(mask & differing_bits == 0 for mask in masks)


@pytest.mark.parametrize("per_tile", [2048, 40])
def test_finds_each_near_duplicate_pair_once_with_or_without_tiling(spark, per_tile):
    rng = random.Random(2)
    centres = [0, UINT64_MASK, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(900)
    )
    signatures = sorted(
        {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    )
    pairs_df = find_near_duplicate_pairs(
        create_local_dataframe(spark, zip(signatures), "signature long"), 3, per_tile
    )
    assert to_multiset(pairs_df) == to_multiset(
        (low, high)
        for low, high in combinations(signatures, 2)
        if ((low ^ high) & UINT64_MASK).bit_count() <= 3
    )


def test_keeps_first_line_of_each_connected_component(spark):
    rng, lines = random.Random(3), []
    for seed in range(5):
        variants = [generate_words(seed, 16, vocabulary=99)]
        for step in range(22):
            variants.append(
                replace_random_words(rng.choice(variants), seed * 100 + step, 1)
            )
        # Reordered words have the same signature but fail the edit distance check.
        reordered = [[*words[8:], *words[:8]] for words in variants[:5]]
        lines += [
            " ".join(words)
            for words in variants + reordered + [[*reordered[0], variants[0][0]]]
        ]
    lines += [lines[0].upper() + "!"] * 300
    rng.shuffle(lines)
    docs = [lines[start : start + 7] for start in range(0, len(lines), 7)]

    def normalize(line: str) -> str:
        return " ".join(re.findall(r"\w+", line.lower()))

    distinct_lines = sorted(set(map(normalize, lines)))

    def is_near_duplicate(left: str, right: str) -> bool:
        return 8 * edit_distance(left, right) <= max(len(left), len(right))

    components = find_connected_components(distinct_lines, is_near_duplicate)
    seen = set()
    expected = []
    assert (
        5
        < len({min(members) for members in components.values()})
        < len(distinct_lines) - 30
    )
    for doc_id, doc_lines in enumerate(docs):
        removed_indices = []
        for index, line in enumerate(doc_lines):
            removed_indices += [index] * (normalize(line) in seen)
            seen |= components[normalize(line)]
        retained_lines = [
            line for index, line in enumerate(doc_lines) if index not in removed_indices
        ]
        expected.append((doc_id, "\n".join(retained_lines), removed_indices))
    docs_df = create_documents_df(
        spark, [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in enumerate(docs)]
    )
    assert to_multiset(
        dedup_lines(docs_df, LineSimilarityConfig(7, Fraction(7, 8)))
    ) == to_multiset(expected)


def test_default_config_detects_misspelt_lines_across_lengths(spark):
    # The lines and their misspellings are synthetic.
    rng = random.Random(6)
    rows = []
    doc_ids_by_case = {}
    for length in (10, 20, 29, 40, 59, 80, 99, 199, 300):
        for num_edits in sorted({1, length // 10}):
            for _ in range(50):
                chars = rng.choices(ascii_lowercase, k=length)
                chars[5:-4:6] = " " * len(chars[5:-4:6])
                line = "".join(chars)
                for pos in rng.sample(range(length), num_edits):
                    chars[pos] = rng.choice(["", "é", chars[pos] + "7"])
                misspelt = " ".join("".join(chars).split())
                assert 10 * edit_distance(line, misspelt) <= max(
                    len(line), len(misspelt)
                )
                doc_ids_by_case.setdefault((length, num_edits), []).append(len(rows))
                rows.append((len(rows), f"{line}\n{misspelt}"))
    removed_by_doc = dict(
        dedup_lines(create_documents_df(spark, rows))
        .select("doc_id", "removed_lines")
        .collect()
    )
    assert all(indices in ([], [1]) for indices in removed_by_doc.values())
    for (length, num_edits), doc_ids in doc_ids_by_case.items():
        recall = sum(removed_by_doc[doc_id] == [1] for doc_id in doc_ids) / len(doc_ids)
        assert recall >= (1 if num_edits == 1 else 0.9), (length, num_edits)


def test_optimized_verification_matches_reference_edit_distance(spark):
    rng = random.Random(5)
    lines = {
        " ".join(rng.choices(["a", "ab", "bcd"], k=rng.randint(1, 6)))
        for _ in range(90)
    }
    nodes = [(node, 1, line) for node, line in enumerate(sorted(lines))]
    contents_df = create_local_dataframe(
        spark, nodes, "node long, shared_by long, content string"
    )
    pairs_df = create_local_dataframe(
        spark, combinations(range(len(nodes)), 2), "left long, right long"
    )
    assert to_multiset(
        similar_pairs(
            pairs_df, contents_df, LineSimilarityConfig(min_similarity=Fraction(3, 4))
        )
    ) == to_multiset(
        (left, right)
        for (left, _, left_line), (right, _, right_line) in combinations(nodes, 2)
        if 4 * edit_distance(left_line, right_line)
        <= max(len(left_line), len(right_line))
    )


def test_letter_profile_bound_never_exceeds_edit_distance(spark):
    rng = random.Random(7)
    lines = {"".join(rng.choices("ab'é中", k=rng.randint(1, 9))) for _ in range(80)}
    lines |= {
        "a" * num_a + "b" * num_b for num_a in (15, 16, 17, 33) for num_b in (0, 1, 16)
    }
    lines_df = create_local_dataframe(
        spark, zip(lines, lines), "line string, content string"
    )
    profiles_df = build_letter_profiles(
        lines_df, "line", find_frequent_letters(lines_df)
    )
    pairs_df = profiles_df.toDF("one", "first").crossJoin(
        profiles_df.toDF("other", "second")
    )
    bounds = pairs_df.select(
        "one", "other", edit_distance_lower_bound("first", "second")
    ).collect()
    assert len(bounds) == len(lines) ** 2 and max(bound for *_, bound in bounds) >= 7
    assert all(bound <= edit_distance(left, right) for left, right, bound in bounds)


def test_bucket_collisions_are_pruned_before_verification(spark, monkeypatch):
    # The lines and the misspelling are synthetic.
    rng, pair_counts = random.Random(8), []
    lines = ["".join(rng.choices(ascii_lowercase, k=40)) for _ in range(60)]
    docs_df = create_documents_df(
        spark, list(enumerate([*lines, lines[30][:-1] + "7"]))
    )

    def assign_single_bucket(contents, _):
        return contents.selectExpr(
            "1L AS bucket", "digest", "length(content) AS length"
        )

    def similar_pairs_spy(pairs_df, contents, config):
        pair_counts.append(pairs_df.count())
        return similar_pairs(pairs_df, contents, config)

    monkeypatch.setattr(line_dedup, "shared_buckets", assign_single_bucket)
    monkeypatch.setattr(line_dedup, "similar_pairs", similar_pairs_spy)
    monkeypatch.setattr(line_dedup, "MEMBERS_PER_PASS", 40)
    assert to_multiset(
        dedup_lines(docs_df).filter("text = ''").select("doc_id")
    ) == to_multiset([(60,)])
    assert sum(pair_counts) == 1


def test_pairs_exceeding_corpus_size_are_verified_once_in_batches(spark, monkeypatch):
    # Synthetic lines with identical letter counts, followed by one misspelling.
    rng, pair_counts = random.Random(9), []
    lines = ["".join(rng.sample(ascii_lowercase, 26)) * 2 for _ in range(10)]
    lines.append(lines[5][:-1] + "7")

    def similar_pairs_spy(pairs_df, contents, config):
        pair_counts.append(pairs_df.count())
        return similar_pairs(pairs_df, contents, config)

    monkeypatch.setattr(line_dedup, "shared_buckets", all_in_one_bucket)
    monkeypatch.setattr(line_dedup, "similar_pairs", similar_pairs_spy)
    monkeypatch.setattr(line_dedup, "CHARACTERS_PER_PASS", 1, raising=False)
    deduped_df = dedup_lines(create_documents_df(spark, enumerate(lines)))
    assert to_multiset(deduped_df.filter("text = ''").select("doc_id")) == to_multiset(
        [(10,)]
    )
    assert max(pair_counts) <= 3 * len(lines)
    assert sum(pair_counts) == len(list(combinations(lines, 2)))


def test_line_joins_cluster_through_non_representative_member(spark, monkeypatch):
    # The line and its misspellings are synthetic.
    base_line = "".join(random.Random(10).choices(ascii_lowercase, k=40))
    variants = [base_line[:pos] + "7" + base_line[pos + 1 :] for pos in range(30)]
    lines = [base_line, *variants, variants[20][:-4] + "8888", base_line[:-5] + "99999"]
    monkeypatch.setattr(line_dedup, "shared_buckets", all_in_one_bucket)
    deduped_df = dedup_lines(create_documents_df(spark, enumerate(lines)))
    assert to_multiset(deduped_df.filter("text != ''").select("doc_id")) == to_multiset(
        [(0,), (32,)]
    )


def test_verification_is_exact_for_shifted_lines_with_multibyte_characters(spark):
    # The lines and their misspellings are synthetic.
    rng, lines = random.Random(11), []
    for _ in range(600):
        chars = rng.choices(
            rng.choice([ascii_lowercase, "abcé中𝒳"]), k=rng.randint(8, 60)
        )
        lines.append("".join(chars))
        for pos in rng.sample(range(len(chars)), len(chars) // 10 + rng.randrange(2)):
            chars[pos] = rng.choice(["", "文", "7" + chars[pos], "𝒴" + chars[pos]])
        lines.append("".join(chars))
    nodes = [(node, 1, line) for node, line in enumerate(lines)]
    contents_df = create_local_dataframe(
        spark, nodes, "node long, shared_by long, content string"
    )
    pairs = [(node, node ^ 1) for node in range(len(lines))]
    pairs_df = create_local_dataframe(spark, pairs, "left long, right long")
    assert to_multiset(
        similar_pairs(pairs_df, contents_df, LineSimilarityConfig())
    ) == to_multiset(
        (left, right)
        for left, right in pairs
        if 10 * edit_distance(lines[left], lines[right])
        <= max(len(lines[left]), len(lines[right]))
    )


def test_handles_edge_case_rows(spark):
    long_doc = generate_words(4, 3000)
    cases = [
        (1, None, None, []),
        (2, "", "", []),
        (3, "\n\n---\n---\n", "\n\n---\n---\n", []),
        (4, "Été, x\r\n\nété x\n中文", "Été, x\r\n\n中文", [2]),
        (5, "中文", "", [0]),
        (None, "own\nété x", "own", [1]),
        (6, " ".join(long_doc), " ".join(long_doc), []),
        (7, " ".join([*long_doc, long_doc[0]]) + "\nend", "end", [0]),
        (8, "twice", "twice", []),
    ]
    rows = [(doc_id, text, 1, 2) for doc_id, text, *_ in [*cases, cases[-1]]]
    deduped_df = dedup_lines(
        create_documents_df(spark, rows, "document int, removed_lines int")
    )
    assert deduped_df.columns == ["doc_id", "text", "document", "removed_lines"]
    assert to_multiset(deduped_df) == to_multiset(
        (doc_id, text, 1, removed) for doc_id, _, text, removed in cases
    )


def test_duplicate_row_lists_each_removed_line_once(spark):
    deduped_df = dedup_lines(create_documents_df(spark, [(1, "again\nagain")] * 2))
    assert to_multiset(deduped_df) == to_multiset([(1, "again", [1])])


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_documents_df(spark, [])).isEmpty()
