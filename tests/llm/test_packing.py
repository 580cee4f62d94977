"""Tests for best-fit packing, bin count lower bounds and cross-partition exchanges."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from railclock.frames import create_local_dataframe
from railclock.llm.best_fit import best_fit_decreasing, bin_count_lower_bound
from railclock.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from railclock.llm.queries import PACKING_TOKENIZER, packed_pieces
from railclock.llm.segments import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, read_table_rows
from tests.support import to_multiset, records


def compute_optimal_bin_count(
    sizes: list[int], capacity: int, free_space: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(free_space)
    size, *rest = sizes
    candidate_bins = enumerate([*free_space, capacity])
    next_states = {
        (*free_space[:i], available - size, *free_space[i + 1 :])
        for i, available in candidate_bins
    }
    return min(
        compute_optimal_bin_count(rest, capacity, state)
        for state in next_states
        if min(state) >= 0
    )


def count_sequences(rows: list[dict], capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths: dict[int, int] = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def compute_reference_pieces(docs: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    pieces = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def create_df_from_lengths(spark, lengths: list[int], same_id: bool = False):
    rows = [
        (0 if same_id else doc_id, 0, length, 7, 8)
        for doc_id, length in enumerate(lengths)
    ]
    return create_local_dataframe(
        spark, rows, "doc_id long, piece int, length long, item int, gap int"
    )


def test_lower_bound_holds_and_best_fit_respects_capacity():
    rng = random.Random(1)
    for _ in range(400):
        capacity = rng.randint(1, 30)
        sizes = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 8))])
        bin_loads = np.bincount(best_fit_decreasing(sizes, capacity), sizes)
        optimal_count = compute_optimal_bin_count(
            sorted(sizes.tolist(), reverse=True), capacity
        )
        assert (
            sizes.sum() / capacity
            <= bin_count_lower_bound(sizes, capacity)
            <= optimal_count
            <= len(bin_loads)
        )
        assert bin_loads.max() <= capacity


def test_lower_bound_is_tighter_than_volume_and_best_fit_picks_fullest_bin():
    assert bin_count_lower_bound(np.array([34] * 10), 100) == 5
    assert bin_count_lower_bound(np.array([70] * 4 + [31] * 3), 100) == 5
    assert best_fit_decreasing(np.array([1, 7, 4, 5]), 10).tolist() == [1, 0, 1, 1]


def test_exchange_between_partitions_with_a_gap_reduces_sequence_count(spark):
    rng = random.Random(2)
    lengths = [rng.randint(15, 85) for _ in range(1500)]
    rows = records(
        pack_pieces(
            create_df_from_lengths(spark, lengths), 100, pieces_per_partition=100
        )
    )
    assert to_multiset(
        (row["doc_id"], row["length"], row["item"]) for row in rows
    ) == to_multiset((doc_id, length, 7) for doc_id, length in enumerate(lengths))
    assignments_df = create_df_from_lengths(spark, lengths).selectExpr(
        "pmod(xxhash64(doc_id, piece), 15)", "length"
    )
    partitions = defaultdict(list)
    for partition, length in assignments_df.collect():
        partitions[partition].append(length)
    count_without_exchange = sum(
        best_fit_decreasing(np.array(sizes), 100).max() + 1
        for sizes in partitions.values()
    )
    assert (
        bin_count_lower_bound(np.array(lengths), 100)
        <= count_sequences(rows, 100)
        < count_without_exchange
    )


def test_duplicate_ids_do_not_cause_partition_skew(spark):
    rows = records(
        pack_pieces(create_df_from_lengths(spark, [5] * 400, same_id=True), 10, 50)
    )
    assert len({row["sequence_id"] >> 32 for row in rows}) == 8
    assert len(rows) == 400 and count_sequences(rows, 10) <= 204
    assert {row["gap"] for row in rows} == {0}


def test_sample_pieces_match_reference_tokenizer_and_are_packed_tightly(spark, sample):
    expected = compute_reference_pieces(
        [(doc["doc_id"], doc["text"]) for doc in read_table_rows(sample)], 4096
    )
    rows = records(packed_pieces(spark, sample))
    assert to_multiset(list(row.values())[:5] for row in rows) == to_multiset(
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in expected
    )
    assert count_sequences(rows, 4096) < sum(row["length"] for row in rows) / 4096 + 2


def test_token_ids_of_edge_case_documents_round_trip_through_sequences(spark):
    docs = [*enumerate(EDGE_CASE_TEXTS), (None, "a <|endoftext|> b")]
    docs += [(50, "a " * 63), (50, "a " * 63), (51, "a " * 64)]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, docs),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        64,
        end_id=1,
    )
    expected = compute_reference_pieces(docs, 64)
    assert to_multiset(pieces_df) == to_multiset(expected)
    assert to_multiset(
        (doc_id, row["ids"][4 * start : 4 * end])
        for row in records(assemble_sequences(pack_pieces(pieces_df, 64)))
        for doc_id, start, end in zip(
            row["doc_ids"], row["offsets"], [*row["offsets"][1:], 64]
        )
    ) == to_multiset((doc_id, token_bytes) for doc_id, *_, token_bytes in expected)


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    empty_df = tokenize_into_pieces(
        create_documents_df(spark, []),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        8,
        end_id=1,
    )
    assert pack_pieces(empty_df, 8).isEmpty()
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(create_df_from_lengths(spark, [9]), 8)
