"""Tests for source mixing against a reference that sorts documents by hash."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from railclock.frames import create_local_dataframe
from railclock.llm import mixing
from railclock.llm.queries import plan_source_mix, source_mix
from railclock.llm.relational import stored
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_table_rows,
    split_words,
)
from tests.support import to_multiset, records


def allocate_budget_by_weight(sizes: dict, weights: dict, budget: float) -> dict:
    """Return per-source targets, capping each at twice its size and redistributing the excess."""
    targets, remaining = {}, budget * sum(sizes.values())
    while pending_sources := [source for source in sizes if source not in targets]:
        total_weight = sum(weights[source] for source in pending_sources)
        allocations = {
            source: remaining * weights[source] / total_weight
            for source in pending_sources
        }
        capped = {
            s: 2 * sizes[s] for s in pending_sources if allocations[s] > 2 * sizes[s]
        }
        targets |= capped or allocations
        remaining -= sum(capped.values())
    return targets


def test_thresholds_match_sorted_reference_and_mixes_are_nested(spark):
    rng = random.Random(1)
    weights = {"hot": 1.0, "small": 5.0, None: 2.0, "middle": 1.5}
    sources = rng.choices(list(weights), [30, 1, 4, 15], k=30_000)
    rows = [
        (doc_id, source, rng.choice([0, 1, 9, 300]))
        for doc_id, source in enumerate(sources)
    ]
    sizes_df = stored(
        create_local_dataframe(spark, rows, "doc_id long, source string, size long")
    )
    weights_df = create_local_dataframe(
        spark, weights.items(), "source string, weight double"
    )
    budgets = [0.0, 0.01, 0.4, 1.5, 3.0]
    plan_df = mixing.plan_mixes(sizes_df, weights_df, budgets, max_passes=2, seed=7)

    sort_key = shiftrightunsigned(xxhash64(lit(7), "doc_id"), 4)
    sorted_rows = [tuple(row) for row in sizes_df.orderBy(sort_key).collect()]
    totals = {
        name: sum(size for _, source, size in rows if source == name)
        for name in weights
    }
    prev_copies = dict.fromkeys(range(len(rows)), 0)
    for budget in budgets:
        copies_df = mixing.compute_copy_counts(sizes_df, plan_df, budget)
        copies = dict(copies_df.select("record.doc_id", "copies").collect())
        assert all(
            prev_copies[doc_id] <= count <= 2 for doc_id, count in copies.items()
        )
        targets = allocate_budget_by_weight(totals, weights, budget)
        targets_df = plan_df.filter(col("budget") == budget).select("source", "target")
        assert dict(targets_df.collect()) == pytest.approx(targets)
        for name, target in targets.items():
            source_docs = [
                (doc_id, size) for doc_id, source, size in sorted_rows if source == name
            ]
            prefix_sums = accumulate((size for _, size in source_docs * 2), initial=0)
            sampled_size = sum(copies[doc_id] * size for doc_id, size in source_docs)
            assert (
                abs(sampled_size - target)
                <= min(abs(total - target) for total in prefix_sums) + 1
            )
        prev_copies = copies


def test_sample_mix_is_within_tolerance_of_each_target(spark, sample):
    docs = read_table_rows(sample)
    sources = sorted({doc["source"] for doc in docs})
    word_counts = {doc["doc_id"]: len(split_words(doc["text"])) for doc in docs}
    totals = {
        s: sum(word_counts[doc["doc_id"]] for doc in docs if doc["source"] == s)
        for s in sources
    }
    targets = allocate_budget_by_weight(
        totals, dict(zip(sources, [3, 1, 2] * len(sources))), 1.5
    )
    mix_rows = records(source_mix(spark, sample))
    assert to_multiset((row["doc_id"], row["size"]) for row in mix_rows) == to_multiset(
        word_counts.items()
    )
    for source in sources:
        source_rows = [row for row in mix_rows if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {totals[source]}
        assert source_rows[0]["target"] == pytest.approx(targets[source])
        abs_error = abs(sum(row["taken"] for row in source_rows) - targets[source])
        assert abs_error <= max(row["size"] for row in source_rows) / 2 + 1


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources_df = create_local_dataframe(
        spark, zip(["b", None, "𝄞", "B", "￿", "b", ""]), "source string"
    )
    assert to_multiset(
        mixing.assign_round_robin_weights(sources_df, [3, 1, 2])
    ) == to_multiset(zip(["", "B", "b", "￿", "𝄞", None], [3, 1, 2] * 2))


def test_mix_preserves_edge_case_rows_and_conflicting_column_names(spark):
    rows = [
        (doc_id, text, None, 5, 6)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "long " * 100_000])
    ]
    rows += [(None, "no id", "a", 5, 6), *[(50, "twice", "a", 5, 6)] * 2]
    unweighted_row = (51, "left out", "b", 5, 6)
    docs_df = create_documents_df(
        spark, [*rows, unweighted_row], "source string, copies int, hash int"
    )
    weights_df = create_local_dataframe(
        spark, [(None, 1), ("a", 1), ("gone", 9)], "source string, weight int"
    )
    plan_df = mixing.plan_mixes(
        mixing.compute_word_counts(docs_df), weights_df, [9.0], max_passes=2
    )
    assert to_multiset(mixing.sample_documents(docs_df, plan_df, 9.0)) == to_multiset(
        rows * 2
    )


def test_empty_input_returns_empty_mix(spark):
    docs_df = create_documents_df(spark, [], "source string")
    assert mixing.sample_documents(
        docs_df, plan_source_mix(mixing.compute_word_counts(docs_df)), 1.5
    ).isEmpty()
