"""Tests for exact deduplication and its streaming index."""

import os

import pytest
from pyspark.sql.functions import length

from railclock.llm import exact_dedup
from railclock.llm.definitions import EXACT_DUPLICATE_GROUPS_SQL
from railclock.llm.exact_dedup import DedupIndex, drop_exact_duplicates
from railclock.llm.queries import exact_copy_groups
from tests.llm.corpora import create_documents_df, run_sql, write_documents
from tests.support import to_multiset


def collect_decisions(index: DedupIndex):
    return to_multiset(
        index.decisions().select("doc_id", "keep_id", "group_size", "kept")
    )


def test_duplicate_groups_match_reference_sql(spark, sample):
    groups = exact_copy_groups(spark, sample)
    assert [dtype for _, dtype in groups.dtypes] == [
        *["bigint"] * 3,
        "boolean",
        "string",
    ]
    assert to_multiset(groups) == to_multiset(
        run_sql(EXACT_DUPLICATE_GROUPS_SQL, sample)
    )


def test_index_persists_across_restarts_and_resolves_hash_collisions(
    spark, tmp_path, monkeypatch
):
    def open_index() -> DedupIndex:
        """Open the index with a digest that collides for all texts of the same length."""
        return DedupIndex(
            spark,
            str(tmp_path / "in coming"),
            str(tmp_path / "store"),
            digest=lambda content: length(content).cast("string").cast("binary"),
        )

    initial_rows = [(5, "a b"), (6, "a\n\tb"), (7, "c d"), (8, None), (9, "alone")]
    write_documents(tmp_path / "in coming" / "first.parquet", initial_rows)
    open_index().catch_up()

    late_file = tmp_path / "in coming" / "late.parquet"
    duplicates = [(10, "a b"), (10, "a b"), (None, "a b")]
    write_documents(late_file, [(1, "c  d"), (2, ""), (3, "e f"), *duplicates])
    os.utime(late_file, (0, 86_400))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(DedupIndex, "_fetch", lambda *_: 1 / 0)
        open_index().catch_up()
    monkeypatch.setattr(exact_dedup, "MOST_BROADCAST_LOCATORS", 0)
    monkeypatch.setattr(exact_dedup, "MOST_NAMED_FILES", 0)
    open_index().catch_up()

    assert collect_decisions(open_index()) == to_multiset(
        [
            (5, 5, 5, True),
            *((duplicate_id, 5, 5, False) for duplicate_id in (6, 10, 10, None)),
        ]
        + [(1, 1, 2, True), (7, 1, 2, False), (2, 2, 2, True), (8, 2, 2, False)]
        + [(3, 3, 1, True), (9, 9, 1, True)]
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, " a"),
        (2, "a"),
        (3, "\n a"),
        (4, "A"),
        (5, long_text),
        (6, long_text + " "),
        (7, long_text + "x"),
    ]
    rows += [(8, "twice"), (8, "twice"), (None, "unnamed"), (9, "a\xa0")]
    rows += [(100 + i, "hot") for i in range(500)]
    conflicting_columns = "locator int, kept int, _metadata int"
    docs = create_documents_df(
        spark, [(*row, 1, 2, 3) for row in rows], conflicting_columns
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = (1, 2, 4, 5, 7, 8, None, 9, 100)
    assert to_multiset(deduplicated_df.drop("text")) == to_multiset(
        (doc_id, 1, 2, 3) for doc_id in expected_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).count() == 0
