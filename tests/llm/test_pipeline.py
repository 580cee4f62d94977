"""Pipeline tests from raw documents to packed sequences, checking each stage against its input."""

import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    create_documents_df,
    build_shingles,
    read_table_rows,
    split_words,
)
from tests.support import to_multiset, records


@pytest.fixture(scope="module")
def tables(spark, sample):
    """Run the pipeline once and return each stage's input along with the final output."""
    stage_inputs = []

    def capture_input(stage):
        def record_and_run(spark, docs_df, data_dir):
            stage_inputs.append(records(docs_df))
            return stage(spark, docs_df, data_dir)

        return record_and_run

    with pytest.MonkeyPatch.context() as patch:
        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        packed_df = corpus_pipeline.run(spark, sample)
    names = "raw", "good", "distinct", "apart", "mixed", "packed"
    return dict(zip(names, [*stage_inputs, records(packed_df)], strict=True))


def test_stages_do_not_modify_documents(tables):
    assert (
        to_multiset(tables["raw"])
        > to_multiset(tables["good"])
        > to_multiset(tables["distinct"])
        > to_multiset(tables["apart"])
    )
    assert to_multiset(tables["apart"] * 2) > to_multiset(tables["mixed"])


def test_quality_filter_keeps_clean_and_drops_low_quality_documents(tables, sample):
    retained_ids = {doc["doc_id"] for doc in tables["good"]}
    labels = read_table_rows(sample, "labels")
    assert (
        np.mean(
            [row["doc_id"] in retained_ids for row in labels if row["quality"] == 1]
        )
        >= 0.98
    )
    assert (
        np.mean(
            [row["doc_id"] in retained_ids for row in labels if row["quality"] == 0]
        )
        <= 0.05
    )


def test_exact_dedup_keeps_lowest_doc_id(tables):
    docs_descending = sorted(tables["good"], key=lambda doc: -doc["doc_id"])
    first_by_text = {
        re.sub(r"[\x20\x09-\x0D]+", " ", doc["text"]): doc for doc in docs_descending
    }
    assert to_multiset(tables["distinct"]) == to_multiset(first_by_text.values())


def test_near_dedup_keeps_lowest_doc_id_per_group(tables):
    texts = {doc["doc_id"]: doc["text"].lower() for doc in tables["distinct"]}
    shingles = {
        doc_id: set(map(hash, build_shingles(text, 5)))
        for doc_id, text in texts.items()
    }

    def is_near_duplicate(left: int, right: int) -> bool:
        return 9 * len(shingles[left] & shingles[right]) >= 4 * (
            len(shingles[left]) + len(shingles[right])
        )

    expected_ids = {
        min(group)
        for group in find_connected_components(
            list(shingles), is_near_duplicate
        ).values()
    }
    assert sorted(doc["doc_id"] for doc in tables["apart"]) == sorted(expected_ids)


def test_mix_meets_budget_and_all_rows_are_packed(tables):
    words_before, words_after = (
        sum(len(split_words(doc["text"])) for doc in tables[name])
        for name in ("apart", "mixed")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    packed_counts = Counter(
        row["doc_id"] for row in tables["packed"] if row["piece"] == 0
    )
    assert packed_counts == Counter(doc["doc_id"] for doc in tables["mixed"])
    for row in tables["packed"]:
        assert (
            len(row["ids"]) == 4 * row["length"]
            and row["offset"] + row["length"] <= 4096
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_column_names(
    spark, sample, name, stage
):
    clean_ids = {
        row["doc_id"]
        for row in read_table_rows(sample, "labels")
        if row["quality"] == 1
    }
    duplicate_text, null_id_text, *rest = sorted(
        {doc["text"] for doc in read_table_rows(sample) if doc["doc_id"] in clean_ids}
    )
    clean_rows = [
        (50, duplicate_text),
        (50, duplicate_text),
        (None, null_id_text),
        (51, "\n".join(rest)),
    ]
    rows = [
        (*row, None, 1, 2, 3, 4) for row in [*enumerate(EDGE_CASE_TEXTS), *clean_rows]
    ]
    docs_df = create_documents_df(
        spark, rows, "source string, record int, score int, size int, salt int"
    )
    result_df = stage(spark, docs_df, sample)
    copies = Counter(
        row["doc_id"] for row in records(result_df) if not row.get("piece")
    )
    if name != "best_fit_packing":
        assert result_df.dtypes == docs_df.dtypes
    if name == "source_mixing":
        assert copies.pop(50) in (2, 4)
        assert len(copies) == len(rows) - 2 and set(copies.values()) == {1, 2}
    else:
        expected_copies = 1 if name in ("exact_dedup", "ngram_jaccard_join") else 2
        assert [copies[doc_id] for doc_id in (50, None, 51)] == [expected_copies, 1, 1]


def test_empty_corpus_returns_no_sequences(spark, sample, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{sample}/{table}").limit(0).write.parquet(
            str(tmp_path / table)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
