"""Tests that compare bottom-k sketches with the exact shingle sets they approximate."""

import pytest
from pyspark.sql.functions import col

from railclock.llm import fingerprints
from railclock.llm.fingerprints import (
    estimate_containment,
    distinct_shingles,
    estimate_jaccard,
    sketch,
)
from railclock.llm.queries import document_fingerprints, source_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    build_shingles,
    read_table_rows,
)
from tests.support import to_multiset, evaluate, records


def collect_estimates(spark, pairs: list[tuple]) -> list[list]:
    pairs_df = create_documents_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "other string"
    )
    sketches_df = pairs_df.repartition(1).withColumns(
        {"a": sketch("text"), "b": sketch("other")}
    )
    a, b = col("a"), col("b")
    estimates_df = sketches_df.select(
        "doc_id",
        estimate_jaccard(a, b),
        estimate_containment(a, b),
        distinct_shingles(a),
    )
    return [list(row[1:]) for row in sorted(estimates_df.collect())]


def compute_exact_metrics(text: str | None, other: str | None) -> list[float]:
    a = build_shingles(text, 5)
    b = build_shingles(other, 5)
    return [
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    ]


def test_estimates_are_exact_for_sets_below_sketch_size(spark):
    words = generate_words(1, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        "One two three",
        *map(" ".join, (words, words[30:], words[:5])),
    ]
    pairs = [(text, other) for text in texts for other in texts]
    assert collect_estimates(spark, pairs) == [
        pytest.approx(compute_exact_metrics(*pair)) for pair in pairs
    ]


def test_long_text_estimates_are_within_tolerance_regardless_of_overlap_position(spark):
    words = generate_words(2, 60_000)
    spans = [(0, 60_000), (0, 30_000), (30_000, 60_000), (20_000, 50_000)]
    texts = [" ".join(words[start:end]) for start, end in spans]
    pairs = [(text, other) for text in texts for other in texts]
    for estimates, pair in zip(collect_estimates(spark, pairs), pairs):
        jaccard, containment, cardinality = compute_exact_metrics(*pair)
        assert estimates[:2] == pytest.approx([jaccard, containment], abs=0.18)
        assert estimates[2] == pytest.approx(cardinality, rel=0.3)


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_words(3, 9000)
    chunks = [
        (1, " ".join(words[start : start + 1004])) for start in range(0, 9000, 1000)
    ]
    chunks += [chunks[0]] * 300 + [(None, "a b"), (None, None), (2, "")]
    sketches_df = create_documents_df(spark, chunks).select(
        "doc_id", sketch("text").alias("sketch")
    )
    full_texts_df = create_documents_df(
        spark, [(1, " ".join(words)), (None, "a b"), (2, None)]
    )
    merged_df = fingerprints.merge_sketches_by_key(sketches_df, ["doc_id"])
    assert to_multiset(merged_df) == to_multiset(
        full_texts_df.select("doc_id", sketch("text"))
    )
    assert fingerprints.merge_sketches_by_key(
        sketches_df.limit(0), ["doc_id"]
    ).isEmpty()


def test_sketch_round_trips_through_hex(spark):
    hashes = sketch("text")
    matches_original = (
        fingerprints.sketch_from_hex(fingerprints.sketch_to_hex(hashes)) == hashes
    )
    assert all(
        evaluate(
            spark,
            matches_original,
            "text string",
            [*EDGE_CASE_TEXTS, " ".join(generate_words(4, 999))],
        )
    )


def test_sample_fingerprints_match_for_identical_texts_and_merge_by_source(
    spark, sample
):
    docs = read_table_rows(sample)
    fingerprints_by_id = dict(
        document_fingerprints(spark, sample).select("doc_id", "fingerprint").collect()
    )
    pairs = {(doc["text"], fingerprints_by_id[doc["doc_id"]]) for doc in docs}
    assert len(pairs) == len({doc["text"] for doc in docs})
    for row in records(source_fingerprints(spark, sample)):
        texts = [doc["text"] for doc in docs if doc["source"] == row["source"]]
        cardinality = len(set().union(*(build_shingles(text, 5) for text in texts)))
        assert row["distinct_shingles"] == pytest.approx(cardinality, rel=0.35)
