"""Tests for the attention model's gradient, attention weights and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from railclock.frames import create_local_dataframe
from railclock.llm import quality
from railclock.llm.attention import AttentionModel, fit_attention
from railclock.llm.passages import NUM_FEATURES, WORD_TYPE_PATTERNS, build_passage_bags
from railclock.llm.queries import is_held_out, quality_scores, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    read_table_rows,
)
from tests.support import to_multiset, records

LABELS_SCHEMA = "doc_id long, quality int"


def generate_noisy_text(seed: int, corrupt_index: int | None) -> str:
    """Generate ten synthetic passages, corrupting the one at `corrupt_index` if given."""
    words = generate_words(seed, 640)
    if corrupt_index is not None:
        words[64 * corrupt_index : 64 * corrupt_index + 64] = ["BUY!!"] * 64
    return " ".join(words)


def test_each_word_is_in_one_passage_and_features_are_proportions():
    bags = build_passage_bags(pa.array([None, "Go go go NOW!! 42,", "a " * 130, " "]))
    assert bags.starts.tolist() == [0, 1, 2, 5, 6] and bags.features.shape == (
        6,
        NUM_FEATURES,
    )
    word_types, (_, repeated, distinct, length) = np.split(
        bags.features.T[:12], [len(WORD_TYPE_PATTERNS)]
    )
    assert (5 * word_types[:, 1]).tolist() == pytest.approx([2, 1, 1, 1, 1, 1, 1, 1])
    assert (repeated[1], distinct[1]) == pytest.approx((0.2, 0.8))
    assert (64 * length).tolist() == [0, 5, 43, 43, 44, 0]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    bags = build_passage_bags(pa.array([generate_noisy_text(1, 3), "short", None]))
    labels = np.array([0, 1, 1])
    shapes = [weights.shape for weights in fit_attention(bags, labels[:1])]
    model = AttentionModel(*(rng.normal(size=shape) / 2 for shape in shapes))

    def compute_loss(name: str, delta: np.ndarray) -> float:
        score = (
            model._replace(**{name: getattr(model, name) + delta}).forward(bags).score
        )
        return -np.log(np.where(labels, score, 1 - score)).mean()

    for name, gradient in model.gradient(bags, labels)._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        difference = compute_loss(name, step) - compute_loss(name, -step)
        assert difference == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_model_learns_to_attend_to_corrupt_passage_from_document_labels():
    rng = random.Random(2)
    corrupt_indices = [rng.choice([None, rng.randrange(10)]) for _ in range(200)]
    bags = build_passage_bags(
        pa.array([generate_noisy_text(*case) for case in enumerate(corrupt_indices)])
    )
    labels = np.array([index is None for index in corrupt_indices], float)
    model = fit_attention(bags.select(np.arange(150)), labels[:150])
    predictions = model.forward(bags.select(np.arange(150, 200)))
    assert predictions.score.round().tolist() == labels[150:].tolist()
    for weights, index in zip(
        predictions.attention.reshape(-1, 10), corrupt_indices[150:]
    ):
        assert index is None or weights[index] > 0.5


def test_held_out_accuracy_without_label_leakage(spark, sample, tmp_path):
    scored_rows = records(quality_scores(spark, sample))
    label_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample, "labels")
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in scored_rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row["held_out"] and label_by_id.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out_rows]) >= 0.9

    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_table(spark, sample, "labels").withColumn("quality", flipped_label)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(scored_rows)


def test_edge_case_scores_depend_only_on_text_and_survive_model_reload(spark, tmp_path):
    texts = [generate_noisy_text(n, 0 if n % 2 else None) for n in range(40)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "long " * 200_000]),
        (None, texts[0]),
        (0, texts[0]),
    ]
    docs_df = create_documents_df(
        spark, [(*row, 0.0, 1) for row in rows], "score double, label int"
    )
    labels = [(n, 1 - n % 2) for n in range(40)] + [
        (0, 1),
        (41, None),
        (None, 0),
        (999, 0),
    ]
    model = quality.fit_quality_model(
        docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA), 30, 250
    )
    quality.save_model(spark, model, str(tmp_path / "model"))
    loaded_model = quality.load_model(spark, str(tmp_path / "model"))
    scored_rows = docs_df.select("text", quality.quality_score(loaded_model)).collect()
    score_by_text = dict(scored_rows)
    assert (
        len(set(scored_rows)) == len(score_by_text)
        and score_by_text[None] == score_by_text[""]
    )
    assert all(0 <= score <= 1 for score in score_by_text.values())
    assert [round(score_by_text[text]) for text in texts] == [1, 0] * 20
    filtered_df = quality.keep_good_documents(docs_df, model, 0.3)
    assert to_multiset(filtered_df) == to_multiset(
        (*row, 0.0, 1) for row in rows if score_by_text[row[1]] >= 0.3
    )


@pytest.mark.parametrize(("known", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, known, expected):
    docs_df = create_documents_df(spark, [(1, "a"), (2, "B!!"), (3, None)])
    model = quality.fit_quality_model(
        docs_df, create_local_dataframe(spark, known, LABELS_SCHEMA)
    )
    score_col = quality.quality_score(model)
    assert to_multiset(docs_df.select(score_col)) == {(expected,): 3}
    assert create_documents_df(spark, []).select(score_col).isEmpty()
