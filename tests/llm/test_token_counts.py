"""Tests for prefix token counts and segmentation, using the tokenizers library as a reference."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, element_at
from tokenizers import Tokenizer, pre_tokenizers

from railclock.llm import batches, segments
from railclock.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from railclock.llm.segments import Segmenter, SegmentCache, resolve_tokenizer_path
from railclock.llm.token_counts import (
    PrefixCounter,
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, read_table_rows
from tests.support import to_multiset, records

# Synthetic fragments whose boundaries trigger special cases in pre-tokenizers and normalizers.
FRAGMENTS = [
    *(" ", "  ", "\n", "\t", "\r\n", "\xa0", "\x85", " ", "　", "\x1c", "\x00"),
    *("'", "'re", "'ll", "'s", "r", "e", "l", "the", "ing", "A", "7", "00"),
    *(".", "!", "--", "<", "|>"),
    *("é", "à", "́", "̸", "İ", "Σ", "中", "😀", "<|endoftext|>", "<|startoftext|>"),
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map(
    "".join
) | st.text(max_size=20)
many_examples = settings(
    max_examples=600, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def memo(tokenizer):
    counter = PrefixCounter(tokenizer)
    return SegmentCache(tokenizer, lambda uncached: map(counter.steps, uncached))


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, PACKING_TOKENIZER])
def cutting(request):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return tokenizer, Segmenter(tokenizer)


def ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def count_prefix_tokens(tokenizer: Tokenizer, text: str) -> list[int]:
    return [len(ids(tokenizer, text[:end])) for end in range(len(text) + 1)]


@many_examples
@given(text=edge_case_texts)
def test_incremental_counts_match_encoding_each_prefix(tokenizer, memo, text):
    cumulative_counts = np.cumsum([0, *memo.joined(pa.array([text]), "int16")[0]])
    actual = [
        cumulative_counts[len(text[:end].encode())] for end in range(len(text) + 1)
    ]
    assert actual == count_prefix_tokens(tokenizer, text)


@many_examples
@given(text=edge_case_texts)
def test_segmented_encoding_matches_full_text_encoding(cutting, text):
    tokenizer, segmenter = cutting
    parts = segmenter.split(pa.array([f"a {text}"]))[0].to_pylist()
    assert len(parts) > 1
    assert list(chain(*(ids(tokenizer, part) for part in parts))) == ids(
        tokenizer, f"a {text}"
    )


def test_segmenter_does_not_split_when_tokenization_would_change():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    parts, _ = Segmenter(tokenizer).split(pa.array(["a b, c", None, "d"]))
    assert parts.to_pylist() == ["a b, c", "d"]


def test_full_cache_resets_without_changing_results(memo, monkeypatch):
    texts = pa.array(["one two three", "two three four"])
    before = memo.joined(texts, "int16")[0].tolist()
    monkeypatch.setattr(segments, "MOST_REMEMBERED_BYTES", 0)
    assert memo.joined(texts, "int16")[0].tolist() == before
    assert len(memo.known) == 5


def test_batch_slicing_preserves_rows_and_order(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 20)
    slices = list(
        batches.slice_text_batches([pa.record_batch({"text": EDGE_CASE_TEXTS})])
    )
    assert len(slices) > 3
    assert [
        text for batch in slices for text in batch["text"].to_pylist()
    ] == EDGE_CASE_TEXTS


def test_prefix_counts_support_truncation_and_token_budget_lookups(spark, tokenizer):
    texts = [text and text[:300] for text in EDGE_CASE_TEXTS]
    texts += ["unquestionably <|endoftext|>'re\n\nx"] * 2
    docs_df = create_documents_df(
        spark, [(None, text, 1) for text in texts], "prefix_tokens int"
    )
    counts_col = col("prefix_tokens")
    lengths = (-1, 0, 9, 10**6)
    budgets = range(12)
    actual_df = prefix_token_counts(
        docs_df, resolve_tokenizer_path(COUNTING_TOKENIZER)
    ).select(
        "*",
        array(*(tokens_in_prefix(counts_col, length) for length in lengths)),
        array(*(longest_prefix_within(counts_col, budget) for budget in budgets)),
    )
    expected = []
    for text in (text or "" for text in texts):
        counts = count_prefix_tokens(tokenizer, text)
        truncated_counts = [
            len(ids(tokenizer, text[: max(length, 0)])) for length in lengths
        ]
        max_lengths = [
            max(end for end, count in enumerate(counts) if count <= b) for b in budgets
        ]
        expected.append(
            (None, len(text.encode()), counts, truncated_counts, max_lengths)
        )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_prefix_counts_handle_long_texts_and_empty_input(spark, tokenizer):
    texts = ["ab" * 40_000, "many words " * 100_000]
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    counts_df = prefix_token_counts(create_documents_df(spark, enumerate(texts)), path)
    totals_df = counts_df.select("doc_id", element_at("prefix_tokens", -1))
    assert to_multiset(totals_df) == to_multiset(
        (n, len(ids(tokenizer, text))) for n, text in enumerate(texts)
    )
    assert prefix_token_counts(create_documents_df(spark, []), path).isEmpty()


def test_sample_token_counts_match_reference_tokenizer(spark, sample, tokenizer):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table_rows(sample)}
    rows = records(document_token_counts(spark, sample))
    assert len(rows) == len(texts)
    for doc_id, n_bytes, n_tokens, over_limit, max_prefix_length in (
        row.values() for row in rows
    ):
        text = texts[doc_id]
        assert (n_bytes, n_tokens) == (len(text.encode()), len(ids(tokenizer, text)))
        assert over_limit == (n_tokens > 1024) == (max_prefix_length < len(text))


def test_prefix_counts_reject_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        prefix_token_counts(
            create_documents_df(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
        )
