"""Exact token counts for every prefix of a text, for byte-level BPE.

Truncating a text can change its last tokens, so prefix counts cannot be read from the encoding
of the full text. They are computed with a recurrence instead. A token sequence is the encoding
of its bytes if and only if every adjacent pair is unchanged when encoded on its own. Each prefix
therefore has exactly one possible last token, and

    count(prefix) = count(prefix without its last token) + 1.

With all prefix counts precomputed, truncation and token budget queries need no tokenizer.
"""

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    get,
    greatest,
    least,
    lit,
    reverse,
    size,
    transform,
    when,
)
from tokenizers import Tokenizer

from railclock.llm.batches import (
    sizes_to_offsets,
    slice_text_batches,
    get_bytes_and_offsets,
)
from railclock.llm.segments import SegmentCache, load_tokenizer, broadcast_tokenizer

SCHEMA = "doc_id long, n_bytes long, prefix_tokens array<int>"
PAIR_CACHE_SIZE = 1 << 18

# Number of characters the pre-tokenizer reads past a piece's start to determine that boundary.
LOOKAHEAD = 2


def prefix_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``prefix_tokens`` for each input row.

    Entry ``i`` is the token count of the first ``i`` characters, without adding special tokens.
    A special token's string inside a text counts as that token. Null or empty text produces
    ``[0]``. Null ids and duplicate rows pass through; other columns are ignored.
    """
    tokenizer_json = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    _require_byte_level_bpe(json.loads(tokenizer_json.value))

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json.value)
        counter = PrefixCounter(tokenizer)
        cache = SegmentCache(tokenizer, lambda segments: map(counter.steps, segments))
        for batch in slice_text_batches(batches):
            deltas, starts = cache.joined(batch["text"], "int16")
            prefix_counts = _build_prefix_sums(
                deltas, starts, get_bytes_and_offsets(batch["text"])[0]
            )
            columns = {"doc_id": batch["doc_id"], "n_bytes": np.diff(starts)}
            yield pa.record_batch({**columns, "prefix_tokens": prefix_counts})

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        count_tokens, SCHEMA
    )


def total_tokens(prefix_counts: Column) -> Column:
    """Return the token count of the full text."""
    return element_at(prefix_counts, -1).cast("long")


def tokens_in_prefix(prefix_counts: Column, num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters, clamped to the text length."""
    position = least(greatest(lit(num_chars), lit(0)), size(prefix_counts) - 1)
    return get(prefix_counts, position.cast("int")).cast("long")


def longest_prefix_within(prefix_counts: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens.

    ``budget`` must be non-negative. The search starts from the end because counts are not
    monotonic: they drop when an extra character completes a long token.
    """
    from_end = array_position(
        transform(reverse(prefix_counts), lambda count: count <= budget), True
    )
    return size(prefix_counts) - when(
        total_tokens(prefix_counts) <= budget, 1
    ).otherwise(from_end)


class PrefixCounter:
    """Computes prefix token counts for a text segment. Positions are UTF-8 byte offsets."""

    def __init__(self, tokenizer: Tokenizer):
        self.vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self.pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self.special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        tokenize = tokenizer.model.tokenize

        @lru_cache(PAIR_CACHE_SIZE)
        def may_follow(previous: str, token: str) -> bool:
            expected = [previous, token] if previous else [token]
            return [actual.value for actual in tokenize(previous + token)] == expected

        self.may_follow = may_follow

    def steps(self, segment: str) -> bytes:
        """Return the token count delta for each byte, packed as 16-bit integers."""
        counts = [0]
        *parts, tail = self.special.split(segment)
        for plain, special in zip(parts[::2], parts[1::2]):
            # A special token's string is treated as plain text until its last byte.
            plain_end = len(counts) - 1 + len(plain.encode())
            self._extend(counts, plain + special)
            counts[-1] = counts[plain_end] + 1
        self._extend(counts, tail)
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the token count of each prefix of plain text to ``counts``."""
        total = total_before_previous = counts[-1]
        previous_start = 0
        for piece, (start, end) in self.pre_tokenize(text):
            offset = len(counts) - 1
            counts.extend(self._piece_counts(piece, total)[1:])
            total_after = counts[-1]
            if start or piece[0] == "'":
                # Truncating within the lookahead can merge whitespace into the previous run
                # or split a contraction.
                for cut in range(start + 1, min(start + LOOKAHEAD, end) + 1):
                    position = offset + len(text[start:cut].encode())
                    counts[position] = total_before_previous + self._count(
                        text[previous_start:cut]
                    )
            previous_start = start
            total_before_previous = total
            total = total_after

    def _count(self, text: str) -> int:
        return sum(
            self._piece_counts(piece, 0)[-1] for piece, _ in self.pre_tokenize(text)
        )

    def _piece_counts(self, piece: str, base: int) -> list[int]:
        """Return ``base`` plus each prefix's token count. ``piece`` has one character per byte."""
        vocabulary = self.vocabulary
        may_follow = self.may_follow
        counts, last_tokens = [base], [""]
        for end in range(1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = piece[start:end]
                if token in vocabulary and may_follow(last_tokens[start], token):
                    break
            counts.append(counts[start] + 1)
            last_tokens.append(token)
        return counts


def _build_prefix_sums(
    deltas: np.ndarray, starts: np.ndarray, data: np.ndarray
) -> pa.ListArray:
    """Return the cumulative sums of each text's deltas at its character boundaries."""
    sums = np.zeros(len(deltas) + 1, np.int32)
    np.cumsum(deltas, dtype=np.int32, out=sums[1:])
    # UTF-8 continuation bytes have the form 10xxxxxx.
    is_char_boundary = np.append(data >> 6 != 0b10, True)
    prefix_counts = [
        sums[start : end + 1][is_char_boundary[start : end + 1]] - sums[start]
        for start, end in zip(starts, starts[1:])
    ]
    offsets = sizes_to_offsets([len(counts) for counts in prefix_counts]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(prefix_counts))


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported))
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or any(token["lstrip"] or token["rstrip"] for token in config["added_tokens"])
    ):
        raise ValueError("prefix counts need a plain byte-level BPE tokenizer")
