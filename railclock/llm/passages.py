"""Extraction of a language-agnostic feature vector for each passage of a text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railclock.llm.batches import sizes_to_offsets, split_words

WORDS_PER_PASSAGE = 64
WORD_BUCKETS = 48

# Each pattern defines one feature: the fraction of a passage's words that match it.
WORD_TYPE_PATTERNS = {
    "lower case": r"^\p{Ll}+[.,]?$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "upper case": r"\p{Lu}\p{Lu}",
    "with a digit": r"[0-9]",
    "without a letter": r"^\PL+$",
    "with a run of symbols": r"[[:punct:]]{2}",
    "ends a sentence": r"[.?!]$",
    "ends a clause": r"[,;:]$",
}

# Four features follow the word types: word length, adjacent repeats, distinct words, passage length.
NUM_FEATURES = len(WORD_TYPE_PATTERNS) + 4 + WORD_BUCKETS


class Bags(NamedTuple):
    """Passage features grouped by document. Document i has ``features[starts[i]:starts[i + 1]]``."""

    features: np.ndarray
    starts: np.ndarray

    def select(self, doc_indices: np.ndarray) -> "Bags":
        """Return the bags of the documents at ``doc_indices``."""
        sizes = np.diff(self.starts)[doc_indices]
        offsets = sizes_to_offsets(sizes)
        row_indices = np.arange(offsets[-1]) + np.repeat(
            self.starts[doc_indices] - offsets[:-1], sizes
        )
        return Bags(self.features[row_indices], offsets)


def build_passage_bags(texts: pa.Array) -> Bags:
    """Split each full text into passages of near-equal length and compute their features.

    A text with no words yields one empty passage.
    """
    words = split_words(texts)
    word_counts = np.diff(words.starts)
    passage_counts = np.maximum(-(-word_counts // WORDS_PER_PASSAGE), 1)
    offsets = sizes_to_offsets(passage_counts)
    doc_index = np.repeat(np.arange(len(passage_counts)), passage_counts)
    position = np.arange(offsets[-1]) - offsets[doc_index]
    word_offsets = (
        words.starts[doc_index]
        + position * word_counts[doc_index] // passage_counts[doc_index]
    )
    sizes = np.diff(word_offsets, append=words.starts[-1])
    passage_index = np.repeat(np.arange(len(sizes)), sizes)

    def sum_by_passage(values: np.ndarray) -> np.ndarray:
        return np.bincount(passage_index, values, len(sizes))

    type_masks = [
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in WORD_TYPE_PATTERNS.values()
    ]
    log_length = np.log(pc.utf8_length(words.vocabulary).to_numpy())
    passage_word_keys = passage_index << 32 | words.ids
    bucket = (words.vocabulary_hashes() % np.uint64(WORD_BUCKETS)).view(np.int64)
    flat_index = passage_index * WORD_BUCKETS + bucket[words.ids]
    totals = np.column_stack(
        [
            *(
                sum_by_passage(mask.to_numpy(zero_copy_only=False)[words.ids])
                for mask in type_masks
            ),
            sum_by_passage(log_length[words.ids]),
            sum_by_passage(np.diff(passage_word_keys, prepend=-1) == 0),
            sum_by_passage(np.diff(np.sort(passage_word_keys), prepend=-1) != 0),
            sizes * sizes / WORDS_PER_PASSAGE,
            np.bincount(flat_index, minlength=len(sizes) * WORD_BUCKETS).reshape(
                -1, WORD_BUCKETS
            ),
        ]
    )
    return Bags((totals / np.maximum(sizes, 1)[:, None]).astype(np.float32), offsets)
