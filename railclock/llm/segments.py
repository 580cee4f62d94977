"""Text segmentation and caching, so that each distinct segment is tokenized only once.

Common pre-tokenizers never let a token span from a visible character into whitespace, or from
a letter or digit into punctuation. Splitting at these boundaries does not change the tokens of
a text or of its prefixes. Segments are mostly words, so the cache hit rate is high.
"""

import os
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from railclock.llm.batches import get_bytes_and_offsets

MOST_REMEMBERED_BYTES = 96 << 20
BYTES_PER_ENTRY = 130

# Non-ASCII code points that regex engines treat as whitespace.
UNICODE_SPACES = (
    *(0x85, 0xA0, 0x1680, 0x180E),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)

# Sample text that covers every kind of segment boundary.
PROBE_TEXT = "It's 12,345.67 (a+b)!\nThey'll  see:\n\n  x_y/z.Élan é.\t中文 end. "


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a ``tokenizers`` file so that executors need no local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from a JSON string, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Segmenter:
    """Splits texts for a tokenizer, unless splitting changes the tokens of ``PROBE_TEXT``."""

    def __init__(self, tokenizer: Tokenizer):
        # Lookup table of split points, indexed by [previous byte, next byte].
        self.cuts = np.zeros((256, 256), bool)
        self.cuts[ord("!") :, list(b" \n")] = True
        alphanumeric = list((string.ascii_letters + string.digits).encode())
        self.cuts[np.ix_(alphanumeric, list(string.punctuation.encode()))] = True
        for added_token in tokenizer.get_added_tokens_decoder().values():
            token_bytes = list(added_token.content.encode())
            self.cuts[token_bytes[:-1], token_bytes[1:]] = False
            if added_token.lstrip or added_token.rstrip or added_token.single_word:
                self.cuts[:] = False

        def encode(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        probe_segments = self.split(pa.array([PROBE_TEXT]))[0].to_pylist()
        if list(chain.from_iterable(map(encode, probe_segments))) != encode(PROBE_TEXT):
            self.cuts[:] = False

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all segments and each text's offset into it."""
        data, text_offsets = get_bytes_and_offsets(texts)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_space_suffix = np.zeros(1 << 16, bool)
        is_space_suffix[
            [int.from_bytes(chr(code).encode()[-2:]) for code in UNICODE_SPACES]
        ] = True
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self.cuts.ravel()[byte_pairs]
        is_start[2:] &= ~is_space_suffix[byte_pairs]
        is_start[text_offsets] = True
        segment_offsets = np.flatnonzero(is_start)
        buffers = pa.py_buffer(segment_offsets), pa.py_buffer(data)
        segments = pa.LargeStringArray.from_buffers(len(segment_offsets) - 1, *buffers)
        return segments, np.searchsorted(segment_offsets, text_offsets)


class SegmentCache:
    """Concatenates per-segment ``compute`` results, memoizing them in a size-bounded cache."""

    def __init__(
        self, tokenizer: Tokenizer, compute: Callable[[Sequence[str]], Iterable[bytes]]
    ):
        self.segmenter = Segmenter(tokenizer)
        self.compute = compute
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def joined(self, texts: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
        """Return all results as one flat ``dtype`` array, and each text's offset into it."""
        if self.known_bytes > MOST_REMEMBERED_BYTES:
            self.known, self.known_bytes = {}, 0
        segments, text_offsets = self.segmenter.split(texts)
        encoded = segments.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        misses = [segment for segment in distinct if segment not in self.known]
        results = list(self.compute(misses))
        self.known.update(zip(misses, results))
        self.known_bytes += BYTES_PER_ENTRY * len(misses) + sum(
            map(len, chain(misses, results))
        )
        segment_results = pa.array(
            list(map(self.known.get, distinct)), pa.large_binary()
        )
        data, byte_offsets = get_bytes_and_offsets(
            segment_results.take(encoded.indices)
        )
        return data.view(dtype), byte_offsets[text_offsets] // np.dtype(dtype).itemsize
