"""Bottom-k sketches of word shingles (Broder, "On the resemblance and containment of documents").

A sketch is the sorted array of a text's ``k`` smallest distinct shingle hashes. The sketch of
a union is the bottom ``k`` of the sketches, so chunks can be sketched separately and merged later.
Only built-in Spark functions are used.

A text shorter than the shingle size yields one shingle containing all its words. A null, empty
or blank text yields an empty sketch. Sketches shorter than ``k`` hold their whole set, so
estimates from them are exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from railclock.llm.columns import let, words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
SHINGLES_PER_PART = 2048
MAX_HASH = 2**63 - 1


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text. Long texts are sketched in chunks and merged."""

    def sketch_word_hashes(word_hashes: Column) -> Column:
        last_start = greatest(size(word_hashes) - shingle_words + 1, lit(1))

        def hash_shingle(start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(F.slice(word_hashes, start, shingle_words)), 1
            )

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = sequence(
                chunk_start, least(chunk_start + SHINGLES_PER_PART - 1, last_start)
            )
            return merge(acc, transform(starts, hash_shingle), k)

        empty = array().cast("array<long>")
        chunk_starts = sequence(lit(1), last_start, lit(SHINGLES_PER_PART))
        return when(
            size(word_hashes) > 0, aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    return let(transform(words(text), lambda word: xxhash64(word)), sketch_word_hashes)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets.

    Merging the chunk sketches of a text gives the sketch of the whole text, provided consecutive
    chunks overlap by ``shingle_words - 1`` words.
    """
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches_by_key(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` of all rows with the same keys. Null keys form a group.

    Each task emits at most ``k`` hashes per group, regardless of group size.
    """
    group_key = struct(*keys).alias("group")
    hashes = sketches.select(
        group_key, explode_outer("sketch").alias("hash")
    ).distinct()
    rank = row_number().over(
        Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
    )
    bottom_k = hashes.withColumn("rank", rank).filter(col("rank") <= k)
    merged = bottom_k.groupBy("group").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return merged.select("group.*", "sketch")


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
    union_size = (
        _count_comparable_hashes(left, right, k)
        + _count_comparable_hashes(right, left, k)
        - _intersection_size(left, right)
    )
    return coalesce(try_divide(_intersection_size(left, right), union_size), lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    Returns 1 if ``query`` is empty, and null if ``reference`` is so much larger that its sketch
    ends below the smallest hash of ``query``.
    """
    containment = try_divide(
        _intersection_size(query, reference),
        _count_comparable_hashes(query, reference, k),
    )
    return when(size(query) == 0, 1.0).otherwise(containment)


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate a shingle set's cardinality, with a relative error of about ``1 / sqrt(k)``."""
    estimate = (k - 1) / (get(hashes, k - 1) / MAX_HASH)
    return coalesce(estimate, size(hashes).cast("double"))


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def sketch_from_hex(fingerprint: Column) -> Column:
    """Decode a sketch encoded by :func:`sketch_to_hex`."""
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))


def _intersection_size(left: Column, right: Column) -> Column:
    return size(array_intersect(left, right))


def _count_comparable_hashes(hashes: Column, other: Column, k: int) -> Column:
    """Count the ``hashes`` within the hash range fully covered by the ``other`` sketch."""
    upper_bound = coalesce(get(other, k - 1), lit(MAX_HASH))
    return let(
        upper_bound, lambda bound: size(F.filter(hashes, lambda value: value <= bound))
    )
