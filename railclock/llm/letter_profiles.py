"""Compact character-frequency profiles that bound edit distance to prune most unrelated pairs.

A profile holds the counts of 32 characters in each half of a text. A substitution changes two
counts by one. An insertion or deletion changes one count and shifts the midpoint by half a
character, which adds one more. The counts of texts ``k`` edits apart therefore differ by at most
``2k + 1`` in total, where the extra 1 covers midpoint rounding. Only built-in Spark functions are
used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, lit, octet_length, replace

NUM_LETTERS = 32
WORDS_PER_HALF = NUM_LETTERS // 8
WORDS_PER_PROFILE = 2 * WORDS_PER_HALF

# Encode a count as the byte at that bit offset in this pattern, so adding 1 flips exactly one bit.
COUNT_CODE = 0xFF00FF

SAMPLE_TEXTS = 2_000
SAMPLE_CHARACTERS = 200


def find_frequent_letters(texts: DataFrame) -> list[str]:
    """Return the most frequent characters in a sample of ``content`` prefixes.

    The choice affects how many unrelated pairs are pruned, but never excludes a similar pair.
    """
    prefixes = texts.limit(SAMPLE_TEXTS).selectExpr(
        f"left(content, {SAMPLE_CHARACTERS}) AS start"
    )
    letters = prefixes.selectExpr("explode(split(start, '')) AS letter").filter(
        "letter != ''"
    )
    ranked = letters.groupBy("letter").count().orderBy(desc("count"), "letter")
    return [row.letter for row in ranked.take(NUM_LETTERS)]


def build_letter_profiles(
    texts: DataFrame, key: str, letters: Sequence[str]
) -> DataFrame:
    """Build one ``profile`` per ``key``. Rows with the same key must have the same ``content``.

    Letters are counted by removing them one at a time, so rarer letters have less text to scan.
    """
    midpoint = "int(length(content) div 2)"
    halves_expr = f"array(left(content, {midpoint}), substr(content, {midpoint} + 1))"
    halves = texts.selectExpr(key, f"posexplode({halves_expr}) AS (half, rest)")
    encoded_counts = []
    for n, letter in enumerate(letters):
        remaining_text = replace("rest", lit(letter))
        halves = halves.withColumns(
            {f"bytes_{n}": octet_length("rest"), "rest": remaining_text}
        )
        count_expr = f"int((bytes_{n} - bytes_{n + 1}) div {len(letter.encode())})"
        encoded_counts.append(f"(({COUNT_CODE}L >> ({count_expr} & 15)) & 255)")
    halves = halves.withColumn(f"bytes_{len(letters)}", octet_length("rest"))

    def pack_word(word_index: int) -> str:
        shifted_codes = (
            f"({code} << {8 * n})"
            for n, code in enumerate(encoded_counts[word_index::WORDS_PER_HALF])
        )
        return f"{' | '.join(['0L', *shifted_codes])} AS packed_{word_index}"

    word_exprs = (
        f"max(if(half = {n % 2}, packed_{n // 2}, NULL)) AS word_{n}"
        for n in range(WORDS_PER_PROFILE)
    )
    packed_halves = halves.selectExpr(
        key, "half", *map(pack_word, range(WORDS_PER_HALF))
    )
    return (
        packed_halves.repartition(key)
        .groupBy(key)
        .agg(expr(f"struct({', '.join(word_exprs)}) profile"))
    )


def edit_distance_lower_bound(left_col: str, right_col: str) -> Column:
    """Compute a lower bound on the edit distance between two texts from their profiles."""
    hamming_distance = " + ".join(
        f"bit_count({left_col}.word_{n} ^ {right_col}.word_{n})"
        for n in range(WORDS_PER_PROFILE)
    )
    return expr(f"bigint(({hamming_distance}) >> 1)")
