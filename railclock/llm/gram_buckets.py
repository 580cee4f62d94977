"""MinHash LSH on character n-grams, to bucket texts within a small edit distance of each other.

Each text is split into thirds. Each signature applies its own permutation to the n-gram hashes
and combines the minimum from every third. An edit changes only the n-grams that span it, while
unrelated texts rarely match in all three parts. Only built-in Spark functions are used.
"""

import random
from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    encode,
    explode,
    expr,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from railclock.frames import union_all
from railclock.llm.relational import (
    session_settings,
    bloom_filtered_join,
    stored,
    materialize_with_cleanup,
    materialize_in_passes,
)

NUM_SIGNATURES = 64
NUM_PARTS = 3

# The n-gram size starts at two characters and grows by one at each of these text lengths.
NGRAM_LENGTH_THRESHOLDS = (30, 60, 100, 200)

# Count buckets for this many signatures at a time to bound shuffle disk usage.
SIGNATURES_PER_PASS = 8

# Take the minimum of this many n-gram hashes within a row before updating any aggregate.
GRAMS_PER_BUNDLE = 12

# A hash times a multiplier always fits in a long, and the overflow check costs more than the
# multiplication.
ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}

CHARACTER_BYTES = 4
HASH_MASK = (1 << 32) - 1
MULTIPLIERS = random.Random(0).sample(range(1, 1 << 31, 2), NUM_SIGNATURES)


def shared_buckets(contents: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return the ``digest`` and ``length`` of every text in each ``bucket`` with multiple texts.

    ``contents`` has ``content`` and ``digest`` columns and may contain duplicates. Buckets with
    identical members are deduplicated.
    """
    return materialize_in_passes(
        contents.sparkSession, _iter_bucket_members(contents, min_similarity)
    )


def _iter_bucket_members(
    contents: DataFrame, min_similarity: Fraction
) -> Iterator[DataFrame]:
    """Yield the members of shared buckets, in passes no larger than the bucket-counting passes."""
    spark = contents.sparkSession
    with session_settings(spark, ANSI_DISABLED_CONF):
        signatures = stored(
            _compute_signatures(
                contents.repartition("digest").distinct(), min_similarity
            )
        )

    def explode_buckets(signature_ids: range) -> DataFrame:
        bucket_keys = (
            expr(f"shiftleft({n}L, 32) + signature_{n}") for n in signature_ids
        )
        return signatures.select(
            "digest", "length", explode(array(*bucket_keys)).alias("bucket")
        )

    def find_shared_buckets(signature_ids: range) -> DataFrame:
        aggregates = count("*").alias("size"), bit_xor(xxhash64("digest")).alias(
            "texts"
        )
        return stored(
            explode_buckets(signature_ids)
            .groupBy("bucket")
            .agg(*aggregates)
            .filter("size > 1")
        )

    def find_distinct_buckets() -> DataFrame:
        all_buckets = union_all(
            find_shared_buckets(all_ids[start : start + step])
            for start in all_ids[::step]
        )
        aggregates = F.min("bucket").alias("bucket"), F.max("size").alias("size")
        return all_buckets.groupBy("texts").agg(*aggregates).drop("texts")

    all_ids = range(NUM_SIGNATURES)
    step = SIGNATURES_PER_PASS
    buckets = materialize_with_cleanup(spark, find_distinct_buckets)
    num_members = buckets.agg(F.sum("size")).first()[0]
    num_passes = num_members // (step * signatures.count()) + 1 if num_members else 1
    for pass_index in range(num_passes):
        pass_buckets = buckets.filter(pmod("bucket", num_passes) == pass_index).select(
            "bucket"
        )
        yield bloom_filtered_join(explode_buckets(all_ids), pass_buckets, "bucket")


def _compute_signatures(contents: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Compute signatures at each text's own n-gram size and those of longer texts it may match."""

    def get_ngram_size(scale: Fraction) -> Column:
        thresholds = (float(threshold * scale) for threshold in NGRAM_LENGTH_THRESHOLDS)
        return sum(
            ((col("length") >= threshold).cast("int") for threshold in thresholds),
            lit(2),
        )

    def encode_part(part_index: int) -> Column:
        start, end = (
            f"int(length * {n}L div {NUM_PARTS})" for n in (part_index, part_index + 1)
        )
        # A fixed-width encoding allows slicing an n-gram without scanning the preceding characters.
        return encode(
            expr(f"substr(content, {start} + 1, {end} - {start} + n - 1)"), "UTF-32"
        )

    keys = ["digest", "length", "n"]
    ngram_bytes = f"n * {CHARACTER_BYTES}"
    last_start = f"greatest(octet_length(piece) - {ngram_bytes}, 0) + 1"
    offsets = range(GRAMS_PER_BUNDLE)
    bundle_starts = f"sequence(1, {last_start}, {CHARACTER_BYTES * GRAMS_PER_BUNDLE})"

    def hash_ngram(offset: int) -> str:
        """Build the SQL that hashes one n-gram. The last bundle is padded with the last n-gram."""
        start = f"least(start + {CHARACTER_BYTES * offset}, {last_start})"
        # Salt the hash by part, or one common n-gram could be the minimum in every part.
        return f"xxhash64(part, substr(piece, {start}, {ngram_bytes})) & {HASH_MASK} AS gram_{offset}"

    def compute_minhash(signature_id: int) -> Column:
        permuted_hashes = ", ".join(
            f"gram_{n} * {MULTIPLIERS[signature_id]}L & {HASH_MASK}" for n in offsets
        )
        return expr(f"min(least({permuted_hashes})) AS first_{signature_id}")

    ngrams = (
        contents.withColumn("length", length("content"))
        .withColumn(
            "n",
            explode(
                sequence(get_ngram_size(Fraction(1)), get_ngram_size(min_similarity))
            ),
        )
        .select(
            *keys,
            posexplode(array(*map(encode_part, range(NUM_PARTS)))).alias(
                "part", "piece"
            ),
        )
        .selectExpr(*keys, "part", "piece", f"explode({bundle_starts}) AS start")
        .selectExpr(*keys, "part", *map(hash_ngram, offsets))
    )
    minhashes = map(compute_minhash, range(NUM_SIGNATURES))
    signatures = (
        expr(f"bit_xor(hash(part, first_{n})) signature_{n}")
        for n in range(NUM_SIGNATURES)
    )
    return ngrams.groupBy(*keys, "part").agg(*minhashes).groupBy(*keys).agg(*signatures)
