"""64-bit SimHash signatures and all-pairs search within a Hamming distance.

The search follows Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", with
the two-level blocks of Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins". Only
built-in Spark functions are used.
"""

from collections.abc import Sequence
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from railclock.llm.relational import MAX_HOT_KEYS, stored

BITS = 64

# Bit counts for this many features are pre-aggregated in the 4-bit fields of four longs.
FEATURES_PER_BATCH = 7
NIBBLE_MASK = 0x1111111111111111

# Each sum then accumulates the counts for two bit positions, one in each half of a long.
LANE_BITS = 32
LANE_MASK = 1 | 1 << LANE_BITS
MAJORITY_BIT = 30

# Shuffling a signature to one more bucket costs about as much as this many random collisions.
COMPARISONS_PER_ENTRY = 4
MAX_BLOCKS = 12

SIGNATURES_PER_TILE = 2048
SIZE_ESTIMATE_STRIDE = 32


def simhash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a ``signature`` per ``keys`` group: the bitwise majority of its feature hashes.

    ``features`` must be an array column without nulls. Groups with no features are omitted.
    """
    step = FEATURES_PER_BATCH
    indices = range(FEATURES_PER_BATCH)
    starts = f"if(size(features) > 0, sequence(0, size(features) - 1, {step}), NULL)"
    hashes = (
        f"if({n} < voters, xxhash64(get(features, start + {n})), 0) hash_{n}"
        for n in indices
    )
    nibbles = (
        " + ".join(f"(hash_{n} >> {shift} & {NIBBLE_MASK})" for n in indices)
        + f" AS nibbles_{shift}"
        for shift in range(4)
    )
    batches = (
        rows.selectExpr(*keys, "features", f"explode({starts}) AS start")
        .withColumn("voters", expr(f"least(size(features) - start, {step})"))
        .selectExpr(*keys, "voters", *hashes)
        .selectExpr(*keys, "voters", *nibbles)
    )
    bit_counts = [
        expr(
            f"sum(nibbles_{bit % 4} >> {bit - bit % 4} & {0xF * LANE_MASK}) AS votes_{bit}"
        )
        for bit in range(LANE_BITS)
    ]
    # Adding this bias sets a count's majority bit if and only if it exceeds half the features.
    bias = expr(
        f"({(1 << MAJORITY_BIT) - 1} - sum(voters) div 2) * {LANE_MASK} AS bias"
    )
    bits = (
        f"((votes_{bit} + bias) >> {MAJORITY_BIT} & {LANE_MASK}) << {bit}"
        for bit in range(LANE_BITS)
    )
    signature = expr(" | ".join(f"({bit})" for bit in bits)).alias("signature")
    return batches.groupBy(*keys).agg(bias, *bit_counts).select(*keys, signature)


def build_pigeonhole_masks(max_distance: int, num_signatures: int) -> list[int]:
    """Build bit masks such that two signatures within ``max_distance`` match under at least one.

    Signatures are split into parts, one of which has at most ``max_distance // parts`` differing
    bits. Parts are split into blocks, of which at most that many can differ. Each possible set of
    remaining blocks forms a mask. More signatures need longer keys and therefore more masks. The
    cheapest layout is chosen, which affects the cost of the search but never its result.
    """

    def estimate_cost(layout: tuple[int, int]) -> float:
        parts, blocks = layout
        matching_blocks = blocks - max_distance // parts
        collisions = num_signatures / 2 ** (BITS * matching_blocks / (parts * blocks))
        return (
            parts * comb(blocks, matching_blocks) * (COMPARISONS_PER_ENTRY + collisions)
        )

    layouts = (
        (parts, blocks)
        for parts in range(1, max_distance + 2)
        for blocks in range(
            max_distance // parts + 1, min(MAX_BLOCKS, BITS // parts) + 1
        )
    )
    parts, blocks = min(layouts, key=estimate_cost)
    boundaries = [
        BITS * block // (parts * blocks) for block in range(parts * blocks + 1)
    ]
    block_masks = [
        (1 << end) - (1 << start) for start, end in zip(boundaries, boundaries[1:])
    ]
    masks = (
        sum(subset)
        for part in range(parts)
        for subset in combinations(
            block_masks[part::parts], blocks - max_distance // parts
        )
    )
    return [mask - (1 << BITS) if mask >> BITS - 1 else mask for mask in masks]


def find_near_duplicate_pairs(
    signatures: DataFrame,
    max_distance: int,
    signatures_per_tile: int = SIGNATURES_PER_TILE,
) -> DataFrame:
    """Given distinct signatures, return each pair ``low < high`` within ``max_distance`` bits once.

    Hot buckets are split into tiles and joined in parallel. Bucket sizes are estimated from a
    1-in-32 sample of the signatures, which affects the join strategy but not the result.
    """
    mask_values = build_pigeonhole_masks(max_distance, signatures.count())
    masks = [lit(mask).cast("long") for mask in mask_values]

    def bucket_key(prefix: str = "") -> Column:
        return expr(f"xxhash64({prefix}mask, {prefix}signature & {prefix}mask)")

    def join_pairs(lows: DataFrame, highs: DataFrame, same_tile: Column) -> DataFrame:
        low = col("lows.signature")
        high = col("highs.signature")
        diff_bits = low.bitwiseXOR(high)
        first_mask = coalesce(
            *(when(diff_bits.bitwiseAND(mask) == 0, mask) for mask in masks)
        )
        is_near = (low < high) & (bit_count(diff_bits) <= max_distance)
        keys_match = (bucket_key("lows.") == bucket_key("highs.")) & same_tile
        condition = keys_match & is_near & (first_mask == col("lows.mask"))
        pairs = lows.alias("lows").join(highs.alias("highs"), condition)
        return pairs.select(low.alias("low"), high.alias("high"))

    def explode_masks(rows: DataFrame) -> DataFrame:
        return rows.select("signature", explode(array(*masks)).alias("mask"))

    sampled = signatures.filter(pmod(F.hash("signature"), SIZE_ESTIMATE_STRIDE) == 0)
    num_tiles = ceil(count("*") * SIZE_ESTIMATE_STRIDE / signatures_per_tile).alias(
        "tiles"
    )
    sizes = explode_masks(sampled).groupBy(bucket_key().alias("bucket")).agg(num_tiles)
    hot_buckets = stored(
        sizes.filter("tiles > 1").orderBy(desc("tiles")).limit(MAX_HOT_KEYS)
    )
    entries = explode_masks(signatures)
    if hot_buckets.isEmpty():
        return join_pairs(entries, entries, lit(True))
    in_hot_bucket = bucket_key() == col("bucket")
    cold_entries = entries.join(broadcast(hot_buckets), in_hot_bucket, "left_anti")
    hot_entries = entries.join(broadcast(hot_buckets), in_hot_bucket)
    salted = hot_entries.withColumn("tile", pmod(xxhash64("signature"), "tiles"))
    replicated = hot_entries.withColumn("tile", explode(expr("sequence(0, tiles - 1)")))
    hot_pairs = join_pairs(salted, replicated, expr("lows.tile = highs.tile"))
    return join_pairs(cold_entries, cold_entries, lit(True)).unionByName(hot_pairs)
