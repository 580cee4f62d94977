"""Weighted mixing of sources using thresholds on a hash of the document id.

A source's target consists of a number of full passes plus a remainder. The remainder is filled
with the documents that have the smallest hashes. Its threshold comes from a histogram of sizes by
hash bucket, and only the bucket containing it is refined, so documents are never sorted.
Thresholds for several budgets are computed together, and the mixes are nested: a larger budget
selects a superset of a smaller one. Only built-in Spark functions are used.

A null source is treated like any other. A source without a positive weight is not sampled. A null
text has size 0. Rows with the same id, or a null id, are selected or dropped together, and
duplicate rows all count. Empty input returns an empty plan and an empty mix.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from railclock.llm.columns import words
from railclock.llm.relational import (
    skew_aware_lookup_join,
    add_row_index,
    stored,
    materialize_with_cleanup,
)

HASH_BITS = 60
BUCKET_BITS = 12


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` in words, so the texts are read only once."""
    return stored(
        docs.select("doc_id", "source", size(words("text")).cast("long").alias("size"))
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    sources = docs.select("source").distinct()
    ranked = add_row_index(sources, "rank", [], [asc_nulls_last("source")])
    weight_index = (col("rank") % len(weights)).cast("int")
    return ranked.select(
        "source", get(lit(list(weights)), weight_index).alias("weight")
    )


def plan_mixes(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_passes: int,
    seed: int = 0,
) -> DataFrame:
    """Return one row per source and ``budget``, with its ``target`` size and sampling rule.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` in any unit. ``weights`` has ``source`` and
    ``weight``; weights for the same source are summed. A budget is a multiple of the total size.
    It is allocated by weight, with each source capped at ``max_passes`` passes and the excess
    redistributed to the others by weight. Each source's sample is as close to its target as a
    threshold allows, so the error is at most half a document.
    """

    def build_plan() -> DataFrame:
        targets = _compute_targets(
            _join_source_weights(sizes, weights), budgets, max_passes
        )
        rounded_targets = targets.withColumn("wanted", F.round("target").cast("long"))
        quotas = rounded_targets.withColumns(
            {
                "passes": expr("wanted div greatest(source_size, 1)").cast("int"),
                "remainder": expr("wanted % greatest(source_size, 1)"),
            }
        )
        hashed = sizes.select(_source_key(), _hash(lit(seed)).alias("hash"), "size")
        thresholds = _compute_hash_thresholds(
            hashed.filter("size > 0"), quotas.filter("remainder > 0")
        )
        return quotas.join(thresholds, ["source_key", "budget"], "left").select(
            "source_key.source",
            *("budget", "documents", "source_size", "target", "passes"),
            coalesce("threshold", lit(0)).alias("threshold"),
            lit(seed).alias("seed"),
        )

    return materialize_with_cleanup(sizes.sparkSession, build_plan)


def compute_copy_counts(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Return each row as a ``record`` struct with its ``copies``, ``source_size`` and ``target``.

    Only ``doc_id`` and ``source`` are used, so ``docs`` may hold sizes or full documents.
    """
    rules = (
        plan.filter(col("budget") == budget).select(_source_key(), "*").drop("source")
    )
    rows = docs.select(struct("*").alias("record"), _source_key(), "doc_id")
    copies = col("passes") + (_hash(col("seed")) < col("threshold")).cast("int")
    with_rules = skew_aware_lookup_join(
        rows, rules, "source_key", uses="documents", spread_by="doc_id"
    )
    return with_rules.select("record", "source_size", "target", copies.alias("copies"))


def sample_documents(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Return the documents in a planned mix with all their columns, one row per sampled copy."""
    repeats = explode(array_repeat(lit(0), "copies"))
    return (
        compute_copy_counts(docs, plan, budget)
        .select("record", repeats)
        .select("record.*")
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("source_key")


def _hash(seed: Column) -> Column:
    return shiftrightunsigned(
        xxhash64(seed, col("doc_id").cast("long")), 64 - HASH_BITS
    )


def _join_source_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    totals = sizes.groupBy(_source_key()).agg(
        count("*").alias("documents"),
        coalesce(F.sum("size"), lit(0)).alias("source_size"),
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    joined = totals.join(source_weights, "source_key", "left")
    return stored(joined.withColumn("weight", greatest("weight", lit(0.0))))


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], max_passes: int
) -> DataFrame:
    size_cap = (col("source_size") * max_passes).cast("double")
    levels = [
        struct(
            lit(float(budget)).alias("budget"),
            lit(
                _solve_size_per_weight(sources.withColumn("ceiling", size_cap), budget)
            ).alias("level"),
        )
        for budget in sorted(set(budgets))
    ]
    allocation = when(col("weight") > 0, col("weight") * col("level")).otherwise(0.0)
    with_levels = sources.select("*", inline(array(*levels)))
    return with_levels.withColumn("target", least(size_cap, allocation))


def _solve_size_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the size per unit of weight for the sources below their ``ceiling``.

    Uses water-filling: each iteration raises the level by redistributing capped sources' excess.
    """
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = (col("weight") > 0) & (col("ceiling") <= col("weight") * level)
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("ceiling")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        if capped_count == prev_capped_count:
            return level
        level = max(level, (budget * total_size - capped_size) / uncapped_weight)
        prev_capped_count = capped_count


def _compute_hash_thresholds(hashed: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find, per source and budget, the hash threshold with cumulative size closest to ``remainder``."""
    boundaries = quotas.select(
        "source_key", "budget", "remainder", lit(0).alias("bucket")
    )
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        hashed = hashed.withColumn("bucket", shiftright("hash", shift))
        boundaries = stored(_refine_boundaries(boundaries, hashed))
        if boundaries.filter("lowest < highest").isEmpty():
            break
        hashed = stored(hashed.join(boundaries, ["source_key", "bucket"], "left_semi"))
    include_boundary = (2 * col("remainder") >= col("size")).cast("int")
    threshold = (col("lowest") + include_boundary).alias("threshold")
    return boundaries.select("source_key", "budget", threshold)


def _refine_boundaries(boundaries: DataFrame, hashed: DataFrame) -> DataFrame:
    """Narrow each boundary to the sub-bucket where cumulative size first exceeds the remainder."""
    histogram = hashed.groupBy("source_key", "bucket").agg(
        F.sum("size").alias("size"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source_key", "coarse").orderBy("bucket")
    )
    parent_buckets = boundaries.selectExpr(
        "source_key", "budget", "remainder", "bucket AS coarse"
    )
    return (
        histogram.withColumn("coarse", shiftright("bucket", BUCKET_BITS))
        .withColumn("below", cumulative_size - col("size"))
        .join(parent_buckets, ["source_key", "coarse"])
        .withColumn("remainder", col("remainder") - col("below"))
        .filter("remainder >= 0 AND remainder < size")
        .select(
            "source_key", "budget", "remainder", "bucket", "size", "lowest", "highest"
        )
    )
