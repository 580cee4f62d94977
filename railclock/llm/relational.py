"""Materialization, join and row-numbering helpers for data with skewed keys."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from railclock.operators.components import find_component_roots
from railclock.session import session_settings
from railclock.storage.scratch import materialize, create_scratch_folder, scratch_scope

HOT_KEY_ROW_THRESHOLD = 200
MAX_HOT_KEYS = 10_000
SIEVE_WORDS = 1 << 20

# Once rows are written to shared storage, their upstream shuffle files are never read again.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint folder so they survive executor loss."""
    with session_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return materialize(rows)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables it created."""
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope(), session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        rows = build()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_in_passes(
    spark: SparkSession, passes: Iterator[DataFrame]
) -> DataFrame:
    """Materialize one or more passes, freeing each one's shuffle files before the next starts.

    Intermediate tables created by the iterator are deleted after the last pass.
    """
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope(), session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        for rows in passes:
            rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def skew_aware_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    uses: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` many-to-one to ``lookup``, whose ``uses`` column holds each key's row count.

    Up to ``MAX_HOT_KEYS`` of the most frequent keys are resolved by a broadcast join. Their rows
    still go through the join for the remaining keys, salted by ``spread_by`` to avoid skew.
    """
    payload = struct(*(name for name in lookup.columns if name != key))
    hot_keys = (
        lookup.filter(col(uses) > HOT_KEY_ROW_THRESHOLD)
        .orderBy(desc(uses))
        .limit(MAX_HOT_KEYS)
    )
    hot_lookup = broadcast(hot_keys.select(key, payload.alias("hot_entry")))
    salt = when(col("hot_entry").isNotNull(), F.hash(spread_by, spark_partition_id()))
    salted = rows.join(hot_lookup, key, "left").withColumn("salt", salt)
    full_lookup = lookup.select(
        col(key).alias("other_key"), payload.alias("other_entry")
    )
    # A null salt leaves the key's hash unchanged.
    condition = (xxhash64(key, "salt") == xxhash64("other_key")) & (
        col(key) == col("other_key")
    )
    matched_entry = coalesce("hot_entry", "other_entry").alias("entry")
    joined = salted.join(full_lookup, condition, "left").select(
        *rows.columns, matched_entry
    )
    if how == "inner":
        joined = joined.filter(col("entry").isNotNull())
    return joined.select(*rows.columns, "entry.*")


def bloom_filtered_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join to ``lookup``, using a Bloom filter to shuffle fewer unmatched wide ``rows``."""
    return apply_bloom_filter(rows, lookup, key).join(lookup, key)


def apply_bloom_filter(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep the ``rows`` whose key is in ``lookup``, plus false positives, without shuffling them.

    The Bloom filter has a fixed size, so it can always be broadcast. Its false positive rate
    grows with the number of keys in ``lookup``.
    """
    word_index = pmod(xxhash64(key), SIEVE_WORDS).alias("sieve_word")
    mask_sql = " | ".join(
        f"shiftleft(1L, hash({key}) >> {shift} & 63)" for shift in (0, 6, 12)
    )
    bloom_filter = lookup.groupBy(word_index).agg(
        expr(f"bit_or({mask_sql}) AS sieve_bits")
    )
    candidates = rows.select("*", word_index).join(
        broadcast(bloom_filter), "sieve_word"
    )
    return candidates.filter(f"({mask_sql}) & ~sieve_bits = 0").select(rows.columns)


def add_row_index_by_block(
    rows: DataFrame,
    name: str,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a zero-based row index within each group, ordered by ``block`` and then ``order_by``.

    Tasks sort one block at a time. Only a group's block counts are shuffled to a single task.
    """
    block_key = struct(*partition_by, "block").alias("group_block")
    running_total = F.sum("count").over(
        Window.partitionBy(*partition_by).orderBy("block")
    )
    block_sizes = rows.groupBy(*partition_by, "block").count()
    offsets = block_sizes.select(
        block_key, (running_total - col("count")).alias("block_start")
    )
    block_row_number = row_number().over(
        Window.partitionBy("group_block").orderBy(*order_by)
    )
    row_index = (col("block_start") + block_row_number - 1).alias(name)
    joined = rows.select("*", block_key).join(offsets, "group_block")
    return joined.select(*rows.drop("block").columns, row_index)


def add_row_index(
    rows: DataFrame,
    name: str,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``row_number() - 1``, scaling to groups of any size even with ties in ``order_by``."""
    with_partition_id = rows.withColumn("block", spark_partition_id())
    range_partitioned = with_partition_id.repartitionByRange(
        *partition_by, *order_by, "block"
    )
    blocks = stored(range_partitioned.withColumn("block", spark_partition_id()))
    return add_row_index_by_block(blocks, name, partition_by, order_by)


def merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel each row's ``component`` with the smallest id reachable through ``edges``.

    Each edge connects two components, ``left`` and ``right``.
    """
    larger = greatest("left", "right")
    smaller = least("left", "right")
    directed_edges = edges.filter("left != right").select(
        larger.alias("child"), smaller.alias("parent")
    )
    roots = find_component_roots(directed_edges).withColumnRenamed("child", "component")
    joined = nodes.join(roots, "component", "left")
    return joined.withColumn("component", coalesce("parent", "component")).drop(
        "parent"
    )
