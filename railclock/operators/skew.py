"""Skew-resistant joins and window functions.

Spark's adaptive query execution (AQE) detects skew by shuffle bytes. Rows with a hot key are
similar and compress much better than the rest, so AQE underestimates their skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    struct,
)

from railclock.frames import create_local_dataframe, union_all

ROWS_PER_SALT = 50_000
MAX_SALTS = 10_000
MAX_HOT_KEYS = 1_000


def find_hot_keys(
    sizes: DataFrame, size_column: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame | None:
    """Return keys whose summed ``size_column`` needs multiple ``salts``, or ``None`` if none do.

    Only the largest thousand are returned, so the result can always be broadcast. Any others
    each account for under a thousandth of the rows and are joined unsalted.
    """
    key = sizes.drop(size_column).columns
    large_keys = (
        sizes.groupBy(key)
        .agg(F.sum(size_column).alias(size_column))
        .filter(f"{size_column} > {rows_per_salt}")
    )
    salt_count = f"least(ceil({size_column} / {rows_per_salt}), {MAX_SALTS}) AS salts"
    hot_keys = (
        large_keys.orderBy(desc(size_column))
        .limit(MAX_HOT_KEYS)
        .selectExpr(*key, salt_count)
    )
    rows = hot_keys.collect()
    return (
        create_local_dataframe(sizes.sparkSession, rows, hot_keys.schema)
        if rows
        else None
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], hot_keys: DataFrame | None
) -> DataFrame:
    """Inner join, salting the keys from :func:`find_hot_keys` to distribute them across tasks."""
    return union_all(build_join_branches(df, lookup, on, hot_keys))


def build_join_branches(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], hot_keys: DataFrame | None
) -> list[DataFrame]:
    """Build an unsalted join for regular keys and, if there are hot keys, a salted join for them.

    Downstream operations on the first branch alone can reuse its partitioning. ``hot_keys`` is
    keyed by a subset of the join columns. Matching ``lookup`` rows are replicated once per salt,
    so the result equals a plain join. The salt also hashes the source partition id, which
    distributes exact duplicates and is stable across task retries.
    """
    if hot_keys is None:
        return [df.join(lookup, list(on))]
    key, hot_keys = hot_keys.drop("salts").columns, broadcast(hot_keys)
    salt = pmod(F.hash(spark_partition_id(), *df.drop(*on).columns), "salts")
    salted_df = df.join(hot_keys, key).select(*df.columns, salt.alias("salt"))
    all_salts = explode(expr("sequence(0, salts - 1)"))
    salted_lookup = lookup.join(hot_keys, key).select(
        *lookup.columns, all_salts.alias("salt")
    )
    unsalted_df, unsalted_lookup = (
        side.join(hot_keys, key, "left_anti") for side in (df, lookup)
    )
    return [
        unsalted_df.join(unsalted_lookup, list(on)),
        salted_df.join(salted_lookup, [*on, "salt"]).drop("salt"),
    ]


def with_lag(
    df: DataFrame, key: str, order_by: Sequence[str], block: Column, column: str
) -> DataFrame:
    """Add ``previous``, the preceding row's ``column`` per ``key``, sorted by ``order_by``.

    Equivalent to ``lag``, but sorts each ``block`` separately and carries its last row into the
    next block. ``block`` must be non-decreasing along ``order_by``, which must have no ties.
    """
    block_df = df.withColumns({"block": block, "own": lit(True)})
    last_row = F.max(struct(*dict.fromkeys([*order_by, column])))
    next_block = lead("block").over(Window.partitionBy(key).orderBy("block"))
    boundary_rows = (
        block_df.groupBy(key, "block")
        .agg(last_row.alias("last"))
        .select(key, next_block.alias("block"), "last.*")
        .dropna(subset="block")
    )
    block_window = Window.partitionBy(key, "block").orderBy(*order_by)
    return (
        block_df.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("previous", lag(column).over(block_window))
        .filter("own")
        .drop("block", "own")
    )
