"""Keyed upsert of one DataFrame into another."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count, explode, expr, lit, when

from railclock.operators.sizing import repartition_by_key

MERGE_ACTION = "merge_action"
REFUSED = "refused"


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Nulls are treated as equal."""
    keys_df, grouping_key = repartition_by_key(df.select(*key), key, df.count())
    key_counts = keys_df.groupBy(*grouping_key).agg(count("*").alias("row_count"))
    return key_counts.filter("row_count > 1").select(*key, "row_count")


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    pre_aggregate: bool = False,
) -> DataFrame:
    """Upsert and return all rows with a ``merge_action``: ``inserted``, ``updated`` or ``kept``.

    A source row updates every target row with its key, without deduplicating them. Source rows
    with duplicate keys are not applied and are returned as ``refused``. Both sides share one
    shuffle. With ``pre_aggregate``, identical rows are counted map-side and shuffled as one row.
    """
    columns = source.columns
    df = target.select(columns).withColumn("is_new", lit(False))
    df = df.unionByName(source.withColumn("is_new", lit(True)))
    df = (
        df.groupBy(df.columns).count()
        if pre_aggregate
        else df.withColumn("count", lit(1))
    )
    df, grouping_key = repartition_by_key(df, key)
    is_new = col("is_new")
    key_window = Window.partitionBy(*grouping_key)
    source_count = F.sum(when(is_new, col("count")).otherwise(0)).over(key_window)
    target_count = F.sum(when(is_new, 0).otherwise(col("count"))).over(key_window)
    action = expr(f"""
        CASE
            WHEN NOT is_new THEN 'kept'
            WHEN new_rows > 1 THEN '{REFUSED}'
            ELSE if(old_rows > 0, 'updated', 'inserted')
        END
    """)
    output_count = expr(
        "int(if(new_rows = 1, if(is_new, greatest(old_rows, 1), 0), count))"
    )
    return (
        df.withColumns({"new_rows": source_count, "old_rows": target_count})
        .select(
            *columns,
            action.alias(MERGE_ACTION),
            explode(array_repeat(lit(True), output_count)),
        )
        .select(*columns, MERGE_ACTION)
    )
