"""Exact statistics from histograms of whole-second values.

Rows are first counted per group and value, which uses map-side aggregation. After that, a
group's size depends on its number of distinct values rather than its input row count, and
no aggregate has to buffer those values in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, nvl2

FREQUENCY = "frequency"


def build_histogram(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Count the ``frequency`` of each value per group.

    An existing frequency column is summed instead, so histograms can be rolled up.
    """
    frequency = F.sum(FREQUENCY) if FREQUENCY in df.columns else count("*")
    return df.groupBy(*keys, value_column).agg(frequency.alias(FREQUENCY))


def summarize_histogram(
    histogram: DataFrame, keys: Sequence[str], value_column: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the ``count``, ``total`` and exact ``median`` of each group's non-null values.

    A value may appear more than once per group in ``histogram``. ``extra_aggs`` are
    additional aggregate expressions to evaluate per group.
    """
    non_null_frequency = nvl2(value_column, FREQUENCY, lit(0))
    ordered_window = Window.partitionBy(*keys).orderBy(value_column)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint_offset = F.sum(non_null_frequency).over(running_window) * 2 - F.sum(
        non_null_frequency
    ).over(full_window)
    lower_median = f"min({value_column}) FILTER (WHERE past_half >= 0)"
    upper_median = f"min({value_column}) FILTER (WHERE past_half > 0)"
    return (
        histogram.withColumn("past_half", midpoint_offset)
        .groupBy(*keys)
        .agg(
            F.sum(non_null_frequency).alias("count"),
            expr(f"sum(CAST({value_column} AS decimal(14, 0)) * {FREQUENCY}) AS total"),
            expr(f"({lower_median} + {upper_median}) / 2 AS median"),
            *extra_aggs,
        )
    )


def count_where(condition: str) -> Column:
    """Sum the frequencies of the histogram bins that satisfy a SQL condition."""
    return expr(f"sum(if({condition}, {FREQUENCY}, 0))")
