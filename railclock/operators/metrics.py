"""The six standard delay metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from railclock.functions.numbers import rounded_percent, rounded_ratio
from railclock.operators.delays import DELAY
from railclock.operators.histograms import (
    count_where,
    build_histogram,
    summarize_histogram,
)
from railclock.settings import TOLERANCE_SECONDS

METRIC_COLUMNS = {
    "prediction_count": "bigint",
    "avg_predicted_delay_seconds": "decimal(37,2)",
    "median_predicted_delay_seconds": "decimal(22,2)",
    "pct_predicted_late": "decimal(23,2)",
    "pct_predicted_early": "decimal(23,2)",
    "pct_roughly_on_time": "decimal(23,2)",
}


def compute_delay_metrics(
    df: DataFrame, keys: Sequence[str], tolerance: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Compute each group's delay count, mean and median, and percent late, early and on time.

    ``df`` holds fact rows or a delay histogram. Null delays are ignored, so an all-null group
    has count 0 and null metrics. All metrics are computed exactly before rounding.
    """
    if tolerance < 0:
        raise ValueError(f"the tolerance must not be negative, got {tolerance}")
    group_stats = summarize_histogram(
        build_histogram(df, keys, DELAY),
        keys,
        DELAY,
        count_where(f"{DELAY} > {tolerance}").alias("late"),
        count_where(f"{DELAY} < {-tolerance}").alias("early"),
    )
    metrics = (
        col("count"),
        rounded_ratio("total", "count"),
        col("median"),
        rounded_percent("late", "count"),
        rounded_percent("early", "count"),
        rounded_percent("count - late - early", "count"),
    )
    typed_metrics = (
        metric.cast(data_type).alias(name)
        for metric, (name, data_type) in zip(
            metrics, METRIC_COLUMNS.items(), strict=True
        )
    )
    return group_stats.select(*keys, *typed_metrics)
