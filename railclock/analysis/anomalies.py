"""Detect sustained delay episodes and outlier predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from railclock.functions.times import SECONDS_PER_HOUR, epoch_hour
from railclock.operators.delays import CALL_KEY, DELAY
from railclock.operators.histograms import build_histogram, summarize_histogram
from railclock.operators.summaries import ARRIVAL_HOUR_START
from railclock.settings import TOLERANCE_SECONDS
from railclock.storage.scratch import materialize

MEDIAN_DELAY_COLUMN = "median_predicted_delay_seconds"


def find_delay_episodes(
    route_summary: DataFrame, tolerance: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Find each route's runs of consecutive hours whose median delay exceeds the tolerance."""
    hour_start = unix_seconds(ARRIVAL_HOUR_START)
    row_number = F.row_number().over(
        Window.partitionBy("route_id").orderBy(ARRIVAL_HOUR_START)
    )
    return (
        route_summary.filter(col(MEDIAN_DELAY_COLUMN) > tolerance)
        .withColumn(
            "episode", hour_start - row_number.cast("bigint") * SECONDS_PER_HOUR
        )
        .groupBy("route_id", "episode")
        .agg(
            F.min(ARRIVAL_HOUR_START).alias("episode_start"),
            timestamp_seconds(F.max(hour_start) + SECONDS_PER_HOUR).alias(
                "episode_end"
            ),
            count("*").alias("late_hours"),
            F.sum("prediction_count").alias("prediction_count"),
            F.max(MEDIAN_DELAY_COLUMN).alias("peak_median_seconds"),
        )
        .drop("episode")
    )


def find_delay_outliers(
    fact: DataFrame, mad_multiplier: int = 10, min_mad: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Return fact rows more than ``mad_multiplier`` MADs from their group's median delay.

    Rows are grouped by route and scheduled arrival hour. ``min_mad`` is a floor on the median
    absolute deviation (MAD), so small differences are not flagged in near-constant groups.
    Outlier values are computed from a histogram, and only those are joined back to the fact table.
    """
    group_keys = ["route_id", "hour"]
    delays = fact.dropna(subset=DELAY).withColumn(
        "hour", epoch_hour("scheduled_arrival_utc")
    )
    histogram = materialize(build_histogram(delays, group_keys, DELAY))
    medians = summarize_histogram(histogram, group_keys, DELAY).selectExpr(
        *group_keys, "median AS median_seconds"
    )
    deviations = histogram.join(medians, group_keys).withColumn(
        "deviation", F.abs(col(DELAY) - col("median_seconds"))
    )
    mads = summarize_histogram(deviations, group_keys, "deviation").selectExpr(
        *group_keys, "median AS spread_seconds"
    )
    threshold = greatest("spread_seconds", lit(min_mad)) * mad_multiplier
    outliers = materialize(
        deviations.join(mads, group_keys).filter(col("deviation") > threshold)
    )
    return delays.join(outliers, [*group_keys, DELAY]).select(
        *CALL_KEY,
        "route_id",
        "ingested_at_utc",
        DELAY,
        "median_seconds",
        "spread_seconds"
    )
