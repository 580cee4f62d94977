"""Approximate aggregations using sketches, whose size does not grow with the row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    xxhash64,
)

from railclock.operators.delays import DELAY

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# A KLL sketch of this size has a rank error below 0.4%, with 99% confidence.
QUANTILE_SKETCH_SIZE = 800
# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def compute_delay_percentiles(
    fact: DataFrame,
    group_keys: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute the exact count and approximate percentiles of each group's delays."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(DELAY, quantiles, PERCENTILE_ACCURACY).cast(
        "array<double>"
    )
    percentile_cols = (
        estimates[i].alias(f"p{percentile}_seconds")
        for i, percentile in enumerate(percentiles)
    )
    grouped = fact.dropna(subset=DELAY).groupBy(*group_keys)
    return grouped.agg(count("*").alias("prediction_count"), *percentile_cols)


def build_delay_sketches(fact: DataFrame) -> DataFrame:
    """Build a count and a mergeable quantile sketch of delays per stop, route and service date."""
    grouped = fact.dropna(subset=DELAY).groupBy(
        "stop_id", "route_id", "realtime_trip_start_date"
    )
    return grouped.agg(
        count("*").alias("prediction_count"),
        kll_sketch_agg_bigint(DELAY, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )


def median_from_sketches(sketches: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Roll up :func:`build_delay_sketches` to an exact count and approximate median per group."""
    merged = kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    return sketches.groupBy(*group_keys).agg(
        F.sum("prediction_count").alias("prediction_count"),
        kll_sketch_get_quantile_bigint(merged, lit(0.5))
        .cast("double")
        .alias("median_seconds"),
    )


def estimate_stop_coverage(history: DataFrame) -> DataFrame:
    """Count raw history rows and estimate the number of distinct trips and snapshots per stop."""

    def approx_distinct_count(*columns: str) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(xxhash64(*columns), DISTINCT_SKETCH_BITS)
        )

    return history.groupBy("stop_id").agg(
        count("*").alias("update_rows"),
        approx_distinct_count("trip_id", "start_date").alias("trip_estimate"),
        approx_distinct_count("feed_id", "feed_generated_at_epoch").alias(
            "snapshot_estimate"
        ),
    )
