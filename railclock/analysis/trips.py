"""Trip delay profiles and stop headways, computed from the latest predictions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from railclock.functions.times import seconds_between
from railclock.operators.delays import DELAY, TRIP_KEY
from railclock.operators.histograms import (
    count_where,
    build_histogram,
    summarize_histogram,
)
from railclock.settings import TOLERANCE_SECONDS

CALL_ORDER = ("scheduled_arrival_utc", "stop_id")


def build_trip_delay_profiles(
    latest: DataFrame, tolerance: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Return each trip's first, maximum and last delay, and the first stop where it was late."""
    call = struct(*CALL_ORDER, "route_id", DELAY)
    first_call = F.min(call)
    last_call = F.max(call)
    max_delay = F.max(DELAY)
    return latest.groupBy(*TRIP_KEY).agg(
        first_call["route_id"].alias("route_id"),
        count("*").alias("stop_count"),
        first_call[DELAY].alias("first_delay_seconds"),
        last_call[DELAY].alias("last_delay_seconds"),
        max_delay.alias("max_delay_seconds"),
        F.min(when(col(DELAY) > tolerance, call))["stop_id"].alias(
            "first_late_stop_id"
        ),
        ((max_delay > tolerance) & (last_call[DELAY] <= tolerance)).alias("recovered"),
    )


def compute_segment_delay_changes(latest: DataFrame) -> DataFrame:
    """Summarize the change in delay between consecutive stops. Negative means time recovered.

    A trip has one row per stop, so window partitions are bounded by the network's stop count.
    """
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy(*CALL_ORDER)
    traversals = latest.select(
        "route_id",
        lag("stop_id").over(trip_window).alias("from_stop_id"),
        col("stop_id").alias("to_stop_id"),
        (col(DELAY) - lag(DELAY).over(trip_window)).alias("gain"),
    ).dropna(subset="gain")
    segment_keys = ["route_id", "from_stop_id", "to_stop_id"]
    return summarize_histogram(
        build_histogram(traversals, segment_keys, "gain"), segment_keys, "gain"
    ).selectExpr(
        *segment_keys,
        "count AS traversals",
        "bigint(total) AS total_gain_seconds",
        "bigint(total) / count AS mean_gain_seconds",
        "median AS median_gain_seconds",
    )


def unpivot_arrival_times(calls: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot each stop call into a scheduled and a predicted ``arrival``, labelled by ``clock``."""
    renamed = calls.withColumnsRenamed(
        {"scheduled_arrival_utc": "scheduled", "predicted_arrival_time": "predicted"}
    )
    return renamed.unpivot(
        list(id_cols), ["scheduled", "predicted"], "clock", "arrival"
    )


def stop_headways(latest: DataFrame) -> DataFrame:
    """Compute headways and mean passenger wait time per route, stop and service date.

    The expected wait for a passenger arriving at random is sum(headway^2) / (2 * sum(headway)).
    Trains due in the same second are pre-aggregated, so a window partition holds at most one
    row per arrival type and second of the service day.
    """
    group_keys = ["route_id", "stop_id", "realtime_trip_start_date"]
    window = Window.partitionBy(*group_keys).orderBy("clock", "arrival")
    is_same_type = col("clock") == lag("clock").over(window)
    headways = build_histogram(
        unpivot_arrival_times(latest, *group_keys), [*group_keys, "clock"], "arrival"
    ).withColumn(
        "gap",
        when(is_same_type, seconds_between(lag("arrival").over(window), "arrival")),
    )

    def headway(arrival_type: str) -> Column:
        return when(col("clock") == arrival_type, coalesce("gap", lit(0)))

    def expected_wait(arrival_type: str) -> Column:
        return try_divide(
            F.sum(F.pow(headway(arrival_type), 2)), F.sum(headway(arrival_type)) * 2
        )

    train_count = count_where("clock = 'predicted'")
    return (
        headways.groupBy(*group_keys)
        .agg(
            train_count.alias("trains"),
            try_divide(F.sum(headway("predicted")), train_count - 1).alias(
                "mean_headway_seconds"
            ),
            F.max(headway("predicted")).alias("max_headway_seconds"),
            expected_wait("predicted").alias("predicted_wait_seconds"),
            expected_wait("scheduled").alias("scheduled_wait_seconds"),
        )
        .filter("trains > 1")
    )
