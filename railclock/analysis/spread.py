"""Delay propagation between adjacent stops and between consecutive trains."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    floor,
    format_string,
    lag,
    lit,
    sequence,
    struct,
    substr,
    substring,
    unix_seconds,
)

from railclock.operators.components import with_components
from railclock.operators.delays import DELAY, TRIP_KEY, with_previous_call
from railclock.operators.summaries import ARRIVAL_DATE, ARRIVAL_HOUR
from railclock.settings import TOLERANCE_SECONDS
from railclock.storage.scratch import materialize

MAX_FOLLOWING_GAP_SECONDS = 300

# Graph node keys are a fixed-width prefix plus an id, so they sort by prefix and then by id.
DATE_WIDTH = len("2000-01-01")
DATE_HOUR_WIDTH = len("2000-01-01 00")


def get_adjacent_stop_pairs(stop_times: DataFrame) -> DataFrame:
    """Return the distinct (``stop_id``, ``next_stop_id``) pairs across all trips."""
    calls = stop_times.select("trip_id", "stop_sequence", "stop_id").dropna().distinct()
    pairs = with_previous_call(calls, "stop_id", "stop_id").filter(
        "previous != stop_id"
    )
    return pairs.selectExpr("previous AS stop_id", "stop_id AS next_stop_id").distinct()


def find_hotspot_clusters(
    stop_summary: DataFrame, stop_times: DataFrame, tolerance: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Find connected components of adjacent stops with median delay above tolerance, per hour."""
    hour_keys = [ARRIVAL_DATE, ARRIVAL_HOUR]
    date_hour = format_string("%s %02d", col(ARRIVAL_DATE).cast("string"), ARRIVAL_HOUR)
    late_stops = materialize(
        stop_summary.filter(col("median_predicted_delay_seconds") > tolerance)
        .select(*hour_keys, "stop_id", date_hour.alias("locality"))
        .withColumn("node", concat("locality", "stop_id"))
    )
    edges = (
        late_stops.join(get_adjacent_stop_pairs(stop_times), "stop_id")
        .selectExpr("locality", "node AS left", "locality || next_stop_id AS right")
        .join(late_stops.selectExpr("node AS right"), "right", "left_semi")
    )
    return with_components(late_stops, edges).select(
        *hour_keys,
        "stop_id",
        substr("component", lit(DATE_HOUR_WIDTH + 1)).alias("cluster_stop_id"),
        col("component_size").alias("cluster_size"),
    )


def find_knock_on_delay_groups(
    latest: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
    max_gap_seconds: int = MAX_FOLLOWING_GAP_SECONDS,
) -> DataFrame:
    """Group late trips that arrive consecutively at a stop, at most ``max_gap_seconds`` apart."""
    calls = materialize(
        latest.select(
            *TRIP_KEY,
            "stop_id",
            expr("string(realtime_trip_start_date) || realtime_trip_id").alias("node"),
            unix_seconds("predicted_arrival_time").alias("arrival"),
            (col(DELAY) > tolerance).alias("late"),
        )
    )
    late_trips = calls.filter("late").select(*TRIP_KEY, "node").distinct()
    return with_components(
        late_trips, _build_consecutive_delay_edges(calls, max_gap_seconds)
    ).select(
        *TRIP_KEY,
        substring("component", 1, DATE_WIDTH).cast("date").alias("group_start_date"),
        substr("component", lit(DATE_WIDTH + 1)).alias("group_trip_id"),
        col("component_size").alias("group_size"),
    )


def _build_consecutive_delay_edges(calls: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Build edges between consecutive late arrivals at a stop, at most ``max_gap_seconds`` apart.

    The window is partitioned into short time buckets to limit skew at busy stops. Rows near the
    end of a bucket are replicated into the next, so its first row can look up its predecessor.
    """
    bucket_seconds = 3 * max(max_gap_seconds, 1)
    arrival = col("arrival")
    arrival_bucket = floor(arrival / bucket_seconds)
    buckets = sequence(
        arrival_bucket, floor((arrival + max_gap_seconds) / bucket_seconds)
    )
    window = Window.partitionBy("stop_id", "slot").orderBy("arrival", "node")
    return (
        calls.withColumn("slot", explode(buckets))
        .withColumn("ahead", lag(struct("node", "arrival", "late")).over(window))
        .filter("late AND ahead.late")
        .filter(
            (col("slot") == arrival_bucket)
            & (arrival - col("ahead.arrival") <= max_gap_seconds)
        )
        .selectExpr(
            "realtime_trip_start_date AS locality",
            "ahead.node AS left",
            "node AS right",
        )
    )
