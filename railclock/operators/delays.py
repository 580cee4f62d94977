"""Build the delay fact table by comparing predicted and scheduled arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from railclock.frames import union_all
from railclock.functions.times import (
    seconds_between,
    service_time_to_timestamp,
    parse_service_seconds,
)
from railclock.operators.skew import build_join_branches, salted_join, with_lag
from railclock.settings import LOCAL_ZONE

DELAY = "predicted_delay_seconds"
TRIP_KEY = ("realtime_trip_id", "realtime_trip_start_date")
CALL_KEY = (*TRIP_KEY, "stop_id")
FACT_KEY = ("realtime_trip_id", "stop_id", "ingested_at_utc")

COMPARISON_COLUMNS = {
    "realtime_trip_id": "string",
    "static_trip_id": "string",
    "realtime_trip_start_date": "date",
    "stop_id": "string",
    "route_id": "string",
    "ingested_at_utc": "timestamp",
    "predicted_arrival_time": "timestamp",
    "scheduled_arrival_utc": "timestamp",
}
FACT_COLUMNS = {**COMPARISON_COLUMNS, DELAY: "bigint"}

# Sentinel for null dates. No valid service date is in year 0, so it never matches in a join.
NO_DATE = "DATE '0000-01-01'"

STOP_SEQUENCES_PER_BLOCK = 10_000


def expand_scheduled_calls(
    dated_trips: DataFrame, stop_times: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Expand each ``trip_id`` and ``service_date`` row to one row per scheduled call (stop time).

    Adds ``stop_id``, ``stop_sequence``, the ``arrival_time`` string and its timestamp,
    ``scheduled_arrival_utc``, which is null if the string cannot be parsed.
    """
    calls = stop_times.select(
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_time",
        parse_service_seconds("arrival_time").alias("arrival_seconds"),
    )
    arrival_ts = service_time_to_timestamp("service_date", "arrival_seconds", zone)
    dated_calls = dated_trips.join(calls, "trip_id")
    return dated_calls.withColumn("scheduled_arrival_utc", arrival_ts).drop(
        "arrival_seconds"
    )


def with_previous_call(calls: DataFrame, column: str, *tie_breakers: str) -> DataFrame:
    """Add ``previous``, the value of ``column`` at the timetable trip's preceding call."""
    block = expr(f"stop_sequence div {STOP_SEQUENCES_PER_BLOCK}")
    return with_lag(calls, "trip_id", ["stop_sequence", *tie_breakers], block, column)


def get_matched_calls(
    matches: DataFrame, stop_times: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the scheduled calls of each matched realtime trip, keeping the match columns."""
    dated_trips = matches.withColumns(
        {
            "trip_id": col("static_trip_id"),
            "service_date": col("realtime_trip_start_date"),
        }
    )
    return expand_scheduled_calls(dated_trips, stop_times, zone).select(
        *matches.columns, "stop_id", "scheduled_arrival_utc"
    )


def as_predictions(updates: DataFrame) -> DataFrame:
    """Select the prediction columns from staged updates, renamed to match the fact schema."""
    return updates.selectExpr(
        "trip_id AS realtime_trip_id",
        "start_date AS realtime_trip_start_date",
        "stop_id",
        "route_id",
        "ingested_at_utc",
        "arrival_time AS predicted_arrival_time",
    )


def join_updates_to_matches(
    matches: DataFrame, updates: DataFrame, hot_trips: DataFrame | None = None
) -> DataFrame:
    """Join each prediction to every timetable trip matched to its trip, regardless of stop."""
    matched = matches.dropna(subset="static_trip_id").drop("match_status")
    return salted_join(
        as_predictions(updates).drop("route_id"), matched, TRIP_KEY, hot_trips
    )


def prediction_comparisons(
    matches: DataFrame,
    updates: DataFrame,
    stop_times: DataFrame,
    zone: str = LOCAL_ZONE,
    own_route_only: bool = False,
    hot_trips: DataFrame | None = None,
) -> DataFrame:
    """Join each predicted arrival to the scheduled arrival for the same trip and stop.

    Updates for unmatched trips or unscheduled stops are dropped; a trip that visits a stop
    twice yields two rows. The timetable side is joined and timestamped first, so the history,
    by far the largest input, needs only one join on a high-cardinality key. Pass trips with
    a large share of the updates as ``hot_trips`` to salt them. Extra columns in ``matches``
    are passed through, which avoids joining them back onto the result.

    By default, if a trip is reported under two routes, all its updates join to the matches
    of both. With ``own_route_only``, ``route_id`` is part of the join key, so each update is
    independent of the others, as streaming requires.
    """
    branches = build_comparison_branches(
        matches, updates, stop_times, zone, own_route_only, hot_trips
    )
    return union_all(branches)


def build_comparison_branches(
    matches: DataFrame,
    updates: DataFrame,
    stop_times: DataFrame,
    zone: str = LOCAL_ZONE,
    own_route_only: bool = False,
    hot_trips: DataFrame | None = None,
) -> list[DataFrame]:
    """Build :func:`prediction_comparisons` as separate branches for regular and hot trips."""
    join_key = (*CALL_KEY, "route_id") if own_route_only else CALL_KEY
    predictions = as_predictions(updates).select(
        *join_key, "ingested_at_utc", "predicted_arrival_time"
    )
    hot_keys = None if hot_trips is None else _fill_null_dates(hot_trips)
    calls = get_matched_calls(matches, stop_times, zone)
    extra_columns = matches.drop(
        *COMPARISON_COLUMNS, "service_id", "match_status"
    ).columns
    branches = build_join_branches(
        _fill_null_dates(predictions), calls, join_key, hot_keys
    )
    return [branch.select(*COMPARISON_COLUMNS, *extra_columns) for branch in branches]


def estimate_join_sizes(trip_sizes: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate ``joined_rows`` per trip and date as update count times match count.

    Unmatched trips count as one match: their updates produce no rows but are still shuffled.
    """
    updates = trip_sizes.select("trip_id", "start_date", "update_rows").toDF(
        *TRIP_KEY, "updates"
    )
    matched = matches.select(*TRIP_KEY, "static_trip_id")
    by_trip = updates.unionByName(matched, allowMissingColumns=True).groupBy(*TRIP_KEY)
    return by_trip.agg(
        expr("sum(updates) * greatest(count(static_trip_id), 1) AS joined_rows")
    )


def with_delay(comparisons: DataFrame) -> DataFrame:
    """Add predicted minus scheduled arrival in seconds. Positive means late; outliers are kept."""
    delay = seconds_between("scheduled_arrival_utc", "predicted_arrival_time")
    return comparisons.withColumn(DELAY, delay)


def _fill_null_dates(df: DataFrame) -> DataFrame:
    """Fill null dates so Spark adds no join key null filter, which would parse each date twice."""
    date_column = "realtime_trip_start_date"
    return df.withColumn(date_column, coalesce(date_column, expr(NO_DATE)))
