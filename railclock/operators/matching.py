"""Match realtime trips to timetable trips.

A realtime trip id is a suffix of its timetable trip id. Joining with ``endswith`` would
compare every pair of trips per route and day. Instead, a suffix of each timetable id is taken
for each of the few realtime id lengths on that route and day, and used in an equi-join key.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    isnull,
    length,
    right,
    when,
)

from railclock.functions.times import epoch_hour
from railclock.operators.services import get_active_trips

TRIP_COLUMNS = ("trip_id", "start_date", "route_id")


def realtime_trips(updates: DataFrame) -> DataFrame:
    """Return the distinct trips in staged updates. Start times drift, so the key omits them."""
    return trip_sizes(updates).drop("update_rows")


def trip_sizes(updates: DataFrame) -> DataFrame:
    """Count the updates for each realtime trip as ``update_rows``."""
    return updates.groupBy(*TRIP_COLUMNS).agg(expr("count(*) update_rows"))


def compute_trip_spans(updates: DataFrame) -> DataFrame:
    """Compute :func:`trip_sizes` plus each trip's capture span, ``first_hour`` to ``last_hour``."""
    hour = epoch_hour("ingested_at_utc")
    span_aggs = F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour")
    return updates.groupBy(*TRIP_COLUMNS).agg(expr("count(*) update_rows"), *span_aggs)


def merge_trip_spans(spans: DataFrame, other_spans: DataFrame) -> DataFrame:
    """Merge two span tables, keeping each trip's earliest and latest capture hour."""
    span_aggs = expr("min(first_hour) first_hour"), expr("max(last_hour) last_hour")
    return spans.unionByName(other_spans).groupBy(*TRIP_COLUMNS).agg(*span_aggs)


def get_rerouted_trip_hours(spans: DataFrame, hours: Collection[int]) -> set[int]:
    """Return all capture hours spanned by trips that may have gained a route during ``hours``."""
    by_trip = spans.dropna(subset="start_date").groupBy("trip_id", "start_date")
    is_rerouted = (count("*") > 1) & bool_or(col("first_hour").isin([*hours]))
    hour_range = when(is_rerouted, expr("sequence(min(first_hour), max(last_hour))"))
    affected_hours = (
        by_trip.agg(hour_range.alias("span")).select(explode("span")).distinct()
    )
    return {hour for (hour,) in affected_hours.collect()}


def trip_matches(
    realtime: DataFrame, services: DataFrame, trips: DataFrame
) -> DataFrame:
    """Match realtime trips to active timetable trips by route, service date and id suffix.

    There is no tie-breaking: multiple candidates yield multiple rows, which the grain checks
    report. A trip with no candidate yields one ``unmatched`` row.
    """
    realtime_keys = realtime.withColumnsRenamed(
        {"trip_id": "realtime_trip_id", "start_date": "service_date"}
    )
    id_lengths = realtime_keys.select(
        "route_id", "service_date", length("realtime_trip_id").alias("id_length")
    ).distinct()
    candidates = with_id_suffix(
        get_active_trips(services, trips).join(id_lengths, ["route_id", "service_date"])
    )
    status = when(isnull("trip_id"), "unmatched").otherwise("matched")
    return realtime_keys.join(
        candidates, ["realtime_trip_id", "service_date", "route_id"], "left"
    ).select(
        "realtime_trip_id",
        col("trip_id").alias("static_trip_id"),
        col("service_date").alias("realtime_trip_start_date"),
        "route_id",
        "service_id",
        status.alias("match_status"),
    )


def with_id_suffix(trips: DataFrame) -> DataFrame:
    """Add each id's last ``id_length`` characters as ``realtime_trip_id``, dropping shorter ids."""
    eligible_trips = trips.filter("id_length <= length(trip_id)")
    return eligible_trips.withColumn("realtime_trip_id", right("trip_id", "id_length"))
