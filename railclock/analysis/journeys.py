"""Earliest arrival at every station from the busiest station, allowing transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, when

from railclock.analysis.trips import unpivot_arrival_times
from railclock.functions.times import (
    SECONDS_PER_HOUR,
    seconds_between,
    service_time_to_timestamp,
)
from railclock.operators.delays import TRIP_KEY
from railclock.operators.dimensions import with_station
from railclock.storage.scratch import materialize

SERVICE_DATE_COLUMN = "realtime_trip_start_date"
STATION_KEY = ["clock", SERVICE_DATE_COLUMN, "station_id"]
TRAIN_KEY = ["clock", *TRIP_KEY]


def compute_journeys_from_hub(
    latest: DataFrame,
    stops: DataFrame,
    hub: str | None = None,
    departure_seconds: int = 8 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Compute earliest scheduled and predicted arrivals from ``hub`` per service date and station.

    Journeys start ``departure_seconds`` after local midnight. The hub defaults to the station
    with the most stop calls. Transfers are instantaneous and unlimited. A station reachable
    using only scheduled or only predicted times has a null for the other arrival.
    """
    calls = materialize(
        unpivot_arrival_times(with_station(latest, stops), *TRIP_KEY, "station_id")
    )
    departure_time = service_time_to_timestamp(
        SERVICE_DATE_COLUMN, str(departure_seconds)
    )
    origin_id = lit(find_busiest_station(calls) if hub is None else hub).cast("string")
    service_dates = calls.select("clock", SERVICE_DATE_COLUMN).distinct()
    origins = service_dates.withColumns(
        {"station_id": origin_id, "earliest": departure_time}
    )
    reachable = compute_earliest_arrivals(
        calls.filter(col("arrival") >= departure_time), origins
    )
    arrival_aggs = (
        F.min(when(col("clock") == arrival_type, col("earliest"))).alias(
            f"{arrival_type}_earliest"
        )
        for arrival_type in ("scheduled", "predicted")
    )
    delay = seconds_between("scheduled_earliest", "predicted_earliest")
    station_arrivals = reachable.groupBy(SERVICE_DATE_COLUMN, "station_id").agg(
        *arrival_aggs
    )
    return station_arrivals.withColumn("journey_delay_seconds", delay)


def find_busiest_station(calls: DataFrame) -> str | None:
    """Return the station with the most stop calls (smallest id on ties), or ``None`` if empty."""
    busiest = (
        calls.groupBy("station_id").count().orderBy(desc("count"), "station_id").first()
    )
    return busiest.station_id if busiest else None


def compute_earliest_arrivals(calls: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the ``earliest`` arrival time at every station reachable from ``origins``.

    All dates and both arrival types (scheduled and predicted) are searched together. Each
    iteration adds one leg: it boards trains at stations improved by the previous iteration and
    follows them to later stops. Each step is a join and a min aggregation, so pairs of stop
    calls are never enumerated.
    """
    reachable = materialize(origins.withColumn("improved", lit(True)))
    while not (frontier := reachable.filter("improved")).isEmpty():
        boardings = materialize(
            calls.join(frontier, STATION_KEY)
            .filter("arrival >= earliest")
            .groupBy(TRAIN_KEY)
            .agg(F.min("arrival").alias("boarded"))
        )
        alightings = calls.join(boardings, TRAIN_KEY).filter("arrival > boarded")
        earliest = least(F.min("earliest"), F.min("arrival"))
        reachable = materialize(
            reachable.unionByName(alightings, allowMissingColumns=True)
            .groupBy(STATION_KEY)
            .agg(
                earliest.alias("earliest"),
                (~earliest.eqNullSafe(F.min("earliest"))).alias("improved"),
            )
        )
    return reachable.drop("improved")
