"""Standard delay metrics aggregated by additional dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayname, grouping, unix_seconds

from railclock.operators.delays import DELAY
from railclock.operators.dimensions import with_direction, with_station
from railclock.operators.histograms import FREQUENCY, build_histogram
from railclock.operators.metrics import compute_delay_metrics
from railclock.operators.summaries import (
    ARRIVAL,
    ARRIVAL_DATE,
    ARRIVAL_HOUR,
    with_local_arrival,
)
from railclock.settings import TOLERANCE_SECONDS


def summarize_stations(
    fact: DataFrame, stops: DataFrame, tolerance: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Compute delay metrics per station and service date, aggregated across platforms."""
    stop_histogram = build_histogram(
        fact, ["stop_id", "realtime_trip_start_date"], DELAY
    )
    metrics = compute_delay_metrics(
        with_station(stop_histogram, stops),
        ["station_id", "realtime_trip_start_date"],
        tolerance,
    )
    station_names = stops.groupBy(col("stop_id").alias("station_id")).agg(
        F.min("stop_name").alias("station_name")
    )
    enriched = metrics.join(station_names, "station_id", "left")
    return enriched.select("station_id", "station_name", *metrics.columns[1:])


def summarize_by_weekday_hour(
    fact: DataFrame, trips: DataFrame, tolerance: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Compute delay metrics per route, trip direction, local weekday and local hour.

    Arrivals that are null or at epoch 0 have no meaningful weekday and are excluded.
    """
    if "direction_id" not in fact.columns:
        fact = with_direction(fact, trips)
    arrivals = with_local_arrival(fact.filter(unix_seconds(ARRIVAL) != 0))
    group_keys = ["route_id", "direction_id", "weekday_name", ARRIVAL_HOUR]
    return compute_delay_metrics(
        arrivals.withColumn("weekday_name", dayname(ARRIVAL_DATE)),
        group_keys,
        tolerance,
    )


def build_metrics_cube(
    fact: DataFrame, tolerance: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Compute exact metrics for every grouping set of route, local date and local hour.

    A rolled-up dimension is null and has its ``all_`` flag set. The cube is built from a
    histogram to avoid expanding the fact table eightfold.
    """
    rollup_flags = {
        "all_routes": "route_id",
        "all_dates": ARRIVAL_DATE,
        "all_hours": ARRIVAL_HOUR,
    }
    dimensions = list(rollup_flags.values())
    grouping_sets = [[DELAY]]
    for dimension in dimensions:
        grouping_sets += [[*grouping_set, dimension] for grouping_set in grouping_sets]
    cube = (
        build_histogram(with_local_arrival(fact), dimensions, DELAY)
        .groupingSets(grouping_sets, *dimensions, DELAY)
        .agg(
            *(
                (grouping(dimension) == 1).alias(flag)
                for flag, dimension in rollup_flags.items()
            ),
            F.sum(FREQUENCY).alias(FREQUENCY),
        )
    )
    return compute_delay_metrics(cube, [*rollup_flags, *dimensions], tolerance)
