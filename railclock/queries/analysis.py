"""Entry points for analyses of predictions, trips, stops and the network."""

from pyspark.sql import DataFrame, SparkSession

from railclock.analysis import (
    anomalies,
    breakdowns,
    journeys,
    predictions,
    revisions,
    sketches,
    spread,
    trips,
)
from railclock.jobs.publish import publish
from railclock.operators.dimensions import with_direction
from railclock.plans.models import FACT
from railclock.queries.opening import (
    Source,
    get_latest_predictions,
    open_models,
    open_tables,
    open_warehouse,
    scoped_fact,
)


def latest_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest usable prediction per trip and stop."""
    return get_latest_predictions(open_models(spark, source))


def prediction_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the validity interval of each revision of a predicted arrival."""
    return revisions.prediction_revisions(
        open_models(spark, source)["stage_stop_updates"]
    )


def prediction_error_by_horizon(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the error relative to the final prediction, by route and horizon in minutes."""
    models = open_models(spark, source)
    return predictions.compute_error_by_horizon(
        models[FACT], hot_trips=models.hot_trips
    )


def trip_delay_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the initial, peak and final delay of each trip."""
    return trips.build_trip_delay_profiles(latest_prediction(spark, source))


def segment_delay_gain(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the change in delay between consecutive stops."""
    return trips.compute_segment_delay_changes(latest_prediction(spark, source))


def stop_headways(spark: SparkSession, source: Source) -> DataFrame:
    """Compute predicted and scheduled headways at each stop, and the resulting wait time."""
    return trips.stop_headways(latest_prediction(spark, source))


def delay_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Find periods of consecutive hours during which a dashboard route was delayed."""
    return anomalies.find_delay_episodes(
        open_models(spark, source)["route_delay_summary"]
    )


def delay_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find predictions that are outliers for their route and skew the mean delay."""
    return anomalies.find_delay_outliers(open_models(spark, source).materialized(FACT))


def station_delay_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily delay metrics per named station for the dashboard's routes."""
    models = open_models(spark, source)
    return breakdowns.summarize_stations(scoped_fact(models), models["dim_stops"])


def weekday_hour_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize typical delay by dashboard route, direction, weekday and local hour."""
    models = open_models(spark, source)
    # If the fact is not computed yet, adding the direction upstream avoids shuffling it later.
    models["trip_matches"] = with_direction(models["trip_matches"], models["dim_trips"])
    return breakdowns.summarize_by_weekday_hour(
        scoped_fact(models), models["dim_trips"]
    )


def delay_filter_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact delay metrics for every combination of the dashboard's filters."""
    return breakdowns.build_metrics_cube(scoped_fact(open_models(spark, source)))


def approx_delay_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate median and tail delays per dashboard route and service date."""
    fact_df = scoped_fact(open_models(spark, source))
    return sketches.compute_delay_percentiles(
        fact_df, ["route_id", "realtime_trip_start_date"]
    )


def approx_median_rollup(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store daily delay sketches per stop and route, and roll them up to a median per stop."""
    warehouse = open_warehouse(spark, source, target)
    sketches_df = sketches.build_delay_sketches(scoped_fact(open_models(spark, source)))
    return sketches.median_from_sketches(
        publish(warehouse, "delay_sketches", sketches_df), ["stop_id"]
    )


def approx_distinct_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct trips and snapshots in each stop's predictions."""
    return sketches.estimate_stop_coverage(open_tables(spark, source).stop_updates())


def delay_hotspot_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of adjacent stops with delays in the same hour."""
    models = open_models(spark, source)
    return spread.find_hotspot_clusters(
        models["stop_delay_summary"], models["stage_stop_times"]
    )


def knock_on_delay_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of late trains that closely follow one another at a platform."""
    return spread.find_knock_on_delay_groups(latest_prediction(spark, source))


def journey_delay_from_hub(
    spark: SparkSession, source: Source, hub: str | None = None
) -> DataFrame:
    """Compute each station's earliest scheduled and predicted arrival from ``hub`` (default: busiest)."""
    models = open_models(spark, source)
    return journeys.compute_journeys_from_hub(
        get_latest_predictions(models), models["dim_stops"], hub
    )
