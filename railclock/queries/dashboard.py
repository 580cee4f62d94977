"""Entry points for the delay summaries and the dashboard views built on them."""

from pyspark.sql import DataFrame, SparkSession

from railclock.jobs.publish import publish
from railclock.operators import dashboard, metrics, summaries
from railclock.operators.dashboard import RANKING_SIZE, Filters, get_most_delayed
from railclock.plans.models import FACT, SCOPED_FACT
from railclock.queries.defaults import RELAXED_TOLERANCE_SECONDS, RUSH_HOURS
from railclock.queries.opening import Source, open_models, open_warehouse, scoped_fact
from railclock.settings import LOCAL_ZONE, TOLERANCE_SECONDS


def route_scope_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fact rows for the dashboard's routes. The summaries aggregate only these rows."""
    return scoped_fact(open_models(spark, source))


def local_hour_bucket(
    spark: SparkSession, source: Source, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the fact rows with the local arrival date and hour that the summaries group by."""
    return summaries.with_local_arrival(open_models(spark, source)[FACT], zone)


def delay_metrics(
    spark: SparkSession, source: Source, tolerance: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Compute the six standard delay metrics for the whole network, per service date."""
    fact_df = open_models(spark, source)[FACT]
    return metrics.compute_delay_metrics(
        fact_df, ["realtime_trip_start_date"], tolerance
    )


def route_delay_summary(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Publish the hourly predicted delay per dashboard route."""
    return _publish_summary(spark, source, target, "route_delay_summary", tolerance)


def stop_route_delay_summary(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Publish the hourly predicted delay per stop and dashboard route."""
    return _publish_summary(
        spark, source, target, "stop_route_delay_summary", tolerance
    )


def stop_delay_summary(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Publish the hourly predicted delay per stop, across the dashboard's routes."""
    return _publish_summary(spark, source, target, "stop_delay_summary", tolerance)


def tolerance_override(
    spark: SparkSession, source: Source, tolerance: int = RELAXED_TOLERANCE_SECONDS
) -> DataFrame:
    """Compute the route summary with a custom on-time tolerance, without publishing it."""
    return open_models(spark, source, tolerance).plan("route_delay_summary")


def top_stop_routes(
    spark: SparkSession, source: Source, size: int = RANKING_SIZE
) -> DataFrame:
    """Return the stop and route pairs with the highest mean predicted delay."""
    summary_df = open_models(spark, source)["stop_route_delay_summary"]
    return get_most_delayed(summary_df, ["stop_id", "route_id"], size)


def top_stops(
    spark: SparkSession, source: Source, size: int = RANKING_SIZE
) -> DataFrame:
    """Return the stops with the highest mean predicted delay, by id since names are not unique."""
    return get_most_delayed(
        open_models(spark, source)["stop_delay_summary"], ["stop_id"], size
    )


def summary_slice(
    spark: SparkSession, source: Source, filters: Filters = RUSH_HOURS
) -> DataFrame:
    """Apply the dashboard's route, date and hour filters to the stop and route summary."""
    models = open_models(spark, source)
    name = "stop_route_delay_summary"
    if not models.is_given(name):
        filtered_updates_df = dashboard.filter_by_arrival_date(
            models.raw("stop_updates"), filters
        )
        models[SCOPED_FACT] = models.scoped_fact(filtered_updates_df)
    return dashboard.summary_slice(models[name], filters)


def top_stops_filtered(
    spark: SparkSession,
    source: Source,
    filters: Filters = RUSH_HOURS,
    size: int = RANKING_SIZE,
) -> DataFrame:
    """Return the stops with the highest mean predicted delay after applying the dashboard filters."""
    return get_most_delayed(summary_slice(spark, source, filters), ["stop_id"], size)


def route_hourly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each dashboard route's hourly mean delay and its hour-over-hour change."""
    return dashboard.route_hourly_trend(
        open_models(spark, source)["route_delay_summary"]
    )


def _publish_summary(
    spark: SparkSession, source: Source, target: str | None, name: str, tolerance: int
) -> DataFrame:
    summary_df = open_models(spark, source, tolerance).plan(name)
    return publish(open_warehouse(spark, source, target), name, summary_df)
