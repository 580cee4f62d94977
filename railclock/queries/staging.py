"""Entry points for the staging models, dimensions and route list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from railclock.jobs.publish import publish, record_check_results
from railclock.operators.dimensions import faulty_ids, get_route_names
from railclock.plans.models import SCOPE, Models
from railclock.quality.declared import get_checks_for_models
from railclock.quality.suite import run_checks
from railclock.queries.opening import Source, open_models, open_warehouse


def stage_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the routes with typed columns."""
    return open_models(spark, source)["stage_routes"]


def stage_stops(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stations and platforms with typed columns."""
    return open_models(spark, source)["stage_stops"]


def stage_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Return the supplemented timetable's trips with typed columns."""
    return open_models(spark, source)["stage_trips"]


def stage_stop_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the supplemented timetable's stop times, leaving service times as strings."""
    return open_models(spark, source)["stage_stop_times"]


def stage_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return the supplemented timetable's weekly service rules with typed columns."""
    return open_models(spark, source)["stage_calendar"]


def stage_calendar_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the supplemented timetable's service exceptions with typed columns and labels."""
    return open_models(spark, source)["stage_calendar_dates"]


def stage_stop_updates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the prediction history, converting epochs to timestamps and date strings to dates."""
    return open_models(spark, source)["stage_stop_updates"]


def dim_routes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the route dimension and report its null and duplicate IDs."""
    return _publish_checked(spark, source, target, "dim_routes")


def dim_stops(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the stop dimension and report its null and duplicate IDs."""
    return _publish_checked(spark, source, target, "dim_stops")


def dim_trips(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the trip dimension and report its null and duplicate IDs."""
    return _publish_checked(spark, source, target, "dim_trips")


def route_scope_seed(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the stored route list from the source and publish each entry's validation status."""
    warehouse = open_warehouse(spark, source, target)
    warehouse.route_list.replace(warehouse.source.route_scope())
    return publish(warehouse, SCOPE, Models(warehouse)[SCOPE])


def route_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the long names of the dashboard's routes."""
    models = open_models(spark, source)
    return get_route_names(models.raw("routes"), models.raw("route_scope"))


def _publish_checked(
    spark: SparkSession, source: Source, target: str | None, name: str
) -> DataFrame:
    warehouse = open_warehouse(spark, source, target)
    published = publish(warehouse, name, Models(warehouse)[name])
    checks = get_checks_for_models(name)
    invalid_ids = faulty_ids(published, checks[0].column).select(
        lit(name).alias("model"), "*"
    )
    results = run_checks({name: published}, checks).collect()
    record_check_results(warehouse, results, beside={"faulty_ids": invalid_ids})
    return published
