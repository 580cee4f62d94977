"""Entry points for resolving the calendar, matching trips and computing arrival delays."""

from pyspark.sql import DataFrame, SparkSession

from railclock.diagnostics import matching, timetable
from railclock.operators import delays, services
from railclock.operators.staging import SERVICE_ADDED
from railclock.plans.models import FACT, Models
from railclock.queries.opening import Source, open_models


def realtime_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct trips in the prediction history."""
    return open_models(spark, source).plan("realtime_trips")


def service_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return service dates observed in realtime data. The calendar is resolved only for these."""
    return services.select_with_weekday(_get_service_dates(open_models(spark, source)))


def weekly_services(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weekly services for each observed service date, before applying exceptions."""
    models = open_models(spark, source)
    weekly = services.get_weekly_services(
        _get_service_dates(models), models["stage_calendar"]
    )
    return services.select_with_weekday(weekly, "service_id")


def added_services(spark: SparkSession, source: Source) -> DataFrame:
    """Return the services added by calendar exceptions on each observed service date."""
    models = open_models(spark, source)
    exceptions = services.get_service_exceptions(
        _get_service_dates(models), models["stage_calendar_dates"]
    )
    return services.select_with_weekday(
        exceptions.filter(f"exception_type = {SERVICE_ADDED}"), "service_id"
    )


def service_union(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weekly and added services for each observed service date, ignoring removals."""
    models = open_models(spark, source)
    calendars = models["stage_calendar"], models["stage_calendar_dates"]
    service_days = services.resolve_service_days(_get_service_dates(models), *calendars)
    return services.select_with_weekday(
        service_days.filter("weekly OR added"), "service_id"
    )


def active_services(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active services for each service date observed in realtime data."""
    return open_models(spark, source)["active_services"]


def service_day_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report which calendar rules make each service active or inactive on each observed date."""
    models = open_models(spark, source)
    return timetable.audit_service_calendar(
        models["realtime_trips"],
        models["stage_calendar"],
        models["stage_calendar_dates"],
    )


def active_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Return the timetable trips that run on each service date."""
    return _get_active_trips(open_models(spark, source))


def scheduled_instant(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stop times of all active trips with their scheduled arrival timestamps."""
    models = open_models(spark, source)
    return delays.expand_scheduled_calls(
        _get_active_trips(models), models["stage_stop_times"]
    ).select(
        "service_date",
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_time",
        "scheduled_arrival_utc",
    )


def trip_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Return each realtime trip with its matching timetable trips, including unmatched trips."""
    return open_models(spark, source)["trip_matches"]


def unobserved_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Return the scheduled trips with no matching realtime trip."""
    models = open_models(spark, source)
    return matching.find_unobserved_trips(
        _get_active_trips(models), models["trip_matches"]
    )


def matched_updates(spark: SparkSession, source: Source) -> DataFrame:
    """Join each prediction to its timetable trip, including predictions at unscheduled stops."""
    models = open_models(spark, source)
    updates = models["stage_stop_updates"]
    return delays.join_updates_to_matches(
        models["trip_matches"], updates, models.hot_trips
    )


def prediction_comparisons(spark: SparkSession, source: Source) -> DataFrame:
    """Return each predicted arrival with the scheduled arrival for the same trip and stop."""
    return open_models(spark, source)["prediction_comparisons"]


def fact_predictions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fact table (prediction comparisons with delay in seconds) without writing it."""
    return open_models(spark, source)[FACT]


def _get_service_dates(models: Models) -> DataFrame:
    return services.get_service_dates(models["realtime_trips"])


def _get_active_trips(models: Models) -> DataFrame:
    return services.get_active_trips(models["active_services"], models["stage_trips"])
