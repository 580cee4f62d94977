"""Resolve which services and timetable trips are active on each date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    dayname,
    expr,
    isnotnull,
    lit,
    posexplode,
    weekday,
)

from railclock.operators.staging import SERVICE_ADDED, SERVICE_REMOVED
from railclock.sources.schemas import WEEKDAYS

# Synthetic exception type for weekly calendar matches, used alongside the two GTFS types.
WEEKLY_RULE = 0


def get_service_dates(realtime: DataFrame) -> DataFrame:
    """Return the distinct non-null service dates in staged updates or realtime trips."""
    return realtime.select(col("start_date").alias("service_date")).dropna().distinct()


def select_with_weekday(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the service date, its ``weekday_name`` (``Mon`` to ``Sun``) and ``extra_columns``."""
    return df.select(
        "service_date", dayname("service_date").alias("weekday_name"), *extra_columns
    )


def get_weekly_services(dates: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join each date to the services whose weekly rule covers it. Date ranges are inclusive.

    Rules are exploded to one row per active weekday, giving the range join an equi-join key.
    """
    service_weekdays = calendar.select(
        "service_id",
        "start_date",
        "end_date",
        posexplode(array(*WEEKDAYS)).alias("weekday", "runs"),
    ).filter("runs = 1")
    return (
        service_weekdays.join(
            dates.withColumn("weekday", weekday("service_date")), "weekday"
        )
        .filter("service_date BETWEEN start_date AND end_date")
        .select("service_date", "service_id")
    )


def get_service_exceptions(dates: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Return the service additions and removals on the given dates."""
    return (
        calendar_dates.filter(
            col("exception_type").isin(SERVICE_ADDED, SERVICE_REMOVED)
        )
        .withColumnRenamed("date", "service_date")
        .join(dates, "service_date", "left_semi")
        .select("service_date", "service_id", "exception_type")
    )


def resolve_service_days(
    dates: DataFrame, calendar: DataFrame, calendar_dates: DataFrame
) -> DataFrame:
    """Flag which rules apply per date and service, and whether the service is ``active``.

    A removal overrides both the weekly rule and an addition. Removals match on service id,
    so they never apply to a null id.
    """
    weekly = get_weekly_services(dates, calendar).withColumn(
        "exception_type", lit(WEEKLY_RULE)
    )
    rule = col("exception_type")
    return (
        weekly.unionByName(get_service_exceptions(dates, calendar_dates))
        .groupBy("service_date", "service_id")
        .agg(
            bool_or(rule == WEEKLY_RULE).alias("weekly"),
            bool_or(rule == SERVICE_ADDED).alias("added"),
            bool_or((rule == SERVICE_REMOVED) & isnotnull("service_id")).alias(
                "removed"
            ),
        )
        .withColumn("active", expr("(weekly OR added) AND NOT removed"))
    )


def active_services(
    realtime: DataFrame, calendar: DataFrame, calendar_dates: DataFrame
) -> DataFrame:
    """Return the active services for each service date in the realtime data."""
    service_days = resolve_service_days(
        get_service_dates(realtime), calendar, calendar_dates
    )
    return select_with_weekday(service_days.filter("active"), "service_id")


def get_active_trips(services: DataFrame, trips: DataFrame) -> DataFrame:
    """Join each timetable trip to the dates on which its service is active."""
    return trips.join(services, "service_id").select(
        "service_date", "trip_id", "route_id", "service_id"
    )
