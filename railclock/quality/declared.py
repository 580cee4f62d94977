"""Data quality definitions for the models: 124 checks and three enforced schemas."""

from railclock.operators.delays import CALL_KEY, FACT_KEY, TRIP_KEY
from railclock.operators.metrics import METRIC_COLUMNS
from railclock.operators.summaries import ARRIVAL_DATE, ARRIVAL_HOUR, ARRIVAL_HOUR_START
from railclock.plans.models import FACT, SCOPE
from railclock.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    UniqueGrain,
)
from railclock.sources.schemas import TIMETABLE_COLUMNS, WEEKDAYS

LOCAL_HOUR_COLUMNS = {ARRIVAL_DATE: "date", ARRIVAL_HOUR: "int"}

# The columns and types that the dashboard relies on.
SUMMARY_SCHEMAS = {
    "route_delay_summary": {
        "route_id": "string",
        **LOCAL_HOUR_COLUMNS,
        ARRIVAL_HOUR_START: "timestamp",
        **METRIC_COLUMNS,
    },
    "stop_route_delay_summary": {
        "stop_id": "string",
        "route_id": "string",
        **LOCAL_HOUR_COLUMNS,
        **METRIC_COLUMNS,
    },
    "stop_delay_summary": {"stop_id": "string", **LOCAL_HOUR_COLUMNS, **METRIC_COLUMNS},
}


def _not_null_checks(model: str, *columns: str) -> list[Check]:
    return [NotNull(model, column) for column in columns]


def _primary_key_checks(model: str, column: str) -> list[Check]:
    return [NotNull(model, column), Unique(model, column)]


def _summary_checks(model: str, *key_columns: str) -> list[Check]:
    dimension_columns = [
        column for column in SUMMARY_SCHEMAS[model] if column not in METRIC_COLUMNS
    ]
    parent_models = {"stop_id": "dim_stops", "route_id": "dim_routes"}
    return [
        *_not_null_checks(model, *dimension_columns, "prediction_count"),
        UniqueGrain(model, key_columns),
        AcceptedValues(model, ARRIVAL_HOUR, tuple(range(24))),
        *(
            Relationship(model, column, parent_models[column])
            for column in key_columns
            if column in parent_models
        ),
    ]


STAGING_CHECKS = (
    *_primary_key_checks("stage_routes", "route_id"),
    NotNull("stage_routes", "loaded_at_utc"),
    *_primary_key_checks("stage_stops", "stop_id"),
    NotNull("stage_stops", "loaded_at_utc"),
    *_primary_key_checks("stage_trips", "trip_id"),
    *_not_null_checks("stage_trips", "route_id", "direction_id", "loaded_at_utc"),
    AcceptedValues("stage_trips", "direction_id", (0, 1)),
    Relationship("stage_trips", "route_id", "stage_routes"),
    *_not_null_checks(
        "stage_stop_times", *TIMETABLE_COLUMNS["stop_times"], "loaded_at_utc"
    ),
    UniqueGrain("stage_stop_times", ("trip_id", "stop_sequence")),
    Relationship("stage_stop_times", "trip_id", "stage_trips"),
    Relationship("stage_stop_times", "stop_id", "stage_stops"),
    *_not_null_checks(
        "stage_calendar", *TIMETABLE_COLUMNS["calendar"], "loaded_at_utc"
    ),
    Unique("stage_calendar", "service_id"),
    *(AcceptedValues("stage_calendar", weekday, (0, 1)) for weekday in WEEKDAYS),
    *_not_null_checks("stage_calendar_dates", *TIMETABLE_COLUMNS["calendar_dates"]),
    *_not_null_checks("stage_calendar_dates", "exception_action", "loaded_at_utc"),
    UniqueGrain("stage_calendar_dates", ("service_id", "date")),
    AcceptedValues("stage_calendar_dates", "exception_type", (1, 2)),
    AcceptedValues(
        "stage_calendar_dates", "exception_action", ("add_service", "remove_service")
    ),
    *_not_null_checks(
        "stage_stop_updates", "ingested_at_utc", "feed_generated_at", "trip_id"
    ),
    *_not_null_checks(
        "stage_stop_updates", "route_id", "stop_id", "arrival_time", "departure_time"
    ),
    UniqueGrain("stage_stop_updates", ("trip_id", "stop_id", "ingested_at_utc")),
    Relationship("stage_stop_updates", "route_id", "stage_routes"),
    # Warn only: feeds report stops missing from the timetable, which should not fail a build.
    Relationship("stage_stop_updates", "stop_id", "stage_stops", severity="warn"),
)

INTERMEDIATE_CHECKS = (
    *_not_null_checks("active_services", "service_date", "weekday_name", "service_id"),
    UniqueGrain("active_services", ("service_date", "service_id")),
    *_not_null_checks("realtime_trips", "trip_id", "start_date", "route_id"),
    UniqueGrain("realtime_trips", ("trip_id", "start_date")),
    *_not_null_checks("trip_matches", *TRIP_KEY, "route_id", "match_status"),
    NotNull("trip_matches", "service_id", where="match_status = 'matched'"),
    UniqueGrain("trip_matches", TRIP_KEY),
    AcceptedValues("trip_matches", "match_status", ("matched", "unmatched")),
    Relationship("trip_matches", "static_trip_id", "stage_trips", "trip_id"),
    *_not_null_checks("prediction_comparisons", *CALL_KEY, "static_trip_id"),
    *_not_null_checks(
        "prediction_comparisons", "ingested_at_utc", "scheduled_arrival_utc"
    ),
    UniqueGrain("prediction_comparisons", FACT_KEY),
    Relationship("prediction_comparisons", "static_trip_id", "stage_trips", "trip_id"),
    Relationship("prediction_comparisons", "stop_id", "stage_stops"),
)

MART_CHECKS = (
    *_primary_key_checks("dim_routes", "route_id"),
    *_primary_key_checks("dim_stops", "stop_id"),
    *_primary_key_checks("dim_trips", "trip_id"),
    *_primary_key_checks(SCOPE, "route_id"),
    Relationship(SCOPE, "route_id", "dim_routes"),
    *_not_null_checks(FACT, "static_trip_id", "stop_id", "route_id"),
    UniqueGrain(FACT, FACT_KEY),
    Relationship(FACT, "static_trip_id", "dim_trips", "trip_id"),
    Relationship(FACT, "stop_id", "dim_stops"),
    Relationship(FACT, "route_id", "dim_routes"),
    *_summary_checks("route_delay_summary", "route_id", ARRIVAL_HOUR_START),
    *_summary_checks(
        "stop_route_delay_summary", "stop_id", "route_id", ARRIVAL_DATE, ARRIVAL_HOUR
    ),
    *_summary_checks("stop_delay_summary", "stop_id", ARRIVAL_DATE, ARRIVAL_HOUR),
)

ALL_CHECKS = (*STAGING_CHECKS, *INTERMEDIATE_CHECKS, *MART_CHECKS)


def get_checks_for_models(*models: str) -> list[Check]:
    """Return the checks declared for the given models."""
    return [check for check in ALL_CHECKS if check.model in models]
