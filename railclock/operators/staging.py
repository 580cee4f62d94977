"""Typed views of the raw tables. Staging never filters or merges rows, or trims values."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from railclock.functions.casts import (
    epoch_to_timestamp,
    iso_to_instant,
    to_coordinate,
    to_integer,
    to_service_date,
)
from railclock.sources.schemas import STOP_UPDATE_COLUMNS, TIMETABLE_COLUMNS, WEEKDAYS

# GTFS calendar_dates exception types.
SERVICE_ADDED = 1
SERVICE_REMOVED = 2

# Cast functions applied to each raw table's string columns during staging.
TEXT_CASTS: Mapping[str, Mapping[str, Callable[[str], Column]]] = {
    "routes": {
        "route_type": to_integer,
        "route_sort_order": to_integer,
        "loaded_at_utc": iso_to_instant,
    },
    "stops": {
        "stop_lat": to_coordinate,
        "stop_lon": to_coordinate,
        "location_type": to_integer,
        "loaded_at_utc": iso_to_instant,
    },
    "trips": {"direction_id": to_integer, "loaded_at_utc": iso_to_instant},
    "stop_times": {"stop_sequence": to_integer, "loaded_at_utc": iso_to_instant},
    "calendar": {
        **dict.fromkeys(WEEKDAYS, to_integer),
        "start_date": to_service_date,
        "end_date": to_service_date,
        "loaded_at_utc": iso_to_instant,
    },
    "calendar_dates": {
        "date": to_service_date,
        "exception_type": to_integer,
        "loaded_at_utc": iso_to_instant,
    },
    "stop_updates": {"start_date": to_service_date},
}


def stage_routes(raw: DataFrame) -> DataFrame:
    """Stage routes, casting route type and sort order to integers."""
    return _stage(raw, "routes").drop("route_url")


def stage_stops(raw: DataFrame) -> DataFrame:
    """Stage stations and platforms, casting coordinates to decimals."""
    return _stage(raw, "stops")


def stage_trips(raw: DataFrame) -> DataFrame:
    """Stage timetable trips, casting the direction to an integer."""
    columns = (
        "trip_id",
        "route_id",
        "service_id",
        "trip_headsign",
        "direction_id",
        "shape_id",
    )
    return _stage(raw, "trips", columns)


def stage_stop_times(raw: DataFrame) -> DataFrame:
    """Stage scheduled stop times. Times remain strings because they can exceed 24:00:00."""
    return _stage(raw, "stop_times")


def stage_calendar(raw: DataFrame) -> DataFrame:
    """Stage weekly service rules with integer weekday flags and parsed start and end dates."""
    return _stage(raw, "calendar")


def stage_calendar_dates(raw: DataFrame) -> DataFrame:
    """Stage service exceptions, adding an ``exception_action`` label."""
    exception_type = col("exception_type")
    action = when(exception_type == SERVICE_ADDED, "add_service")
    action = action.when(exception_type == SERVICE_REMOVED, "remove_service")
    return _stage(raw, "calendar_dates").select(
        *TIMETABLE_COLUMNS["calendar_dates"],
        action.alias("exception_action"),
        "loaded_at_utc"
    )


def stage_stop_updates(raw: DataFrame) -> DataFrame:
    """Stage predictions, parsing the service date and converting epoch columns to timestamps."""
    columns = [
        (
            epoch_to_timestamp(name).alias(name.removesuffix("_epoch"))
            if name.endswith("_epoch")
            else name
        )
        for name in STOP_UPDATE_COLUMNS
        if name != "feed_id"
    ]
    return _cast_columns(raw, "stop_updates").select(columns)


def _stage(
    raw: DataFrame, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    return _cast_columns(raw, table).select(
        *(columns or TIMETABLE_COLUMNS[table]), "loaded_at_utc"
    )


def _cast_columns(raw: DataFrame, table: str) -> DataFrame:
    return raw.withColumns(
        {name: cast(name) for name, cast in TEXT_CASTS[table].items()}
    )
