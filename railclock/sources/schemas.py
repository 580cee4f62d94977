"""Explicit schemas for the raw tables. Schema inference is not used."""

from railclock.frames import to_ddl

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# The GTFS files in a timetable and the columns read from each. All columns are strings.
TIMETABLE_COLUMNS = {
    "routes": (
        "route_id",
        "agency_id",
        "route_short_name",
        "route_long_name",
        "route_desc",
        "route_type",
        "route_url",
        "route_color",
        "route_text_color",
        "route_sort_order",
    ),
    "stops": (
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        "location_type",
        "parent_station",
    ),
    "trips": (
        "route_id",
        "trip_id",
        "service_id",
        "trip_headsign",
        "direction_id",
        "shape_id",
    ),
    "stop_times": (
        "trip_id",
        "stop_id",
        "arrival_time",
        "departure_time",
        "stop_sequence",
    ),
    "calendar": ("service_id", *WEEKDAYS, "start_date", "end_date"),
    "calendar_dates": ("service_id", "date", "exception_type"),
}

# An agency publishes a regular timetable and a supplemented one with near-term changes.
# Routes and stops always come from the regular one.
REGULAR = "regular"
SUPPLEMENTED = "supplemented"
VARIANTS = (REGULAR, SUPPLEMENTED)
# A release is a new supplemented timetable that includes its own routes and stops.
RELEASE = "release"
VARIANT_TABLES = ("trips", "stop_times", "calendar", "calendar_dates")

# The prediction history: one row per capture, trip and upcoming stop.
STOP_UPDATE_COLUMNS = {
    "ingested_at_utc": "timestamp",
    "feed_generated_at_epoch": "bigint",
    "entity_id": "string",
    "trip_id": "string",
    "route_id": "string",
    "start_date": "string",
    "start_time": "string",
    "trip_update_timestamp_epoch": "bigint",
    "stop_id": "string",
    "stop_sequence": "bigint",
    "arrival_time_epoch": "bigint",
    "departure_time_epoch": "bigint",
    "feed_id": "bigint",
}

# A snapshot is identified by its feed ID and header epoch.
EPOCH = "feed_generated_at_epoch"
SNAPSHOT_KEY = ("feed_id", EPOCH)

STOP_UPDATES_SCHEMA = to_ddl(STOP_UPDATE_COLUMNS)
CAPTURES_SCHEMA = (
    "capture_id bigint, feed_id bigint, ingested_at_utc timestamp, content binary"
)
DELIVERED_FILES_SCHEMA = (
    "file_path string, folder_id bigint, file_name string, content binary"
)
ROUTE_SCOPE_SCHEMA = "route_id string"


def timetable_schema(table: str) -> str:
    """Return the DDL schema of a raw timetable table: its load time and GTFS columns."""
    return to_ddl(dict.fromkeys(("loaded_at_utc", *TIMETABLE_COLUMNS[table]), "string"))


def resolve_variant(table: str, variant: str) -> str:
    """Return ``variant`` if the table has variants, otherwise ``REGULAR``."""
    return variant if table in VARIANT_TABLES else REGULAR
