"""Service time parsing and time zone conversions."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, to_utc_timestamp, unix_seconds, when

from railclock.functions.casts import (
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
    epoch_to_timestamp,
    to_integer,
)
from railclock.settings import LOCAL_ZONE

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def parse_service_seconds(text: str) -> Column:
    """Parse a timetable ``H:MM:SS`` time into seconds after midnight. Hours may exceed 24."""
    hours, minutes, seconds = (
        to_integer(f"split_part({text}, ':', {n})") for n in (1, 2, 3)
    )
    return (
        hours.cast("bigint") * SECONDS_PER_HOUR + minutes.cast("bigint") * 60 + seconds
    )


def service_time_to_timestamp(
    service_date: str, seconds: str, zone: str = LOCAL_ZONE
) -> Column:
    """Convert a service date and local wall-clock ``seconds`` after midnight to a timestamp.

    At DST transitions, ambiguous times use the first occurrence and skipped times shift forward.
    The result is null outside the years 1 to 9999.
    """
    wall_clock = epoch_to_timestamp(
        f"(unix_date({service_date}) * {SECONDS_PER_DAY}L + {seconds})"
    )
    instant = to_utc_timestamp(wall_clock, zone)
    return when(
        unix_seconds(instant).between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), instant
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed seconds from column ``start`` to ``end``, truncating both to seconds."""
    return unix_seconds(end) - unix_seconds(start)


def epoch_hour(instant: str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return expr(f"floor(unix_seconds({instant}) / {SECONDS_PER_HOUR})")


def datetime_to_epoch_hour(instant: datetime) -> int:
    """Return the :func:`epoch_hour` of a Python datetime."""
    return int(instant.timestamp() // SECONDS_PER_HOUR)


def epoch_day(instant: str) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return expr(f"floor(unix_seconds({instant}) / {SECONDS_PER_DAY})")


def local_date(instant: str, zone: str = LOCAL_ZONE) -> Column:
    """Return the local calendar date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor({_wall_clock_seconds(instant, zone)} / {SECONDS_PER_DAY})))"
    )


def local_hour(instant: str, zone: str = LOCAL_ZONE) -> Column:
    """Return the local hour of day, 0 to 23."""
    return expr(
        f"int(pmod({_wall_clock_seconds(instant, zone)}, {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR})"
    )


def local_hour_start(instant: str, zone: str = LOCAL_ZONE) -> Column:
    """Truncate a timestamp to the local hour. An hour repeated by DST has two distinct starts."""
    seconds_into_hour = (
        f"pmod({_wall_clock_seconds(instant, zone)}, {SECONDS_PER_HOUR})"
    )
    return expr(f"timestamp_seconds(unix_seconds({instant}) - {seconds_into_hour})")


def _wall_clock_seconds(instant: str, zone: str) -> str:
    return f"unix_seconds(from_utc_timestamp({instant}, {zone!r}))"
