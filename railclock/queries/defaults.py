"""Default parameter values for the entry points.

Values are fixed rather than read from the system clock, so runs over stored data are reproducible.
"""

from datetime import date, datetime, timezone

from railclock.operators.dashboard import Filters

AS_OF = datetime(2026, 11, 4, 22, 3, tzinfo=timezone.utc)
LOADED_AT = datetime(2026, 11, 5, tzinfo=timezone.utc)
TIMETABLE_CHANGED_AT = datetime(2026, 11, 3, 22, tzinfo=timezone.utc)
FIRST_SCORED_DATE = date(2026, 11, 3)
RELAXED_TOLERANCE_SECONDS = 90
RUSH_HOURS = Filters(
    routes=("K", "P", "T"),
    first_date=date(2026, 10, 30),
    last_date=date(2026, 11, 3),
    hours=(7, 8, 9, 16, 17, 18),
)
