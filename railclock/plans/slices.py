"""Split models that grow over time into time slices that can be rebuilt independently."""

from collections.abc import Set
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, floor

from railclock.functions.times import epoch_hour
from railclock.operators.summaries import ARRIVAL_DATE, ARRIVAL_HOUR_START
from railclock.plans.models import COMPARISONS, FACT, SUMMARIES, UPDATES
from railclock.sources.partitions import DAY_PARTITIONS, date_partition, day_partition

# A set of slice numbers, or None for the entire model.
Slices = Set[int] | None


@dataclass(frozen=True)
class DateSlicing:
    """One slice per date in ``columns[0]``. The date can be derived from any of ``columns``."""

    columns: tuple[str, ...]

    def number(self) -> Column:
        """Return an expression for each row's slice number."""
        return date_partition(col(self.columns[0]))

    def day(self) -> Column:
        """Return an expression that maps the ``slice`` column to its day partition."""
        return col("slice")

    def day_of(self, slice_number: int) -> int:
        """Return the day partition for a slice number."""
        return slice_number


@dataclass(frozen=True)
class HourSlicing(DateSlicing):
    """One slice per UTC hour of a timestamp column."""

    def number(self) -> Column:
        return epoch_hour(self.columns[0])

    def day(self) -> Column:
        return day_partition(floor(col("slice") / 24))

    def day_of(self, slice_number: int) -> int:
        return slice_number // 24 % DAY_PARTITIONS


SLICINGS = {
    **dict.fromkeys((UPDATES, COMPARISONS, FACT), HourSlicing(("ingested_at_utc",))),
    "realtime_trips": DateSlicing(("start_date",)),
    "active_services": DateSlicing(("service_date",)),
    "trip_matches": DateSlicing(("realtime_trip_start_date",)),
    **dict.fromkeys(SUMMARIES, DateSlicing((ARRIVAL_DATE, ARRIVAL_HOUR_START))),
}
