"""Storage for the fact table of predicted delays per trip, stop and capture."""

import logging
from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from railclock.frames import to_ddl
from railclock.functions.times import (
    SECONDS_PER_HOUR,
    epoch_day,
    epoch_hour,
    local_date,
)
from railclock.operators.delays import DELAY, FACT_COLUMNS, FACT_KEY
from railclock.operators.histograms import FREQUENCY
from railclock.operators.summaries import ARRIVAL, build_hourly_delay_histogram
from railclock.operators.upsert import MERGE_ACTION, REFUSED, upsert
from railclock.quality.freshness import get_latest_capture_time
from railclock.settings import LOOKBACK
from railclock.sources.partitions import date_partition
from railclock.storage.table import TableFragment, Table

log = logging.getLogger(__name__)

ROWS_SCHEMA = to_ddl({**FACT_COLUMNS, MERGE_ACTION: "string"})
QUARANTINE_SCHEMA = to_ddl({**FACT_COLUMNS, "copies": "bigint"})
COUNTS_SCHEMA = (
    f"capture_hour bigint, stop_id string, route_id string, {ARRIVAL} timestamp,"
    f" {DELAY} bigint, {FREQUENCY} bigint"
)

# Sentinel capture hour for rows rejected by a merge. This partition is never published.
QUARANTINE_PARTITION = -(2**62)


class StoredFact:
    """Fact table partitioned by capture hour, so a merge rewrites only the hours it reads."""

    def __init__(self, spark: SparkSession, path: str):
        is_rejected = col(MERGE_ACTION) == REFUSED
        hour = when(is_rejected, QUARANTINE_PARTITION).otherwise(
            epoch_hour("ingested_at_utc")
        )
        day = epoch_day("ingested_at_utc")
        arrival_date = date_partition(local_date(ARRIVAL))
        self.table = Table(spark, f"{path}/rows", ROWS_SCHEMA, hour)
        self.quarantine = Table(spark, f"{path}/quarantine", QUARANTINE_SCHEMA, day)
        self.counts = Table(spark, f"{path}/delay_counts", COUNTS_SCHEMA, arrival_date)
        self.backfill_changes = Table(spark, f"{path}/backfill_changes")

    def read(self, hours: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only the given capture hours (hours since the Unix epoch)."""
        return self.table.read_partitions(hours).drop(MERGE_ACTION)

    def read_with_actions(self) -> DataFrame:
        """Read all rows, each with its ``merge_action`` from the latest merge."""
        latest = self.table.current()
        unchanged_df = self.table.read(
            lambda fragment: fragment.version < latest.number
        )
        return self.table.read_last_write().unionByName(
            unchanged_df.withColumn(MERGE_ACTION, lit("kept"))
        )

    def lookback_bound(self, lookback: timedelta = LOOKBACK) -> datetime | None:
        """Return the next merge's exclusive lower bound on capture time, or ``None`` if empty."""
        version = self.table.current()
        hours = (
            {fragment.partition for fragment in version.pieces} - {None}
            if version
            else set()
        )
        return (
            get_latest_capture_time(self.read([max(hours)])) - lookback
            if hours
            else None
        )

    def rebuild(self, df: DataFrame) -> DataFrame:
        """Overwrite and return the fact table, keeping duplicate keys and clearing the quarantine."""
        stored_df = self.table.replace(df.withColumn(MERGE_ACTION, lit("inserted")))
        if self.quarantine.exists():
            self.quarantine.replace(self.quarantine.read_partitions([]))
        return stored_df.drop(MERGE_ACTION)

    def merge(
        self,
        df: DataFrame,
        cutoff: datetime | None,
        late_hours: Collection[int] = (),
        many_copies: bool = False,
    ) -> DataFrame:
        """Upsert the rows captured strictly after ``cutoff``, or in one of the ``late_hours``.

        Nothing is deleted. Incoming rows with duplicate keys are all quarantined, because picking
        one would hide an upstream error. Existing rows for those keys are left unchanged.
        ``df`` is read once and written once. See :func:`upsert` for ``many_copies``.
        Returns the rows of the rewritten hourly partitions.
        """

        def is_in_merge_window(fragment: TableFragment) -> bool:
            hour = fragment.partition
            return (
                cutoff is None
                or hour in late_hours
                or hour >= cutoff.timestamp() // SECONDS_PER_HOUR
            )

        if cutoff is not None:
            is_late = epoch_hour("ingested_at_utc").isin([*late_hours])
            df = df.filter((col("ingested_at_utc") > cutoff) | is_late)
        target_df = self.table.read(is_in_merge_window)
        source_df = df.select(*FACT_COLUMNS)
        staged = self.table.prepare(upsert(target_df, source_df, FACT_KEY, many_copies))
        merged = [
            fragment
            for fragment in staged.pieces
            if fragment.partition != QUARANTINE_PARTITION
        ]
        if rejected := set(staged.pieces).difference(merged):
            log.warning("rows with a repeated key go to %s", self.quarantine.path)
            self._set_aside(self.table.read_pieces(rejected, staged.schema))
        version = self.table.over_current(staged._replace(pieces=merged))
        return self.table.publish(version).drop(MERGE_ACTION)

    def delay_counts(self) -> DataFrame:
        """Return the delay histogram per stop, route and arrival hour, used to build summaries.

        The histogram is stored by arrival date and refreshed incrementally. Only capture hours
        written since the last call are recomputed, and only the date partitions containing their
        old or new rows are rewritten.
        """
        latest = self.table.current()
        processed_version = self.counts.progress() or 0
        if latest is None or latest.number == processed_version:
            return self.counts.read()
        if (replaced_df := self._replaced_since(processed_version)) is None:
            return self.counts.replace(
                _build_delay_histogram(self.read()), latest.number
            )
        hours = self.table.changed_since(processed_version)
        dates = self.counts.partitions_of(replaced_df.unionByName(self.read(hours)))
        unchanged_df = self.counts.read_partitions(dates).filter(
            ~col("capture_hour").isin([*hours])
        )
        histogram_df = unchanged_df.unionByName(
            _build_delay_histogram(self.read(hours))
        )
        self.counts.replace_partitions(histogram_df, latest.number, also=dates)
        return self.counts.read()

    def _replaced_since(self, version_number: int) -> DataFrame | None:
        """Return a version's since-replaced rows, or ``None`` if all were replaced or if unknown."""
        previous = self.table.version(version_number)
        replaced = (
            set(previous.pieces).difference(self.table.current().pieces)
            if previous
            else set()
        )
        if previous is None or len(replaced) == len(previous.pieces):
            return None
        if not all(
            map(self.table.version, {fragment.version for fragment in replaced})
        ):
            return None
        return self.table.read_pieces(replaced, previous.schema).drop(MERGE_ACTION)

    def _set_aside(self, rejected_df: DataFrame) -> None:
        """Quarantine the distinct rejected rows, with their occurrence count in ``copies``.

        Every merge within the lookback window detects the same conflict again, so previously
        quarantined rows with the same key are replaced.
        """
        existing_df = self.quarantine.read_partitions_of(rejected_df)
        retained_df = existing_df.join(
            rejected_df.select(*FACT_KEY).distinct(), list(FACT_KEY), "left_anti"
        )
        deduplicated_df = rejected_df.groupBy(*FACT_COLUMNS).agg(
            count("*").alias("copies")
        )
        self.quarantine.replace_partitions(deduplicated_df.unionByName(retained_df))


def _build_delay_histogram(fact_df: DataFrame) -> DataFrame:
    with_hour_df = fact_df.withColumn("capture_hour", epoch_hour("ingested_at_utc"))
    return build_hourly_delay_histogram(
        with_hour_df, "capture_hour", "stop_id", "route_id"
    )
