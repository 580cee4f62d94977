"""Emit one alert per trip when it is predicted late in three consecutive captures."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    min_by,
    row_number,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from railclock.functions.times import epoch_hour
from railclock.operators.delays import DELAY, FACT_KEY, TRIP_KEY
from railclock.plans.models import FACT
from railclock.settings import TOLERANCE_SECONDS
from railclock.storage.journal import AppendOnlyTable
from railclock.storage.scratch import materialize
from railclock.storage.warehouse import Warehouse
from railclock.streaming.batches import batch_models, staged_predictions, start_batches

STREAK_LENGTH = 3
SERVICE_DATE_COLUMN = "realtime_trip_start_date"
TRIP_SCHEMA = f"realtime_trip_id string, {SERVICE_DATE_COLUMN} date"
ALERTS_SCHEMA = (
    f"{TRIP_SCHEMA}, late_since timestamp, alerted_at timestamp, delay_seconds bigint"
)
READINGS_SCHEMA = f"{TRIP_SCHEMA}, ingested_at_utc timestamp, delay_seconds bigint"


def late_trip_alerts(warehouse: Warehouse) -> AppendOnlyTable:
    """Return the table :func:`start_late_trip_alerts` appends to, partitioned by service date."""
    return warehouse.report("late_trip_alerts", ALERTS_SCHEMA, by=[SERVICE_DATE_COLUMN])


def start_late_trip_alerts(
    updates: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    tolerance: int = TOLERANCE_SECONDS,
) -> StreamingQuery:
    """Append an alert for each trip's first late streak.

    Batches must arrive in capture-time order. A state table holds each trip's last two readings
    between batches. Alerts are written before the state, so none are lost when a batch is
    replayed after a failure between the two writes.
    """
    alerts_table = late_trip_alerts(warehouse)
    state_table = warehouse.stream_table(
        "late_trip_readings", READINGS_SCHEMA, unix_date(SERVICE_DATE_COLUMN)
    )
    recency_rank = row_number().over(
        Window.partitionBy(*TRIP_KEY).orderBy(desc("ingested_at_utc"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.progress() == batch_id:
            return
        new_readings = materialize(
            compute_trip_readings(batch_models(batch_df, warehouse)[FACT])
        )
        readings = state_table.read_partitions_of(new_readings).unionByName(
            new_readings
        )
        streaks = find_first_late_streaks(readings, tolerance)
        first_date, last_date = new_readings.agg(
            F.min(SERVICE_DATE_COLUMN), F.max(SERVICE_DATE_COLUMN)
        ).first()
        existing_alerts = alerts_table.read().filter(
            col(SERVICE_DATE_COLUMN).between(first_date, last_date)
        )
        alerts_table.append(
            streaks.join(existing_alerts, list(TRIP_KEY), "left_anti").hint(
                "rebalance", SERVICE_DATE_COLUMN
            )
        )
        latest_readings = (
            readings.withColumn("age", recency_rank)
            .filter(col("age") < STREAK_LENGTH)
            .drop("age")
        )
        state_table.replace_partitions(latest_readings, batch_id)

    return start_batches(
        staged_predictions(updates), process_batch, warehouse, "late_trip_alerts", every
    )


def compute_trip_readings(fact_df: DataFrame) -> DataFrame:
    """Return each trip's maximum delay per capture, excluding duplicated keys as a merge does."""
    return (
        fact_df.groupBy(*FACT_KEY)
        .agg(
            count("*").alias("copies"),
            F.max(SERVICE_DATE_COLUMN).alias(SERVICE_DATE_COLUMN),
            F.max(DELAY).alias(DELAY),
        )
        .filter(f"copies = 1 AND {DELAY} IS NOT NULL")
        .groupBy(*TRIP_KEY, "ingested_at_utc")
        .agg(F.max(DELAY).alias("delay_seconds"))
    )


def find_first_late_streaks(
    readings: DataFrame, tolerance: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Find each trip's first three consecutive readings above the tolerance.

    Readings are windowed by trip and capture hour. A streak that spans hours contains only
    readings at hour boundaries, so only those rows go through the per-trip window.
    """
    hour_window = Window.partitionBy(*TRIP_KEY, "hour").orderBy("ingested_at_utc")
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("ingested_at_utc")
    hourly_readings = readings.withColumn("hour", epoch_hour("ingested_at_utc"))
    lag_hour, lead_hour = (
        offset_fn("hour", STREAK_LENGTH - 1).over(hour_window)
        for offset_fn in (lag, lead)
    )
    boundary_readings = hourly_readings.withColumn(
        "at_end", lag_hour.isNull() | lead_hour.isNull()
    ).filter("at_end")
    cross_hour_streaks = _find_late_streaks(
        boundary_readings, trip_window, tolerance
    ).filter(epoch_hour("late_since") != epoch_hour("alerted_at"))
    return (
        _find_late_streaks(hourly_readings, hour_window, tolerance)
        .unionByName(cross_hour_streaks)
        .groupBy(*TRIP_KEY)
        .agg(
            F.min("late_since").alias("late_since"),
            F.min("alerted_at").alias("alerted_at"),
            min_by("delay_seconds", "alerted_at").alias("delay_seconds"),
        )
    )


def _find_late_streaks(
    readings: DataFrame, window: WindowSpec, tolerance: int
) -> DataFrame:
    late_count = count_if(col("delay_seconds") > tolerance).over(
        window.rowsBetween(1 - STREAK_LENGTH, 0)
    )
    return readings.select(
        *TRIP_KEY,
        lag("ingested_at_utc", STREAK_LENGTH - 1).over(window).alias("late_since"),
        col("ingested_at_utc").alias("alerted_at"),
        "delay_seconds",
        late_count.alias("late_readings"),
    ).filter(col("late_readings") == STREAK_LENGTH)
