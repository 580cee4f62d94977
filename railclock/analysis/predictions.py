"""Analyze how arrival predictions change across feed captures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    count_if,
    floor,
    greatest,
    lit,
    struct,
    unix_micros,
)

from railclock.functions.times import seconds_between
from railclock.operators.delays import CALL_KEY, DELAY, FACT_COLUMNS
from railclock.operators.skew import salted_join
from railclock.settings import PLAUSIBLE_DELAY_SECONDS, TOLERANCE_SECONDS

HORIZON_STEP_MINUTES = 5


def usable_predictions(
    fact: DataFrame, max_abs_delay: int = PLAUSIBLE_DELAY_SECONDS
) -> DataFrame:
    """Keep rows with a plausible delay, excluding nulls, epoch-0 arrivals and wrong-day matches."""
    return fact.filter(F.abs(DELAY) <= max_abs_delay)


def earliest_prediction() -> Column:
    """Return an aggregate that selects a stop call's earliest captured fact row as a struct."""
    return _first_row_by(unix_micros("ingested_at_utc"))


def latest_prediction() -> Column:
    """Return an aggregate that selects a stop call's latest captured fact row as a struct."""
    return _first_row_by(-unix_micros("ingested_at_utc"))


def latest_predictions(fact: DataFrame) -> DataFrame:
    """Return the latest valid prediction per trip and stop, the best proxy for actual arrival.

    ``captures`` counts the distinct capture times with a valid prediction for that stop call.
    """
    by_call = usable_predictions(fact).groupBy(*CALL_KEY)
    capture_count = count_distinct("ingested_at_utc")
    latest = by_call.agg(
        latest_prediction().alias("last"), capture_count.alias("captures")
    )
    return latest.select(*CALL_KEY, "last.*", "captures").select(
        *FACT_COLUMNS, "captures"
    )


def compute_error_by_horizon(
    fact: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
    hot_trips: DataFrame | None = None,
) -> DataFrame:
    """Compute the error of earlier predictions against the final one, by route and horizon."""
    # Identical filters on both sides of the join let Spark reuse one shuffle of the history.
    fact = fact.filter("ingested_at_utc IS NOT NULL")
    final_predictions = latest_predictions(fact).selectExpr(
        *CALL_KEY,
        "ingested_at_utc AS final_capture",
        "predicted_arrival_time AS final_arrival"
    )
    lead_seconds = greatest(
        seconds_between("ingested_at_utc", "predicted_arrival_time"), lit(0)
    )
    horizon = floor(lead_seconds / (60 * HORIZON_STEP_MINUTES)) * HORIZON_STEP_MINUTES
    error = seconds_between("final_arrival", "predicted_arrival_time")
    count = F.count("*")
    return (
        salted_join(usable_predictions(fact), final_predictions, CALL_KEY, hot_trips)
        .filter("ingested_at_utc < final_capture")
        .groupBy("route_id", horizon.alias("horizon_minutes"))
        .agg(
            count.alias("prediction_count"),
            (F.sum(error) / count).alias("mean_error_seconds"),
            (F.sum(F.abs(error)) / count).alias("mean_abs_error_seconds"),
            (count_if(F.abs(error) <= tolerance) / count).alias(
                "share_within_tolerance"
            ),
        )
    )


def _first_row_by(capture_order: Column) -> Column:
    """Select the first row by capture order, then absolute delay; other fields break ties stably."""
    return F.min(
        struct(
            capture_order.alias("capture_order"),
            F.abs(DELAY).alias("distance"),
            "predicted_arrival_time",
            "scheduled_arrival_utc",
            "static_trip_id",
            "route_id",
            "ingested_at_utc",
            DELAY,
        )
    )
