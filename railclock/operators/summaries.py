"""The three hourly summary tables used by the dashboard.

Rows are grouped by predicted arrival hour, not capture hour. Medians cannot be rolled up, so
each summary is computed from the underlying delays: either fact rows or the output of
:func:`build_hourly_delay_histogram`. Inputs must already be filtered to the route scope.
"""

from pyspark.sql import DataFrame

from railclock.functions.times import local_date, local_hour, local_hour_start
from railclock.operators.delays import DELAY
from railclock.operators.histograms import build_histogram
from railclock.operators.metrics import METRIC_COLUMNS, compute_delay_metrics
from railclock.settings import LOCAL_ZONE, TOLERANCE_SECONDS

ARRIVAL = "predicted_arrival_time"
ARRIVAL_DATE = "predicted_arrival_date_ny"
ARRIVAL_HOUR = "predicted_arrival_hour_ny"
ARRIVAL_HOUR_START = "predicted_arrival_hour_ts_ny"


def route_delay_summary(
    fact: DataFrame, tolerance: int = TOLERANCE_SECONDS, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute delay metrics per route and hour. A local hour repeated by DST yields two rows."""
    hourly = fact.withColumn(ARRIVAL, local_hour_start(ARRIVAL, zone))
    metrics = compute_delay_metrics(hourly, ["route_id", ARRIVAL], tolerance)
    hour_columns = ARRIVAL_DATE, ARRIVAL_HOUR, ARRIVAL_HOUR_START
    return with_local_arrival(metrics, zone).select(
        "route_id", *hour_columns, *METRIC_COLUMNS
    )


def stop_route_delay_summary(
    fact: DataFrame, tolerance: int = TOLERANCE_SECONDS, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute delay metrics per stop, route, local date and local hour."""
    df = with_local_arrival(fact, zone)
    return compute_delay_metrics(
        df, ["stop_id", "route_id", ARRIVAL_DATE, ARRIVAL_HOUR], tolerance
    )


def stop_delay_summary(
    fact: DataFrame, tolerance: int = TOLERANCE_SECONDS, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute delay metrics per stop, local date and local hour, across routes."""
    df = with_local_arrival(fact, zone)
    return compute_delay_metrics(df, ["stop_id", ARRIVAL_DATE, ARRIVAL_HOUR], tolerance)


def build_hourly_delay_histogram(
    fact: DataFrame, *keys: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build a delay histogram per ``keys`` and arrival time, truncated to the local hour.

    Its size scales with the transit network and the hours covered, not the prediction count.
    """
    hourly = fact.withColumn(ARRIVAL, local_hour_start(ARRIVAL, zone))
    return build_histogram(hourly, [*keys, ARRIVAL], DELAY)


def with_local_arrival(df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add the predicted arrival's local date, local hour and start-of-hour timestamp."""
    return df.withColumns(
        {
            ARRIVAL_DATE: local_date(ARRIVAL, zone),
            ARRIVAL_HOUR: local_hour(ARRIVAL, zone),
            ARRIVAL_HOUR_START: local_hour_start(ARRIVAL, zone),
        }
    )
