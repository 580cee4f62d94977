"""Dashboard filters, rankings and trends based on the hourly summaries."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, isnotnull, lag, row_number, when

from railclock.functions.numbers import rounded_ratio
from railclock.functions.times import SECONDS_PER_HOUR, seconds_between
from railclock.operators.metrics import METRIC_COLUMNS
from railclock.operators.summaries import ARRIVAL_DATE, ARRIVAL_HOUR, ARRIVAL_HOUR_START
from railclock.settings import LOCAL_ZONE

MEAN_DELAY = "avg_predicted_delay_seconds"
RANKING_SIZE = 10


@dataclass(frozen=True)
class Filters:
    """Filters selected by a dashboard user. ``None`` leaves a dimension unfiltered."""

    routes: Sequence[str] | None = None
    first_date: date | None = None
    last_date: date | None = None
    hours: Sequence[int] | None = None


def summary_slice(summary: DataFrame, filters: Filters) -> DataFrame:
    """Return the summary rows that match all filters. Both date bounds are inclusive."""
    if filters.routes is not None:
        summary = summary.filter(col("route_id").isin(list(filters.routes)))
    if filters.first_date is not None:
        summary = summary.filter(col(ARRIVAL_DATE) >= filters.first_date)
    if filters.last_date is not None:
        summary = summary.filter(col(ARRIVAL_DATE) <= filters.last_date)
    if filters.hours is not None:
        summary = summary.filter(col(ARRIVAL_HOUR).isin(list(filters.hours)))
    return summary


def filter_by_arrival_date(
    history: DataFrame, filters: Filters, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Filter raw updates to the selected arrival dates in a way that allows predicate pushdown."""

    def to_epoch_seconds(day: date, time_of_day: time) -> int:
        return int(datetime.combine(day, time_of_day, ZoneInfo(zone)).timestamp())

    arrival = col("arrival_time_epoch")
    if filters.first_date is not None:
        history = history.filter(
            arrival >= to_epoch_seconds(filters.first_date, time.min)
        )
    if filters.last_date is not None:
        history = history.filter(
            arrival <= to_epoch_seconds(filters.last_date, time(23, 59, 59, fold=1))
        )
    return history


def get_most_delayed(
    summary: DataFrame, keys: Sequence[str], size: int = RANKING_SIZE
) -> DataFrame:
    """Return the top ``size`` groups by mean delay, weighting hourly means by prediction count.

    Groups with a null delay sort last, and ties are broken by ascending key.
    """
    delay_centiseconds = f"CAST({MEAN_DELAY} * 100 AS decimal(16, 0))"
    weighted_mean = rounded_ratio(
        f"sum({delay_centiseconds} * prediction_count)", "100 * sum(prediction_count)"
    )
    groups = summary.groupBy(*keys).agg(
        F.sum("prediction_count").alias("prediction_count"),
        weighted_mean.cast(METRIC_COLUMNS[MEAN_DELAY]).alias(MEAN_DELAY),
    )
    order_by = [desc_nulls_last(MEAN_DELAY), *keys]
    rank = row_number().over(Window.orderBy(*order_by))
    return groups.orderBy(*order_by).limit(size).select(rank.alias("delay_rank"), "*")


def route_hourly_trend(route_summary: DataFrame) -> DataFrame:
    """Return each route's time series of hourly mean delays, with the hour-over-hour change."""
    window = Window.partitionBy("route_id").orderBy(ARRIVAL_HOUR_START)
    is_consecutive = (
        seconds_between(lag(ARRIVAL_HOUR_START).over(window), ARRIVAL_HOUR_START)
        == SECONDS_PER_HOUR
    )
    change = when(is_consecutive, col(MEAN_DELAY) - lag(MEAN_DELAY).over(window))
    return route_summary.filter(isnotnull(ARRIVAL_HOUR_START)).select(
        "route_id",
        ARRIVAL_HOUR_START,
        row_number().over(window).alias("point_number"),
        "prediction_count",
        MEAN_DELAY,
        change.cast(METRIC_COLUMNS[MEAN_DELAY]).alias("change_seconds"),
    )
