"""Source freshness checks for the prediction history."""

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from railclock.functions.times import seconds_between
from railclock.settings import ERROR_AFTER, WARN_AFTER
from railclock.sources.partitions import captured_from

log = logging.getLogger(__name__)


class StaleSourceError(RuntimeError):
    """Raised when the history has no capture within the freshness threshold."""


def get_latest_capture_time(df: DataFrame) -> datetime | None:
    """Return the maximum ``ingested_at_utc`` as a UTC datetime, or ``None`` if ``df`` is empty."""
    return _collect_utc_timestamp(df, F.max("ingested_at_utc"))


def get_earliest_capture_time(df: DataFrame) -> datetime | None:
    """Return the minimum ``ingested_at_utc`` as a UTC datetime, or ``None`` if ``df`` is empty."""
    return _collect_utc_timestamp(df, F.min("ingested_at_utc"))


def freshness_status(
    age_seconds: Column, warn_after: timedelta, error_after: timedelta
) -> Column:
    """Classify an age as ``pass``, ``warn`` or ``error``. Thresholds must be strictly exceeded."""
    return (
        when(age_seconds > error_after.total_seconds(), "error")
        .when(age_seconds > warn_after.total_seconds(), "warn")
        .otherwise("pass")
    )


def compute_feed_freshness(
    history_df: DataFrame,
    as_of: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return each feed's latest capture time, age in seconds at ``as_of``, and freshness status."""
    return (
        history_df.groupBy("feed_id")
        .agg(F.max("ingested_at_utc").alias("latest_ingested_at"))
        .withColumn("age_seconds", seconds_between("latest_ingested_at", lit(as_of)))
        .withColumn(
            "status", freshness_status(col("age_seconds"), warn_after, error_after)
        )
    )


def require_fresh(
    history_df: DataFrame,
    as_of: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> None:
    """Warn or raise :class:`StaleSourceError` if the latest capture across all feeds is stale.

    Only captures no older than ``error_after`` are scanned, so older files are pruned.
    """
    latest_capture_time = get_latest_capture_time(
        captured_from(history_df, as_of - error_after)
    )
    require_fresh_timestamp(latest_capture_time, as_of, warn_after, error_after)


def require_fresh_timestamp(
    latest_capture_time: datetime | None,
    as_of: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> None:
    """Apply the :func:`require_fresh` check to a precomputed latest capture time."""
    if latest_capture_time is None or as_of - latest_capture_time > error_after:
        raise StaleSourceError(
            f"nothing was captured in the {error_after} before {as_of}"
        )
    if as_of - latest_capture_time > warn_after:
        log.warning(
            "the newest capture, %s, is %s old",
            latest_capture_time,
            as_of - latest_capture_time,
        )


def _collect_utc_timestamp(df: DataFrame, agg_expr: Column) -> datetime | None:
    """Collect a UTC timestamp via epoch microseconds, since PySpark would use the local time zone."""
    (micros,) = df.agg(unix_micros(agg_expr)).first()
    if micros is None:
        return None
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)
