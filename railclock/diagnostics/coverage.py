"""Diagnostics for coverage and gaps in the prediction history."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lead,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from railclock.functions.casts import epoch_to_timestamp
from railclock.functions.times import (
    SECONDS_PER_HOUR,
    epoch_hour,
    local_date,
    local_hour_start,
    seconds_between,
)
from railclock.operators.histograms import (
    count_where,
    build_histogram,
    summarize_histogram,
)
from railclock.quality.freshness import get_latest_capture_time, freshness_status
from railclock.settings import CAPTURE_INTERVAL, ERROR_AFTER, WARN_AFTER
from railclock.sources.schemas import EPOCH, SNAPSHOT_KEY
from railclock.storage.scratch import materialize

SNAPSHOTS_PER_HOUR = timedelta(hours=1) // CAPTURE_INTERVAL


def summarize_stored_captures(history: DataFrame) -> DataFrame:
    """Count the rows and distinct trips stored in the history for each capture."""
    return history.groupBy(*SNAPSHOT_KEY, "ingested_at_utc").agg(
        count("*").alias("row_count"), count_distinct("trip_id").alias("trip_count")
    )


def compute_hourly_coverage(
    history: DataFrame, expected_snapshots: int = SNAPSHOTS_PER_HOUR
) -> DataFrame:
    """Count snapshots per feed and UTC hour across the full history, including empty hours."""
    hourly_counts = materialize(
        history.groupBy("feed_id", epoch_hour("ingested_at_utc").alias("hour")).agg(
            count_distinct(EPOCH).alias("snapshots"),
            count("*").alias("update_rows"),
        )
    )
    min_hour, max_hour = hourly_counts.agg(F.min("hour"), F.max("hour")).first()
    all_hours = explode(
        sequence(lit(min_hour).cast("bigint"), lit(max_hour).cast("bigint"))
    )
    return (
        hourly_counts.select("feed_id")
        .distinct()
        .withColumn("hour", all_hours)
        .join(hourly_counts, ["feed_id", "hour"], "left")
        .fillna(0)
        .select(
            "feed_id",
            timestamp_seconds(col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
            "snapshots",
            "update_rows",
            (col("snapshots") >= expected_snapshots).alias("complete"),
        )
    )


def compute_publication_lag(
    history: DataFrame, stalled_after: timedelta = CAPTURE_INTERVAL
) -> DataFrame:
    """Summarize the lag from snapshot publication to capture, per feed and UTC hour.

    The freshness check uses capture time, so a feed that keeps serving stale data passes it.
    Those hours are flagged as ``stalled`` here. Lag is null without a valid header timestamp.
    """
    published_at = when(col(EPOCH) != 0, epoch_to_timestamp(EPOCH))
    lags = (
        history.select(*SNAPSHOT_KEY, "ingested_at_utc")
        .distinct()
        .select(
            "feed_id",
            local_hour_start("ingested_at_utc", "UTC").alias("hour_start"),
            seconds_between(published_at, "ingested_at_utc").alias("lag"),
        )
    )
    group_key = ["feed_id", "hour_start"]
    extra_aggs = count_where("true").alias("captures"), F.max("lag").alias(
        "max_lag_seconds"
    )
    return summarize_histogram(
        build_histogram(lags, group_key, "lag"), group_key, "lag", *extra_aggs
    ).selectExpr(
        *group_key,
        "captures",
        "median AS median_lag_seconds",
        "max_lag_seconds",
        f"(max_lag_seconds > {int(stalled_after.total_seconds())}) IS TRUE AS stalled",
    )


def sessionize_captures(
    history: DataFrame, session_gap: timedelta = WARN_AFTER
) -> DataFrame:
    """Group each feed's captures into sessions spanning ``first_capture`` to ``last_capture``.

    Timestamps are truncated to seconds. In a streaming query, the session window keeps
    one state row per session, and a late capture merges with its adjacent sessions.
    """
    captured_at = timestamp_seconds(unix_seconds("ingested_at_utc")).alias("captured")
    session_window = F.session_window(
        "captured", f"{int(session_gap.total_seconds())} seconds"
    )
    return (
        history.select("feed_id", captured_at)
        .groupBy("feed_id", session_window)
        .agg(
            F.min("captured").alias("first_capture"),
            F.max("captured").alias("last_capture"),
        )
        .drop("session_window")
    )


def capture_gaps(
    sessions: DataFrame,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Find gaps over ``warn_after`` between a feed's sessions from :func:`sessionize_captures`."""
    next_start = lead("first_capture").over(
        Window.partitionBy("feed_id").orderBy("first_capture")
    )
    return (
        sessions.select(
            "feed_id",
            col("last_capture").alias("gap_start"),
            next_start.alias("gap_end"),
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .withColumn(
            "status", freshness_status(col("gap_seconds"), warn_after, error_after)
        )
        .filter("status != 'pass'")
    )


def compute_daily_volumes(history: DataFrame) -> DataFrame:
    """Count rows and snapshots per feed and UTC capture date; all but the latest are ``closed``."""
    latest_capture = get_latest_capture_time(history)
    capture_date = local_date("ingested_at_utc", "UTC").alias("capture_date")
    is_closed = col("capture_date") < lit(
        latest_capture and latest_capture.date()
    ).cast("date")
    return (
        history.groupBy("feed_id", capture_date)
        .agg(count("*").alias("row_count"), count_distinct(EPOCH).alias("snapshots"))
        .select(
            "feed_id",
            "capture_date",
            is_closed.alias("closed"),
            "row_count",
            "snapshots",
        )
    )
