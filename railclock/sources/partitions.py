"""Partition layout and partition pruning filters for the prediction history.

Refreshes filter by capture time, while ingestion filters by header epoch. The two nearly
always fall on the same day, so partitioning by both adds few extra partitions.
Data without the partition columns relies on Parquet statistics alone for data skipping.
"""

from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    nullifzero,
    pmod,
    unix_date,
)

from railclock.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, local_date
from railclock.sources.schemas import EPOCH

PARTITION_COLUMNS = {"capture_date": "date", "header_day": "bigint"}
DAY_PARTITIONS = 1024


def day_partition(day: Column) -> Column:
    """Map a day number to a partition. The modulo caps the partition count for outlier dates."""
    return pmod(day, DAY_PARTITIONS)


def date_partition(day: Column) -> Column:
    """Map a date to a partition. Nulls get a dedicated partition."""
    return coalesce(day_partition(unix_date(day)), lit(DAY_PARTITIONS))


def header_day_partition() -> Column:
    """Return the day partition for a snapshot's header epoch."""
    return day_partition(expr(f"{EPOCH} div {SECONDS_PER_DAY}"))


def with_partition_columns(updates: DataFrame) -> DataFrame:
    """Add the partition columns to raw stop updates."""
    return updates.withColumns(
        {
            "capture_date": local_date("ingested_at_utc", "UTC"),
            "header_day": header_day_partition(),
        }
    )


def captured_from(history: DataFrame, start: datetime) -> DataFrame:
    """Return the rows captured at or after ``start``."""
    recent = history.filter(col("ingested_at_utc") >= start)
    return _filter_partitions(
        recent, col("capture_date") >= start.astimezone(timezone.utc).date()
    )


def filter_by_capture_hours(history: DataFrame, hours: Collection[int]) -> DataFrame:
    """Return rows captured in the given epoch hours, merging consecutive hours into ranges."""
    range_starts = sorted(hour for hour in hours if hour - 1 not in hours)
    range_ends = sorted(hour for hour in hours if hour + 1 not in hours)
    range_predicates = [
        f"ingested_at_utc >= timestamp_seconds({first * SECONDS_PER_HOUR})"
        f" AND ingested_at_utc < timestamp_seconds({(last + 1) * SECONDS_PER_HOUR})"
        for first, last in zip(range_starts, range_ends, strict=True)
    ]
    partition_predicate = unix_date("capture_date").isin(
        [*{hour // 24 for hour in hours}]
    )
    return _filter_partitions(
        history.filter(" OR ".join(["false", *range_predicates])), partition_predicate
    )


def prune_by_epochs(history: DataFrame, headers: DataFrame) -> DataFrame:
    """Prune the history to a superset of the rows whose epoch appears in ``headers``.

    Epoch 0 is the sentinel for a missing header timestamp. It is excluded from the min/max
    epoch range, which would otherwise cover the entire history.
    """
    epoch = col(EPOCH)
    nonzero_epoch = nullifzero(EPOCH)
    min_epoch, max_epoch, header_days = headers.agg(
        F.min(nonzero_epoch), F.max(nonzero_epoch), collect_set(header_day_partition())
    ).first()
    candidates = history.filter(
        (epoch == 0) | epoch.between(min_epoch or 0, max_epoch or 0)
    )
    return _filter_partitions(candidates, col("header_day").isin(header_days))


def _filter_partitions(history: DataFrame, predicate: Column) -> DataFrame:
    if PARTITION_COLUMNS.keys() <= set(history.columns):
        return history.filter(predicate | predicate.isNull())
    return history
