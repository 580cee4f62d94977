"""Compaction of the small files created by five-minute appends to the history."""

import logging
import math
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, regexp_extract, xxhash64

from railclock.frames import create_local_dataframe
from railclock.quality.freshness import get_latest_capture_time
from railclock.sources.partitions import PARTITION_COLUMNS, captured_from
from railclock.sources.schemas import STOP_UPDATE_COLUMNS
from railclock.storage.history import (
    History,
    HistoryListing,
    compacted_folder,
    file_name,
)
from railclock.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 512 << 20
REPORT_SCHEMA = (
    "capture_date date, files_before bigint, files_after bigint, row_count bigint"
)


class CompactionError(RuntimeError):
    """Raised when the compacted files do not contain the same rows as the source files."""


class DayCompactionResult(NamedTuple):
    """File and row counts for one compacted capture date."""

    capture_date: date
    files_before: int
    files_after: int
    row_count: int


class DayFileStats(NamedTuple):
    """A day's file count, small file count (under half the target size) and total bytes."""

    count: int
    small: int
    size: int


def compact_history(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[DayCompactionResult]:
    """Compact each closed date partition that has multiple small files, sorting by capture time.

    A partition is closed once the history contains a later date. New files are read back and
    validated against the originals, then published atomically through one small metadata file.
    The originals remain until a retention job deletes them, so readers and streams are unaffected
    and ingestion can run concurrently. A partition is recompacted only if it has since received
    a late capture. Results are also appended to the ``history_compaction`` report.
    """
    history = warehouse.history
    listing = warehouse.history.listing()
    closed_days = _list_closed_days(history, listing)
    appended_files = _list_files(
        history, [f"{history.path}/capture_date={day}" for day in closed_days]
    )
    uncompacted_files = appended_files.join(
        listing.loose, file_name("path") == col("file"), "left_semi"
    )
    pass_by_day = {
        day: listing.compacted[day]["pass"]
        for day in closed_days
        if day in listing.compacted
    }
    file_stats = _collect_daily_file_stats(
        uncompacted_files.union(_list_compacted_files(history, pass_by_day)),
        target_file_bytes,
    )
    if not (
        stats_before := {
            day: stats for day, stats in file_stats.items() if stats.small > 1
        }
    ):
        return []

    pass_number = history.compactions.begin()
    source_df = listing.rows.filter(
        col("capture_date").isin([*map(date.fromisoformat, stats_before)])
    )
    num_partitions = sum(
        math.ceil(stats.size / target_file_bytes) for stats in stats_before.values()
    )
    sort_key = *PARTITION_COLUMNS, "ingested_at_utc", "feed_id", "trip_id", "stop_id"
    sorted_df = source_df.repartitionByRange(
        num_partitions, *sort_key
    ).sortWithinPartitions(*sort_key)
    writer = sorted_df.write.partitionBy(*PARTITION_COLUMNS)
    writer.parquet(f"{history.compacted_path}/pass={pass_number}")

    new_pass_by_day = dict.fromkeys(stats_before, pass_number)
    checksums = _compute_daily_checksums(source_df)
    if _compute_daily_checksums(history.read_compacted(new_pass_by_day)) != checksums:
        raise CompactionError(
            f"pass {pass_number} differs from the history and was not published"
        )
    history.publish_compaction(pass_number, listing, [*stats_before])

    stats_after = _collect_daily_file_stats(
        _list_compacted_files(history, new_pass_by_day), target_file_bytes
    )
    report = [
        DayCompactionResult(
            date.fromisoformat(day),
            stats_before[day].count,
            stats_after[day].count,
            checksums[day][0],
        )
        for day in sorted(stats_before)
    ]
    report_df = create_local_dataframe(history.spark, report, REPORT_SCHEMA).coalesce(1)
    warehouse.report("history_compaction").append(report_df)
    log.info("compacted %s", report)
    return report


def _list_closed_days(history: History, listing: HistoryListing) -> list[str]:
    """List the days with uncompacted files that precede the latest day in the full history."""
    if not (days := listing.loose_per_day):
        return []
    last_day_start = datetime.fromisoformat(max(days)).replace(tzinfo=timezone.utc)
    latest_capture = get_latest_capture_time(
        captured_from(history.with_archive(listing.rows), last_day_start)
    )
    return [day for day in days if day < latest_capture.date().isoformat()]


def _list_compacted_files(history: History, pass_by_day: dict[str, int]) -> DataFrame:
    folders = (
        compacted_folder(pass_number, day) for day, pass_number in pass_by_day.items()
    )
    return _list_files(
        history, [f"{history.compacted_path}/{folder}" for folder in folders]
    )


def _list_files(history: History, folders: list[str]) -> DataFrame:
    """Recursively list each file's ``path`` and ``length`` without reading its contents."""
    if not folders:
        return create_local_dataframe(history.spark, [], "path string, length bigint")
    files = history.spark.read.load(folders, "binaryFile", recursiveFileLookup=True)
    return files.select("path", "length")


def _collect_daily_file_stats(
    files: DataFrame, target_bytes: int
) -> dict[str, DayFileStats]:
    day = regexp_extract("path", r".*/capture_date=([^/]+)/", 1)
    aggs = F.count("*"), count_if(2 * col("length") < target_bytes), F.sum("length")
    return {
        day: DayFileStats(*stats)
        for day, *stats in files.groupBy(day).agg(*aggs).collect()
    }


def _compute_daily_checksums(df: DataFrame) -> dict[str, list]:
    """Compute each day's row count and order-independent checksum (the sum of row hashes)."""
    null_flags = (isnull(name) for name in STOP_UPDATE_COLUMNS)
    checksum = F.sum(xxhash64(*STOP_UPDATE_COLUMNS, *null_flags).cast("decimal(20, 0)"))
    daily_stats = df.groupBy(col("capture_date").cast("string")).agg(
        F.count("*"), checksum
    )
    return {day: stats for day, *stats in daily_stats.collect()}
