"""Entry points for loading timetables and ingesting realtime captures."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array, array_size, isnull, lit, size

from railclock.diagnostics.coverage import compute_daily_volumes
from railclock.frames import union_all
from railclock.jobs.compaction import TARGET_FILE_BYTES, compact_history
from railclock.jobs.ingest import ingest_captures, plan_ingest
from railclock.jobs.retry import with_retries
from railclock.jobs.timetable import load_timetable
from railclock.queries.defaults import LOADED_AT
from railclock.queries.opening import Source, open_tables, open_warehouse
from railclock.sources.deliveries import check_files
from railclock.sources.feed import decode_captures, flatten_captures
from railclock.sources.schemas import REGULAR, TIMETABLE_COLUMNS
from railclock.streaming.replay import capture_span


def timetable_file_check(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the required files in each delivered timetable folder."""
    return check_files(open_tables(spark, source).delivered_files())


def timetable_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Load the delivered timetable folders and return the stored records of all six tables."""
    warehouse = open_warehouse(spark, source, target)
    load_timetable(warehouse.delivered_files(), warehouse, loaded_at)
    loads = warehouse.timetables.loads()
    stored_tables = {
        name: warehouse.timetables.read(loads, REGULAR, name)
        for name in TIMETABLE_COLUMNS
    }
    return union_all(
        records.select(
            "folder_id",
            lit(table).alias("table_name"),
            "loaded_at_utc",
            array(*TIMETABLE_COLUMNS[table]).alias("field_values"),
        )
        for table, records in stored_tables.items()
    )


def feed_decode(spark: SparkSession, source: Source) -> DataFrame:
    """Return each landed capture's header epoch, trip and stop update counts, and corrupt flag."""
    decoded = decode_captures(open_tables(spark, source).captures())
    stop_update_count = aggregate(
        "trip_updates", lit(0), lambda total, trip: total + size(trip["stop_updates"])
    )
    summary_columns = {
        "trip_updates": array_size("trip_updates"),
        "stop_updates": stop_update_count,
        "corrupt": isnull("trip_updates"),
    }
    return decoded.withColumns(summary_columns)


def feed_flatten(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the landed captures to one row per stop update, without deduplicating."""
    return flatten_captures(decode_captures(open_tables(spark, source).captures()))


def snapshot_skip_loaded(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each landed capture as new, already stored, duplicate, empty or corrupt."""
    tables = open_tables(spark, source)
    return plan_ingest(tables.captures(), tables.stop_updates())


def realtime_ingest(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append new snapshots from the landed captures and return the full history."""
    warehouse = open_warehouse(spark, source, target)
    with_retries(lambda: ingest_captures(warehouse.captures(), warehouse))
    return warehouse.history.read()


def history_compaction(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
    runs: int = 4,
) -> DataFrame:
    """Ingest the landed captures in batches, compact closed days, and return daily volumes."""
    warehouse = open_warehouse(spark, source, target)
    captures = warehouse.captures()
    batch_index = capture_span(captures, runs)
    for run in range(runs):
        ingest_captures(captures.filter(batch_index == run), warehouse)
    compact_history(warehouse, target_file_bytes)
    return compute_daily_volumes(warehouse.history.read())
