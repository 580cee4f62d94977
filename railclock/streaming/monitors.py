"""Streaming jobs that monitor raw updates without reading the timetable."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    spark_partition_id,
    struct,
    unix_date,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from railclock.diagnostics.coverage import capture_gaps, sessionize_captures
from railclock.operators.sizing import shuffle_sizing, estimate_task_count
from railclock.settings import ERROR_AFTER, WARN_AFTER
from railclock.storage.table import Table
from railclock.storage.warehouse import Warehouse
from railclock.streaming.batches import staged_predictions, start_batches

ARRIVAL_KEY = ("trip_id", "start_date", "stop_id")
ARRIVALS_SCHEMA = (
    "trip_id string, start_date date, stop_id string, route_id string,"
    " ingested_at_utc timestamp, arrival_time timestamp, first_seen_at timestamp"
)
GAPS_SCHEMA = "feed_id bigint, gap_start timestamp, gap_end timestamp, gap_seconds bigint, status string"


def get_current_arrivals_table(warehouse: Warehouse) -> Table:
    """Return the output table of :func:`start_current_arrivals`, partitioned by service date."""
    return warehouse.stream_table(
        "current_arrivals", ARRIVALS_SCHEMA, unix_date("start_date")
    )


def start_current_arrivals(
    updates: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the latest predicted arrival for each trip and stop.

    Each batch is upserted into the affected service date partitions. The upsert is idempotent and
    order-independent, so late captures and replayed batches cannot overwrite a newer prediction.
    """
    table = get_current_arrivals_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_by_date = dict(batch_df.groupBy(table.partition_by).count().collect())
        existing_df = table.read_partitions(counts_by_date)
        row_count = existing_df.count() + sum(counts_by_date.values())
        with shuffle_sizing(existing_df.sparkSession, row_count):
            table.replace_partitions(
                _get_latest_arrivals(existing_df.unionByName(batch_df), row_count),
                batch_id,
            )

    arrivals = (
        staged_predictions(updates)
        .filter("start_date IS NOT NULL AND unix_seconds(arrival_time) != 0")
        .withColumn("first_seen_at", col("ingested_at_utc"))
    )
    return start_batches(arrivals, process_batch, warehouse, "current_arrivals", every)


def get_gap_report_table(warehouse: Warehouse) -> Table:
    """Return the output table of :func:`start_gap_report`."""
    return warehouse.stream_table("capture_gaps", GAPS_SCHEMA)


def start_gap_report(
    updates: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> StreamingQuery:
    """Maintain a report of outages per feed. A late-arriving capture splits or closes its gap."""
    report_table = get_gap_report_table(warehouse)

    def process_batch(sessions: DataFrame, batch_id: int) -> None:
        report_table.replace(capture_gaps(sessions, warn_after, error_after), batch_id)

    sessions = sessionize_captures(updates, warn_after)
    return start_batches(
        sessions, process_batch, warehouse, "gap_report", every, "complete"
    )


def _get_latest_arrivals(arrivals: DataFrame, row_count: int) -> DataFrame:
    """Return the latest prediction for each trip, service date and stop.

    The aggregation is sort-based, so the input is first split into small partitions. Including
    the input partition ID in the shuffle key keeps a skewed trip spread across tasks.
    """
    num_partitions = estimate_task_count(arrivals.sparkSession, row_count)
    salted_df = arrivals.withColumn("origin", spark_partition_id())
    repartitioned_df = salted_df.repartition(
        num_partitions, "trip_id", "start_date", "origin"
    )
    latest_first = (-unix_micros("ingested_at_utc")).alias("latest_first")
    latest_prediction = F.min(struct(latest_first, "arrival_time", "route_id"))
    return repartitioned_df.groupBy(*ARRIVAL_KEY).agg(
        latest_prediction["route_id"].alias("route_id"),
        F.max("ingested_at_utc").alias("ingested_at_utc"),
        latest_prediction["arrival_time"].alias("arrival_time"),
        F.min("first_seen_at").alias("first_seen_at"),
    )
