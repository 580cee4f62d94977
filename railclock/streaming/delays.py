"""Streaming jobs that incrementally refresh the fact table and route summary from raw updates."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railclock.frames import to_ddl
from railclock.functions.times import epoch_day
from railclock.jobs.publish import run_and_record_checks
from railclock.operators.delays import DELAY
from railclock.operators.dimensions import filter_to_route_scope
from railclock.operators.histograms import FREQUENCY
from railclock.operators.summaries import (
    ARRIVAL,
    ARRIVAL_HOUR_START,
    build_hourly_delay_histogram,
    route_delay_summary,
)
from railclock.plans.models import FACT
from railclock.quality.declared import SUMMARY_SCHEMAS, get_checks_for_models
from railclock.quality.freshness import get_latest_capture_time, require_fresh_timestamp
from railclock.quality.schema_guard import require_schema
from railclock.settings import REFRESH_LAG, TOLERANCE_SECONDS
from railclock.storage.scratch import materialize
from railclock.storage.table import Table
from railclock.storage.warehouse import Warehouse
from railclock.streaming.batches import batch_models, staged_predictions, start_batches

ROUTE_SUMMARY_SCHEMA = SUMMARY_SCHEMAS["route_delay_summary"]
COUNTS_SCHEMA = (
    f"route_id string, {ARRIVAL} timestamp, {DELAY} bigint, {FREQUENCY} bigint"
)


def start_fact_refresh(
    updates: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    clock: Callable[[], datetime] | None = None,
) -> StreamingQuery:
    """Check each batch's freshness, merge it into the fact table and validate rewritten hours.

    Rows with the same capture time must arrive in the same batch. A stale batch stops the stream
    without data loss. Without a ``clock``, the as-of time is just after the batch's latest capture.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if (latest_capture_time := get_latest_capture_time(batch_df)) is None:
            return
        as_of = clock() if clock else latest_capture_time + REFRESH_LAG
        require_fresh_timestamp(latest_capture_time, as_of)
        lookback_bound = warehouse.fact.lookback_bound()
        models = batch_models(batch_df, warehouse)
        is_skewed = models.hot_trips is not None
        models[FACT] = warehouse.fact.merge(
            models[FACT], lookback_bound, many_copies=is_skewed
        )
        run_and_record_checks(warehouse, models, get_checks_for_models(FACT), as_of)

    return start_batches(
        staged_predictions(updates), process_batch, warehouse, "fact_refresh", every
    )


def get_hourly_summary_table(warehouse: Warehouse) -> Table:
    """Return the output table of :func:`start_hourly_summary`, partitioned by UTC day."""
    day = epoch_day(ARRIVAL_HOUR_START)
    return warehouse.stream_table(
        "route_delay_summary", to_ddl(ROUTE_SUMMARY_SCHEMA), day
    )


def start_hourly_summary(
    updates: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    tolerance: int = TOLERANCE_SECONDS,
) -> StreamingQuery:
    """Maintain an exact hourly route summary, even when updates arrive out of order.

    Hourly windows are never finalized: predicted times are in the future, so one outlier would
    advance a watermark past active hours. Instead, each batch is merged into a stored delay
    histogram and the affected days are recomputed. The histogram includes out-of-scope routes,
    so the first batch after a route list change can recompute all days.
    """
    summary_table = get_hourly_summary_table(warehouse)
    counts_table = warehouse.stream_table(
        "route_delay_counts", COUNTS_SCHEMA, epoch_day(ARRIVAL)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if counts_table.progress() != batch_id:
            fact_df = batch_models(batch_df, warehouse)[FACT]
            new_counts = materialize(build_hourly_delay_histogram(fact_df, "route_id"))
            combined_counts = counts_table.read_partitions_of(new_counts).unionByName(
                new_counts
            )
            counts_table.replace_partitions(
                build_hourly_delay_histogram(combined_counts, "route_id"), batch_id
            )
        routes_fingerprint = warehouse.stamps().route_list
        routes_unchanged = summary_table.progress() == routes_fingerprint
        affected_counts = (
            counts_table.read_last_write() if routes_unchanged else counts_table.read()
        )
        summary_df = route_delay_summary(
            filter_to_route_scope(affected_counts, warehouse.route_scope()), tolerance
        )
        require_schema(summary_df, ROUTE_SUMMARY_SCHEMA)
        write = (
            summary_table.replace_partitions
            if routes_unchanged
            else summary_table.replace
        )
        write(summary_df, routes_fingerprint)

    return start_batches(
        staged_predictions(updates), process_batch, warehouse, "hourly_summary", every
    )
