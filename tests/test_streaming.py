"""Tests for streaming jobs with restarts, replayed batches and late-arriving data."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from railclock.frames import create_local_dataframe
from railclock.operators.delays import DELAY
from railclock.queries.opening import open_warehouse
from railclock.sources.schemas import CAPTURES_SCHEMA, STOP_UPDATES_SCHEMA
from railclock.storage.versions import PUBLISHED_FILE
from railclock.streaming import alerts, delays, monitors
from tests.networks import BASE_TIME, make_small_network, update
from tests.support import to_multiset, run_sql_definition, records


class StreamingHarness:
    """Feeds rows to a streaming job, restarting it from its checkpoint on each run."""

    def __init__(
        self, spark, source: str, folder: Path, start, schema: str = STOP_UPDATES_SCHEMA
    ):
        self.warehouse = open_warehouse(spark, source, folder / "warehouse")
        self.folder = folder
        self.start = start
        self.schema = schema

    def deliver(self, *rows, **options) -> None:
        values = [row.values() if isinstance(row, dict) else row for row in rows]
        df = create_local_dataframe(self.warehouse.spark, values, self.schema)
        df.write.parquet(str(self.folder / "landing"), mode="append")
        self.run(**options)

    def run(self, **options) -> None:
        reader = self.warehouse.spark.readStream.schema(self.schema)
        stream_df = reader.parquet(str(self.folder / "landing"))
        self.start(stream_df, self.warehouse, **options).awaitTermination()

    def repeat_last_batch(self) -> None:
        """Replay the last batch, simulating a crash between its write and checkpoint commit."""
        commit_file = max(self.folder.glob("warehouse/checkpoints/*/commits/[0-9]"))
        commit_file.unlink()
        commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
        self.run()


def timestamp_at(offset_minutes: float):
    return BASE_TIME + timedelta(minutes=offset_minutes)


def test_stale_batch_fails_fact_stream_without_data_loss(spark, silent, tmp_path):
    job = StreamingHarness(spark, silent, tmp_path, delays.start_fact_refresh)
    with pytest.raises(StreamingQueryException, match="StaleSourceError"):
        job.deliver(update(-300, 1), update(-40, 2), clock=lambda: BASE_TIME)
    assert job.warehouse.fact.read().isEmpty()
    job.run()
    job.repeat_last_batch()
    assert to_multiset(job.warehouse.fact.read().select(DELAY)) == to_multiset(
        [(1,), (2,)]
    )
    assert to_multiset(
        job.warehouse.report("check_results").read().select("status")
    ) == {("pass",): 14}


def test_summary_includes_late_rows_and_is_idempotent_on_replay(
    spark, silent, tmp_path
):
    job = StreamingHarness(spark, silent, tmp_path, delays.start_hourly_summary)
    first_batch = [update(0, 10), update(0, 10**9)]
    second_batch = [update(-900, 100), update(0, None)]
    job.deliver(*first_batch)
    job.deliver(*second_batch)
    summary_table = delays.get_hourly_summary_table(job.warehouse)
    Path(summary_table.folder(summary_table.current().number), PUBLISHED_FILE).unlink()
    job.repeat_last_batch()
    full_source = make_small_network(updates=first_batch + second_batch).write(
        tmp_path / "whole"
    )
    assert to_multiset(summary_table.read()) == to_multiset(
        run_sql_definition("route_delay_summary", full_source)
    )


def test_route_list_change_recomputes_dates_outside_batch(spark, silent, tmp_path):
    job = StreamingHarness(spark, silent, tmp_path, delays.start_hourly_summary)
    route_b_fields = {"trip_id": "0800_B", "route_id": "B"}
    three_day_delay = 3 * 86_400
    job.deliver(update(0, 10), update(0, 20, **route_b_fields))
    summary_table = delays.get_hourly_summary_table(job.warehouse)
    assert to_multiset(summary_table.read().select("route_id")) == to_multiset([("A",)])
    job.warehouse.route_list.replace(
        create_local_dataframe(spark, zip("B"), "route_id string")
    )
    job.deliver(update(5, three_day_delay, **route_b_fields))
    result_df = summary_table.read().select("route_id", "avg_predicted_delay_seconds")
    assert to_multiset(result_df) == to_multiset([("B", 20), ("B", three_day_delay)])


def test_late_capture_does_not_overwrite_newer_arrival(spark, silent, tmp_path):
    job = StreamingHarness(spark, silent, tmp_path, monitors.start_current_arrivals)
    job.deliver(update(-5, 120), update(-5, 60), update(-1, None))
    job.deliver(update(-30, 0))
    job.repeat_last_batch()
    arrivals_df = monitors.get_current_arrivals_table(job.warehouse).read()
    assert to_multiset(
        arrivals_df.select("ingested_at_utc", "arrival_time", "first_seen_at")
    ) == to_multiset([(timestamp_at(-5), timestamp_at(1), timestamp_at(-30))])


def test_late_capture_splits_or_closes_gap(spark, silent, tmp_path):
    job = StreamingHarness(spark, silent, tmp_path, monitors.start_gap_report)
    report_table = monitors.get_gap_report_table(job.warehouse)
    job.deliver(update(0), update(45.01), update(20, feed_id=2))
    assert to_multiset(report_table.read()) == to_multiset(
        [(1, timestamp_at(0), timestamp_at(45), 2700, "error")]
    )
    job.deliver(update(15.01))
    job.repeat_last_batch()
    assert to_multiset(report_table.read()) == to_multiset(
        [(1, timestamp_at(15), timestamp_at(45), 1800, "warn")]
    )
    job.deliver(update(30))
    assert report_table.read().isEmpty()


def test_consecutive_delays_across_batches_emit_single_alert(spark, silent, tmp_path):
    job = StreamingHarness(spark, silent, tmp_path, alerts.start_late_trip_alerts)
    job.deliver(update(-90, 99), update(-80, 99), update(-70, 60), update(-60, 61))
    job.deliver(update(-50, None), update(-40, 0), update(-40, 62, "S2"))
    job.repeat_last_batch()
    assert alerts.late_trip_alerts(job.warehouse).read().isEmpty()
    job.warehouse.register_views()

    job.deliver(update(-30, 63), update(-20, 64))
    max(
        tmp_path.glob(f"warehouse/streams/late_trip_readings/*/{PUBLISHED_FILE}")
    ).unlink()
    job.repeat_last_batch()
    job.deliver(update(-10, 65))
    alerts_df = alerts.late_trip_alerts(job.warehouse).read()
    job.warehouse.register_views()
    assert spark.table("late_trip_alerts").count() == 1
    assert to_multiset(
        alerts_df.select("late_since", "alerted_at", "delay_seconds")
    ) == to_multiset([(timestamp_at(-60), timestamp_at(-30), 63)])
