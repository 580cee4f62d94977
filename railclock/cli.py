"""Command-line interface with one subcommand per job. Exit status 1 means a quality gate failed."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from railclock.diagnostics.timetable import diff_timetables
from railclock.jobs.build import ModelOutcome, passed
from railclock.jobs.compaction import TARGET_FILE_BYTES, compact_history
from railclock.jobs.fact import backfill_fact, find_stale_route_days
from railclock.jobs.ingest import ingest_captures
from railclock.jobs.refresh import ingest_and_refresh, refresh
from railclock.jobs.retry import with_retries
from railclock.jobs.timetable import load_timetable
from railclock.jobs.validation import validate_build
from railclock.operators.dashboard import Filters
from railclock.plans.models import Models
from railclock.quality.declared import ALL_CHECKS
from railclock.quality.freshness import StaleSourceError
from railclock.quality.suite import with_severities
from railclock.queries.catalog import get_entry_points
from railclock.session import build_session
from railclock.settings import TOLERANCE_SECONDS
from railclock.sources.files import (
    read_capture_files,
    read_delivered_files,
    read_route_list,
)
from railclock.sources.schemas import RELEASE, VARIANTS
from railclock.sources.tables import SourceFolder
from railclock.storage.scratch import create_scratch_folder
from railclock.storage.warehouse import Warehouse
from railclock.streaming import alerts, delays, monitors
from railclock.streaming.operation import operate_once, operating

log = logging.getLogger(__name__)

Command = Callable[[Warehouse, argparse.Namespace], bool | None]

MONITORS = {
    "hourly-summary": delays.start_hourly_summary,
    "current-arrivals": monitors.start_current_arrivals,
    "capture-gaps": monitors.start_gap_report,
    "late-trip-alerts": alerts.start_late_trip_alerts,
}

# A backlog is processed in micro-batches of about this size, checkpointing after each. Files are
# not in capture order, so monitors that require that order read all available data in one batch.
BYTES_PER_BATCH = 32 << 30
CAPTURE_ORDERED_MONITORS = {"late-trip-alerts"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("railclock").setLevel(logging.INFO)
    spark = spark or build_session()
    source = SourceFolder(spark, options.source) if options.source else None
    warehouse = Warehouse(
        spark, options.warehouse or create_scratch_folder(spark), source
    )
    try:
        succeeded = options.run(warehouse, options)
    except StaleSourceError as error:
        log.error("nothing was built: %s", error)
        succeeded = False
    return 1 if succeeded is False else 0


def _load_timetable(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Replace a timetable variant with the delivered folders that pass validation."""
    if options.files:
        files = read_delivered_files(warehouse.spark, options.files)
    else:
        files = warehouse.delivered_files()
    return (
        load_timetable(files, warehouse, options.as_of or _now(), options.variant) > 0
    )


def _cut_over(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Atomically switch all six timetable tables to a new release and show the diff."""
    previous_snapshot = warehouse.pinned()
    files = read_delivered_files(warehouse.spark, options.release)
    switched = load_timetable(files, warehouse, options.as_of or _now(), RELEASE) > 0
    _write_or_show(diff_timetables(previous_snapshot, warehouse.pinned()), options)
    return switched


def _load_routes(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Replace the dashboard's route list from a CSV file."""
    warehouse.route_list.replace(read_route_list(warehouse.spark, options.csv))


def _ingest(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append new snapshots from the landed captures to the history table."""
    print(
        with_retries(
            lambda: ingest_captures(_read_captures(warehouse, options), warehouse)
        )
    )


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact small files in the history table's closed daily partitions."""
    for day, files_before, files_after, row_count in compact_history(
        warehouse, options.file_mb << 20
    ):
        print(f"{day}: {files_before} files into {files_after}, {row_count:,} rows")


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Check source freshness, refresh all models, and record their quality check results."""
    refresh_scope = {
        "full": options.full,
        "since": options.since,
        "take_late": options.take_late,
    }
    outcomes = refresh(
        warehouse, options.as_of or _now(), **refresh_scope, **_build_options(options)
    )
    return _show_outcomes(outcomes) or not options.enforce


def _run_all(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Ingest new captures, then refresh the models."""
    captures = _read_captures(warehouse, options)
    as_of = options.as_of or _now()
    outcomes = ingest_and_refresh(captures, warehouse, as_of, **_build_options(options))
    return _show_outcomes(outcomes) or not options.enforce


def _reconcile(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """List the routes and dates where the stored fact table differs from a recomputed one."""
    mismatches = find_stale_route_days(Models(warehouse), warehouse)
    _write_or_show(mismatches, options)
    return mismatches.isEmpty()


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild the fact table from the full history and list the changed keys."""
    _write_or_show(backfill_fact(Models(warehouse), warehouse), options)


def _validate(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Build the models in a separate directory, with failed checks blocking downstream models."""
    output_dir = options.output or create_scratch_folder(warehouse.spark)
    return _show_outcomes(
        validate_build(warehouse, output_dir, **_build_options(options))
    )


def _run_scheduler(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest every five minutes and refresh every fifteen, until stopped."""
    captures = read_capture_files(warehouse.spark, options.landing, streaming=True)
    with operating(
        captures, warehouse, clock=_now, **_build_options(options)
    ) as scheduler:
        scheduler.watch(_now)


def _run_incremental(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest only files landed since the last run, then refresh, including late-arriving data."""
    captures = read_capture_files(warehouse.spark, options.landing, streaming=True)
    operate_once(
        captures, warehouse, options.as_of or _now(), **_build_options(options)
    )


def _run_monitor(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Update a streaming monitor from the full history, including rows in the source folder."""
    start_marker_path = f"{warehouse.root}/checkpoints/{options.monitor}.start"
    read_options = (
        {}
        if options.monitor in CAPTURE_ORDERED_MONITORS
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    updates = warehouse.stream_stop_updates(start_marker_path, **read_options)
    MONITORS[options.monitor](updates, warehouse, options.every).awaitTermination()


def _run_query(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a named read-only query, using the published models if available."""
    query = get_entry_points()[options.name]
    filters = Filters(
        options.route, options.first_date, options.last_date, options.hour
    )
    parameters = {
        "as_of": options.as_of,
        "tolerance": options.tolerance,
        "size": options.size,
        "filters": None if filters == Filters() else filters,
    }
    provided = {name: value for name, value in parameters.items() if value is not None}
    supported = inspect.signature(query).parameters
    if unsupported := provided.keys() - supported.keys():
        raise SystemExit(
            f"{options.name} takes no {' and no '.join(sorted(unsupported))}"
        )
    # CLI queries default to the current time and no filters.
    defaults = {"as_of": _now(), "filters": Filters()}
    query_kwargs = {
        name: value
        for name, value in (defaults | provided).items()
        if name in supported
    }
    _write_or_show(query(warehouse.spark, warehouse, **query_kwargs), options)


def _run_sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run Spark SQL over the published models, reports and streaming tables."""
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _list_superseded(warehouse: Warehouse, _options: argparse.Namespace) -> None:
    """List the directories no longer referenced by any table."""
    for path in warehouse.superseded():
        print(path)


def _read_captures(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    if options.landing:
        return read_capture_files(warehouse.spark, options.landing)
    return warehouse.captures()


def _build_options(options: argparse.Namespace) -> dict:
    build_kwargs = {
        "checks": with_severities(ALL_CHECKS, dict.fromkeys(options.warn, "warn")),
        "tolerance": options.tolerance,
        "enforce": getattr(options, "enforce", None),
    }
    return {name: value for name, value in build_kwargs.items() if value is not None}


def _show_outcomes(outcomes: Sequence[ModelOutcome]) -> bool:
    for model, status, row_count, check_count, failed_count in outcomes:
        detail = (
            ""
            if row_count is None
            else f"{row_count:>15,} rows, {failed_count} of {check_count} checks failed"
        )
        print(f"{model:<25} {status:<7} {detail}".rstrip())
    return passed(outcomes)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "--as-of": {
            "type": _parse_timestamp,
            "help": "ISO time, UTC unless stated; by default now",
        },
        "--tolerance": {
            "type": int,
            "help": f"on-time seconds; normally {TOLERANCE_SECONDS}",
        },
        "--warn": {
            "action": "append",
            "default": [],
            "help": "a check that should only warn",
        },
        "--enforce": {
            "action": "store_true",
            "help": "build nothing downstream of an error",
        },
        "--route": {"action": "append", "help": "a route to keep"},
        "--first-date": {
            "type": date.fromisoformat,
            "help": "first local date to keep",
        },
        "--last-date": {"type": date.fromisoformat, "help": "last local date to keep"},
        "--hour": {"type": int, "action": "append", "help": "a local hour to keep"},
        "--size": {"type": int, "help": "length of a ranking"},
        "--full": {"action": "store_true", "help": "rebuild from all history"},
        "--since": {
            "type": _parse_timestamp,
            "help": "also merge the captures from this time on",
        },
        "--take-late": {
            "action": "store_true",
            "help": "also merge captures that landed late",
        },
        "--file-mb": {
            "type": int,
            "default": TARGET_FILE_BYTES >> 20,
            "help": "size to aim for",
        },
        "release": {
            "help": "a GTFS folder, or several that together are one timetable"
        },
        "--every": {
            "type": _parse_seconds,
            "help": "keep running, and look again after so many seconds",
        },
        "monitor": {"choices": list(MONITORS)},
        "--variant": {"choices": (*VARIANTS, RELEASE), "required": True},
        "--files": {"help": "a GTFS folder, or a folder of them"},
        "--landing": {"help": "folder of <feed id>/<epoch milliseconds>.pb"},
        "--output": {"help": "new folder for the whole result, as Parquet"},
        "landing": {"help": "folder of <feed id>/<epoch milliseconds>.pb"},
        "statement": {"help": "a query that names models as tables"},
        "csv": {"help": "file with the column route_id"},
        "name": {
            "choices": list(get_entry_points()),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
    }
    parser = argparse.ArgumentParser(prog="railclock", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *arg_names: str, needs_warehouse: bool = True
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--warehouse", required=needs_warehouse, help="folder of stored tables"
        )
        subparser.add_argument(
            "--source", help="read-only folder of raw tables under the warehouse"
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
        subparser.set_defaults(run=handler)

    build_args = "--tolerance", "--warn"
    scope_args = "--full", "--since", "--take-late"
    filter_args = "--route", "--first-date", "--last-date", "--hour", "--size"
    query_args = "name", "--output", "--as-of", "--tolerance", *filter_args
    add_command("load-timetable", _load_timetable, "--files", "--variant", "--as-of")
    add_command("cut-over", _cut_over, "release", "--as-of", "--output")
    add_command("load-routes", _load_routes, "csv")
    add_command("ingest", _ingest, "--landing")
    add_command("compact", _compact, "--file-mb")
    add_command("refresh", _refresh, "--as-of", *scope_args, "--enforce", *build_args)
    add_command("run-all", _run_all, "--landing", "--as-of", "--enforce", *build_args)
    add_command("operate", _run_scheduler, "landing", "--enforce", *build_args)
    add_command(
        "catch-up", _run_incremental, "landing", "--as-of", "--enforce", *build_args
    )
    add_command("follow", _run_monitor, "monitor", "--every")
    add_command("reconcile", _reconcile, "--output")
    add_command("backfill", _backfill, "--output")
    add_command("validate", _validate, "--output", *build_args, needs_warehouse=False)
    add_command("query", _run_query, *query_args, needs_warehouse=False)
    add_command("sql", _run_sql, "statement", "--output")
    add_command("superseded", _list_superseded)
    return parser
