"""Entry points for the jobs that build the fact table and the rest of the warehouse."""

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railclock.diagnostics.fact import reconcile_counts
from railclock.frames import create_local_dataframe
from railclock.jobs.build import OUTCOME_SCHEMA
from railclock.jobs.fact import (
    backfill_fact,
    merge_fact,
    get_models_after,
    rebuild_fact,
)
from railclock.jobs.refresh import NoTimetableError, ingest_and_refresh, refresh, set_up
from railclock.jobs.timetable import load_timetable
from railclock.jobs.validation import validate_build
from railclock.operators.sizing import shuffle_sizing
from railclock.plans.models import FACT, Models
from railclock.quality.freshness import StaleSourceError
from railclock.quality.suite import RESULT_SCHEMA
from railclock.queries.defaults import AS_OF, LOADED_AT, TIMETABLE_CHANGED_AT
from railclock.queries.opening import Source, open_tables, open_warehouse
from railclock.settings import TOLERANCE_SECONDS
from railclock.sources.schemas import REGULAR, RELEASE
from railclock.storage.scratch import create_scratch_folder
from railclock.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def fact_full_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the stored fact table from the full history and return it."""
    warehouse = open_warehouse(spark, source, target)
    rebuild_fact(Models(warehouse), warehouse)
    return warehouse.fact.read()


def incremental_lookback(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    changed_at: datetime = TIMETABLE_CHANGED_AT,
) -> DataFrame:
    """Return the rows that the first merge after a timetable change would read, as a dry run."""
    warehouse = _merge_before_change(spark, source, target, changed_at)
    return get_models_after(Models(warehouse), warehouse.fact.lookback_bound())[FACT]


def fact_incremental_merge(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    changed_at: datetime = TIMETABLE_CHANGED_AT,
) -> DataFrame:
    """Merge across a timetable change and return the fact table with the last merge's actions."""
    return _merge_across_change(
        spark, source, target, changed_at
    ).fact.read_with_actions()


def fact_reconciliation(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    changed_at: datetime = TIMETABLE_CHANGED_AT,
) -> DataFrame:
    """Reconcile the merged fact table's row counts with a full recompute, per route and date."""
    warehouse = _merge_across_change(spark, source, target, changed_at)
    return reconcile_counts(
        Models(warehouse)["prediction_comparisons"], warehouse.fact.read()
    )


def fact_backfill(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    changed_at: datetime = TIMETABLE_CHANGED_AT,
) -> DataFrame:
    """Rebuild the incrementally merged fact table and return the added, changed and removed keys."""
    warehouse = _merge_across_change(spark, source, target, changed_at)
    return backfill_fact(Models(warehouse), warehouse)


def scheduled_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = AS_OF,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Refresh all models and report their row counts and checks; empty if the source is stale."""
    try:
        outcomes = refresh(open_warehouse(spark, source, target), as_of, tolerance)
    except StaleSourceError as error:
        log.error("nothing was built: %s", error)
        outcomes = []
    return create_local_dataframe(spark, outcomes, OUTCOME_SCHEMA).drop("status")


def incremental_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = AS_OF,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Refresh, ingest the landed captures and the next timetable release, and refresh again.

    Returns the second run's check results, with the checked model's row count after each run.
    The result is empty if the source is stale at ``as_of``, the time of the first run.
    """
    warehouse = open_warehouse(spark, source, target)
    first_run_id = uuid.uuid4().hex
    second_run_id = uuid.uuid4().hex
    try:
        refresh(warehouse, as_of, run_id=first_run_id)
        load_timetable(warehouse.release_files(), warehouse, loaded_at, RELEASE)
        ingest_and_refresh(warehouse.captures(), warehouse, run_id=second_run_id)
    except StaleSourceError as error:
        log.error("nothing was built: %s", error)

    def read_run_report(report_name: str, schema: str, run_id: str) -> DataFrame:
        report_df = warehouse.report(report_name, f"{schema}, run_id string").read()
        return report_df.filter(col("run_id") == run_id).drop("run_id")

    results_df = read_run_report("check_results", RESULT_SCHEMA, second_run_id)
    for column_name, run_id in (
        ("rows_before", first_run_id),
        ("rows_after", second_run_id),
    ):
        outcomes_df = read_run_report("model_outcomes", OUTCOME_SCHEMA, run_id)
        results_df = results_df.join(
            outcomes_df.selectExpr("model", f"row_count AS {column_name}"), "model"
        )
    return results_df


def files_to_dashboard(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Bootstrap a warehouse from only a timetable release, captures and a route list.

    Returns the stop and route summary, which is empty if the timetable or captures are missing.
    """
    source_tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target or create_scratch_folder(spark))
    inputs = (
        source_tables.release_files(),
        source_tables.captures(),
        source_tables.route_scope(),
    )
    try:
        set_up(warehouse, *inputs, loaded_at)
    except (NoTimetableError, StaleSourceError) as error:
        log.error("nothing was built: %s", error)
    return warehouse.model("stop_route_delay_summary").read()


def capture_to_dashboard(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Ingest landed captures, merge them into the fact table, and return the new route summary.

    If the target has no fact table, it is first built from the existing history. If nothing
    has ever been captured, the summary is left unchanged.
    """
    warehouse = open_warehouse(spark, source, target)
    if not warehouse.fact.table.exists():
        with shuffle_sizing(spark, warehouse.stop_updates().count()):
            warehouse.fact.rebuild(Models(warehouse)[FACT])
    try:
        ingest_and_refresh(warehouse.captures(), warehouse, tolerance=tolerance)
    except StaleSourceError as error:
        log.error("nothing was built: %s", error)
    return warehouse.model("route_delay_summary").read()


def gated_validation_build(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build with checks enforced, and report which models passed, failed or were skipped."""
    outcomes = validate_build(
        open_tables(spark, source), target or create_scratch_folder(spark)
    )
    return create_local_dataframe(spark, outcomes, OUTCOME_SCHEMA).drop("checks")


def _merge_before_change(
    spark: SparkSession, source: Source, target: str | None, changed_at: datetime
) -> Warehouse:
    """Merge the rows captured before ``changed_at``, using the regular timetable."""
    warehouse = open_warehouse(spark, source, target)
    pre_change_df = warehouse.stop_updates().filter(col("ingested_at_utc") < changed_at)
    merge_fact(Models(warehouse, REGULAR, stop_updates=pre_change_df), warehouse)
    return warehouse


def _merge_across_change(
    spark: SparkSession, source: Source, target: str | None, changed_at: datetime
) -> Warehouse:
    """Merge the rows captured before ``changed_at``, then the rest using the supplemented timetable."""
    warehouse = _merge_before_change(spark, source, target, changed_at)
    merge_fact(Models(warehouse), warehouse)
    return warehouse
