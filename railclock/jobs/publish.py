"""Publish models and record data quality check results."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from railclock.concurrency import map_concurrently
from railclock.frames import create_local_dataframe
from railclock.plans.slices import Slices
from railclock.quality.checks import Check, Tables
from railclock.quality.declared import SUMMARY_SCHEMAS
from railclock.quality.schema_guard import compare_schema, require_schema
from railclock.quality.suite import RESULT_SCHEMA, run_checks
from railclock.storage.table import Progress
from railclock.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

SCHEMA_REPORT_SCHEMA = (
    "declaration string, column_name string, declared_type string, actual_type string,"
    " status string, published boolean"
)


def publish(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    schema: Mapping[str, str] | None = None,
    progress: Progress = None,
    slices: Slices = None,
) -> DataFrame:
    """Overwrite a model's table, or its partitions if ``slices`` is set, and return the stored rows.

    ``df`` is validated against ``schema``, which defaults to the model's declared schema.
    A mismatch raises before anything is written, leaving the previous version intact.
    """
    if schema := schema or SUMMARY_SCHEMAS.get(name):
        require_schema(df, schema)
    if slices is None:
        return warehouse.model(name).replace(df, progress)
    return warehouse.model(name).replace_partitions(df, progress, also=slices)


def validate_and_publish(
    warehouse: Warehouse, models: Mapping[str, tuple[DataFrame, Mapping[str, str]]]
) -> DataFrame:
    """Publish the models that match their schemas and return a per-column validation report."""
    results = {name: compare_schema(*pair) for name, pair in models.items()}
    passing = [name for name in models if all(r.status == "ok" for r in results[name])]
    map_concurrently(
        warehouse.spark, lambda name: publish(warehouse, name, *models[name]), passing
    )
    report = [
        (name, *result, name in passing) for name in models for result in results[name]
    ]
    return create_local_dataframe(warehouse.spark, report, SCHEMA_REPORT_SCHEMA)


def run_and_record_checks(
    warehouse: Warehouse,
    tables: Tables,
    checks: Sequence[Check],
    as_of: datetime | None = None,
) -> list[Row]:
    """Run the checks, record their results, and return one row per check."""
    results = run_checks(tables, checks).collect()
    record_check_results(warehouse, results, as_of)
    return results


def record_check_results(
    warehouse: Warehouse,
    results: list[Row],
    as_of: datetime | None = None,
    run_id: str | None = None,
    beside: Mapping[str, DataFrame] | None = None,
) -> None:
    """Append check results to the ``check_results`` report and log any failures.

    ``beside`` maps additional report names to DataFrames, which are appended with the same
    timestamp and run ID.
    """
    run_metadata = {
        "checked_at": lit(as_of or datetime.now(timezone.utc)),
        "run_id": lit(run_id or uuid.uuid4().hex),
    }
    results_df = create_local_dataframe(
        warehouse.spark, results, RESULT_SCHEMA
    ).coalesce(1)
    reports = {"check_results": results_df, **(beside or {})}

    def append_report(name: str) -> None:
        warehouse.report(name).append(reports[name].withColumns(run_metadata))

    map_concurrently(warehouse.spark, append_report, reports)
    failed = [
        f"{r.model}.{r.check_type}.{r.column_name}"
        for r in results
        if r.status != "pass"
    ]
    if failed:
        log.warning(
            "%d of %d checks failed: %s", len(failed), len(results), sorted(failed)
        )
