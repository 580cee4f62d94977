"""Entry points for running data quality check suites and listing violations."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from railclock.concurrency import map_concurrently
from railclock.operators.delays import DELAY
from railclock.operators.upsert import find_duplicate_keys
from railclock.plans.models import COMPARISONS, FACT, SCOPE, SUMMARIES, Models
from railclock.quality import checks
from railclock.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    filter_checks_by_type,
)
from railclock.quality.declared import (
    ALL_CHECKS,
    INTERMEDIATE_CHECKS,
    MART_CHECKS,
    STAGING_CHECKS,
    get_checks_for_models,
)
from railclock.quality.freshness import compute_feed_freshness
from railclock.quality.suite import run_checks, with_severities
from railclock.queries.defaults import AS_OF
from railclock.queries.opening import Source, open_models, open_tables
from railclock.settings import ERROR_AFTER, WARN_AFTER

MATCHING_LAYERS = (["active_services"], ["trip_matches"])


def check_suite(
    spark: SparkSession, source: Source, severities: dict[str, str] | None = None
) -> DataFrame:
    """Run all declared checks on the full history, with optional ``severities`` overrides."""
    models = open_models(spark, source)
    # A stored fact table may lack late-arriving rows. A computed one matches the comparisons.
    is_fact_stored = models.is_given(FACT)
    _materialize_layers(models, *MATCHING_LAYERS, (FACT, SCOPE), SUMMARIES)
    if is_fact_stored:
        models.materialized(COMPARISONS)
    else:
        models[COMPARISONS] = models[FACT].drop(DELAY)
    return run_checks(models, with_severities(ALL_CHECKS, severities))


def check_suite_staging(
    spark: SparkSession, source: Source, severities: dict[str, str] | None = None
) -> DataFrame:
    """Run the checks on the staging models."""
    models = open_models(spark, source)
    return run_checks(models, with_severities(STAGING_CHECKS, severities))


def check_suite_intermediate(
    spark: SparkSession, source: Source, severities: dict[str, str] | None = None
) -> DataFrame:
    """Run the checks on services, realtime trips, matches and comparisons."""
    models = _materialize_layers(
        open_models(spark, source), *MATCHING_LAYERS, [COMPARISONS]
    )
    return run_checks(models, with_severities(INTERMEDIATE_CHECKS, severities))


def check_suite_marts(
    spark: SparkSession, source: Source, severities: dict[str, str] | None = None
) -> DataFrame:
    """Run the checks on the dimensions, fact table, summaries and route list."""
    models = _materialize_layers(open_models(spark, source), (FACT, SCOPE), SUMMARIES)
    return run_checks(models, with_severities(MART_CHECKS, severities))


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return realtime updates with nulls in required columns, one row per violation."""
    rules = filter_checks_by_type(NotNull, get_checks_for_models("stage_stop_updates"))
    report_columns = "ingested_at_utc", "trip_id", "start_date", "route_id", "stop_id"
    return checks.find_null_rows(
        open_models(spark, source), rules, report_columns
    ).drop("model", "severity")


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Return IDs that violate a uniqueness check on the timetable or route list."""
    rules = filter_checks_by_type(
        Unique, [*STAGING_CHECKS, *get_checks_for_models(SCOPE)]
    )
    duplicates = checks.find_duplicate_values(open_models(spark, source), rules)
    return duplicates.selectExpr(
        "model", "column_name", "value AS repeated_value", "row_count"
    )


def check_unique_grain(
    spark: SparkSession,
    source: Source,
    model: str = "stage_stop_updates",
    key: tuple[str, ...] = ("trip_id", "stop_id", "ingested_at_utc"),
) -> DataFrame:
    """Return a model's duplicate keys. Defaults to trip, stop and capture time in the history."""
    return find_duplicate_keys(open_models(spark, source)[model], key)


def check_accepted_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return timetable codes that are not among their column's accepted values."""
    rules = filter_checks_by_type(AcceptedValues, STAGING_CHECKS)
    invalid_values = checks.find_unaccepted_values(open_models(spark, source), rules)
    return invalid_values.selectExpr(
        "model", "column_name", "value AS bad_value", "row_count"
    )


def check_relationships(spark: SparkSession, source: Source) -> DataFrame:
    """Return route, trip and stop IDs that violate referential integrity."""
    orphans = checks.find_orphan_values(
        open_models(spark, source), filter_checks_by_type(Relationship, STAGING_CHECKS)
    )
    return orphans.selectExpr(
        "model", "column_name", "value AS missing_value", "row_count", "severity"
    )


def source_freshness(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Check each feed's stored history against the freshness thresholds at ``as_of``."""
    return compute_feed_freshness(
        open_tables(spark, source).stop_updates(), as_of, warn_after, error_after
    )


def _materialize_layers(models: Models, *layers: Sequence[str]) -> Models:
    """Materialize the models shared by several checks, one layer at a time."""
    for layer in layers:
        map_concurrently(models.tables.spark, models.materialized, layer)
    return models
