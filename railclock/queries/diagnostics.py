"""Entry points for diagnostic reports on missing, duplicate or stale rows."""

from pyspark.sql import DataFrame, SparkSession

from railclock.diagnostics import coverage, fact, matching, timetable
from railclock.jobs.ingest import plan_ingest
from railclock.operators.staging import TEXT_CASTS
from railclock.plans.models import FACT, Models
from railclock.queries.opening import Source, open_models, open_tables
from railclock.sources.schemas import REGULAR, SUPPLEMENTED, VARIANTS


def schedule_source_select(spark: SparkSession, source: Source) -> DataFrame:
    """Report the selected variant, load and row count for each of the six timetable tables."""
    return timetable.summarize_timetable_loads(open_tables(spark, source).pinned())


def staging_cast_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw values that lenient casts silently convert to null."""
    models = open_models(spark, source)
    return timetable.find_cast_failures(
        {table: models.raw(table) for table in TEXT_CASTS}
    )


def ambiguous_stop_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find stop names shared by multiple stop ids."""
    return timetable.find_duplicate_stop_names(
        open_tables(spark, source).timetable("stops")
    )


def timetable_time_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Find scheduled stop times that are unparseable or out of order."""
    return timetable.find_invalid_stop_times(
        open_models(spark, source)["stage_stop_times"]
    )


def timetable_variant_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Report which trips are added, removed, changed or unchanged in the supplemented timetable."""
    tables = open_tables(spark, source).pinned()
    return timetable.diff_timetable_variants(
        tables.timetable("trips", REGULAR),
        tables.timetable("stop_times", REGULAR),
        tables.timetable("trips", SUPPLEMENTED),
        tables.timetable("stop_times", SUPPLEMENTED),
    )


def match_fanout_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the join fan-out of matching on trip id suffix without route and calendar."""
    tables = open_tables(spark, source)
    return matching.profile_join_fanout(
        tables.stop_updates(), tables.timetable("trips")
    )


def match_rate_by_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the realtime trip match rate per timetable variant, route and date."""
    variant_models = _open_variant_models(spark, source)
    return matching.compute_match_rates(
        {name: models["trip_matches"] for name, models in variant_models.items()}
    )


def unmatched_trip_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Classify unmatched realtime trips by the reason no timetable trip matched."""
    variant_models = _open_variant_models(spark, source)
    active_models = variant_models[SUPPLEMENTED]
    return matching.classify_unmatched_trips(
        active_models["trip_matches"],
        variant_models[REGULAR]["trip_matches"],
        active_models["stage_trips"],
    )


def realtime_trip_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find realtime trips whose start time or route changes between captures."""
    return matching.find_inconsistent_trips(
        open_models(spark, source)["stage_stop_updates"]
    )


def snapshot_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare stored and expected snapshot counts per feed and hour."""
    return coverage.compute_hourly_coverage(open_tables(spark, source).stop_updates())


def feed_publication_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Compute snapshot age at capture time per feed and hour, to detect stalled feeds."""
    return coverage.compute_publication_lag(open_tables(spark, source).stop_updates())


def orphan_stop_trace(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether realtime stops missing from ``stops`` appear in the schedule and fact table."""
    models = open_models(spark, source)
    return fact.find_orphan_stops(
        models["stage_stop_updates"],
        models.raw("stops"),
        models["stage_stop_times"],
        models[FACT],
    )


def prediction_loss_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Report which step drops raw predictions before they reach the metrics, per route and hour."""
    models = open_models(spark, source)
    matches_df = models.materialized("trip_matches")
    return fact.build_drop_off_funnel(
        models["stage_stop_updates"], matches_df, models["stage_stop_times"]
    )


def fact_key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find the fact keys that a merge would quarantine, with counts to help diagnose the cause."""
    models = Models(open_tables(spark, source))
    return fact.find_merge_key_conflicts(
        models.materialized(FACT), models["stage_stop_updates"]
    )


def late_capture_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find landed captures behind the fact table's watermark and flag those its lookback would miss."""
    tables = open_tables(spark, source)
    ingest_plan = plan_ingest(tables.captures(), tables.stop_updates())
    return fact.find_late_captures(ingest_plan, open_models(spark, source)[FACT])


def _open_variant_models(spark: SparkSession, source: Source) -> dict[str, Models]:
    """Return the models for each timetable variant, sharing one scan of the history."""
    variant_models = {
        variant: Models(open_tables(spark, source), variant) for variant in VARIANTS
    }
    variant_models[REGULAR]["realtime_trips"] = variant_models[SUPPLEMENTED][
        "realtime_trips"
    ]
    return variant_models
