"""Jobs that rebuild, incrementally merge and backfill the fact table."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from railclock.diagnostics.fact import diff_fact_versions, reconcile_counts
from railclock.operators.delays import FACT_KEY
from railclock.operators.sizing import shuffle_sizing
from railclock.operators.upsert import find_duplicate_keys
from railclock.plans.models import FACT, UPDATES, Models
from railclock.settings import LOOKBACK
from railclock.storage.scratch import materialize, scratch_scope
from railclock.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class BackfillError(RuntimeError):
    """Raised when the rebuilt fact table's row counts differ from those recomputed from history."""


def rebuild_fact(models: Models, warehouse: Warehouse) -> int:
    """Rebuild the fact table from the full history and return the number of duplicate keys."""
    with shuffle_sizing(warehouse.spark, models[UPDATES].count()):
        rebuilt_fact = warehouse.fact.rebuild(models[FACT])
    duplicate_count = find_duplicate_keys(rebuilt_fact, FACT_KEY).count()
    log.log(
        logging.WARNING if duplicate_count else logging.INFO,
        "%d fact keys repeat",
        duplicate_count,
    )
    return duplicate_count


@scratch_scope()
def merge_fact(
    models: Models, warehouse: Warehouse, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Upsert rows captured after the fact table's latest capture time minus ``lookback``.

    The lower bound comes from the stored data rather than the current time, so the next run
    catches up after a missed or interrupted merge. Older rows require :func:`backfill_fact`.
    Returns the capture hours that were rewritten.
    """
    lower_bound = warehouse.fact.lookback_bound(lookback)
    recent_models = get_models_after(models, lower_bound)
    with shuffle_sizing(warehouse.spark, recent_models[UPDATES].count()):
        return warehouse.fact.merge(
            recent_models[FACT],
            lower_bound,
            many_copies=recent_models.hot_trips is not None,
        )


def get_models_after(models: Models, lower_bound: datetime | None) -> Models:
    """Restrict the models to captures strictly after ``lower_bound``, if one is given."""
    return (
        models
        if lower_bound is None
        else models.captured_from(lower_bound + timedelta.resolution)
    )


def find_stale_route_days(models: Models, warehouse: Warehouse) -> DataFrame:
    """Find routes and dates whose stored row count differs from the recomputed count."""
    counts = reconcile_counts(models["prediction_comparisons"], warehouse.fact.read())
    return materialize(counts.filter("gap != 0"))


def backfill_fact(models: Models, warehouse: Warehouse) -> DataFrame:
    """Rebuild and validate a stale fact table, returning the added, changed and lost keys.

    Timetables are not versioned, so a rebuild can drop rows that matched an earlier timetable.
    The diff is also stored alongside the fact table until the next backfill.
    """
    stale_fact = warehouse.fact.read()
    with shuffle_sizing(warehouse.spark, models[UPDATES].count()):
        rebuilt_fact = warehouse.fact.rebuild(models[FACT])
        mismatch_count = find_stale_route_days(models, warehouse).count()
    if mismatch_count:
        raise BackfillError(
            f"stored and recomputed counts differ for {mismatch_count} route days"
        )
    return warehouse.fact.backfill_changes.replace(
        diff_fact_versions(stale_fact, rebuilt_fact)
    )
