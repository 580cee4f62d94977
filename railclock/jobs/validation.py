"""Run a validation build in which failed checks block downstream models."""

import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from railclock.jobs.build import Build, ModelOutcome
from railclock.jobs.changes import Changes
from railclock.quality.checks import Check
from railclock.quality.declared import ALL_CHECKS
from railclock.settings import TOLERANCE_SECONDS
from railclock.sources.tables import RawTables
from railclock.storage.folders import list_names
from railclock.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def validate_build(
    source: RawTables,
    target: str,
    tolerance: int = TOLERANCE_SECONDS,
    checks: Sequence[Check] = ALL_CHECKS,
) -> list[ModelOutcome]:
    """Build into the empty folder ``target``, checking each model before its dependents.

    Source freshness is not enforced. ``source`` is only read, so it may be the live warehouse.
    Pass the outcomes to :func:`railclock.jobs.build.passed` for the overall result.
    """
    if list_names(source.spark, target):
        raise FileExistsError(
            f"a validation build needs an empty target, and {target} is not"
        )
    warehouse = Warehouse(source.spark, target, source)
    warehouse.record_source()
    build = Build(Changes(warehouse, checks, tolerance), enforce=True)
    outcomes = build.run(datetime.now(timezone.utc))
    if failed_models := [
        outcome.model for outcome in outcomes if outcome.status == "error"
    ]:
        log.error("validation failed at %s", ", ".join(failed_models))
    return outcomes
