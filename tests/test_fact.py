"""Tests for fact table merges, rebuilds and backfills."""

from datetime import timedelta

import pytest

from railclock.jobs.fact import (
    backfill_fact,
    merge_fact,
    rebuild_fact,
    find_stale_route_days,
)
from railclock.operators.delays import DELAY
from railclock.queries.opening import open_models
from railclock.storage.warehouse import Warehouse
from tests.networks import BASE_TIME, make_small_network, update
from tests.support import to_multiset


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


@pytest.fixture
def models_of(spark, tmp_path_factory):
    """Return a factory that builds the small network's models from the given stop updates."""

    def build_models(*updates: dict):
        source = make_small_network(updates=list(updates)).write(
            tmp_path_factory.mktemp("source")
        )
        return open_models(spark, source)

    return build_models


def collect_merge_actions(warehouse: Warehouse):
    return to_multiset(warehouse.fact.read_with_actions().select(DELAY, "merge_action"))


def test_merge_upserts_strictly_after_lookback_bound_without_deleting(
    warehouse, models_of
):
    merge_fact(models_of(update(-200, 1), update(-20, 2), update(-10, 3)), warehouse)
    assert warehouse.fact.lookback_bound() == BASE_TIME - timedelta(minutes=70)
    new_updates = (
        update(-200, 10),
        update(-70, 11),
        update(-69.999, 12),
        update(-10, 13),
        update(-5, 14),
    )
    rewritten_df = merge_fact(models_of(*new_updates), warehouse)
    assert collect_merge_actions(warehouse) == to_multiset(
        [(1, "kept"), (2, "kept"), (12, "inserted"), (13, "updated"), (14, "inserted")]
    )
    assert to_multiset(rewritten_df.select(DELAY)) == to_multiset(
        [(2,), (12,), (13,), (14,)]
    )

    merged_rows = to_multiset(warehouse.fact.read())
    merge_fact(models_of(*new_updates), warehouse)
    assert to_multiset(warehouse.fact.read()) == merged_rows


def test_merge_quarantines_duplicate_keys_and_preserves_existing_row(
    warehouse, models_of
):
    merge_fact(models_of(update(-10, 1)), warehouse)
    merge_fact(
        models_of(update(-10, 2), update(-10, 2), update(-5, 3), update(-5, 4)),
        warehouse,
    )
    assert collect_merge_actions(warehouse) == to_multiset([(1, "kept")])
    quarantined_df = warehouse.fact.quarantine.read().select(DELAY, "copies")
    assert to_multiset(quarantined_df) == to_multiset([(2, 2), (3, 1), (4, 1)])


def test_rebuild_clears_quarantine_and_merge_updates_existing_duplicates(
    warehouse, models_of
):
    merge_fact(models_of(update(-10, 1), update(-10, 2)), warehouse)
    rebuild_fact(models_of(update(-10, 1), update(-10, 2)), warehouse)
    assert warehouse.fact.quarantine.read().isEmpty()
    merge_fact(models_of(update(-10, 3)), warehouse)
    assert collect_merge_actions(warehouse) == {(3, "updated"): 2}


def test_conflicting_rows_are_quarantined_once_across_merges(warehouse, models_of):
    initial_updates = (
        update(-200, 1),
        update(-200, 2),
        update(-10, 3),
        update(-10, 4),
        update(-9, 5),
    )
    merge_fact(models_of(*initial_updates), warehouse)
    merge_fact(models_of(*initial_updates, update(-10, 6)), warehouse)
    assert to_multiset(warehouse.fact.quarantine.read().select(DELAY)) == to_multiset(
        zip([1, 2, 3, 4, 6])
    )


def test_merge_resolves_route_from_capture_before_lookback_window(warehouse, models_of):
    initial_updates = update(-300, 1), update(-20, 2, trip_id="0800_B", route_id="B")
    merge_fact(models_of(*initial_updates), warehouse)
    merge_fact(
        models_of(*initial_updates, update(-10, 3, route_id="unknown")), warehouse
    )
    assert to_multiset(warehouse.fact.read().select("route_id", DELAY)) == to_multiset(
        [("A", 1), ("B", 2), ("A", 3)]
    )


def test_backfill_reconciles_missed_changes_and_is_idempotent(warehouse, models_of):
    assert (
        rebuild_fact(models_of(update(-10, 1), update(-9, 2), update(-9, 2)), warehouse)
        == 1
    )
    models = models_of(update(-300, 7), update(-9, 2))
    assert to_multiset(
        find_stale_route_days(models, warehouse).select("route_id", "gap")
    ) == to_multiset([("A", -1)])
    changes_df = backfill_fact(models, warehouse).drop(
        "realtime_trip_id", "stop_id", "ingested_at_utc"
    )
    assert to_multiset(changes_df) == to_multiset(
        [("added", 0, 1, None, 7), ("lost", 1, 0, 1, None), ("changed", 2, 1, 2, 2)]
    )
    assert backfill_fact(models, warehouse).isEmpty()


def test_delay_histogram_is_updated_by_merges_and_rebuilds(warehouse, models_of):
    def collect_histogram():
        return to_multiset(
            warehouse.fact.delay_counts().groupBy(DELAY).sum("frequency")
        )

    assert collect_histogram() == to_multiset([])
    merge_fact(models_of(update(-200, 1), update(-10, 1)), warehouse)
    assert collect_histogram() == to_multiset([(1, 2)])
    merge_fact(models_of(update(-10, 2), update(100, 3)), warehouse)
    merge_fact(models_of(update(110, 3)), warehouse)
    assert collect_histogram() == to_multiset([(1, 1), (2, 1), (3, 2)])
    rebuild_fact(models_of(update(-10, 9)), warehouse)
    assert collect_histogram() == to_multiset([(9, 1)])
