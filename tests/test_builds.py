"""Tests for the scheduled refresh, the end-to-end pipeline and the validation build."""

import pytest
from railclock.jobs.validation import validate_build
from railclock.plans.models import FACT, MODELS, SUMMARIES
from railclock.quality.declared import get_checks_for_models
from railclock.queries import builds, dashboard, staging
from railclock.queries.opening import open_tables, open_warehouse
from railclock.storage.warehouse import Warehouse
from tests.networks import BASE_TIME, make_small_network, update
from tests.support import to_multiset, run_sql_definition


def assert_models_match_definitions(warehouse: Warehouse, source: str) -> None:
    for name in MODELS:
        assert to_multiset(warehouse.read_model(name)) == to_multiset(
            run_sql_definition(name, source)
        ), name


@pytest.fixture(scope="module")
def first_refresh(spark, awkward, tmp_path_factory):
    """Run an initial refresh on the ``awkward`` source and return the warehouse and report."""
    target = str(tmp_path_factory.mktemp("warehouse"))
    return open_warehouse(spark, awkward, target), builds.scheduled_refresh(
        spark, awkward, target
    )


def test_refresh_is_skipped_when_history_is_stale_or_empty(spark, silent, tmp_path):
    stale_source = make_small_network(updates=[update(-31)]).write(tmp_path / "stale")
    for source in (stale_source, silent):
        assert builds.scheduled_refresh(
            spark, source, str(tmp_path / "target"), BASE_TIME
        ).isEmpty()
    assert not (tmp_path / "target").exists()


def test_validation_error_skips_only_downstream_models(spark, tmp_path):
    network = make_small_network(updates=[update()])
    network.timetable["trips"].append(("A", "OTHER_0800_A", "daily", "", "0", ""))
    network.timetable["routes"] *= 2
    build_dir = tmp_path / "trial"
    results_df = builds.gated_validation_build(
        spark, network.write(tmp_path / "source"), str(build_dir)
    )
    skipped = "dim_routes", "prediction_comparisons", FACT, *SUMMARIES
    assert to_multiset(results_df.filter("status != 'pass'")) == to_multiset(
        [("stage_routes", "error", 4, 1), ("trip_matches", "error", 2, 1)]
        + [(name, "skipped", None, None) for name in skipped]
    )
    assert MODELS.keys() - set(
        filter(Warehouse(spark, build_dir).has_model, MODELS)
    ) == {*skipped}


def test_active_services_are_built_when_realtime_trip_checks_fail(spark, tmp_path):
    source = make_small_network(updates=[update(), update(-5, start_date="")]).write(
        tmp_path / "source"
    )
    checks = get_checks_for_models("realtime_trips")
    results = validate_build(
        open_tables(spark, source), str(tmp_path / "trial"), checks=checks
    )
    status = {result.model: result.status for result in results}
    assert (status["realtime_trips"], status["active_services"]) == ("error", "pass")
    assert status["trip_matches"] == "skipped"


def test_seeding_replaces_stored_route_list(spark, tmp_path):
    source = make_small_network(scope=["A", "Z"]).write(tmp_path / "source")
    target = tmp_path / "target"
    warehouse = open_warehouse(spark, source, target)
    warehouse.route_list.replace(spark.sql("SELECT 'OLD' AS route_id"))
    route_status_df = staging.route_scope_seed(spark, source, target)
    assert to_multiset(route_status_df) == to_multiset([("A", "ok"), ("Z", "unknown")])
    assert to_multiset(warehouse.route_list.read()) == to_multiset(zip("AZ"))


def test_dimension_reports_null_and_duplicate_ids(spark, awkward, tmp_path):
    staging.dim_stops(spark, awkward, tmp_path)
    invalid_ids_df = (
        Warehouse(spark, tmp_path)
        .report("faulty_ids")
        .read()
        .drop("checked_at", "run_id")
    )
    assert to_multiset(invalid_ids_df) == to_multiset(
        [("dim_stops", "aS", 2), ("dim_stops", None, 1)]
    )


def test_validation_build_rejects_non_empty_directory(spark, silent):
    with pytest.raises(FileExistsError):
        validate_build(open_tables(spark, silent), silent)
