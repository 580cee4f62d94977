"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from railclock.plans.models import FACT, MODELS, SCOPE, SUMMARIES, UPDATES, build_order
from railclock.queries.catalog import get_entry_points
from railclock.queries.opening import get_latest_predictions, open_models, scoped_fact
from railclock.sources.partitions import captured_from
from tests.networks import BASE_TIME, update


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_history_scans(plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if "rt_stop_updates.parquet" in node]


def find_scan_ancestors(df, table: str) -> list[list[str]]:
    """Return the ancestor plan node names for each scan of ``table``, from parent to root."""

    def walk(node, ancestors: list[str]) -> list[list[str]]:
        if node.nodeName().startswith("Scan parquet"):
            return [ancestors] * (
                table in node.relation().location().rootPaths().toString()
            )
        children = [node.children().apply(i) for i in range(node.children().size())]
        return [
            path
            for child in children
            for path in walk(child, [node.nodeName(), *ancestors])
        ]

    return walk(df._jdf.queryExecution().executedPlan(), [])


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with auto-broadcast and AQE disabled, giving static large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_models_declare_expected_inputs():
    expected_inputs = {
        **{
            f"dim_{table}": {f"stage_{table}"} for table in ("routes", "stops", "trips")
        },
        "realtime_trips": {UPDATES},
        "active_services": {UPDATES, "stage_calendar", "stage_calendar_dates"},
        "trip_matches": {"realtime_trips", "active_services", "stage_trips"},
        "prediction_comparisons": {"trip_matches", UPDATES, "stage_stop_times"},
        FACT: {"prediction_comparisons"},
        **dict.fromkeys(SUMMARIES, {FACT, SCOPE}),
    }
    assert {
        name: set(model.inputs) for name, model in MODELS.items() if model.inputs
    } == expected_inputs


def test_unskewed_trips_are_shuffled_once_when_hot_trips_exist(
    without_broadcasts, awkward
):
    models = open_models(without_broadcasts, awkward)
    models.rows_per_salt = 12
    unskewed_branch, hot_branch = find_scan_ancestors(
        get_latest_predictions(models), "rt_stop_updates"
    )
    assert unskewed_branch.count("Exchange") == 1 < hot_branch.count("Exchange")


def test_route_filter_is_pushed_below_history_join(without_broadcasts, awkward):
    fact_df = scoped_fact(open_models(without_broadcasts, awkward))
    (history_ancestors,) = find_scan_ancestors(fact_df, "rt_stop_updates")
    assert sum(
        "Join" in node for node in history_ancestors
    ) == 1 and find_scan_ancestors(fact_df, "route_scope")


def test_summary_date_filter_is_pushed_down_to_history_scan(spark, awkward, plan_of):
    (scan,) = find_history_scans(
        plan_of(get_entry_points()["summary_slice"](spark, awkward))
    )
    assert "GreaterThanOrEqual(arrival_time_epoch" in scan
    assert "LessThanOrEqual(arrival_time_epoch" in scan


def test_staging_checks_scan_each_large_table_twice(without_broadcasts, awkward):
    results_df = get_entry_points()["check_suite_staging"](without_broadcasts, awkward)
    assert [
        len(find_scan_ancestors(results_df, table))
        for table in ("rt_stop_updates", "gtfs_stop_times")
    ] == [2, 2]


def test_models_are_built_in_dependency_order():
    built: set[str] = set()
    for layer in build_order():
        assert all(built.issuperset(MODELS[name].inputs) for name in layer)
        built.update(layer)
    assert len(built) == 19


@pytest.mark.parametrize(
    "name",
    [
        "top_stop_routes",
        "match_fanout_profile",
        "match_rate_by_feed",
        "snapshot_coverage",
        "check_suite_staging",
        "timetable_file_check",
        "prediction_loss_funnel",
        "stop_headways",
    ],
)
def test_plans_avoid_broadcasts_cartesian_products_and_python_udfs(
    spark, awkward, plan_of, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(get_entry_points()[name](session, awkward))
    assert not re.search("Broadcast|CartesianProduct|EvalPython|MapInArrow", plan)


def test_fact_scans_history_once_with_column_pruning(spark, awkward, plan_of):
    (scan,) = find_history_scans(plan_of(open_models(spark, awkward)[FACT]))
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert columns == [
        "ingested_at_utc",
        "trip_id",
        "start_date",
        "stop_id",
        "arrival_time_epoch",
    ]


def test_lookback_filter_is_pushed_down_to_history_scan(spark, awkward, plan_of):
    (scan,) = find_history_scans(
        plan_of(open_models(spark, awkward).captured_from(BASE_TIME)[FACT])
    )
    assert "GreaterThanOrEqual(ingested_at_utc" in scan


def test_stored_snapshot_lookup_pushes_down_epoch_range(spark, sample, plan_of):
    (scan,) = find_history_scans(
        plan_of(get_entry_points()["snapshot_skip_loaded"](spark, sample))
    )
    assert "GreaterThanOrEqual(feed_generated_at_epoch" in scan
    assert "ReadSchema: struct<feed_generated_at_epoch:bigint,feed_id:bigint>" in scan
