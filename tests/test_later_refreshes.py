"""Tests that incremental refreshes cover full models at a cost proportional to the new data."""

import os
from collections import Counter

import pytest
from railclock.plans.models import COMPARISONS, FACT, MODELS, SUMMARIES, UPDATES, Models
from railclock.quality.declared import ALL_CHECKS
from railclock.queries import builds
from railclock.storage.warehouse import Warehouse
from tests.networks import BASE_TIME, build_captures, make_small_network, update
from tests.support import to_multiset, run_sql_definition, utc

MINUTES_PER_DAY = 24 * 60
FACT_AND_SUMMARIES = (FACT, *SUMMARIES)


def assert_refresh_complete(
    warehouse: Warehouse, run_id: str, full_source: str, merged_source: str
) -> None:
    """Assert that models, row counts and check results match the SQL definitions.

    The fact and its summaries are compared against ``merged_source``, and all other models
    against the full history in ``full_source``.
    """
    source_by_model = {
        name: merged_source if name in FACT_AND_SUMMARIES else full_source
        for name in MODELS
    }
    expected = {
        name: run_sql_definition(name, source_by_model[name]) for name in MODELS
    }
    reopened_warehouse = Warehouse(warehouse.spark, warehouse.root)
    for name in MODELS:
        assert to_multiset(reopened_warehouse.read_model(name)) == to_multiset(
            expected[name]
        ), name

    def read_run_report(report_name: str):
        run_df = (
            reopened_warehouse.report(report_name).read().filter(f"run_id = '{run_id}'")
        )
        return run_df.drop("checked_at", "run_id")

    row_counts_df = read_run_report("model_outcomes").select("model", "row_count")
    assert to_multiset(row_counts_df) == to_multiset(
        (name, table.num_rows) for name, table in expected.items()
    )
    assert to_multiset(read_run_report("check_results")) == to_multiset(
        result
        for source in {full_source, merged_source}
        for result in run_sql_definition("check_suite", source).to_pylist()
        if source_by_model[result["model"]] == source
    )


def test_incremental_refresh_with_new_release_reports_on_full_models(spark, tmp_path):
    stored_updates = [update(-300, 1, "S3"), update(-10, 2), update(-10, 2)]
    network = make_small_network(updates=stored_updates)
    release_network = make_small_network()
    network.captures = build_captures([update(-200, 3), update(5, 4, "S2")])
    del release_network.timetable["stops"][-1]
    network.release = release_network.delivery(1) + release_network.delivery(
        2, trips=b"trip_id\n"
    )
    report_df = builds.incremental_refresh(
        spark, network.write(tmp_path), as_of=BASE_TIME
    )
    assert report_df.count() == len(ALL_CHECKS)
    assert Counter(dtype for _, dtype in report_df.dtypes) == {"string": 4, "bigint": 3}
    assert to_multiset(report_df.filter("status != 'pass'")) == to_multiset(
        [
            ("stage_stop_times", "relationships", "stop_id", 2, "error", 6, 6),
            (UPDATES, "unique_grain", "*", 1, "error", 3, 5),
            (UPDATES, "relationships", "stop_id", 1, "warn", 3, 5),
            (COMPARISONS, "unique_grain", "*", 1, "error", 3, 5),
            (COMPARISONS, "relationships", "stop_id", 1, "error", 3, 5),
            (FACT, "unique_grain", "*", 1, "error", 3, 4),
            (FACT, "relationships", "stop_id", 1, "error", 3, 4),
            *(
                (name, "relationships", "stop_id", 1, "error", 2, 3)
                for name in SUMMARIES[1:]
            ),
        ]
    )
