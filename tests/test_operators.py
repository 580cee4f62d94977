"""Tests for the operators between staging and the dashboard, with hand-computed expected values."""

import random
from datetime import date
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from railclock.frames import create_local_dataframe
from railclock.operators import summaries
from railclock.operators.dashboard import Filters, get_most_delayed, summary_slice
from railclock.operators.delays import DELAY
from railclock.operators.matching import trip_matches
from railclock.operators.metrics import compute_delay_metrics
from railclock.operators.skew import find_hot_keys, salted_join, with_lag
from railclock.operators.upsert import upsert
from railclock.plans.models import FACT
from railclock.queries.opening import get_latest_predictions, open_models
from tests.networks import make_small_network, update
from tests.support import to_multiset, run_sql_definition, utc

MONDAY = date(2026, 11, 2)


def to_decimals(*values: str) -> tuple:
    return tuple(map(Decimal, values))


def test_service_removal_overrides_weekly_calendar_and_addition(spark, tmp_path):
    network = make_small_network(updates=[update()])
    network.timetable["calendar"] = [
        ("starts_today", *"1000000", "20261102", "20261130"),
        ("ends_today", *"1000000", "20261001", "20261102"),
        ("other_days", *"0111111", "20261001", "20261130"),
        ("expired", *"1111111", "20261001", "20261101"),
        ("holiday", *"1111111", "20261001", "20261130"),
    ]
    network.timetable["calendar_dates"] = [
        ("ends_today", "20261102", "1"),
        ("only_added", "20261102", "1"),
        ("holiday", "20261102", "2"),
        ("disputed", "20261102", "1"),
        ("disputed", "20261102", "2"),
    ]
    active_df = open_models(spark, network.write(tmp_path))["active_services"]
    assert to_multiset(active_df) == to_multiset(
        (MONDAY, "Mon", service_id)
        for service_id in ("starts_today", "ends_today", "only_added")
    )


def test_trips_match_on_route_date_and_id_suffix_without_tie_break(spark):
    trips_df = create_local_dataframe(
        spark,
        [
            ("WK_10", "A", "wk"),
            ("SUN_10", "A", "sun"),
            ("WK_20", "A", "wk"),
            ("X_20", "A", "extra"),
        ],
        "trip_id string, route_id string, service_id string",
    )
    services_df = create_local_dataframe(
        spark,
        [(MONDAY, "wk"), (MONDAY, "extra")],
        "service_date date, service_id string",
    )
    expected = {
        ("10", MONDAY, "A"): ["WK_10"],
        ("WK_10", MONDAY, "A"): ["WK_10"],
        ("20", MONDAY, "A"): ["WK_20", "X_20"],
        ("", MONDAY, "A"): ["WK_10", "WK_20", "X_20"],
        ("_0", MONDAY, "A"): [None],
        ("LONGER_WK_10", MONDAY, "A"): [None],
        ("10", MONDAY, "B"): [None],
        ("10", None, "A"): [None],
    }
    realtime_df = create_local_dataframe(
        spark, expected, "trip_id string, start_date date, route_id string"
    )
    matches_df = trip_matches(realtime_df, services_df, trips_df).select(
        "realtime_trip_id", "realtime_trip_start_date", "route_id", "static_trip_id"
    )
    assert to_multiset(matches_df) == to_multiset(
        (*trip, match) for trip, ids in expected.items() for match in ids
    )


@pytest.mark.parametrize(
    ("tolerance", "percents"),
    [(60, ("33.33", "16.67", "50")), (90, ("16.67", "0", "83.33"))],
)
def test_metrics_ignore_null_delays_and_treat_tolerance_as_inclusive(
    spark, tolerance, percents
):
    rows = [("mixed", delay) for delay in (-61, -60, 0, 60, 61, 121, None)] + [
        ("unknown", None)
    ]
    metrics_df = compute_delay_metrics(
        create_local_dataframe(spark, rows, f"k string, {DELAY} bigint"),
        ["k"],
        tolerance,
    )
    assert to_multiset(metrics_df) == to_multiset(
        [
            ("mixed", 6, *to_decimals("20.17", "30", *percents)),
            ("unknown", 0, *[None] * 5),
        ]
    )


def test_metrics_reject_negative_tolerance(spark):
    with pytest.raises(ValueError, match="tolerance"):
        compute_delay_metrics(
            create_local_dataframe(spark, [], f"k string, {DELAY} bigint"), ["k"], -1
        )


def test_only_route_summary_splits_repeated_dst_hour(spark):
    fact_df = create_local_dataframe(
        spark,
        [
            ("S", "A", utc("2026-11-01 05:30"), 0),
            ("S", "A", utc("2026-11-01 06:30"), 1),
        ],
        f"stop_id string, route_id string, predicted_arrival_time timestamp, {DELAY} bigint",
    )
    for input_df in (
        fact_df,
        summaries.build_hourly_delay_histogram(fact_df, "stop_id", "route_id"),
    ):
        columns = (
            summaries.ARRIVAL_HOUR,
            "prediction_count",
            "median_predicted_delay_seconds",
        )
        by_route_df = summaries.route_delay_summary(input_df).select(*columns)
        by_stop_df = summaries.stop_delay_summary(input_df).select(*columns)
        assert to_multiset(by_route_df) == to_multiset([(1, 1, 0), (1, 1, 1)])
        assert to_multiset(by_stop_df) == to_multiset([(1, 2, Decimal("0.5"))])


def test_rankings_weight_by_count_break_ties_by_id_and_sort_nulls_last(spark):
    summary_df = create_local_dataframe(
        spark,
        [
            ("b", 3, Decimal(10)),
            ("b", 1, Decimal(50)),
            ("a", 1, Decimal(20)),
            ("0", 0, None),
        ],
        "stop_id string, prediction_count bigint, avg_predicted_delay_seconds decimal(37,2)",
    )
    expected = [(1, "a", 1, 20), (2, "b", 4, 20), (3, "0", 0, None)]
    assert to_multiset(get_most_delayed(summary_df, ["stop_id"])) == to_multiset(
        expected
    )
    assert to_multiset(
        get_most_delayed(summary_df, ["stop_id"], size=1)
    ) == to_multiset(expected[:1])


def test_unset_filter_matches_all_rows_and_empty_filter_matches_none(spark):
    schema = (
        f"route_id string, {summaries.ARRIVAL_DATE} date, {summaries.ARRIVAL_HOUR} int"
    )
    summary_df = create_local_dataframe(
        spark, [("A", MONDAY, 8), ("B", None, None)], schema
    )
    assert summary_slice(summary_df, Filters()).count() == 2
    assert (
        summary_slice(summary_df, Filters(first_date=MONDAY, last_date=MONDAY)).count()
        == 1
    )
    assert summary_slice(summary_df, Filters(routes=[])).count() == 0


@pytest.mark.parametrize("many_copies", [False, True])
def test_upsert_updates_all_matching_rows_and_rejects_duplicate_source_keys(
    spark, many_copies
):
    schema = "k int, v string"
    target_df = create_local_dataframe(
        spark, [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (4, "d")], schema
    )
    source_df = create_local_dataframe(
        spark, [(1, "new"), (3, "new"), (4, "x"), (4, "x"), (4, "y")], schema
    )
    assert to_multiset(upsert(target_df, source_df, ["k"], many_copies)) == to_multiset(
        [(1, "new", "updated"), (2, "c", "kept"), (4, "x", "refused")] * 2
        + [(3, "new", "inserted"), (4, "d", "kept"), (4, "y", "refused")]
    )


def test_salted_join_distributes_duplicate_rows_and_matches_plain_join(spark):
    skewed_df = spark.range(0, 3000, 1, 24).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS k", "0 AS payload"
    )
    lookup_df = spark.range(80).selectExpr("id % 40 AS k", "id AS found")
    hot_keys_df = find_hot_keys(
        skewed_df.groupBy("k").count(), "count", rows_per_salt=100
    )
    assert to_multiset(hot_keys_df) == to_multiset([(0, 11)])
    assert to_multiset(
        salted_join(skewed_df, lookup_df, ["k"], hot_keys_df)
    ) == to_multiset(skewed_df.join(lookup_df, "k"))

    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    duplicates_df = no_aqe_session.range(0, 1000, 1, 24).selectExpr(
        "id * 0 AS k", "0 AS payload"
    )
    joined_df = salted_join(duplicates_df, lookup_df.hint("merge"), ["k"], hot_keys_df)
    assert joined_df.select(spark_partition_id()).distinct().count() > 1


def test_uniform_data_has_no_hot_keys(spark):
    assert find_hot_keys(spark.range(100).groupBy("id").count(), "count") is None


def test_salting_hot_trips_preserves_fact_rows(spark, awkward):
    models = open_models(spark, awkward)
    models.rows_per_salt = 12
    assert 10 < models.hot_trips.count() < models["trip_matches"].count()
    assert to_multiset(get_latest_predictions(models)) == to_multiset(
        run_sql_definition("latest_prediction", awkward)
    )
    assert to_multiset(models[FACT]) == to_multiset(run_sql_definition(FACT, awkward))


def test_hot_trip_detection_accounts_for_all_routes_and_match_fanout(spark, tmp_path):
    multi_route_updates = [
        update(route_id=route) for route in ("A", *map(str, range(29)))
    ] * 4
    empty_id_updates = [update(trip_id="", route_id="B")] * 5
    network = make_small_network(
        updates=[
            *multi_route_updates,
            *empty_id_updates,
            update(trip_id="0800_B", route_id="B"),
        ]
    )
    network.timetable["trips"] += [
        ("B", f"EXTRA_{n}", "daily", "", "0", "") for n in range(39)
    ]
    models = open_models(spark, network.write(tmp_path))
    models.rows_per_salt = 50
    assert to_multiset(models.hot_trips) == to_multiset(
        [("0800_A", MONDAY, 3), ("", MONDAY, 4)]
    )


def test_lag_finds_previous_row_across_block_boundaries_and_gaps(spark):
    rng = random.Random(2)
    positions_by_key = {
        key: sorted(rng.sample(range(-200, 200), n)) for key, n in enumerate((1, 9, 90))
    }
    value_by_position = {
        position: rng.choice([None, *"abc"]) for position in range(-200, 200)
    }
    rows = [
        (key, position, value_by_position[position])
        for key, positions in positions_by_key.items()
        for position in positions
    ]
    df = create_local_dataframe(spark, rows, "k int, place int, v string")
    assert to_multiset(
        with_lag(df, "k", ["place"], expr("place div 7"), "v")
    ) == to_multiset(
        (
            key,
            position,
            value_by_position[position],
            value_by_position.get(prev_position),
        )
        for key, positions in positions_by_key.items()
        for prev_position, position in pairwise([None, *positions])
    )
