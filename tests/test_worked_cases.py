"""Tests for reports on the small network, against hand-computed rows and column types."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from railclock.queries import analysis, diagnostics
from tests.networks import BASE_TIME, Network, make_small_network, update
from tests.support import to_multiset

MONDAY = date(2026, 11, 2)
ROUTE_B_TRIP = {"trip_id": "0800_B", "route_id": "B"}


def timestamp_at(minutes: float):
    return BASE_TIME + timedelta(minutes=minutes)


def add_trip(
    network: Network, trip_id: str, *stops: tuple[str, str], route: str = "A"
) -> None:
    network.timetable["trips"].append((route, trip_id, "daily", "", "0", ""))
    stop_times = [
        (trip_id, stop, time, time, str(n)) for n, (stop, time) in enumerate(stops)
    ]
    network.timetable["stop_times"] += stop_times


@pytest.fixture
def result(spark, tmp_path):
    """Provide a helper that runs a query on a network, asserts column types and returns rows."""

    def run_query(query, network: Network, expected_types: str):
        result_df = query(spark, network.write(tmp_path))
        assert [dtype for _, dtype in result_df.dtypes] == expected_types.split()
        return to_multiset(result_df)

    return run_query


def test_connection_is_made_at_departure_time_and_missed_one_second_later(result):
    network = make_small_network(
        updates=[update(delay=0), update(delay=1, stop="S2"), update(**ROUTE_B_TRIP)]
    )
    connecting_trips = {
        "TIGHT": ("08:10:00", "X", "08:20:00"),
        "NEXT": ("08:15:00", "X", "08:30:00"),
        "ONLY": ("08:10:00", "Y", "08:40:00"),
    }
    for trip, (departure, destination, arrival) in connecting_trips.items():
        add_trip(
            network, trip, ("S1", "07:59:59"), ("S2", departure), (destination, arrival)
        )
        offset_seconds = [60 * int(time[3:5]) for time in (departure, arrival)]
        for stop_id, seconds in zip(("S1", "S2", destination), (-1, *offset_seconds)):
            network.updates.append(update(delay=seconds, trip_id=trip, stop_id=stop_id))
    types = "date string timestamp timestamp bigint"
    assert result(analysis.journey_delay_from_hub, network, types) == to_multiset(
        [
            (MONDAY, "S1", timestamp_at(0), timestamp_at(0), 0),
            (MONDAY, "S2", timestamp_at(10), timestamp_at(10 + 1 / 60), 1),
            (MONDAY, "X", timestamp_at(20), timestamp_at(30), 600),
            (MONDAY, "Y", timestamp_at(40), None, None),
        ]
    )


def test_wait_doubles_for_bunched_trains_and_is_null_for_simultaneous_arrivals(result):
    network = make_small_network(
        updates=[update(), update(stop="S2"), update(stop="S3")]
    )
    add_trip(network, "SECOND", ("S1", "08:05:00"), ("S2", "08:15:00"))
    add_trip(network, "THIRD", ("S1", "08:10:00"))
    network.updates += [update(delay=600, trip_id=trip) for trip in ("SECOND", "THIRD")]
    network.updates.append(update(stop="S2", trip_id="SECOND"))
    types = "string string date bigint double bigint double double"
    assert result(analysis.stop_headways, network, types) == to_multiset(
        [
            ("A", "S1", MONDAY, 3, 300, 600, 300, 150),
            ("A", "S2", MONDAY, 2, 0, 0, None, 150),
        ]
    )


def test_segment_delay_gain_skips_unreported_stops_and_interpolates_median(result):
    updates = [
        update(delay=10),
        update(delay=41, stop="S2"),
        update(delay=30, stop="S3"),
    ]
    updates += [update(delay=0, stop=stop, trip_id="_A") for stop in ("S1", "S2")]
    updates += [
        update(delay=5, **ROUTE_B_TRIP),
        update(delay=7201, stop="S2", **ROUTE_B_TRIP),
    ]
    updates += [
        update(delay=7200, stop="S3", **ROUTE_B_TRIP),
        update(trip_id="_B", route_id="B"),
    ]
    types = "string string string bigint bigint double double"
    assert result(
        analysis.segment_delay_gain, make_small_network(updates=updates), types
    ) == to_multiset(
        [
            ("A", "S1", "S2", 2, 31, 15.5, 15.5),
            ("A", "S2", "S3", 1, -11, -11, -11),
            ("B", "S1", "S3", 1, 7195, 7195, 7195),
        ]
    )


def test_delay_episode_requires_median_above_one_minute_and_ends_at_missing_hour(
    result,
):
    delays = 59, 61, 3600, 3602, 7200, 14_400
    network = make_small_network(updates=[update(delay=delay) for delay in delays])
    types = "string timestamp timestamp bigint bigint decimal(22,2)"
    assert result(analysis.delay_episodes, network, types) == to_multiset(
        [
            ("A", timestamp_at(60), timestamp_at(180), 2, 3, 7200),
            ("A", timestamp_at(240), timestamp_at(300), 1, 1, 14_400),
        ]
    )


def test_outlier_threshold_is_ten_minutes_from_median_when_dispersion_is_low(result):
    delays = *[20] * 5, 620, -580, 621, -581, -581, *[21] * 2, None
    network = make_small_network(updates=[update(delay=delay) for delay in delays])
    types = "string date string string timestamp bigint double double"
    assert result(analysis.delay_outliers, network, types) == to_multiset(
        ("0800_A", MONDAY, "S1", "A", timestamp_at(-10), delay, 20, 1)
        for delay in (621, -581, -581)
    )


def test_filter_totals_distinguish_subtotal_nulls_from_missing_arrivals(result):
    updates = [
        update(delay=60),
        update(delay=61),
        update(delay=None),
        update(delay=9, **ROUTE_B_TRIP),
    ]
    delay_metrics = (2, Decimal("60.5"), Decimal("60.5"), 50, 0, 50)
    empty_metrics = (0, *[None] * 5)
    expected_by_time = [
        (False, False, MONDAY, 8, delay_metrics),
        (False, False, None, None, empty_metrics),
        (False, True, MONDAY, None, delay_metrics),
        (False, True, None, None, empty_metrics),
        (True, False, None, 8, delay_metrics),
        (True, False, None, None, empty_metrics),
        (True, True, None, None, delay_metrics),
    ]
    types = "boolean " * 3 + "string date int bigint decimal(37,2) decimal(22,2)"
    network = make_small_network(updates=updates, scope=["A", "A"])
    assert result(
        analysis.delay_filter_totals, network, types + " decimal(23,2)" * 3
    ) == to_multiset(
        (route is None, all_dates, all_hours, route, day, hour, *metrics)
        for route in ("A", None)
        for all_dates, all_hours, day, hour, metrics in expected_by_time
    )


def test_horizon_is_rounded_down_and_one_minute_error_is_within_tolerance(result):
    updates = [
        update(-4, 60),
        update(-5, 61),
        update(-5, -1),
        update(1, -61),
        update(2, 0),
    ]
    types = "string bigint bigint double double double"
    network = make_small_network(updates=updates)
    assert result(analysis.prediction_error_by_horizon, network, types) == to_multiset(
        [("A", 5, 2, 60.5, 60.5, 0.5), ("A", 0, 2, -31, 31, 0.5)]
    )


def test_funnel_counts_each_dropped_update_once_at_first_failed_stage(result):
    dropped_updates = [
        update(start_date="", trip_id="?"),
        update(trip_id="?", stop_id="X"),
    ]
    dropped_updates += [update(delay=None, stop_id="X"), update(delay=None)]
    network = make_small_network(
        updates=[
            *dropped_updates,
            update(-0.01),
            update(-0.01),
            update(0, route_id="B"),
        ]
    )
    add_trip(network, "OTHER_0800_A", ("S1", "08:00:00"))
    assert result(
        diagnostics.prediction_loss_funnel, network, "string int" + " bigint" * 6
    ) == to_multiset([("A", 7, 6, 1, 1, 1, 1, 2), ("B", 8, 1, 0, 0, 0, 0, 1)])


def test_unmatched_trip_gets_first_applicable_reason(result):
    cases = [
        ("0800_A", None, "A", "no_date"),
        ("RETIRED", MONDAY, "A", "only_in_regular"),
        ("0800_A", date(2026, 11, 26), "A", "service_not_running"),
        ("0800_A", date(2026, 12, 1), "A", "service_not_running"),
        ("0800_A", MONDAY, "B", "other_route"),
        (" 0800_a", MONDAY, "A", "id_formatting"),
        ("0801_A", MONDAY, "A", "unknown_trip"),
    ]
    network = make_small_network(updates=[update(start_date="20261130")])
    network.regular["trips"] = [("A", "RETIRED", "daily", "", "0", "")]
    for trip, day, route, _ in cases:
        start_date = f"{day:%Y%m%d}" if day else ""
        network.updates.append(
            update(trip_id=trip, start_date=start_date, route_id=route)
        )
    types = "string date string string"
    assert result(diagnostics.unmatched_trip_reasons, network, types) == to_multiset(
        cases
    )


def test_stop_times_may_repeat_or_pass_midnight_but_not_decrease(result):
    cases = [
        ("23:59:00", "24:00:00", None),
        ("24:00:00", "24:00:00", None),
        ("23:59:59", "24:01:00", "goes_backward"),
        ("24:02:00", "24:01:59", "leaves_before_arriving"),
        ("", "24:05:00", "unreadable"),
    ]
    network = make_small_network()
    network.timetable["stop_times"] += [
        ("T", "S1", *case[:2], str(n)) for n, case in enumerate(cases)
    ]
    assert result(
        diagnostics.timetable_time_faults, network, "string int" + " string" * 4
    ) == to_multiset(("T", n, "S1", *case) for n, case in enumerate(cases) if case[-1])


def test_feed_is_stalled_above_five_minutes_and_lag_is_null_without_header(result):
    def make_lagged_update(minute: int, lag_seconds: int) -> dict:
        return update(
            minute,
            feed_generated_at_epoch=int(timestamp_at(minute).timestamp()) - lag_seconds,
        )

    updates = [
        make_lagged_update(0, 5),
        make_lagged_update(0, 5),
        make_lagged_update(59, 300),
        make_lagged_update(60, 301),
    ]
    updates += [update(minute, feed_generated_at_epoch=0) for minute in (30, 120)]
    types = "bigint timestamp bigint double bigint boolean"
    assert result(
        diagnostics.feed_publication_lag, make_small_network(updates=updates), types
    ) == to_multiset(
        [
            (1, timestamp_at(0), 3, 152.5, 300, False),
            (1, timestamp_at(60), 1, 301, 301, True),
            (1, timestamp_at(120), 1, None, None, False),
        ]
    )
