"""Tests for casts, date/time arithmetic and rounding."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from railclock.functions import casts, times
from railclock.functions.numbers import rounded_ratio
from tests.support import to_multiset, evaluate, utc


@pytest.mark.parametrize(
    ("cast", "readable", "unreadable"),
    [
        (
            casts.to_integer,
            {
                "7": 7,
                " -7 ": -7,
                "+007": 7,
                "2147483647": 2**31 - 1,
                "-2147483648": -(2**31),
            },
            [
                "",
                " ",
                "1.5",
                "1.0",
                "1e3",
                "2147483648",
                "7\n",
                "\t7",
                "1 2",
                "٧",
                "+",
                None,
            ],
        ),
        (
            casts.to_coordinate,
            {
                " 40.5 ": Decimal("40.5"),
                "40.0000005": Decimal("40.000001"),
                "-40.0000005": Decimal("-40.000001"),
                "999.9999994": Decimal("999.999999"),
                ".5": Decimal("0.5"),
                "4e1": Decimal(40),
                "1." + "4" * 50: Decimal("1.444444"),
            },
            ["", "40,5", "1000", "999.9999995", "NaN", "unknown", "1e999", None],
        ),
        (
            casts.to_service_date,
            {"00010101": date(1, 1, 1), "99991231": date(9999, 12, 31)},
            [
                "",
                "00000101",
                "2026-11-01",
                "2026110",
                " 2026110",
                "+2026110",
                "202611.1",
                "26-11-01",
            ],
        ),
        (
            casts.iso_to_instant,
            {
                "2026-10-19T14:07:31.482913+00:00": utc("2026-10-19 14:07:31.482913"),
                "20261027T090000Z": utc("2026-10-27 09:00"),
                "20261027T0930-0400": utc("2026-10-27 13:30"),
                "2026-10-27T09:00:00,5Z": utc("2026-10-27 09:00:00.5"),
                "2026-10-27T09Z": utc("2026-10-27 09:00"),
                "2026-10-27T09+01": utc("2026-10-27 08:00"),
                "2026-1027": None,
                "2026-10-19T14:07:31-04:00": utc("2026-10-19 18:07:31"),
                "2026-10-19T14:07:31+0530": utc("2026-10-19 08:37:31"),
                "2026-10-19 14:07:31.5": utc("2026-10-19 14:07:31.5"),
                "2026-10-19T14:07Z": utc("2026-10-19 14:07"),
                " 2026-10-19 ": utc("2026-10-19"),
            },
            [
                "",
                "2026",
                "14:07:31",
                "now",
                "2026-02-30T00:00:00Z",
                "2026-10-19T25:00:00",
                None,
            ],
        ),
    ],
)
def test_casts_parse_valid_input_and_return_null_otherwise(
    spark, cast, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    assert (
        dict(zip(expected, evaluate(spark, cast("text"), "text string", expected)))
        == expected
    )


def test_to_service_date_accepts_only_valid_calendar_dates(spark):
    def try_parse_date(text: str) -> date | None:
        try:
            return date.fromisoformat(text)
        except ValueError:
            return None

    years = "0999", "1900", "2000", "2024", "2026"
    date_strings = [
        f"{year}{m:02d}{d:02d}" for year in years for m in range(14) for d in range(33)
    ]
    parsed = evaluate(spark, casts.to_service_date("text"), "text string", date_strings)
    assert parsed == [try_parse_date(text) for text in date_strings]


def test_out_of_range_epochs_return_null(spark):
    epochs = [
        0,
        casts.MAX_EPOCH_SECONDS,
        casts.MAX_EPOCH_SECONDS + 1,
        casts.MIN_EPOCH_SECONDS - 1,
        2**63 - 1,
        None,
    ]
    timestamps = evaluate(
        spark, casts.epoch_to_timestamp("epoch"), "epoch bigint", epochs
    )
    assert timestamps == [
        utc("1970-01-01"),
        utc("9999-12-31 23:59:59"),
        None,
        None,
        None,
        None,
    ]


def test_service_times_use_wall_clock_across_midnight_and_dst(spark):
    expected: dict[tuple, datetime | None] = {
        (date(2026, 9, 7), "8:05:00"): utc("2026-09-07 12:05"),
        (date(2026, 9, 7), " 08:05:00:99"): utc("2026-09-07 12:05"),
        (date(2026, 9, 7), "25:10:00"): utc("2026-09-08 05:10"),
        (date(2026, 9, 7), "-1:90:00"): utc("2026-09-07 04:30"),
        (date(2026, 3, 8), "02:30:00"): utc("2026-03-08 07:30"),
        (date(2026, 3, 7), "28:00:00"): utc("2026-03-08 08:00"),
        (date(2026, 10, 31), "27:00:00"): utc("2026-11-01 08:00"),
        (date(2026, 11, 1), "01:30:00"): utc("2026-11-01 05:30"),
        (date(2026, 9, 7), "08:15"): None,
        (date(2026, 9, 7), "xx:00:00"): None,
        (date(2026, 9, 7), "2147483647:00:00"): None,
        (date(9999, 12, 31), "23:00:00"): None,
    }
    input_df = spark.createDataFrame(list(expected), "day date, text string")
    parsed_df = input_df.withColumn("seconds", times.parse_service_seconds("text"))
    actual_df = parsed_df.select(
        "day", "text", times.service_time_to_timestamp("day", "seconds")
    )
    assert to_multiset(actual_df) == to_multiset(
        (*key, timestamp) for key, timestamp in expected.items()
    )


def test_ambiguous_dst_hour_has_two_start_timestamps(spark):
    timestamps = [
        utc("2026-11-01 05:30"),
        utc("2026-11-01 06:30"),
        utc("1970-01-01"),
        None,
    ]

    def apply_to_timestamps(time_fn):
        return evaluate(spark, time_fn("moment"), "moment timestamp", timestamps)

    assert apply_to_timestamps(times.local_hour) == [1, 1, 19, None]
    assert apply_to_timestamps(times.local_date) == [date(2026, 11, 1)] * 2 + [
        date(1969, 12, 31),
        None,
    ]
    assert apply_to_timestamps(times.local_hour_start)[:2] == [
        utc("2026-11-01 05:00"),
        utc("2026-11-01 06:00"),
    ]


def test_local_hour_start_handles_half_hour_utc_offset(spark):
    hour_start = times.local_hour_start("moment", "Asia/Kolkata")
    assert evaluate(
        spark, hour_start, "moment timestamp", [utc("2026-11-01 05:10")]
    ) == [utc("2026-11-01 04:30")]


def test_rounded_ratio_rounds_half_up_without_double_rounding(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-41, 42)
        for denominator in (1, 3, 8, 200, 400)
    ]
    pairs += [(10**15 // 200 - 1, 10**15), (2**63 - 1, 10**9)]
    with localcontext(prec=60):
        expected = [
            (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs
        ]
    actual = evaluate(
        spark, rounded_ratio("a", "b"), "a bigint, b bigint", [*pairs, (1, 0)]
    )
    assert actual == [*expected, None]
