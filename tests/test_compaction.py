"""Tests for history compaction alongside readers, ingestion and streaming queries."""

import shutil
from datetime import date

import pytest
from railclock.queries.loading import history_compaction
from tests.networks import build_captures, make_small_network, update
from tests.support import to_multiset

SATURDAY = date(2026, 10, 31)
SUNDAY = date(2026, 11, 1)
MONDAY = date(2026, 11, 2)
APPEND_BATCHES = [
    [update(-2880)],
    [update(-1440)] * 2,
    [update(-1435)],
    [update(0)],
    [update(5)],
]
ROWS = [row for rows in APPEND_BATCHES for row in rows]


def test_report_counts_archived_and_captured_rows_per_feed_and_day(spark, tmp_path):
    archive = [update(-1445), update(-1445), update(-1440, feed_id=2)]
    source = make_small_network(updates=archive, captures=build_captures(ROWS)).write(
        tmp_path
    )
    report_df = history_compaction(spark, source)
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "date",
        "boolean",
        "bigint",
        "bigint",
    ]
    assert to_multiset(report_df) == to_multiset(
        [(1, SATURDAY, True, 1, 1), (1, SUNDAY, True, 5, 3), (1, MONDAY, False, 2, 2)]
        + [(2, SUNDAY, True, 1, 1)]
    )
