"""Tests for decoding and ingesting feed captures. The corrupt captures are synthetic."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from railclock.queries import diagnostics, loading
from railclock.sources.schemas import CAPTURES_SCHEMA
from tests.networks import (
    BASE_TIME,
    make_dirty_network,
    build_captures,
    make_small_network,
    update,
)
from tests.support import to_multiset, records
from tests.wire import encode_feed_message, encode_field


def test_flatten_round_trips_encoded_rows(spark, tmp_path):
    rows = make_dirty_network(seed=1).updates + [
        update(stop_sequence=0, trip_update_timestamp_epoch=0, entity_id=""),
        update(
            stop_sequence=2**32 - 1, arrival_time_epoch=-5, departure_time_epoch=None
        ),
    ]
    source = make_small_network(captures=build_captures(rows)).write(tmp_path)
    assert to_multiset(
        loading.feed_flatten(spark, source).drop("capture_id")
    ) == to_multiset(rows)


def test_decode_distinguishes_corrupt_from_empty_captures(spark, tmp_path):
    valid_message = encode_feed_message(9, [update(), update(stop="S2")])
    vehicle_position = encode_field(
        2, encode_field(1, "v") + encode_field(4, encode_field(5, 1))
    )
    trip_without_stops = encode_field(
        2, encode_field(3, encode_field(1, encode_field(1, "t")))
    )
    corrupt_result = None, None, None, True
    expected = {
        valid_message + vehicle_position: (9, 1, 2, False),
        trip_without_stops: (0, 1, 0, False),
        b"": (0, 0, 0, False),
        valid_message[:-1]: corrupt_result,
        b"<html>503 Service Unavailable</html>": corrupt_result,
        encode_field(2, encode_field(1, b"\xff\xfe")): corrupt_result,
    }
    captures = [
        (capture_id, 1, BASE_TIME, payload)
        for capture_id, payload in enumerate(expected)
    ]
    decoded_df = loading.feed_decode(
        spark, make_small_network(captures=captures).write(tmp_path)
    )
    assert to_multiset(decoded_df) == to_multiset(
        (i, 1, BASE_TIME, *result) for i, result in enumerate(expected.values())
    )


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    """Return a source covering every ingest decision, and the expected decision per capture."""

    def make_capture(epoch, minute, feed=1, stops=("S1",)):
        payload = encode_feed_message(epoch, [update(stop=stop) for stop in stops])
        return feed, BASE_TIME + timedelta(minutes=minute), payload

    cases = [
        (make_capture(100, 0), "stored"),
        (make_capture(None, 0), "stored"),
        (make_capture(100, -70, feed=2), "load"),
        (make_capture(200, 9), "repeat"),
        (make_capture(200, 5, stops=("S2", "S2")), "load"),
        (make_capture(200, 5), "repeat"),
        (make_capture(200, 1, stops=()), "empty"),
        ((1, BASE_TIME, b"\x0a\x7f"), "corrupt"),
        (make_capture(300, -69.99), "load"),
    ]
    network = make_small_network(
        updates=[
            update(feed_generated_at_epoch=100),
            update(feed_generated_at_epoch=0),
        ],
        captures=[
            (capture_id, *capture) for capture_id, (capture, _) in enumerate(cases)
        ],
    )
    return network.write(tmp_path_factory.mktemp("landed")), [
        decision for _, decision in cases
    ]


def test_loads_first_non_empty_capture_unless_snapshot_is_stored(spark, landed):
    source, expected = landed
    decisions_df = loading.snapshot_skip_loaded(spark, source)
    assert to_multiset(decisions_df.select("capture_id", "decision")) == to_multiset(
        enumerate(expected)
    )


def test_capture_at_lookback_boundary_needs_backfill(spark, landed):
    late_df = diagnostics.late_capture_audit(spark, landed[0])
    assert to_multiset(late_df.select("capture_id", "needs_backfill")) == to_multiset(
        [(2, True), (8, False)]
    )


def test_no_late_captures_when_fact_is_empty(spark, tmp_path):
    source = make_small_network(captures=build_captures([update()])).write(tmp_path)
    assert diagnostics.late_capture_audit(spark, source).isEmpty()


def test_batch_ingest_matches_sequential_ingest_on_sample(spark, sample):
    history = records(pq.read_table(f"{sample}/rt_stop_updates.parquet"))
    capture_by_snapshot = {
        (row["feed_id"], row["feed_generated_at_epoch"]): None for row in history
    }
    flattened = records(loading.feed_flatten(spark, sample))
    for row in sorted(
        flattened, key=lambda row: (row["ingested_at_utc"], row["capture_id"])
    ):
        capture_id = row.pop("capture_id")
        snapshot_key = row["feed_id"], row["feed_generated_at_epoch"]
        if capture_by_snapshot.setdefault(snapshot_key, capture_id) == capture_id:
            history.append(row)
    assert to_multiset(loading.realtime_ingest(spark, sample)) == to_multiset(history)
