"""Tests for data quality checks, schema enforcement and source freshness."""

from collections import Counter
from datetime import timedelta

import pytest

from railclock.frames import create_local_dataframe
from railclock.jobs.publish import publish, validate_and_publish
from railclock.quality.declared import ALL_CHECKS
from railclock.quality.freshness import (
    StaleSourceError,
    compute_feed_freshness,
    require_fresh,
)
from railclock.quality.schema_guard import SchemaMismatchError
from railclock.storage.warehouse import Warehouse
from tests.networks import BASE_TIME
from tests.support import to_multiset


def create_captures_df(spark, *ages_seconds: int):
    rows = [(age, BASE_TIME - timedelta(seconds=age)) for age in ages_seconds]
    return create_local_dataframe(
        spark, rows, "feed_id bigint, ingested_at_utc timestamp"
    )


def test_declared_checks_have_unique_names():
    assert len({check.name for check in ALL_CHECKS}) == 124
    assert Counter(check.check_type for check in ALL_CHECKS) == {
        "not_null": 75,
        "unique": 8,
        "unique_grain": 11,
        "accepted_values": 14,
        "relationships": 16,
    }


def test_schema_mismatch_blocks_write_and_keeps_previous_version(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    publish(warehouse, "totals", spark.range(1), {"id": "bigint"})
    with pytest.raises(SchemaMismatchError, match="prediction_count"):
        publish(warehouse, "route_delay_summary", spark.range(1))

    drifted_df = spark.range(5).selectExpr("string(id) AS id", "1 AS extra")
    declared_models = {"totals": (drifted_df, {"id": "bigint", "name": "string"})}
    declared_models["sound"] = drifted_df, {"extra": "int", "id": "string"}
    assert to_multiset(validate_and_publish(warehouse, declared_models)) == to_multiset(
        [
            ("totals", "id", "bigint", "string", "type_mismatch", False),
            ("totals", "name", "string", None, "missing", False),
            ("totals", "extra", None, "int", "undeclared", False),
            ("sound", "id", "string", "string", "ok", True),
            ("sound", "extra", "int", "int", "ok", True),
        ]
    )
    assert to_multiset(warehouse.model("totals").read()) == to_multiset([(0,)])
    assert warehouse.model("sound").read().count() == 5
    assert not warehouse.model("route_delay_summary").exists()


def test_freshness_status_changes_only_above_threshold(spark):
    expected = {-5: "pass", 900: "pass", 901: "warn", 1800: "warn", 1801: "error"}
    freshness_df = compute_feed_freshness(
        create_captures_df(spark, *expected), BASE_TIME
    )
    assert to_multiset(freshness_df.select("age_seconds", "status")) == to_multiset(
        expected.items()
    )


def test_require_fresh_uses_most_recent_feed(spark, caplog):
    require_fresh(create_captures_df(spark, 900, 9000), BASE_TIME)
    assert not caplog.records
    require_fresh(create_captures_df(spark, 1800, 9000), BASE_TIME)
    assert "0:30:00 old" in caplog.text
    for ages_seconds in ((1801,), ()):
        with pytest.raises(StaleSourceError):
            require_fresh(create_captures_df(spark, *ages_seconds), BASE_TIME)
