"""Tests that shuffles stay small and partition counts scale with row count."""

import pytest
from pyspark.sql.functions import spark_partition_id

from railclock.diagnostics import matching
from railclock.diagnostics.fact import diff_fact_versions
from railclock.frames import create_local_dataframe
from railclock.operators import sizing
from railclock.operators.delays import FACT_KEY
from railclock.operators.upsert import upsert
from railclock.plans.models import FACT
from railclock.queries.catalog import get_entry_points
from railclock.queries.opening import open_models
from railclock.sources.schemas import STOP_UPDATES_SCHEMA
from railclock.storage.fact import StoredFact
from railclock.storage.scratch import materialize
from railclock.storage.table import Table
from tests.networks import STOPS, make_small_network, update
from tests.support import to_multiset


@pytest.fixture(scope="module")
def size(spark):
    """Return a row count greater than the session's core and shuffle partition counts."""
    return len(STOPS) * (spark.sparkContext.defaultParallelism + 4)


@pytest.fixture(scope="module")
def source(size, tmp_path_factory):
    """Write a source with ``size`` predictions for one trip, all captured within one hour."""
    capture_indices = range(size // len(STOPS))
    updates = [
        update(-10 - n / 100, n, stop) for n in capture_indices for stop in STOPS
    ]
    return make_small_network(updates=updates).write(tmp_path_factory.mktemp("source"))


@pytest.fixture(scope="module")
def fact(spark, source):
    return materialize(open_models(spark, source)[FACT])


def test_upsert_colocates_rows_with_same_trip_and_hour(spark, fact, size):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.read.parquet(*fact.inputFiles())
    partition_ids = upsert(df, df, FACT_KEY).select(spark_partition_id()).collect()
    assert len(partition_ids) == size and len(set(partition_ids)) == 1


def test_fact_diff_uses_single_shuffle(fact, capsys):
    changes_df = diff_fact_versions(fact.filter("predicted_delay_seconds > 0"), fact)
    changes_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert [row.change_type for row in changes_df.collect()] == ["added"] * len(STOPS)


@pytest.fixture
def one_row_per_task(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1)


@pytest.fixture
def rebuild_partitions(spark, monkeypatch, one_row_per_task):
    """Record the initial shuffle partition count of each fact rebuild."""
    partition_counts = []
    original_rebuild = StoredFact.rebuild

    def rebuild_spy(self, df):
        partition_counts.append(int(spark.conf.get(sizing.INITIAL_PARTITIONS_KEY, "1")))
        return original_rebuild(self, df)

    monkeypatch.setattr(StoredFact, "rebuild", rebuild_spy)
    yield partition_counts
    assert spark.conf.get(sizing.INITIAL_PARTITIONS_KEY, None) is None


def test_refresh_scales_partitions_with_row_count(
    spark, source, size, rebuild_partitions
):
    get_entry_points()["scheduled_refresh"](
        spark, source, as_of=update(0)["ingested_at_utc"]
    )
    assert rebuild_partitions == [size]


def test_initial_dashboard_fact_build_scales_partitions_with_row_count(
    spark, source, size, rebuild_partitions, monkeypatch
):
    monkeypatch.setattr(
        "railclock.queries.builds.ingest_and_refresh", lambda *_, **__: []
    )
    get_entry_points()["capture_to_dashboard"](spark, source)
    assert rebuild_partitions == [size]


def test_revisions_scale_partitions_with_row_count(
    spark, source, size, one_row_per_task
):
    revisions_df = get_entry_points()["prediction_revisions"](spark, source)
    assert revisions_df.rdd.getNumPartitions() == revisions_df.count() == size


def test_keeps_only_suffixes_matching_realtime_trip_ids(spark):
    trips_df = create_local_dataframe(
        spark, [("x_1A", "A"), ("x_2B", "B")], "trip_id string, route_id string"
    )
    realtime_ids_df = create_local_dataframe(
        spark, [("1A",), ("C",), (None,)], "realtime_trip_id string"
    )
    suffixes_df = matching._match_trip_id_suffixes(trips_df, realtime_ids_df).select(
        "realtime_trip_id", "route_id"
    )
    assert to_multiset(suffixes_df) == to_multiset([("1A", "A")])


def test_full_refresh_scales_partitions_with_row_count(
    spark, source, size, rebuild_partitions
):
    assert get_entry_points()["fact_full_refresh"](spark, source).count() == size
    assert rebuild_partitions == [size]


def test_duplicate_key_check_scales_partitions_with_row_count(
    spark, source, size, one_row_per_task, capsys
):
    duplicates_df = get_entry_points()["check_unique_grain"](spark, source)
    duplicates_df.explain()
    post_shuffle, pre_shuffle = capsys.readouterr().out.split("Exchange")
    assert (
        "Aggregate" in post_shuffle
        and "Aggregate" not in pre_shuffle
        and f", {size})" in pre_shuffle
    )
    assert duplicates_df.isEmpty()
