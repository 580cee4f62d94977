"""Tests for the Spark session tuning defaults."""

import pytest

from railclock import session
from railclock.session import apply_defaults
from railclock.sources.tables import SourceFolder

HASH_JOIN_LIMIT = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def test_apply_defaults_preserves_explicit_config(spark):
    configured_session = spark.newSession()
    configured_session.conf.set(HASH_JOIN_LIMIT, "0")
    apply_defaults(configured_session)
    assert configured_session.conf.get(HASH_JOIN_LIMIT) == "0"
    assert (
        configured_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "true"
    )


def test_opening_source_does_not_modify_config(spark, silent):
    new_session = spark.newSession()
    original_conf = new_session.conf.getAll
    SourceFolder(new_session, silent).stop_updates()
    assert new_session.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("memory", "cores", "megabytes"), [("16g", 4, 64), ("1000m", 5, 10)]
)
def test_hash_join_threshold_is_capped_by_executor_memory(
    spark, monkeypatch, memory, cores, megabytes
):
    cluster_session = spark.newSession()
    cluster_session.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    cluster_session.conf.set("spark.executor.memory", memory)
    cluster_session.conf.set("spark.executor.cores", cores)
    monkeypatch.setattr(session, "is_local", lambda _: False)
    apply_defaults(cluster_session)
    assert cluster_session.conf.get(HASH_JOIN_LIMIT) == str(megabytes << 20)
