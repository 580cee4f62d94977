"""Tests for joins and row numbering with skewed keys."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import count, spark_partition_id

from railclock.frames import create_local_dataframe
from railclock.llm import relational
from railclock.llm.relational import (
    skew_aware_lookup_join,
    merge_components,
    add_row_index,
    session_settings,
)
from tests.support import to_multiset


def test_skew_aware_join_distributes_hot_key_and_matches_plain_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(4000).selectExpr(
        "id", "if(id < 3900, 0, nullif(id % 20, 7)) AS k"
    )
    lookup_df = skewed_df.filter("k < 15").groupBy("k").agg(count("*").alias("uses"))
    joined_df = skew_aware_lookup_join(
        skewed_df, lookup_df, "k", "uses", spread_by="id", how="left"
    )
    assert to_multiset(joined_df) == to_multiset(
        skewed_df.join(lookup_df, "k", "left").select(joined_df.columns)
    )
    partition_sizes = Counter(
        row[-1] for row in joined_df.select("*", spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 1500
    assert (
        skew_aware_lookup_join(skewed_df, lookup_df, "k", "uses", "id").count()
        == skewed_df.join(lookup_df, "k").count()
    )


@pytest.mark.parametrize("words", [1, relational.SIEVE_WORDS])
def test_bloom_filtered_join_matches_plain_join_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(relational, "SIEVE_WORDS", words)
    left_df = spark.range(3000).selectExpr("id % 2000 AS k", "id AS payload")
    right_df = spark.range(0, 4000, 7).selectExpr("id % 2100 AS k", "id AS wish")
    assert to_multiset(
        relational.bloom_filtered_join(left_df, right_df, "k")
    ) == to_multiset(left_df.join(right_df, "k"))


def test_row_index_is_ordered_and_contiguous_across_blocks_and_ties(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "a", None]), rng.randrange(30)) for _ in range(600)
    ]
    df = create_local_dataframe(session, rows, "name string, value int")
    assert to_multiset(add_row_index(df, "number", ["name"], ["value"])) == to_multiset(
        (name, value, index)
        for name in ("hot", "a", None)
        for index, value in enumerate(
            sorted(value for key, value in rows if key == name)
        )
    )


def test_merge_components_propagates_minimum_id_transitively(spark):
    nodes_df = spark.range(8).selectExpr("id AS node", "id AS component")
    edges_df = create_local_dataframe(
        spark, [(5, 1), (5, 4), (2, 4), (3, 3), (7, 6)], "left long, right long"
    )
    merged_df = merge_components(nodes_df, edges_df).select("node", "component")
    assert to_multiset(merged_df) == to_multiset(enumerate([0, 1, 1, 3, 1, 1, 6, 6]))


def test_session_settings_are_restored_after_exception(spark):
    session = spark.newSession()
    session.conf.set("own.setting", "mine")
    with pytest.raises(KeyError), session_settings(
        session, {"own.setting": "a", "new.one": "b"}
    ):
        raise KeyError
    assert (session.conf.get("own.setting"), session.conf.get("new.one", None)) == (
        "mine",
        None,
    )
