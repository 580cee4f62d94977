"""Tests for rendezvous-hash sharding, slot assignment and shard output files."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from railclock.llm.queries import document_shards
from railclock.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    rendezvous_shard,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, read_table_rows
from tests.support import to_multiset, records


def assert_contiguous_slots(rows: list[dict]) -> None:
    shard_sizes = Counter(row["shard"] for row in rows)
    assert to_multiset((row["shard"], row["slot"]) for row in rows) == to_multiset(
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    )


def test_shard_sizes_match_weights_and_resharding_moves_only_affected_records(spark):
    weights = {0: 1, 1: 2, 5: 0.5, 9: 4.5}
    layouts = [weights, weights | {3: 2}, {0: 1, 5: 0.5, 9: 4.5}, weights | {0: 3}]
    shards_df = spark.range(20_000).select(
        *(rendezvous_shard(col("id"), w) for w in layouts)
    )
    rows = shards_df.collect()
    for i, layout in enumerate(layouts):
        actual_fractions = {
            shard: n / len(rows) for shard, n in Counter(row[i] for row in rows).items()
        }
        expected_fractions = {
            shard: weight / sum(layout.values()) for shard, weight in layout.items()
        }
        assert actual_fractions == pytest.approx(expected_fractions, abs=0.012)
    for original, after_add, after_remove, after_reweight in rows:
        assert (
            after_add in (original, 3)
            and after_reweight in (original, 0)
            and original in (after_remove, 1)
        )


def test_hot_key_and_edge_case_rows_get_contiguous_slots_and_sorted_files(
    spark, tmp_path
):
    rows = [(n, "text", "hot" if n % 2 else f"key {n}", 1, 2) for n in range(400)]
    rows += [(None, text, None, 1, 2) for text in EDGE_CASE_TEXTS] + rows[:3]
    docs_df = create_documents_df(spark, rows, "site string, block int, shard int")
    sharded_df = assign_shards(docs_df, uniform_shard_weights(3), key="site")
    sharded_rows = records(sharded_df)
    assert to_multiset(list(row.values())[:4] for row in sharded_rows) == to_multiset(
        row[:4] for row in rows
    )
    assert len({(row["site"], row["shard"]) for row in sharded_rows}) == len(
        {row[2] for row in rows}
    )
    assert_contiguous_slots(sharded_rows)

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, size in Counter(row["shard"] for row in sharded_rows).items():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_sample_shard_assignment_is_independent_of_other_rows(spark, sample):
    sharded_rows = records(document_shards(spark, sample))
    encoded_texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_table_rows(sample)
    }
    assert to_multiset(list(row.values())[:4] for row in sharded_rows) == to_multiset(
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in encoded_texts.items()
    )
    assert_contiguous_slots(sharded_rows)
    assert {
        row["grown_shard"] for row in sharded_rows if row["grown_shard"] != row["shard"]
    } == {40}
    subset_df = assign_shards(
        spark.range(50).selectExpr("int(id) AS doc_id"), uniform_shard_weights(40)
    )
    assert to_multiset(subset_df.drop("slot")) < to_multiset(
        (row["doc_id"], row["shard"]) for row in sharded_rows
    )


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    assert assign_shards(
        create_documents_df(spark, []), uniform_shard_weights(2)
    ).isEmpty()
    for weights in ({}, {0: 1, 1: 0}):
        with pytest.raises(ValueError):
            rendezvous_shard(lit(1), weights)
