"""Weighted rendezvous hashing of records into shards.

Each shard gets a score from the hash of its id and the record's key, and the record goes to the
highest-scoring shard. Scores do not depend on the other shards, so adding a shard or raising its
weight only moves records into it, and removing one moves only its own records. The cost per
record grows with the number of shards.

Rows with the same key, or with a null key, share a shard but get distinct slots. Empty input
produces no rows. Other columns pass through, unless they are named ``shard`` or ``slot``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    map_entries,
    shiftright,
    shiftrightunsigned,
    str_to_map,
    struct,
    transform,
    xxhash64,
)

from railclock.llm.columns import let
from railclock.llm.relational import add_row_index_by_block

SLOT_BLOCK_BITS = 12
RENDEZVOUS_HASH_BITS = 52


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for a key, chosen with probability proportional to its weight."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("there must be shards, and their weights must be positive")
    serialized_weights = ",".join(
        f"{shard_id}:{weight}" for shard_id, weight in weights.items()
    )
    shards = map_entries(str_to_map(lit(serialized_weights)).cast("map<int, double>"))

    def score_shard(key_hash: Column, shard: Column) -> Column:
        hash_value = shiftrightunsigned(
            xxhash64(key_hash, shard["key"]), 64 - RENDEZVOUS_HASH_BITS
        )
        uniform = (hash_value + 0.5) / 2**RENDEZVOUS_HASH_BITS
        return struct(
            (log(uniform) / shard["value"]).alias("lot"), shard["key"].alias("shard")
        )

    def select_shard(key_hash: Column) -> Column:
        return array_max(transform(shards, lambda shard: score_shard(key_hash, shard)))[
            "shard"
        ]

    # Cast to string so that the hash does not depend on the key's integer type.
    return let(xxhash64(key.cast("string")), select_shard)


def assign_shards(
    docs: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Assign each row a ``shard`` based on ``key`` and a contiguous, zero-based ``slot`` in it.

    Slots are ordered by a hash of ``doc_id``. This randomizes each shard for training and lets
    it be indexed in parallel, even if one hot key accounts for most of its rows.
    """
    sort_key = xxhash64(lit("slot"), col("doc_id").cast("string"))
    sharded = docs.select(
        struct("*").alias("record"),
        rendezvous_shard(col(key), weights).alias("shard"),
        sort_key.alias("order"),
        shiftright(sort_key, 64 - SLOT_BLOCK_BITS).alias("block"),
    )
    indexed = add_row_index_by_block(sharded, "slot", ["shard"], ["order"])
    passthrough_cols = (
        col("record")[name].alias(name) for name in docs.drop("shard", "slot").columns
    )
    return indexed.select(*passthrough_cols, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file names sorting in slot order.

    Large shards are written by multiple tasks.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(path, partitionBy="shard")
