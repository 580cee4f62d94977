"""Packing of documents into training sequences, with an optimality gap for each partition.

Pieces are distributed across partitions of bounded size and packed by best-fit decreasing. A
partition whose sequence count equals its lower bound is optimal and needs no further work. In
partitions with a gap, the underfilled sequences are reshuffled and repacked until no gap remains
or a round's savings are negligible. Packing uses only lengths; token ids are joined back at the
end.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from railclock.frames import union_all
from railclock.llm.batches import sizes_to_offsets, slice_text_batches
from railclock.llm.best_fit import best_fit_decreasing, bin_count_lower_bound
from railclock.llm.relational import stored, materialize_with_cleanup
from railclock.llm.segments import SegmentCache, load_tokenizer, broadcast_tokenizer

PIECES_PER_PARTITION = 32_768
SEGMENTS_PER_CALL = 1024
ID_TYPE = "<u4"
ID_BYTES = 4

# Repack again only if the last round eliminated at least this fraction of the sequences it moved.
MIN_SAVING_RATIO = 0.001

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENTS_SCHEMA = (
    "item long, tie_break long, length long, sequence_id long, offset long,"
    " gap long, released boolean"
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Each row has ``doc_id``, a zero-based ``piece``, ``start`` and ``length`` in tokens, and ``ids``
    as little-endian unsigned 32-bit integers. A null or empty text yields the piece ``[end_id]``.
    Null ids and duplicate rows pass through; other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_broadcast.value)
        cache = SegmentCache(
            tokenizer, lambda segments: _encode_segments(tokenizer, segments)
        )
        for batch in slice_text_batches(batches):
            ids, offsets = cache.joined(batch["text"], ID_TYPE)
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield _split_into_pieces(
                batch["doc_id"], terminated_ids, np.diff(offsets) + 1, capacity
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_partition: int = PIECES_PER_PARTITION
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    Pieces have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. The added ``gap``
    is the number of sequences by which the piece's partition exceeded its lower bound.

    Duplicate rows are packed separately, and length ties are broken by a hash of the id. Empty
    input returns no rows. Other columns pass through unless an added column has the same name.
    """
    records = pieces.drop("sequence_id", "offset", "gap")
    indexed = stored(
        records.select(
            struct("*").alias("record"), monotonically_increasing_id().alias("item")
        )
    )
    items = indexed.select(
        "item",
        xxhash64("record.doc_id", "record.piece").alias("tie_break"),
        col("record.length").cast("long").alias("length"),
    )
    placements = materialize_with_cleanup(
        pieces.sparkSession,
        lambda: _compute_placements(items, capacity, pieces_per_partition),
    )
    return indexed.join(placements, "item").select(
        "record.*", "sequence_id", "offset", "gap"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _encode_segments(tokenizer: Tokenizer, segments: Sequence[str]) -> Iterator[bytes]:
    for batch_start in range(0, len(segments), SEGMENTS_PER_CALL):
        batch = segments[batch_start : batch_start + SEGMENTS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        offsets = (
            ID_BYTES * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
        ).tolist()
        yield from (ids[start:end] for start, end in zip(offsets, offsets[1:]))


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split concatenated token ``ids`` into pieces, given the per-document ``token_counts``."""
    piece_counts = -(-token_counts // capacity)
    doc_index = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_index = np.arange(len(doc_index)) - sizes_to_offsets(piece_counts)[doc_index]
    lengths = np.minimum(token_counts[doc_index] - piece_index * capacity, capacity)
    offsets = (ID_BYTES * sizes_to_offsets(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def _compute_placements(
    items: DataFrame, capacity: int, pieces_per_partition: int
) -> DataFrame:
    """Return each item's placement after the initial packing and all repacking rounds."""
    item_count, min_length, max_length = items.agg(
        count("*"), F.min("length"), F.max("length")
    ).first()
    if item_count and not 1 <= min_length <= max_length <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")

    def pack(rows: DataFrame, partition: Column) -> DataFrame:
        grouped = rows.withColumn("partition", partition).groupBy("partition")
        return stored(
            grouped.applyInArrow(
                lambda table: _pack_partition(table, capacity), PLACEMENTS_SCHEMA
            )
        )

    placements = pack(
        items, _initial_partition(items, item_count, pieces_per_partition)
    )
    finalized = []
    repack_round = 0
    prev_sequence_count = math.inf
    while True:
        is_sequence_start = col("offset") == 0
        sequence_count, released_items, released_sequences = placements.agg(
            count_if(is_sequence_start),
            count_if("released"),
            count_if(is_sequence_start & col("released")),
        ).first()
        if not released_items or sequence_count > prev_sequence_count * (
            1 - MIN_SAVING_RATIO
        ):
            return union_all([*finalized, placements]).select(
                "item", "sequence_id", "offset", "gap"
            )
        finalized.append(placements.filter("NOT released"))
        repack_round = repack_round + 1
        prev_sequence_count = released_sequences
        # Shuffle whole sequences, so the new partition can keep them if repacking is no better.
        sequence_hash = xxhash64("sequence_id", lit(repack_round))
        partition = pmod(
            sequence_hash, math.ceil(released_items / pieces_per_partition)
        )
        placements = pack(placements.filter("released"), partition)


def _initial_partition(
    items: DataFrame, item_count: int, pieces_per_partition: int
) -> Column:
    """Partition by id hash, which is independent of file layout, unless duplicate ids cause skew."""
    partition_count = max(math.ceil(item_count / pieces_per_partition), 1)
    by_id = pmod("tie_break", partition_count)
    skewed = (
        items.groupBy(by_id).count().filter(col("count") > 2 * pieces_per_partition)
    )
    return by_id if skewed.isEmpty() else pmod(xxhash64("item"), partition_count)


def _pack_partition(items: pa.Table, capacity: int) -> pa.Table:
    """Pack one partition. When repacking, keep the existing sequences unless fewer are needed."""
    items = items.sort_by([("tie_break", "ascending"), ("item", "ascending")])
    lengths = items["length"].to_numpy()
    bins = best_fit_decreasing(lengths, capacity)
    if "sequence_id" in items.column_names:
        sequence_ids, prev_bins = np.unique(
            items["sequence_id"].to_numpy(), return_inverse=True
        )
        bins = bins if bins.max() < prev_bins.max() else prev_bins
    else:
        sequence_ids = (items["partition"][0].as_py() << 32) + np.arange(bins.max() + 1)
    bin_loads = np.bincount(bins, lengths).astype(np.int64)
    gap = len(bin_loads) - bin_count_lower_bound(lengths, capacity)
    order = np.argsort(bins, kind="stable")
    offsets = np.empty_like(lengths)
    offsets[order] = (
        sizes_to_offsets(lengths[order])[:-1] - sizes_to_offsets(bin_loads)[bins[order]]
    )
    return pa.table(
        {
            **{name: items[name] for name in ("item", "tie_break", "length")},
            "sequence_id": sequence_ids[bins],
            "offset": offsets,
            "gap": np.full(len(bins), gap),
            "released": (gap > 0) & (bin_loads[bins] < capacity),
        }
    )
