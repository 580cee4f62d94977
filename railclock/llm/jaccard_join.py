"""An exact Jaccard similarity self-join on word shingles, reduced to connected components.

Candidate pairs are found with count-vector R-trees and then verified on the shingle sets. A single
tree over the whole corpus would neither fit in a task nor prune well, so one is built per block of
documents. Blocking guarantees that every similar pair shares a block:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each set is assigned to its rarest cells (:func:`railclock.llm.shingles.routes`) by corpus-wide
   frequency, so common passages do not generate candidates.
3. Cells with the same smallest member form a neighbourhood, which is split into bounded blocks.
4. If a neighbourhood was split, documents still outside its largest component are probed against
   each of its blocks.

Pairs that are already connected skip verification, so the cost of a large near-duplicate group is
roughly linear in its size. Shingles are compared by 64-bit hashes.

Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle size
yields one shingle containing all its words. A null, empty or blank text has no shingles and
matches nothing. Empty input gives empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from railclock.llm.batches import slice_text_batches
from railclock.llm.columns import document_key
from railclock.llm.count_tree import CountTree, build_count_vectors
from railclock.llm.relational import (
    skew_aware_lookup_join,
    merge_components,
    bloom_filtered_join,
    stored,
    materialize_with_cleanup,
)
from railclock.llm.shingles import (
    PartitionScheme,
    is_similar,
    routes,
    build_shingle_sets,
)

SETS_SCHEMA = (
    "document struct<unnamed: boolean, doc_id: long, text_hash: long>, n_shingles long,"
    " digest binary, routes array<struct<level: int, spare: int, cells: array<long>>>"
)
LEVELS = 64
MAX_CACHED_SETS = 500_000

# Fixed per-document cost, in shingles, used when sizing blocks.
DOCUMENT_OVERHEAD = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria, and the approximate number of shingles a task compares at a time."""

    shingle_words: int = 5
    threshold: Fraction | float = 0.8
    shingles_per_block: int = 500_000

    def __post_init__(self):
        # Use a Fraction so that pairs exactly at the threshold are classified correctly.
        object.__setattr__(self, "threshold", Fraction(str(self.threshold)))
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per input row.

    ``component_id`` is the smallest id in the row's connected component, including its own, or
    null if all ids are null. Repeated rows each produce an output row. Rows are matched by text
    only, not by id. Other columns are ignored.
    """
    return _group_documents(docs, config).select(
        "document.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, with all columns.

    Null ids rank last. Of repeated rows, only one is kept.
    """
    representatives = (
        _group_documents(docs, config).filter("document = first").select("document")
    )
    keyed_docs = docs.select(
        document_key().alias("document"), struct("*").alias("record")
    )
    deduplicated = keyed_docs.join(
        representatives, "document", "left_semi"
    ).dropDuplicates(["document"])
    return deduplicated.select("record.*")


def _group_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``document`` key and set size, and its component's ``first`` key and size."""
    texts = docs.select(document_key().alias("document"), "text")

    def build_groups() -> DataFrame:
        summaries = texts.mapInArrow(
            lambda batches: _summarize_shingle_sets(batches, config), SETS_SCHEMA
        )
        sets = stored(summaries.withColumn("node", monotonically_increasing_id()))
        distinct_sets = stored(
            sets.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("node").alias("node"),
                F.min("document").alias("first"),
                count("*").alias("copies"),
            )
        )
        members = _build_neighbourhoods(sets, distinct_sets)
        node_components = _link_neighbourhoods(members, texts, config)
        labelled_sets = stored(
            distinct_sets.join(node_components, "node", "left").withColumn(
                "component", coalesce("component", "node")
            )
        )
        component_stats = labelled_sets.groupBy("component").agg(
            F.min("first").alias("first"),
            F.sum("copies").alias("component_size"),
            count("*").alias("sets"),
        )
        sets_with_stats = skew_aware_lookup_join(
            labelled_sets.drop("first"),
            component_stats,
            "component",
            "sets",
            spread_by="node",
        )
        digest_lookup = stored(
            sets_with_stats.select("digest", "copies", "first", "component_size")
        )
        rows = sets.select("document", "n_shingles", "digest", "node")
        grouped = skew_aware_lookup_join(
            rows.filter("n_shingles > 0"), digest_lookup, "digest", "copies", "node"
        )
        empty_docs = rows.filter("n_shingles = 0").withColumns(
            {"first": col("document"), "component_size": lit(1).cast("long")}
        )
        return grouped.drop("copies").unionByName(empty_docs).drop("digest", "node")

    return materialize_with_cleanup(docs.sparkSession, build_groups)


def _summarize_shingle_sets(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each text's set size and digest, with routes only for sets new to this task's cache."""
    route_type = pa.struct(
        zip(PartitionScheme._fields, [pa.int32(), pa.int32(), pa.list_(pa.int64())])
    )
    seen_digests: set[bytes] = set()
    for batch in slice_text_batches(batches):
        if len(seen_digests) > MAX_CACHED_SETS:
            seen_digests.clear()
        sets = build_shingle_sets(batch["text"], config.shingle_words)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        batch_routes = []
        for shingles, digest in zip(sets, digests):
            is_new = len(shingles) and digest not in seen_digests
            batch_routes.append(
                list(routes(shingles, config.threshold)) if is_new else []
            )
            seen_digests.add(digest)
        yield pa.record_batch(
            {
                "document": batch["document"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "routes": pa.array(batch_routes, pa.list_(route_type)),
            }
        )


def _build_neighbourhoods(sets: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Group the sets that share a rare cell by ``pivot``, the cell's smallest node."""
    node_routes = sets.select("node", inline("routes"))
    node_routes = node_routes.withColumn("route", col("node") * LEVELS + col("level"))
    route_cells = node_routes.select("route", explode("cells").alias("cell"))
    cell_counts = route_cells.groupBy("cell").agg(count("*").alias("entries"))
    shared_cells = skew_aware_lookup_join(
        route_cells,
        stored(cell_counts.filter("entries > 1")),
        "cell",
        "entries",
        "route",
    )

    # Unshared cells are the rarest, so the ``spare`` cells to drop come from the shared ones.
    rarest_first = sort_array(collect_list(struct("entries", "cell")))["cell"]
    prefix_cells = F.slice("cells", 1, greatest(size("cells") - col("spare"), lit(0)))
    representatives = node_routes.drop("cells").join(distinct_sets, "node", "left_semi")
    assignments = stored(
        shared_cells.groupBy("route")
        .agg(rarest_first.alias("cells"))
        .join(representatives, "route")
        .select("node", explode(prefix_cells).alias("cell"))
    )
    pivots = assignments.groupBy("cell").agg(
        F.min("node").alias("pivot"), count("*").alias("sets")
    )
    node_pivots = skew_aware_lookup_join(
        assignments, pivots.filter("sets > 1"), "cell", "sets", spread_by="node"
    )
    weight = (col("n_shingles") + DOCUMENT_OVERHEAD).alias("weight")
    members = node_pivots.select("pivot", "node").distinct()
    return stored(members.join(sets.select("node", "document", weight), "node"))


def _link_neighbourhoods(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute the ``component`` of every ``node`` that belongs to a neighbourhood."""
    member_texts = bloom_filtered_join(
        texts, members.select("node", "document").distinct(), "document"
    )
    node_texts = stored(member_texts.dropDuplicates(["document"]).drop("document"))

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_nodes = tiles.select(
            "pivot", "block", "batch", "node", "component", "indexed", "probes"
        )
        grouped = tile_nodes.join(node_texts, "node").groupBy("pivot", "block", "batch")
        return grouped.applyInArrow(
            lambda tile: _link_similar_sets(tile, config), "left long, right long"
        )

    block_members = stored(
        _partition_neighbourhoods(members.drop("document"), "block", config)
    )
    # Replicate the pivot to every block to connect near-duplicate groups that span blocks.
    block_ids = when(
        col("node") == col("pivot"), _all_partition_ids("block")
    ).otherwise(array("block"))
    self_join_flags = {"indexed": lit(True), "probes": lit(True)}
    intra_block_tiles = block_members.withColumn(
        "block", explode(block_ids)
    ).withColumns({"batch": lit(0), "component": col("node"), **self_join_flags})
    singletons = node_texts.select("node", col("node").alias("component"))
    components = stored(merge_components(singletons, find_edges(intra_block_tiles)))

    multi_block_members = block_members.filter("block_count > 1")
    if multi_block_members.isEmpty():
        return components
    cross_block_tiles = _build_remaining_tiles(
        stored(multi_block_members.join(components, "node")), config
    )
    return merge_components(components, find_edges(cross_block_tiles))


def _build_remaining_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each block of a neighbourhood with each batch of sets outside its largest component."""
    component_sizes = members.groupBy("pivot", "component").count()
    largest_components = component_sizes.groupBy("pivot").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        F.sum("count").alias("sets"),
    )
    with_largest = skew_aware_lookup_join(
        members, largest_components, "pivot", "sets", spread_by="node"
    )
    remaining = with_largest.filter("component != largest").select(*members.columns)
    probes = stored(_partition_neighbourhoods(stored(remaining), "batch", config))
    batch_counts = probes.groupBy("pivot").agg(
        F.max("batch_count").alias("batch_count")
    )
    targets = skew_aware_lookup_join(
        members,
        batch_counts.join(largest_components, "pivot"),
        "pivot",
        "sets",
        spread_by="node",
    )
    probe_side = probes.withColumn("block", explode(_all_partition_ids("block")))
    index_side = targets.withColumn("batch", explode(_all_partition_ids("batch")))
    tiles = probe_side.withColumn("probes", lit(True)).unionByName(
        index_side.withColumn("probes", lit(False)), allowMissingColumns=True
    )
    return tiles.withColumn("indexed", ~col("probes"))


def _partition_neighbourhoods(
    members: DataFrame, partition_col: str, config: SimilarityConfig
) -> DataFrame:
    """Hash-partition each neighbourhood, deriving the partition count from its total weight."""
    num_partitions = ceil(F.sum("weight") / config.shingles_per_block).cast("int")
    counts = members.groupBy("pivot").agg(
        num_partitions.alias(f"{partition_col}_count"), count("*").alias("sets")
    )
    with_counts = skew_aware_lookup_join(
        members, counts, "pivot", "sets", spread_by="node"
    ).drop("sets")
    return with_counts.withColumn(
        partition_col, pmod(F.hash("pivot", "node"), f"{partition_col}_count")
    )


def _all_partition_ids(partition_col: str) -> Column:
    return sequence(lit(0), col(f"{partition_col}_count") - 1)


def _link_similar_sets(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Query a tree of the ``indexed`` sets with each probe, and merge the components that match."""
    sets = build_shingle_sets(tile["text"].combine_chunks(), config.shingle_words)
    vectors = build_count_vectors(sets)
    indexed_rows = np.flatnonzero(tile["indexed"].to_numpy())
    tree = CountTree(vectors[indexed_rows])
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        candidates = indexed_rows[tree.candidates(vectors[probe], config.threshold)]
        for candidate in candidates[labels[candidates] != labels[probe]]:
            min_label, max_label = sorted((labels[probe], labels[candidate]))
            if min_label != max_label and is_similar(
                sets[probe], sets[candidate], config.threshold
            ):
                labels[labels == max_label] = min_label
    unique_labels, first_indices = np.unique(initial_labels, return_index=True)
    is_relabelled = unique_labels != labels[first_indices]
    return pa.table(
        {
            "left": unique_labels[is_relabelled],
            "right": labels[first_indices][is_relabelled],
        }
    )
