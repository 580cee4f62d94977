"""Connected components of a graph given as a DataFrame of edges.

Co-located edges are first contracted within each partition, in bounded chunks. The remaining
edges between these local components are resolved with alternating large-star and small-star
passes (Kiveris et al., "Connected Components in MapReduce and Beyond").
No step requires a component, or a node's neighbours, to fit in a single task.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from railclock.storage.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CONTRACTION = 500_000


def with_components(
    nodes: DataFrame,
    edges: DataFrame,
    edges_per_contraction: int = EDGES_PER_CONTRACTION,
) -> DataFrame:
    """Add ``component`` (identified by its smallest node) and ``component_size`` to each ``node``.

    Nodes must be distinct strings. Each edge has two endpoints, ``left`` and ``right``, and a
    ``locality`` key that connected edges tend to share. Locality affects speed, not the result.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, edges_per_contraction):
            yield _find_local_roots(chunk)

    colocated_edges = edges.hint("rebalance", "locality").sortWithinPartitions(
        "locality"
    )
    endpoints = colocated_edges.select("left", "right")
    local_roots = materialize(
        endpoints.mapInArrow(contract, "node string, root string")
    )
    # A node that appears in several chunks connects their local roots.
    min_roots = local_roots.groupBy("node").agg(F.min("root").alias("lowest"))
    cross_chunk_edges = local_roots.join(min_roots, "node").filter("root != lowest")
    global_roots = find_component_roots(
        cross_chunk_edges.selectExpr("root AS child", "lowest AS parent")
    )

    labelled = materialize(
        nodes.join(min_roots, "node", "left")
        .join(global_roots.withColumnRenamed("child", "lowest"), "lowest", "left")
        .select(*nodes.columns, coalesce("parent", "lowest", "node").alias("component"))
    )
    sizes = labelled.groupBy("component").agg(count("*").alias("component_size"))
    return labelled.join(sizes, "component")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``child`` to the smallest node in its component, returned as ``parent``.

    Input edges must also satisfy ``parent < child``. Nodes may be of any orderable type.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each child at its parent's smallest parent. Assumes ``parent < child``."""
    grandparents = _get_min_parents(edges).withColumnRenamed("child", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select(
        "child", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each child and its other parents at the child's smallest parent."""
    new_child = when(col("parent") == col("smallest"), col("child")).otherwise(
        col("parent")
    )
    joined = edges.join(_get_min_parents(edges), "child")
    return joined.select(
        new_child.alias("child"), col("smallest").alias("parent")
    ).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child appears in exactly one edge, meaning its parent is its root."""
    endpoints = edges.unpivot([], ["child", "parent"], "role", "node")
    is_unresolved = expr("count(*) > 1 AND bool_or(role = 'child')").alias("unsettled")
    return endpoints.groupBy("node").agg(is_unresolved).filter("unsettled").isEmpty()


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of at most ``chunk_size`` rows."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while table.num_rows >= chunk_size:
            yield table.slice(0, chunk_size)
            table = table.slice(chunk_size)
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the smallest node in its local component."""
    node_ids = pc.unique(
        pa.chunked_array(edges["left"].chunks + edges["right"].chunks)
    ).sort()
    left, right = (
        pc.index_in(edges[side], node_ids).to_numpy() for side in ("left", "right")
    )
    root = np.arange(len(node_ids))
    while (root[left] != root[right]).any():
        endpoint_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"node": node_ids, "root": node_ids.take(root)})
