"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.operators.batches import coalesce_batches
from cellartext.operators.joins import lookup_join
from cellartext.operators.numbering import number_rows
from cellartext.operators.storing import (
    Stored,
    checkpoint,
    materialize,
    store_as_table,
    materialize_compact,
)

# Number of edges a task contracts per batch, which bounds its memory use.
EDGES_AT_ONCE = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column undirected edge list with its ``component``.

    A component is identified by its smallest node. Each iteration gives the nodes pseudorandom
    priorities and merges each node into the one with the lowest priority value that any task can
    reach from it using only that task's edges. This removes a constant fraction of the nodes,
    regardless of graph diameter. A high-degree node's edges may span any number of tasks.
    """
    roots, components = _compute_components(edges)
    return lookup_join(roots, materialize(components), "root").select(
        "node", "component"
    )


def find_component_roots(edges: Stored) -> Stored:
    """Like :func:`connected_components`, in fewer passes: ``root`` is any node of the component."""
    return _find_roots(edges.frame.toDF("a", "b"), step=0)


def label_components(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Replace the ``node`` column with its component's ``cluster`` number, or 0 if it has no edges.

    Components are numbered from 1, ordered by their smallest node.
    """
    roots, components = _compute_components(edges)
    numbered = number_rows(components, ["component"], "cluster", start=1)
    clusters = lookup_join(roots, numbered, "root").select(
        F.col("node").alias(node), "cluster"
    )
    cluster = F.zeroifnull("cluster").cast("int")
    return rows.join(clusters, node, "left").withColumn("cluster", cluster).drop(node)


def relabel_edges(edges: DataFrame, parents: Stored) -> DataFrame:
    """Map each endpoint from ``node`` to ``parent``, drop self-loops and order as ``a < b``."""
    for endpoint in ("a", "b"):
        joined = lookup_join(edges, parents.renamed(node=endpoint), endpoint)
        edges = joined.withColumn(endpoint, F.coalesce("parent", endpoint)).select(
            *edges.columns
        )
    sorted_endpoints = {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
    return edges.where(F.col("a") != F.col("b")).withColumns(sorted_endpoints)


def _compute_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    roots = _find_roots(checkpoint(edges.toDF("a", "b")), step=0).frame
    return roots, roots.groupBy("root").agg(F.min("node").alias("component"))


def _find_roots(edges: DataFrame, step: int) -> Stored:
    """Map each node to a ``root``, an arbitrary representative of its component."""
    reverse = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    symmetric = edges.select(F.inline(F.array(F.struct("a", "b"), reverse))).hint(
        "rebalance", "a"
    )
    local_roots = _contract_edges(symmetric, step)
    min_roots = local_roots.groupBy("node").agg(
        F.min(F.struct(_lot("root", step), "root"))["root"].alias("parent"),
        (F.min("root") != F.max("root")).alias("disputed"),
    )
    parents = materialize_compact(min_roots, disputed=F.count_if("disputed")).select(
        "node", "parent"
    )
    if parents.metrics["disputed"]:
        remaining = store_as_table(relabel_edges(edges, parents).distinct())
        if remaining.rows:
            parent_roots = _find_remaining_roots(remaining, step + 1).renamed(
                node="parent"
            )
            root = F.coalesce("root", "parent").alias("root")
            return materialize_compact(
                lookup_join(parents.frame, parent_roots, "parent").select("node", root)
            )
    return parents.renamed(parent="root")


def _find_remaining_roots(edges: Stored, step: int) -> Stored:
    """Find the roots of a contracted graph, in a single task once its edges fit in one batch."""
    if edges.rows > EDGES_AT_ONCE:
        return _find_roots(edges.frame, step)
    return materialize(_contract_edges(edges.frame.coalesce(1), step))


def _contract_edges(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``node`` to the reachable ``root`` with the lowest priority value, per batch."""
    with_priorities = edges.select("a", "b", _lot("a", step), _lot("b", step))
    return with_priorities.mapInArrow(
        _find_min_priority_roots, edges.toDF("node", "root").schema.toNullable()
    )


def _lot(node: str, step: int) -> Column:
    return F.xxhash64(F.lit(step), node).alias(f"{node}_lot")


def _find_min_priority_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, EDGES_AT_ONCE):
        by_priority = np.argsort(np.concatenate([edges["a_lot"], edges["b_lot"]]))
        encoded = (
            pa.concat_arrays([edges["a"], edges["b"]])
            .take(by_priority)
            .dictionary_encode()
        )
        nodes = encoded.dictionary
        endpoints = np.empty_like(by_priority)
        endpoints[by_priority] = encoded.indices
        roots = find_local_components(len(nodes), *np.split(endpoints, 2))
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def find_local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node, numbered from 0, to the smallest node in its component. Runs in memory."""
    root = np.arange(n_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root


def minimum_spanning_forest(edges: pa.Table) -> pa.Table:
    """Compute a minimum spanning forest in memory with Boruvka's algorithm, shortest edge first."""
    edges = edges.sort_by("distance")
    nodes, codes = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    src, dst = np.split(codes, 2)
    in_forest = np.zeros(len(edges), bool)
    while len(crossing_edges := np.flatnonzero(src != dst)):
        shortest = np.full(len(nodes), len(edges))
        np.minimum.at(shortest, src[crossing_edges], crossing_edges)
        np.minimum.at(shortest, dst[crossing_edges], crossing_edges)
        selected = shortest[shortest < len(edges)]
        in_forest[selected] = True
        root = find_local_components(len(nodes), src[selected], dst[selected])
        src, dst = root[src], root[dst]
    return edges.filter(in_forest)
