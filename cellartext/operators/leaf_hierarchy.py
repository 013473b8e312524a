"""Agglomerative clustering of any number of documents, with state linear in the document count.

Ward's method needs only each group's clustering features: the count, the sum and the sum of squared
norms of its vectors (Zhang, Ramakrishnan and Livny, 1996). These are additive, so they can be
computed per partition, and merging two groups just adds them. A few passes assign the documents to
a bounded number of compact leaf clusters; above the leaves, the hierarchy is exact.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellartext.operators.agglomeration import (
    Dendrogram,
    agglomerate,
    gram_to_squared_distances,
)
from cellartext.operators.centres import Centres
from cellartext.operators.matrix import TermMatrix
from cellartext.operators.points import SEED, Points, Positions
from cellartext.operators.storing import checkpoint

# Capped because the leaves' Gram matrix is held in a single in-memory array.
MAX_LEAVES = 2048
# Number of passes to sample the initial leaf centroids, and of k-means iterations to refine them.
DRAWING_PASSES, TIGHTENING_PASSES = 4, 3


class ClusteringFeatures(NamedTuple):
    """Group counts, the Gram matrix of the groups' vector sums, and their sums of squared norms."""

    counts: np.ndarray
    sum_products: np.ndarray
    squares: np.ndarray

    def take(self, groups: np.ndarray) -> "ClusteringFeatures":
        """Return the features of the selected groups."""
        products = self.sum_products[np.ix_(groups, groups)]
        return ClusteringFeatures(self.counts[groups], products, self.squares[groups])

    def scatter(self) -> float:
        """Return the sum of squared distances from all documents to their overall centroid."""
        return max(
            self.squares.sum() - self.sum_products.sum() / self.counts.sum(), 0.0
        )

    def ward_tree(self) -> Dendrogram:
        """Build the Ward dendrogram, always merging the two groups that increase scatter least."""
        squared_distances = gram_to_squared_distances(
            self.sum_products / np.outer(self.counts, self.counts)
        )
        return agglomerate(squared_distances, self.counts)


@dataclass(frozen=True)
class LeafHierarchy:
    """Each ``document``'s leaf ``number``, plus leaf names, features and tree indexed by it.

    Each leaf is named after its first document in sort order.
    """

    members: DataFrame
    names: pa.Array
    features: ClusteringFeatures
    tree: Dendrogram

    def cut(self, k: int) -> DataFrame:
        """Cut the tree into at most ``k`` clusters and return each document's leaf and cluster.

        The output columns are ``leaf`` and ``cluster``. Clusters are numbered in order of their
        first document.
        """
        leaf_ids = np.arange(len(self.names))
        clusters = self.tree.cut(k).astype(np.int32) + 1
        leaves = self._frame(
            {"number": leaf_ids, "leaf": self.names, "cluster": clusters}
        )
        return self.members.join(F.broadcast(leaves), "number").drop("number")

    def merges(self) -> DataFrame:
        """Return one row per merge ``step``, with the new group's ``n_documents`` and ``scatter``.

        ``height`` is the square root of twice the increase in scatter caused by the merge.
        """
        labels = np.arange(len(self.names))
        merge_stats = []
        for a, b in zip(self.tree.a, self.tree.b):
            labels[labels == b] = a
            features = self.features.take(np.flatnonzero(labels == a))
            merge_stats.append((features.counts.sum(), features.scatter()))
        sizes, scatters = np.reshape(merge_stats, (-1, 2)).T
        return self._frame(
            {
                "step": np.arange(1, len(merge_stats) + 1),
                "cluster_a": self.names.take(self.tree.a),
                "cluster_b": self.names.take(self.tree.b),
                "height": np.sqrt(2 * self.tree.cost),
                "n_documents": sizes.astype(np.int64),
                "scatter": scatters,
            }
        )

    def _frame(self, columns: dict) -> DataFrame:
        return self.members.sparkSession.createDataFrame(pa.table(columns))


def build_ward_hierarchy(
    matrix: TermMatrix, n_leaves: int = 256, seed: int = SEED
) -> LeafHierarchy:
    """Build a Ward hierarchy of short documents' unit vectors from about ``n_leaves`` leaves.

    Identical vectors share a leaf, and zero vectors get a separate one. There are either at least
    ``n_leaves / 2`` leaves, or one per distinct vector, in which case the hierarchy is exact.
    """
    if not 0 < n_leaves <= MAX_LEAVES:
        raise ValueError(f"The number of leaves must lie between 1 and {MAX_LEAVES}.")
    points = Points.of(matrix, n_leaves, unit_length=True)
    centroids, sums = _compute_leaf_centroids(points, n_leaves, seed)
    zero_vector_slot = len(centroids)

    def assign_leaf(positions: Positions) -> dict[str, np.ndarray]:
        nearest = positions.nearest() if zero_vector_slot else 0
        slot = np.where(positions.squares > 0, nearest, zero_vector_slot)
        return {"slot": slot, "square": positions.squares}

    members = checkpoint(
        points.measure(centroids, assign_leaf, "slot bigint, square double")
    )
    leaves = members.groupBy("slot").agg(
        F.min("document").alias("name"), F.count("*").cast("double"), F.sum("square")
    )
    slots, names, counts, squares = leaves.toArrow().sort_by("name").columns
    products = np.pad(sums.gram, (0, 1))[np.ix_(slots.to_numpy(), slots.to_numpy())]
    features = ClusteringFeatures(counts.to_numpy(), products, squares.to_numpy())
    slot_to_leaf = np.zeros(zero_vector_slot + 1, int)
    slot_to_leaf[slots.to_numpy()] = np.arange(len(slots))
    assignments = members.select(
        "document", F.lit(slot_to_leaf)[F.col("slot")].alias("number")
    )
    return LeafHierarchy(
        assignments, names.combine_chunks(), features, features.ward_tree()
    )


def _compute_leaf_centroids(
    points: Points, n_leaves: int, seed: int
) -> tuple[Centres, Centres]:
    """Return spherical k-means centroids and the sum of the document vectors nearest to each."""
    centroids = points.spread_directions(n_leaves, -(-n_leaves // DRAWING_PASSES), seed)
    if not centroids:
        return centroids, centroids
    sums = points.regroup(centroids).sums
    for _ in range(TIGHTENING_PASSES if len(centroids) == n_leaves else 0):
        new_centroids = sums.directions()
        new_sums = points.regroup(new_centroids).sums
        if 2 * np.count_nonzero(new_sums.gram.diagonal()) < n_leaves:
            break
        centroids, sums = new_centroids, new_sums
    return centroids, sums
