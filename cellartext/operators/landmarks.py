"""Landmark-based approximate embedding and clustering under cosine distance.

The landmarks are a uniform sample of the documents, of configurable size, selected by hashing their
names. Each method runs exactly on the landmarks and then extends the result to every document using
its distances to them, so the cost is linear in the number of documents. If there are no more
documents than landmarks, the results match those of the exact methods.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellartext.operators.agglomeration import agglomerate
from cellartext.operators.batches import to_array_column, reduce_batches
from cellartext.operators.components import minimum_spanning_forest
from cellartext.operators.density import MIN_POINTS
from cellartext.operators.distances import DECIMALS, Tile
from cellartext.operators.matrix import TermMatrix
from cellartext.operators.points import SEED, Points, Positions
from cellartext.operators.stability import select_stable_clusters
from cellartext.operators.storing import Stored, materialize

# Capped because the pairwise landmark distances are held in a single in-memory matrix.
MAX_LANDMARKS = 2048


@dataclass(frozen=True)
class Landmarks:
    """Pairwise landmark distances in name order (``among``), and one stored row per document.

    Each row has the ``document``, its ``distances`` to the landmarks, and its landmark index
    (``own``), which is -1 if it isn't a landmark.
    """

    among: np.ndarray
    rows: Stored

    @classmethod
    def of(
        cls, matrix: TermMatrix, n_landmarks: int = 256, seed: int = SEED
    ) -> "Landmarks":
        """Sample the landmarks and compute every document's distances to them.

        A zero vector is at distance 1 from all other documents.
        """
        if not 0 < n_landmarks <= MAX_LANDMARKS:
            raise ValueError(
                f"The number of landmarks must lie between 1 and {MAX_LANDMARKS}."
            )
        documents = matrix.cells.select("document").distinct()
        sample = documents.orderBy(F.xxhash64(F.lit(seed), "document"), "document")
        names = sample.limit(n_landmarks).toArrow()["document"].sort().combine_chunks()
        points = Points.of(matrix, len(names))

        def compute_distances(positions: Positions) -> dict[str, pa.Array]:
            distances = (1 - positions.cosines()).round(DECIMALS)
            return {
                "distances": to_array_column(np.where(distances < 1e-9, 0, distances))
            }

        distances_df = points.measure(
            points.named(names), compute_distances, "distances array<double>"
        )
        index_table = pa.table({"document": names, "own": np.arange(len(names))})
        index_df = F.broadcast(distances_df.sparkSession.createDataFrame(index_table))
        indexed_df = distances_df.join(index_df, "document", "left").fillna({"own": -1})
        zero_self_distance = F.expr(
            "transform(distances, (gap, place) -> if(place = own, 0D, gap))"
        )
        rows = materialize(indexed_df.withColumn("distances", zero_self_distance))
        landmark_rows = (
            rows.frame.where("own >= 0").toArrow().sort_by("own")["distances"]
        )
        pairwise = np.reshape(landmark_rows.to_pylist(), (len(names), len(names)))
        return cls(np.maximum(pairwise, pairwise.T), rows)

    def scaling(self, n_axes: int) -> DataFrame:
        """Compute document coordinates (``place``) by landmark MDS (de Silva and Tenenbaum, 2004).

        The axes have mean 0 over all documents, are uncorrelated, and are ordered by decreasing
        variance. An axis without a positive eigenvalue is all zeros.
        """
        if len(self.among) < 2:
            return self.rows.frame.select(
                "document", F.lit([0.0] * n_axes).alias("place")
            )
        centring = np.eye(len(self.among)) - 1 / len(self.among)
        values, vectors = np.linalg.eigh(-centring @ self.among**2 @ centring / 2)
        leading = np.flatnonzero(values > 1e-12 * max(values.max(), 1))[::-1][:n_axes]
        triangulation = -vectors[:, leading] / np.sqrt(values[leading]) / 2

        def sum_moments(batch: pa.RecordBatch) -> np.ndarray:
            coordinates = _to_matrix(batch["distances"]) ** 2 @ triangulation
            return np.vstack([coordinates.sum(axis=0), coordinates.T @ coordinates])

        moments = reduce_batches(self.rows.frame, sum_moments) / self.rows.rows
        mean = moments[0]
        rotation = np.linalg.eigh(moments[1:] - np.outer(mean, mean))[1][:, ::-1]
        rotation = np.pad(rotation, ((0, 0), (0, n_axes - len(leading))))

        def embed(distances: np.ndarray, _: np.ndarray) -> pa.Array:
            return to_array_column((distances**2 @ triangulation - mean) @ rotation)

        return self._for_every_document("place", "array<double>", embed)

    def ward_clusters(self, k: int) -> DataFrame:
        """Assign each document to the landmarks' Ward ``cluster`` with the nearest centroid."""
        squared_distances = self.among**2
        labels = agglomerate(squared_distances, np.ones(len(squared_distances))).cut(k)
        weights = np.equal.outer(labels, np.unique(labels)) / np.bincount(labels)
        variances = (weights.T @ squared_distances @ weights).diagonal() / 2

        def assign_cluster(
            distances: np.ndarray, landmark_index: np.ndarray
        ) -> pa.Array:
            nearest = (distances**2 @ weights - variances).argmin(axis=1)
            return pa.array(
                np.where(landmark_index < 0, nearest, labels[landmark_index]) + 1,
                pa.int32(),
            )

        return self._for_every_document("cluster", "int", assign_cluster)

    def stable_clusters(self, min_points: int = MIN_POINTS) -> DataFrame:
        """Assign each document to one of the landmarks' HDBSCAN clusters; ``cluster`` 0 is noise.

        A document takes the label of its nearest landmark by mutual reachability distance. It is
        noise if that distance is at least the birth distance of the landmark's cluster. Clusters
        too small to contain ``min_points`` landmarks aren't detected.
        """
        size = len(self.among)
        if size < 2 * min_points:
            return self.rows.frame.select("document", F.lit(0).alias("cluster"))
        core_distances = np.sort(self.among, axis=1)[:, min_points - 1]
        reachability = np.maximum(
            self.among, np.maximum.outer(core_distances, core_distances)
        )
        mst_edges = minimum_spanning_forest(
            pa.table(Tile(np.arange(size), np.arange(size), reachability).pairs())
        )
        spark = self.rows.frame.sparkSession
        clusters = select_stable_clusters(
            spark.createDataFrame(mst_edges), size, min_points
        ).toArrow()
        labels = np.zeros(size, np.int32)
        labels[clusters["index"].to_numpy()] = clusters["cluster"]
        to_other_clusters = np.where(
            np.equal.outer(labels, labels), np.inf, reachability
        ).min(axis=1)
        birth_distances = np.full(labels.max() + 1, np.inf)
        np.minimum.at(birth_distances, labels, to_other_clusters)

        def assign_cluster(
            distances: np.ndarray, landmark_index: np.ndarray
        ) -> pa.Array:
            core_distance = np.partition(distances, min_points - 2, axis=1)[
                :, min_points - 2
            ]
            to_landmarks = np.maximum(distances, core_distances)
            label = labels[to_landmarks.argmin(axis=1)]
            is_member = (
                np.maximum(core_distance, to_landmarks.min(axis=1))
                < birth_distances[label]
            )
            return pa.array(
                np.where(landmark_index < 0, label * is_member, labels[landmark_index]),
                pa.int32(),
            )

        return self._for_every_document("cluster", "int", assign_cluster)

    def _for_every_document(
        self,
        output_col: str,
        return_type: str,
        func: Callable[[np.ndarray, np.ndarray], pa.Array],
    ) -> DataFrame:
        @F.arrow_udf(return_type)
        def apply_func(distances: pa.Array, landmark_index: pa.Array) -> pa.Array:
            return func(_to_matrix(distances), landmark_index.to_numpy())

        return self.rows.frame.select(
            "document", apply_func("distances", "own").alias(output_col)
        )


def _to_matrix(arrays: pa.Array) -> np.ndarray:
    return np.asarray(arrays.flatten()).reshape(len(arrays), -1)
