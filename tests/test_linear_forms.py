"""Tests that compare the leaf hierarchy and landmark approximations with the exact algorithms."""

import numpy as np
import pandas as pd
import pytest

from cellartext.operators import joins
from cellartext.operators.agglomeration import agglomerate
from cellartext.operators.landmarks import Landmarks
from cellartext.operators.leaf_hierarchy import build_ward_hierarchy
from tests import brute_force, laws
from tests.support import (
    to_pandas_by_document,
    make_term_matrix,
    make_synthetic_topic_counts,
    to_pandas,
)


def euclidean_distances(points):
    squared_norms = (points**2).sum(axis=1)
    return np.sqrt(
        np.maximum(
            np.add.outer(squared_norms, squared_norms) - 2 * points @ points.T, 0
        ).round(13)
    )


def embedding_error(embedding, distances):
    centring_matrix = np.eye(len(distances)) - 1 / len(distances)
    gram_matrix = -centring_matrix @ distances**2 @ centring_matrix / 2
    return np.linalg.norm(gram_matrix - embedding @ embedding.T) / np.linalg.norm(
        gram_matrix
    )


def test_agglomerating_singletons_matches_greedy_ward_linkage():
    distances = brute_force.cosine_distances(
        np.vstack([make_synthetic_topic_counts(40, 6)] * 2)
    )
    tree = agglomerate(distances**2, np.ones(80))
    a, b, heights, _ = zip(*brute_force.ward_merges(distances))
    np.testing.assert_allclose(
        [tree.a, tree.b, np.sqrt(2 * tree.cost)], [a, b, heights], atol=1e-9
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "joins"]
)
def test_hierarchy_is_exact_with_one_leaf_per_distinct_vector(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    distinct_vectors = make_synthetic_topic_counts(40, 30)
    vectors = np.vstack(
        [
            distinct_vectors,
            7 * distinct_vectors[:5],
            *[distinct_vectors[9]] * 12,
            np.zeros((3, 40)),
        ]
    )
    hierarchy = build_ward_hierarchy(make_term_matrix(spark, vectors))
    unit_vectors = brute_force.normalize_rows(vectors)
    assignments = to_pandas_by_document(hierarchy.cut(4))
    merges = to_pandas(hierarchy.merges()).sort_values("step")
    assert assignments["leaf"].tolist() == [*range(40), *range(5), *[9] * 12, *[57] * 3]
    assert assignments["cluster"].tolist() == brute_force.ward_clusters(
        euclidean_distances(unit_vectors), 4
    )
    expected = brute_force.ward_merges(euclidean_distances(unit_vectors))[-40:]
    columns = ["cluster_a", "cluster_b", "height", "n_documents"]
    np.testing.assert_allclose(merges[columns], expected, atol=1e-9)
    assert merges["scatter"].iloc[-1] == pytest.approx(
        laws.scatter(unit_vectors, [1] * 60)
    )


@pytest.mark.parametrize("vectors", [np.zeros((3, 2)), np.ones((1, 2))])
def test_single_leaf_has_no_merges(spark, vectors):
    hierarchy = build_ward_hierarchy(make_term_matrix(spark, vectors))
    assert to_pandas_by_document(hierarchy.cut(4)).to_numpy().tolist() == [
        [0, 1]
    ] * len(vectors)
    assert hierarchy.merges().isEmpty()


@pytest.fixture(scope="module")
def small_dir(shared_dir):
    return shared_dir.replace("sf0.01", "sf0.001")


@pytest.fixture(scope="module")
def pooled():
    """Return term counts for four imbalanced clusters, a few outliers and one empty document."""
    rng = np.random.default_rng(3)
    topic_word_probs = rng.dirichlet(np.full(120, 0.3), 4 + 14)
    topic_ids = np.repeat(np.arange(18), [200, 130, 90, 65, *[1] * 14])
    counts = rng.multinomial(300, topic_word_probs[topic_ids])
    return rng.permutation(np.vstack([counts, np.zeros(120)]))


def test_sampled_landmarks_approximate_exact_embedding_and_clusters(spark, pooled):
    landmarks = Landmarks.of(make_term_matrix(spark, pooled), 120)
    distances = brute_force.cosine_distances(pooled)
    assert landmarks.among.shape == (120, 120)
    embedding = np.stack(to_pandas_by_document(landmarks.scaling(4))["place"])
    assert (
        embedding_error(embedding, distances)
        <= embedding_error(brute_force.compute_classical_mds(distances, 4), distances)
        + 0.02
    )
    np.testing.assert_allclose(embedding.mean(axis=0), 0, atol=1e-12)
    descending_variances = -np.sort(-embedding.var(axis=0, ddof=1))
    np.testing.assert_allclose(
        np.cov(embedding.T), np.diag(descending_variances), atol=1e-12
    )
    for clusters_df, exact_labels in (
        (landmarks.ward_clusters(4), brute_force.ward_clusters(distances, 4)),
        (landmarks.stable_clusters(), brute_force.hdbscan(distances)),
    ):
        labels = to_pandas_by_document(clusters_df)["cluster"]
        assert laws.rand_index(labels, exact_labels) > 0.97 and set(labels) == set(
            exact_labels
        )


def test_results_are_exact_when_all_documents_are_landmarks(spark, pooled, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(joins, "BROADCAST_BYTES", 0)
        vectors = np.vstack([pooled[:70], pooled[:3], np.zeros((2, 120))])
        landmarks = Landmarks.of(make_term_matrix(spark, vectors))
    distances = brute_force.cosine_distances(vectors)
    laws.assert_is_classical_mds(
        np.stack(to_pandas_by_document(landmarks.scaling(4))["place"]), distances
    )
    ward_assignments = to_pandas_by_document(landmarks.ward_clusters(4))
    hdbscan_assignments = to_pandas_by_document(landmarks.stable_clusters())
    assert ward_assignments["cluster"].tolist() == brute_force.ward_clusters(
        distances, 4
    )
    assert hdbscan_assignments["cluster"].tolist() == brute_force.hdbscan(distances)
