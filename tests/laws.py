"""Invariants that any correct fit must satisfy, for models with no single expected result."""

import numpy as np
import pytest

from tests import brute_force


def assert_topic_invariants(counts, beta, gamma, k):
    """Assert that beta and gamma are complete distributions that outperform a unigram baseline."""
    document, word, n = (counts[column] for column in counts.columns)
    topics = beta.pivot(index="term", columns="topic", values="beta")
    mixtures = gamma.pivot(index="document", columns="topic", values="gamma")
    assert list(topics.columns) == list(mixtures.columns) == list(range(1, k + 1))
    assert set(topics.index) == set(word) and set(mixtures.index) == set(document)
    assert (topics > 0).all(axis=None) and (mixtures >= 0).all(axis=None)
    np.testing.assert_allclose(topics.sum(), 1)
    np.testing.assert_allclose(mixtures.sum(axis=1), 1)
    model_probs = (topics.loc[word].to_numpy() * mixtures.loc[document].to_numpy()).sum(
        axis=1
    )
    unigram_probs = n.groupby(word).transform("sum") / n.sum()
    assert n @ np.log(model_probs) > n @ np.log(unigram_probs)


def assert_kmeans_invariants(vectors, clusters, k, distances=None):
    """Check a k-means fit. ``clusters`` and ``distances`` are Series indexed like ``vectors``."""
    assert sorted(clusters.index) == list(vectors.index)
    points = vectors.to_numpy()
    labels = clusters[vectors.index].to_numpy()
    labels_by_vector = {}
    for point, label in zip(points, labels):
        labels_by_vector.setdefault(point.tobytes(), set()).add(label)
    assert all(len(vector_labels) == 1 for vector_labels in labels_by_vector.values())
    cluster_ids, assignments = np.unique(labels, return_inverse=True)
    assert len(cluster_ids) == min(k, len(labels_by_vector)) and set(
        cluster_ids
    ) <= set(range(1, k + 1))
    centroid_distances = np.array(
        [
            np.linalg.norm(points - points[labels == c].mean(axis=0), axis=1)
            for c in cluster_ids
        ]
    )
    assigned_distances = centroid_distances[assignments, np.arange(len(points))]
    assert (assigned_distances <= centroid_distances.min(axis=0) + 1e-9).mean() >= 0.99
    if distances is not None:
        np.testing.assert_allclose(
            distances[vectors.index], assigned_distances, atol=1e-9
        )


def assert_is_classical_mds(coordinates, distances):
    """Check MDS ``coordinates``, given as one column per axis with rows in ``distances`` order."""
    expected = brute_force.compute_classical_mds(distances, coordinates.shape[1])
    for actual_axis, expected_axis in zip(np.asarray(coordinates).T, expected.T):
        sign = -1 if actual_axis @ expected_axis < 0 else 1
        assert sign * actual_axis == pytest.approx(
            expected_axis, abs=1e-5 * np.abs(expected_axis).max()
        )


def assert_is_mds_of_vectors(coordinates, vectors):
    sorted_coordinates = coordinates.set_index("document").sort_index()
    assert list(sorted_coordinates.index) == list(vectors.index)
    assert_is_classical_mds(sorted_coordinates, brute_force.cosine_distances(vectors))


def assert_is_pca_projection(coordinates, vectors):
    """Assert that the centred unit vectors are projected onto their top principal components."""
    centred = brute_force.normalize_rows(vectors) - brute_force.normalize_rows(
        vectors
    ).mean(axis=0)
    scatter_matrix = centred.T @ centred
    coordinates = np.asarray(coordinates)
    top_eigenvalues = np.pad(np.linalg.eigvalsh(scatter_matrix)[::-1], (0, 2))[:2]
    components = np.linalg.lstsq(scatter_matrix, centred.T @ coordinates)[0]
    np.testing.assert_allclose(centred @ components, coordinates, atol=1e-8)
    np.testing.assert_allclose(
        components.T @ components, np.diag(top_eigenvalues > 0), atol=1e-4
    )
    assert (
        (coordinates**2).sum(axis=0).cumsum() >= 0.99 * top_eigenvalues.cumsum()
    ).all()


def assert_near_neighbours(actual, vectors):
    """Assert that reported distances are exact and nearest-neighbour recall is at least 90%."""
    vectors = vectors[vectors.any(axis=1)]
    assert list(actual.index) == list(vectors.index)
    normalized = brute_force.normalize_rows(vectors)
    max_similarity = np.concatenate(
        [
            np.partition(chunk @ normalized.T, -2)[:, -2]
            for chunk in np.array_split(normalized, 20)
        ]
    )
    neighbour, distance = (actual[column].to_numpy() for column in actual.columns)
    matched = ~np.isnan(distance)
    cosines = (
        normalized[matched] * normalized[vectors.index.get_indexer(neighbour[matched])]
    ).sum(axis=1)
    np.testing.assert_allclose(distance[matched], 1 - cosines, atol=1e-9)
    assert (neighbour != actual.index).all()
    assert (distance <= 1 - max_similarity + 1e-9)[max_similarity > 0].mean() >= 0.9


def rand_index(labels_a, labels_b):
    """Return the fraction of pairs that two labellings both group together or both separate."""
    same_cluster = [
        np.equal.outer(*[np.asarray(labels)] * 2) for labels in (labels_a, labels_b)
    ]
    return np.equal(*same_cluster)[np.triu_indices(len(labels_a), 1)].mean()


def scatter(points, clusters):
    """Return the within-cluster sum of squared distances to the centroids."""
    groups = (points[np.asarray(clusters) == cluster] for cluster in set(clusters))
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def purity(clusters, true_labels):
    """Return the fraction of rows whose true label is the most common one in their cluster."""
    majority_counts = true_labels.groupby(clusters).agg(
        lambda labels: labels.value_counts().max()
    )
    return majority_counts.sum() / true_labels.count()
