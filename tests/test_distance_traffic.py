"""Tests for the shuffle and I/O volume of operators on the full pairwise distance matrix."""

import numpy as np

from cellartext.operators import distances, ward
from tests import brute_force, support

VECTORS = np.random.default_rng(0).random((150, 40)) ** 4
EXPECTED_DISTANCES = brute_force.cosine_distances(VECTORS)


def test_ward_io_is_bounded_regardless_of_pass_count(spark, monkeypatch):
    monkeypatch.setattr(ward, "STRIP_PAIRS", 5000)
    matrix = distances.cosine_distances(
        support.make_term_matrix(spark, VECTORS), block_size=64
    )
    with support.recorded_stages(spark) as stages:
        merges = support.collect_sorted_rows(ward.compute_ward_merges(matrix))
    np.testing.assert_allclose(
        merges, sorted(brute_force.ward_merges(EXPECTED_DISTANCES)), atol=1e-10
    )
    assert support.total_io_bytes(stages) < 7 * EXPECTED_DISTANCES.nbytes


def test_partial_tile_products_are_summed_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(distances, "BLOCK_CELLS", 64 * 7)
    with support.override_partitioning(spark, 3, 50), support.recorded_plans(
        spark
    ) as plans:
        matrix = distances.cosine_distances(
            support.make_term_matrix(spark, VECTORS), block_size=64
        )
    assert "cosines" not in support.get_shuffled_columns(plans)
    actual = [distance for *_, distance in support.collect_sorted_rows(matrix.pairs())]
    np.testing.assert_allclose(
        actual, EXPECTED_DISTANCES[np.triu_indices(len(VECTORS), 1)], atol=1e-11
    )


def test_matrix_from_pairs_does_not_shuffle_individual_pairs(spark):
    matrix = distances.cosine_distances(support.make_term_matrix(spark, VECTORS))
    documents = matrix.documents.frame.select("document")
    with support.recorded_stages(spark) as stages:
        rebuilt = distances.matrix_from_pairs(documents, matrix.pairs())
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3 * len(VECTORS)
    assert support.collect_sorted_rows(rebuilt.pairs()) == support.collect_sorted_rows(
        matrix.pairs()
    )
