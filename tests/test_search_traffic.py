"""Tests for the data shuffled by similarity searches over short, synthetic documents."""

import numpy as np
import pytest

from cellartext.operators import cosine_join
from cellartext.operators.batches import SparseRows
from cellartext.operators.packing import Packing
from cellartext.operators.weighting import compute_tfidf_from_bags
from tests.support import (
    frame,
    make_term_matrix,
    make_synthetic_topic_counts,
    recorded_plans,
    recorded_stages,
    collect_sorted_rows,
    get_shuffled_columns,
)


@pytest.fixture(scope="module")
def weights(spark):
    vocabulary = np.array([f"w{term}" for term in range(40)])
    bags = [
        (n - 9, vocabulary.repeat(row).tolist())
        for n, row in enumerate(make_synthetic_topic_counts(500, 7))
    ]
    return compute_tfidf_from_bags(
        frame(spark, bags, "document bigint, words array<string>")
    )


def test_packing_is_lossless_and_uses_three_bytes_per_tfidf_entry():
    idf = np.append(0, np.random.default_rng(0).uniform(1, 9, 39))
    edge_case_rows = [np.zeros(40), np.arange(40) ** 0.5, np.arange(40), -np.ones(40)]
    dense = np.vstack([make_synthetic_topic_counts(50, 7), *edge_case_rows]) * idf / 7
    sparse_rows = SparseRows(
        *dense.nonzero(), dense[dense.nonzero()], len(dense)
    ).unit_length()
    for packing in (Packing(), Packing(idf)):
        packed = packing.pack(sparse_rows)
        assert all(map(np.array_equal, packing.unpack(packed), sparse_rows))
    assert [len(vector.as_py()) for vector in packed[:10]] == (
        3 * sparse_rows.sizes()[:10]
    ).tolist()


def test_postings_are_shuffled_with_packed_vectors(spark, weights):
    with recorded_plans(spark) as plans:
        actual = collect_sorted_rows(cosine_join.find_similarity_classes(weights, 0.8))
    assert not get_shuffled_columns(plans) & {"indices", "values"}
    vectors = weights.unit_length().vectors().toArrow().sort_by("document")
    unit_vectors = SparseRows.of(vectors["indices"], vectors["values"]).dense(
        weights.n_terms
    )
    neighbour_counts = ((unit_vectors @ unit_vectors.T).round(9) >= 0.8).sum(axis=1) - 1
    assert [row[1] for row in actual] == neighbour_counts.tolist()
