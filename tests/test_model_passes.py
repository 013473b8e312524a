"""Tests for how the iterative models partition their work and what they collect to the driver."""

import numpy as np

from cellartext.operators import count_blocks, topics
from cellartext.operators.batches import SparseRows
from cellartext.operators.leaf_hierarchy import build_ward_hierarchy
from cellartext.operators.storing import materialize, store_as_table
from cellartext.operators.topics import fit_topics
from cellartext.operators.weighting import compute_tfidf_from_bags
from cellartext.sources.files import StoragePath
from tests import support


def make_synthetic_counts(spark, n_words):
    """Return materialized word counts for 20 documents that each contain every word."""
    cells = spark.range(20 * n_words).selectExpr(
        "id % 20 AS document",
        "md5(string(id div 20)) AS word",
        "1 + 5 * ((id + id div 20) % 2) AS n",
    )
    return materialize(cells)


def test_counts_are_sorted_in_many_tasks_and_read_in_few_partitions(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    counts = make_synthetic_counts(spark, 300)
    monkeypatch.setattr(count_blocks, "SORTED_CELLS", counts.rows // (3 * n_cores))
    document_sizes = count_blocks.compute_document_sizes(counts.frame)
    with support.recorded_stages(spark) as stages:
        blocks = count_blocks.CountBlocks.of(counts, document_sizes, 100)
    assert max(stage.numCompleteTasks() for stage in stages) >= 3 * n_cores
    assert blocks.rows.rdd.getNumPartitions() == 2 * n_cores


def test_leaf_hierarchy_passes_read_document_blocks(spark):
    matrix = support.make_term_matrix(
        spark, support.make_synthetic_topic_counts(300, 7)
    )
    with support.recorded_plans(spark) as plans:
        assert build_ward_hierarchy(matrix, 60).cut(4).count() == 300
    assert sum("indices#" in plan for plan in plans) == 1


def test_sparse_product_matches_dense_for_varying_row_lengths():
    rng = np.random.default_rng(0)
    dense = rng.random((900, 30)) * (rng.random((900, 30)) < rng.random((900, 1)))
    sparse = SparseRows(*dense.nonzero(), dense[dense.nonzero()], len(dense))
    vectors = rng.random((256, 30))
    np.testing.assert_allclose(sparse.times(vectors), dense @ vectors.T)


def test_fit_topics_does_not_collect_vocabulary_to_driver(spark):
    counts = make_synthetic_counts(spark, 15_000)
    with support.recorded_stages(spark) as stages:
        fit_topics(counts, 2, start_cells=2**20)
    assert max(stage.resultSize() for stage in stages) < 32 * 15_000


def test_fit_topics_deletes_intermediate_tables(spark, monkeypatch):
    tables = []

    def store_as_table_spy(*args, **metrics):
        tables.append(store_as_table(*args, **metrics))
        return tables[-1]

    monkeypatch.setattr(topics, "store_as_table", store_as_table_spy)
    assert fit_topics(make_synthetic_counts(spark, 50), 2).beta.count() == 100
    *earlier_exist, last_exists = (
        StoragePath(spark, table.folder).exists() for table in tables
    )
    assert earlier_exist and not any(earlier_exist) and last_exists


def test_tfidf_from_bags_does_not_use_per_row_udf(spark):
    bags = [(1, ["b", "a", "b", "c"]), (2, ["a"]), (3, []), (4, ["b"])]
    matrix = compute_tfidf_from_bags(
        support.frame(spark, bags, "document bigint, words array<string>")
    )
    with support.recorded_plans(spark) as plans:
        actual = support.collect_sorted_rows(matrix.vectors())
    assert actual == [
        (1, [0, 1, 2], [0.25, 0.5, 0.5]),
        (2, [0], [1]),
        (3, [], []),
        (4, [1], [1]),
    ]
    assert "UDF(" not in "".join(plans)
