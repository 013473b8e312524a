"""Tests that per-review counting scales by adding tasks rather than increasing task size."""

import pytest

from cellartext.jobs import get_all_jobs
from cellartext.operators import joins, matrix
from cellartext.operators.storing import materialize
from cellartext.plans import corpus
from cellartext.sources.files import StoragePath
from tests.support import frame, recorded_stages, collect_sorted_rows


@pytest.fixture
def most_tasks(spark, odd_dir, monkeypatch):
    """Return a function that runs a job and returns its maximum task count per stage.

    The target bytes per task are lowered so that the reviews need 24 tasks.
    """
    input_bytes = StoragePath(spark, f"{odd_dir}/wine_reviews.parquet").size()
    monkeypatch.setattr(corpus, "COUNTED_BYTES", input_bytes // 24)

    def run_job(job_name):
        with recorded_stages(spark) as stages:
            assert get_all_jobs()[job_name](spark, odd_dir).collect()
        return max(stage.numCompleteTasks() for stage in stages)

    return run_job


def test_tfidf_tasks_scale_with_input_size(most_tasks):
    assert most_tasks("review_tfidf_pruned") >= 24


def test_bigram_count_tasks_scale_with_input_size(most_tasks):
    assert most_tasks("review_bigram_counts") >= 24


def test_term_vector_tasks_scale_with_input_size(most_tasks):
    assert most_tasks("document_term_vectors") >= 24


def test_term_count_tasks_scale_with_input_size(most_tasks):
    assert most_tasks("review_term_counts") >= 24


@pytest.fixture
def repetitive(spark, monkeypatch):
    """Return a synthetic corpus that is tiny on disk but whose uncompressed text needs 24 tasks."""
    reviews = frame(
        spark, [(n, "a b a") for n in range(240)], "review_id long, description string"
    )
    monkeypatch.setattr(corpus, "COUNTED_TEXT_BYTES", 50)
    return corpus.Corpus(
        reviews, materialize(frame(spark, [("c",)], "word string")), None, 1
    )


def test_bigram_count_tasks_scale_with_uncompressed_text_size(spark, repetitive):
    with recorded_stages(spark) as stages:
        actual = collect_sorted_rows(repetitive.review_pair_counts())
    assert actual == [(n, bigram, 1) for n in range(240) for bigram in ("a b", "b a")]
    assert max(stage.numCompleteTasks() for stage in stages) >= 24


def test_vector_assembly_tasks_scale_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(matrix, "GATHERED_CELLS", 20)
    counts = spark.range(480).selectExpr(
        "id div 2 AS document", "id % 2 AS word", "id AS n"
    )
    count_matrix = matrix.build_count_matrix(counts)
    with recorded_stages(spark) as stages:
        actual = collect_sorted_rows(count_matrix.vectors())
    assert actual == [(n, [0, 1], [2 * n, 2 * n + 1]) for n in range(240)]
    assert max(stage.numCompleteTasks() for stage in stages) >= 24


def test_large_vocabulary_join_tasks_scale_with_input_size(spark, monkeypatch):
    cells = materialize(
        spark.range(480).selectExpr("least(id, 99) AS word", "id AS document")
    )
    vocabulary = spark.range(100).selectExpr("id AS word", "-id AS term")
    monkeypatch.setattr(joins, "JOINED_BYTES", cells.bytes // 24)
    with recorded_stages(spark) as stages:
        actual = collect_sorted_rows(joins.salted_join(cells, vocabulary, "word"))
    assert actual == [(min(n, 99), n, -min(n, 99)) for n in range(480)]
    assert max(stage.numCompleteTasks() for stage in stages) >= 24
