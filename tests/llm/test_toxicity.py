"""Tests for nearest-neighbour search and toxicity scoring, using nonsense words as toxic terms."""

import random
import zlib

import numpy as np
import pytest

from cellartext.llm import block_max, queries
from cellartext.llm.block_max import BlockMaxIndex
from cellartext.llm.toxicity import fit_toxicity, score_toxicity
from cellartext.operators.batches import SparseRows
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_prose,
    add_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows, to_pandas

TOXIC_WORDS = ["Grumph", "snarkle", "blörf", "zonkwit"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def random_normalized_rows(seed, count):
    rng = np.random.default_rng(seed)
    dense = rng.integers(1, 4, (count, 30)) * (rng.random((count, 30)) < 0.1)
    dense = dense[np.argsort(dense.argmax(axis=1))]
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)


def to_sparse_rows(dense):
    return SparseRows(*dense.nonzero(), dense[dense.nonzero()], len(dense))


def make_toxic_text(seed):
    return f"{make_prose(seed)} {', '.join(random.Random(seed).choices(TOXIC_WORDS, k=3))}!"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on 400 texts, every fifth one toxic, plus 50 near-duplicates of a toxic text."""
    texts = [make_toxic_text(n) if n % 5 == 0 else make_prose(n) for n in range(400)]
    texts += [f"Rhubarb custard {make_toxic_text(999)} {n}" for n in range(50)]
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(450)]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (5, 1), (9999, 1)]
    docs = add_conflicting_columns(documents(spark, texts), "toxic")
    return fit_toxicity(
        docs,
        add_conflicting_columns(
            frame(spark, labels + edge_case_labels, LABELS_SCHEMA), "text"
        ),
    )


@pytest.mark.parametrize("common_terms", [1, 20, block_max.COMMON_TERMS])
def test_index_returns_exact_top_k_while_skipping_blocks(monkeypatch, common_terms):
    monkeypatch.setattr(block_max, "_CELLS_AT_ONCE", 20_000)
    monkeypatch.setattr(block_max, "COMMON_TERMS", common_terms)
    monkeypatch.setattr(block_max, "BLOCK_EXAMPLES", 64)
    examples = random_normalized_rows(1, 3000)
    query_vectors = random_normalized_rows(2, 300)
    block_read_counts = []
    index = BlockMaxIndex(to_sparse_rows(examples), 30)
    original_read_blocks = index._read_blocks

    def read_blocks_spy(weights, block_mask, scores):
        block_read_counts.append(block_mask.sum())
        original_read_blocks(weights, block_mask, scores)

    monkeypatch.setattr(index, "_read_blocks", read_blocks_spy)
    actual = index.nearest(to_sparse_rows(query_vectors), 5)
    cosines = (query_vectors @ examples.T).round(10)
    np.testing.assert_allclose(
        actual.similarities, -np.sort(-cosines)[:, :5], atol=1e-9
    )
    top_indices = np.argsort(-cosines, kind="stable")[:, :5]
    assert (actual.examples == np.where(actual.similarities > 0, top_indices, -1)).all()
    assert sum(block_read_counts) < 0.75 * 300 * 3000 / block_max.BLOCK_EXAMPLES


@pytest.mark.parametrize("emphasis", [0, 2])
def test_neighbours_similarities_and_scores_match_brute_force(spark, emphasis):
    examples = [
        make_toxic_text(n) if n % 4 == 0 else make_prose(n, 20 + n) for n in range(300)
    ]
    labels = np.array([int(n % 4 == 0) for n in range(300)])
    texts = [
        f"{make_toxic_text(n) if n % 2 else make_prose(n)} New{n}, new{n} odd"
        for n in range(500, 560)
    ]
    labels_df = frame(spark, list(enumerate(labels.tolist())), LABELS_SCHEMA)
    fitted_model = fit_toxicity(
        documents(spark, examples), labels_df, emphasis=emphasis
    )
    example_vectors, query_vectors = brute_force.tf_idf_vectors(
        examples, labels, texts, emphasis
    )
    assert (
        len(fitted_model.vocabulary)
        == example_vectors.any(axis=0).sum()
        > block_max.COMMON_TERMS
    )
    for row in score_toxicity(documents(spark, texts), fitted_model).collect():
        cosines = example_vectors @ query_vectors[row.doc_id]
        top_indices = np.argsort(-cosines)[:10]
        expected = np.column_stack(
            [top_indices, labels[top_indices], cosines[top_indices]]
        )
        np.testing.assert_allclose(row.evidence, expected, atol=1e-9)
        votes = np.bincount(
            labels[top_indices],
            cosines[top_indices] / (1.000001 - cosines[top_indices]),
            2,
        )
        clean_votes, toxic_votes = 0.1 + votes + 0.01 * votes.sum()
        odds = (
            np.exp(fitted_model.intercept)
            * (toxic_votes / clean_votes) ** fitted_model.slope
        )
        assert row.score == pytest.approx(odds / (1 + odds))


def test_exact_duplicate_gets_label_of_top_ranked_example_without_shared_toxic_terms(
    spark,
):
    docs = documents(spark, [f"{make_prose(n)} grumph{n} zonk{n}" for n in range(400)])
    fitted_model = fit_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    )
    for row in score_toxicity(docs, fitted_model).collect():
        assert row.evidence[0] == (row.doc_id, row.doc_id % 5 == 0, 1)
        assert (row.score >= 0.5) == (row.doc_id % 5 == 0)


def test_caps_sample_size_and_breaks_ties_by_smallest_id(spark):
    docs = documents(spark, ["one and the same"] * 300)
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    fitted_model = fit_toxicity(docs, labels, max_examples=200)
    assert (
        len(set(fitted_model.doc_ids))
        == fitted_model.examples.n_rows
        == 200
        < fitted_model.doc_ids.max()
    )
    (evidence,) = (
        score_toxicity(docs, fitted_model).select("evidence").distinct().collect()
    )
    assert evidence[0] == [(n, n % 2, 1) for n in sorted(fitted_model.doc_ids)[:10]]


def test_scores_unseen_texts_by_nearest_neighbours(spark, model):
    texts = [
        make_toxic_text(n) if n % 2 else f"Rhubarb custard. {make_prose(n)}"
        for n in range(1000, 1100)
    ]
    upweighted_terms = model.vocabulary.filter(model.weights[:-1] > model.weights[-1])
    assert sorted(upweighted_terms.to_pylist()) == sorted(map(str.lower, TOXIC_WORDS))
    for row in score_toxicity(documents(spark, texts), model).collect():
        assert row.score == pytest.approx(row.doc_id % 2, abs=0.05)
        assert [neighbour.toxic for neighbour in row.evidence] == [
            row.doc_id % 2
        ] * model.k


def test_handles_edge_case_rows(spark, model):
    long_text = f"{make_prose(0, 100_000)} {' '.join(TOXIC_WORDS)}"
    rows = [
        (1, None),
        (2, ""),
        (None, make_toxic_text(7)),
        (3, long_text),
        *[(4, make_prose(7))] * 2,
    ]
    docs = add_conflicting_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), "score", "evidence", "toxic"
    )
    actual = collect_sorted_rows(
        score_toxicity(docs, model).selectExpr("doc_id", "score >= 0.5", "toxic")
    )
    assert actual == [(n, n in (None, 3), "theirs") for n in (None, 1, 2, 3, 4, 4)]
    assert score_toxicity(docs.limit(0), model).isEmpty()
    empty_model = fit_toxicity(docs, frame(spark, [], LABELS_SCHEMA))
    assert (
        collect_sorted_rows(
            score_toxicity(docs, empty_model).select("score", "evidence")
        )
        == [(0, [])] * 6
    )


def test_held_out_accuracy_and_calibration_on_shared_documents(spark, shared_dir):
    labels = spark.read.parquet(f"{shared_dir}/labels.parquet")
    predictions = to_pandas(
        queries.toxicity_scores(spark, shared_dir).join(labels, "doc_id")
    )
    assert predictions["held_out"].tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in predictions["doc_id"]
    ]
    held_out = predictions[predictions["held_out"]]
    neighbour_ids = {
        neighbour["doc_id"]
        for evidence in predictions["evidence"]
        for neighbour in evidence
    }
    assert neighbour_ids and neighbour_ids.isdisjoint(held_out["doc_id"])
    assert (
        (held_out["predicted"] == held_out["toxic"]).mean()
        > 0.95
        > 1 - held_out["toxic"].mean()
    )
    assert held_out["score"].mean() == pytest.approx(held_out["toxic"].mean(), abs=0.04)
    assert held_out["score"].nunique() > 0.9 * len(held_out)
