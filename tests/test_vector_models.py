"""Tests for TF-IDF, topic models and PCA on synthetic data with a known structure."""

import numpy as np
import pandas as pd
import pytest

from cellartext.operators import (
    joins,
    maps,
    topic_reports,
    topic_start,
    topic_steps,
    topics,
    weighting,
)
from cellartext.operators.batches import SparseRows
from cellartext.sources.schemas import TERM_COUNTS_SCHEMA
from tests import laws
from tests.support import (
    assert_same_rows,
    to_pandas_by_document,
    frame,
    override_partitioning,
    make_term_matrix,
    make_synthetic_topic_counts,
    collect_sorted_rows,
    to_pandas,
)


def make_term_counts_df(spark, dense):
    rows = [(f"{d:02}", f"w{w}", int(dense[d, w])) for d, w in zip(*dense.nonzero())]
    return frame(spark, rows, TERM_COUNTS_SCHEMA)


@pytest.fixture(params=[joins.BROADCAST_BYTES, 0], ids=["broadcast", "joins"])
def either_path(request, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", request.param)


@pytest.mark.parametrize("vectoriser_bytes", [weighting.VECTORISER_BYTES, 0])
def test_tfidf_weights_per_document(spark, monkeypatch, vectoriser_bytes):
    """Of 2,000 documents, "pruned" is in two (just below the frequency cutoff), "kept" in three."""
    monkeypatch.setattr(weighting, "VECTORISER_BYTES", vectoriser_bytes)
    bags = [["pruned"], ["kept", "pruned", "kept", "oak"], ["kept"], ["kept"]] + [
        ["oak"]
    ] * 1996
    bags_df = frame(
        spark, list(enumerate(bags)), "document bigint, words array<string>"
    )
    vectors = collect_sorted_rows(weighting.compute_tfidf_from_bags(bags_df).vectors())
    assert len(vectors) == 2000 and vectors[0] == (0, [], [])
    expected_weights = [np.log2(2000 / 1997) / 4, np.log2(2000 / 3) / 2]
    assert vectors[1] == (1, [0, 1], pytest.approx(expected_weights))

    zero_idf_matrix = weighting.compute_tfidf_from_bags(
        bags_df.where("document > 1997")
    )
    assert collect_sorted_rows(zero_idf_matrix.cells) == [(1998, 0, 0), (1999, 0, 0)]


def test_topic_model_recovers_clusters_and_scores_held_out_texts(spark, either_path):
    dense = make_synthetic_topic_counts(90, 40)
    dense[0] *= 45
    rows = [(f"{d:02}", f"w{w}", int(dense[d, w])) for d, w in zip(*dense.nonzero())]
    counts = frame(spark, [*rows, ("01", "hapax", 1)], TERM_COUNTS_SCHEMA)
    model = topics.fit_topics(counts, 3)
    laws.assert_topic_invariants(
        to_pandas(counts), to_pandas(model.beta), to_pandas(model.gamma), 3
    )
    dominant = to_pandas_by_document(topic_reports.dominant_topics(model.gamma))[
        "topic"
    ].tolist()
    assert sorted(dominant[:3]) == [1, 2, 3] and dominant == dominant[:3] * 30

    held_out = [
        " ".join(f"w{w}" for w in np.repeat(range(40), row))
        for row in make_synthetic_topic_counts(30, 15, 1)
    ]
    texts_df = frame(
        spark,
        list(enumerate([*held_out, "unheard of", None])),
        "document int, description string",
    )
    *scores, out_of_vocab_row, null_text_row = collect_sorted_rows(
        topics.score_texts(texts_df, topics.group_betas_by_word(model.beta), "document")
    )
    assert {n_known for _, n_known, _ in scores} == {15}
    assert [1 + np.argmax(gammas) for *_, gammas in scores] == dominant[:30]
    assert out_of_vocab_row[1:] == null_text_row[1:] == (0, None)


def test_topics_do_not_depend_on_partitions_or_batch_sizes(spark):
    gammas = []
    for n_partitions, batch_rows in ((2, 10_000), (5, 3)):
        with override_partitioning(spark, n_partitions, batch_rows):
            counts = make_term_counts_df(
                spark, make_synthetic_topic_counts(90, 8)
            ).repartition(n_partitions)
            gammas.append(to_pandas(topics.fit_topics(counts, 3).gamma))
    assert_same_rows(*gammas)


def test_document_split_across_rows_matches_unsplit_reference_mixture(
    spark, monkeypatch
):
    monkeypatch.setattr(topics, "BLOCK_CELLS", 50)
    monkeypatch.setattr(topics, "TOLERANCE", 1e-5)
    dense = make_synthetic_topic_counts(30, 60)
    dense[0] = 5 * dense[0] + 3 * dense[1] + dense[2]
    model = topics.fit_topics(make_term_counts_df(spark, dense), 3)
    beta = to_pandas(model.beta).pivot(index="term", columns="topic", values="beta")
    betas = beta.loc[[f"w{w}" for w in range(40)]].to_numpy()
    mixture = np.ones(3)
    for _ in range(500):
        topic_counts = 0.1 + dense[0] @ (betas * mixture / (betas @ mixture)[:, None])
        mixture = topic_counts / topic_counts.sum()
    actual = [
        gamma
        for _, _, gamma in collect_sorted_rows(model.gamma.where("document = '00'"))
    ]
    assert actual == pytest.approx(mixture, abs=0.005) and min(actual) > 0.05


def test_split_and_unsplit_documents_produce_same_model(spark, monkeypatch):
    dense = make_synthetic_topic_counts(30, 25)
    dense[:2] = 5 * dense[:2] + 3 * dense[2:4] + dense[4:6]
    unsplit_model = topics.fit_topics(make_term_counts_df(spark, dense), 3)
    monkeypatch.setattr(topics, "BLOCK_CELLS", 26)
    assert np.count_nonzero(dense[0]) > 26 > 2 * np.count_nonzero(dense, axis=1).min()
    split_model = topics.fit_topics(make_term_counts_df(spark, dense), 3)
    for table_name in ("beta", "gamma"):
        actual, expected = (
            collect_sorted_rows(getattr(model, table_name))
            for model in (split_model, unsplit_model)
        )
        assert actual == [
            (*key, pytest.approx(value, abs=1e-6)) for *key, value in expected
        ]


def test_broadcast_and_join_paths_produce_same_topics(spark, monkeypatch):
    counts = make_term_counts_df(spark, make_synthetic_topic_counts(60, 20))
    broadcast_beta = to_pandas(topics.fit_topics(counts, 3).beta)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_same_rows(to_pandas(topics.fit_topics(counts, 3).beta), broadcast_beta)


def test_deep_tree_initialisation_with_long_document_recovers_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(topic_start, "FAN_IN", 3)
    dense = np.pad(make_synthetic_topic_counts(90, 40), ((0, 0), (0, 150)))
    dense[0] = np.append(40 * dense[0, :40], np.ones(150))
    counts = make_term_counts_df(spark, dense)
    model = topics.fit_topics(counts, 3, start_cells=120)
    laws.assert_topic_invariants(
        to_pandas(counts), to_pandas(model.beta), to_pandas(model.gamma), 3
    )
    dominant = to_pandas_by_document(topic_reports.dominant_topics(model.gamma))[
        "topic"
    ].tolist()
    assert sorted(dominant[:3]) == [1, 2, 3] and dominant == dominant[:3] * 30


def test_step_size_growth_reaches_same_likelihood_in_fewer_iterations(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(topics, "TOLERANCE", 1e-5)
    caplog.set_level("DEBUG", topics.__name__)
    counts = make_term_counts_df(spark, make_synthetic_topic_counts(90, 8))
    likelihood_histories = []
    for growth_factor in (topics.STRIDE_GROWTH, 1):
        monkeypatch.setattr(topics, "STRIDE_GROWTH", growth_factor)
        caplog.clear()
        topics.fit_topics(counts, 4)
        likelihood_histories.append(
            [
                record.args[0]
                for record in caplog.records
                if record.name == topics.__name__
            ]
        )
    extrapolated, baseline = likelihood_histories
    assert np.argmax(np.array(extrapolated) >= baseline[-1] * 1.0001) + 1 < 0.75 * len(
        baseline
    )
    assert extrapolated[-1] >= baseline[-1] * 1.0001


@pytest.mark.parametrize("k, likeness", [(2, 0), (4, 0.999), (8, 0.5)])
def test_mixtures_are_fixed_points_for_documents_of_any_length(k, likeness):
    rng = np.random.default_rng(k)
    betas = (
        likeness / 200 + (1 - likeness) * rng.dirichlet(np.full(200, 0.2), k) + 1e-12
    )
    doc_lengths = [0, *(10 ** rng.uniform(0, 9, 300)).astype(int)]
    word_probs = rng.dirichlet(np.full(k, 0.3), len(doc_lengths)) @ betas
    dense = rng.multinomial(
        doc_lengths, word_probs / word_probs.sum(axis=1, keepdims=True)
    )
    sparse_counts = SparseRows(
        *dense.nonzero(), dense[dense.nonzero()].astype(float), len(dense)
    )
    mixtures = topic_steps.infer_mixtures(sparse_counts, betas).T
    topic_counts = 0.1 + mixtures * ((dense / (mixtures @ betas)) @ betas.T)
    np.testing.assert_allclose(
        mixtures, topic_counts / topic_counts.sum(axis=1, keepdims=True), rtol=1e-6
    )


def test_tied_topics_do_not_duplicate_rows(spark):
    rows = [(document, topic, 0.5) for document in "ab" for topic in (2, 1)]
    gamma = frame(spark, rows, "document string, topic int, gamma double")
    assert collect_sorted_rows(topic_reports.dominant_topics(gamma)) == [
        ("a", 1, 0.5),
        ("b", 1, 0.5),
    ]
    assert collect_sorted_rows(topic_reports.assign_two_topic_labels(gamma)) == [
        (d, 0.5, 0.5, 2, 0) for d in "ab"
    ]


@pytest.mark.parametrize("width", [1, 40])
def test_pca_handles_zero_and_duplicate_vectors(spark, either_path, width):
    vectors = np.vstack(
        [*[make_synthetic_topic_counts(100, 30)] * 2, np.zeros((5, 40))]
    )[:, :width]
    laws.assert_is_pca_projection(
        to_pandas_by_document(maps.compute_pca(make_term_matrix(spark, vectors))),
        vectors,
    )
