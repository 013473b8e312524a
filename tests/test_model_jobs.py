"""Tests for jobs with no SQL equivalent, using brute force, invariants and ground-truth labels."""

import numpy as np
import pandas as pd
import pytest

from cellartext.plans import cleaning_sql, labels, similarity, topics, words, words_sql
from tests import brute_force, laws
from tests.support import (
    assert_same_rows,
    with_both_datasets,
    with_edge_case_data,
    to_pandas,
    read_output_table,
)


@pytest.fixture
def review_vectors(sql):
    return brute_force.tf_idf(sql(words_sql.REVIEW_LEMMA_COUNTS))


@pytest.fixture
def review_types(sql):
    return sql(cleaning_sql.TIDIED_REVIEWS).set_index("review_id")["type"].sort_index()


@pytest.fixture
def by_review(spark, data_dir):
    return (
        lambda job: to_pandas(job(spark, data_dir)).set_index("review_id").sort_index()
    )


@with_edge_case_data
def test_stem_counts(spark, data_dir, stem_counts):
    assert_same_rows(to_pandas(words.variety_stem_counts(spark, data_dir)), stem_counts)


@with_edge_case_data
def test_term_vectors_round_trip_to_word_counts(spark, data_dir, sql, tmp_path):
    vectors = to_pandas(words.document_term_vectors(spark, data_dir, str(tmp_path)))
    vocabulary = (
        read_output_table(spark, tmp_path, "vocabulary")
        .set_index("index")["word"]
        .sort_index()
    )
    assert list(vocabulary.index) == list(
        range(vectors["vocabulary_size"].unique().item())
    )
    assert all((np.diff(indices) > 0).all() for indices in vectors["indices"])
    assert vectors["n_terms"].equals(vectors["counts"].map(len))
    assert vectors["n_words"].equals(vectors["counts"].map(sum))
    cells = vectors.explode(["indices", "counts"])
    cells = cells.assign(
        word=cells["indices"].map(vocabulary), n=cells["counts"].astype(int)
    )
    assert_same_rows(
        cells[["review_id", "word", "n"]], sql(words_sql.REVIEW_LEMMA_COUNTS)
    )


@with_both_datasets
def test_approx_vocabulary_sizes_are_within_error_bounds(spark, data_dir, sql):
    exact = sql(f"""
        SELECT variety, count(*) AS n_words, count(DISTINCT word) AS true_size
        FROM ({words_sql.PLAIN_WORDS}) JOIN wine_reviews USING (review_id)
        WHERE variety IS NOT NULL GROUP BY variety""")
    joined = to_pandas(words.approx_vocabulary_sizes(spark, data_dir)).merge(
        exact, "outer"
    )
    error = abs(joined["n_distinct"] - joined["true_size"])
    assert (error <= np.maximum(2, 0.05 * joined["true_size"])).all()


@with_both_datasets
def test_approx_frequent_bigrams_are_within_error_bounds(spark, data_dir, sql):
    exact = sql(f"""
        SELECT type, word1 || ' ' || word2 AS bigram, n AS true_n,
               sum(n) OVER (PARTITION BY type) AS total
        FROM ({words_sql.BIGRAM_COUNTS_BY_TYPE})""")
    joined = to_pandas(words.approx_frequent_bigrams(spark, data_dir)).merge(
        exact, "outer"
    )
    is_reported = joined["n"].notna()
    assert joined.eval("true_n < total / 1000")[~is_reported].all()
    assert joined.eval("true_n >= total / 2000 and abs(n - true_n) <= total / 2000")[
        is_reported
    ].all()


@with_edge_case_data
def test_sample_sizes_are_proportional_to_eligible_reviews(by_review, sql):
    eligible = sql(
        f"SELECT DISTINCT review_id, type FROM ({words_sql.build_content_words_query(stop_list='short')})"
    )
    types = eligible.set_index("review_id")["type"]
    sampled = by_review(labels.sample_reviews_by_type)["type"]
    assert sampled.index.is_unique and sampled.equals(types[sampled.index])
    expected_sizes = {
        wine_type: np.rint((types == wine_type).sum() / divisor)
        for wine_type, divisor in (("red", 60), ("white", 30))
    }
    assert sampled.value_counts().to_dict() == expected_sizes


@with_edge_case_data
def test_variety_map_is_mds_embedding(spark, data_dir, variety_vectors):
    laws.assert_is_mds_of_vectors(
        to_pandas(similarity.variety_map(spark, data_dir)), variety_vectors
    )


@with_both_datasets
def test_review_map_is_pca_projection(by_review, review_vectors):
    laws.assert_is_pca_projection(by_review(similarity.review_map), review_vectors)


@with_both_datasets
def test_approx_nearest_reviews(by_review, review_vectors):
    laws.assert_near_neighbours(
        by_review(similarity.approx_nearest_reviews), review_vectors
    )


@pytest.mark.parametrize(
    "job", [topics.topic_term_weights, topics.document_topic_weights]
)
@with_edge_case_data
def test_topic_tables_come_from_same_model_and_satisfy_invariants(
    spark, data_dir, sql, tmp_path, job
):
    actual = to_pandas(job(spark, data_dir, str(tmp_path)))
    tables = {
        name: read_output_table(spark, tmp_path, name) for name in ("beta", "gamma")
    }
    assert_same_rows(actual, tables[actual.columns[-1]])
    laws.assert_topic_invariants(sql(words_sql.BUCKET_LEMMA_COUNTS), **tables, k=4)


@with_edge_case_data
def test_top_terms_match_persisted_model(spark, data_dir, tmp_path):
    actual = to_pandas(topics.topic_top_terms(spark, data_dir, str(tmp_path)))
    assert_same_rows(
        actual, brute_force.top_terms(read_output_table(spark, tmp_path, "beta"))
    )


def test_dominant_topics_recover_varieties(spark, data_dir, tmp_path):
    actual = to_pandas(topics.dominant_topics(spark, data_dir, str(tmp_path)))
    top_topics = (
        read_output_table(spark, tmp_path, "gamma")
        .sort_values("gamma")
        .groupby("document")
        .tail(1)
    )
    assert_same_rows(
        actual.drop(columns="variety"),
        top_topics.rename(columns={"gamma": "top_gamma"}),
    )
    assert actual["variety"].equals(actual["document"].str.rstrip("0123456789"))
    assert laws.purity(actual["topic"], actual["variety"]) == 1


@pytest.mark.parametrize(
    ("job", "report"),
    [
        (topics.topic_term_spread, brute_force.term_spread),
        (topics.shared_topic_terms, brute_force.shared_terms),
    ],
)
@with_edge_case_data
def test_word_and_stem_reports_match_persisted_models(
    spark, data_dir, tmp_path, job, report
):
    actual = to_pandas(job(spark, data_dir, str(tmp_path)))
    for model in ("words", "stems"):
        expected = report(read_output_table(spark, tmp_path, f"{model}_beta"))
        assert_same_rows(
            actual[actual["model"] == model].drop(columns="model"), expected
        )


@with_both_datasets
def test_two_topics_recover_red_and_white(spark, data_dir, sql, tmp_path):
    actual = to_pandas(topics.two_topic_labels(spark, data_dir, str(tmp_path)))
    wide_gamma = actual.rename(columns={"topic1": 1, "topic2": 2})
    gamma = wide_gamma.melt("document", [1, 2], "topic", "gamma")
    laws.assert_topic_invariants(
        sql(words_sql.VARIETY_WORD_COUNTS),
        read_output_table(spark, tmp_path, "beta"),
        gamma,
        2,
    )
    assert actual.eval("(cluster == 1) == (topic1 > topic2)").all()
    assert actual.eval("spread == abs(topic1 - topic2)").all()
    assert laws.purity(actual["cluster"], actual["type"]) > 0.9
