"""End-to-end tests of each study's result and the consistency of its output tables."""

import logging
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cellartext.cli import main
from cellartext.operators import topics as topic_model
from cellartext.plans import (
    cleaning_sql,
    colour_studies,
    end_to_end,
    topics,
    words,
    words_sql,
)
from cellartext.sources.tables import Outputs
from tests import brute_force, laws
from tests.support import (
    assert_same_rows,
    with_edge_case_data,
    collect_sorted_rows,
    to_pandas,
    read_output_table,
)


@pytest.fixture
def short_list_counts(sql):
    return sql(
        words_sql.build_variety_word_counts_query(cleaning_sql.TIDIED_REVIEWS, "short")
    )


@pytest.fixture
def small_bucket(sql):
    """Return a bucket size that yields about 60 documents, enough to form density-based clusters."""
    return len(sql(words_sql.REVIEW_BUCKETS)) // 60


@pytest.fixture
def small_bucket_counts(sql, small_bucket):
    reviews = sql(words_sql.REVIEW_BUCKETS)
    bucket = (reviews["seq"] - 1) // small_bucket + 1
    reviews["document"] = reviews["variety"] + bucket.astype(str)
    counts = reviews.merge(sql(words_sql.REVIEW_LEMMA_COUNTS))
    return counts.groupby(["document", "word"], as_index=False)["n"].sum()


@pytest.fixture
def output_dir(tmp_path_factory, data_dir):
    """Return one output directory per dataset, so later studies reuse the first one's tidied table."""
    return str(tmp_path_factory.getbasetemp() / "studies" / Path(data_dir).name)


def make_table_reader(spark, output_dir, study):
    return lambda name: read_output_table(spark, f"{output_dir}/{study}", name)


def assert_term_reports(read_table, prefix=""):
    for report in (
        brute_force.top_terms,
        brute_force.term_spread,
        brute_force.shared_terms,
    ):
        assert_same_rows(
            read_table(prefix + report.__name__), report(read_table(prefix + "beta"))
        )


def assert_predictions(predictions, counts, gamma):
    vectors = brute_force.tf_idf(counts)
    distances = brute_force.cosine_distances(vectors)
    predictions = predictions.set_index("document").sort_index()
    assert list(predictions.columns) == ["hierarchical", "kmeans", "dbscan", "lda"]
    assert predictions["hierarchical"].tolist() == brute_force.ward_clusters(
        distances, 4
    )
    assert predictions["dbscan"].tolist() == brute_force.hdbscan(distances)
    laws.assert_kmeans_invariants(vectors, predictions["kmeans"], 4)
    mixtures = gamma.pivot(index="document", columns="topic", values="gamma")
    assert predictions["lda"].tolist() == mixtures.idxmax(axis=1).tolist()


def count_by_cluster(labels, models, true_label_col):
    melted = labels.melt(true_label_col, models, "model", "cluster")
    return (
        melted.groupby(["model", "cluster", true_label_col])
        .size()
        .reset_index(name="n")
    )


def count_by_wine_type(labels, model):
    crosstab = pd.crosstab(labels[model].rename("cluster"), "n_" + labels["type"])
    crosstab = crosstab.rename_axis(columns=None)
    return crosstab.reset_index().assign(model=model)[
        ["model", "cluster", "n_red", "n_white"]
    ]


@with_edge_case_data
def test_red_white_model_study(
    spark, data_dir, output_dir, sql, stem_counts, variety_vectors
):
    actual = to_pandas(
        colour_studies.red_white_model_study(spark, data_dir, output_dir)
    )
    read_table = make_table_reader(spark, output_dir, "red_white_model_study")
    for prefix, counts in (
        ("words_", sql(words_sql.VARIETY_WORD_COUNTS)),
        ("stems_", stem_counts),
    ):
        laws.assert_topic_invariants(
            counts, read_table(prefix + "beta"), read_table(prefix + "gamma"), 2
        )
        assert_term_reports(read_table, prefix)
    for model in colour_studies.MODELS:
        assert_same_rows(
            read_table(f"{model}_by_type"), count_by_wine_type(actual, model)
        )
    assert_same_rows(
        read_table("document_frequency"), sql(words_sql.DOCUMENT_FREQUENCIES)
    )
    laws.assert_is_mds_of_vectors(actual[["document", "x", "y"]], variety_vectors)
    laws.assert_kmeans_invariants(
        variety_vectors, actual.set_index("document")["kmeans"], 2
    )
    assigned_topic_gamma = actual.merge(
        read_table("words_gamma"),
        left_on=["document", "lda"],
        right_on=["document", "topic"],
    )
    assert assigned_topic_gamma["spread"].tolist() == pytest.approx(
        2 * assigned_topic_gamma["gamma"] - 1
    )


@with_edge_case_data
def test_red_white_exploration(spark, data_dir, output_dir, sql, short_list_counts):
    actual = to_pandas(
        colour_studies.red_white_exploration(spark, data_dir, output_dir)
    )
    read_table = make_table_reader(spark, output_dir, "red_white_exploration")
    vectors = brute_force.tf_idf(short_list_counts)
    assert_same_rows(
        actual, count_by_cluster(read_table("labels"), ["kmeans", "lda"], "type")
    )
    assert_same_rows(read_table("cloud_words"), sql(words_sql.CLOUD_WORDS))
    assert_same_rows(read_table("pair_graph"), sql(words_sql.BIGRAM_GRAPH_EDGES))
    assert_term_reports(read_table)
    laws.assert_topic_invariants(
        short_list_counts, read_table("beta"), read_table("gamma"), 2
    )
    laws.assert_kmeans_invariants(
        vectors, read_table("labels").set_index("document")["kmeans"], 5
    )
    laws.assert_is_mds_of_vectors(read_table("labels")[["document", "x", "y"]], vectors)


@with_edge_case_data
def test_red_white_kmeans_study(spark, data_dir, output_dir, short_list_counts, caplog):
    caplog.set_level(logging.INFO, "cellartext")
    labels_df = colour_studies.red_white_kmeans_study(spark, data_dir, output_dir)
    actual = to_pandas(labels_df).set_index("document")
    read_table = make_table_reader(spark, output_dir, "red_white_kmeans_study")
    vectors = brute_force.tf_idf(short_list_counts)
    laws.assert_kmeans_invariants(vectors, actual["cluster"], 3, actual["distance"])
    laws.assert_is_mds_of_vectors(
        read_table("map")[["document", "x", "y", "z"]], vectors
    )
    assert (
        actual["true_type"].tolist()
        == actual["type"].map({"red": 2, "white": 1}).tolist()
    )
    assert_same_rows(
        read_table("cluster_by_type"),
        actual.value_counts(["cluster", "type", "true_type"]).reset_index(name="n"),
    )
    sizes = len(vectors), short_list_counts["word"].nunique(), len(short_list_counts)
    assert "{} documents, {} words, {} cells".format(*sizes) in caplog.messages


@with_edge_case_data
def test_bigram_topic_study(spark, data_dir, output_dir, sql):
    actual = to_pandas(colour_studies.bigram_topic_study(spark, data_dir, output_dir))
    beta, gamma = map(
        make_table_reader(spark, output_dir, "bigram_topic_study"), ("beta", "gamma")
    )
    laws.assert_topic_invariants(sql(words_sql.REVIEW_BIGRAM_COUNTS), beta, gamma, 2)
    top_terms_by_topic = brute_force.top_terms(beta).groupby("topic")["term"]
    terms = brute_force.pivot_two_topics(beta)
    flagged = terms.assign(
        top_in_1=terms["term"].isin(top_terms_by_topic.get_group(1)),
        top_in_2=terms["term"].isin(top_terms_by_topic.get_group(2)),
        in_spread=terms["term"].isin(brute_force.term_spread(beta)["term"]),
    )
    assert_same_rows(actual, flagged.query("top_in_1 or top_in_2 or in_spread"))


@with_edge_case_data
def test_bigram_topics_match_with_and_without_broadcast(
    spark, data_dir, output_dir, monkeypatch
):
    def fit_and_read_tables():
        colour_studies.bigram_topic_study(spark, data_dir, output_dir)
        return list(
            map(
                make_table_reader(spark, output_dir, "bigram_topic_study"),
                ("beta", "gamma"),
            )
        )

    broadcast_tables = fit_and_read_tables()
    monkeypatch.setattr(topic_model, "fits_broadcast", lambda n_bytes: False)
    for actual, expected in zip(fit_and_read_tables(), broadcast_tables):
        assert_same_rows(actual, expected)


@with_edge_case_data
def test_topic_settings_metrics_match_output_tables(
    spark, data_dir, tmp_path, small_bucket, small_bucket_counts
):
    metrics_df = topics.topic_settings_study(
        spark, data_dir, str(tmp_path), [small_bucket], [2, 3]
    )
    counts = small_bucket_counts
    actual = to_pandas(metrics_df).set_index("k")
    unigram_probs = counts.groupby("word")["n"].sum() / counts["n"].sum()
    for k in (2, 3):
        read_table = make_table_reader(
            spark, tmp_path, f"topic_settings/bucket{small_bucket}_k{k}"
        )
        laws.assert_topic_invariants(counts, read_table("beta"), read_table("gamma"), k)
        assert_same_rows(
            read_table("top_terms"), brute_force.top_terms(read_table("beta"))
        )
        joined = counts.merge(read_table("gamma")).merge(
            read_table("beta").rename(columns={"term": "word"})
        )
        model_probs = (
            joined.eval("gamma * beta")
            .groupby([joined["document"], joined["word"]])
            .sum()
        )
        dominant_topics = read_table("dominant_topics")
        assert actual.loc[k].tolist() == pytest.approx(
            [
                small_bucket,
                counts["document"].nunique(),
                counts["n"].sum(),
                np.exp(-unigram_probs @ np.log(unigram_probs)),
                np.exp(-np.average(np.log(model_probs), weights=counts["n"])),
                laws.purity(dominant_topics["topic"], dominant_topics["variety"]),
            ]
        )


@with_edge_case_data
def test_topic_jobs_accept_bucket_size_and_topic_count(
    spark, data_dir, small_bucket, small_bucket_counts
):
    actual = to_pandas(
        topics.dominant_topics(spark, data_dir, bucket_size=small_bucket, k=2)
    )
    assert set(actual["document"]) == set(small_bucket_counts["document"])
    assert set(actual["topic"]) == {1, 2}


def test_cluster_type_agreement_matches_written_labels(
    spark, data_dir, tmp_path, variety_vectors
):
    actual = to_pandas(
        colour_studies.cluster_type_agreement(spark, data_dir, str(tmp_path))
    )
    labels = read_output_table(spark, tmp_path, "labels")
    assert_same_rows(
        actual,
        pd.concat(count_by_wine_type(labels, model) for model in colour_studies.MODELS),
    )
    laws.assert_kmeans_invariants(
        variety_vectors, labels.set_index("document")["kmeans"], 2
    )
    assert all(
        laws.purity(labels[model], labels["type"]) > 0.9
        for model in colour_studies.MODELS
    )


@with_edge_case_data
def test_staged_run_resumes_after_partially_written_stage(
    spark, data_dir, tmp_path, sql, small_bucket, small_bucket_counts
):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    def run_pipeline():
        return collect_sorted_rows(
            end_to_end.clean_and_mine_run(spark, data_dir, str(tmp_path), small_bucket)
        )

    outputs = Outputs(spark, str(tmp_path))
    end_to_end.StagedRun(data_dir, outputs, small_bucket).run(last_stage="counts")
    # Simulate the partial output of a run that crashed while writing its third stage.
    (tmp_path / "distances/v000001").mkdir(parents=True)
    (tmp_path / "distances/v000001/part-0.parquet").write_text("cut off")
    mtimes_before = get_file_mtimes()

    stage_row_counts = run_pipeline()
    n_documents, n_words = small_bucket_counts[["document", "word"]].nunique()
    assert dict(stage_row_counts) == {
        "tidy": len(sql("SELECT review_id FROM wine_reviews")),
        "counts": len(small_bucket_counts),
        "distances": n_documents * (n_documents - 1) // 2,
        "topics": 4 * n_words,
        "predictions": n_documents,
    }
    assert_predictions(
        read_output_table(spark, tmp_path, "predictions"),
        small_bucket_counts,
        read_output_table(spark, tmp_path, "gamma"),
    )
    mtimes_after = get_file_mtimes()
    assert mtimes_before.items() <= mtimes_after.items()
    assert run_pipeline() == stage_row_counts
    assert get_file_mtimes() == mtimes_after


def test_rejects_stages_built_from_different_bucket_size_or_input(
    spark, odd_dir, shared_dir, tmp_path
):
    output_path = str(tmp_path)
    end_to_end.StagedRun(odd_dir, Outputs(spark, output_path), 50).run(
        last_stage="counts"
    )
    with pytest.raises(ValueError, match="counts was made from .*'bucket_size': 50"):
        end_to_end.clean_and_mine_run(spark, odd_dir, output_path, bucket_size=60)
    for job in (end_to_end.clean_and_mine_run, colour_studies.bigram_topic_study):
        with pytest.raises(ValueError, match="tidied was made from"):
            job(spark, shared_dir, output_path)


def test_staged_run_rejects_tidied_table_with_invalid_schema(spark, data_dir, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    outputs.write("tidied", spark.range(3).toDF("review_id"))
    with pytest.raises(ValueError, match="type should be string but is missing"):
        end_to_end.StagedRun(data_dir, outputs).run()


def test_cli_passes_options_and_writes_result(spark, odd_dir, tmp_path):
    options = "--varieties Velmar Port --n-words 2".split()
    main(["top_words_of_varieties", odd_dir, str(tmp_path), *options])
    expected = to_pandas(
        words.top_words_of_varieties(spark, odd_dir, ["Velmar", "Port"], 2)
    )
    assert_same_rows(
        read_output_table(spark, tmp_path / "results", "top_words_of_varieties"),
        expected,
    )
