"""Tests for variety topic model cross-validation, recomputing results from its output tables."""

import numpy as np
import pandas as pd

from cellartext.operators.topic_naming import assign_most_likely_topics, label_topics
from cellartext.plans import words_sql
from cellartext.plans.validation import variety_cross_validation
from tests import laws
from tests.support import (
    assert_same_rows,
    frame,
    collect_sorted_rows,
    to_pandas,
    read_output_table,
)


def expected_fold_predictions(train_df, test_df, beta, gamma):
    doc_lengths = train_df.groupby(["document", "variety"], as_index=False)["n"].sum()
    weights = gamma.merge(doc_lengths).eval("weight = gamma * n")
    variety_by_topic = weights.pivot_table("weight", "topic", "variety", "sum").idxmax(
        axis=1
    )
    in_vocab_df = test_df.merge(beta, left_on="word", right_on="term")
    in_vocab_df["score"] = in_vocab_df["n"] * np.log(in_vocab_df["beta"])
    scores = in_vocab_df.pivot_table("score", "review_id", "topic", "sum")
    expected = test_df.groupby("review_id")[["variety", "fold"]].first()
    return expected.assign(
        n_known=in_vocab_df[in_vocab_df["topic"] == 1].groupby("review_id")["n"].sum(),
        topic=scores.idxmax(axis=1),
        score=scores.max(axis=1),
        predicted=scores.idxmax(axis=1).map(variety_by_topic),
    ).fillna({"n_known": 0})


def test_each_fold_is_scored_by_model_trained_on_other_folds(
    spark, data_dir, sql, tmp_path
):
    actual = to_pandas(variety_cross_validation(spark, data_dir, str(tmp_path)))
    lemma_counts = sql(words_sql.REVIEW_BUCKETS).merge(
        sql(words_sql.REVIEW_LEMMA_COUNTS)
    )
    lemma_counts["fold"], lemma_counts["document"] = lemma_counts[
        "seq"
    ] % 5, lemma_counts["variety"] + lemma_counts["bucket"].map(str)
    output_dir = tmp_path / "cross_validation"
    expected = []
    for fold, test_df in lemma_counts.groupby("fold"):
        train_df = lemma_counts[lemma_counts["fold"] != fold]
        beta, gamma = (
            read_output_table(spark, output_dir / f"fold{fold}", name)
            for name in ("beta", "gamma")
        )
        train_counts = train_df.groupby(["document", "word"], as_index=False)["n"].sum()
        laws.assert_topic_invariants(train_counts, beta, gamma, 4)
        expected.append(expected_fold_predictions(train_df, test_df, beta, gamma))
    actual_and_expected = actual, pd.concat(expected).reset_index()
    assert_same_rows(*(df.fillna({"predicted": ""}) for df in actual_and_expected))

    fold_accuracy = (
        (actual["predicted"] == actual["variety"]).groupby(actual["fold"]).mean()
    )
    accuracy_df = read_output_table(spark, output_dir, "accuracy").sort_values("fold")
    np.testing.assert_allclose(accuracy_df["share_right"], fold_accuracy)
    assert (
        fold_accuracy.min() > 1.2 * actual["variety"].value_counts(normalize=True).max()
    )
    assert read_output_table(spark, output_dir, "confusion")["n"].sum() == len(actual)


def test_topic_assignment_and_labels_handle_ties_and_unknown_words(spark):
    beta = frame(
        spark, [(2, "oak", 0.5), (1, "oak", 0.5)], "topic int, term string, beta double"
    )
    bags = frame(
        spark, [(1, ["oak", "new", "oak"]), (2, ["new"])], "id int, words array<string>"
    )
    assert collect_sorted_rows(assign_most_likely_topics(bags, beta, 2)) == [
        (1, 2, 1, np.log(0.25)),
        (2, 0, None, None),
    ]
    gamma = frame(
        spark,
        [("a", 1, 0.5), ("b", 1, 1.0)],
        "document string, topic int, gamma double",
    )
    documents = frame(
        spark, [("a", "z", 4), ("b", "Z", 2)], "document string, grape string, n int"
    )
    assert collect_sorted_rows(label_topics(gamma, documents, "grape")) == [(1, "Z")]
