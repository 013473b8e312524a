"""Tests for quality metrics and the label model, using synthetic low-quality text."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from cellartext.llm.quality import (
    LabelingRule,
    assess_quality,
    fit_label_model,
    apply_label_model,
    measure_texts,
)
from cellartext.llm.tables import read_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_prose,
    add_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows, to_pandas

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured_by_hand(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        pos + k
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a ", "a ", "a ", "🍷 ", "b\n", "\n", " \r\n", "#<\t", "\xa0 ", "\v"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    actual = collect_sorted_rows(
        measure_texts(documents(spark, texts)).select("doc_id", *METRIC_COLUMNS)
    )
    assert [row[1:] for row in actual] == list(map(measured_by_hand, texts))


def test_label_model_recovers_accuracies_without_labels_and_downweights_noisy_rule(
    spark,
):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((20_000, 4)) < accuracies
    has_vote = rng.random((20_000, 4)) < 0.8
    votes = np.where(is_correct, true_labels, -true_labels) * has_vote
    votes_df = frame(
        spark,
        np.hstack([true_labels, votes]).tolist(),
        "y int, a int, b int, c int, d int",
    )
    rules = [LabelingRule(name, f"{name} < 0", f"{name} > 0") for name in "abcd"]
    model = fit_label_model(votes_df, rules)
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.015
    )

    predictions = apply_label_model(
        votes_df.selectExpr("*", "50 AS n_words", "0 AS n_repeat_words"), model, rules
    )
    n_correct_posterior = predictions.where("kept = (y > 0)").count()
    n_correct_unanimous = predictions.where("(objections = '') = (y > 0)").count()
    assert n_correct_posterior > 18_500 > 14_000 > n_correct_unanimous


def test_predictions_agree_with_labels_not_used_in_training(spark, shared_dir):
    docs, labels = (
        read_table(spark, shared_dir, name) for name in ("documents", "labels")
    )
    predictions = to_pandas(
        assess_quality(docs).join(labels, "doc_id").where("NOT base_failed")
    )
    retention_rate = predictions.groupby("quality")["kept"].mean()
    assert retention_rate[1] > 0.99 and retention_rate[0] < 0.1


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, make_prose(1)),
        (3, "la " * 200_000),
        *[(4, make_prose(2))] * 2,
    ]
    docs = add_conflicting_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), "kept", "n_words"
    )
    assert collect_sorted_rows(
        assess_quality(docs).select("doc_id", "n_words", "n_repeat_words", "kept")
    ) == [
        (None, 60, 0, True),
        (1, 0, 0, False),
        (2, 0, 0, False),
        (3, 200_000, 200_000, False),
        *[(4, 60, 0, True)] * 2,
    ]
    assert assess_quality(docs.limit(0)).isEmpty()
    tied_df = assess_quality(
        docs.where("doc_id = 4"), [LabelingRule("silent", "false")]
    )
    assert (
        collect_sorted_rows(tied_df.select("quality_probability", "kept"))
        == [(0.5, True)] * 2
    )
