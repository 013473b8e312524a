"""Tests for term counts over text tokenized at Unicode word boundaries."""

from collections import Counter

import regex

from cellartext.functions.unicode_words import make_unicode_splitter
from cellartext.operators.storing import materialize
from cellartext.operators.words import LABEL_COLUMNS, label_words
from cellartext.plans import cleaning_sql, words, words_sql
from cellartext.plans.corpus import Corpus
from tests.support import (
    evaluate_expression,
    frame,
    with_both_datasets,
    collect_sorted_rows,
    to_pandas,
)


def test_text_without_spaces_yields_words_and_bigrams_excluding_labels(spark):
    # Synthetic review: the description is "China wine quality" and the province is "China".
    schema = "review_id bigint, description string, province string"
    reviews_df = frame(spark, [(1, "中国葡萄酒质量", "中国")], schema)
    splitter = make_unicode_splitter(spark)
    labels = materialize(label_words(reviews_df, splitter).select("word"))
    corpus = Corpus(reviews_df, labels, None, 0, splitter=splitter)
    assert collect_sorted_rows(corpus.review_counts()) == [
        (1, "葡萄酒", 1),
        (1, "质量", 1),
    ]
    assert collect_sorted_rows(corpus.review_pair_counts()) == [(1, "葡萄酒 质量", 1)]
    assert collect_sorted_rows(Corpus(reviews_df, labels, None, 0).review_counts()) == [
        (1, "中国葡萄酒质量", 1)
    ]


@with_both_datasets
def test_variety_term_counts_match_unicode_tokens(spark, data_dir, sql):
    tidied = sql(cleaning_sql.TIDIED_REVIEWS)
    labels = set(tidied[list(LABEL_COLUMNS)].fillna("NA").to_numpy().ravel())
    stop_words = sql(words_sql.STOP_LISTS).query("list_name == 'long'")["word"]
    excluded_words = set(stop_words).union(
        *evaluate_expression(spark, make_unicode_splitter(spark), labels)
    )
    red_white_reviews = tidied.query("type in ('red', 'white')")[
        ["review_id", "variety"]
    ]
    tokens = to_pandas(words.unicode_review_tokens(spark, data_dir)).merge(
        red_white_reviews
    )
    expected = Counter(
        (variety, word)
        for variety, word in zip(tokens["variety"], tokens["word"])
        if word not in excluded_words and not regex.search(r"\p{Nd}", word)
    )
    actual = collect_sorted_rows(words.unicode_variety_term_counts(spark, data_dir))
    assert actual == sorted((*key, n) for key, n in expected.items()) != []
