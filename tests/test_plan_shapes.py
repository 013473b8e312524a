"""Tests for the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from cellartext.operators.tidy import tidy
from cellartext.operators.weighting import TermFrequencies
from cellartext.plans import similarity, words
from cellartext.plans.cleaning import load_rules
from cellartext.plans.corpus import CONTENT_LEMMAS_CONFIG, Corpus
from cellartext.sources import inputs
from tests.support import recorded_plans


@pytest.fixture
def plan_of(capsys, monkeypatch):
    """Return a function that checks a DataFrame's plan for unscalable operators and returns it.

    Repartitioning of small inputs is disabled so that the plan matches that of a large table.
    """
    monkeypatch.setattr(inputs, "SMALLEST_SPLIT_BYTES", 0)

    def explain(df):
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("NestedLoop|Cartesian|EvalPython|SinglePartition", plan)
        return plan

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_tidy_does_not_shuffle_reviews(spark, odd_dir, plan_of):
    tidied = tidy(
        inputs.read_input(spark, odd_dir, "wine_reviews"), load_rules(spark, odd_dir)
    )
    assert count_shuffles(plan_of(tidied)) == 0


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (words.variety_term_counts, "description:string,variety:string"),
        (words.bigram_graph_edges, "description:string,variety:string"),
        (
            words.review_term_counts,
            "review_id:bigint,description:string,variety:string",
        ),
        (
            words.review_bigram_counts,
            "review_id:bigint,description:string,variety:string",
        ),
    ],
)
def test_counting_prunes_columns_tokenizes_once_and_shuffles_once(
    spark, odd_dir, plan_of, job, columns
):
    plan = plan_of(job(spark, odd_dir))
    assert f"ReadSchema: struct<{columns}>" in plan
    assert plan.count("regexp_extract_all") == count_shuffles(plan) == 1


def test_frequent_bigrams_shuffle_only_sketches_with_two_level_merge(
    spark, odd_dir, plan_of
):
    plan = plan_of(words.approx_frequent_bigrams(spark, odd_dir))
    assert "ReadSchema: struct<description:string,variety:string>" in plan
    assert plan.count("regexp_extract_all") == 1
    first_exchange, second_exchange = re.findall(r"\) Exchange\nInput.*", plan)
    assert (
        "merger" in first_exchange and "bigram" not in first_exchange + second_exchange
    )


@pytest.mark.parametrize(
    "job", [words.top_words_per_variety, similarity.distinctive_winery_words]
)
def test_top_words_apply_partial_group_limit_before_shuffle(
    spark, odd_dir, plan_of, job
):
    assert re.search(r"rank\(.*\), 1[01], Partial", plan_of(job(spark, odd_dir)))


@pytest.mark.parametrize(
    "count",
    [
        Corpus.bucket_counts,
        Corpus.review_bags,
        lambda corpus: TermFrequencies.of_short_documents(
            corpus.review_counts()
        ).tf_idf(),
    ],
    ids=["buckets", "bags", "weights"],
)
def test_reviews_are_shuffled_only_once_across_checkpoints(
    spark, odd_dir, plan_of, count
):
    corpus = Corpus.from_raw(spark, odd_dir, CONTENT_LEMMAS_CONFIG)
    with recorded_plans(spark) as plans:
        count(corpus).collect()
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", "".join(plans))
    assert sum("description" in columns for columns in exchange_inputs) == 1
    assert not any(
        re.search(r"\b(words|buf|tf)#", columns) for columns in exchange_inputs
    )
