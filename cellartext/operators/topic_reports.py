"""Summary reports on a topic model's beta (topic-term) and gamma (document-topic) tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.operators.exploration import find_most_divergent_terms
from cellartext.operators.ranking import top_k_overall, top_k_per_group


def top_terms(beta: DataFrame, n_terms: int = 10) -> DataFrame:
    """Return each topic's most probable terms. ``plot_key`` is unique across a chart's facets."""
    top_ranked = top_k_per_group(beta, "topic", [F.desc("beta")], n_terms)
    return top_ranked.withColumn("plot_key", F.concat_ws("___", "term", "topic"))


def term_spread(beta: DataFrame) -> DataFrame:
    """Return the common terms that best distinguish topics 1 and 2."""
    return find_most_divergent_terms(
        _pivot_two_topics(beta, "term", "beta"), "topic1", "topic2"
    )


def shared_terms(beta: DataFrame, n_pairs: int = 100) -> DataFrame:
    """Return the terms whose betas for topics 1 and 2 are both in the overall top ``n_pairs``.

    ``side`` names the stronger topic. "red" and "white" are only labels for topics 1 and 2.
    """
    shared = _pivot_two_topics(
        top_k_overall(beta, F.col("beta"), n_pairs), "term", "beta"
    ).dropna()
    return shared.withColumn(
        "side", F.when(_is_topic1_stronger(), "red").otherwise("white")
    )


def find_notable_terms(beta: DataFrame) -> DataFrame:
    """Return the terms that rank highest in or distinguish two topics, with a flag per reason."""
    reasons = ["top_in_1", "top_in_2", "in_spread"]
    top_ranked = top_terms(beta).select(
        "term", F.format_string("top_in_%d", "topic").alias("reason")
    )
    term_reasons = top_ranked.union(
        term_spread(beta).select("term", F.lit("in_spread"))
    )
    flags = (F.bool_or(F.col("reason") == reason).alias(reason) for reason in reasons)
    flagged = beta.join(term_reasons.groupBy("term").agg(*flags), "term")
    log_ratio = F.log2(F.col("topic2") / F.col("topic1")).alias("log_ratio")
    pivoted = _pivot_two_topics(flagged, ["term", *reasons], "beta")
    return pivoted.select("term", "topic1", "topic2", log_ratio, *reasons)


def dominant_topics(gamma: DataFrame) -> DataFrame:
    """Return each document's dominant ``topic`` and ``top_gamma``. Ties go to the lowest topic."""
    top_topic = F.max_by("topic", F.struct("gamma", -F.col("topic")))
    return gamma.groupBy("document").agg(
        top_topic.alias("topic"), F.max("gamma").alias("top_gamma")
    )


def assign_two_topic_labels(gamma: DataFrame) -> DataFrame:
    """Return each document's two gammas, stronger topic (``cluster``) and margin (``spread``)."""
    return _pivot_two_topics(gamma, "document", "gamma").withColumns(
        {
            "cluster": get_stronger_topic(),
            "spread": F.abs(F.col("topic1") - F.col("topic2")),
        }
    )


def get_stronger_topic() -> Column:
    """Return 1 if ``topic1`` exceeds ``topic2``, 2 if it doesn't, or null if either is null."""
    return F.when(_is_topic1_stronger(), 1).when(~_is_topic1_stronger(), 2)


def _is_topic1_stronger() -> Column:
    return F.col("topic1") > F.col("topic2")


def _pivot_two_topics(
    weights: DataFrame, keys: str | list[str], value_column: str
) -> DataFrame:
    """Pivot the rows of topics 1 and 2 into the columns ``topic1`` and ``topic2``."""
    columns = (
        F.max(F.when(F.col("topic") == n, F.col(value_column))).alias(f"topic{n}")
        for n in (1, 2)
    )
    return weights.groupBy(keys).agg(*columns)
