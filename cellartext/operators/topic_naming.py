"""Use an unsupervised topic model as a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellartext.operators.joins import lookup_join
from cellartext.operators.topics import group_betas_by_word


def label_topics(
    gamma: DataFrame, documents: DataFrame, label_column: str
) -> DataFrame:
    """Assign each ``topic`` the label whose documents contribute the most words to it.

    Ties go to the label that sorts first. ``documents`` holds each ``document``'s label and its
    word count ``n``.
    """
    by_label = gamma.join(documents, "document").groupBy("topic", label_column)
    word_counts = by_label.agg(F.sum(F.col("gamma") * F.col("n")).alias("n_words"))
    top_label = F.min(F.struct(-F.col("n_words"), label_column))[label_column]
    return word_counts.groupBy("topic").agg(top_label.alias(label_column))


def assign_most_likely_topics(
    bags_of_words: DataFrame, beta: DataFrame, k: int
) -> DataFrame:
    """Replace each distinct row's ``words`` with their maximum-likelihood ``topic``.

    ``score`` is the log-likelihood of the ``n_known`` in-vocabulary words. Ties go to the lowest
    topic number. ``topic`` and ``score`` are null if no word is in the vocabulary.
    """
    keys = [column for column in bags_of_words.columns if column != "words"]
    words = bags_of_words.select(*keys, F.explode_outer("words").alias("word"))
    scores = F.array(*(F.sum(F.log(F.col("betas")[topic])) for topic in range(k)))
    by_row = lookup_join(words, group_betas_by_word(beta), "word").groupBy(*keys)
    return by_row.agg(
        F.count("betas").alias("n_known"),
        F.array_position(scores, F.array_max(scores)).cast("int").alias("topic"),
        F.array_max(scores).alias("score"),
    )
