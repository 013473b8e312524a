"""Red-versus-white studies that test whether review text alone predicts a wine's colour.

Each full study reads the tidied table from its output directory, creating it first if it is
missing, and writes its own tables to a subdirectory. The true type is never a model input.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.jobs import job
from cellartext.operators import agreement, exploration, topic_reports
from cellartext.operators.distances import cosine_distances
from cellartext.operators.kmeans import kmeans
from cellartext.operators.maps import compute_classical_mds
from cellartext.operators.matrix import compute_document_frequencies
from cellartext.operators.storing import Stored, materialize
from cellartext.operators.topics import fit_topics
from cellartext.operators.weighting import TermFrequencies, compute_tfidf_from_counts
from cellartext.operators.words import count_by
from cellartext.plans.corpus import (
    CONTENT_WORDS_CONFIG,
    PLAIN_WORDS_CONFIG,
    UNLABELLED_WORDS_CONFIG,
    Corpus,
    is_red_or_white,
)
from cellartext.plans.topics import fit_and_write, fit_word_and_stem_models
from cellartext.session import run_concurrently
from cellartext.sources.tables import Outputs

log = logging.getLogger(__name__)

MODELS = ("kmeans", "lda")


@job
def red_white_model_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit word and stem topic models, cluster and embed the varieties, and compare with the type.

    Writes ``document_frequency``, ``kmeans_by_type``, ``lda_by_type`` and the returned ``labels``.
    Also writes ``beta``, ``gamma``, ``top_terms``, ``term_spread`` and ``shared_terms`` under each
    of the prefixes ``words_`` and ``stems_``.
    """
    outputs = Outputs(spark, output_dir)
    reports = outputs.within("red_white_model_study")
    corpus = Corpus.from_tidied_table(data_dir, outputs, CONTENT_WORDS_CONFIG)
    counts = materialize(corpus.variety_counts())

    def run_topic_models() -> DataFrame:
        models = fit_word_and_stem_models(counts, reports)
        reports.write_all(
            document_frequency=compute_document_frequencies(counts.frame),
            **_build_term_reports(models["words"].beta, "words_"),
            **_build_term_reports(models["stems"].beta, "stems_"),
        )
        return models["words"].gamma

    clusters, gamma = run_concurrently(
        spark, partial(_cluster_and_map, counts, 2), run_topic_models
    )
    columns = ("document", "type", *MODELS, "spread", "x", "y")
    labels = reports.write(
        "labels", _build_label_table(corpus, clusters, gamma).select(*columns)
    )
    reports.write_all(
        **{f"{model}_by_type": _by_type(labels, [model]) for model in MODELS}
    )
    return labels


@job
def red_white_exploration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report frequent words and bigrams, then cross-tabulate two topics and five clusters by type.

    Writes ``cloud_words``, ``pair_graph``, ``beta``, ``gamma``, ``top_terms``, ``term_spread``,
    ``shared_terms`` and ``labels``.
    """
    outputs = Outputs(spark, output_dir)
    reports = outputs.within("red_white_exploration")
    corpus = Corpus.from_tidied_table(data_dir, outputs, UNLABELLED_WORDS_CONFIG)
    counts = materialize(corpus.variety_counts())

    def write_frequency_reports() -> None:
        plain_corpus = Corpus.from_tidied_table(
            data_dir, outputs, PLAIN_WORDS_CONFIG
        ).where(is_red_or_white())
        reports.write_all(
            cloud_words=exploration.cloud_words(plain_corpus.words("type")),
            pair_graph=exploration.pair_graph(plain_corpus.pairs("type")),
        )

    def run_topic_model() -> DataFrame:
        model = fit_and_write(counts, 2, reports)
        reports.write_all(**_build_term_reports(model.beta))
        return model.gamma

    clusters, gamma, _ = run_concurrently(
        spark,
        partial(_cluster_and_map, counts, 5),
        run_topic_model,
        write_frequency_reports,
    )
    labels = reports.write("labels", _build_label_table(corpus, clusters, gamma))
    return agreement.confusion_counts(labels, MODELS, "type")


@job
def red_white_kmeans_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run k-means (k=3) and MDS on the varieties and compare the clusters with the true type.

    Writes ``map``, ``cluster_by_type`` and the returned ``labels``.
    """
    outputs = Outputs(spark, output_dir)
    reports = outputs.within("red_white_kmeans_study")
    corpus = Corpus.from_tidied_table(data_dir, outputs, UNLABELLED_WORDS_CONFIG)
    frequencies = TermFrequencies.of(corpus.variety_counts())
    tfidf, k = frequencies.tf_idf_matrix(), 3
    clusters, n_words, _ = run_concurrently(
        spark,
        lambda: kmeans(tfidf, k),
        frequencies.cells.select("word").distinct().count,
        lambda: reports.write("map", compute_classical_mds(cosine_distances(tfidf), k)),
    )
    log.info(
        "%d documents, %d words, %d cells",
        frequencies.n_documents,
        n_words,
        frequencies.n_cells,
    )
    true_type = F.when(F.col("type") == "red", 2).otherwise(1)
    types = corpus.variety_types().withColumn("true_type", true_type)
    labels = reports.write("labels", types.join(clusters, "document"))
    reports.write("cluster_by_type", count_by(labels, "cluster", "type", "true_type"))
    return labels


@job
def bigram_topic_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit two topics to per-review bigram counts and report the top and most distinctive bigrams.

    Writes ``beta`` and ``gamma``.
    """
    outputs = Outputs(spark, output_dir)
    reports = outputs.within("bigram_topic_study")
    corpus = Corpus.from_tidied_table(data_dir, outputs, PLAIN_WORDS_CONFIG).where(
        is_red_or_white()
    )
    return topic_reports.find_notable_terms(
        fit_and_write(corpus.review_pair_counts(), 2, reports).beta
    )


@job
def cluster_type_agreement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure how well two clusters and two topics separate red from white. Writes ``labels``."""
    corpus = Corpus.from_raw(spark, data_dir, CONTENT_WORDS_CONFIG)
    counts = materialize(corpus.variety_counts())
    clusters, model = run_concurrently(
        spark,
        lambda: kmeans(compute_tfidf_from_counts(counts), 2),
        lambda: fit_topics(counts, 2),
    )
    labels = Outputs(spark, output_dir).write(
        "labels", _build_label_table(corpus, clusters, model.gamma)
    )
    return _by_type(labels, MODELS)


def _cluster_and_map(counts: Stored, k: int) -> DataFrame:
    """Return each document's k-means ``cluster`` and its MDS coordinates ``x`` and ``y``."""
    tfidf = compute_tfidf_from_counts(counts)
    clusters, coordinates = run_concurrently(
        counts.frame.sparkSession,
        lambda: kmeans(tfidf, k),
        lambda: compute_classical_mds(cosine_distances(tfidf)),
    )
    return clusters.join(coordinates, "document")


def _build_label_table(
    corpus: Corpus, clusters: DataFrame, gamma: DataFrame
) -> DataFrame:
    """Join each variety's true ``type`` with its ``kmeans`` and ``lda`` labels."""
    kmeans_labels = clusters.withColumnRenamed("cluster", "kmeans")
    lda_labels = topic_reports.assign_two_topic_labels(gamma).withColumnRenamed(
        "cluster", "lda"
    )
    labels = corpus.variety_types().join(kmeans_labels, "document")
    return labels.join(lda_labels.select("document", "lda", "spread"), "document")


def _build_term_reports(beta: DataFrame, prefix: str = "") -> dict[str, DataFrame]:
    return {
        f"{prefix}top_terms": topic_reports.top_terms(beta),
        f"{prefix}term_spread": topic_reports.term_spread(beta),
        f"{prefix}shared_terms": topic_reports.shared_terms(beta),
    }


def _by_type(labels: DataFrame, models: Sequence[str]) -> DataFrame:
    stacked = agreement.stack_models(labels, models, "type")
    return agreement.count_types(stacked, "model", "cluster").drop("n_other")
