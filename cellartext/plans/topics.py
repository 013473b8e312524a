"""Jobs that fit a topic model and report on it.

Each job persists its model tables and builds its report from them, so the two stay consistent.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.jobs import job
from cellartext.operators import topic_reports
from cellartext.operators.agreement import purity
from cellartext.operators.joins import lookup_join
from cellartext.operators.storing import Stored, materialize
from cellartext.operators.topics import TopicModel, fit_topics, compute_perplexities
from cellartext.operators.words import aggregate_by_stem
from cellartext.plans.corpus import (
    BUCKET_SIZE,
    CONTENT_LEMMAS_CONFIG,
    CONTENT_WORDS_CONFIG,
    STUDIED_VARIETIES,
    Corpus,
    extract_bucket_variety,
)
from cellartext.plans.words import pseudo_document_counts, variety_term_counts
from cellartext.session import run_concurrently
from cellartext.sources.tables import Outputs

N_TOPICS = len(STUDIED_VARIETIES)


def fit_and_write(
    counts: DataFrame | Stored, k: int, outputs: Outputs, prefix: str = ""
) -> TopicModel:
    """Fit ``k`` topics and write the tables ``<prefix>beta`` and ``<prefix>gamma``."""
    model = fit_topics(counts, k)
    tables = {f"{prefix}beta": model.beta, f"{prefix}gamma": model.gamma}
    return TopicModel(*outputs.write_all(**tables))


def fit_word_and_stem_models(counts: Stored, outputs: Outputs) -> dict[str, TopicModel]:
    """Fit two-topic models on materialized term counts, keyed by "words" and "stems"."""

    def fit_model(name: str) -> TopicModel:
        term_counts = aggregate_by_stem(counts.frame) if name == "stems" else counts
        return fit_and_write(term_counts, 2, outputs, f"{name}_")

    names = ("words", "stems")
    return dict(
        zip(
            names,
            run_concurrently(
                outputs.spark, *(partial(fit_model, name) for name in names)
            ),
        )
    )


@job
def topic_term_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bucket_size: int = BUCKET_SIZE,
    k: int = N_TOPICS,
) -> DataFrame:
    """Fit the variety study's topic model and return the topic-word probabilities (beta)."""
    return _fit_variety_topics(spark, data_dir, output_dir, bucket_size, k).beta


@job
def document_topic_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bucket_size: int = BUCKET_SIZE,
    k: int = N_TOPICS,
) -> DataFrame:
    """Return the topic distribution (gamma) of each pseudo-document in the variety study."""
    return _fit_variety_topics(spark, data_dir, output_dir, bucket_size, k).gamma


@job
def topic_top_terms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bucket_size: int = BUCKET_SIZE,
    k: int = N_TOPICS,
) -> DataFrame:
    """Return the ten most probable words of each topic in the variety study."""
    model = _fit_variety_topics(spark, data_dir, output_dir, bucket_size, k)
    return topic_reports.top_terms(model.beta)


@job
def dominant_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bucket_size: int = BUCKET_SIZE,
    k: int = N_TOPICS,
) -> DataFrame:
    """Label each pseudo-document in the variety study with its dominant topic."""
    return _get_dominant_topics_by_variety(
        _fit_variety_topics(spark, data_dir, output_dir, bucket_size, k)
    )


@job
def topic_settings_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bucket_sizes: Sequence[int] = (100, BUCKET_SIZE),
    topic_numbers: Sequence[int] = (2, N_TOPICS, 8),
) -> DataFrame:
    """Run a grid search over bucket sizes and topic counts, reporting perplexity and purity.

    ``perplexity`` is measured on the training documents, and ``baseline`` is the perplexity of a
    unigram model. ``purity`` is the fraction of documents whose variety is the majority variety of
    their dominant topic. Each configuration writes ``beta``, ``gamma``, ``top_terms`` and
    ``dominant_topics`` to its own directory, such as ``topic_settings/bucket100_k2``.
    """
    corpus = Corpus.from_raw(spark, data_dir, CONTENT_LEMMAS_CONFIG)
    outputs = Outputs(spark, output_dir).within("topic_settings")

    def evaluate_config(counts: Stored, size: int, k: int) -> DataFrame:
        reports = outputs.within(f"bucket{size}_k{k}")
        model = fit_and_write(counts, k, reports)
        _, dominant = reports.write_all(
            top_terms=topic_reports.top_terms(model.beta),
            dominant_topics=_get_dominant_topics_by_variety(model),
        )
        metrics = compute_perplexities(counts.frame, model).unionByName(
            purity(dominant, "topic", "variety"), allowMissingColumns=True
        )
        return metrics.withColumns({"bucket_size": F.lit(size), "k": F.lit(k)})

    def evaluate_bucket_size(size: int) -> list[DataFrame]:
        counts = materialize(corpus.bucket_counts(size))
        return run_concurrently(
            spark,
            *(partial(evaluate_config, counts, size, k) for k in set(topic_numbers)),
        )

    metrics_by_size = run_concurrently(
        spark, *(partial(evaluate_bucket_size, size) for size in set(bucket_sizes))
    )
    metric_columns = ("n_documents", "n_words", "baseline", "perplexity", "purity")
    by_config = reduce(DataFrame.unionByName, chain(*metrics_by_size)).groupBy(
        "bucket_size", "k"
    )
    return by_config.agg(*(F.max(name).alias(name) for name in metric_columns)).where(
        "n_documents > 0"
    )


@job
def topic_term_spread(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the most discriminative words and stems in two-topic models of red/white varieties."""
    return _report_word_and_stem_models(
        spark, data_dir, output_dir, topic_reports.term_spread
    )


@job
def shared_topic_terms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the words and stems that rank high in both topics, and which topic each favours."""
    return _report_word_and_stem_models(
        spark, data_dir, output_dir, topic_reports.shared_terms
    )


@job
def two_topic_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each red or white variety with its dominant topic of two, and report the confidence."""
    corpus = Corpus.from_raw(spark, data_dir, CONTENT_WORDS_CONFIG)
    model = fit_and_write(corpus.variety_counts(), 2, Outputs(spark, output_dir))
    labels = topic_reports.assign_two_topic_labels(model.gamma)
    labels_with_type = lookup_join(
        labels, corpus.classes.renamed(variety="document"), "document"
    )
    return labels_with_type.select("document", "type", *labels.columns[1:])


def _fit_variety_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None, bucket_size: int, k: int
) -> TopicModel:
    counts = pseudo_document_counts(spark, data_dir, bucket_size)
    return fit_and_write(counts, k, Outputs(spark, output_dir))


def _get_dominant_topics_by_variety(model: TopicModel) -> DataFrame:
    dominant = topic_reports.dominant_topics(model.gamma)
    return dominant.select(
        "document", extract_bucket_variety().alias("variety"), "topic", "top_gamma"
    )


def _report_word_and_stem_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    build_report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    counts = materialize(variety_term_counts(spark, data_dir))
    models = fit_word_and_stem_models(counts, Outputs(spark, output_dir))
    reports = (
        build_report(m.beta).select(F.lit(name).alias("model"), "*")
        for name, m in models.items()
    )
    return reduce(DataFrame.unionByName, reports)
