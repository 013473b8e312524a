"""Word count jobs: document-term tables, frequent words and bigram graphs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.functions.unicode_words import unicode_words
from cellartext.jobs import job
from cellartext.operators import exploration, sketches, words
from cellartext.operators.buckets import assign_buckets
from cellartext.operators.matrix import build_count_matrix, compute_document_frequencies
from cellartext.operators.ranking import top_k_overall, top_k_per_group
from cellartext.operators.storing import checkpoint
from cellartext.operators.tidy import repair_columns
from cellartext.plans.cleaning import load_typed_reviews
from cellartext.plans.corpus import (
    BUCKET_SIZE,
    CONTENT_LEMMAS_CONFIG,
    CONTENT_WORDS_CONFIG,
    PLAIN_WORDS_CONFIG,
    STUDIED_VARIETIES,
    Corpus,
    is_red_or_white,
    is_studied_variety,
)
from cellartext.sources.inputs import read_input, read_reviews
from cellartext.sources.tables import Outputs


@job
def stop_word_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the short and long stop lists from standard and domain-specific stop words."""
    return words.describe_stop_lists(read_input(spark, data_dir, "stop_words"))


@job
def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each description into lowercase words, preserving their order."""
    reviews = repair_columns(read_reviews(spark, data_dir), ["description"])
    return words.explode_words(reviews, "review_id")


@job
def unicode_review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each description on Unicode word boundaries, including scripts without spaces."""
    reviews = repair_columns(read_reviews(spark, data_dir), ["description"])
    return reviews.select("review_id", F.inline(unicode_words(spark, "description")))


@job
def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's words, excluding stop words and numbers."""
    return Corpus.untyped(spark, data_dir).words("review_id")


@job
def descriptor_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the words of variety, type and place labels, which models must not see."""
    return words.label_words(load_typed_reviews(spark, data_dir))


@job
def variety_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count content words per red or white variety, as input to the red-versus-white models."""
    return Corpus.from_raw(spark, data_dir, CONTENT_WORDS_CONFIG).variety_counts()


@job
def unicode_variety_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count content words per red or white variety, tokenizing on Unicode word boundaries.

    This counts Chinese, Japanese and Thai reviews by word rather than by whole sentence.
    """
    token_config = replace(CONTENT_WORDS_CONFIG, unicode_boundaries=True)
    return Corpus.from_raw(spark, data_dir, token_config).variety_counts()


@job
def variety_stem_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word stems per red or white variety, so that inflected forms count together."""
    counts = checkpoint(variety_term_counts(spark, data_dir))
    return words.aggregate_by_stem(counts).withColumnRenamed("word", "stem")


@job
def province_lemma_counts(
    spark: SparkSession, data_dir: str, by: str = "province"
) -> DataFrame:
    """Count lemmatised content words grouped by the ``by`` column (province by default)."""
    return Corpus.from_raw(spark, data_dir, CONTENT_LEMMAS_CONFIG).counts_by(by)


@job
def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lemmatised content words per review."""
    counts = Corpus.from_raw(spark, data_dir, CONTENT_LEMMAS_CONFIG).review_counts()
    return counts.withColumnRenamed("document", "review_id")


@job
def review_buckets(
    spark: SparkSession, data_dir: str, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Assign the reviews of the four studied varieties to consecutive buckets."""
    corpus = Corpus.from_raw(spark, data_dir, CONTENT_WORDS_CONFIG).where(
        is_studied_variety()
    )
    return assign_buckets(corpus.reviews_with_words("variety"), "variety", bucket_size)


@job
def pseudo_document_counts(
    spark: SparkSession, data_dir: str, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Count lemmatised content words per bucket of reviews, as input to the variety study."""
    return Corpus.from_raw(spark, data_dir, CONTENT_LEMMAS_CONFIG).bucket_counts(
        bucket_size
    )


@job
def document_term_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each review's word counts to a sparse vector and write the indexed vocabulary."""
    matrix = build_count_matrix(
        Corpus.from_raw(spark, data_dir, CONTENT_LEMMAS_CONFIG).review_counts()
    )
    vocabulary = matrix.vocabulary.frame.select(
        "word", F.col("term").cast("int").alias("index")
    )
    Outputs(spark, output_dir).write("vocabulary", vocabulary)
    return matrix.vectors().select(
        F.col("document").alias("review_id"),
        F.lit(matrix.n_terms).cast("bigint").alias("vocabulary_size"),
        F.size("indices").cast("bigint").alias("n_terms"),
        F.aggregate("values", F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "n_words"
        ),
        "indices",
        F.col("values").alias("counts"),
    )


@job
def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each content word's document frequency across the red and white varieties."""
    return compute_document_frequencies(variety_term_counts(spark, data_dir))


@job
def word_cloud_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 40 most frequent words per wine type (red and white), for word clouds."""
    return exploration.cloud_words(
        _load_red_and_white_corpus(spark, data_dir).words("type")
    )


@job
def top_words_of_varieties(
    spark: SparkSession,
    data_dir: str,
    varieties: Sequence[str] = STUDIED_VARIETIES,
    n_words: int = 10,
) -> DataFrame:
    """Find the most frequent words across the given varieties combined, including ties."""
    corpus = Corpus.untyped(spark, data_dir).where(F.col("variety").isin(*varieties))
    counts = checkpoint(words.count_by(corpus.words(), "word"))
    return top_k_overall(counts, F.col("n"), n_words)


@job
def top_words_per_variety(
    spark: SparkSession, data_dir: str, n_words: int = 10
) -> DataFrame:
    """Find the most frequent content words per red or white variety, including ties."""
    return top_k_per_group(
        variety_term_counts(spark, data_dir), "document", [F.desc("n")], n_words
    )


@job
def red_white_word_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the common words that best distinguish red from white, as a topic model baseline."""
    corpus = Corpus.from_raw(spark, data_dir, CONTENT_WORDS_CONFIG).where(
        is_red_or_white()
    )
    return exploration.find_discriminative_words(corpus.words("type"))


@job
def review_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams per red or white review."""
    return (
        _load_red_and_white_corpus(spark, data_dir)
        .review_pair_counts()
        .toDF("review_id", "bigram", "n")
    )


@job
def bigram_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed graphs of frequent bigrams, one for red and one for white."""
    return exploration.pair_graph(
        _load_red_and_white_corpus(spark, data_dir).pairs("type")
    )


@job
def bigram_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the bigram graphs with their degrees and connected component."""
    return exploration.build_graph_nodes(bigram_graph_edges(spark, data_dir))


@job
def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per variety, to size count tables in advance."""
    corpus = Corpus.untyped(spark, data_dir).where(F.col("variety").isNotNull())
    return sketches.estimate_vocabulary_sizes(corpus.words("variety"), "variety")


@job
def approx_frequent_bigrams(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the heavy-hitter bigrams in red and white reviews without counting every bigram."""
    bigrams = _load_red_and_white_corpus(spark, data_dir).pairs("type")
    return sketches.find_frequent_items(bigrams, "type", "bigram", one_in)


def _load_red_and_white_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    return Corpus.from_raw(spark, data_dir, PLAIN_WORDS_CONFIG).where(is_red_or_white())
