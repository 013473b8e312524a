"""Jobs that produce ground-truth labels for model evaluation and samples for experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.jobs import job
from cellartext.operators.agreement import count_types
from cellartext.operators.sampling import sample_stratified
from cellartext.plans.cleaning import load_typed_reviews
from cellartext.plans.corpus import (
    UNLABELLED_WORDS_CONFIG,
    Corpus,
    is_red_or_white,
    is_studied_variety,
)

SAMPLE_ONE_IN = {"red": 60, "white": 30}


@job
def variety_province_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (variety, province) pairs for the four studied varieties."""
    studied_reviews = load_typed_reviews(spark, data_dir).where(is_studied_variety())
    return studied_reviews.select("variety", "province").distinct()


@job
def red_white_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the true labels of all red-like and white-like reviews, such as "fortified red"."""
    reviews = load_typed_reviews(spark, data_dir)
    has_red_or_white_type = F.col("type").contains("red") | F.col("type").contains(
        "white"
    )
    return reviews.where(has_red_or_white_type).select("review_id", "variety", "type")


@job
def province_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate provinces against wine types to show how well province predicts type."""
    reviews = load_typed_reviews(spark, data_dir)
    return count_types(reviews.dropna(subset=["province", "type"]), "province")


@job
def sample_reviews_by_type(
    spark: SparkSession, data_dir: str, seed: int = 2020
) -> DataFrame:
    """Sample 1 in 60 red and 1 in 30 white reviews with content words, for quick experiments."""
    corpus = Corpus.from_raw(spark, data_dir, UNLABELLED_WORDS_CONFIG).where(
        is_red_or_white()
    )
    eligible = corpus.reviews_with_words("type")
    return sample_stratified(eligible, "type", SAMPLE_ONE_IN, "review_id", seed)
