"""Jobs that compute TF-IDF weights and document similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.functions.text import tokens
from cellartext.jobs import job
from cellartext.operators import maps, words
from cellartext.operators.cosine_join import find_similarity_classes
from cellartext.operators.distances import DistanceMatrix, cosine_distances
from cellartext.operators.joins import lookup_join
from cellartext.operators.matrix import TermMatrix
from cellartext.operators.neighbours import nearest_neighbours
from cellartext.operators.ranking import top_k_per_group_with_tolerance
from cellartext.operators.storing import materialize
from cellartext.operators.weighting import (
    TermFrequencies,
    compute_tfidf_from_bags,
    compute_tfidf_from_counts,
)
from cellartext.plans.corpus import (
    BUCKET_SIZE,
    CONTENT_LEMMAS_CONFIG,
    CONTENT_WORDS_CONFIG,
    Corpus,
)
from cellartext.plans.words import pseudo_document_counts, variety_term_counts


def compute_review_tfidf(corpus: Corpus) -> TermMatrix:
    """Compute the pruned TF-IDF matrix with one document per review."""
    return compute_tfidf_from_bags(corpus.review_bags())


def compute_variety_distances(spark: SparkSession, data_dir: str) -> DistanceMatrix:
    """Compute the cosine distance matrix of all red and white varieties."""
    return cosine_distances(
        compute_tfidf_from_counts(variety_term_counts(spark, data_dir))
    )


@job
def variety_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights per red or white variety, pruning very sparse terms."""
    weights = TermFrequencies.of(variety_term_counts(spark, data_dir)).tf_idf()
    return weights.select("document", "word", "tf", "idf", "weight")


@job
def review_tfidf_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights per review, pruning terms with a low document frequency."""
    counts = Corpus.from_raw(spark, data_dir, CONTENT_LEMMAS_CONFIG).review_counts()
    weights = TermFrequencies.of_short_documents(counts).tf_idf()
    return weights.select(F.col("document").alias("review_id"), "word", "df", "weight")


@job
def distinctive_winery_words(
    spark: SparkSession, data_dir: str, n_words: int = 10
) -> DataFrame:
    """Return each winery's top words by TF-IDF, excluding words in the review's own title."""
    corpus = Corpus.from_raw(spark, data_dir, CONTENT_WORDS_CONFIG).where(
        F.col("winery").isNotNull()
    )
    winery_words = corpus.words(
        F.col("winery").alias("document"), tokens("title").alias("title_words")
    )
    non_title_words = winery_words.where(
        ~F.array_contains("title_words", F.col("word")).eqNullSafe(True)
    )
    counts = words.count_by(non_title_words, "document", "word")
    weights = TermFrequencies.of(counts).tf_idf()
    top_words = top_k_per_group_with_tolerance(
        weights, "document", F.col("weight"), n_words, tolerance=1e-12
    )
    return top_words.select(
        F.col("document").alias("winery"), "word", "weight", "place"
    )


@job
def variety_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cosine distances between the TF-IDF vectors of red and white varieties."""
    return compute_variety_distances(spark, data_dir).pairs()


@job
def pseudo_document_distances(
    spark: SparkSession, data_dir: str, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Compute pairwise cosine distances between the variety study's pseudo-documents."""
    counts = pseudo_document_counts(spark, data_dir, bucket_size)
    return cosine_distances(compute_tfidf_from_counts(counts)).pairs()


@job
def nearest_varieties(
    spark: SparkSession, data_dir: str, n_neighbours: int = 5
) -> DataFrame:
    """Find each variety's nearest neighbours by cosine distance and flag those of the same type."""
    corpus = Corpus.from_raw(spark, data_dir, CONTENT_WORDS_CONFIG)
    distances = cosine_distances(compute_tfidf_from_counts(corpus.variety_counts()))
    document_types = materialize(
        distances.documents.frame.join(corpus.variety_types(), "document")
    )
    neighbour_types = document_types.renamed(
        index="other", document="neighbour", type="its_type"
    )
    nearest = lookup_join(
        distances.nearest(n_neighbours, decimals=9), document_types, "index"
    )
    same_type = (F.col("type") == F.col("its_type")).alias("same_type")
    return lookup_join(nearest, neighbour_types, "other").select(
        "document", "place", "neighbour", "distance", same_type
    )


@job
def approx_nearest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each review's approximate nearest neighbour without an all-pairs comparison."""
    nearest = nearest_neighbours(
        compute_review_tfidf(Corpus.from_raw(spark, data_dir, CONTENT_LEMMAS_CONFIG))
    )
    return nearest.withColumnsRenamed(
        {"document": "review_id", "neighbour": "neighbour_id"}
    )


@job
def similar_review_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each review's degree and connected component in the similarity graph.

    Two reviews are linked when their cosine similarity is at least ``threshold``.
    """
    weights = compute_review_tfidf(
        Corpus.from_raw(spark, data_dir, CONTENT_LEMMAS_CONFIG)
    )
    return find_similarity_classes(weights, threshold).withColumnRenamed(
        "document", "review_id"
    )


@job
def variety_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the red and white varieties in 2D with classical multidimensional scaling (MDS)."""
    return maps.compute_classical_mds(compute_variety_distances(spark, data_dir))


@job
def review_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each review's TF-IDF vector to 2D with PCA, avoiding a full distance matrix."""
    weights = compute_review_tfidf(
        Corpus.from_raw(spark, data_dir, CONTENT_LEMMAS_CONFIG)
    )
    return maps.compute_pca(weights).withColumnRenamed("document", "review_id")
