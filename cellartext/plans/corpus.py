"""The tokenized review corpus and the term count tables shared by the mining jobs."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.functions.text import Splitter, tokens
from cellartext.functions.unicode_words import make_unicode_splitter
from cellartext.operators.buckets import assign_buckets
from cellartext.operators.joins import lookup_join, repartition_by_size
from cellartext.operators.storing import Stored, checkpoint, materialize
from cellartext.operators.tidy import repair_columns, build_variety_classes
from cellartext.operators.type_lists import COLOURS
from cellartext.operators.words import (
    count_bag_words,
    count_by,
    drop_words,
    label_words,
    lemmatise,
    explode_bigrams,
    explode_words,
    stop_list,
    get_type_label_words,
)
from cellartext.plans.cleaning import ensure_tidied, load_rules, get_tidied_table
from cellartext.session import run_concurrently
from cellartext.sources.files import StoragePath
from cellartext.sources.inputs import (
    resolve_input_path,
    read_input,
    repartition_if_small,
)
from cellartext.sources.tables import Outputs

# The variety study groups the reviews of these red grapes into documents of BUCKET_SIZE reviews.
STUDIED_VARIETIES = ("Pinot Noir", "Cabernet Sauvignon", "Syrah", "Merlot")
BUCKET_SIZE = 1000
# Target on-disk bytes of reviews per word count task. A task needs about 50x this much memory.
COUNTED_BYTES = 4 * 2**20
# Approximate cap on uncompressed text bytes per task, regardless of the compression ratio.
COUNTED_TEXT_BYTES = 6 * 2**20


@dataclass(frozen=True)
class TokenConfig:
    """Tokenization, filtering and normalization settings. Words with a digit are always dropped.

    ``hide_labels`` drops every word found in any review's variety, type or location to prevent
    label leakage. Lemmatisation runs after filtering, and the lemmas aren't filtered again.
    ``unicode_boundaries`` tokenizes text and labels with Unicode word boundary rules and
    dictionaries instead of a regex, which is required for scripts written without spaces.
    """

    stop_list: str
    hide_labels: bool = False
    lemmatise: bool = False
    unicode_boundaries: bool = False


PLAIN_WORDS_CONFIG = TokenConfig("short")
UNLABELLED_WORDS_CONFIG = TokenConfig("short", hide_labels=True)
CONTENT_WORDS_CONFIG = TokenConfig("long", hide_labels=True)
CONTENT_LEMMAS_CONFIG = TokenConfig("long", hide_labels=True, lemmatise=True)


def is_red_or_white() -> Column:
    """Return a predicate for tidied reviews whose type is exactly red or white."""
    return F.col("type").isin(*COLOURS)


def is_studied_variety() -> Column:
    """Return a predicate for tidied reviews included in the variety study."""
    return (F.col("type") == "red") & F.col("variety").isin(*STUDIED_VARIETIES)


def extract_bucket_variety() -> Column:
    """Extract the variety from a bucket's ``document`` name. No studied variety ends in a digit."""
    return F.regexp_replace("document", "[0-9]+$", "")


@dataclass(frozen=True)
class Corpus:
    """Reviews with repaired text, plus the excluded words and lemmas for a :class:`TokenConfig`.

    ``classes`` maps each variety to its type, and is set if the reviews got their type from it.
    """

    reviews: DataFrame
    excluded: Stored
    lemmas: Stored | None
    stored_bytes: int
    classes: Stored | None = None
    splitter: Splitter = tokens

    @classmethod
    def untyped(
        cls,
        spark: SparkSession,
        data_dir: str,
        wording: TokenConfig = PLAIN_WORDS_CONFIG,
    ) -> "Corpus":
        """Build a corpus from raw reviews, repairing text on read, for jobs that need no type."""
        reviews = repair_columns(read_input(spark, data_dir, "wine_reviews"))
        return cls._of(
            reviews,
            resolve_input_path(spark, data_dir, "wine_reviews"),
            data_dir,
            wording,
        )

    @classmethod
    def from_raw(
        cls, spark: SparkSession, data_dir: str, wording: TokenConfig
    ) -> "Corpus":
        """Build a corpus from raw reviews, repairing text and adding the wine type on read.

        Only the type labels depend on classification, so the other lists are built concurrently.
        """

        def classify() -> Stored:
            reviews = read_input(spark, data_dir, "wine_reviews")
            return build_variety_classes(reviews, load_rules(spark, data_dir))

        classes, corpus = run_concurrently(
            spark, classify, lambda: cls.untyped(spark, data_dir, wording)
        )
        if wording.hide_labels:
            type_words = materialize(
                get_type_label_words(classes.frame, corpus.splitter)
            )
            corpus = replace(corpus, excluded=corpus.excluded.union(type_words))
        typed_reviews = lookup_join(corpus.reviews, classes, "variety")
        return replace(corpus, reviews=typed_reviews, classes=classes)

    @classmethod
    def from_tidied_table(
        cls, data_dir: str, outputs: Outputs, wording: TokenConfig
    ) -> "Corpus":
        """Build a corpus from the tidied table in ``outputs``, creating the table if missing."""
        tidied = ensure_tidied(data_dir, outputs)
        return cls._of(tidied, get_tidied_table(outputs).folder.path, data_dir, wording)

    @classmethod
    def _of(
        cls, reviews: DataFrame, path: str, data_dir: str, wording: TokenConfig
    ) -> "Corpus":
        spark = reviews.sparkSession
        splitter = (
            make_unicode_splitter(spark) if wording.unicode_boundaries else tokens
        )

        def load_excluded_words() -> Stored:
            excluded_words = load_stop_list(spark, data_dir, wording.stop_list)
            if wording.hide_labels:
                excluded_words = excluded_words.union(
                    label_words(reviews, splitter).select("word")
                )
            return materialize(excluded_words)

        def load_lemmas() -> Stored | None:
            return (
                materialize(read_input(spark, data_dir, "lemmas"))
                if wording.lemmatise
                else None
            )

        lookups = run_concurrently(spark, load_excluded_words, load_lemmas)
        return cls(
            reviews, *lookups, StoragePath(spark, path).size(), splitter=splitter
        )

    def where(self, condition: Column) -> "Corpus":
        """Filter the reviews. The excluded label words still come from the unfiltered reviews."""
        return replace(self, reviews=self.reviews.where(condition))

    def words(self, *keep: Column | str) -> DataFrame:
        """Return one row per retained ``word``, with its ``pos`` and the ``keep`` columns."""
        return self._words_of(self._spread(), *keep)

    def pairs(self, *keep: str) -> DataFrame:
        """Return one row per ``bigram`` of adjacent retained words, with the ``keep`` columns."""
        return explode_bigrams(
            self._spread(), self.excluded, *keep, splitter=self.splitter
        )

    def counts_by(self, column: str) -> DataFrame:
        """Count words per document, treating each value of ``column`` as a document."""
        return count_by(self.words(F.col(column).alias("document")), "document", "word")

    def variety_counts(self) -> DataFrame:
        """Count words per document, treating each red or white variety as a document."""
        return self.where(is_red_or_white()).counts_by("variety")

    def variety_types(self) -> DataFrame:
        """Return the true ``type`` of each ``document`` in :meth:`variety_counts`."""
        red_white_reviews = self.reviews.where(is_red_or_white())
        return red_white_reviews.select(
            F.col("variety").alias("document"), "type"
        ).distinct()

    def review_counts(self) -> DataFrame:
        """Count words per document, treating each review_id as a document."""
        return count_by(
            self._words_of(self._by_review(), "document"), "document", "word"
        )

    def review_bags(self, *keep: str) -> DataFrame:
        """Collect a ``words`` array per review_id (``document``), omitting reviews with none."""
        words = self._words_of(self._by_review(), "document", *keep)
        return words.groupBy("document", *keep).agg(
            F.collect_list("word").alias("words")
        )

    def review_pair_counts(self) -> DataFrame:
        """Count bigrams per review, with the same schema as :meth:`review_counts`."""
        bigrams = explode_bigrams(
            self._by_review(), self.excluded, "document", splitter=self.splitter
        )
        return count_by(bigrams.withColumnRenamed("bigram", "word"), "document", "word")

    def reviews_with_words(self, *keep: str) -> DataFrame:
        """Return review_id and the ``keep`` columns for reviews with at least one retained word."""
        return checkpoint(
            self.words("review_id", *keep).select("review_id", *keep).distinct()
        )

    def bucket_counts(self, size: int = BUCKET_SIZE) -> DataFrame:
        """Count words per bucket of studied reviews, with document names such as "Merlot3"."""
        return count_bag_words(self.bucketed_bags(size))

    def bucketed_bags(self, size: int = BUCKET_SIZE) -> DataFrame:
        """Return each studied review's ``words``, ``seq`` within its variety, and ``document``.

        Reviews are range-partitioned once, then tokenized and numbered without another shuffle.
        """
        partitioned = self.reviews.where(is_studied_variety()).repartitionByRange(
            "variety", "review_id"
        )
        words = self._words_of(partitioned, "variety", "review_id")
        bags = words.groupBy("variety", "review_id").agg(
            F.collect_list("word").alias("words")
        )
        bucketed = assign_buckets(bags, "variety", size)
        name = F.concat("variety", F.col("bucket").cast("string"))
        return bucketed.withColumn("document", name)

    def _words_of(self, reviews: DataFrame, *keep: Column | str) -> DataFrame:
        words = drop_words(
            explode_words(reviews, *keep, splitter=self.splitter), self.excluded
        )
        return lemmatise(words, self.lemmas) if self.lemmas else words

    def _by_review(self) -> DataFrame:
        """Repartition by review before tokenizing, as text is cheaper to shuffle than its words."""
        documents = self.reviews.withColumnRenamed("review_id", "document")
        (text_bytes,) = documents.agg(
            F.zeroifnull(F.sum(F.octet_length("description")))
        ).first()
        n_full_tasks = max(
            self.stored_bytes // COUNTED_BYTES, text_bytes // COUNTED_TEXT_BYTES
        )
        return repartition_by_size(documents, n_full_tasks + 1, "document")

    def _spread(self) -> DataFrame:
        return repartition_if_small(self.reviews, self.stored_bytes)


def load_stop_list(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the ``word`` column of the "short" or "long" stop list, without deduplicating it."""
    return stop_list(read_input(spark, data_dir, "stop_words"), name).select("word")
