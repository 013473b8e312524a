"""Jobs that update stored tables incrementally, without a full rewrite.

Each job updates the tables in its output directory, building any missing ones from the inputs.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.jobs import job
from cellartext.operators import words
from cellartext.operators.classify import Rules
from cellartext.operators.merging import diff_counts, get_latest_per_key
from cellartext.operators.storing import checkpoint
from cellartext.operators.tidy import tidy, add_variety_types
from cellartext.plans.cleaning import ensure_tidied, load_rules, get_tidied_table
from cellartext.plans.corpus import Corpus, TokenConfig
from cellartext.plans.ingest import read_lookup_files
from cellartext.session import run_concurrently
from cellartext.sources.inputs import read_input
from cellartext.sources.schemas import TERM_COUNTS_SCHEMA, WORD_COUNTS_SCHEMA
from cellartext.sources.tables import CountTable, Outputs

# Sort key for deduplication: the delivery with the highest values is a review's latest version.
DELIVERY_ORDER = ("issued_at", "delivery_id")

_COUNT_KEY_COLUMNS = ("document", "word")


def tidy_latest_deliveries(feed: DataFrame, rules: Rules) -> DataFrame:
    """Return the latest version of each review in a feed, tidied, regardless of arrival order."""
    return tidy(
        checkpoint(get_latest_per_key(feed, "review_id", DELIVERY_ORDER)), rules
    )


@job
def merge_review_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected reviews into the tidied table and return each row's ``origin``."""
    outputs = Outputs(spark, output_dir)
    feed = read_input(spark, data_dir, "review_feed")
    _, updates = run_concurrently(
        spark,
        lambda: ensure_tidied(data_dir, outputs),
        lambda: tidy_latest_deliveries(feed, load_rules(spark, data_dir)),
    )
    table = get_tidied_table(outputs)
    table.add(updates)

    merged = table.read_with_versions()
    is_upserted = F.col("_version") == table.version()
    published = read_input(spark, data_dir, "wine_reviews")
    published_ids = published.select("review_id", F.lit("updated").alias("origin"))
    upserted = merged.where(is_upserted).join(published_ids, "review_id", "left")
    unchanged = merged.where(~is_upserted).withColumn("origin", F.lit("kept"))
    return unchanged.unionByName(upserted.fillna({"origin": "inserted"})).drop(
        "_version"
    )


@job
def reclassify_after_lookup_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new grape lookup files to the tidied table and return reviews whose type changed."""
    outputs = Outputs(spark, output_dir)
    rules = load_rules(spark, data_dir).with_entries(read_lookup_files(spark, data_dir))
    existing = ensure_tidied(data_dir, outputs).withColumnRenamed("type", "old_type")
    reclassified = add_variety_types(existing.drop("blend"), rules)
    changed = reclassified.where(~F.col("type").eqNullSafe(F.col("old_type")))
    get_tidied_table(outputs).add(changed)
    return changed.select(
        "review_id", "variety", "old_type", F.col("type").alias("new_type")
    )


@job
def refresh_term_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed, incrementally update the per-variety word counts and return the changes.

    Only changed reviews are retokenized. Adding or removing a label can also exclude or restore a
    word in unchanged reviews, so ``word_counts`` includes label words, ``label_words`` counts their
    occurrences in labels, and ``term_counts`` is the anti join of the two.
    """
    outputs = Outputs(spark, output_dir)
    feed = read_input(spark, data_dir, "review_feed")
    corpus, updates = run_concurrently(
        spark,
        lambda: Corpus.from_tidied_table(data_dir, outputs, TokenConfig("long")),
        lambda: tidy_latest_deliveries(feed, load_rules(spark, data_dir)),
    )
    tidied_table = get_tidied_table(outputs)
    word_counts = CountTable(
        spark, outputs.path("word_counts"), TERM_COUNTS_SCHEMA, _COUNT_KEY_COLUMNS
    )
    label_words = CountTable(
        spark, outputs.path("label_words"), WORD_COUNTS_SCHEMA, ["word"]
    )
    term_counts = CountTable(
        spark, outputs.path("term_counts"), TERM_COUNTS_SCHEMA, _COUNT_KEY_COLUMNS
    )

    def count_words(reviews: DataFrame) -> DataFrame:
        return replace(corpus, reviews=reviews).variety_counts()

    def compute_current_counts() -> DataFrame:
        all_counts, label_counts = run_concurrently(
            spark,
            lambda: word_counts.follow(tidied_table, count_words),
            lambda: label_words.follow(tidied_table, words.label_words),
        )
        return all_counts.join(label_counts, "word", "anti")

    if not term_counts.exists():
        term_counts.replace(compute_current_counts())
    tidied_table.add(updates)
    changes = checkpoint(
        diff_counts(term_counts.read(), compute_current_counts(), _COUNT_KEY_COLUMNS)
    )
    term_counts.add(changes.withColumn("n", F.col("n_after") - F.col("n_before")))
    return changes
