"""Cleaning jobs: classify varieties, repair text, correct names and audit the result."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.functions.encoding import (
    WINDOWS_1252,
    may_be_damaged,
    repair_fragments,
    repair_text,
)
from cellartext.functions.wine import vintage
from cellartext.jobs import job
from cellartext.operators import classify, corrections, tidy, type_lists
from cellartext.operators.charsets import UNDAMAGED_CHARSET, detect_charsets
from cellartext.operators.storing import checkpoint
from cellartext.sources import csv_files
from cellartext.sources.inputs import get_input_provenance, read_input, read_reviews
from cellartext.sources.schemas import REVIEW_SCHEMA, TIDIED_SCHEMA
from cellartext.sources.tables import KeyedTable, Outputs

log = logging.getLogger(__name__)

TYPE_LISTS = ("red", "white", "misc")


@job
def variety_lookup_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the red, white and miscellaneous type lists into the classification lookup table."""
    lists = {name: read_input(spark, data_dir, f"{name}_types") for name in TYPE_LISTS}
    return type_lists.union_type_lists(lists)


def load_rules(spark: SparkSession, data_dir: str) -> classify.Rules:
    """Load the variety lookup table and the manual fixes from an input directory."""
    lookup = variety_lookup_union(spark, data_dir)
    return classify.Rules(lookup, read_input(spark, data_dir, "manual_fixes"))


def load_typed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews with only the cleaning that labels need: blend, type and repaired text."""
    reviews = read_input(spark, data_dir, "wine_reviews")
    return tidy.repair_columns(
        tidy.add_variety_types(reviews, load_rules(spark, data_dir))
    )


def load_and_tidy_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and fully clean the reviews in an input directory without writing the result."""
    return tidy.tidy(read_reviews(spark, data_dir), load_rules(spark, data_dir))


def get_tidied_table(outputs: Outputs) -> KeyedTable:
    """Return the tidied table, which cleaning jobs write and mining jobs read."""
    return KeyedTable(outputs.spark, outputs.path("tidied"), TIDIED_SCHEMA, "review_id")


def ensure_tidied(data_dir: str, outputs: Outputs) -> DataFrame:
    """Read the tidied table, creating it if missing, and validate its schema and provenance."""
    table = get_tidied_table(outputs)
    provenance = get_input_provenance(outputs.spark, data_dir, "wine_reviews")
    if not table.exists():
        table.replace(load_and_tidy_reviews(outputs.spark, data_dir), provenance)
    table.folder.require_origin(provenance)
    table.check_schema()
    return table.read()


@job
def lookup_type_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct type values in each list and flag the misspelt ones."""
    return type_lists.count_type_values(variety_lookup_union(spark, data_dir))


@job
def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grapes with duplicate or conflicting entries and report which type takes precedence."""
    return type_lists.find_duplicate_names(variety_lookup_union(spark, data_dir))


@job
def extract_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each wine's vintage from its title."""
    reviews = read_input(spark, data_dir, "wine_reviews")
    return reviews.select("review_id", vintage("title").alias("vintage"))


@job
def classify_varieties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each variety a blend flag and a type, and report the rule that matched."""
    varieties = _load_distinct_varieties(spark, data_dir).select("variety")
    return classify.classify(varieties, load_rules(spark, data_dir))


@job
def classify_varieties_by_pattern(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify varieties using grape names as regexes, alongside the literal-match result.

    Names that are not valid regexes match nothing and are written to ``invalid_patterns``.
    """
    rules = load_rules(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    invalid = outputs.write("invalid_patterns", classify.invalid_patterns(rules.lookup))
    if n_invalid := invalid.count():
        log.warning(
            "%d listed grapes are invalid patterns; see %s", n_invalid, outputs.folder
        )
    varieties = checkpoint(_load_distinct_varieties(spark, data_dir).select("variety"))
    return classify.classify_by_pattern(varieties, rules)


@job
def classify_repaired_varieties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which varieties gain or change a type when mojibake in names is repaired first."""
    varieties = _load_distinct_varieties(spark, data_dir).select("variety")
    return classify.compare_with_repaired(varieties, load_rules(spark, data_dir))


@job
def untyped_entry_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find varieties misclassified as red if untyped lookup entries act as a grape named NA."""
    reviews = read_input(spark, data_dir, "wine_reviews")
    return classify.find_untyped_entry_false_positives(
        reviews, load_rules(spark, data_dir)
    )


@job
def unclassified_varieties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the varieties without a type and export them to CSV for manual labelling."""
    classes = classify.classify(
        _load_distinct_varieties(spark, data_dir), load_rules(spark, data_dir)
    )
    unclassified = classes.where(F.col("type").isNull()).select(
        "variety", repair_text("variety").alias("variety_fix"), "n_reviews", "type"
    )
    unclassified = checkpoint(unclassified)
    csv_files.write_csv(
        unclassified, Outputs(spark, output_dir).path("unclassified_varieties")
    )
    return unclassified.drop("type")


@job
def variety_grape_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lookup grapes in each variety name, to split blends and explain their type."""
    lookup = variety_lookup_union(spark, data_dir)
    matches = classify.find_contained_grapes(
        _load_distinct_varieties(spark, data_dir), lookup
    )
    return matches.select("variety", "grape", "grape_type", "n_reviews")


@job
def repair_review_text(
    spark: SparkSession, data_dir: str, charset: str = WINDOWS_1252
) -> DataFrame:
    """Repair the seven free-text columns where UTF-8 was incorrectly decoded as ``charset``.

    With "guess", each column's charset is detected as in :func:`guess_text_encoding`.
    """
    raw_reviews = read_input(spark, data_dir, "wine_reviews")
    reviews = raw_reviews.select("review_id", *tidy.REPAIRED_COLUMNS)
    if charset != "guess":
        return tidy.repair_columns(reviews, charset=charset)
    detections = detect_charsets(reviews, tidy.REPAIRED_COLUMNS).where(
        F.col("charset") != UNDAMAGED_CHARSET
    )
    column_charsets = detections.select("column_name", "charset").collect()
    return reviews.withColumns(
        {name: repair_text(name, detected) for name, detected in column_charsets}
    )


@job
def repair_mixed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair mojibake in descriptions, including partially or repeatedly misdecoded text."""
    candidates = read_input(spark, data_dir, "wine_reviews").where(
        may_be_damaged("description")
    )
    repairs = candidates.select(
        "review_id", repair_fragments("description").alias("repair")
    )
    return repairs.where(F.col("repair.passes") > 0).select(
        "review_id", F.col("repair.text").alias("description"), "repair.passes"
    )


@job
def guess_text_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the charset each text column was misdecoded with, and report a confidence score."""
    text_columns = [name for name, dtype in REVIEW_SCHEMA.items() if dtype == "string"]
    return detect_charsets(read_input(spark, data_dir, "wine_reviews"), text_columns)


@job
def fix_taster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace corrupted spellings of each taster's name with the canonical spelling."""
    reviews = read_input(spark, data_dir, "wine_reviews").withColumn(
        "stored", F.col("taster_name")
    )
    fixes = read_input(spark, data_dir, "manual_fixes").where(
        F.col("fix_kind") == "taster"
    )
    changed = ~F.col("taster_name").eqNullSafe(F.col("stored"))
    fixed = tidy.normalize_taster_names(reviews, fixes)
    return fixed.select("review_id", "taster_name", changed.alias("changed"))


@job
def variety_name_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the automatic variety name corrections, then upsert the manual ones."""
    reviews = read_input(spark, data_dir, "wine_reviews")
    fixes = read_input(spark, data_dir, "manual_fixes").where(
        F.col("fix_kind") == "variety"
    )
    table = KeyedTable(
        spark, Outputs(spark, output_dir).path("variety_names"), None, "original"
    )
    table.replace(corrections.build_automatic_corrections(reviews, "variety"))
    table.add(corrections.build_manual_corrections(fixes))
    return table.read()


@job
def tidy_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw reviews and overwrite the tidied table that the mining jobs read."""
    provenance = get_input_provenance(spark, data_dir, "wine_reviews")
    tidied = get_tidied_table(Outputs(spark, output_dir)).replace(
        load_and_tidy_reviews(spark, data_dir), provenance
    )
    _log_untyped_count(tidied)
    return tidied


@job
def tidy_reviews_fixed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw reviews, correct variety names and check the misc list for misspelt types."""
    rules = load_rules(spark, data_dir)
    type_counts = type_lists.count_type_values(rules.lookup).where(
        F.col("list_name") == "misc"
    )
    for row in type_counts.toLocalIterator():
        severity = logging.INFO if row.allowed else logging.WARNING
        log.log(severity, "misc_types has %d entries of type %r", row.n, row.type)
    tidied = tidy.tidy_with_fixed_names(
        read_input(spark, data_dir, "wine_reviews"), rules
    )
    _log_untyped_count(tidied)
    return tidied


@job
def completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the tidied reviews."""
    reviews = read_input(spark, data_dir, "wine_reviews")
    # Skip text repair and name fixes to save work, since neither adds nor removes nulls.
    with_vintage = reviews.withColumn("vintage", vintage("title"))
    return tidy.count_nulls(
        tidy.add_variety_types(with_vintage, load_rules(spark, data_dir))
    )


@job
def tidied_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the tidied reviews to CSV with row numbers, then read them back with those as ids."""
    path = Outputs(spark, output_dir).path("tidied_csv")
    csv_files.export_tidied(load_and_tidy_reviews(spark, data_dir), path)
    return csv_files.import_tidied(spark, path)


def _load_distinct_varieties(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.distinct_varieties(read_input(spark, data_dir, "wine_reviews"))


def _log_untyped_count(tidied: DataFrame) -> None:
    n_untyped = tidied.where(F.col("type").isNull()).count()
    log.log(
        logging.WARNING if n_untyped else logging.INFO,
        "%d reviews have no type",
        n_untyped,
    )
