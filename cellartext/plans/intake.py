"""Ingestion jobs that validate reviews and quarantine the rejected ones with a reason."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.jobs import job
from cellartext.operators import outliers
from cellartext.operators.joins import lookup_join
from cellartext.operators.source_repair import (
    detect_charsets_by_source,
    repair_by_source,
)
from cellartext.operators.storing import checkpoint, materialize
from cellartext.operators.tidy import REPAIRED_COLUMNS, tidy
from cellartext.plans.cleaning import ensure_tidied, load_rules, get_tidied_table
from cellartext.sources.inputs import read_input
from cellartext.sources.raw_files import parse_reviews
from cellartext.sources.schemas import REVIEW_SCHEMA, TIDIED_SCHEMA
from cellartext.sources.tables import Outputs

log = logging.getLogger(__name__)


@job
def ingest_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw review files into the tidied table and return each record's ``outcome``.

    The outcome is ``malformed``, ``known`` (already published), ``conflict`` (differs from another
    record with the same review_id), ``repeat`` (exact duplicate) or ``loaded`` (cleaned and
    stored). Records that are not loaded are appended unchanged to ``quarantined_records``. The job
    is idempotent: a set of files is loaded only once, so it is safe to interrupt or rerun.
    """
    outputs = Outputs(spark, output_dir)
    ensure_tidied(data_dir, outputs)
    files = read_input(spark, data_dir, "review_files")
    published = read_input(spark, data_dir, "wine_reviews")
    validated = checkpoint(_add_outcomes(parse_reviews(files), published))
    loaded = tidy(validated.where("outcome = 'loaded'"), load_rules(spark, data_dir))
    quarantined = validated.where("outcome != 'loaded'")

    (fingerprint,) = files.agg(
        F.hex(F.bit_xor(F.xxhash64("file_id", "content")))
    ).first()
    outputs.table("quarantined_records").add(quarantined, f"files-{fingerprint}")
    get_tidied_table(outputs).add(loaded, f"files-{fingerprint}")
    records = loaded.unionByName(quarantined, allowMissingColumns=True)
    return records.select("file_id", *TIDIED_SCHEMA, "outcome")


@job
def guess_source_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the charset that most likely caused mojibake, per external source and text column."""
    return detect_charsets_by_source(
        read_input(spark, data_dir, "imported_reviews"), REPAIRED_COLUMNS
    )


@job
def repair_imported_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair mojibake in imported reviews using the charset detected for each source and column.

    Writes ``source_encodings``, with confidence scores, and the full ``repaired_imports`` table.
    """
    outputs = Outputs(spark, output_dir)
    encodings = outputs.write(
        "source_encodings", guess_source_encodings(spark, data_dir)
    )
    imported = read_input(spark, data_dir, "imported_reviews")
    repaired = repair_by_source(imported, encodings, REPAIRED_COLUMNS)
    return outputs.write("repaired_imports", repaired).select(
        "review_id", "source_id", *REPAIRED_COLUMNS, "n_repaired", "n_left"
    )


@job
def screen_review_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reach: float = 3.0,
) -> DataFrame:
    """Flag and quarantine tidied reviews whose vintage, price or score is an outlier.

    Prices are compared on a log scale; non-positive and non-finite prices are always outliers.
    Writes ``kept``, ``quarantined`` and ``fences`` to the ``outlier_screen`` directory.
    """
    outputs = Outputs(spark, output_dir)
    tidied = ensure_tidied(data_dir, outputs)
    is_valid_price = (F.col("price") > 0) & (F.col("price") < math.inf)
    log_price = F.when(is_valid_price, F.log("price"))
    measures = {
        "vintage": F.col("vintage"),
        "price": log_price,
        "points": F.col("points"),
    }
    fences = checkpoint(outliers.fences(tidied, measures, reach))
    flags = {
        f"{name}_outlier": condition
        for name, condition in outliers.build_outlier_conditions(
            fences, measures
        ).items()
    }
    flags["price_outlier"] |= is_valid_price.eqNullSafe(False)
    flagged = tidied.withColumns(flags).withColumn("kept", ~F.greatest(*flags))

    reports = outputs.within("outlier_screen")
    _, quarantined = reports.write_all(
        kept=flagged.where("kept").select(*TIDIED_SCHEMA),
        quarantined=flagged.where("NOT kept"),
    )
    totals = quarantined.agg(
        *(F.count_if(f"{name}_outlier").alias(name) for name in measures)
    )
    counts = totals.unpivot([], list(measures), "measure", "n_outliers")
    for row in reports.write(
        "fences", counts.join(fences, "measure", "left")
    ).collect():
        log.info(
            "%s: fences %s to %s, %d outliers",
            row.measure,
            row.low,
            row.high,
            row.n_outliers,
        )
    return flagged.select("review_id", "type", *measures, *flags, "kept")


def _add_outcomes(records: DataFrame, published: DataFrame) -> DataFrame:
    with_row_ids = checkpoint(
        records.withColumn("row", F.monotonically_increasing_id())
    )
    content_hash = F.sha2(F.to_json(F.struct(*REVIEW_SCHEMA)), 256)
    by_id = with_row_ids.where("NOT malformed").groupBy("review_id")
    id_summary = by_id.agg(
        (F.min(content_hash) != F.max(content_hash)).alias("differ"),
        F.min_by("row", F.struct("file_id", "row")).alias("first_row"),
    )
    published_ids = published.select("review_id", F.lit(True).alias("is_known"))
    outcome = (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("is_known"), "known")
        .when(F.col("differ"), "conflict")
        .when(F.col("row") == F.col("first_row"), "loaded")
        .otherwise("repeat")
    )
    joined = lookup_join(
        with_row_ids,
        materialize(id_summary.join(published_ids, "review_id", "left")),
        "review_id",
    )
    return joined.select("file_id", *REVIEW_SCHEMA, outcome.alias("outcome"))
