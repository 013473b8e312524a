"""Ingestion jobs that load raw CSV files into tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.jobs import job
from cellartext.operators.storing import materialize
from cellartext.sources import raw_files
from cellartext.sources.inputs import read_input
from cellartext.sources.large_csv import read_large_csv
from cellartext.sources.schemas import REVIEW_SCHEMA
from cellartext.sources.tables import Outputs

log = logging.getLogger(__name__)


@job
def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw review files into typed rows, flagging malformed records and logging the count."""
    reviews = raw_files.parse_reviews(read_input(spark, data_dir, "review_files"))
    parsed = materialize(reviews, malformed=F.count_if("malformed"))
    if parsed.metrics["malformed"]:
        log.warning(
            "%d of %d records are malformed", parsed.metrics["malformed"], parsed.rows
        )
    return parsed.frame


@job
def load_review_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_name: str = "wine_reviews.csv",
) -> DataFrame:
    """Load one review CSV of any size in parallel, numbering its records in file order.

    Writes the ``loaded_reviews`` table, in which malformed records are kept and flagged.
    """
    records = read_large_csv(spark, f"{data_dir}/{file_name}", REVIEW_SCHEMA).drop(
        "file"
    )
    loaded = Outputs(spark, output_dir).write("loaded_reviews", records)
    if n_malformed := loaded.where("malformed").count():
        log.warning("%d records of %s are malformed", n_malformed, file_name)
    return loaded.drop("malformed")


@job
def read_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained type lists under lists/, with any headers or line endings."""
    return raw_files.parse_type_lists(_read_lookup_files(spark, data_dir, "lists/"))


@job
def read_ragged_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the grape extracts under raw/, whose records can have too few or too many fields."""
    return raw_files.parse_extracts(_read_lookup_files(spark, data_dir, "raw/"))


def _read_lookup_files(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    return read_input(spark, data_dir, "lookup_files").where(
        F.col("file_name").startswith(prefix)
    )
