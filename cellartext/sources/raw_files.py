"""Permissive parsers for raw CSV: reviews, manually maintained type lists and ragged grape extracts.

Each parser takes one row per file, with the full text in ``content``. All other columns are passed
through to identify each record's source. Malformed records are never dropped.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.functions import csv_text
from cellartext.sources.schemas import REVIEW_SCHEMA

EXTRACT_COLUMNS = ("name", "synonyms", "origin", "parents", "area", "first_grown")


def load_files(spark: SparkSession, path: str) -> DataFrame:
    """Load each UTF-8 file under a path or glob as one row of ``file_name`` and ``content``."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select("_metadata.file_name", F.col("value").alias("content"))


def parse_reviews(files_df: DataFrame) -> DataFrame:
    """Parse review files into typed columns, mapping fields by position.

    ``malformed`` flags a wrong field count, an unparseable number or a missing ``review_id``.
    """
    numeric_cols = {
        name: csv_text.cast_value(F.col(name), dtype)
        for name, dtype in REVIEW_SCHEMA.items()
        if dtype != "string"
    }
    is_malformed = (F.size("fields") != len(REVIEW_SCHEMA)) | F.col(
        "review_id"
    ).isNull()
    for name, numeric_col in numeric_cols.items():
        is_malformed |= F.col(name).isNotNull() & numeric_col.isNull()
    records_df = _parse_by_position(files_df, REVIEW_SCHEMA)
    return records_df.withColumns(numeric_cols | {"malformed": is_malformed}).drop(
        "fields"
    )


def parse_type_lists(files_df: DataFrame) -> DataFrame:
    """Parse ``variety`` and ``type`` by header name, accepting "types" as an alias for "type"."""

    def find_header_position(name: str) -> Column:
        return F.nullifzero(F.array_position("header", name)).cast("int")

    records_df = _parse_data_records(
        files_df.withColumn("header", csv_text.header("content"))
    )
    positions = {
        "variety": find_header_position("variety"),
        "type": F.coalesce(find_header_position("type"), find_header_position("types")),
    }
    columns = {
        name: csv_text.field_value(F.try_element_at("fields", pos))
        for name, pos in positions.items()
    }
    return records_df.withColumns(columns).drop("header", "fields")


def parse_extracts(files_df: DataFrame) -> DataFrame:
    """Parse grape extracts as strings. ``ragged`` flags records with too few or too many fields."""
    is_ragged = F.size("fields") != len(EXTRACT_COLUMNS)
    return (
        _parse_by_position(files_df, EXTRACT_COLUMNS)
        .withColumn("ragged", is_ragged)
        .drop("fields")
    )


def _parse_by_position(files_df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Parse records into string columns by position. Missing fields become null."""
    string_cols = {
        name: csv_text.field_value(F.get("fields", i))
        for i, name in enumerate(column_names)
    }
    return _parse_data_records(files_df).withColumns(string_cols)


def _parse_data_records(files_df: DataFrame) -> DataFrame:
    """Explode each file into one row per non-header record, with a ``fields`` array."""
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    return (
        files_df.select(
            *passthrough_cols,
            F.posexplode(csv_text.records("content")).alias("place", "record")
        )
        .where(F.col("place") > 0)
        .select(*passthrough_cols, csv_text.fields("record").alias("fields"))
    )
