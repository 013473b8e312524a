"""Clean and enrich raw reviews without shuffling the reviews themselves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellartext.functions.encoding import WINDOWS_1252, repair_text
from cellartext.functions.wine import vintage
from cellartext.operators.classify import Rules, classify, distinct_varieties
from cellartext.operators.corrections import (
    apply_corrections,
    build_automatic_corrections,
    build_substring_corrections,
    build_manual_corrections,
    override,
)
from cellartext.operators.joins import lookup_join
from cellartext.operators.storing import Stored, materialize
from cellartext.session import run_concurrently

REPAIRED_COLUMNS = (
    "description",
    "designation",
    "province",
    "region_1",
    "region_2",
    "title",
    "winery",
)


def repair_columns(
    reviews: DataFrame,
    columns: Sequence[str] = REPAIRED_COLUMNS,
    charset: str = WINDOWS_1252,
) -> DataFrame:
    """Repair mojibake in ``columns`` by reversing one incorrect decoding as ``charset``."""
    return reviews.withColumns(
        {column: repair_text(column, charset) for column in columns}
    )


def build_variety_classes(reviews: DataFrame, rules: Rules) -> Stored:
    """Build a lookup table of ``blend`` and ``type`` for each distinct ``variety``."""
    return materialize(
        classify(distinct_varieties(reviews).select("variety"), rules).drop("rule")
    )


def add_variety_types(reviews: DataFrame, rules: Rules) -> DataFrame:
    """Add the ``blend`` and ``type`` of each review's variety. Both are null for a null variety."""
    joined = lookup_join(reviews, build_variety_classes(reviews, rules), "variety")
    return joined.select(*reviews.columns, "blend", "type")


def normalize_taster_names(reviews: DataFrame, fixes: DataFrame) -> DataFrame:
    """Replace each taster name that contains a fix's old value with the canonical name."""
    corrections = materialize(
        build_substring_corrections(reviews, "taster_name", fixes)
    )
    return apply_corrections(reviews, "taster_name", corrections)


def tidy(reviews: DataFrame, rules: Rules) -> DataFrame:
    """Add vintage, blend and type, normalize taster names and repair mojibake.

    No reviews are dropped or duplicated. Variety names are classified as stored and left unchanged.
    """
    enriched, taster_corrections = run_concurrently(
        reviews.sparkSession,
        lambda: _enrich(reviews, rules),
        lambda: materialize(
            build_substring_corrections(reviews, "taster_name", rules.fixes("taster"))
        ),
    )
    return apply_corrections(enriched, "taster_name", taster_corrections)


def tidy_with_fixed_names(reviews: DataFrame, rules: Rules) -> DataFrame:
    """Like :func:`tidy`, but also correct variety names after classifying them.

    Taster fixes require an exact match here, and ``blend`` is false when the variety is null.
    """
    auto_corrections = build_automatic_corrections(reviews, "variety")
    enriched, taster_corrections, variety_corrections = run_concurrently(
        reviews.sparkSession,
        lambda: _enrich(reviews, rules).fillna({"blend": False}),
        lambda: materialize(build_manual_corrections(rules.fixes("taster"))),
        lambda: materialize(
            override(auto_corrections, build_manual_corrections(rules.fixes("variety")))
        ),
    )
    with_tasters = apply_corrections(enriched, "taster_name", taster_corrections)
    return apply_corrections(with_tasters, "variety", variety_corrections)


def count_nulls(df: DataFrame) -> DataFrame:
    """Return each column's null count (``n_null``) and the total ``n_rows`` in a single scan."""
    null_counts = (F.count_if(F.isnull(column)).alias(column) for column in df.columns)
    totals = df.agg(F.count("*").alias("n_rows"), *null_counts)
    unpivoted = totals.unpivot("n_rows", df.columns, "column_name", "n_null")
    return unpivoted.select("column_name", "n_null", "n_rows")


def _enrich(reviews: DataFrame, rules: Rules) -> DataFrame:
    return repair_columns(
        add_variety_types(reviews.withColumn("vintage", vintage("title")), rules)
    )
