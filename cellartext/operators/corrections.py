"""Build and apply name correction tables that map ``original`` to ``fixed_name``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellartext.functions.encoding import repair_text
from cellartext.operators.joins import containment_join, lookup_join
from cellartext.operators.storing import Stored


def build_automatic_corrections(df: DataFrame, column: str) -> DataFrame:
    """Build a correction for each distinct value that encoding repair changes."""
    names = df.select(F.col(column).alias("original")).distinct()
    entries = names.withColumns(
        {"fixed_name": repair_text("original"), "manual": F.lit(False)}
    )
    return entries.where(F.col("fixed_name") != F.col("original"))


def build_manual_corrections(fixes: DataFrame) -> DataFrame:
    """Build exact-match corrections from manual fixes, keeping the latest fix for each name."""
    return fixes.groupBy(F.col("old_value").alias("original")).agg(
        F.max_by("new_value", "fix_id").alias("fixed_name"), F.lit(True).alias("manual")
    )


def build_substring_corrections(
    df: DataFrame, column: str, fixes: DataFrame
) -> DataFrame:
    """Build a correction for each distinct value from the latest fix that matches a substring."""
    names = df.select(F.col(column).alias("original")).distinct()
    matches = containment_join(names, F.col("original"), fixes, F.col("old_value"))
    return matches.groupBy("original").agg(
        F.max_by("new_value", "fix_id").alias("fixed_name")
    )


def override(corrections: DataFrame, overrides: DataFrame) -> DataFrame:
    """Upsert ``overrides`` into ``corrections``, keyed on ``original``."""
    return corrections.join(overrides, "original", "anti").unionByName(overrides)


def apply_corrections(df: DataFrame, column: str, corrections: Stored) -> DataFrame:
    """Apply corrections to ``column`` without chaining them. Nulls and unmatched values remain."""
    entries = corrections.select(F.col("original").alias(column), "fixed_name")
    joined = lookup_join(df, entries, column)
    return joined.withColumn(column, F.coalesce("fixed_name", column)).select(
        *df.columns
    )
