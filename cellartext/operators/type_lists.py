"""Manually maintained lookup lists that classify grapes as red or white."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellartext.functions.csv_text import NULL_MARKER, clean_value

COLOURS = ("red", "white")


def union_type_lists(lists: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named lists into one lookup table, trimming values and mapping blank or NA to null."""
    cleaned_columns = [
        clean_value(column).alias(column) for column in ("variety", "type")
    ]
    frames = (
        df.select(F.lit(name).alias("list_name"), *cleaned_columns)
        for name, df in lists.items()
    )
    return reduce(DataFrame.unionByName, frames)


def get_typed_grapes(lookup: DataFrame) -> DataFrame:
    """Return the entries with a variety and a valid type, as ``grape`` and ``grape_type``."""
    valid = lookup.where(F.col("variety").isNotNull() & F.col("type").isin(*COLOURS))
    return valid.select(
        F.col("variety").alias("grape"), F.col("type").alias("grape_type")
    )


def count_type_values(lookup: DataFrame) -> DataFrame:
    """Count each type value per list; ``allowed`` is false for misspellings."""
    type_label = F.coalesce("type", F.lit(NULL_MARKER)).alias("type")
    level_no = F.row_number().over(Window.partitionBy("list_name").orderBy("type"))
    is_allowed = F.col("type").isin(*COLOURS, NULL_MARKER)
    type_counts = lookup.groupBy("list_name", type_label).agg(F.count("*").alias("n"))
    return type_counts.select(
        "list_name",
        "type",
        level_no.alias("level_no"),
        "n",
        is_allowed.alias("allowed"),
    )


def find_duplicate_names(lookup: DataFrame) -> DataFrame:
    """Return duplicate varieties, whether their types conflict, and the type that takes precedence."""
    n_red, n_white = (F.count_if(F.col("type") == colour) for colour in COLOURS)
    with_variety = lookup.where(F.col("variety").isNotNull())
    type_counts = with_variety.groupBy("variety").agg(
        n_red.alias("n_red"),
        n_white.alias("n_white"),
        (F.count("*") - n_red - n_white).alias("n_other"),
        ((n_red > 0) & (n_white > 0)).alias("conflict"),
        F.when(n_red > 0, "red").when(n_white > 0, "white").alias("winner"),
    )
    return type_counts.where(F.col("n_red") + F.col("n_white") + F.col("n_other") > 1)
