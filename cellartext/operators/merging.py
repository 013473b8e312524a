"""Deduplicate, aggregate and diff multiple versions of keyed rows."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key, using map-side aggregation."""
    latest = F.max_by(F.struct(*df.columns), F.struct(*order_by))
    return df.groupBy(key).agg(latest.alias("_latest")).select("_latest.*")


def sum_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, and drop the keys whose sums are all zero."""
    measure_cols = [name for name in df.columns if name not in keys]
    sums_df = df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measure_cols))
    return sums_df.where(reduce(or_, (F.col(name) != 0 for name in measure_cols)))


def diff_counts(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys whose ``n`` changed, with ``n_before`` and ``n_after``. Missing counts are 0."""
    old_df = before_df.select(
        *keys, F.col("n").alias("n_before"), F.lit(0).alias("n_after")
    )
    new_df = after_df.select(
        *keys, F.lit(0).alias("n_before"), F.col("n").alias("n_after")
    )
    return sum_counts(old_df.unionByName(new_df), keys).where(
        F.col("n_before") != F.col("n_after")
    )
