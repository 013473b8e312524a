"""Outlier detection using Tukey's fences and exact quartiles, without a single-partition sort."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellartext.operators.joins import lookup_join
from cellartext.operators.storing import checkpoint, materialize

# A value must be this far outside a fence, so that rounding errors don't produce false outliers.
_TOLERANCE = 1e-9


def fences(
    df: DataFrame, measures: Mapping[str, Column], iqr_multiplier: float = 3
) -> DataFrame:
    """Compute quartiles ``q1`` and ``q3`` and fences ``low`` and ``high`` for each ``measure``.

    For n values in ascending order, the quartiles are the values at ranks ceil(n/4) and ceil(3n/4).
    The fences lie ``iqr_multiplier`` interquartile ranges beyond them. Nulls are ignored, and
    measures with no values are omitted.
    """
    wide_df = df.select(
        *(value.cast("double").alias(name) for name, value in measures.items())
    )
    long_df = wide_df.unpivot([], list(measures), "measure", "value").dropna()
    partitioned_df = (
        long_df.groupBy("measure", "value")
        .count()
        .repartitionByRange("measure", "value")
    )
    counts_df = checkpoint(
        partitioned_df.withColumn("range", F.struct("measure", F.spark_partition_id()))
    )

    measure_window = Window.partitionBy("range.measure")
    range_sizes_df = counts_df.groupBy("range").agg(F.sum("count").alias("size"))
    offsets_df = range_sizes_df.select(
        "range",
        (F.sum("size").over(measure_window.orderBy("range")) - F.col("size")).alias(
            "n_before"
        ),
        F.sum("size").over(measure_window).alias("n"),
    )
    running_count = F.sum("count").over(Window.partitionBy("range").orderBy("value"))
    joined_df = lookup_join(counts_df, materialize(offsets_df), "range")
    quartiles = (
        F.min(F.when(4 * F.col("last_place") >= q * F.col("n"), F.col("value"))).alias(
            f"q{q}"
        )
        for q in (1, 3)
    )
    by_measure = joined_df.withColumn(
        "last_place", F.col("n_before") + running_count
    ).groupBy("measure")
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    bounds = {"low": F.col("q1") - margin, "high": F.col("q3") + margin}
    return by_measure.agg(*quartiles).withColumns(bounds)


def build_outlier_conditions(
    fences_df: DataFrame, measures: Mapping[str, Column]
) -> dict[str, Column]:
    """Return a non-null boolean column per measure that is true for values outside its fences."""
    conditions = dict.fromkeys(measures, F.lit(False))
    for fence in fences_df.collect():
        in_bounds = measures[fence.measure].between(
            fence.low - _TOLERANCE, fence.high + _TOLERANCE
        )
        conditions[fence.measure] = in_bounds.eqNullSafe(False)
    return conditions
