"""Consecutive row numbering without moving a whole table or group into a single partition."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.operators.joins import lookup_join
from cellartext.operators.storing import Stored, materialize

# monotonically_increasing_id() stores the row offset within the partition in this many low bits.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> Stored:
    """Number all rows consecutively in the given order.

    Rows are range-partitioned, sorted and materialized with their offset in the partition; only the
    partition sizes are collected. Materializing first keeps the numbers stable across task retries.
    Input that is already range-partitioned this way isn't shuffled again.
    """
    sorted_df = df.orderBy(*order_by)
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS)
    row_offset = F.col(output_col) % 2**_ROW_OFFSET_BITS
    materialized = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id()),
        last=F.max(partition_id),
    )
    last_partition = materialized.metrics["last"] or 0
    partition_sizes = (
        dict(materialized.frame.groupBy(partition_id).count().collect())
        if last_partition
        else {}
    )
    partition_offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(last_partition)), initial=start
        )
    )
    row_number = F.lit(partition_offsets)[partition_id.cast("int")] + row_offset
    return replace(
        materialized, frame=materialized.frame.withColumn(output_col, row_number)
    )


def number_within_groups(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 and add ``group_size``. Large groups span multiple tasks."""
    numbered_df = number_rows(df, [group_col, *order_by], output_col).frame.withColumn(
        "_group", F.struct(group_col)
    )
    group_stats_df = numbered_df.groupBy("_group").agg(
        F.min(output_col).alias("_first"), F.count("*").alias("group_size")
    )
    joined_df = lookup_join(numbered_df, materialize(group_stats_df), "_group")
    row_number = F.col(output_col) - F.col("_first") + 1
    return joined_df.select(*df.columns, row_number.alias(output_col), "group_size")
