"""Prefix scans within groups of any size.

A window over a whole group runs in a single task. To avoid that, large groups are split into
blocks, the block totals are scanned recursively, and each block is offset by the total of the
preceding blocks (Blelloch, 1990). The recursion depth is logarithmic in the group size.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellartext.operators.numbering import number_within_groups
from cellartext.operators.storing import checkpoint

# Maximum number of rows per window partition and of values per array, respectively.
WINDOW_ROWS = 2**18
FOLD_VALUES = 256


class Running(NamedTuple):
    """A running aggregate: its input, aggregate function and merge function for partial results."""

    value: Column
    aggregate: Callable[[Column], Column] = F.sum
    merge: Callable[[Column, Column], Column] = operator.add


def add_exclusive_running_totals(
    rows: DataFrame,
    group_col: str,
    order_col: str,
    max_group_size: int,
    **totals: Running,
) -> DataFrame:
    """Add each of ``totals``, aggregated over the group's preceding rows (null for its first row).

    Group keys must be non-null. Each group must have at most ``max_group_size`` rows, with unique
    ``order_col`` values.
    """

    def add_window_totals(df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(order_col)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                name: total.aggregate(total.value).over(window)
                for name, total in totals.items()
            }
        )

    if max_group_size <= WINDOW_ROWS:
        return add_window_totals(rows, group_col)

    numbered_df = number_within_groups(rows, group_col, [order_col], "_block")
    blocked_df = numbered_df.withColumn(
        "_block", F.expr(f"(_block - 1) div {WINDOW_ROWS}")
    )
    block_totals_df = blocked_df.groupBy(
        group_col, F.col("_block").alias("_number")
    ).agg(
        *(
            total.aggregate(total.value).alias(f"_own_{name}")
            for name, total in totals.items()
        )
    )
    block_aggs = {
        name: total._replace(value=F.col(f"_own_{name}"))
        for name, total in totals.items()
    }
    scanned_df = add_exclusive_running_totals(
        block_totals_df,
        group_col,
        "_number",
        -(-max_group_size // WINDOW_ROWS),
        **block_aggs,
    )
    carry_df = scanned_df.select(group_col, "_number", F.struct(*totals)).toDF(
        group_col, "_block", "_carried"
    )

    def merge_carry(name: str) -> Column:
        partials = F.col("_carried")[name], F.col(name)
        return F.coalesce(totals[name].merge(*partials), *partials).alias(name)

    joined_df = add_window_totals(blocked_df, group_col, "_block").join(
        carry_df, [group_col, "_block"]
    )
    return joined_df.select(*rows.columns, *map(merge_carry, totals))


def compute_exclusive_scan(
    values: DataFrame,
    n_positions: int,
    combine: Callable[[Column, Column], Column],
    identity: Column,
) -> DataFrame:
    """Return each ``key`` and ``place`` with ``before``, the key's prior values combined in order.

    ``values`` must have a non-null ``key``, a ``place`` less than ``n_positions`` and a ``value``.
    ``combine(earlier, later)`` must be associative, but need not be commutative.
    """
    sorted_items = F.sort_array(F.collect_list(F.struct("place", "value"))).alias(
        "items"
    )
    blocks_df = values.groupBy("key", F.expr(f"place div {FOLD_VALUES} AS place")).agg(
        sorted_items
    )
    if n_positions <= FOLD_VALUES:
        blocks_df = blocks_df.withColumn("before", identity)
    else:
        blocks_df = checkpoint(blocks_df)
        block_totals_df = blocks_df.withColumn(
            "value", F.aggregate("items.value", identity, combine)
        )
        carry_df = compute_exclusive_scan(
            block_totals_df, -(-n_positions // FOLD_VALUES), combine, identity
        )
        blocks_df = blocks_df.join(carry_df, ["key", "place"])

    def append_prefix(acc: Column, value: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), value))

    prefixes = F.aggregate("items.value", F.array("before"), append_prefix)
    zipped = F.arrays_zip(F.col("items.place").alias("place"), prefixes.alias("before"))
    return blocks_df.select("key", F.inline(zipped)).dropna(subset="place")
