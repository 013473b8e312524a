"""Estimates from fixed-size sketches, for when exact counts would need a large shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**13 HyperLogLog registers have a standard error of about 1.2%.
_LOG_REGISTERS = 13
# A frequent-items sketch with m slots has an error of at most 3.5 / m of the total count.
_SLOTS_PER_SHARE = 8
# Per-task sketches are merged in two stages: first into this many per group, then into one.
_MERGE_FAN_IN = 256


def estimate_vocabulary_sizes(words_df: DataFrame, group_col: str) -> DataFrame:
    """Return each group's exact word count ``n_words`` and approximate ``n_distinct``."""
    approx_distinct = F.hll_sketch_estimate(F.hll_sketch_agg("word", _LOG_REGISTERS))
    return words_df.groupBy(group_col).agg(
        F.count("*").alias("n_words"), approx_distinct.alias("n_distinct")
    )


def find_frequent_items(
    df: DataFrame, group_col: str, item_col: str, inverse_support: int
) -> DataFrame:
    """Return items that make up at least ``1 / inverse_support`` of their group, with count ``n``.

    There are no false negatives. ``n`` never underestimates the true count, and overestimates it by
    less than half the threshold.
    """
    max_items = F.lit(2 * inverse_support)
    n_slots = F.lit(_SLOTS_PER_SHARE * inverse_support)
    sketch = F.call_function("approx_top_k_accumulate", F.col(item_col), n_slots).alias(
        "sketch"
    )
    salted_df = df.withColumn("merger", F.spark_partition_id() % _MERGE_FAN_IN)
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), n_slots)
    top_items = F.call_function(
        "approx_top_k_estimate", merged_sketch, max_items
    ).alias("leaders")
    partial_df = salted_df.groupBy(group_col, "merger").agg(
        F.count("*").alias("total"), sketch
    )
    merged_df = partial_df.groupBy(group_col).agg(
        F.sum("total").alias("total"), top_items
    )
    items_df = merged_df.select(
        group_col, "total", F.inline("leaders").alias(item_col, "n")
    )
    return items_df.where(F.col("n") * inverse_support >= F.col("total")).drop("total")
