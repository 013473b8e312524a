"""Bucket short reviews into documents that are long enough to model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.operators.numbering import number_within_groups


def bucket_number(seq: Column, bucket_size: int) -> Column:
    """Return the 1-based bucket number for the 1-based row number ``seq``."""
    return F.call_function("div", seq + (bucket_size - 1), F.lit(bucket_size))


def assign_buckets(reviews: DataFrame, group_col: str, bucket_size: int) -> DataFrame:
    """Add ``seq``, the row number within each group ordered by review_id, and its ``bucket``."""
    numbered = number_within_groups(reviews, group_col, ["review_id"], "seq").drop(
        "group_size"
    )
    return numbered.withColumn("bucket", bucket_number(F.col("seq"), bucket_size))
