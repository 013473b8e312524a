"""Top-k selection that keeps ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, including ties, with their rank as ``place``.

    Spark also applies the rank limit before the shuffle, so large groups are pruned map-side.
    """
    rank = F.rank().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= k)


def top_k_per_group_with_tolerance(
    df: DataFrame, group_col: str, score: Column, k: int, tolerance: float
) -> DataFrame:
    """Return the top ``k`` rows of each group, treating scores closer than ``tolerance`` as ties.

    A row's ``place`` is one plus the number of rows in its group that outscore it by ``tolerance``.
    Spark can only push down a limit on a plain rank, so scores are first ranked in buckets of twice
    the tolerance. Every row that can qualify falls in one of its group's top ``k`` + 1 buckets.
    """
    if not tolerance:
        return top_k_per_group(df, group_col, [score.desc()], k)
    bucket_window = Window.partitionBy(group_col).orderBy(
        F.floor(score / (2 * tolerance)).desc()
    )
    n_higher = F.expr(f"""count(*) OVER (PARTITION BY `{group_col}` ORDER BY _score DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND {tolerance}D PRECEDING)""")
    return (
        df.withColumns({"_score": score, "_step": F.dense_rank().over(bucket_window)})
        .where(F.col("_step") <= k + 1)
        .withColumn("place", n_higher.cast("int") + 1)
        .where(F.col("place") <= k)
        .drop("_score", "_step")
    )


def top_k_overall(
    df: DataFrame, score: Column, k: int, tolerance: float = 0
) -> DataFrame:
    """Return the top ``k`` rows overall, treating scores within ``tolerance`` as ties.

    A row's ``place`` is one plus the number of rows that outscore it by more than ``tolerance``.
    Only the top ``k`` scores are collected; each row is then compared with them without a shuffle.
    """
    top_scores_df = df.select(score.alias("_score")).orderBy(F.desc("_score")).limit(k)
    n_higher = F.size(
        F.filter("_leaders", lambda top_score: top_score - score > tolerance)
    )
    return (
        df.withColumn("_leaders", top_scores_df.agg(F.collect_list("_score")).scalar())
        .where(F.array_min("_leaders") - score <= tolerance)
        .withColumn("place", n_higher + 1)
        .drop("_leaders")
    )
