"""Stratified sampling with exact sample sizes."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellartext.operators.numbering import number_within_groups


def sample_stratified(
    df: DataFrame,
    stratum_col: str,
    inverse_fractions: Mapping[str, int],
    key: str,
    seed: int,
) -> DataFrame:
    """Sample exactly one in ``inverse_fractions[stratum]`` rows per stratum, without replacement.

    Sample sizes are rounded half to even. Rows are ordered by a seeded hash of their unique
    ``key``, so the sample is deterministic regardless of partitioning or task retries.
    """
    inverse_fraction = F.create_map(
        *map(F.lit, chain.from_iterable(inverse_fractions.items()))
    )[F.col(stratum_col)]
    numbered_df = number_within_groups(
        df, stratum_col, [F.xxhash64(F.lit(seed), key), key], "_draw"
    )
    sampled_df = numbered_df.where(
        F.col("_draw") <= F.bround(F.col("group_size") / inverse_fraction)
    )
    return sampled_df.select(*df.columns)
