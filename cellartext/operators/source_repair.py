"""Repair mojibake in text from many sources, each of which may have misdecoded UTF-8 differently.

A charset *explains* a value if the value is not ASCII and re-encoding it in that charset gives
entirely valid UTF-8. Scores are aggregated per source and column before any shuffle, and the
detected charsets are joined back, so the input rows are not shuffled however large a source is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellartext.functions.encoding import (
    WINDOWS_1252,
    is_ascii,
    build_char_to_byte_map,
    decode_mojibake,
)
from cellartext.operators.charsets import count_tied_outcomes
from cellartext.operators.joins import lookup_join
from cellartext.operators.storing import materialize

# Charsets that suppliers are known to misdecode UTF-8 as, most likely first.
SUPPLIER_CHARSETS = (
    WINDOWS_1252,
    "windows-1250",
    "ISO-8859-2",
    "windows-1251",
    "KOI8-R",
    "IBM850",
)


def detect_charsets_by_source(
    df: DataFrame, columns: Sequence[str], candidates: Sequence[str] = SUPPLIER_CHARSETS
) -> DataFrame:
    """Detect the most likely ``charset`` per ``source_id`` and ``column_name``; null if undamaged.

    The candidate that explains the most values is selected (``n_explained``, out of the
    ``n_damaged`` that any candidate explains). Ties are broken by the number of values explained
    across all of the source's columns, then by candidate order. ``confidence`` is the fraction of
    damaged values explained, divided by the number of distinct repairs among the tied candidates.
    """
    candidate_indices = range(len(candidates))
    texts_df = df.unpivot("source_id", list(columns), "column_name", "text")
    decoded_df = texts_df.withColumn(
        "read", F.explode(F.array(_build_candidate_repairs(F.col("text"), candidates)))
    )
    scores_df = decoded_df.groupBy("source_id", "column_name").agg(
        F.count_if(F.exists("read", F.isnotnull)).alias("n_damaged"),
        *(F.count(F.col("read")[i]).alias(f"score{i}") for i in candidate_indices),
        *(
            F.sum(F.crc32(F.col("read")[i]) % 2**20).alias(f"outcome{i}")
            for i in candidate_indices
        ),
    )
    ranking_entries = (
        F.struct(
            F.col(f"score{i}").alias("score"),
            F.sum(f"score{i}").over(Window.partitionBy("source_id")).alias("in_source"),
            F.lit(-i).alias("earliness"),
            F.lit(charset).alias("charset"),
            F.col(f"outcome{i}").alias("outcome"),
        )
        for i, charset in enumerate(candidates)
    )
    ranking = F.col("ranking")
    explained_fraction = F.try_divide(ranking[0]["score"], "n_damaged")
    return scores_df.withColumn(
        "ranking", F.sort_array(F.array(*ranking_entries), asc=False)
    ).select(
        "source_id",
        "column_name",
        F.when(F.col("n_damaged") > 0, ranking[0]["charset"]).alias("charset"),
        F.coalesce(explained_fraction / count_tied_outcomes(ranking), F.lit(1.0)).alias(
            "confidence"
        ),
        "n_damaged",
        ranking[0]["score"].alias("n_explained"),
    )


def repair_by_source(
    df: DataFrame,
    detected_charsets_df: DataFrame,
    columns: Sequence[str],
    candidates: Sequence[str] = SUPPLIER_CHARSETS,
) -> DataFrame:
    """Apply one repair pass to each value explained by its source and column's detected charset.

    ``n_repaired`` counts the changed values in each row. ``n_left`` counts the values that only
    another candidate explains, which are left unchanged.
    """
    charset_index = (
        F.array_position(F.lit(list(candidates)), F.col("charset")).cast("int") - 1
    )
    index_per_column = (
        F.max(F.when(F.col("column_name") == name, charset_index)) for name in columns
    )
    charset_lookup = materialize(
        detected_charsets_df.groupBy("source_id").agg(
            F.array(*index_per_column).alias("_chosen")
        )
    )

    candidate_repairs = F.transform(
        F.array(*columns), lambda text: _build_candidate_repairs(text, candidates)
    )
    decoded_df = lookup_join(df, charset_lookup, "source_id").withColumn(
        "_read", F.explode(F.array(candidate_repairs))
    )
    repairs = [
        F.get(F.col("_read")[i], F.col("_chosen")[i]) for i in range(len(columns))
    ]
    n_repaired = F.size(F.array_compact(F.array(*repairs)))
    n_damaged = F.size(
        F.filter("_read", lambda decodings: F.exists(decodings, F.isnotnull))
    )
    repaired_cols = {
        name: F.coalesce(repair, name) for name, repair in zip(columns, repairs)
    }
    count_cols = {"n_repaired": n_repaired, "n_left": n_damaged - n_repaired}
    return decoded_df.withColumns(repaired_cols | count_cols).select(
        *df.columns, *count_cols
    )


def _build_candidate_repairs(text: Column, candidates: Sequence[str]) -> Column:
    """Return each candidate's repair of the text, or null if it fails. ASCII text is skipped."""
    return F.when(
        ~is_ascii(text),
        F.array(
            *(decode_mojibake(text, build_char_to_byte_map(c)) for c in candidates)
        ),
    )
