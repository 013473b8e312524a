"""Detect which character set caused the mojibake in a text column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.functions.encoding import (
    WINDOWS_1252,
    build_mojibake_pattern,
    is_ascii,
    build_char_to_byte_map,
    decode_mojibake,
)

# Single-byte character sets that UTF-8 is commonly misdecoded as, most likely first.
CANDIDATE_CHARSETS = (
    WINDOWS_1252,
    "ISO-8859-1",
    "ISO-8859-15",
    "windows-1250",
    "ISO-8859-2",
    "windows-1251",
    "KOI8-R",
    "windows-1253",
    "windows-1254",
    "macintosh",
    "IBM437",
    "IBM850",
)
UNDAMAGED_CHARSET = "UTF-8"

# A misdecoded character always appears as two or more consecutive non-ASCII characters.
_SUSPECT_RUN = r"[^\x00-\x7F]{2,}"


def detect_charsets(
    df: DataFrame,
    columns: Sequence[str],
    candidates: Sequence[str] = CANDIDATE_CHARSETS,
) -> DataFrame:
    """Detect the ``charset`` that each column was most likely misdecoded with.

    ``n_suspect`` counts the characters in runs of non-ASCII characters. Each candidate is scored by
    how many of them it converts back to valid UTF-8 (``n_explained``). The highest score wins, and
    ties go to the earlier candidate. ``confidence`` is the winner's score as a fraction of
    ``n_suspect``, divided by the number of distinct repairs that the tied candidates produce.
    ``margin`` is its lead over the ``runner_up``, also as a fraction. Runs that no candidate
    matches count towards "UTF-8", which means that the column needs no repair.
    """
    best = F.col("ranking")[0]
    second = F.col("ranking")[1]
    confidence = F.try_divide(best["score"], "n_suspect") / count_tied_outcomes(
        F.col("ranking")
    )
    margin = F.try_divide(best["score"] - second["score"], "n_suspect")
    return _rank_candidates(_count_suspect_runs(df, columns), candidates).select(
        "column_name",
        best["charset"].alias("charset"),
        F.coalesce(confidence, F.lit(1.0)).alias("confidence"),
        second["charset"].alias("runner_up"),
        F.zeroifnull(margin).alias("margin"),
        "n_suspect",
        best["score"].alias("n_explained"),
    )


def count_tied_outcomes(ranking: Column) -> Column:
    """Count the distinct ``outcome`` checksums among the entries tied for the best ``score``."""
    tied = F.filter(ranking, lambda entry: entry["score"] == ranking[0]["score"])
    return F.size(F.array_distinct(tied["outcome"]))


def _count_suspect_runs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each distinct run per column. An empty placeholder run keeps every column present."""
    texts = df.unpivot([], list(columns), "column_name", "text").where(
        ~is_ascii("text")
    )
    run = F.explode(F.regexp_extract_all("text", F.lit(_SUSPECT_RUN), 0))
    runs = (
        texts.select("column_name", run.alias("run"))
        .groupBy("column_name", "run")
        .count()
    )
    one_row = df.sparkSession.range(1, numPartitions=1)
    return runs.union(
        one_row.select(F.explode(F.lit(list(columns))), F.lit(""), F.lit(0))
    )


def _rank_candidates(runs: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Build a per-column ``ranking`` of the candidates and "UTF-8", highest score first."""

    def count_explained(charset: str) -> Column:
        rest = F.regexp_replace(
            "run", build_mojibake_pattern(build_char_to_byte_map(charset)), ""
        )
        return F.length("run") - F.length(rest)

    def weighted_sum(n_chars: Column) -> Column:
        return F.sum(F.col("count") * n_chars)

    utf8_score = F.when(F.array_max("explained") == 0, F.length("run")).otherwise(0)
    scores = [utf8_score, *(F.col("explained")[i] for i in range(len(candidates)))]
    repairs = [
        F.lit(""),
        *(decode_mojibake("run", build_char_to_byte_map(name)) for name in candidates),
    ]
    entries = (
        F.struct(
            weighted_sum(scores[i]).alias("score"),
            F.lit(-i),
            F.lit(name).alias("charset"),
            F.zeroifnull(F.bit_xor(F.crc32(repairs[i]))).alias("outcome"),
        )
        for i, name in enumerate([UNDAMAGED_CHARSET, *candidates])
    )
    ranking = F.sort_array(F.array(*entries), asc=False)
    scored_runs = runs.withColumn(
        "explained", F.array(*map(count_explained, candidates))
    )
    return scored_runs.groupBy("column_name").agg(
        weighted_sum(F.length("run")).alias("n_suspect"), ranking.alias("ranking")
    )
