"""Mix data sources to target weights using systematic sampling.

Each source's expected copy counts are accumulated into a prefix sum and shifted by a single random
offset. A document is sampled once for each integer in its interval, so its copy count is the floor
or ceiling of the expected value. Because documents are sorted by size, each source deviates from
its target by less than the size of its longest document.

The implementation uses only DataFrame operations. A large source is spread across many tasks, and
the number of sources is unbounded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.llm.columns import WORD_PATTERN, count_matches, digest, null_to_empty
from cellartext.operators.joins import lookup_join
from cellartext.operators.numbering import number_rows
from cellartext.operators.storing import checkpoint, materialize

_RUN = 2**16


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = checkpoint(docs.select("source").distinct())
    numbered = number_rows(sources, [F.asc_nulls_last("source")], "place").frame
    weight_index = (F.col("place") % len(weights)).cast("int")
    return numbered.select(
        "source", F.lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` to sample for each ``(doc_id, source, text)`` row.

    A total of ``budget`` times the corpus word count is allocated to sources by ``weight``. Each
    ``target`` is capped at ``max_copies`` times its ``source_size``, and the excess is redistributed
    to the other sources by weight. ``size`` is the document's word count, ``taken`` is the word
    count across all its copies, and ``row_digest`` is a hash of the full input row. The plan is
    deterministic for a given seed, regardless of partitioning.

    Null or empty text has size 0. A null source is treated as a regular source. Sources with no
    words or no positive weight get no copies. Rows with null or duplicate IDs count as separate
    documents, and ties in size are broken by a hash of the ID. Long texts are never truncated or
    partially sampled. Extra columns are ignored regardless of name, and empty input returns an
    empty DataFrame.
    """
    doc_sizes = docs.select(
        "doc_id",
        "source",
        count_matches(null_to_empty("text"), WORD_PATTERN).alias("size"),
        _row_digest().alias("row_digest"),
    )
    sort_keys = ["source", "size", F.xxhash64(F.lit(seed), "doc_id"), "row_digest"]
    # Wrap the source in a struct to make the join key null-safe.
    join_key = F.struct("source").alias("key")
    numbered = number_rows(checkpoint(doc_sizes), sort_keys, "place").frame.select(
        "*", join_key
    )
    source_totals = numbered.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.min("place").alias("first_place")
    )
    source_weights = (
        weights.where(F.col("weight") > 0)
        .groupBy(join_key)
        .agg(F.max("weight").alias("weight"))
    )
    sources = checkpoint(
        source_totals.join(source_weights, "key", "left").fillna(0, "weight")
    )
    targets = materialize(
        sources.withColumn(
            "target", _compute_capped_target(sources, budget, max_copies)
        )
    )

    expected_copies = F.zeroifnull(F.try_divide("target", "source_size"))
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**16)) + 0.5) / 2**16
    # The expected copy count is constant within a source, so the prefix sum reduces to a product.
    # Unlike a running sum of doubles, this does not depend on partition boundaries.
    n_before = F.col("place") - F.col("first_place")
    sum_before = n_before * expected_copies
    sum_after = (n_before + 1) * expected_copies
    copies = F.floor(sum_after + offset) - F.floor(sum_before + offset)
    return lookup_join(numbered, targets, "key").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "row_digest",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each input row by its planned copy count, preserving all columns."""
    copy_counts = (
        plan.where(F.col("copies") > 0)
        .groupBy("row_digest")
        .agg(F.sum("copies").alias("n"))
    )
    rows = docs.select(F.struct("*").alias("row"), _row_digest().alias("row_digest"))
    sampled = rows.dropDuplicates(["row_digest"]).join(copy_counts, "row_digest")
    # Explode copies in batches to avoid building a huge array for a heavily upsampled row.
    batch_start = F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(_RUN))).alias(
        "run_start"
    )
    batch_size = F.least(F.col("n") - F.col("run_start"), F.lit(_RUN))
    batches = sampled.select("row", "n", batch_start)
    return batches.select("row", F.explode(F.sequence(F.lit(1), batch_size))).select(
        "row.*"
    )


def _row_digest() -> Column:
    return digest(
        F.to_json(F.struct("*"), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"})
    )


def _compute_capped_target(
    sources: DataFrame, budget: float, max_copies: int
) -> Column:
    """Compute targets by raising the words per unit weight until no more sources hit their cap."""
    cap = max_copies * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * weight > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight).cast("decimal(38, 18)")).cast("double"),
        ).first()
        next_words_per_weight = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return F.least(words_per_weight * weight, cap.cast("double"))
        words_per_weight = next_words_per_weight
