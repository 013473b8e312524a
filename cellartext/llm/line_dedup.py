"""Remove boilerplate lines from every document except their *owner*, the first one ingested.

A line's *key* is the line with ASCII whitespace trimmed and A to Z lowercased. Only 128-bit hashes
of the keys are counted, in levelled sorted runs (:mod:`cellartext.llm.sorted_runs`). The texts are
shuffled once, to join them with the line numbers to drop.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.llm.columns import (
    WHITE_SPACE,
    bind_once,
    digest,
    lower_ascii,
    null_to_empty,
    record,
)
from cellartext.llm.sorted_runs import SortedRunStore
from cellartext.operators.joins import salted_join
from cellartext.operators.storing import Stored, store_as_table
from cellartext.session import new_work_dir

_RESULT_COLUMNS = ("text", "n_lines", "n_dropped")


class BoilerplateRule(NamedTuple):
    """The minimum length (in code points) and document count for a key to count as boilerplate."""

    min_chars: int = 40
    min_documents: int = 5


def dedup_lines(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule(), n_batches: int = 4
) -> DataFrame:
    """Deduplicate a corpus's boilerplate lines, keeping each in the largest ``doc_id`` containing it.

    The corpus is loaded into a new run store in ``n_batches`` id ranges, largest first; the number
    of batches doesn't affect the result. ``text`` is replaced with the remaining lines, ``n_lines``
    is the original line count and ``n_dropped`` is the number removed. Lines are split on LF, and
    the owner keeps all its occurrences of a line.

    A null or empty text counts as one empty line, and long texts are processed in full. Rows with
    the same id are all retained and count as one document. The same applies to rows with a null id,
    which rank below all others. Other columns pass through unless an output column replaces them.
    Empty input produces empty output.
    """
    spark = docs.sparkSession
    quantiles = [(batch_id + 1) / n_batches for batch_id in range(n_batches)]
    lines = _hash_lines(docs, rule, bounds=F.percentile_approx("doc_id", quantiles))
    bounds = (lines.metrics["bounds"] or [])[:-1]
    runs = SortedRunStore(
        spark, new_work_dir(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    remaining = lines.frame
    for batch_id, bound in enumerate(reversed(bounds)):
        runs.add(batch_id, remaining.where(F.col("doc_id") > bound))
        remaining = remaining.where((F.col("doc_id") <= bound) | F.isnull("doc_id"))
    runs.add(len(bounds), remaining)
    return _remove_boilerplate(docs, lines, runs, rule)


def dedup_batch(
    docs: DataFrame,
    runs: SortedRunStore,
    batch_id: int,
    rule: BoilerplateRule = BoilerplateRule(),
) -> DataFrame:
    """Add a batch of new documents to the persistent ``runs`` and return it without boilerplate.

    Document counts accumulate across batches, and a line's owner comes from the earliest batch that
    contains it. Otherwise this behaves like :func:`dedup_lines`. Retrying the latest batch is
    idempotent.
    """
    lines = _hash_lines(docs, rule)
    runs.add(batch_id, lines.frame)
    return _remove_boilerplate(docs, lines, runs, rule)


def _split_lines(text_col: str) -> Column:
    return F.split(null_to_empty(text_col), "\n")


def _hash_lines(docs: DataFrame, rule: BoilerplateRule, **metrics: Column) -> Stored:
    """Store the ``number`` and ``line_hash`` of each line that meets ``rule.min_chars``.

    ``text_hash`` distinguishes rows that share a ``doc_id``.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    lines = docs.select(
        "doc_id", text_hash, _split_lines("text").alias("lines")
    ).select("doc_id", "text_hash", F.posexplode("lines").alias("number", "line"))
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    long_lines = lines.where(
        F.length(F.substring(stripped, 1, rule.min_chars)) >= rule.min_chars
    )
    hashed = long_lines.withColumn("line_hash", digest(lower_ascii(stripped))).drop(
        "line"
    )
    return store_as_table(hashed, **metrics)


def _remove_boilerplate(
    docs: DataFrame, lines: Stored, runs: SortedRunStore, rule: BoilerplateRule
) -> DataFrame:
    boilerplate = runs.read().where(F.col("n_documents") >= rule.min_documents)
    occurrences = salted_join(
        lines, boilerplate.drop("n_documents"), "line_hash", "inner"
    )
    lines_to_drop = (
        occurrences.where(~F.col("doc_id").eqNullSafe(F.col("owner.doc_id")))
        .groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(F.collect_set("number").alias("lost"))
    )
    join_key = record(doc_id=F.col("doc_id"), text_hash=F.xxhash64("text"))
    keyed_docs = docs.select(F.struct("*").alias("row"), join_key.alias("key"))

    def drop_lines(doc_lines: Column) -> Column:
        dropped_indices = F.coalesce("lost", F.array())
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), dropped_indices
        )
        return record(
            text=F.array_join(
                F.transform(retained_indices, lambda i: doc_lines[i]), "\n"
            ),
            n_lines=F.size(doc_lines).cast("long"),
            n_dropped=F.size(dropped_indices).cast("long"),
        )

    result = bind_once(_split_lines("row.text"), drop_lines)
    deduped = keyed_docs.join(lines_to_drop.hint("merge"), "key", "left").select(
        "row", F.inline(F.array(result))
    )
    passthrough_cols = (
        name for name in docs.columns if name.lower() not in _RESULT_COLUMNS
    )
    return deduped.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *_RESULT_COLUMNS
    )
