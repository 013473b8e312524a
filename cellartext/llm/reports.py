"""Compact reports for the text-rewriting operators, with counts and digests instead of full texts.

They allow comparing two runs, or a run and its audit, without transferring the corpus.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cellartext.llm.chat_template import (
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from cellartext.llm.conversation_repair import repair_conversations
from cellartext.llm.line_dedup import dedup_lines
from cellartext.llm.periodic_runs import find_periodic_runs, get_most_repeated_run
from cellartext.llm.reply_trees import turns_to_paths

_REPAIR_COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def build_chat_report(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and report counts and digests of the result."""
    parsed_df = format_conversations(turns_to_paths(turns)).select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, most repeated run, and run and collapsed-text digests."""
    runs_df = find_periodic_runs(docs.select("doc_id", "text"))
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    return runs_df.withColumn("top", get_most_repeated_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def build_line_dedup_report(docs: DataFrame) -> DataFrame:
    """Report each document's original and dropped line counts, and a digest of the output text."""
    deduplicated = dedup_lines(docs.select("doc_id", "text"))
    text_digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", text_digest)


def build_repair_report(
    turns: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Report each conversation's fault counts, repair ``cost`` and ``audit``, and output digest.

    The digest covers the repaired turns as ``role:text`` lines. A ``conv_id`` that appears only in
    ``expected`` is reported as an empty conversation.
    """

    def sum_over_edits(get_value: Callable[[Column], Column]) -> Column:
        values = F.transform(
            "edits", lambda edit: F.zeroifnull(get_value(edit).cast("long"))
        )
        return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def count_faults(fault: str) -> Column:
        return sum_over_edits(lambda edit: edit["fault"] == fault).alias(fault)

    retained_edits = F.filter("edits", lambda edit: edit["edit"] != "D")
    lines = F.transform(
        retained_edits, lambda edit: F.concat_ws(":", edit["role"], edit["text"])
    )
    segments = repair_conversations(turns).select(
        "conv_id",
        sum_over_edits(lambda edit: edit["missing_before"]).alias("gaps"),
        *map(count_faults, ("blank", "duplicate", "truncated")),
        sum_over_edits(lambda edit: edit["out_of_order"]).alias("illegal"),
        sum_over_edits(lambda edit: edit["cost"]).alias("cost"),
        F.array_join("edits.edit", "").alias("audit"),
        F.array_join(lines, "\n").cast("binary").alias("repaired"),
        "segment",
        "is_whole",
    )
    hashed = segments.where("is_whole").withColumn(
        "repaired_sha256", F.sha2("repaired", 256)
    )
    unsplit_df = hashed.drop("repaired", "segment", "is_whole")
    report = unsplit_df.union(
        _merge_segments(segments.where("NOT is_whole"), unsplit_df)
    )
    if expected is None:
        return report
    expected_ids = expected.select(F.col("conv_id").alias("expected_id")).distinct()
    joined = report.join(
        expected_ids, F.col("conv_id").eqNullSafe(F.col("expected_id")), "full"
    )
    string_defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    full_report = joined.withColumn(
        "conv_id", F.coalesce("conv_id", "expected_id")
    ).drop("expected_id")
    return full_report.fillna(dict.fromkeys(_REPAIR_COUNT_COLUMNS, 0) | string_defaults)


def _merge_segments(segments: DataFrame, template_df: DataFrame) -> DataFrame:
    """Merge segments into one row per conversation, streaming them as SHA-256 is sequential."""
    schema = to_arrow_schema(template_df.schema)

    def merge_conversation(conv_id: object, rows: Iterator[dict]) -> dict:
        counts, audit = dict.fromkeys(_REPAIR_COUNT_COLUMNS, 0), []
        hasher, separator = hashlib.sha256(), b""
        for row in rows:
            counts = {name: count + row[name] for name, count in counts.items()}
            audit.append(row["audit"])
            if row["repaired"]:
                hasher.update(separator + row["repaired"])
                separator = b"\n"
        string_fields = {"audit": "".join(audit), "repaired_sha256": hasher.hexdigest()}
        return {"conv_id": conv_id, **counts, **string_fields}

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for group in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist([merge_conversation(*group)], schema)

    sorted_df = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_df.mapInArrow(merge_partition, template_df.schema)
