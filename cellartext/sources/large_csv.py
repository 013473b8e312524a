"""Parallel reader for large CSV files with multi-line fields.

Spark reads such a file in a single task, because a reader starting mid-file can't tell whether it
is inside a quoted field. That depends only on the parity of the preceding quote count, so this
module reads the files as plain lines using Spark's usual byte-range splits. Each range counts its
quotes and its record starts for both possible initial states, inside and outside quotes. A prefix
scan over the ranges then determines each line's quote state and record number. Only the lines of
multi-line records are shuffled.

Quote characters must appear only in quoted fields, as required by RFC 4180.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.functions import csv_text
from cellartext.operators.joins import lookup_join
from cellartext.operators.scans import Running, add_exclusive_running_totals
from cellartext.operators.storing import Stored, materialize, store_as_table
from cellartext.sources.schemas import Schema

# Running totals within a byte range, including the current line: the quote count, and the number
# of record starts assuming the range begins outside or inside quotes.
_RUNNING_TOTAL_COLUMNS = ("quotes", "if_outside", "if_inside")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 CSV files as ``file``, 1-based ``record_no`` and ``record``, skipping headers.

    Lines may end in LF or CRLF, and empty lines between records are skipped. Raises ``ValueError``
    if a file ends inside a quoted field.
    """
    raw_lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"),
    )
    totals_ddl = ", ".join(f"{name} bigint" for name in _RUNNING_TOTAL_COLUMNS)
    schema = f"file string, start bigint, line string, place bigint, own_quotes bigint, {totals_ddl}"
    # Materialize the lines: a rescan could use different splits if executors are added or removed.
    lines_df = store_as_table(
        raw_lines_df.mapInArrow(_add_running_totals, schema), codec="zstd"
    ).frame
    lines_df = lines_df.withColumn("range", F.struct("file", "start"))

    cumulative_quotes = F.col("quotes_before") + F.col("quotes")
    numbered_df = lookup_join(
        lines_df, _compute_range_offsets(lines_df), "range"
    ).withColumns(
        {
            "record_no": F.col("records_before") + _count_record_starts() - 1,
            "is_whole": (cumulative_quotes % 2 == 0) & (F.col("own_quotes") % 2 == 0),
        }
    )
    single_line_df = numbered_df.where(
        F.col("is_whole") & ~F.col("line").isin("", "\r")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("start", "place", "line")))[
        "line"
    ]
    by_record = numbered_df.where("NOT is_whole").groupBy("file", "record_no")
    multi_line_df = by_record.agg(F.array_join(sorted_lines, "\n"))
    records_df = (
        single_line_df.select("file", "record_no", "line")
        .union(multi_line_df)
        .where("record_no > 0")
    )
    line_without_cr = F.expr(
        "if(endswith(line, '\\r'), left(line, length(line) - 1), line)"
    )
    return records_df.select("file", "record_no", line_without_cr.alias("record"))


def read_large_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Parse :func:`read_records` by position into typed columns, after ``file`` and ``record_no``.

    Strings are trimmed, and blank or NA values become null. Missing and unparseable values also
    become null and flag the record as ``malformed``. Extra fields set the same flag.
    """
    fields_df = read_records(spark, path).withColumn(
        "fields", csv_text.fields("record")
    )
    string_cols = {
        name: csv_text.field_value(F.get("fields", i)) for i, name in enumerate(schema)
    }
    typed_cols = {
        name: csv_text.cast_value(F.col(name), dtype) for name, dtype in schema.items()
    }
    is_malformed = F.size("fields") != len(schema)
    for name, typed_col in typed_cols.items():
        is_malformed |= F.col(name).isNotNull() & typed_col.isNull()
    parsed_df = fields_df.withColumns(string_cols).withColumns(
        typed_cols | {"malformed": is_malformed}
    )
    return parsed_df.select("file", "record_no", *schema, "malformed")


def _add_running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's position in its range, its quote count and ``_RUNNING_TOTAL_COLUMNS``."""
    current_range = None
    carry = np.zeros(1 + len(_RUNNING_TOTAL_COLUMNS), np.int64)
    for lines in (chunk for batch in batches for chunk in _split_by_range(batch)):
        if (range_key := (lines["file"][0], lines["start"][0])) != current_range:
            current_range = range_key
            carry = np.zeros_like(carry)
        quote_counts = np.asarray(pc.count_substring(lines["line"], '"'), np.int64)
        is_nonempty = ~np.asarray(pc.is_in(lines["line"], pa.array(["", "\r"])))
        odd_parity = (carry[1] + quote_counts.cumsum() - quote_counts) % 2 == 1
        increments = (
            np.ones_like(quote_counts),
            quote_counts,
            is_nonempty & ~odd_parity,
            is_nonempty & odd_parity,
        )
        positions, *totals = cumulative = carry[:, None] + np.cumsum(increments, axis=1)
        carry = cumulative[:, -1]
        column_names = [
            *lines.schema.names,
            "place",
            "own_quotes",
            *_RUNNING_TOTAL_COLUMNS,
        ]
        yield pa.record_batch(
            [*lines.columns, positions, quote_counts, *totals], names=column_names
        )


def _split_by_range(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    change_masks = (
        pc.not_equal(batch[name][1:], batch[name][:-1]) for name in ("file", "start")
    )
    boundaries = [0, *(np.flatnonzero(pc.or_(*change_masks)) + 1), len(batch)]
    return (batch.slice(start, end - start) for start, end in pairwise(boundaries))


def _compute_range_offsets(lines_df: DataFrame) -> Stored:
    """Compute the ``quotes_before`` and ``records_before`` offsets of each range in its file."""
    ranges = materialize(
        lines_df.groupBy("file", "start").agg(
            *(F.max(c).alias(c) for c in _RUNNING_TOTAL_COLUMNS)
        )
    )
    file_totals_df = ranges.frame.groupBy("file").agg(F.sum("quotes").alias("quotes"))
    if unterminated := file_totals_df.where("quotes % 2 = 1").first():
        raise ValueError(f"{unterminated.file} ends inside quotes.")

    def add_prefix_sum(df: DataFrame, output_col: str, value: Column) -> DataFrame:
        summed_df = add_exclusive_running_totals(
            df, "file", "start", ranges.rows, **{output_col: Running(value)}
        )
        return summed_df.fillna(0, output_col)

    quote_offsets_df = add_prefix_sum(ranges.frame, "quotes_before", F.col("quotes"))
    offsets_df = add_prefix_sum(
        quote_offsets_df, "records_before", _count_record_starts()
    )
    return materialize(
        offsets_df.select(
            F.struct("file", "start").alias("range"), "quotes_before", "records_before"
        )
    )


def _count_record_starts() -> Column:
    return F.expr("if(quotes_before % 2 = 0, if_outside, if_inside)")
