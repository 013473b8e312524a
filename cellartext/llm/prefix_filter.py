"""Exact candidate generation by prefix filtering, for texts that sketches cannot separate.

Under a global shingle ordering, two similar sets must share a shingle in their prefixes (Chaudhuri,
Ganti and Kaushik, 2006). Shingles are sorted by ascending document frequency, so boilerplate shared
by thousands of otherwise different texts falls outside the prefix and produces no buckets.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellartext.llm.arrays import CHUNK_BYTES, make_text_udf
from cellartext.llm.shingles import compute_shingle_sets
from cellartext.operators.ragged import to_list_array, get_parent_indices


def build_prefix_postings(
    texts: DataFrame, n_bytes: int, min_percent: int
) -> DataFrame:
    """Build ``(bucket, node, room)`` postings from distinct ``(node, text)`` rows.

    ``n_bytes`` is the total size of the texts. Any two texts with a similarity of at least
    ``min_percent`` share the bucket of their first common shingle. ``room`` is the number of
    shingles from that position onward, which is an upper bound on their overlap. Each posting also
    includes the text's ``n_shingles`` and ``centrality``.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(n_bytes // CHUNK_BYTES + 1, 16 * n_partitions)
    blocks = texts.select(
        F.pmod(F.xxhash64("node"), F.lit(n_blocks)).alias("block"),
        "node",
        "centrality",
        "text",
    )
    # Pre-aggregate by block, so even a shingle found in every text has only one row per block.
    block_counts = (
        blocks.select("block", explode_shingles("text"))
        .groupBy("block", "shingle")
        .count()
    )
    frequency = F.sum("count").over(Window.partitionBy("shingle")).alias("frequency")
    shingle_freqs = block_counts.select(
        F.col("block").alias("of_block"), "shingle", frequency
    )

    def extract_prefixes(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        shingle_sets = compute_shingle_sets(block["text"].combine_chunks())
        shingles = shingle_sets.values.view(np.int64)
        text_idx = get_parent_indices(shingle_sets.lengths())
        matched_freqs = frequencies["frequency"].take(
            pc.index_in(shingles, frequencies["shingle"])
        )
        doc_freqs = matched_freqs.fill_null(1).to_numpy()
        order = np.lexsort((doc_freqs, text_idx))
        max_overlap = shingle_sets.offsets[text_idx + 1] - np.arange(len(text_idx))
        n_shingles = shingle_sets.lengths()[text_idx]
        keep_mask = (100 * max_overlap >= min_percent * n_shingles) & (
            doc_freqs[order] > 1
        )
        return pa.table(
            {
                "bucket": shingles[order][keep_mask],
                "node": block["node"].take(text_idx[keep_mask]),
                "centrality": block["centrality"].take(text_idx[keep_mask]),
                "n_shingles": n_shingles[keep_mask],
                "room": max_overlap[keep_mask],
            }
        )

    cogrouped = blocks.groupBy("block").cogroup(
        shingle_freqs.where("frequency > 1").groupBy("of_block")
    )
    return cogrouped.applyInArrow(
        extract_prefixes,
        "bucket bigint, node bigint, centrality bigint, n_shingles bigint, room bigint",
    )


def explode_shingles(text_col: str) -> Column:
    """Explode a text column into one row per distinct ``shingle`` hash."""
    return F.explode(
        make_text_udf(_compute_shingle_arrays, "array<bigint>")(text_col)
    ).alias("shingle")


def _compute_shingle_arrays(texts: pa.Array) -> pa.Array:
    shingle_sets = compute_shingle_sets(texts)
    return to_list_array(shingle_sets.values.view(np.int64), shingle_sets.lengths())
