"""Detect benchmark passages in documents, even when they are partial, reformatted or edited.

Each benchmark item is split into overlapping character windows. A document is contaminated if it
contains any window within that window's edit budget, after normalizing case, whitespace and
punctuation. Windows are matched by q-gram filtering and banded alignment
(:mod:`cellartext.llm.qgrams`), which has no false negatives.

Tasks build a sharded index of the windows, and every executor memory-maps all shards. The documents
are therefore scanned once regardless of benchmark size and are never shuffled or persisted, so
frequent passages and large groups of duplicates cannot cause skew.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellartext.llm.arrays import (
    to_struct_array,
    make_text_udf,
    broadcast_with_worker_cache,
)
from cellartext.llm.columns import record, with_struct_fields
from cellartext.llm.mapped_files import MappedFolder, open_mapped
from cellartext.llm.qgrams import TextNormalizer, QGramIndex, index_patterns
from cellartext.operators.ragged import to_list_array
from cellartext.operators.storing import materialize

# Target number of windows per shard: about 4 MB of text, producing a 120 MB shard.
SHARD_WINDOWS = 2**18
# Every executor stores all shards on local disk, so cap the total at about 16 GB of shards.
MAX_WINDOWS = 2**25


class MatchRule(NamedTuple):
    """Parameters for matching benchmark passages, with lengths in normalized characters.

    A passage of ``window + stride - 1`` characters always contains a full window; with the defaults
    that is about thirteen words. Shorter items must match in full. Items shorter than
    ``exact_below`` must match exactly and on word boundaries, since a single character would change
    their meaning.
    """

    window: int = 64
    stride: int = 16
    exact_below: int = 24
    edit_rate: float = 0.1
    q: int = 8

    def windows_of(self, item: str) -> list[str]:
        """Split a normalized item into sliding windows, the last aligned with the item's end."""
        last_start = max(len(item) - self.window, 0)
        return [
            item[i : i + self.window]
            for i in (*range(0, last_start, self.stride), last_start)
            if item
        ]

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each window length."""
        max_edits = np.minimum(
            (self.edit_rate * lengths).astype(int), lengths // self.q - 1
        )
        return np.where(lengths < self.exact_below, 0, max_edits)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` by searching each full ``text`` for benchmark items.

    ``benchmark`` has the columns ``(item_id, text)``. ``leaks`` has one entry per matched
    ``item_id``, with the ``start`` and ``end`` (in code points) of the span from its first to its
    last window, the number of matched windows and the ``edits`` of the closest match. There is no
    minimum item length, so an item that is just a common word flags many documents.

    A null or empty text is never contaminated, and an item with no letters or digits matches
    nothing. Items with identical text are all reported, and items with a duplicate or null id are
    merged into one entry. Rows are evaluated independently. Existing columns with the two output
    names are replaced, and all others are preserved. An empty benchmark flags no rows, and empty
    input produces empty output.
    """
    if not 0 < rule.q <= rule.exact_below <= rule.window:
        raise ValueError("Expected 0 < q <= exact_below <= window.")
    get_normalizer = broadcast_with_worker_cache(
        docs.sparkSession, None, lambda _: TextNormalizer()
    )

    def split_into_windows(texts: pa.Array) -> pa.Array:
        code_points, _ = get_normalizer()(texts.to_pylist())
        items = code_points.astype("<u4").tobytes().decode("utf-32-le").split("\0")[:-1]
        return pa.array(
            (rule.windows_of(item.strip()) for item in items), pa.list_(pa.string())
        )

    windows = F.explode_outer(
        make_text_udf(split_into_windows, "array<string>")("text")
    ).alias("window")
    shards = _write_index_shards(
        benchmark.select("item_id", windows).dropna(subset="window"), rule
    )

    def find_leaks(texts: pa.Array) -> pa.Array:
        return _group_hits_by_item(
            pa.concat_tables(
                _find_window_matches(texts, get_normalizer(), shards, rule)
            ),
            len(texts),
        )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    leaks_type = f"""array<struct<
        item_id: {id_type}, start: bigint, end: bigint, n_windows: bigint, edits: bigint
    >>"""
    leaks = (
        make_text_udf(find_leaks, leaks_type)("text")
        if shards
        else F.array().cast(leaks_type)
    )
    return with_struct_fields(docs, record(leaks=leaks)).withColumn(
        "contaminated", F.size("leaks") > 0
    )


def _write_index_shards(windows: DataFrame, rule: MatchRule) -> list[str]:
    """Index the windows, distribute the shard files to the executors and return their names.

    Windows shorter than q are sharded by length, and each is indexed as a single gram.
    """
    spark = windows.sparkSession
    distinct_windows = materialize(windows.distinct())
    if distinct_windows.rows > MAX_WINDOWS:
        raise ValueError(
            f"The benchmark has {distinct_windows.rows} windows; the limit is {MAX_WINDOWS}."
        )
    folder = MappedFolder.of(spark, "qgrams")

    def write_shard(shard: pa.Table) -> pa.Table:
        patterns = shard["window"].to_pylist()
        budgets = rule.budgets(np.array([len(pattern) for pattern in patterns]))
        index = index_patterns(
            patterns, budgets, min(len(patterns[0]), rule.q), rule.window
        )
        item_ids = to_list_array(shard["item_id"].combine_chunks(), [len(shard)])
        return pa.table(
            {"name": [folder.write(index.append_column("item_ids", item_ids))]}
        )

    q = F.least(F.length("window"), F.lit(rule.q))
    bucket = F.pmod(
        F.xxhash64("item_id", "window"),
        F.lit(distinct_windows.rows // SHARD_WINDOWS + 1),
    )
    shards = distinct_windows.frame.groupBy(q, F.when(q == rule.q, bucket))
    file_names = [
        row.name for row in shards.applyInArrow(write_shard, "name string").collect()
    ]
    folder.distribute(spark, file_names)
    return file_names


def _find_window_matches(
    texts: pa.Array, normalizer: TextNormalizer, shards: list[str], rule: MatchRule
) -> Iterator[pa.Table]:
    """Yield one table per shard with the matches of its windows in the texts."""
    # Separate the texts by more than the largest edit budget so that no alignment spans two of them.
    gap = int(rule.budgets(np.array(rule.window))) + 1
    code_points, (source_offsets, text_starts) = normalizer(texts.to_pylist(), gap)
    for shard_id, shard in enumerate(map(open_mapped, shards)):
        index = QGramIndex(shard, band_step=gap)
        window_ids, ends, edits = index.find(code_points)
        starts = ends - index.lengths[window_ids]
        first, middle, last = source_offsets.take(
            [starts, (starts + ends) // 2, ends - 1], mode="clip"
        )
        row_ids = np.searchsorted(text_starts, middle, "right") - 1
        hits = {
            "row": row_ids,
            "item_id": shard["item_ids"].values.take(window_ids),
            "window": window_ids * len(shards) + shard_id,
            "start": np.maximum(first - text_starts[row_ids], 0),
            "end": np.minimum(last + 1, text_starts[row_ids + 1] - gap)
            - text_starts[row_ids],
            "edits": edits.astype(np.int64),
        }
        on_word_boundaries = (
            code_points.take([starts - 1, ends], mode="wrap") <= ord(" ")
        ).all(axis=0)
        yield pa.table(hits).filter(
            on_word_boundaries | (ends - starts >= rule.exact_below)
        )


def _group_hits_by_item(hits: pa.Table, n_rows: int) -> pa.Array:
    aggregations = [
        ("start", "min"),
        ("end", "max"),
        ("window", "count_distinct"),
        ("edits", "min"),
    ]
    aggregated = hits.group_by(["row", "item_id"], use_threads=False).aggregate(
        aggregations
    )
    aggregated = aggregated.sort_by([("row", "ascending"), ("item_id", "ascending")])
    row_ids, *fields = (column.combine_chunks() for column in aggregated.columns)
    leaks = to_struct_array(
        **dict(zip(["item_id", "start", "end", "n_windows", "edits"], fields))
    )
    return to_list_array(leaks, np.bincount(row_ids, minlength=n_rows))
