"""Exact cosine similarity self-join for short documents, using prefix filtering.

Two documents are *linked* if their cosine similarity reaches the threshold. Two linked unit vectors
each have at most ``1 - threshold**2`` of their squared norm in terms that the other lacks (Bayardo,
Ma and Srikant, 2007). With terms sorted globally, rarest first, a *path* is a subsequence of a
document's terms that skips no more than that amount. The first few terms that two linked documents
share therefore form a path in both, and the unskipped fractions of their squared norms multiply to
at least ``threshold**2``.

The inverted index has one bucket per path, starting with single-term paths. A bucket is split by
extending its path for as long as that saves comparisons: by Spark while the bucket is oversized,
and then locally within the task. This keeps buckets small as the table grows, even if every term
is frequent. A pair is counted only in the bucket of its first shared terms, so tasks can emit link
counts and spanning forests instead of pairs.

Duplicate vectors are searched only once. An oversized bucket that no further term can split holds
distinct but mutually similar documents. Its links must be counted pairwise, in tiles of bounded
size.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cellartext.operators.batches import SparseRows
from cellartext.operators.components import connected_components, find_local_components
from cellartext.operators.copies import directions_with_copies, originals
from cellartext.operators.joins import lookup_join, repartition_by_size
from cellartext.operators.matrix import TermMatrix
from cellartext.operators.packing import Packing
from cellartext.operators.ragged import (
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    iter_equal_key_pairs,
    concat_ranges,
    iter_slices_by_cost,
)
from cellartext.operators.storing import Stored, checkpoint, materialize, store_as_table

log = logging.getLogger(__name__)

# A bucket with more postings than this is oversized. A tile holds at most twice as many.
TILE_POSTINGS = 2048
# Cosines are rounded to this many decimals before they are compared with the threshold.
DECIMALS = 9
# Approximate cost of generating one posting, measured in comparisons.
_POSTING_COST = 2
_GROUP_POSTINGS = 2**14
_GROUPS_PER_TASK = 16
_CHUNK_SIZE = 2**20
# Minimum paths and maximum distinct terms for comparing a bucket by dense matrix multiplication.
_DENSE_PATHS, _DENSE_TERMS = 20, 1024
_TOLERANCE = 1e-7

_ArrayOrColumn = np.ndarray | Column
_VectorReader = Callable[[pa.Array], SparseRows]
_LinkReporter = Callable[[pa.Table, Iterator[np.ndarray]], pa.Table]


def find_similarity_classes(matrix: TermMatrix, threshold: float) -> DataFrame:
    """Return each ``document`` with its ``n_links``, ``class_id`` and ``class_size``.

    A class is a connected component of the similarity graph, identified by its smallest document.
    Duplicates are linked to each other, the threshold is inclusive, and zero vectors have no links.
    """
    packing = Packing.of(matrix)
    unit_vectors = directions_with_copies(matrix, packing)
    reader = _make_vector_reader(packing, matrix.n_terms)
    schema = "document bigint, root bigint, n bigint"
    summaries = checkpoint(
        _run_similarity_join(
            originals(unit_vectors), reader, threshold, _summarise_links, schema
        )
    )
    classes = connected_components(summaries.select("document", "root")).toDF(
        "original", "class_id"
    )
    degrees = summaries.groupBy(F.col("document").alias("original")).agg(
        F.sum("n").alias("n_others")
    )
    documents = unit_vectors.select("document", "original", "copies")
    linked = lookup_join(
        documents, materialize(degrees.join(classes, "original")), "original"
    )
    labelled = checkpoint(
        linked.select(
            "document",
            (F.zeroifnull("n_others") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("class_id", "original").alias("class_id"),
        )
    )
    sizes = (
        labelled.where("n_links > 0")
        .groupBy("class_id")
        .agg(F.count("*").alias("class_size"))
    )
    with_sizes = lookup_join(labelled, materialize(sizes), "class_id").fillna(
        {"class_size": 1}
    )
    return with_sizes.select(*labelled.columns, "class_size")


def find_similar_pairs(matrix: TermMatrix, threshold: float) -> DataFrame:
    """Return each linked pair once, as documents ``a`` and ``b``. Use when links are few."""
    vectors = matrix.unit_length().vectors().where(F.array_max("values") > 0)
    packing = Packing.of(matrix)
    packed = packing.packed(vectors).withColumn("copies", F.lit(1))
    return _run_similarity_join(
        packed,
        _make_vector_reader(packing, matrix.n_terms),
        threshold,
        _links_to_pairs,
        "a long, b long",
    )


def _make_vector_reader(packing: Packing, n_terms: int) -> _VectorReader:
    """Return a function that unpacks vectors within a task and renumbers their terms rarest first.

    It appends a zero-weight sentinel term to every vector, which terminates the paths of pairs
    that share no further terms.
    """

    def read_vectors(vectors: pa.Array) -> SparseRows:
        cells = packing.unpack(vectors)
        row = get_parent_indices(cells.sizes() + 1)
        starts = lengths_to_offsets(cells.sizes())
        reversed_idx = (
            (starts[:-1] + starts[1:] - 1)[cells.row]
            - np.arange(len(cells.row))
            + cells.row
        )
        column = np.full(len(row), n_terms)
        value = np.zeros(len(row))
        column[reversed_idx], value[reversed_idx] = (
            n_terms - 1 - cells.column,
            cells.value,
        )
        return SparseRows(row, column, value, cells.n_rows)

    return read_vectors


def _run_similarity_join(
    vectors: DataFrame,
    reader: _VectorReader,
    threshold: float,
    reporter: _LinkReporter,
    schema: str,
) -> DataFrame:
    """Apply ``reporter`` to each group of postings and the links counted in that group."""
    if not 10**-DECIMALS <= threshold <= 1:
        raise ValueError("The threshold must lie above 0 and be at most 1.")

    def search_group(rows: pa.Table) -> pa.Table:
        return reporter(rows, _find_links_in_tiles(rows, reader, threshold))

    levels = _iter_final_postings(vectors, reader, threshold)
    results = (
        _group_by_tile(*level).applyInArrow(search_group, schema) for level in levels
    )
    return reduce(DataFrame.union, results)


def _iter_final_postings(
    vectors: DataFrame, reader: _VectorReader, threshold: float
) -> Iterator[tuple[DataFrame, int]]:
    """Yield, per path length, the final postings and an upper bound on their rows after tiling.

    A posting is final if its path is not extended further. Each has a ``bucket`` and ``n_parts``,
    the number of parts that the bucket is split into for tiling.
    """
    empty_path = {
        "bucket": F.lit(""),
        "depth": F.lit(0),
        "place": F.lit(-1),
        "skipped": F.lit(0.0),
    }
    postings = _extend_postings(vectors.withColumns(empty_path), reader, threshold)
    aggregates = F.count("*").cast("double").alias("size"), F.min("skipped").alias(
        "least"
    )
    has_candidate = _can_reach_threshold(F.col("skipped"), F.col("least"), threshold)
    has_pairs = _can_reach_threshold(F.col("least"), F.col("least"), threshold)
    bucket_stats = postings.frame.groupBy("bucket").agg(*aggregates)
    while True:
        oversized = materialize(bucket_stats.where(F.col("size") > TILE_POSTINGS))
        log.debug(
            "%d postings, of which %d buckets are crowded",
            postings.rows,
            oversized.rows,
        )
        if not oversized.rows:
            yield postings.frame.withColumn("n_parts", F.lit(1)), postings.rows
            return
        oversized_postings = lookup_join(postings.frame, oversized, "bucket", "inner")
        extended = _extend_postings(
            oversized_postings.where(has_candidate), reader, threshold
        )
        children = store_as_table(
            extended.frame.groupBy("parent", "bucket").agg(*aggregates)
        ).frame
        by_parent = children.where(has_pairs).groupBy("parent")
        split_costs = by_parent.agg(
            F.sum(_estimate_bucket_cost(F.col("size"), _POSTING_COST))
        )
        with_costs = oversized.frame.join(
            split_costs.toDF("bucket", "cost"), "bucket", "left"
        )
        should_tile = F.col("cost") >= _estimate_bucket_cost(F.col("size"), 0)
        n_parts = F.when(should_tile, F.ceil(F.col("size") / TILE_POSTINGS)).otherwise(
            0
        )
        plans = materialize(
            with_costs.select("bucket", "size", n_parts.alias("n_parts")),
            n_tiled=F.sum(F.col("size") * F.col("n_parts")),
        )
        planned = lookup_join(postings.frame, plans, "bucket").fillna({"n_parts": 1})
        yield planned.where("n_parts > 0"), postings.rows + int(
            plans.metrics["n_tiled"]
        )
        to_split = materialize(
            plans.frame.where("n_parts = 0").select(F.col("bucket").alias("parent"))
        )
        postings = replace(
            extended, frame=lookup_join(extended.frame, to_split, "parent", "semi")
        )
        bucket_stats = lookup_join(children, to_split, "parent", "semi").drop("parent")


def _extend_postings(
    postings: DataFrame, reader: _VectorReader, threshold: float
) -> Stored:
    """Generate a posting for every one-term path extension, each with its ``parent`` bucket."""

    @F.arrow_udf("array<struct<term: bigint, place: bigint, skipped: double>>")
    def extend_paths(
        vectors: pa.Array, position: pa.Array, skipped: pa.Array
    ) -> pa.Array:
        cells = reader(vectors)
        index = _PrefixIndex(cells, threshold)
        paths, parent = index.extended(index.paths(position, skipped))
        fields = (
            cells.column[paths.cell],
            paths.cell - index.starts[paths.row],
            paths.skipped,
        )
        structs = pa.StructArray.from_arrays(fields, ["term", "place", "skipped"])
        return to_list_array(structs, np.bincount(parent, minlength=len(position)))

    extensions = F.inline(extend_paths("vector", "place", "skipped"))
    vector_cols = ("document", "copies", "vector")
    extended = postings.select(
        *vector_cols, F.col("bucket").alias("parent"), "depth", extensions
    )
    path_cols = {
        "bucket": F.concat_ws(" ", "parent", "term"),
        "depth": F.col("depth") + 1,
    }
    return store_as_table(extended.withColumns(path_cols).drop("term"), codec="zstd")


def _group_by_tile(postings: DataFrame, n_rows: int) -> GroupedData:
    """Hash-partition the postings into groups of whole tiles.

    A ``tile`` is either a whole bucket or a pair of its parts, distinguished by ``side``.
    """
    parts = {
        "part": F.pmod(F.xxhash64("document"), "n_parts"),
        "other": F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)),
    }
    tiled = postings.withColumns(parts).select(
        *("document", "copies", "vector", "depth", "place", "skipped"),
        F.concat_ws("/", "bucket", F.least(*parts), F.greatest(*parts)).alias("tile"),
        F.sign(F.col("part") - F.col("other")).cast("tinyint").alias("side"),
    )
    n_groups = n_rows // _GROUP_POSTINGS + 1
    grouped = tiled.withColumn("group", F.pmod(F.xxhash64("tile"), F.lit(n_groups)))
    return repartition_by_size(grouped, n_groups // _GROUPS_PER_TASK, "group").groupBy(
        "group"
    )


def _can_reach_threshold(
    skipped: _ArrayOrColumn, other_skipped: _ArrayOrColumn, threshold: float
) -> _ArrayOrColumn:
    """Check whether two documents can still be linked, given the squared norm each has skipped."""
    return (1 - skipped) * (1 - other_skipped) >= threshold**2 - _TOLERANCE


def _estimate_bucket_cost(size: _ArrayOrColumn, posting_cost: int) -> _ArrayOrColumn:
    """Estimate the cost of a bucket's pairwise comparisons plus that of generating its postings."""
    return size * ((size - 1) / 2 + posting_cost)


def _find_links_in_tiles(
    rows: pa.Table, reader: _VectorReader, threshold: float
) -> Iterator[np.ndarray]:
    """Yield links as (2, n) arrays of row indices, on opposite sides or both on side 0."""
    index = _PrefixIndex(reader(rows["vector"].combine_chunks()), threshold)
    side = np.asarray(rows["side"])
    depth = rows["depth"][0].as_py()
    tile = np.asarray(
        rows["tile"].combine_chunks().dictionary_encode().indices, np.int64
    )
    paths = index.paths(rows["place"], rows["skipped"])._replace(bucket=tile)
    for left, right, extra_depth in index.candidates(paths):
        is_opposite = side[left.row] == -side[right.row]
        left = left.take(is_opposite)
        right = right.take(is_opposite)
        yield np.array([left.row, right.row])[
            :, index.verified(left, right, depth + extra_depth)
        ]


def _summarise_links(rows: pa.Table, links: Iterator[np.ndarray]) -> pa.Table:
    """Return each linked ``document`` with its local component ``root`` and link count ``n``."""
    documents, node = np.unique(rows["document"], return_inverse=True)
    root = np.arange(len(documents))
    n_links = np.zeros(len(documents), np.int64)
    for pairs in links:
        np.add.at(
            n_links,
            node[pairs].ravel(),
            np.asarray(rows["copies"])[pairs[::-1]].ravel(),
        )
        root = find_local_components(len(root), *root[node[pairs]])[root]
    summary = pa.table({"document": documents, "root": documents[root], "n": n_links})
    return summary.filter(n_links > 0)


def _links_to_pairs(rows: pa.Table, links: Iterator[np.ndarray]) -> pa.Table:
    pairs = np.hstack([np.zeros((2, 0), int), *links])
    return pa.table(list(np.asarray(rows["document"])[pairs]), ["a", "b"])


class _Paths(NamedTuple):
    """Parallel arrays of each path's vector row, last entry, skipped squared norm and bucket."""

    row: np.ndarray
    cell: np.ndarray
    skipped: np.ndarray
    bucket: np.ndarray

    def take(self, indices: np.ndarray) -> "_Paths":
        return _Paths(*(field[indices] for field in self))


class _PrefixIndex:
    """Task-local prefix-filtering index over unit vectors whose terms are in ascending order."""

    def __init__(self, cells: SparseRows, threshold: float) -> None:
        self._cells = cells
        self._threshold = threshold
        self.starts = lengths_to_offsets(cells.sizes())
        self._width = cells.column.max(initial=0) + 1
        self._keys = cells.row * self._width + cells.column
        self._squares_before = np.append(0, np.cumsum(cells.value**2))

    def paths(self, position: pa.Array, skipped: pa.Array) -> _Paths:
        """Build one path per vector, ending at the given position within that vector."""
        row = np.arange(self._cells.n_rows)
        return _Paths(
            row, self.starts[:-1] + position, np.asarray(skipped), np.zeros_like(row)
        )

    def extended(self, paths: _Paths) -> tuple[_Paths, np.ndarray]:
        """Return all one-term extensions of ``paths`` and the index of each one's parent."""
        baseline = self._squares_before[paths.cell + 1] - paths.skipped
        max_skipped = 1 - self._threshold**2 + _TOLERANCE
        stop = np.searchsorted(self._squares_before, baseline + max_skipped, "right")
        n_children = np.minimum(stop, self.starts[paths.row + 1]) - paths.cell - 1
        parent = get_parent_indices(n_children)
        cell = concat_ranges(paths.cell + 1, n_children)
        keys = paths.bucket[parent] * self._width + self._cells.column[cell]
        skipped = self._squares_before[cell] - baseline[parent]
        bucket = np.unique(keys, return_inverse=True)[1]
        return _Paths(paths.row[parent], cell, skipped, bucket), parent

    def candidates(self, paths: _Paths) -> Iterator[tuple[_Paths, _Paths, int]]:
        """Yield same-bucket pairs that may reach the threshold, with the number of terms added."""
        extra_depth = 0
        while len(paths.row):
            children, parent = self.extended(paths)
            min_skipped = np.ones(len(parent))
            np.minimum.at(min_skipped, children.bucket, children.skipped)
            has_candidate = _can_reach_threshold(
                children.skipped, min_skipped[children.bucket], self._threshold
            )
            children = children.take(has_candidate)
            parent = parent[has_candidate]
            sizes = np.bincount(children.bucket)[children.bucket]
            costs = np.bincount(
                paths.bucket[parent],
                _estimate_bucket_cost(sizes, _POSTING_COST) / sizes,
            )
            costs = np.pad(costs, (0, paths.bucket.max() + 1 - len(costs)))
            should_split = (
                (costs > 0)
                & (costs < _estimate_bucket_cost(np.bincount(paths.bucket), 0))
            )[paths.bucket]
            final = paths.take(~should_split)
            for pair in self._pairs(
                final.take(np.argsort(final.bucket, kind="stable"))
            ):
                yield *pair, extra_depth
            paths = children.take(should_split[parent] & (sizes > 1))
            extra_depth = extra_depth + 1

    def verified(self, left: _Paths, right: _Paths, depth: int) -> np.ndarray:
        """Check that each pair is linked and that its path is exactly its first shared terms."""
        cells = self._cells
        sizes = np.diff(self.starts)[right.row]
        is_link = np.zeros(len(sizes), bool)
        for chunk in iter_slices_by_cost(sizes, _CHUNK_SIZE):
            pair = get_parent_indices(sizes[chunk])
            right_idx = concat_ranges(self.starts[right.row[chunk]], sizes[chunk])
            probe_keys = left.row[chunk][pair] * self._width + cells.column[right_idx]
            left_idx = np.searchsorted(self._keys, probe_keys)
            shared = np.flatnonzero(self._keys[left_idx] == probe_keys)
            pair = pair[shared]
            right_idx = right_idx[shared]
            left_idx = left_idx[shared]
            cosines = np.bincount(
                pair, cells.value[right_idx] * cells.value[left_idx]
            ).round(DECIMALS)
            prefix_overlap = np.bincount(pair, right_idx <= right.cell[chunk][pair])
            is_link[chunk] = (cosines >= self._threshold) & (prefix_overlap == depth)
        return is_link

    def _pairs(self, paths: _Paths) -> Iterator[tuple[_Paths, _Paths]]:
        """Yield candidate pairs from paths sorted by bucket, about ``_CHUNK_SIZE`` at a time."""
        _, starts, sizes = np.unique(
            paths.bucket, return_index=True, return_counts=True
        )
        is_pending = np.ones(len(paths.row), bool)
        buffer = []
        n_buffered = 0
        for start, size in zip(
            starts[sizes >= _DENSE_PATHS], sizes[sizes >= _DENSE_PATHS]
        ):
            if (dense := self._dense(paths.row[start : start + size])) is None:
                continue
            is_pending[start : start + size], block_rows = False, min(
                _CHUNK_SIZE // size + 1, 256
            )
            for offset in range(0, size, block_rows):
                cosines = dense[offset : offset + block_rows] @ dense[offset:].T
                pairs = np.divmod(
                    np.flatnonzero(cosines >= self._threshold - _TOLERANCE),
                    size - offset,
                )
                buffer.append(
                    start + offset + np.compress(pairs[0] < pairs[1], pairs, axis=1)
                )
                if (n_buffered := n_buffered + buffer[-1].shape[1]) >= _CHUNK_SIZE:
                    yield tuple(map(paths.take, np.hstack(buffer)))
                    buffer, n_buffered = [], 0
        if n_buffered:
            yield tuple(map(paths.take, np.hstack(buffer)))
        yield from self._within_reach(paths.take(is_pending))

    def _dense(self, rows: np.ndarray) -> np.ndarray | None:
        """Return the rows as a dense matrix over their terms, or None if there are too many terms."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        cell = concat_ranges(self.starts[rows], sizes)
        encoded = pa.array(self._cells.column[cell]).dictionary_encode()
        if len(encoded.dictionary) > _DENSE_TERMS:
            return None
        cells = (
            get_parent_indices(sizes),
            np.asarray(encoded.indices),
            self._cells.value[cell],
        )
        return SparseRows(*cells, len(rows)).dense(len(encoded.dictionary))

    def _within_reach(self, paths: _Paths) -> Iterator[tuple[_Paths, _Paths]]:
        """Yield the same-bucket pairs whose Cauchy-Schwarz upper bound reaches the threshold.

        The cosine is at most the product of the path norms plus the product of the suffix norms.
        """
        prefix_sq = (
            self._squares_before[paths.cell + 1]
            - self._squares_before[self.starts[paths.row]]
        )
        path_norm, suffix_norm = np.sqrt(
            np.maximum([prefix_sq - paths.skipped, 1 - prefix_sq], 0) + _TOLERANCE
        )
        for left, right in iter_equal_key_pairs(paths.bucket, _CHUNK_SIZE):
            bound = (
                path_norm[left] * path_norm[right]
                + suffix_norm[left] * suffix_norm[right]
            )
            is_candidate = bound >= self._threshold
            yield paths.take(left[is_candidate]), paths.take(right[is_candidate])
