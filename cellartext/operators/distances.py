"""Exact pairwise cosine distances between all documents, stored as a table of square tiles.

A self-join on words would emit every document pair once per shared word. Instead, documents are
partitioned into blocks and the vocabulary into bands, and each task multiplies two blocks band by
band. Task memory is bounded regardless of document size or word frequency. The matrix is still
quadratic, so use it for varieties and pooled documents, and ``neighbours`` for individual reviews.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellartext.operators.batches import from_bytes, coalesce_batches, to_bytes
from cellartext.operators.joins import lookup_join, repartition_by_size
from cellartext.operators.matrix import TermMatrix, collect_sparse_vectors
from cellartext.operators.numbering import number_rows
from cellartext.operators.parcels import (
    PAYLOAD_SCHEMA,
    serialize_by_shard,
    process_shards,
    deserialize_payloads,
)
from cellartext.operators.ragged import lengths_to_offsets
from cellartext.operators.ranking import top_k_per_group
from cellartext.operators.storing import Stored, checkpoint

# Maximum number of cells in one block of documents over one band of terms.
BLOCK_CELLS = 2**22
# Distances are rounded to this many decimals, so floating-point noise doesn't break true ties.
DECIMALS = 12

_CELLS_PER_TASK = 2**23
_PAIRS_PER_BATCH = 2**19
_BAND_KEY = ("first_row", "first_column", "band")
_TILE_SCHEMA = "first_row bigint, first_column bigint, cosines binary"


class Tile(NamedTuple):
    """Executor-side submatrix of distances between two ranges of document indices."""

    rows: np.ndarray
    columns: np.ndarray
    distances: np.ndarray

    def both_ways(self) -> list["Tile"]:
        """Return the tile and, if it is off-diagonal, its transpose, which isn't stored."""
        transposed = Tile(self.columns, self.rows, self.distances.T)
        return [self] if self.rows[0] == self.columns[0] else [self, transposed]

    def pairs(self) -> dict[str, np.ndarray]:
        """Return the tile's index pairs where ``a`` < ``b``, with their ``distance``."""
        row, column = np.nonzero(np.less.outer(self.rows, self.columns))
        distance = self.distances[row, column]
        return {"a": self.rows[row], "b": self.columns[column], "distance": distance}


def read_tiles(batch: pa.RecordBatch | pa.Table) -> Iterator[Tile]:
    """Deserialize rows of :attr:`DistanceMatrix.tiles` on an executor.

    Distances below 1e-9 are set to 0.
    """
    for top, left, cosines in zip(
        batch["first_row"], batch["first_column"], batch["cosines"]
    ):
        distances = (1 - from_bytes(cosines)).round(DECIMALS)
        distances[distances < 1e-9] = 0
        if top == left:
            distances = np.triu(distances, 1) + np.triu(distances, 1).T
        height, width = distances.shape
        yield Tile(
            top.as_py() + np.arange(height), left.as_py() + np.arange(width), distances
        )


@dataclass(frozen=True)
class DistanceMatrix:
    """The upper-triangle tiles (including the diagonal), and each ``document``'s ``index``.

    Indices are assigned in document name order.
    """

    documents: Stored
    tiles: DataFrame
    block_size: int

    @property
    def size(self) -> int:
        """The number of documents."""
        return self.documents.rows

    def named(self, rows: DataFrame, **names: str) -> DataFrame:
        """Replace index columns with document names, e.g. ``named(rows, doc_a="a")``."""
        for name, index in names.items():
            lookup = self.documents.renamed(index=index, document=name)
            rows = lookup_join(rows, lookup, index, "inner").drop(index)
        return rows

    def for_every_document(self, rows: DataFrame) -> DataFrame:
        """Left join every ``document`` to ``rows`` on ``index``, then drop the join key."""
        return self.documents.frame.join(rows, "index", "left").drop("index")

    def tiles_with(self, blocks: Stored, column: str) -> DataFrame:
        """Join a per-``block`` column to both axes of each tile, as ``row_*`` and ``column_*``."""
        tiles = self.tiles
        for side in ("row", "column"):
            lookup = blocks.renamed(
                block=f"first_{side}", **{column: f"{side}_{column}"}
            )
            tiles = lookup_join(tiles, lookup, f"first_{side}", "inner")
        return tiles

    def index_pairs(self) -> DataFrame:
        """Return indices ``a`` and ``b`` and the ``distance`` of each pair, smaller index first."""
        return self._map_tiles(
            lambda tile: [tile.pairs()], "a bigint, b bigint, distance double"
        )

    def pairs(self) -> DataFrame:
        """Return ``doc_a``, ``doc_b`` and the ``distance`` of each pair, smaller name first."""
        named_pairs = self.named(self.index_pairs(), doc_a="a", doc_b="b")
        return named_pairs.select("doc_a", "doc_b", "distance")

    def nearest(self, k: int, decimals: int = DECIMALS) -> DataFrame:
        """Return the ``k`` nearest neighbours of each ``index``.

        Each row has the neighbour's index (``other``), ``distance`` and rank (``place``). Distances
        that are equal when rounded to ``decimals`` are ordered by name. Each tile emits at most
        ``k`` candidates per row.
        """

        def select_candidates(tile: Tile) -> Iterator[dict[str, np.ndarray]]:
            for rows, columns, distances in tile.both_ways():
                key = np.where(
                    np.equal.outer(rows, columns), np.inf, distances.round(decimals)
                )
                top_k = np.argsort(key, axis=1, kind="stable")[:, :k]
                row = np.repeat(np.arange(len(rows)), top_k.shape[1])
                column = top_k.ravel()
                yield {
                    "index": rows[row],
                    "other": columns[column],
                    "distance": distances[row, column],
                    "key": key[row, column],
                }

        schema = "index bigint, other bigint, distance double, key double"
        candidates = self._map_tiles(select_candidates, schema).where(
            F.col("index") != F.col("other")
        )
        return top_k_per_group(candidates, "index", ["key", "other"], k).drop("key")

    def _map_tiles(
        self, func: Callable[[Tile], Iterable[dict]], schema: str
    ) -> DataFrame:
        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tile in read_tiles(batch):
                    yield from map(pa.record_batch, func(tile))

        return self.tiles.mapInArrow(map_partition, schema)


def cosine_distances(
    matrix: TermMatrix, block_size: int | None = None
) -> DistanceMatrix:
    """Compute all pairwise cosine distances. A zero vector is at distance 1 from all others."""
    norm = F.sqrt(F.sum(F.col("value") ** 2)).alias("length")
    documents = number_rows(
        matrix.cells.groupBy("document").agg(norm), ["document"], "index"
    )
    size = documents.rows
    block_size = block_size or _choose_block_size(size)
    band_width = BLOCK_CELLS // block_size

    cells = lookup_join(matrix.cells, documents, "document").select(
        F.col("index").alias("row"),
        F.zeroifnull(F.floor(F.col("term") / band_width)).alias("band"),
        "term",
        F.zeroifnull(F.try_divide("value", "length")).alias("value"),
    )

    def compute_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (top, left), bands in groupby(
            _iter_bands(batches), lambda band: _get_band_key(band)[:2]
        ):
            yield _make_tile_batch(
                top,
                left,
                sum(_multiply_blocks(band, size, block_size) for band in bands),
            )

    block_start = F.col("row") - F.col("row") % block_size
    all_block_starts = F.sequence(F.lit(0), F.lit(max(size - 1, 0)), F.lit(block_size))
    vectors = (
        collect_sparse_vectors(cells, ["row", "band"], F.col("term") % band_width)
        .withColumn("block", F.explode(all_block_starts))
        .withColumn("first_row", F.least(block_start, "block"))
        .withColumn("first_column", F.greatest(block_start, "block"))
    )
    n_tasks = (
        matrix.n_cells * math.ceil(size / block_size) + size**2
    ) // _CELLS_PER_TASK
    sorted_vectors = repartition_by_size(
        vectors, n_tasks, *_BAND_KEY[:2]
    ).sortWithinPartitions(*_BAND_KEY)
    tiles = sorted_vectors.mapInArrow(compute_tiles, _TILE_SCHEMA)
    return DistanceMatrix(
        documents.select("document", "index"), checkpoint(tiles), block_size
    )


def matrix_from_pairs(documents: DataFrame, pairs: DataFrame) -> DistanceMatrix:
    """Rebuild the matrix from its documents and a stored table of :meth:`DistanceMatrix.pairs`."""
    numbered = number_rows(documents, ["document"], "index")
    block_size = _choose_block_size(numbered.rows)
    cells = pairs.union(numbered.frame.select("document", "document", F.lit(0.0)))
    for name, side in (("doc_a", "row"), ("doc_b", "column")):
        cells = lookup_join(
            cells, numbered.renamed(document=name, index=side), name
        ).drop(name)
    sides = ("row", "column")
    n_blocks = math.ceil(numbered.rows / block_size)

    def shard_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _PAIRS_PER_BATCH):
            (top, left), offsets = np.divmod(
                [np.asarray(batch[side]) for side in sides], block_size
            )
            tile_cells = pa.record_batch(
                [*offsets.astype(np.int16), batch["distance"]], [*sides, "gap"]
            )
            yield serialize_by_shard(tile_cells, top * n_blocks + left)

    def build_tile(shard: pa.Table) -> pa.RecordBatch:
        row, column, distance = map(
            np.asarray, deserialize_payloads(shard["parcel"]).columns
        )
        cosines = np.zeros((row.max() + 1, column.max() + 1))
        cosines[row, column] = 1 - distance
        top, left = divmod(shard["shard"][0].as_py(), n_blocks)
        return _make_tile_batch(top * block_size, left * block_size, cosines)

    cores = documents.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(cores, n_blocks**2), numbered.rows**2 // _CELLS_PER_TASK + 1)
    tiles = process_shards(
        cells.mapInArrow(shard_by_tile, PAYLOAD_SCHEMA),
        n_tasks,
        build_tile,
        _TILE_SCHEMA,
    )
    return DistanceMatrix(numbered, checkpoint(tiles), block_size)


def _choose_block_size(n_documents: int) -> int:
    """Scale the block size with the matrix, since each document is replicated once per block."""
    return min(max(n_documents // 32, 256), 1024)


def _make_tile_batch(top: int, left: int, cosines: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [[top], [left], [to_bytes(cosines)]], [*_BAND_KEY[:2], "cosines"]
    )


def _get_band_key(rows: pa.RecordBatch | pa.Table) -> list[int]:
    return [rows[name][0].as_py() for name in _BAND_KEY]


def _iter_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Group a partition's sorted rows into one table per tile and band."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_changed = np.diff([np.asarray(batch[name]) for name in _BAND_KEY]).any(
                axis=0
            )
            boundaries = [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
            yield from (batch[start:end] for start, end in pairwise(boundaries))

    return (
        pa.Table.from_batches(band)
        for _, band in groupby(split_by_key(), _get_band_key)
    )


def _multiply_blocks(vectors: pa.Table, size: int, block_size: int) -> np.ndarray:
    """Compute one band's partial product for a tile, densifying only terms in both blocks."""
    starts = _get_band_key(vectors)[:2]

    def iter_block_rows(start: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield views of the vectors, as per-cell row indices would be larger than the blocks."""
        for batch in vectors.to_batches():
            row = np.asarray(batch["row"]) - start
            offsets = lengths_to_offsets(np.asarray(batch["indices"].value_lengths()))
            terms, values = (
                np.asarray(batch[name].flatten()) for name in ("indices", "values")
            )
            for i in np.flatnonzero((row >= 0) & (row < block_size)):
                yield row[i], terms[offsets[i] : offsets[i + 1]], values[
                    offsets[i] : offsets[i + 1]
                ]

    sparse_blocks = [list(iter_block_rows(start)) for start in starts]
    has_term = np.zeros(
        (2, (pc.max(pc.list_flatten(vectors["indices"])).as_py() or 0) + 1), bool
    )
    for term_mask, sparse_block in zip(has_term, sparse_blocks):
        for _, terms, _ in sparse_block:
            term_mask[terms] = True
    is_shared = has_term.all(axis=0)
    term_to_column = np.where(is_shared, is_shared.cumsum(), 0)

    def to_dense(start: int, sparse_block: list) -> np.ndarray:
        block = np.zeros((min(block_size, size - start), 1 + is_shared.sum()))
        for row, terms, values in sparse_block:
            block[row, term_to_column[terms]] = values
        return block[:, 1:]

    left, right = map(to_dense, starts, sparse_blocks)
    return left @ right.T
