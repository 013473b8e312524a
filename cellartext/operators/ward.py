"""Exact Ward clustering of a distributed distance matrix.

Mutual nearest neighbours are merged in the final tree regardless of other merges (Murtagh, 1983),
so they can be merged in any order and in parallel. The state is a table with one row per cluster.
Each pass finds nearest neighbours without a shuffle, then partitions the merge candidates into
strips (groups of rows) of bounded size. Each strip merges all mutual nearest neighbours among its
clusters and writes their new rows. Other rows are not rewritten; their merged columns are summed
on read. The shuffle volume therefore does not grow with the number of passes.

A row holds, for every cluster, the sum of the squared distances between the two clusters'
documents. Merging is then plain addition, and Ward's distance follows from the sums and the sizes.
A cluster's ID (``name``) is its smallest document index. The driver collects only a few numbers
per cluster, equivalent in size to a few rows.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellartext.operators.batches import from_bytes, to_bytes
from cellartext.operators.components import label_components, find_local_components
from cellartext.operators.distances import DECIMALS, DistanceMatrix, read_tiles
from cellartext.operators.joins import repartition_by_size
from cellartext.operators.storing import Stored, release_table, store_as_table

log = logging.getLogger(__name__)

# Maximum candidate merges per strip, reduced if the strip would exceed STRIP_PAIRS cluster pairs.
MERGES_PER_STRIP = 128
STRIP_PAIRS = 2**21
# Compact the stored rows once they take this many times the space they need.
_MAX_WASTE_RATIO = 6
_PAIRS_PER_TASK = 2**23
_NEVER_SENTINEL = np.iinfo(np.int32).max

# ``made`` is the pass that wrote the row. ``sums`` has one entry per cluster active before it.
_ROW_SCHEMA = "name bigint, made bigint, sums binary"
_MERGE_PASS_SCHEMA = (
    f"{_ROW_SCHEMA}, partner bigint, height double, n_documents bigint, within double"
)
_MERGES_SCHEMA = pa.schema(
    {"a": "int64", "b": "int64", "height": "double", "n_documents": "int64"}
)


class _Clusters(NamedTuple):
    """Clustering state, as arrays indexed by document.

    ``name`` is the document's cluster ID, and ``ended`` is the pass that merged the cluster with
    this index into another. Active clusters also have a ``size``, a within-cluster sum of squared
    distances (``within``) and the pass that wrote their current row (``made``).
    """

    name: np.ndarray
    ended: np.ndarray
    size: np.ndarray
    within: np.ndarray
    made: np.ndarray

    def names(self, before: int = _NEVER_SENTINEL) -> np.ndarray:
        """Return the IDs of the clusters active before a pass, or currently active by default."""
        return np.flatnonzero(self.ended >= before)

    def rows(
        self, batches: Iterator[pa.RecordBatch], is_selected: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the selected clusters' current rows, one column per active cluster. Runs in a task."""
        positions = np.searchsorted(self.names(), self.name)
        columns_by_version = {}
        for batch in batches:
            ids = np.asarray(batch["name"])
            versions = np.asarray(batch["made"])
            for i in np.flatnonzero(is_selected[ids] & (versions == self.made[ids])):
                if versions[i] not in columns_by_version:
                    columns_by_version[versions[i]] = positions[self.names(versions[i])]
                stored_sums = np.frombuffer(batch["sums"][i].as_buffer())
                yield ids[i], np.bincount(columns_by_version[versions[i]], stored_sums)

    def after(self, step: int, merges: pa.Table, updated: pa.Table) -> "_Clusters":
        """Return the state after applying the merges of one pass."""
        ended, size, within, made = (field.copy() for field in self[1:])
        a = np.asarray(merges["a"])
        b = np.asarray(merges["b"])
        updated_ids = np.asarray(updated["name"])
        ended[b] = made[updated_ids] = step
        size[updated_ids], within[updated_ids] = (
            updated["n_documents"],
            updated["within"],
        )
        return _Clusters(
            find_local_components(len(size), a, b)[self.name], ended, size, within, made
        )


def compute_ward_merges(distances: DistanceMatrix) -> DataFrame:
    """Return all merges: indices ``a`` < ``b``, their ``height`` and the merged ``n_documents``.

    Ties are broken by the smallest ``a``, then the smallest ``b``.
    """
    spark = distances.tiles.sparkSession
    n = distances.size
    state = _Clusters(
        np.arange(n),
        np.full(n, _NEVER_SENTINEL),
        np.ones(n),
        np.zeros(n),
        np.zeros(n, int),
    )
    tables, merges = [store_as_table(_build_initial_rows(distances))], [
        _MERGES_SCHEMA.empty_table()
    ]
    while (n_active := len(state.names())) > 1:
        step = len(merges)
        state_bc = spark.sparkContext.broadcast(state)
        if sum(table.bytes for table in tables) > _MAX_WASTE_RATIO * 8 * max(
            n_active**2, STRIP_PAIRS
        ):
            old_tables, tables = tables, [
                store_as_table(_compact_rows(_read_row_tables(tables), state_bc, step))
            ]
            for table in old_tables:
                release_table(table)
            state = state._replace(made=np.full(n, step))
            merges.append(_MERGES_SCHEMA.empty_table())
            continue
        updates = store_as_table(
            _run_merge_pass(_read_row_tables(tables), state_bc, step)
        )
        metadata = updates.frame.drop("sums").toArrow()
        is_absorbed = np.asarray(metadata["partner"]) >= 0
        if not is_absorbed.any():
            raise ArithmeticError("No two clusters are each other's nearest.")
        new_merges = metadata.filter(is_absorbed).select(
            ["partner", "name", "height", "n_documents"]
        )
        merges.append(new_merges.rename_columns(_MERGES_SCHEMA.names))
        state = state.after(step, merges[-1], metadata.filter(~is_absorbed))
        tables.append(updates)
        log.debug("A Ward pass leaves %d clusters", len(state.names()))
    for table in tables:
        release_table(table)
    return spark.createDataFrame(pa.concat_tables(merges).combine_chunks())


def build_merge_tree(distances: DistanceMatrix, merges: DataFrame) -> DataFrame:
    """Return the merges with each cluster labelled by its smallest document."""
    labelled = distances.named(merges, cluster_a="a", cluster_b="b")
    return labelled.select("cluster_a", "cluster_b", "height", "n_documents")


def cut_tree(distances: DistanceMatrix, merges: DataFrame, k: int) -> DataFrame:
    """Assign each document a ``cluster`` out of ``k``, numbered in order of smallest document."""
    top_merges = merges.orderBy(F.desc("height"), F.desc("a"), F.desc("b")).limit(k - 1)
    edges = merges.join(top_merges.select("b"), "b", "anti").select("a", "b")
    documents = distances.documents.frame
    return label_components(
        documents, "index", edges.union(documents.select("index", "index"))
    )


def _build_initial_rows(distances: DistanceMatrix) -> DataFrame:
    """Split tiles into row blocks and concatenate each block's parts into full squared-distance rows."""
    block_rows = max(1, STRIP_PAIRS // max(distances.size, 1))

    def split_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored_tiles = (tile for batch in batches for tile in read_tiles(batch))
        for rows, columns, values in (
            tile for stored in stored_tiles for tile in stored.both_ways()
        ):
            parts = [
                to_bytes(values[top : top + block_rows] ** 2)
                for top in range(0, len(rows), block_rows)
            ]
            left = np.full(len(parts), columns[0])
            yield pa.record_batch(
                {"top": rows[::block_rows], "left": left, "part": parts}
            )

    def assemble_rows(block: pa.Table) -> pa.Table:
        sums = np.hstack(
            [from_bytes(block["part"][i]) for i in np.argsort(block["left"])]
        )
        ids = block["top"][0].as_py() + np.arange(len(sums))
        rows = [row.tobytes() for row in sums]
        return pa.table({"name": ids, "made": np.zeros_like(ids), "sums": rows})

    parts = distances.tiles.mapInArrow(
        split_tiles, "top bigint, left bigint, part binary"
    )
    row_blocks = repartition_by_size(
        parts, distances.size**2 // _PAIRS_PER_TASK, "top"
    ).groupBy("top")
    return row_blocks.applyInArrow(assemble_rows, _ROW_SCHEMA)


def _read_row_tables(tables: list[Stored]) -> DataFrame:
    reader = tables[0].frame.sparkSession.read.schema(_ROW_SCHEMA)
    return reader.parquet(*(table.folder for table in tables))


def _compact_rows(rows: DataFrame, state_bc: Broadcast, step: int) -> DataFrame:
    def rewrite_active_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cluster_id, sums in state_bc.value.rows(
            batches, state_bc.value.ended == _NEVER_SENTINEL
        ):
            yield pa.record_batch(
                {"name": [cluster_id], "made": [step], "sums": [sums.tobytes()]}
            )

    return rows.mapInArrow(rewrite_active_rows, _ROW_SCHEMA)


def _run_merge_pass(rows: DataFrame, state_bc: Broadcast, step: int) -> DataFrame:
    """Partition the candidate clusters' rows by strip and merge within each strip."""
    strip_ids = _assign_strips(rows, state_bc)

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cluster_id, row in state_bc.value.rows(batches, strip_ids >= 0):
            yield pa.record_batch(
                {
                    "strip": [strip_ids[cluster_id]],
                    "name": [cluster_id],
                    "sums": [row.tobytes()],
                }
            )

    candidates = rows.mapInArrow(
        select_candidates, "strip bigint, name bigint, sums binary"
    )
    strips = repartition_by_size(
        candidates, int(strip_ids.max()) * STRIP_PAIRS // _PAIRS_PER_TASK, "strip"
    )
    return strips.groupBy("strip").applyInArrow(
        lambda strip: _merge_in_strip(strip.sort_by("name"), state_bc.value, step),
        _MERGE_PASS_SCHEMA,
    )


def _assign_strips(rows: DataFrame, state_bc: Broadcast) -> np.ndarray:
    """Return each cluster's strip ID, or -1 if it is not selected for this pass.

    Selects all mutual nearest neighbours, plus the other candidate merges of lowest height.
    """
    ids = state_bc.value.names()
    strip_ids = np.full(len(state_bc.value.name), -1)
    per_strip = max(1, min(MERGES_PER_STRIP, STRIP_PAIRS // (2 * len(ids))))
    if len(ids) <= per_strip:
        strip_ids[ids] = 0
        return strip_ids

    def find_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, records = state_bc.value, []
        size, within = state.size[ids], state.within[ids]
        for cluster_id, sums in state.rows(batches, state.ended == _NEVER_SENTINEL):
            heights = _compute_merge_heights(
                sums, state.size[cluster_id], state.within[cluster_id], size, within
            )
            heights[np.searchsorted(ids, cluster_id)] = np.inf
            records.append(
                (
                    cluster_id,
                    heights.min(),
                    *sorted([cluster_id, ids[heights.argmin()]]),
                )
            )
        if records:
            yield pa.record_batch(
                list(map(list, zip(*records))), ["name", "height", "a", "b"]
            )

    candidates = rows.mapInArrow(
        find_nearest, "name bigint, height double, a bigint, b bigint"
    ).toArrow()
    merges = np.column_stack(candidates.columns[1:])
    _, inverse, pair_counts = np.unique(
        merges, axis=0, return_inverse=True, return_counts=True
    )
    is_selected = (pair_counts == 2) | (np.arange(len(pair_counts)) < per_strip)
    strip_ids[candidates["name"]] = np.where(
        is_selected, (is_selected.cumsum() - 1) // per_strip, -1
    )[inverse.ravel()]
    return strip_ids


def _compute_merge_heights(
    sums: np.ndarray,
    n: np.ndarray,
    row_within: np.ndarray,
    size: np.ndarray,
    within: np.ndarray,
) -> np.ndarray:
    numerator = 2 * n * size * sums - (size**2 * row_within + n**2 * within)
    return np.sqrt(np.maximum(numerator, 0) / (n * size * (n + size))).round(DECIMALS)


def _merge_in_strip(rows: pa.Table, state: _Clusters, step: int) -> pa.Table:
    """Merge a strip's clusters until it contains no mutual nearest neighbours.

    Returns a merge record for each absorbed cluster and a new row for each surviving one that grew.
    """
    ids = state.names()
    size = state.size[ids]
    within = state.within[ids]
    members = np.searchsorted(ids, rows["name"])
    sums = np.array([np.frombuffer(row.as_buffer()) for row in rows["sums"]])

    stale = np.arange(len(members))
    absorbed = np.zeros(len(ids), bool)
    nearest = np.full(len(ids), -1)
    height = np.zeros(len(members))
    while len(stale):
        stale_members = members[stale, None]
        heights = _compute_merge_heights(
            sums[stale], size[stale_members], within[stale_members], size, within
        )
        heights[:, absorbed] = heights[np.arange(len(stale)), members[stale]] = np.inf
        nearest[members[stale]], height[stale] = heights.argmin(axis=1), heights.min(
            axis=1
        )

        b = members[
            ~absorbed[members]
            & (nearest[members] < members)
            & (nearest[nearest[members]] == members)
        ]
        a = nearest[b]
        row_a = np.searchsorted(members, a)
        row_b = np.searchsorted(members, b)
        sums[row_a] += sums[row_b]
        sums[:, a] += sums[:, b]
        sums[:, b] = 0
        size[a] = size[b] = size[a] + size[b]
        within[a], absorbed[b] = sums[row_a, a], True
        stale = np.flatnonzero(~absorbed[members] & np.isin(nearest[members], [a, b]))

    new_rows = pa.array(
        [row.tobytes() for row in sums], pa.binary(), mask=absorbed[members]
    )
    updates = {
        "name": ids[members],
        "made": np.full(len(members), step),
        "sums": new_rows,
        "partner": np.where(absorbed[members], ids[nearest[members]], -1),
        "height": height,
        "n_documents": size[members].astype(np.int64),
        "within": within[members],
    }
    return pa.table(updates).filter(size[members] > state.size[ids[members]])
