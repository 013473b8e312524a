"""A count table packed into rows of bounded size, for iterative models that scan it many times.

Documents are hash-partitioned by name into *nodes*, and each node is stored as one *block*: a row
with its own document and word dictionaries and its cells serialized as one binary value. A document
too long to share a block gets its own node, and its words are hashed into several blocks (pieces).
The blocks depend on the counts and the block size, but not on how the input is partitioned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellartext.operators.batches import SparseRows, from_bytes, to_bytes
from cellartext.operators.joins import lookup_join
from cellartext.operators.numbering import number_rows
from cellartext.operators.ragged import to_list_array
from cellartext.operators.storing import Stored, checkpoint, materialize

BLOCK_KEY = ["node", "piece"]
# Target number of cells per task when sorting into blocks. Tasks read far more during a model pass,
# because each one has to load the model and emit a partial sum for each of its words.
SORTED_CELLS = 2**20
_PASSED_CELLS = 2**24


class Block(NamedTuple):
    """Executor-side view of a block: its row, and its cells indexed by document and word."""

    row: pa.RecordBatch
    cells: SparseRows

    def listed(self, column: str) -> pa.Array:
        """Return the elements of an array column, such as ``documents`` or ``words``."""
        return self.row[column].flatten()

    @property
    def is_piece(self) -> bool:
        """Whether this block is part of a long document that was split across blocks."""
        return self.row["piece"][0].as_py() > 0


def read_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    """Deserialize rows of :attr:`CountBlocks.rows` on an executor."""
    for i in range(len(batch)):
        row, column, value = from_bytes(batch["cells"][i])
        n_documents = int(row[-1]) + 1
        cells = SparseRows(
            row.astype(int), column.astype(int), value.astype(float), n_documents
        )
        yield Block(batch.slice(i, 1), cells)


def compute_document_sizes(counts: DataFrame) -> Stored:
    """Compute ``n_cells`` per ``document``, with ``most_cells`` and ``typical_length`` metrics."""
    sizes = counts.groupBy("document").agg(
        F.count("*").alias("n_cells"), F.sum("n").alias("n")
    )
    typical_length = F.round(F.exp(F.avg(F.log("n"))))
    return materialize(
        sizes, most_cells=F.zeroifnull(F.max("n_cells")), typical_length=typical_length
    )


@dataclass(frozen=True)
class CountBlocks:
    """Packed counts, as ``rows`` of ``node``, ``piece``, ``documents``, ``words`` and ``cells``.

    Nodes are numbered from 0. ``piece`` is 0 for a block of whole documents, and starts at 1 for
    the blocks of a split document.
    """

    rows: DataFrame
    n_nodes: int
    has_pieces: bool

    @classmethod
    def of(cls, counts: Stored, sizes: Stored, block_cells: int) -> "CountBlocks":
        """Pack a count table into blocks of about ``block_cells`` cells.

        ``sizes`` is the table's :func:`compute_document_sizes` result.
        """
        spark = counts.frame.sparkSession
        n_shared = math.ceil(max(counts.rows, 1) / block_cells)
        hash_bucket = F.pmod(F.xxhash64("document"), F.lit(n_shared))
        cells = counts.frame
        key_cols = {"node": hash_bucket, "piece": F.lit(0).cast("bigint")}
        n_long = 0
        if 2 * sizes.metrics["most_cells"] > block_cells:
            long_docs = sizes.frame.where(2 * F.col("n_cells") > block_cells).drop("n")
            numbered = number_rows(long_docs, ["document"], "own_node", start=n_shared)
            cells = lookup_join(cells, numbered, "document")
            n_long = numbered.rows
            piece = 1 + F.pmod(
                F.xxhash64("word"), F.ceil(F.col("n_cells") / block_cells)
            )
            key_cols = {
                "node": F.coalesce("own_node", hash_bucket),
                "piece": F.zeroifnull(piece),
            }

        # Assign blocks round-robin, so that even a few blocks run in separate tasks.
        n_tasks = min(
            n_shared + n_long, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        n_tasks = max(n_tasks, counts.rows // SORTED_CELLS)
        task = ((F.col("node") + F.col("piece")) % n_tasks).cast("int").alias("task")
        assigned = cells.withColumns(key_cols).select(
            task, *BLOCK_KEY, "document", "word", "n"
        )
        name_type = cells.schema["document"].dataType.simpleString()
        schema = f"""node bigint, piece bigint, documents array<{name_type}>, words array<string>,
            cells binary"""
        by_block = assigned.repartitionById(n_tasks, "task").groupBy("task", *BLOCK_KEY)
        packed = checkpoint(by_block.applyInArrow(_pack_block, schema))
        cores = spark.sparkContext.defaultParallelism
        n_partitions = cores * (counts.rows // (cores * _PASSED_CELLS) + 2)
        return cls(
            packed.coalesce(n_partitions), n_shared + n_long, has_pieces=n_long > 0
        )


def _pack_block(cells: pa.Table) -> pa.Table:
    (documents, row), (words, column) = _dictionary_encode(
        cells["document"]
    ), _dictionary_encode(cells["word"])
    packed = np.array([row, column, cells["n"]])[
        :, np.argsort(row * len(words) + column)
    ]
    contents = {
        "documents": to_list_array(documents, [len(documents)]),
        "words": to_list_array(words, [len(words)]),
        "cells": [
            to_bytes(np.ascontiguousarray(packed, np.min_scalar_type(packed.max())))
        ],
    }
    return pa.table({name: cells[name][:1] for name in BLOCK_KEY} | contents)


def _dictionary_encode(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    encoded = values.combine_chunks().dictionary_encode(null_encoding="encode")
    order = pc.sort_indices(encoded.dictionary)
    return encoded.dictionary.take(order), np.argsort(order)[encoded.indices]
