"""Initialize a topic model by fitting each block locally and merging the topics up a tree.

Each block fits an approximate model to its own documents, with more topics than requested. Each
tree node then pools its children's topics and merges the most similar using Ward's method, until
the root has the requested number. A local topic holds the full word counts of the documents that
use it, weighted by their topic proportions. This lets two topics that merely split one subject's
vocabulary merge again, and avoids excluding any word prematurely.

Only count sketches are passed up the tree, so no task handles a large vocabulary. The merge
assignments are propagated back down, and one aggregation sums the blocks' exact counts accordingly.
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellartext.operators import topic_steps as steps
from cellartext.operators.agglomeration import agglomerate, gram_to_squared_distances
from cellartext.operators.batches import (
    to_array_column,
    from_bytes,
    sum_arrays,
    to_bytes,
)
from cellartext.operators.count_blocks import Block, CountBlocks, read_blocks
from cellartext.operators.joins import lookup_join
from cellartext.operators.ragged import to_list_array
from cellartext.operators.storing import checkpoint, materialize

# Maximum number of children per tree node.
FAN_IN = 16
# Number of topics kept per requested topic at every level below the root.
OVERCLUSTERING_FACTOR = 2
# Count sketch width. It estimates the squared distance between two topics to within about 2%.
_SKETCH_SLOTS = 4096


def initialize_topic_counts(
    blocks: CountBlocks, k: int, typical_length: float, seed: int
) -> DataFrame:
    """Return partial ``counts`` in ``k`` topics for each ``word``, to be summed by the caller."""
    n_local_topics = OVERCLUSTERING_FACTOR * k

    def fit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in read_blocks(batch)):
            counts = _fit_local_topics(block, n_local_topics, typical_length, seed)
            by_word = to_list_array(to_array_column(counts.T), [counts.shape[1]])
            row = block.row.select(["node", "words"]).append_column("rough", by_word)
            yield row.append_column(
                "sketch", [to_bytes(_build_count_sketch(counts, block.listed("words")))]
            )

    schema = (
        "node bigint, words array<string>, rough array<array<double>>, sketch binary"
    )
    local_models = checkpoint(blocks.rows.mapInArrow(fit_blocks, schema))
    sketches = local_models.select("node", "sketch")
    if blocks.has_pieces:
        sketches = sum_arrays(sketches, ["node"], "sketch")
    with_mapping = _add_root_topic_mapping(
        local_models.drop("sketch"), sketches, blocks.n_nodes, k
    )
    by_word = with_mapping.select(
        "destinations", F.inline(F.arrays_zip("words", "rough"))
    )
    contributions = [
        (F.col("destinations")[i], F.col("rough")[i]) for i in range(n_local_topics)
    ]
    counts = (
        sum(F.when(target == topic, n).otherwise(0) for target, n in contributions)
        for topic in range(k)
    )
    return by_word.select(
        F.col("words").alias("word"), F.array(*counts).alias("counts")
    )


def _fit_local_topics(
    block: Block, n_topics: int, typical_length: float, seed: int
) -> np.ndarray:
    """Return each topic's term counts over the block, weighted by document-topic proportions.

    Each document is weighted by the square root of its length so that a long one does not dominate
    several topics. A document that occupies a whole node gets a single topic.
    """
    cells = block.cells
    scale = np.sqrt(typical_length / cells.row_sums(cells.value))
    cells = cells._replace(value=cells.value * scale[cells.row])
    mixtures = (
        np.eye(n_topics, 1)
        if block.is_piece
        else steps.estimate_initial_mixtures(cells, n_topics, seed)
    )
    return steps.term_counts(cells, mixtures.take(cells.row, axis=1) * cells.value)


def _build_count_sketch(counts: np.ndarray, words: pa.Array) -> np.ndarray:
    """Return each topic's total count followed by its count sketch (signed feature hashing)."""
    hashes = np.array(
        [zlib.crc32(word) for word in words.cast(pa.binary()).to_pylist()]
    )
    buckets = hashes % _SKETCH_SLOTS
    signs = 1 - 2 * (hashes >> 31)
    sketches = [
        np.bincount(buckets, signs * topic_counts, _SKETCH_SLOTS)
        for topic_counts in counts
    ]
    return np.column_stack([counts.sum(axis=1), sketches])


def _add_root_topic_mapping(
    rows: DataFrame, sketches: DataFrame, n_nodes: int, k: int
) -> DataFrame:
    """Add ``destinations``, which maps each local topic of the row's ``node`` to a root topic."""
    if n_nodes <= FAN_IN:
        children = sketches.toArrow().sort_by("node")
        destinations = np.zeros((n_nodes, OVERCLUSTERING_FACTOR * k), int)
        if len(children):
            destinations[children["node"]] = _merge_topic_sketches(children, k)[1]
        return rows.withColumn(
            "destinations", F.lit(destinations.tolist())[F.col("node")]
        )

    def merge_siblings(siblings: pa.Table) -> pa.Table:
        children = siblings.sort_by("node")
        sketch, assignments = _merge_topic_sketches(children, OVERCLUSTERING_FACTOR * k)
        sketch_column = pa.array(
            [to_bytes(sketch)] + [None] * (len(children) - 1), pa.binary()
        )
        with_assignments = children.drop_columns("sketch").append_column(
            "places", to_array_column(assignments)
        )
        return with_assignments.append_column("sketch", sketch_column)

    by_parent = sketches.withColumn("parent", F.expr(f"node div {FAN_IN}")).groupBy(
        "parent"
    )
    schema = "node bigint, parent bigint, places array<bigint>, sketch binary"
    merged = checkpoint(by_parent.applyInArrow(merge_siblings, schema))
    merged = merged.toDF("child", "node", "places", "sketch")
    parent_sketches = merged.select("node", "sketch").dropna()
    with_mapping = _add_root_topic_mapping(
        merged.drop("sketch"), parent_sketches, math.ceil(n_nodes / FAN_IN), k
    )
    root_topics = F.transform(
        "places", lambda parent_topic: F.col("destinations")[parent_topic]
    )
    topic_mapping = materialize(
        with_mapping.select("child", root_topics).toDF("node", "destinations")
    )
    return lookup_join(rows, topic_mapping, "node")


def _merge_topic_sketches(children: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sketches of ``k`` merged topics and each child's topic assignments to them."""
    pooled = np.vstack([from_bytes(sketch) for sketch in children["sketch"]])
    is_nonempty = pooled[:, 0] > 0
    sizes = pooled[is_nonempty, 0]
    normalized = pooled[is_nonempty, 1:] / pooled[is_nonempty, :1]
    assignments = np.zeros(len(pooled), int)
    assignments[is_nonempty] = agglomerate(
        gram_to_squared_distances(normalized @ normalized.T), sizes
    ).cut(k)
    merged = np.equal.outer(np.arange(k), assignments) @ pooled
    largest_first = np.argsort(-merged[:, 0], kind="stable")
    return merged[largest_first], np.argsort(largest_first)[assignments].reshape(
        len(children), -1
    )
