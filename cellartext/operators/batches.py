"""Helpers for processing a DataFrame's Arrow batches with NumPy."""

import io
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.operators.ragged import lengths_to_offsets

# Approximate limit on the number of partial results that a task or a collect receives.
FAN_IN = 16
LARGE_SUMMARY_BYTES = 2**19
# Above this many dense vectors, multiplying row by row is faster than vector by vector.
_SMALL_VECTOR_COUNT = 48
# Rows of equal length are then multiplied in blocks of about this many elements, to fit in cache.
_CACHE_BLOCK_ELEMENTS = 2**16

Summary = TypeVar("Summary")


class SparseRows(NamedTuple):
    """A batch of sparse vectors in coordinate (COO) format, with entries sorted by row."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, indices: pa.Array, values: pa.Array) -> "SparseRows":
        """Build a batch from index and value list columns with matching list lengths."""
        row = np.repeat(np.arange(len(indices)), pc.list_value_length(indices))
        column = np.asarray(pc.list_flatten(indices), dtype=np.intp)
        return cls(
            row, column, np.asarray(pc.list_flatten(values), dtype=float), len(indices)
        )

    def row_sums(self, cell_values: np.ndarray) -> np.ndarray:
        """Sum ``cell_values`` (one per stored entry) by row."""
        return np.bincount(self.row, cell_values, self.n_rows).astype(float, copy=False)

    def column_sums(self, cell_values: np.ndarray, n_columns: int) -> np.ndarray:
        """Sum ``cell_values`` (one per stored entry) by column."""
        return np.bincount(self.column, cell_values, n_columns).astype(
            float, copy=False
        )

    def sizes(self) -> np.ndarray:
        """Return the number of stored entries in each row."""
        return np.bincount(self.row, minlength=self.n_rows)

    def where(self, row_mask: np.ndarray) -> "SparseRows":
        """Filter the rows by a boolean mask and reindex them from 0."""
        cell_mask = row_mask[self.row]
        new_index = row_mask.cumsum() - 1
        row = new_index[self.row[cell_mask]]
        return SparseRows(
            row, self.column[cell_mask], self.value[cell_mask], int(row_mask.sum())
        )

    def dense(self, n_columns: int) -> np.ndarray:
        """Convert the rows to a dense matrix."""
        matrix = np.zeros((self.n_rows, n_columns))
        matrix[self.row, self.column] = self.value
        return matrix

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row with each row of a dense matrix."""
        products = np.empty((self.n_rows, len(vectors)))
        if len(vectors) <= _SMALL_VECTOR_COUNT:
            for i, vector in enumerate(vectors):
                products[:, i] = self.row_sums(vector[self.column] * self.value)
        else:
            vectors_t = np.ascontiguousarray(vectors.T)
            sizes = self.sizes()
            offsets = lengths_to_offsets(sizes)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                cells = offsets[rows, None] + np.arange(size)
                values = self.value[cells][:, None]
                columns = self.column[cells]
                step = _CACHE_BLOCK_ELEMENTS // (size * len(vectors) + 1) + 1
                for block in (
                    slice(start, start + step) for start in range(0, len(rows), step)
                ):
                    products[rows[block]] = (
                        values[block] @ vectors_t.take(columns[block], 0)
                    )[:, 0]
        return products

    def unit_length(self) -> "SparseRows":
        """L2-normalise the rows. Zero vectors are left unchanged."""
        norms = np.sqrt(self.row_sums(self.value**2))
        return self._replace(value=self.value / np.where(norms > 0, norms, 1)[self.row])


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each has at least ``min_rows`` rows. The last may be smaller."""
    buffer: list[pa.RecordBatch] = []
    n_buffered = 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.concat_batches(buffer)


def to_array_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_bytes(array: np.ndarray) -> bytes:
    """Serialise an array, including its shape, to a binary value that is opaque to Spark."""
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def from_bytes(value: pa.Scalar) -> np.ndarray:
    """Deserialise an array written by :func:`to_bytes`."""
    return np.load(io.BytesIO(value.as_py()))


def make_array_udf(func: Callable[..., np.ndarray]) -> Callable[..., Column]:
    """Wrap a NumPy function as a UDF over binary columns that hold one serialised array per row."""

    @F.arrow_udf("binary")
    def apply(*columns: pa.Array) -> pa.Array:
        results = (func(*map(from_bytes, row)) for row in zip(*columns))
        return pa.array(map(to_bytes, results), pa.binary())

    return apply


def sum_arrays(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Sum the serialised arrays in a binary column per key, one batch at a time."""

    def sum_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = sum(map(from_bytes, batch[column]), total)
        yield batch.select(keys).slice(0, 1).append_column(column, [to_bytes(total)])

    return df.groupBy(*keys).applyInArrow(sum_group, df.select(*keys, column).schema)


def reduce_batches(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Summary],
    combine: Callable[[Summary, Summary], Summary] = np.add,
    summary_bytes: int = 0,
) -> Summary:
    """Summarise each batch of a materialised, non-empty DataFrame and combine the summaries.

    Summaries must be bounded in size. Each task emits one for ``treeReduce``, which collects up
    to ``FAN_IN`` of them on the driver. If ``summary_bytes`` exceeds ``LARGE_SUMMARY_BYTES``, they
    are therefore first reduced to a single summary on the executors.
    """

    def merge(summaries: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
        if (first := next(summaries, None)) is not None:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(combine, summaries, first))]}
            )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge(
            pickle.loads(value.as_buffer()) for batch in batches for value in batch[0]
        )

    summaries = df.mapInArrow(
        lambda batches: merge(map(summarise, batches)), "summary binary"
    )
    n_partitions = summaries.rdd.getNumPartitions()
    while n_partitions > 1 and summary_bytes > LARGE_SUMMARY_BYTES:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        summaries = summaries.repartition(n_partitions).mapInArrow(
            merge_partials, summaries.schema
        )
    summary_rdd = summaries.rdd
    depth = math.ceil(math.log(max(summary_rdd.getNumPartitions(), 2), FAN_IN))
    return summary_rdd.map(lambda row: pickle.loads(row.summary)).treeReduce(
        combine, depth
    )


def sum_with_model(
    df: DataFrame,
    model: np.ndarray,
    summarise: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Broadcast ``model`` and sum the per-batch summaries, as one pass of an iterative fit.

    The caller must ensure that ``model`` is small enough to broadcast.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    try:
        return reduce_batches(df, lambda batch: summarise(batch, broadcast_model.value))
    finally:
        broadcast_model.destroy()
