"""Compact, lossless binary encoding of unit vectors, for searches that replicate them many times.

Up to normalization, each value in a tf-idf vector is a small count times the term's idf. A cell
therefore needs only three bytes: the term, the count, and the error in units in the last place
(ULPs) between the actual value and the one reconstructed from those two. Any other vector is stored
at full precision, using twelve bytes per cell.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellartext.operators.batches import SparseRows
from cellartext.operators.matrix import TermMatrix
from cellartext.operators.ragged import lengths_to_offsets, get_parent_indices

_COMPACT_DTYPE = np.dtype([("term", "<u2"), ("count_and_error", "u1")])
# Full-precision vectors start with a padding byte, so the byte length identifies the encoding.
_FULL_PRECISION_DTYPE = np.dtype([("term", "<i4"), ("value", "<f8")])


@dataclass(frozen=True)
class Packing:
    """Codec for the unit vectors of one matrix. Without ``idf``, all vectors use full precision."""

    idf: np.ndarray | None = None

    @classmethod
    def of(cls, matrix: TermMatrix) -> "Packing":
        """Return the most compact codec that the matrix's vocabulary supports."""
        vocabulary_df = matrix.vocabulary.frame
        if "idf" not in vocabulary_df.columns or matrix.n_terms > 2**16:
            return cls()
        return cls(
            vocabulary_df.select("term", "idf")
            .toArrow()
            .sort_by("term")["idf"]
            .to_numpy()
        )

    def packed(self, unit_vectors_df: DataFrame) -> DataFrame:
        """Replace ``indices`` and ``values`` with a single binary ``vector`` column."""

        @F.arrow_udf("binary")
        def pack(indices: pa.Array, values: pa.Array) -> pa.Array:
            return self.pack(SparseRows.of(indices, values))

        return unit_vectors_df.withColumn("vector", pack("indices", "values")).drop(
            "indices", "values"
        )

    def pack(self, cells: SparseRows) -> pa.Array:
        """Encode each row as a binary value. Runs on executors."""
        compact = np.empty(len(cells.row), _COMPACT_DTYPE)
        full = np.empty(len(cells.row), _FULL_PRECISION_DTYPE)
        full["term"], full["value"] = cells.column, cells.value
        is_compact = np.zeros(cells.n_rows, bool)
        if self.idf is not None:
            counts = self._counts(cells)
            ulp_error = cells.value.view(np.int64) - self._bits(
                cells._replace(value=counts)
            )
            is_compact = cells.row_sums((ulp_error < -8) | (ulp_error > 7)) == 0
            compact["term"], compact["count_and_error"] = (
                cells.column,
                16 * (counts - 1) + ulp_error + 8,
            )
        compact_vectors = _encode_records(
            compact[is_compact[cells.row]], cells.sizes() * is_compact
        )
        full_vectors = _encode_records(
            full[~is_compact[cells.row]], cells.sizes() * ~is_compact
        )
        return pc.if_else(
            is_compact,
            compact_vectors,
            pc.binary_replace_slice(full_vectors, 0, 0, b"-"),
        )

    def unpack(self, vectors: pa.Array) -> SparseRows:
        """Decode binary vectors into the exact cells that were packed. Runs on executors."""
        lengths = np.asarray(pc.binary_length(vectors))
        is_compact = lengths % _COMPACT_DTYPE.itemsize == 0
        row = get_parent_indices(
            lengths
            // np.where(
                is_compact, _COMPACT_DTYPE.itemsize, _FULL_PRECISION_DTYPE.itemsize
            )
        )
        column = np.empty(len(row), np.intp)
        value = np.empty(len(row))
        is_compact_cell = is_compact[row]
        full = _decode_records(
            pc.binary_replace_slice(vectors.filter(~is_compact), 0, 1, b""),
            _FULL_PRECISION_DTYPE,
        )
        column[~is_compact_cell], value[~is_compact_cell] = full["term"], full["value"]
        if len(compact := _decode_records(vectors.filter(is_compact), _COMPACT_DTYPE)):
            column[is_compact_cell] = term = compact["term"].astype(np.intp)
            count_and_error = compact["count_and_error"]
            bits = self._bits(
                SparseRows(
                    row[is_compact_cell], term, (count_and_error >> 4) + 1, len(vectors)
                )
            )
            value[is_compact_cell] = (bits + (count_and_error & 15) - 8).view(float)
        return SparseRows(row, column, value, len(vectors))

    def _counts(self, cells: SparseRows) -> np.ndarray:
        """Estimate each cell's term count, assuming the minimum count in its row is 1, 2 or 3."""
        with np.errstate(all="ignore"):
            ratio, min_ratio = cells.value / self.idf[cells.column], np.full(
                cells.n_rows, np.inf
            )
            np.fmin.at(min_ratio, cells.row, ratio)
            ratio, min_count = np.nan_to_num(ratio / min_ratio[cells.row]), np.ones(
                cells.n_rows
            )
            for count in (3, 2, 1):
                is_fractional = np.abs(count * ratio - np.round(count * ratio)) > 1e-9
                min_count[cells.row_sums(is_fractional) == 0] = count
            return (ratio * min_count[cells.row]).clip(1, 16).round().astype(int)

    def _bits(self, counts: SparseRows) -> np.ndarray:
        weights = counts._replace(value=counts.value * self.idf[counts.column])
        return weights.unit_length().value.view(np.int64)


def _encode_records(records: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = pa.array(lengths_to_offsets(sizes) * records.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _decode_records(encoded: pa.Array, dtype: np.dtype) -> np.ndarray:
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(encoded)], encoded), b""
    )
    return np.frombuffer(concatenated[0].as_py(), dtype)
