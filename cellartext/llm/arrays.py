"""Helpers for vectorised text processing on executors, in chunks of bounded size."""

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cellartext.operators.ragged import lengths_to_offsets, iter_slices_by_cost

# Bytes of text that a task processes at a time. A single longer text is processed whole.
CHUNK_BYTES = 2 * 2**20
# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

Built = TypeVar("Built")


class Ragged(NamedTuple):
    """A ragged array of numbers. List ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build a ragged array from flat values and the length of each list."""
        return cls(values, lengths_to_offsets(lengths))

    def lengths(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.offsets)

    def lists(self) -> list[np.ndarray]:
        """Return a view of each list."""
        return np.split(self.values, self.offsets[1:])[:-1]


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(ragged: Ragged) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each list."""
    offsets = pa.array(ragged.offsets * ragged.values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(ragged.values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_ragged_bytes(column: pa.Array) -> Ragged:
    """Convert a string or binary column to a ragged byte array. It must not contain nulls."""
    binary = column.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Ragged(
        np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_text_chunks(*texts: pa.Array) -> Iterator[slice]:
    """Yield row slices that split the text columns into chunks of about ``CHUNK_BYTES``."""
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in texts
    )
    return iter_slices_by_cost(sizes + 256, CHUNK_BYTES)


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow string arrays as a chunked UDF. Nulls arrive as empty strings."""

    @F.arrow_udf(result_type)
    def apply_in_chunks(*texts: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in texts))
            for chunk in iter_text_chunks(*texts)
        )
        return pa.concat_arrays(list(results))

    return lambda *texts: apply_in_chunks(*map(readable, texts))


def readable(text: Column | str) -> Column:
    """Sanitize text for Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def broadcast_with_worker_cache(
    spark: SparkSession, data: Any, build: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Broadcast plain, size-checked data and return a getter for ``build(data)`` to call in tasks.

    The value is built once per Python worker and cached for as long as the worker holds the
    broadcast. The worker also releases unused memory left by earlier jobs and by the build.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            release_unused_memory()
            cache["built"] = build(cache["data"])
            release_unused_memory()
        return cache["built"]

    return get_or_build


def release_unused_memory() -> None:
    """Release freed memory to the operating system. Call this inside a task.

    Arrow's allocator and the C allocator used by NumPy each retain freed memory. A reused worker
    would otherwise hold the peak usage of both across all the jobs that it has run.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
