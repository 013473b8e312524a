"""Shuffle many small rows as one compressed payload per sender and ``shard``.

For narrow rows, Spark's per-row overhead exceeds the data itself, and grouping sorts every row.
Each payload in the ``parcel`` column is a serialized Arrow table, which Spark stores and shuffles
as opaque bytes.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

PAYLOAD_SCHEMA = "shard int, parcel binary"


def wrap(rows: pa.RecordBatch, compression: str | None = "zstd") -> bytes:
    """Serialize a record batch to an Arrow IPC payload. Runs on executors."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def deserialize_payloads(payloads: Iterable[pa.Scalar]) -> pa.RecordBatch:
    """Deserialize one or more payloads from :func:`wrap` into a single batch. Runs on executors."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(payload.as_buffer(), options=options) for payload in payloads
    )
    return pa.concat_batches([stream.read_next_batch() for stream in streams])


def serialize_by_shard(rows: pa.RecordBatch, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize the rows into one payload per non-empty target shard. Runs on executors."""
    sort_indices = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    sorted_rows = rows.take(sort_indices)
    starts = np.flatnonzero(np.diff(shard_ids[sort_indices], prepend=-1))
    shard_batches = map(sorted_rows.slice, starts, np.diff(starts, append=len(rows)))
    payloads = pa.array(map(wrap, shard_batches), pa.binary())
    return pa.record_batch(
        {"shard": shard_ids[sort_indices[starts]].astype(np.int32), "parcel": payloads}
    )


def dealt(rows: pa.RecordBatch, key: str, n_shards: int) -> pa.RecordBatch:
    """Hash-partition the rows into payloads by an integer key column. Runs on executors."""
    return serialize_by_shard(
        rows, (pd.util.hash_array(np.asarray(rows[key])) % n_shards).astype(int)
    )


def map_payloads(
    df: DataFrame,
    payload_col: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Apply ``func`` to each deserialized payload in a column and return the payloads it yields."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch[payload_col]:
                yield from func(deserialize_payloads([payload]))

    return df.select(payload_col).mapInArrow(map_batches, PAYLOAD_SCHEMA)


def process_shards(
    payloads_df: DataFrame,
    n_partitions: int,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: str = PAYLOAD_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to all rows of each shard. Shards are assigned to partitions round-robin."""
    by_shard = payloads_df.repartitionById(n_partitions, "shard").groupBy("shard")
    return by_shard.applyInArrow(lambda rows: pa.table(func(rows)), schema)
