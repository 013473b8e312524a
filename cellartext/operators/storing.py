"""Materialized intermediate results that survive executor loss and have a known size."""

import gc
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from cellartext.session import new_work_dir, get_checkpoint_dir
from cellartext.sources.files import StoragePath

_GC_THRESHOLD_BYTES = 32 * 2**20
_COMPACT_TASK_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Stored:
    """A materialized DataFrame and the metrics collected while writing it.

    ``folder`` is its work directory if it was created by :func:`store_as_table`.
    """

    frame: DataFrame
    rows: int
    bytes: int
    metrics: Mapping[str, Any]
    folder: str | None = None

    def select(self, *columns: str) -> "Stored":
        """Select a subset of columns. The measured size stays valid as an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def renamed(self, **names: str) -> "Stored":
        """Rename columns: ``renamed(old="new")``."""
        return replace(self, frame=self.frame.withColumnsRenamed(names))

    def union(self, other: "Stored") -> "Stored":
        """Union two materialized results by column name."""
        frame = self.frame.unionByName(other.frame)
        return Stored(frame, self.rows + other.rows, self.bytes + other.bytes, {})


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame, **metrics: Column) -> Stored:
    """Checkpoint a DataFrame, collecting its size and any extra metrics in the same pass."""
    return _save_with_metrics(checkpoint, frame, metrics)


def materialize_compact(frame: DataFrame, **metrics: Column) -> Stored:
    """Like :func:`materialize`, but coalesce the result based on its size and the core count.

    A checkpoint keeps the partitioning of the preceding shuffle, however few rows remain.
    """
    stored = materialize(frame, **metrics)
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(2 * n_cores, stored.bytes // _COMPACT_TASK_BYTES)
    return replace(stored, frame=stored.frame.coalesce(n_partitions))


def ensure_materialized(data: DataFrame | Stored) -> Stored:
    """Materialize ``data`` for reuse unless it is already materialized."""
    return data if isinstance(data, Stored) else materialize(data)


def store_as_table(
    frame: DataFrame,
    schema: StructType | None = None,
    codec: str | None = None,
    **metrics: Column,
) -> Stored:
    """Like :func:`materialize`, but write a Parquet table, for loops that join their own output.

    A checkpoint inherits the planner's size estimate, which every join multiplies. After a dozen
    iterations the estimate has millions of digits and planning stalls. A table reports its actual
    size. It is compressed with ``codec`` and read with ``schema`` if those are given, and deleted
    when the application exits.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark)

    def write_and_read(df: DataFrame) -> DataFrame:
        df.write.parquet(path, compression=codec)
        StoragePath(spark, path).remove_at_exit()
        return spark.read.schema(schema or df.schema).parquet(path)

    return replace(_save_with_metrics(write_and_read, frame, metrics), folder=path)


def make_task_loader(table: Stored, *columns: str) -> Callable[[], pa.Table]:
    """Return a function that loads the given columns of a table inside a task.

    The caller must check that the table fits in memory. Tasks read :func:`store_as_table` output
    directly if it is on a mounted file system. Other storage may be accessible only to Spark's
    readers, so the data is collected and broadcast instead.
    """
    files = [urlparse(uri) for uri in table.frame.inputFiles()] if table.folder else []
    if not files or any(file.scheme != "file" for file in files):
        df = table.frame.select(*columns)
        broadcast_table = df.sparkSession.sparkContext.broadcast(df.toArrow())
        return lambda: broadcast_table.value

    def read_file(path: str) -> pa.Table:
        with pq.ParquetFile(path) as file:
            return file.read(columns, use_threads=False)

    return lambda: pa.concat_tables(read_file(unquote(file.path)) for file in files)


def release_table(table: Stored) -> None:
    """Free the disk space of a :func:`store_as_table` result that will not be read again."""
    StoragePath(table.frame.sparkSession, table.folder).remove_early()
    release_shuffles(table)


def release_shuffles(table: Stored) -> None:
    """Free the disk space of completed shuffles that produced or read a table.

    Spark deletes shuffle files only after a garbage collection, which may not run for half an hour
    on an idle driver. This triggers one if the table is large enough for the delay to matter.
    """
    if table.bytes > _GC_THRESHOLD_BYTES:
        gc.collect()
        table.frame.sparkSession._jvm.System.gc()


def _save_with_metrics(
    save_fn: Callable[[DataFrame], DataFrame],
    frame: DataFrame,
    metrics: Mapping[str, Column],
) -> Stored:
    observation = Observation()
    all_metrics = {
        "rows": F.count(F.lit(1)),
        "bytes": F.sum(_estimate_row_bytes(frame)),
        **metrics,
    }
    metric_columns = (metric.alias(name) for name, metric in all_metrics.items())
    saved = save_fn(frame.observe(observation, *metric_columns))
    observed = dict(observation.get)
    return Stored(saved, observed.pop("rows"), observed.pop("bytes") or 0, observed)


def _estimate_row_bytes(frame: DataFrame) -> Column:
    """Estimate the in-memory size of a row.

    Supports scalars, structs, and arrays of numbers or flat structs.
    """
    return F.expr(_build_struct_size_sql(frame.schema, ""))


def _build_struct_size_sql(struct_type: StructType, prefix: str) -> str:
    size_exprs = [f"{8 * (1 + len(struct_type))}L"]
    for field in struct_type:
        name = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            element_type = field.dataType.elementType
            n_words = (
                2 + len(element_type) if isinstance(element_type, StructType) else 1
            )
            size_exprs.append(f"{8 * n_words}L * coalesce(array_size({name}), 0)")
        elif isinstance(field.dataType, StructType):
            size_exprs.append(_build_struct_size_sql(field.dataType, f"{name}."))
    return " + ".join(size_exprs)
