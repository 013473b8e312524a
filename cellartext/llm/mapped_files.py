"""Read-only index files that are written once by tasks and memory-mapped on every executor.

An executor's Python workers share the page cache and read only the pages they search.
"""

import re
import uuid
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from cellartext.session import get_checkpoint_dir


class MappedFolder(NamedTuple):
    """A folder of uncompressed Arrow files that is accessible to all executors."""

    uri: str

    @classmethod
    def of(cls, spark: SparkSession, name: str) -> "MappedFolder":
        """Return the subfolder ``name`` of the application's shared checkpoint directory."""
        return cls(f"{get_checkpoint_dir(spark)}/{name}")

    def write(self, batch: pa.RecordBatch) -> str:
        """Write ``batch`` to a new file from a task and return its name, which is unique per attempt."""
        name = f"{uuid.uuid4().hex}.arrow"
        filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", self.uri))
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{name}") as file:
            with pa.ipc.new_file(file, batch.schema) as writer:
                writer.write(batch)
        return name

    def distribute(self, spark: SparkSession, file_names: Iterable[str]) -> None:
        """Distribute the files to all current and future executors."""
        for name in file_names:
            spark.sparkContext.addFile(f"{self.uri}/{name}")


def open_mapped(name: str) -> pa.RecordBatch:
    """Memory-map a distributed file from a task and return its record batch without copying it."""
    return pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)
