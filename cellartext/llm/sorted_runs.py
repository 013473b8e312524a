"""An incremental index of corpus lines, stored as levelled sorted runs of line hashes (LSM tree).

A *run* is a Parquet table, bucketed and sorted by ``line_hash``, that covers consecutive batches.
It stores each line's ``n_documents`` in those batches, and its ``owner`` if the line first appeared
there. A new batch is anti-joined (sort-merge) against every run to find its new lines, then written
as a level 0 run. Every ``fan_out`` batches, level 0 is compacted into the single level 1 run; every
``fan_out ** 2`` batches, both levels are compacted into level 2, and so on (O'Neil et al., 1996).

The number of runs is therefore logarithmic, and since all runs share the same bucketing, only the
new batch is ever shuffled. A run becomes visible only once fully written, so an interrupted batch
can safely be retried. Runs superseded by compaction are no longer read, and may be deleted while no
job is using the directory.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.session import new_work_dir
from cellartext.sources.files import StoragePath
from cellartext.sources.versions import VersionedFolder

_RUN_SCHEMA = "line_hash binary, n_documents bigint, owner struct<doc_id: bigint>"


class Run(NamedTuple):
    """Metadata for a stored run covering batches ``first`` to ``last``, inclusive."""

    level: int
    first: int
    last: int
    path: str


class SortedRunStore:
    """A directory of sorted runs with a fixed bucket count. Supports one writer at a time."""

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int, fan_out: int = 3
    ) -> None:
        if fan_out < 2:
            raise ValueError("A level must hold at least two batches of the one below.")
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._n_buckets = n_buckets
        self._fan_out = fan_out
        self._folder.require_origin({"n_buckets": n_buckets})

    def live(self) -> list[Run]:
        """Return the runs that have not been superseded by compaction, oldest first."""
        runs: list[Run] = []
        for version in self._folder.current():
            run = Run(*map(int, re.findall(r"\d+", version.label)), version.path)
            runs = [*(earlier for earlier in runs if earlier.last < run.first), run]
        return runs

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Idempotently ingest a batch of ``(line_hash, doc_id)``. Batch ids are sequential from 0.

        A new line's owner is the highest ``doc_id`` containing it in this batch; nulls sort lowest.
        """
        runs = self.live()
        n_batches = runs[-1].last + 1 if runs else 0
        if batch_id > n_batches:
            raise ValueError(
                f"Batch {n_batches} must be added before batch {batch_id}."
            )
        if batch_id == n_batches:
            self._publish(self._entries(lines, runs), 0, batch_id, batch_id)
        if batch_id + 1 >= n_batches:
            self._compact(batch_id + 1)

    def read(self) -> DataFrame:
        """Return each ``line_hash`` with its ``n_documents`` across batches and its ``owner``."""
        runs = self.live()
        return (
            self._merged(runs) if runs else self._spark.createDataFrame([], _RUN_SCHEMA)
        )

    def _entries(self, lines: DataFrame, runs: list[Run]) -> DataFrame:
        """Build a batch's entries, staging it in sorted buckets so the joins only merge files."""
        # Partition by (line_hash, doc_id) and pre-aggregate there, so no line becomes a hot key.
        line_doc_pairs = lines.select(
            "line_hash", F.col("doc_id").cast("long")
        ).distinct()
        batch = line_doc_pairs.groupBy("line_hash").agg(
            F.count("*").alias("n_documents"),
            F.struct(F.max("doc_id").alias("doc_id")).alias("owner"),
        )
        if int(self._spark.conf.get("spark.sql.shuffle.partitions")) != self._n_buckets:
            batch = batch.repartition(self._n_buckets, "line_hash")
        staging_dir = new_work_dir(self._spark)
        self._write(batch, staging_dir)
        StoragePath(self._spark, staging_dir).remove_at_exit()

        new_lines = self._scan(staging_dir).drop("n_documents")
        for run in runs:
            new_lines = new_lines.join(
                self._scan(run.path).hint("merge"), "line_hash", "anti"
            )
        return (
            self._scan(staging_dir)
            .drop("owner")
            .join(new_lines.hint("merge"), "line_hash", "left")
        )

    def _compact(self, n_batches: int) -> None:
        level = 0
        while n_batches % self._fan_out ** (level + 1) == 0:
            level += 1
        runs_to_merge = [run for run in self.live() if run.level <= level]
        if level and len(runs_to_merge) > 1:
            self._publish(
                self._merged(runs_to_merge),
                level,
                runs_to_merge[0].first,
                runs_to_merge[-1].last,
            )

    def _merged(self, runs: list[Run]) -> DataFrame:
        # Read all directories in one scan. Spark 4.1 treats a union of bucketed Parquet scans as
        # bucketed but executes its children separately, which would leave equal hashes unmerged.
        dir_names = ",".join(run.path.rpartition("/")[2] for run in runs)
        return (
            self._scan(f"{self._folder.path}/{{{dir_names}}}")
            .groupBy("line_hash")
            .agg(
                F.sum("n_documents").alias("n_documents"), F.max("owner").alias("owner")
            )
        )

    def _publish(
        self, entries: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        label = f"level{level}-batches{first_batch}-{last_batch}"
        origin = {"n_buckets": self._n_buckets}
        self._folder.publish(partial(self._write, entries), label, origin)

    def _write(self, entries: DataFrame, path: str) -> None:
        writer = entries.write.bucketBy(self._n_buckets, "line_hash").sortBy(
            "line_hash"
        )
        with self._table_name() as name:
            writer.saveAsTable(name, "parquet", path=path)

    def _scan(self, path: str) -> DataFrame:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"""CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet LOCATION '{location}'
                CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._n_buckets} BUCKETS"""
            )
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only supports bucketing on catalog tables. Dropping an external table keeps its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
