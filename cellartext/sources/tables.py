"""Versioned Parquet tables with overwrites and incremental updates that survive crashes and reruns.

An update writes only its own rows, as a delta. Deltas are merged on read and compacted into a new
snapshot once enough have accumulated. An update can carry a label that acts as an idempotency key:
each label is applied once, so reruns and replayed micro-batches are safe.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.operators.merging import sum_counts, get_latest_per_key
from cellartext.session import new_work_dir, run_concurrently
from cellartext.sources.schemas import Schema, to_ddl, require_schema
from cellartext.sources.versions import Provenance, Version, VersionedFolder


class Table:
    """A table whose deltas are appended. If no schema is given, it is inferred from the files."""

    compact_after: int | None = None

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema | None = None
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version. Partial writes are ignored."""
        return bool(self.folder.current())

    def check_schema(self) -> None:
        """Validate the stored files against the schema, since reads null-fill missing columns."""
        paths = (version.path for version in self.folder.current())
        require_schema(self.spark.read.parquet(*paths), self.schema)

    def version(self) -> int:
        """Return the latest committed version number."""
        return self.folder.current()[-1].number

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of a version (default: latest). Later writes don't affect the result."""
        versions = self.folder.current(as_of)
        if not versions and self.schema is None:
            raise FileNotFoundError(f"No finished table in {self.folder.path}")
        if any(version.label for version in versions):
            return self._combine(versions)
        return self._scan(*versions)

    def replace(self, df: DataFrame, origin: Provenance | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage."""
        df = self._conform(df)
        path = self.folder.publish(df.write.parquet, origin=origin)
        return self.spark.read.schema(df.schema).parquet(path)

    def add(self, df: DataFrame, label: str | None = None) -> None:
        """Commit ``df`` as a delta, unless one with the same label is already committed."""
        if label and self.folder.has(label):
            return
        if self.compact_after and len(self.folder.current()) >= self.compact_after:
            self.compact()
        self.folder.publish(self._conform(df).write.parquet, label or "update")

    def compact(self) -> None:
        """Compact all deltas into a new snapshot so that reads no longer need to merge them."""
        self.replace(self.read())

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema) if self.schema else df

    def _scan(self, *versions: Version) -> DataFrame:
        reader = (
            self.spark.read.schema(to_ddl(self.schema))
            if self.schema
            else self.spark.read
        )
        return reader.parquet(*(version.path for version in versions))

    def _combine(self, versions: Sequence[Version]) -> DataFrame:
        return self._scan(*versions)


class KeyedTable(Table):
    """A table with one row per key, whose deltas are upserts.

    The row with the highest ``precedence`` values is kept. Ties are broken by the latest version.
    """

    compact_after = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None,
        key: str,
        precedence: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = key
        self.precedence = precedence

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame] | None:
        """Return the old and new rows for the keys upserted after ``version``.

        Returns ``None`` if the table has since been overwritten or compacted.
        """
        base_version = self.folder.current()[0]
        if base_version.label is None and base_version.number > version:
            return None
        new_df = (
            self.read_with_versions()
            .where(F.col("_version") > version)
            .drop("_version")
        )
        return (
            self.read(version).join(new_df.select(self.key), self.key, "semi"),
            new_df,
        )

    def read_with_versions(self) -> DataFrame:
        """Return the current rows, each with the ``_version`` that wrote it."""
        return self._resolve(self.folder.current())

    def _combine(self, versions: Sequence[Version]) -> DataFrame:
        return self._resolve(versions).drop("_version")

    def _resolve(self, versions: Sequence[Version]) -> DataFrame:
        """Deduplicate only the keys present in the deltas; other snapshot rows pass through."""
        version_dfs = [
            self._scan(v).withColumn("_version", F.lit(v.number)) for v in versions
        ]
        order_cols = [*self.precedence, "_version"]
        if versions[0].label:
            return get_latest_per_key(
                reduce(DataFrame.unionByName, version_dfs), self.key, order_cols
            )
        snapshot_df = version_dfs[0]
        changes_df = reduce(
            DataFrame.unionByName, version_dfs[1:], snapshot_df.limit(0)
        )
        changed_keys_df = changes_df.select(self.key)
        if self.precedence:
            changes_df = changes_df.unionByName(
                snapshot_df.join(changed_keys_df, self.key, "semi")
            )
        unchanged_df = snapshot_df.join(changed_keys_df, self.key, "anti")
        return get_latest_per_key(changes_df, self.key, order_cols).unionByName(
            unchanged_df
        )


class CountTable(Table):
    """A table of counts, whose deltas are summed. Keys whose counts reach zero are dropped."""

    compact_after = 32

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = keys

    def follow(
        self, source: KeyedTable, count_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Incrementally refresh this table to equal ``count_fn(source.read())`` and return it.

        The table tracks the last processed source version and counts only the rows that have
        changed since, so ``count_fn`` must be additive over rows.
        """
        last_label = self.folder.last_label()
        label = f"as-of-{source.version()}"
        if not self.exists():
            self.add(count_fn(source.read()), label)
        elif last_label != label:
            changes = (
                source.changes_since(int(last_label.removeprefix("as-of-")))
                if last_label
                else None
            )
            old_df, new_df = (
                map(count_fn, changes)
                if changes
                else (self.read(), count_fn(source.read()))
            )
            negated_cols = {
                name: -F.col(name) for name in self.schema if name not in self.keys
            }
            self.add(
                sum_counts(
                    new_df.unionByName(old_df.withColumns(negated_cols)), self.keys
                ),
                label,
            )
        return self.read()

    def _combine(self, versions: Sequence[Version]) -> DataFrame:
        return sum_counts(self._scan(*versions), self.keys)


class Outputs:
    """The output directory for a job's named tables."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_work_dir(spark)

    def path(self, name: str) -> str:
        """Return the storage path of the named table."""
        return f"{self.folder}/{name}"

    def within(self, name: str) -> "Outputs":
        """Return an ``Outputs`` for a subdirectory, to keep different jobs' tables separate."""
        return Outputs(self.spark, self.path(name))

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table and return the data read back from storage."""
        return self.table(name).replace(df)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite several tables concurrently and return them in argument order."""
        write_fns = (partial(self.write, name, df) for name, df in tables.items())
        return run_concurrently(self.spark, *write_fns)
