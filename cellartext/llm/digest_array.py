"""A large read-only string lookup table that tasks can probe without loading it into memory.

Spark hashes the entries with xxhash64 and sorts them by that key. Each task writes its key range to
the shared folder as an uncompressed Arrow file, and Spark distributes the files to every executor.
Python workers memory-map the files, so they share the page cache and read only the pages they
search.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.llm.columns import record, with_struct_fields
from cellartext.llm.mapped_files import MappedFolder, open_mapped
from cellartext.operators.ragged import to_list_array, concat_ranges
from cellartext.operators.storing import materialize

# Every executor stores a copy on local disk, so cap the total size (about 150 million entries).
MAX_BYTES = 16 * 2**30
SHARD_BYTES = 128 * 2**20


@dataclass(frozen=True)
class DigestArray:
    """A sharded lookup table: file names in key order, each shard's first key and the hash function."""

    files: tuple[str, ...]
    first_keys: tuple[int, ...]
    key_of: Callable[[Column], Column]

    @classmethod
    def build(
        cls, entries: DataFrame, key_of: Callable[[Column], Column] = F.xxhash64
    ) -> "DigestArray":
        """Build the table from distinct, non-null ``entry`` strings and their ``value`` strings."""
        spark = entries.sparkSession
        keyed = materialize(
            entries.select(key_of(F.col("entry")).alias("key"), "entry", "value")
        )
        if keyed.bytes > MAX_BYTES:
            raise ValueError(
                f"The entries take {keyed.bytes} bytes; the limit is {MAX_BYTES}."
            )
        folder = MappedFolder.of(spark, "digests")

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if batch_list := list(batches):
                shard = pa.concat_batches(batch_list)
                name = folder.write(shard)
                yield pa.record_batch({"first_key": shard["key"][:1], "name": [name]})

        # Each task attempt writes its own file, and only successful attempts' files are collected.
        partitioned = keyed.frame.repartitionByRange(
            keyed.bytes // SHARD_BYTES + 1, "key"
        )
        ordered = partitioned.sortWithinPartitions("key")
        shards = sorted(
            ordered.mapInArrow(write_shard, "first_key bigint, name string").collect()
        )
        folder.distribute(spark, [shard.name for shard in shards])
        return cls(
            tuple(s.name for s in shards), tuple(s.first_key for s in shards), key_of
        )

    def lookup(self, rows: DataFrame, queries: Column, name: str) -> DataFrame:
        """Add column ``name`` with the ``(entry, value)`` of each query string found in the table."""
        files = self.files
        first_keys = np.array(self.first_keys, np.int64)

        @F.arrow_udf("array<struct<entry: string, value: string>>")
        def probe(query_lists: pa.Array) -> pa.Array:
            keys, strings = query_lists.flatten().flatten()
            keys = keys.to_numpy()
            row_ids = pc.list_parent_indices(query_lists)
            shard_ids = np.searchsorted(first_keys, keys, "right") - 1
            results = [
                pa.table({"row": row_ids, "entry": strings, "value": strings})[:0]
            ]
            for shard_id in np.unique(shard_ids[shard_ids >= 0]):
                query_ids = np.flatnonzero(shard_ids == shard_id)
                key_indices, candidates = _search_shard(
                    files[shard_id], keys[query_ids]
                )
                is_match = pc.equal(
                    candidates["entry"], strings.take(query_ids[key_indices])
                )
                matches = candidates.add_column(
                    0, "row", row_ids.take(query_ids[key_indices])
                ).filter(is_match)
                results.append(pa.table(matches.columns, schema=results[0].schema))
            by_row = pa.concat_tables(results).sort_by("row")
            structs = by_row.drop_columns("row").to_struct_array().combine_chunks()
            return to_list_array(
                structs, np.bincount(by_row["row"], minlength=len(query_lists))
            )

        keyed = F.transform(
            queries, lambda entry: record(key=self.key_of(entry), entry=entry)
        )
        return with_struct_fields(rows, record(**{name: keyed})).withColumn(
            name, probe(name)
        )


def _search_shard(
    file_name: str, keys: np.ndarray
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Binary-search a shard, returning each match's index into ``keys`` and the matching entries."""
    shard = open_mapped(file_name)
    shard_keys = shard["key"].to_numpy()
    starts = np.searchsorted(shard_keys, keys)
    match_counts = np.searchsorted(shard_keys, keys, "right") - starts
    key_indices = np.repeat(np.arange(len(keys)), match_counts)
    return key_indices, shard.select(["entry", "value"]).take(
        concat_ranges(starts, match_counts)
    )
