"""Store a corpus's token ids in compressed files that can be decoded in parallel.

The ids of all documents form one stream ordered by ``doc_id``, which is split at document
boundaries into segments of a few million ids. Each segment has one frequency table, computed over
all of its ids and shared by all of its blocks (see :mod:`cellartext.llm.rans`), so a single pass
over the texts is enough. Each segment is a row of a Parquet table, so Spark handles output commits
and input splits:

- ``part``, ``start_in_part``, ``n_tokens``: its position in the stream, which spans the partitions
- ``doc_ids``, ``doc_lengths``: its documents and their token counts
- ``frequencies``: the frequency table, as little-endian 32-bit integers
- ``blocks``: ``n_tokens``, ``checkpoint``, ``words`` and ``checksum`` of each block
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellartext.llm import rans
from cellartext.llm.arrays import (
    Ragged,
    to_binary_array,
    readable,
    release_unused_memory,
    iter_text_chunks,
)
from cellartext.llm.columns import nested_literal
from cellartext.llm.tokenizing import Encoder, TokenizerFile

SEGMENT_TOKENS = 2**21

_SEGMENT_SCHEMA = """
    part int, start_in_part bigint, n_tokens bigint,
    doc_ids array<bigint>, doc_lengths array<bigint>, frequencies binary,
    blocks array<struct<n_tokens: int, checkpoint: binary, words: binary, checksum: bigint>>
"""
# Each row holds megabytes of data, so the writer must check its buffer sizes after every row.
_WRITER_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer: TokenizerFile, end_id: int
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the ids to the new directory ``path``.

    A null or empty text produces only ``end_id``. Null document ids sort last. Rows with duplicate
    ids are all written, ordered by text hash. Long texts are not truncated, and other columns are
    ignored regardless of their names. Empty input produces a table with no segments.
    """
    get_encoder = tokenizer.shared(docs.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for doc_ids, token_ids in _tokenize_into_segments(
            batches, get_encoder(), end_id
        ):
            frequencies = rans.build_frequency_table(token_ids.values)
            segment = {
                "part": partition_id,
                "start_in_part": offset,
                "n_tokens": len(token_ids.values),
                "doc_ids": doc_ids,
                "doc_lengths": token_ids.lengths(),
                "frequencies": frequencies.tobytes(),
                "blocks": [
                    block._asdict()
                    for block in rans.encode(token_ids.values, frequencies)
                ],
            }
            yield pa.RecordBatch.from_pylist([segment], schema)
            offset += len(token_ids.values)
            release_unused_memory()

    # The order of identical rows doesn't matter, so use the source partition id as a tie-breaker.
    # This lets a large group of duplicates span partitions instead of causing skew.
    texts = docs.select(
        F.col("doc_id").cast("long"),
        readable("text").alias("text"),
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(encode_partition, _SEGMENT_SCHEMA).write.options(
        **_WRITER_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``doc_id`` with its ``start`` offset in the stream, ``n_tokens`` and ``token_ids``.

    The token ids are little-endian unsigned 32-bit integers. A checksum mismatch in any block fails
    the job.
    """
    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(path)
    tokens_by_partition = dict(
        segments.groupBy("part").agg(F.sum("n_tokens")).collect()
    )
    lengths = (
        tokens_by_partition.get(part, 0)
        for part in range(max(tokens_by_partition, default=0))
    )
    partition_offset = nested_literal(
        list(accumulate(lengths, initial=0)), "array<bigint>"
    )[F.col("part")]
    with_offsets = segments.withColumn(
        "start", partition_offset + F.col("start_in_part")
    )
    return with_offsets.mapInArrow(
        _decode_segments,
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
    )


def _tokenize_into_segments(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[list, Ragged]]:
    doc_ids, token_ids, lengths = [], [], []
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_text_chunks(batch["text"])
    ):
        encoded = encoder.encode(docs["text"])
        doc_ids += docs["doc_id"].to_pylist()
        token_ids.append(np.insert(encoded.values, encoded.offsets[1:], end_id))
        lengths.append(encoded.lengths() + 1)
        if sum(map(len, token_ids)) >= SEGMENT_TOKENS:
            yield doc_ids, Ragged.of_lengths(
                np.concatenate(token_ids), np.concatenate(lengths)
            )
            doc_ids, token_ids, lengths = [], [], []
    if doc_ids:
        yield doc_ids, Ragged.of_lengths(
            np.concatenate(token_ids), np.concatenate(lengths)
        )


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in (
        row.as_py() for batch in batches for row in batch.to_struct_array()
    ):
        blocks = [rans.EncodedBlock(**block) for block in segment["blocks"]]
        stream = rans.decode(blocks, np.frombuffer(segment["frequencies"], "<u4"))
        token_ids = Ragged.of_lengths(stream, segment["doc_lengths"])
        if token_ids.offsets[-1] != len(stream):
            raise ValueError("A segment's documents don't add up to its blocks.")
        yield pa.record_batch(
            {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["start"] + token_ids.offsets[:-1],
                "n_tokens": token_ids.lengths(),
                "token_ids": to_binary_array(token_ids),
            }
        )
