"""Test tokenization, the token count cache and token files against the tokenizer libraries."""

import os
import random
import tracemalloc
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cellartext.llm import arrays, queries, rans, token_files, tokenizing
from cellartext.llm.token_counts import count_tokens
from cellartext.llm.token_files import read_token_files, write_token_files
from cellartext.llm.tokenizing import Encoder, TokenizerFile
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_prose,
    add_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, make_prose(0, 100_000)),
    *[(4, "Twice é")] * 2,
    (None, "no id"),
]


@cache
def library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name == PIECES:
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def random_edge_case_texts(count):
    rng = random.Random(7)
    fragments = [
        *"aZ9.,;:!?'_|%-\n\t\r\x00\x1c\x85\xa0\u0301\u1680\u2003\u3000éÀíÞ×İΣß山🍷",
        *[" "] * 8,
        "  ",
        "'s",
        "'ll",
        "word",
        "thirteenchars",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


@pytest.mark.parametrize(
    ("name", "style"), [(BYTES, "bytes"), (WORDS, "words"), (PIECES, None)]
)
@pytest.mark.parametrize(
    ("bits", "n_ids"), [(tokenizing.MEMO_BITS, tokenizing.MEMO_IDS), (4, 100)]
)
def test_memoized_encoding_matches_full_text_encoding(
    monkeypatch, name, style, bits, n_ids
):
    monkeypatch.setattr(tokenizing, "MEMO_BITS", bits)
    monkeypatch.setattr(tokenizing, "MEMO_IDS", n_ids)
    tokenizer_file = TokenizerFile.read(name)
    assert tokenizer_file.split_style() == style
    encoder = Encoder(tokenizer_file.library, tokenizer_file.content, style)
    texts = random_edge_case_texts(20_000)
    for batch in (slice(0, 1), slice(1, 9), slice(9, 9000), slice(9000, None)):
        expected = list(map(library(name), texts[batch]))
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts)[batch]).lists()
        ] == expected
        assert encoder.count(pa.array(texts)[batch]).tolist() == list(
            map(len, expected)
        )


def test_encoder_allocates_memory_on_demand():
    tokenizer_file = TokenizerFile.read(BYTES)
    texts = pa.array([make_prose(0, 10_000)])
    tracemalloc.start()
    try:
        Encoder(tokenizer_file.library, tokenizer_file.content, "bytes").encode(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 16 * 2**20


def test_token_ids_are_stable_across_memo_resizes(monkeypatch):
    monkeypatch.setattr(tokenizing, "_FIRST_MEMO_BITS", 2)
    tokenizer_file = TokenizerFile.read(BYTES)
    encoder = Encoder(tokenizer_file.library, tokenizer_file.content, "bytes")
    for text in (make_prose(seed, 500) for seed in range(20)):
        assert encoder.encode(pa.array([text])).values.tolist() == library(BYTES)(text)


def test_splitting_is_disabled_when_tokens_can_span_whitespace():
    tokenizer = Tokenizer.from_buffer(TokenizerFile.read(BYTES).content)
    tokenizer.add_special_tokens(["two words"])
    assert (
        TokenizerFile("tokenizers", tokenizer.to_str().encode()).split_style() is None
    )


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    texts = random_edge_case_texts(2000)
    for name in (WORDS, BYTES, PIECES):
        actual = count_tokens(
            documents(spark, texts), TokenizerFile.read(name), str(tmp_path)
        )
        assert collect_sorted_rows(actual) == [
            (n, len(text.encode()), len(library(name)(text)))
            for n, text in enumerate(texts)
        ]


def test_encodes_and_appends_only_distinct_cache_misses(spark, tmp_path):
    def get_token_counts(texts, cache_dir):
        counts_df = count_tokens(
            documents(spark, texts), TokenizerFile.read(WORDS), str(cache_dir)
        )
        return [n_tokens for *_, n_tokens in collect_sorted_rows(counts_df)]

    assert get_token_counts(
        ["red wine", " red\n\twine", "red wine", "oak"], tmp_path / "a"
    ) == [2, 2, 2, 1]
    # Write fake counts to a copy of the cache to tell cache hits from re-encoded texts.
    cache_df = spark.read.parquet(str(tmp_path / "a"))
    fake_cache_writer = cache_df.withColumn(
        "n_tokens", cache_df.n_tokens + 100
    ).write.partitionBy("tokenizer")
    for _ in range(2):
        fake_cache_writer.parquet(str(tmp_path / "b"), mode="append")
    assert get_token_counts(["oak", "red  wine", "new"], tmp_path / "b") == [
        101,
        102,
        1,
    ]
    assert (cache_df.count(), spark.read.parquet(str(tmp_path / "b")).count()) == (2, 5)


def test_count_tokens_handles_edge_case_rows(spark, tmp_path):
    docs = add_conflicting_columns(
        frame(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA), "n_tokens", "content"
    )
    assert count_tokens(
        docs.limit(0), TokenizerFile.read(WORDS), str(tmp_path)
    ).isEmpty()
    actual = collect_sorted_rows(
        count_tokens(docs, TokenizerFile.read(WORDS), str(tmp_path))
    )
    assert actual[1:] + actual[:1] == [
        (n, len((text or "").encode()), len(library(WORDS)(text or "")))
        for n, text in EDGE_CASE_ROWS
    ]


@pytest.mark.parametrize(
    "count", [1, rans.LANES + 1, rans.BLOCK_TOKENS, 3 * rans.BLOCK_TOKENS + 5]
)
@pytest.mark.parametrize("n_symbols", [1, 2, 2**rans.PRECISION])
def test_rans_blocks_decode_independently(count, n_symbols):
    ids = (-np.random.default_rng(count).zipf(1.3, count) % n_symbols).astype(np.uint32)
    table = rans.build_frequency_table(ids)
    blocks = rans.encode(ids, table)
    np.testing.assert_array_equal(rans.decode(blocks, table), ids)
    last_and_first_block_ids = [ids[-blocks[-1].n_tokens :], ids[: rans.BLOCK_TOKENS]]
    np.testing.assert_array_equal(
        rans.decode([blocks[-1], blocks[0]], table),
        np.concatenate(last_and_first_block_ids),
    )


def test_rans_approaches_entropy_and_detects_corruption():
    ids = np.random.default_rng(0).geometric(0.01, 200_000).astype(np.uint32)
    table = rans.build_frequency_table(ids)
    probabilities = np.unique_counts(ids).counts / len(ids)
    blocks = rans.encode(ids, table)
    n_bits = 8 * sum(len(block.words) + len(block.checkpoint) for block in blocks)
    assert n_bits / len(ids) == pytest.approx(
        -probabilities @ np.log2(probabilities), rel=0.01
    )
    for corrupt_fields in (
        {"words": blocks[0].words[4:]},
        {"checkpoint": blocks[1].checkpoint},
    ):
        with pytest.raises(ValueError, match="checksum"):
            rans.decode([blocks[0]._replace(**corrupt_fields)], table)


def test_edge_case_rows_round_trip_in_order_across_partitions_and_segments(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", 300)
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 1000)
    rows = [(n, make_prose(n, 20)) for n in range(-200, 0)] + EDGE_CASE_ROWS
    docs = add_conflicting_columns(
        frame(spark, rows[::-1], DOCUMENTS_SCHEMA), "start", "origin"
    )
    write_token_files(
        docs, str(tmp_path / "all"), TokenizerFile.read(BYTES), end_id=50256
    )
    expected, offset = [], 0
    for doc_id, text in rows:
        ids = np.array([*library(BYTES)(text or ""), 50256], "<u4")
        expected.append((doc_id, offset, len(ids), ids.tobytes()))
        offset += len(ids)
    assert (
        read_token_files(spark, str(tmp_path / "all")).sort("start").collect()
        == expected
    )

    write_token_files(
        docs.limit(0), str(tmp_path / "none"), TokenizerFile.read(BYTES), end_id=0
    )
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()

    # Simulate corruption by giving every block an invalid checksum.
    segments = spark.read.parquet(str(tmp_path / "all")).limit(1)
    corrupt_blocks = F.transform(
        "blocks", lambda block: block.withField("checksum", F.lit(2**40))
    )
    segments.withColumn("blocks", corrupt_blocks).write.parquet(
        str(tmp_path / "damaged")
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path / "damaged")).collect()


def test_token_counts_on_shared_documents(spark, shared_dir):
    docs = collect_sorted_rows(
        spark.read.parquet(f"{shared_dir}/documents.parquet").select("doc_id", "text")
    )
    counts = [
        (doc_id, len(text.encode()), len(library(WORDS)(text))) for doc_id, text in docs
    ]
    assert collect_sorted_rows(queries.token_counts(spark, shared_dir)) == [
        (*c, c[2] > 2048) for c in counts
    ]
