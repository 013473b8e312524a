"""Tests for the five pipeline stages: per stage on synthetic rows, end to end on shared tables."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from cellartext.llm import queries
from cellartext.llm.token_files import read_token_files
from tests.llm.support import make_prose, add_conflicting_columns
from tests.llm.test_tokens import BYTES, library
from tests.support import frame, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"
# Nonsense words used as a placeholder for toxic content.
TOXIC_TEXT = "grumph snarkle grumph"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    doc_rows = [
        (n, f"{make_prose(n)} {TOXIC_TEXT * (n % 4 == 0)}", "a") for n in range(100)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(100)]
    tables = {
        "documents": frame(spark, doc_rows, SCHEMA),
        "labels": frame(spark, label_rows, "doc_id bigint, toxic int"),
        "benchmark": frame(
            spark, [(1, make_prose(500, 30))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_removes_expected_rows_and_preserves_columns(spark, folder):
    rows = [
        (None, make_prose(200), None),
        (1, None, "a"),
        (2, "", "a"),
        (3, f"{make_prose(201)} {TOXIC_TEXT}", "a"),
        *[(4, make_prose(202), "a")] * 2,
        (5, f"{make_prose(202)} again", "a"),
        (6, f"{make_prose(203)} {make_prose(500, 30)}", "a"),
        (7, make_prose(204, 100_000), "b"),
    ]
    docs = add_conflicting_columns(
        frame(spark, rows, SCHEMA), "score", "kept", "leaks", "contaminated", "n"
    )
    expected = [
        [None, 1, 2, 4, 4, 5, 6, 7],
        [None, 1, 2, 4, 6, 7],
        [None, 1, 2, 4, 7],
        *[[None] * 3 + [1] * 3 + [2] * 3 + [4] * 3 + [7]] * 2,
    ]
    passthrough_values = docs.first()[3:]
    for (_, stage), doc_ids in zip(corpus_pipeline.STAGES, expected, strict=True):
        assert docs.first()[3:] == passthrough_values
        docs = stage(spark, docs, folder).checkpoint()
        assert [
            doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))
        ] == doc_ids


def test_drops_document_at_toxicity_threshold(spark, folder, monkeypatch):
    neutral_model = queries.trained_toxicity(spark, folder)._replace(
        slope=0, intercept=0
    )
    monkeypatch.setattr(corpus_pipeline, "trained_toxicity", lambda *_: neutral_model)
    docs = frame(spark, [(1, make_prose(1), "a"), (2, "", "a")], SCHEMA)
    assert collect_sorted_rows(corpus_pipeline.remove_toxic(spark, docs, folder)) == [
        (2, "", "a")
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_empty_output(spark, folder, stage):
    assert stage(spark, frame(spark, [], SCHEMA), folder).collect() == []


def test_resumes_interrupted_run_and_rejects_different_inputs(
    spark, folder, shared_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    output_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(queries, "read_token_files", interrupt)
        corpus_pipeline.run(spark, folder, output_dir)
    assert list(tmp_path.glob("token_files/*/tokens/*.parquet"))
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.get_stage_path(spark, output_dir, "token_files")

    *completed_stages, last_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, interrupt) for name, _ in completed_stages), last_stage],
    )
    resumed_df = corpus_pipeline.run(spark, folder, output_dir)
    mixing_path, token_files_path = (
        corpus_pipeline.get_stage_path(spark, output_dir, name)
        for name in ("mixing", "token_files")
    )
    doc_ids = collect_sorted_rows(
        spark.read.parquet(f"{mixing_path}/rows").select("doc_id")
    )
    assert doc_ids == [(n,) for n in range(100) if n % 4]
    assert collect_sorted_rows(resumed_df.select("doc_id")) == doc_ids
    assert (
        collect_sorted_rows(
            read_token_files(spark, f"{token_files_path}/tokens").select("doc_id")
        )
        == doc_ids
    )
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.run(spark, shared_dir, output_dir)


def test_token_files_contain_token_ids_of_retained_shared_documents(spark, shared_dir):
    docs = spark.read.parquet(f"{shared_dir}/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    offset = 0
    actual = sorted(corpus_pipeline.run(spark, shared_dir).collect())
    for row in actual:
        token_ids = np.array([*library(BYTES)(texts[row.doc_id]), 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (
            offset,
            len(token_ids),
            zlib.crc32(token_ids),
        )
        offset += len(token_ids)
    retained_doc_ids = {row.doc_id for row in actual}
    assert (
        len(texts) / 3
        < len({texts[n] for n in retained_doc_ids})
        == len(retained_doc_ids)
        < len(actual)
    )
