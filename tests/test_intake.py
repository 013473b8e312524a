"""Tests for raw file ingestion, encoding repair of imported reviews and outlier screening.

All reviews and files are synthetic test data, including the deliberately corrupted text.
"""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellartext.operators.outliers import fences
from cellartext.operators.source_repair import SUPPLIER_CHARSETS
from cellartext.operators.tidy import REPAIRED_COLUMNS
from cellartext.plans import cleaning, intake
from cellartext.sources.tables import Outputs
from tests.brute_force import damage
from tests.odd_tables import write_tables
from tests.support import (
    fail_before_commit,
    frame,
    collect_sorted_rows,
    read_output_table,
)


def make_reviews_csv(*records):
    return "header\n" + "".join(
        f"{key},,{text},,90,,,,,,Hill 2012,Red,\n" for key, text in records
    )


def test_ingestion_reports_every_record_and_is_idempotent(spark, tmp_path):
    files = [
        (
            2,
            make_reviews_csv(
                (5, damage("crème")), (6, "oak"), (1, "new"), (7, "a"), ("x", "bad")
            ),
        ),
        (
            1,
            make_reviews_csv(
                (5, damage("crème")), (5, damage("crème")), (6, ""), (7, "too,many")
            ),
        ),
        (3, make_reviews_csv()),
    ]
    existing_reviews = [{"review_id": 1, "description": "old"}]
    input_dir = write_tables(
        tmp_path / "in", review_files=files, wine_reviews=existing_reviews
    )
    output_dir = str(tmp_path / "out")
    tidied_table = cleaning.get_tidied_table(Outputs(spark, output_dir))
    with fail_before_commit("quarantined_records"), pytest.raises(OSError):
        intake.ingest_review_files(spark, input_dir, output_dir)
    assert tidied_table.read().count() == 1

    for _ in range(2):
        records = intake.ingest_review_files(spark, input_dir, output_dir)
        assert collect_sorted_rows(
            records.select("review_id", "file_id", "outcome", "vintage", "type")
        ) == [
            (None, 2, "malformed", None, None),
            (1, 2, "known", None, None),
            (5, 1, "loaded", 2012, "red"),
            (5, 1, "repeat", None, None),
            (5, 2, "repeat", None, None),
            (6, 1, "conflict", None, None),
            (6, 2, "conflict", None, None),
            (7, 1, "malformed", None, None),
            (7, 2, "loaded", 2012, "red"),
        ]
        stored_rows = collect_sorted_rows(
            tidied_table.read().select("review_id", "description")
        )
        assert stored_rows == [(1, "old"), (5, "crème"), (7, "a")]
        assert len(read_output_table(spark, output_dir, "quarantined_records")) == 7


def test_repair_uses_per_source_charset_and_breaks_ties_with_other_columns(
    spark, tmp_path
):
    def make_corrupted_review(review_id, source_id, charset, **texts):
        corrupted = {name: damage(text, charset) for name, text in texts.items()}
        return {"review_id": review_id, "source_id": source_id} | corrupted

    imported_reviews = [
        make_corrupted_review(1, 1, "ISO-8859-2", title="Cuvée", winery="it’s"),
        make_corrupted_review(2, 2, "windows-1250", title="CuvÊe"),
        make_corrupted_review(3, 2, "windows-1250", title="CuvÊe"),
        make_corrupted_review(4, 2, "KOI8-R", title="Cuvée"),
        {"review_id": 5, "source_id": 3, "title": "Cuvée"},
    ]
    input_dir = write_tables(tmp_path / "in", imported_reviews=imported_reviews)
    repaired = intake.repair_imported_reviews(spark, input_dir, str(tmp_path))
    assert collect_sorted_rows(
        repaired.select("review_id", "title", "n_repaired", "n_left")
    ) == [
        (1, "Cuvée", 2, 0),
        (2, "CuvÊe", 1, 0),
        (3, "CuvÊe", 1, 0),
        (4, damage("Cuvée", "KOI8-R"), 0, 1),
        (5, "Cuvée", 0, 0),
    ]
    title_encodings = intake.guess_source_encodings(spark, input_dir).where(
        "column_name = 'title'"
    )
    assert collect_sorted_rows(
        title_encodings.select("source_id", "charset", "confidence")
    ) == [
        (1, "ISO-8859-2", 0.5),
        (2, "windows-1250", pytest.approx(1 / 3)),
        (3, None, 1),
    ]


def test_repaired_imports_match_persisted_source_encodings(spark, shared_dir, tmp_path):
    encoding_tables = {
        charset: {
            bytes([byte]).decode(charset, "ignore") or chr(byte): byte
            for byte in range(256)
        }
        for charset in SUPPLIER_CHARSETS
    }

    def iter_candidate_repairs(text):
        for charset in SUPPLIER_CHARSETS if text and not text.isascii() else ():
            try:
                yield charset, bytes(
                    encoding_tables[charset][char] for char in text
                ).decode()
            except (KeyError, UnicodeError):
                continue

    repaired = intake.repair_imported_reviews(spark, shared_dir, str(tmp_path))
    repaired_by_id = {row.review_id: row for row in repaired.collect()}
    encodings = read_output_table(spark, tmp_path, "source_encodings").set_index(
        ["source_id", "column_name"]
    )
    detected_charsets = encodings["charset"].dropna().to_dict()
    votes = Counter()
    for raw in spark.read.parquet(f"{shared_dir}/imported_reviews.parquet").collect():
        row, n_corrupted = repaired_by_id.pop(raw.review_id), 0
        for column in REPAIRED_COLUMNS:
            candidates = dict(iter_candidate_repairs(raw[column]))
            assert row[column] == candidates.get(
                detected_charsets.get((raw.source_id, column)), raw[column]
            )
            votes.update((raw.source_id, column, charset) for charset in candidates)
            n_corrupted += bool(candidates)
        assert row.n_repaired == sum(
            row[column] != raw[column] for column in REPAIRED_COLUMNS
        )
        assert row.n_left == n_corrupted - row.n_repaired
    assert votes and not repaired_by_id
    assert all(
        n <= votes[(*key, detected_charsets[tuple(key)])]
        for (*key, _), n in votes.items()
    )


def test_repairs_published_reviews_with_detected_charsets(spark, tmp_path):
    texts = {"title": damage("сухое вино", "KOI8-R"), "winery": damage("Château’s")}
    input_dir = write_tables(
        tmp_path, wine_reviews=[{"review_id": 1, "province": "Côte"} | texts]
    )
    repaired = cleaning.repair_review_text(spark, input_dir, "guess").select(
        *texts, "province"
    )
    assert collect_sorted_rows(repaired) == [("сухое вино", "Château’s", "Côte")]


@pytest.mark.parametrize("count", [1, 402])
def test_quartiles_are_exact_across_range_partitions(spark, many_partitions, count):
    rng = random.Random(count)
    rows = [(rng.random(), rng.choice([1, 1, 1, 2, 9]), None) for _ in range(count)]
    df = frame(spark, rows, "spread double, tied int, missing int")
    actual = fences(df, {name: F.col(name) for name in df.columns})
    assert collect_sorted_rows(actual.select("measure", "q1", "q3")) == [
        (name, *(sorted(values)[math.ceil(q * count / 4) - 1] for q in (1, 3)))
        for name, values in zip(("spread", "tied"), zip(*rows))
    ]


def test_invalid_prices_are_outliers_but_nulls_are_not(spark, tmp_path):
    prices = [10.0] * 6 + [None, 10.01, 0.0, -1.0, math.inf, math.nan]
    reviews = [{"review_id": n, "price": price} for n, price in enumerate(prices)]
    input_dir = write_tables(tmp_path / "in", wine_reviews=reviews)
    screened = intake.screen_review_outliers(spark, input_dir, str(tmp_path))
    assert collect_sorted_rows(screened.select("review_id", "kept")) == [
        (n, n < 7) for n in range(12)
    ]
    inliers, report = (
        read_output_table(spark, tmp_path / "outlier_screen", t)
        for t in ("kept", "fences")
    )
    assert sorted(inliers["review_id"]) == list(range(7))
    assert report.sort_values("measure")["n_outliers"].tolist() == [0, 5, 0]
