"""Tests that compare the split-based CSV reader with a serial one on synthetic edge-case files."""

import csv
import io
import random

import pytest

from cellartext.operators import scans
from cellartext.plans.ingest import load_review_file
from cellartext.sources import csv_files
from cellartext.sources.large_csv import read_large_csv, read_records
from cellartext.sources.schemas import REVIEW_SCHEMA
from tests import brute_force
from tests.support import (
    override_split_size,
    override_partitioning,
    collect_sorted_rows,
)

SCHEMA = {"id": "bigint", "text": "string", "last": "string"}
CSV_FRAGMENTS = [
    *'",\n\r\\ ',
    '""',
    "\n\n",
    "\r\n",
    "NA",
    "é🍷",
    '\n7,"looks like",a record\n',
]


def make_edge_case_csv(seed, n_records, line_terminator="\n", pieces=CSV_FRAGMENTS):
    rng, buffer = random.Random(seed), io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(["", "a\nheader", "last"])
    for record_id in range(n_records):
        lengths = [400 if record_id == 5 else rng.randrange(5), rng.randrange(3)]
        writer.writerow(
            [record_id, *("".join(rng.choices(pieces, k=k)) for k in lengths)]
        )
        buffer.write(line_terminator * (record_id % 7 == 0))
    return buffer.getvalue()


def parse_csv_serially(content):
    records = brute_force.parse_csv_records(content)[1:]
    return [
        (record_no, int(record_id), *texts, False)
        for record_no, (record_id, *texts) in enumerate(records, 1)
    ]


def test_split_read_of_multiple_files_matches_serial_read(spark, tmp_path, monkeypatch):
    contents = {
        "a.csv": make_edge_case_csv(1, 200),
        "b.csv": "\ufeff" + make_edge_case_csv(2, 100, "\r\n").removesuffix("\r\n"),
        "header only.csv": ",text,last\n",
        "nothing.csv": "",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    monkeypatch.setattr(scans, "WINDOW_ROWS", 8)
    with override_split_size(spark, 331), override_partitioning(spark, 3, 7):
        assert spark.read.text(str(tmp_path / "a.csv")).rdd.getNumPartitions() > 12
        actual = collect_sorted_rows(read_large_csv(spark, str(tmp_path), SCHEMA))
    expected = [
        (name, *row)
        for name, content in contents.items()
        for row in parse_csv_serially(content)
    ]
    assert [(file.rpartition("/")[2], *row) for file, *row in actual] == expected


def test_large_file_read_matches_single_task_read(spark, tmp_path, monkeypatch):
    path = tmp_path / "input.csv"
    path.write_bytes(
        make_edge_case_csv(
            3, 100, pieces=[p for p in CSV_FRAGMENTS if "\r" not in p]
        ).encode()
    )
    single_task_rows = collect_sorted_rows(csv_files.read_csv(spark, str(path), SCHEMA))
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 100)
    assert (
        collect_sorted_rows(csv_files.read_csv(spark, str(path), SCHEMA))
        == single_task_rows
    )
    path.write_text(make_edge_case_csv(3, 100) + "no number,b,c\n")
    with pytest.raises(ValueError, match='"record_no":101'):
        csv_files.read_csv(spark, str(path), SCHEMA)


def test_rejects_file_with_unterminated_quote(spark, tmp_path):
    (tmp_path / "broken.csv").write_text('id,text\n1,"never closed\n2,b\n')
    with pytest.raises(ValueError, match="broken.csv ends inside quotes"):
        read_records(spark, str(tmp_path))


def test_load_review_file_keeps_and_logs_malformed_records(spark, tmp_path, caplog):
    lines = [
        ",".join(REVIEW_SCHEMA),
        '9, NA ,"two\nlines",,90,1.0E7,,,,,,,Hill',
        "3,,,,high,NaN",
    ]
    (tmp_path / "wine_reviews.csv").write_text("\n".join(lines))
    loaded = load_review_file(spark, str(tmp_path), str(tmp_path / "out"))
    assert loaded.dtypes == [("record_no", "bigint"), *REVIEW_SCHEMA.items()]
    assert collect_sorted_rows(loaded) == [
        (1, 9, None, "two\nlines", None, 90, 1e7, *[None] * 6, "Hill"),
        (2, 3, *[None] * 12),
    ]
    assert "1 records of wine_reviews.csv are malformed" in caplog.text
