import csv
import io
import random

from cellartext.plans import cleaning, ingest
from cellartext.sources import csv_files, raw_files
from cellartext.sources.schemas import REVIEW_SCHEMA, TIDIED_SCHEMA
from tests.brute_force import parse_csv_records
from tests.support import frame, collect_sorted_rows


def files(spark, *contents):
    return frame(spark, list(enumerate(contents)), "file_id int, content string")


def in_order(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def expected_reviews(file_id, content):
    for record in parse_csv_records(content)[1:]:
        values = (record + [None] * 13)[:13]
        malformed = len(record) != 13
        for position, parse in ((0, int), (4, int), (5, float)):
            try:
                values[position] = values[position] and parse(values[position])
            except ValueError:
                values[position], malformed = None, True
        yield file_id, *values, malformed or values[0] is None


def expected_extracts(file_id, content):
    return [
        (file_id, *(record + [None] * 6)[:6], len(record) != 6)
        for record in parse_csv_records(content)[1:]
    ]


def test_review_files_match_stdlib_csv_reader(spark, data_dir, sql):
    expected = [
        row
        for file in sql("FROM review_files").values
        for row in expected_reviews(*file)
    ]
    actual = ingest.read_review_files(spark, data_dir)
    assert actual.dtypes == [
        ("file_id", "bigint"),
        *REVIEW_SCHEMA.items(),
        ("malformed", "boolean"),
    ]
    assert collect_sorted_rows(actual) == in_order(expected)


def test_lookup_files_match_stdlib_csv_reader(spark, data_dir, sql):
    lookup_rows, extract_rows = [], []
    for name, content in sql("FROM lookup_files").values:
        if name.startswith("raw/"):
            extract_rows += expected_extracts(name, content)
        else:
            header, *records = parse_csv_records(content)
            entries = (dict(zip(header, record)) for record in records)
            lookup_rows += [
                (name, e.get("variety"), e.get("type", e.get("types"))) for e in entries
            ]
    assert collect_sorted_rows(ingest.read_lookup_files(spark, data_dir)) == in_order(
        lookup_rows
    )
    assert collect_sorted_rows(ingest.read_ragged_extract(spark, data_dir)) == in_order(
        extract_rows
    )


def test_random_files_match_stdlib_csv_reader(spark):
    rng, contents = random.Random(3), []
    fragments = [
        "a",
        "é",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        "NA",
        "\u2028",
        "\x85",
    ]
    for _ in range(300):
        buffer = io.StringIO(newline="")
        line_ending = rng.choice(["\n", "\r\n"])
        writer = csv.writer(
            buffer, lineterminator=line_ending, quoting=rng.choice([csv.QUOTE_ALL, 0])
        )
        for _ in range(rng.randrange(5)):
            writer.writerow(
                "".join(rng.choices(fragments, k=rng.randrange(4)))
                for _ in range(rng.randrange(9))
            )
        bom = rng.choice(["", "\ufeff"])
        suffix_to_strip = rng.choice(["", line_ending])
        contents.append(bom + buffer.getvalue().removesuffix(suffix_to_strip))
    expected = [row for file in enumerate(contents) for row in expected_extracts(*file)]
    assert collect_sorted_rows(
        raw_files.parse_extracts(files(spark, *contents))
    ) == in_order(expected)


def test_invalid_or_overflowing_numbers_are_flagged_malformed(spark):
    cases = {
        (" 7000000000 ", '"90"', "1e3"): (7_000_000_000, 90, 1000.0, False),
        ("1", "NA", ""): (1, None, None, False),
        ("2", "87.5", "9"): (2, None, 9.0, True),
        ("3", "3000000000", ".5"): (3, None, 0.5, True),
        ("4", "90", "NaN"): (4, 90, None, True),
        ("5", "90", "25d"): (5, 90, None, True),
        ("", "90", "9"): (None, 90, 9.0, True),
    }
    content = "header\n" + "\n".join(f"{a},,,,{b},{c},,,,,,," for a, b, c in cases)
    parsed_df = raw_files.parse_reviews(files(spark, content))
    actual = parsed_df.select("review_id", "points", "price", "malformed")
    assert collect_sorted_rows(actual) == in_order(cases.values())


def test_parser_handles_unescaped_quotes_and_long_fields(spark):
    long_field = 'a"\n' * 100_000
    content = (
        'h\n5" vine,x\n  "padded, quoted" ,y\n"' + long_field.replace('"', '""') + '",z'
    )
    actual = raw_files.parse_extracts(files(spark, content)).select("synonyms", "name")
    assert collect_sorted_rows(actual) == [
        ("x", '5" vine'),
        ("y", "padded, quoted"),
        ("z", long_field),
    ]


def test_type_list_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "\ufefftypes,note,type,variety\r\nrose,x,red,Agni\r\n,\r\n".encode()
    )
    (tmp_path / "b.csv").write_bytes(b'"variety",types\nBlush,rose')
    (tmp_path / "c.csv").write_bytes(b"name,type\nCeres,white\n")
    assert collect_sorted_rows(
        raw_files.parse_type_lists(raw_files.load_files(spark, str(tmp_path)))
    ) == [
        ("a.csv", None, None),
        ("a.csv", "Agni", "red"),
        ("b.csv", "Blush", "rose"),
        ("c.csv", None, "white"),
    ]


def test_export_round_trips_special_characters_and_overwrites_on_rerun(
    spark, tmp_path, many_partitions
):
    rng = random.Random(5)
    fragments = [
        "a",
        "é",
        "🍷",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "NA",
        "#",
        "\xa0",
        "\x01",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(2000)]
    texts.append("x" * 10**6)
    constant_fields = {"price": 1e-7, "points": 88, "blend": False}
    rows = [
        constant_fields | {"review_id": n * 2**33, "description": t, "type": t}
        for n, t in enumerate(texts)
    ]
    csv_files.export_tidied(frame(spark, rows[:3], TIDIED_SCHEMA), str(tmp_path))
    export_dir = csv_files.export_tidied(
        frame(spark, rows[::-1], TIDIED_SCHEMA), str(tmp_path)
    )

    imported_df = csv_files.import_tidied(spark, str(tmp_path)).select(
        "id", "description", "type", *constant_fields, "vintage"
    )
    expected_texts = (
        None if text.strip(" \t") in ("", "NA") else text.strip(" \t") for text in texts
    )
    assert collect_sorted_rows(imported_df) == [
        (n, text, text, *constant_fields.values(), None)
        for n, text in enumerate(expected_texts, 1)
    ]
    header, first_line = (
        min((tmp_path / export_dir).glob("*.csv")).read_text().split("\n")[:2]
    )
    assert header.startswith('"",country,') and first_line.startswith("1,NA,")


def test_input_tables_can_be_csv_files(spark, tmp_path):
    review = '7,,"Plum,\r\n""oak""",NA,90,9.5,,,,,Hill 2012,Agni-Ceres,Hill'
    contents = {
        "wine_reviews": f",{','.join(list(REVIEW_SCHEMA)[1:])}\r\n{review}",
        "red_types": "variety,type\n",
        "white_types": "\ufeffvariety,type\r\n Ceres,white\r\n",
        "misc_types": 'variety,type\n"",NA\nAgni,NA\n',
        "manual_fixes": "fix_id,fix_kind,old_value,new_value\n",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    tidied_df = cleaning.tidy_reviews(spark, str(tmp_path))
    actual = tidied_df.select(
        "review_id", "description", "designation", "price", "vintage", "blend", "type"
    )
    assert collect_sorted_rows(actual) == [
        (7, 'Plum,\n"oak"', None, 9.5, 2012, True, "white")
    ]
