"""Tests for q-gram filtering and decontamination, using synthetic benchmark items and edits."""

import random

import numpy as np

from cellartext.llm import decontamination, qgrams, queries
from cellartext.llm.decontamination import find_contamination
from cellartext.llm.qgrams import TextNormalizer, QGramIndex, index_patterns
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    connect,
    documents,
    make_prose,
    add_conflicting_columns,
)
from tests.support import frame, recorded_plans, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_TEXT = make_prose(1, 40)


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        letter = rng.choice("abcd")
        text = (
            text[:pos] + rng.choice(["", letter, letter + text[pos]]) + text[pos + 1 :]
        )
    return text


def test_qgram_filter_matches_full_alignment(monkeypatch):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 50)
    monkeypatch.setattr(qgrams, "_BANDS_AT_ONCE", 7)
    rng = random.Random(10)
    normalizer = TextNormalizer()
    n_matches = 0
    patterns = ["".join(rng.choices("abcd", k=length)) for length in (12, 20, 30, 40)]
    index = QGramIndex(
        index_patterns(patterns, np.arange(1, 5), q=4, width=40), band_step=5
    )
    for _ in range(300):
        prefix, suffix = (
            "".join(rng.choices("abcd", k=rng.choice([0, 25]))) for _ in "12"
        )
        text = (
            prefix
            + apply_random_edits(rng.choice(patterns), rng.randrange(6), rng)
            + suffix
        )
        actual = {}
        for pattern, _, edits in zip(*index.find(normalizer([text])[0])):
            actual[pattern] = min(edits, actual.get(pattern, edits))
        distances = enumerate(
            brute_force.substring_edit_distance(pattern, text) for pattern in patterns
        )
        assert actual == {
            n: edits for n, edits in distances if edits <= len(patterns[n]) // 10
        }
        n_matches += len(actual)
    assert 100 < n_matches < 280


def test_detects_partial_reformatted_and_edited_passages(spark):
    passages = {
        BENCHMARK_TEXT: True,
        BENCHMARK_TEXT.upper().replace(" ", " --\n"): True,
        BENCHMARK_TEXT[101:180]: True,
        "".join(
            "x" if pos % 15 == 7 else char for pos, char in enumerate(BENCHMARK_TEXT)
        ): True,
        BENCHMARK_TEXT[100:140]: False,
        " ".join(reversed(BENCHMARK_TEXT.split())): False,
    }
    texts = [f"🍷  {make_prose(2)} {passage} {make_prose(3)}" for passage in passages]
    benchmark = frame(spark, [(7, BENCHMARK_TEXT)], BENCHMARK_SCHEMA)
    docs_with_split_passage = documents(
        spark, [*texts, BENCHMARK_TEXT[:40], BENCHMARK_TEXT[40:80]]
    ).coalesce(1)
    actual = sorted(find_contamination(docs_with_split_passage, benchmark).collect())
    assert [row.contaminated for row in actual] == [*passages.values(), False, False]
    (leak,) = actual[0].leaks
    assert (leak.item_id, texts[0][leak.start : leak.end], leak.edits) == (
        7,
        BENCHMARK_TEXT[:-1],
        0,
    )


def test_leaks_match_full_alignment_regardless_of_shard_count(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(4)
    items = [
        (n, make_prose(n, length))
        for n, length in enumerate([1, 2, 3, 5, 8, 12, 25, 40])
    ]
    items += [(20, "What is 17 times 23?"), (21, "Ba"), (22, "7")]
    texts = [
        "So, what is 17 times 23?",
        "What is 17 times 234?",
        "Somewhat is 17 times 23, ba.",
    ]
    for n in range(60):
        sampled_items = [item for _, item in rng.sample(items, 2)]
        passages = (
            apply_random_edits(item, rng.randrange(len(item) // 6 + 1), rng)
            for item in sampled_items
        )
        texts.append(
            f"{make_prose(100 + n, 3)} {' '.join(passages)[rng.choice([0, 0, 30]) :]} end."
        )
    docs = documents(spark, texts).selectExpr("*", "'a' AS source")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, items, BENCHMARK_SCHEMA).write.parquet(f"{tmp_path}/benchmark.parquet")

    actual = sorted(queries.benchmark_leaks(spark, str(tmp_path)).collect())
    expected = [brute_force.leaks(text, items) for text in texts]
    assert [[(leak[0], *leak[3:]) for leak in row.leaks] for row in actual] == expected
    assert (
        expected[:3] == [[(20, 1, 0)], [], [(21, 1, 0)]]
        and 40 < sum(map(len, expected)) < 120
    )

    monkeypatch.setattr(decontamination, "SHARD_WINDOWS", 5)
    stored_docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    with recorded_plans(spark) as plans:
        sharded = sorted(
            find_contamination(
                stored_docs, frame(spark, items, BENCHMARK_SCHEMA)
            ).collect()
        )
    assert [row.leaks for row in sharded] == [row.leaks for row in actual]
    (scan_plan,) = (
        plan for plan in plans if "documents.parquet" in plan or "doc_id" in plan
    )
    assert "Exchange" not in scan_plan


def test_handles_edge_case_rows(spark):
    short_text = "what is seven times eighteen"
    items = [
        (1, BENCHMARK_TEXT),
        (1, BENCHMARK_TEXT),
        (2, BENCHMARK_TEXT),
        (3, None),
        (4, ""),
        (5, "so short"),
        (None, short_text),
    ]
    benchmark = add_conflicting_columns(
        frame(spark, items, BENCHMARK_SCHEMA), "window", "folded"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, make_prose(4, 100_000) + BENCHMARK_TEXT),
        (None, "So short!"),
    ]
    rows += [(4, short_text)] * 2
    docs = add_conflicting_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), "leaks", "contaminated", "item_id"
    )
    actual = find_contamination(docs, benchmark)
    assert collect_sorted_rows(
        actual.selectExpr("doc_id", "leaks.item_id", "item_id")
    ) == [
        (doc_id, item_ids, "theirs")
        for doc_id, item_ids in [
            (None, [5]),
            (1, []),
            (2, []),
            (3, [1, 2]),
            *[(4, [None])] * 2,
        ]
    ]
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
    assert (
        find_contamination(docs, benchmark.limit(0)).where("NOT contaminated").count()
        == 6
    )


def test_reports_all_verbatim_matches_in_shared_documents(spark, shared_dir):
    leaks = queries.benchmark_leaks(spark, shared_dir)
    actual = set(
        collect_sorted_rows(leaks.selectExpr("doc_id", "explode(leaks.item_id)"))
    )
    verbatim_sql = "SELECT doc_id, item_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    expected = set(connect(shared_dir).sql(verbatim_sql).fetchall())
    assert expected and expected <= actual and len(actual) < 1.1 * len(expected)
