"""Tests for licence scanning, using synthetic licence notices."""

import random
import re

import pytest

from cellartext.llm import licences
from cellartext.llm.licence_templates import NOTICES, Template
from cellartext.llm.licences import scan_licences
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_prose,
    add_conflicting_columns,
)
from tests.support import evaluate_expression, frame, collect_sorted_rows


def run_licence_scan(spark, texts, **kwargs):
    return sorted(scan_licences(documents(spark, texts), **kwargs).collect())


def test_tokenization_matches_word_regex(spark):
    characters = [*map(chr, range(0x100)), "\u212a", "\u2028", "İ", "🍷"]
    texts = ["", *(f"{char}A{char}{char}z{char}" for char in characters)]
    assert evaluate_expression(spark, licences._words, texts) == [
        re.findall(licences.LICENCE_WORD_PATTERN, text.encode().lower().decode())
        for text in texts
    ]


def test_exact_phrase_positions_match_brute_force(spark):
    rng = random.Random(1)
    phrases = [["a", "a"], ["a", "b", "a"], ["é"], ["b", "c", "c", "a"]]
    word_lists = [rng.choices("abcé", k=rng.randrange(30)) for _ in range(80)]
    separators = [" ", "-", "_", ".\n", "\x7f"]
    texts = [
        "".join(w.replace("a", "A") + rng.choice(separators) for w in ws)
        for ws in word_lists
    ]
    templates = [Template(" ".join(phrase), " ".join(phrase)) for phrase in phrases]
    for row, words in zip(
        run_licence_scan(spark, texts, templates=templates), word_lists
    ):
        assert row.n_words == len(words)
        assert sorted((match.start, match.label) for match in row.matches) == sorted(
            (pos, " ".join(phrase))
            for phrase in phrases
            for pos in range(len(words))
            if words[pos : pos + len(phrase)] == phrase
        )


def test_fuzzy_match_coverage_matches_brute_force(spark):
    rng = random.Random(2)
    template_words = list("abcdefgh")

    def compute_max_coverage(words):
        def get_window(first, last):
            return words[max(first - 2, 0) : max(last + 3, 0)]

        coverages = [
            sum(
                word in get_window(pos, pos)
                for pos, word in enumerate(template_words, start)
            )
            / 8
            for start in range(-10, len(words) + 2)
            if "de" in "".join(get_window(start, start + 7))
        ]
        return max((coverage for coverage in coverages if coverage >= 0.7), default=0)

    def perturb(word):
        return rng.choices([word, "", "x", f"{word}x", f"{word}xx"], [12, 1, 1, 1, 1])[
            0
        ]

    word_sequences = [
        "x" * rng.randrange(3) + "".join(map(perturb, template_words))
        for _ in range(400)
    ]
    template = Template("letters", " ".join(template_words), ("d e",))
    actual = run_licence_scan(
        spark, map(" ".join, word_sequences), templates=[template], slack=2
    )
    assert [row.score for row in actual] == list(
        map(compute_max_coverage, word_sequences)
    )
    assert {row.score for row in actual} == {0, 6 / 8, 7 / 8, 1}


def test_detects_every_notice_embedded_in_text(spark):
    texts = [
        f"{make_prose(1)} {template.wording} {make_prose(2)}" for template in NOTICES
    ]
    for row, template in zip(run_licence_scan(spark, texts), NOTICES):
        assert (
            template.label,
            template.wording,
            60,
            1,
        ) in row.matches and row.score == 1


def test_allows_notice_variants_but_requires_exact_key_phrases(spark):
    expected = {
        "Provided under the Apache Software License, Version 2.0": (
            ["apache-2.0"],
            7 / 8,
        ),
        "the Apache License, Version 2.0": (["apache-2.0"], 6 / 8),
        "Licensed under the Apache License, Version 1.0": ([], 0),
        "Apache 2.0 is a made-up helicopter": ([], 0),
        "CC BY-NC 4.0; ALL RIGHTS RESERVED": (["cc-by", "cc-by-nc", "reserved"], 1),
        "under a Creative Commons Attribution-NonCommercial license": (["cc-by-nc"], 1),
        "the GNU General Public License, version 3. 2 copies": (["gpl", "gpl-3.0"], 1),
        "# SPDX-License-Identifier: MIT": (["mit"], 1),
        "all rights\xa0reserved, acc by": ([], 0),
    }
    actual = run_licence_scan(spark, list(expected))
    assert [(row.labels, row.score) for row in actual] == list(expected.values())


def test_indexes_only_rarest_words():
    pattern = licences._pattern(
        Template("x", "the rare and odd one", ("rare",)), 0.8, 1
    )
    idf = {"the": 0.1, "rare": 5, "and": 0.2, "odd": 4, "one": 1}
    assert set(licences._build_rare_word_postings([pattern], idf)) == {"rare", "odd"}


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, "cc by"), (3, "cc by " * 100_000), (1, None)]
    docs = add_conflicting_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), "Score", "matches", "word"
    )
    actual = scan_licences(docs).selectExpr(
        "doc_id", "n_words", "size(matches)", "score", "word"
    )
    assert collect_sorted_rows(actual) == [
        (None, 2, 1, 1, "theirs"),
        *[(1, 0, 0, 0, "theirs")] * 2,
        (2, 0, 0, 0, "theirs"),
        (3, 200_000, 100_000, 1, "theirs"),
    ]
    assert scan_licences(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        scan_licences(docs, [])
