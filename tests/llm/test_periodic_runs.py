"""Tests for synchronising sets and periodic run detection, using synthetic repetitive texts."""

import random

import numpy as np
import pytest

from cellartext.llm import synchronising_sets
from cellartext.llm.arrays import Ragged
from cellartext.llm.periodic_runs import find_periodic_runs
from cellartext.llm.reports import build_periodic_run_report
from cellartext.llm.synchronising_sets import find_cubic_runs
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_prose,
    add_conflicting_columns,
    words,
)
from tests.support import frame, recorded_plans, collect_sorted_rows


def random_nested_repeats(rng, depth):
    """Generate an integer sequence with nested repeats, randomly truncated and mutated."""
    if not depth:
        return rng.choices(range(rng.choice([2, 3, 50])), k=rng.randrange(1, 7))
    unit = [
        n
        for _ in range(rng.randrange(1, 3))
        for n in random_nested_repeats(rng, depth - 1)
    ]
    repeated = (unit * 30)[
        : int(len(unit) * rng.choice([1, 2.9, 3, 3.4, 5, 30 / depth**3]))
    ]
    if rng.random() < 0.3:
        repeated[rng.randrange(len(repeated))] = 99
    return repeated


def find_runs_per_text(texts):
    word_ids = np.array([n for text in texts for n in text], np.int32)
    text_indices, runs = find_cubic_runs(
        Ragged.of_lengths(word_ids, list(map(len, texts)))
    )
    return [list(zip(*runs.take(text_indices == i))) for i in range(len(texts))]


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@pytest.mark.parametrize("hash_bits", [32, 3])
def test_runs_match_brute_force_regardless_of_hash_collisions(monkeypatch, hash_bits):
    original_doubled = synchronising_sets._doubled
    monkeypatch.setattr(
        synchronising_sets,
        "_doubled",
        lambda *args: original_doubled(*args) >> 32 - hash_bits,
    )
    rng = random.Random(hash_bits)
    texts = [random_nested_repeats(rng, rng.randrange(4)) for _ in range(300)] + [
        [],
        fibonacci_word(2000),
    ]
    expected = [brute_force.periodic_runs(text, min_words=0) for text in texts]
    assert find_runs_per_text(texts) == expected
    assert max(period for runs in expected for *_, period in runs) > 200


def test_run_requires_three_full_repeats_at_every_period():
    periods = range(1, 400)
    texts = [list(range(period)) * 3 for period in periods]
    assert find_runs_per_text(texts) == [
        [(0, 3 * period, period)] for period in periods
    ]
    assert not any(find_runs_per_text([text[:-1] for text in texts]))


def test_synchronising_set_is_sparse_in_highly_periodic_text(monkeypatch):
    original_synchronising_set = synchronising_sets.synchronising_set
    scaled_densities = []

    def synchronising_set_spy(hashes, scale, known):
        positions = original_synchronising_set(hashes, scale, known)
        scaled_densities.append(len(positions) * scale / len(hashes))
        return positions

    monkeypatch.setattr(synchronising_sets, "synchronising_set", synchronising_set_spy)
    find_runs_per_text([[7] * 20_000 + list(range(9)) * 3000 + list(range(20_000))])
    # The expected density is 2 / scale in aperiodic text, and lower elsewhere.
    assert len(scaled_densities) > 10 and np.mean(scaled_densities) < 2


def test_report_matches_brute_force(spark):
    rng = random.Random(4)
    texts = [
        " \n".join(f"w{n}" for n in random_nested_repeats(rng, 3)) for _ in range(40)
    ]
    # Cover tied ratios, and ratios within 0.001 of each other that need exact arithmetic to rank.
    texts.append(" ".join([*words(1, 10) * 3, "and", *words(2, 20) * 3]))
    texts.append(
        " ".join([*(words(1, 1500) * 4)[:4501], "and", *(words(2, 1400) * 4)[:4201]])
    )
    with recorded_plans(spark) as plans:
        actual = collect_sorted_rows(build_periodic_run_report(documents(spark, texts)))
    assert actual == [
        (n, *brute_force.run_report(text)) for n, text in enumerate(texts)
    ]
    assert [row[4] for row in actual[-2:]] == [10, 1400]
    assert not any("Exchange" in plan for plan in plans)


def test_handles_edge_case_rows(spark):
    repeated_text = "Ha ha ha " * 12
    long_text = make_prose(1, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, f"{long_text} " * 3),
        *[(4, repeated_text)] * 2,
    ]
    docs = add_conflicting_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), "runs", "collapsed", "period"
    )
    actual = find_periodic_runs(docs).select(
        "doc_id", "n_words", "runs", "collapsed", "period"
    )
    assert collect_sorted_rows(actual) == [
        (None, 120_000, [(0, 120_000, 40_000)], long_text, "theirs"),
        *[(doc_id, 0, [], "", "theirs") for doc_id in (1, 2, 3)],
        *[(4, 24, [(0, 24, 2)], "Ha ha ha", "theirs")] * 2,
    ]
    assert find_periodic_runs(docs, min_repeats=13).where("size(runs) > 0").isEmpty()
    assert collect_sorted_rows(
        find_periodic_runs(docs.where("doc_id = 1")).select("n_words")
    ) == [(0,)]
    assert find_periodic_runs(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        find_periodic_runs(docs, min_repeats=2)
