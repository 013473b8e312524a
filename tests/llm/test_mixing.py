"""Tests for source mixing with systematic sampling."""

import math
import random
from collections import Counter

import pytest

from cellartext.llm import mixing
from cellartext.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from tests.llm import brute_force
from tests.llm.support import add_conflicting_columns
from tests.support import frame, override_partitioning, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture
def docs(spark):
    """Return documents with skewed source sizes.

    One source holds half of the rows. Two are small enough to hit their upsampling caps,
    one after the other.
    """
    rng = random.Random(4)
    sources = ["B"] * 5 + ["a"] * 300 + ["\uff5e"] * 150 + ["🍷"] * 75 + [None] * 70
    rows = [(n, "w " * rng.randrange(200), source) for n, source in enumerate(sources)]
    return frame(spark, rows, SCHEMA)


def build_mix_plan(docs, **kwargs):
    return plan_mix(docs, assign_round_robin_weights(docs, (5, 2, 1)), **kwargs)


def test_each_source_is_within_one_document_of_capped_target(docs, many_partitions):
    plan = build_mix_plan(docs).collect()
    source_sizes = Counter()
    for row in plan:
        source_sizes[row.source] += row.size
    targets = brute_force.compute_capped_targets(
        source_sizes, {"B": 5, "a": 2, "\uff5e": 1, "🍷": 5, None: 2}
    )
    assert [targets[source] / source_sizes[source] for source in "B🍷"] == [3, 3]
    for source, target in targets.items():
        rows, expected_copies = [
            row for row in plan if row.source == source
        ], target / source_sizes[source]
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert {row.copies for row in rows} == {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }
        assert abs(sum(row.copies for row in rows) - expected_copies * len(rows)) < 1
        assert abs(sum(row.taken for row in rows) - target) < max(
            row.size for row in rows
        )


def test_plan_depends_on_seed_but_not_partitioning(spark, docs):
    baseline = collect_sorted_rows(build_mix_plan(docs))
    with override_partitioning(spark, 5, 10):
        assert (
            collect_sorted_rows(build_mix_plan(docs.repartition(7)))
            == baseline
            != collect_sorted_rows(build_mix_plan(docs, seed=1))
        )


def test_handles_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_RUN", 4)
    rows = [(1, "w " * 200_000, "b"), (2, None, "c"), (3, "", "c"), (None, "x", "a")]
    docs = add_conflicting_columns(
        frame(spark, rows + [(4, "x y", "a")] * 2, SCHEMA), "size", "copies", "n"
    )
    plan = build_mix_plan(docs)
    assert collect_sorted_rows(
        plan.select("doc_id", "size", "source_size", "target", "taken")
    ) == [
        (None, 1, 5, 15, 3),
        (1, 200_000, 200_000, 199_990, 200_000),
        (2, 0, 0, 0, 0),
        (3, 0, 0, 0, 0),
        *[(4, 2, 5, 15, 6)] * 2,
    ]
    mixed_docs = apply_mix(docs, plan)
    assert mixed_docs.columns == docs.columns
    copy_counts = Counter(map(tuple, mixed_docs.select("doc_id", "copies").collect()))
    assert copy_counts == {(None, "theirs"): 3, (1, "theirs"): 1, (4, "theirs"): 6}
    assert apply_mix(docs.limit(0), build_mix_plan(docs.limit(0))).isEmpty()


def test_excludes_source_without_weight(spark):
    docs = frame(spark, [(1, "x", "a"), (2, "y", "b")], SCHEMA)
    plan = plan_mix(docs, frame(spark, [("a", 0.5)], "source string, weight double"))
    assert collect_sorted_rows(plan.select("doc_id", "copies")) == [(1, 2), (2, 0)]
