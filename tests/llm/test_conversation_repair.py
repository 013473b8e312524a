"""Tests for the auction algorithm and conversation repair. All chat turns are synthetic."""

import random

import numpy as np
import pytest

from cellartext.llm import conversation_repair
from cellartext.llm.auction import Arc, find_first_tight_path, run_auction
from cellartext.llm.conversation_repair import (
    repair_conversations,
    extract_repaired_turns,
)
from cellartext.llm.edit_lattice import EditCosts
from cellartext.llm.reports import build_repair_report
from cellartext.operators import scans
from tests.llm import brute_force
from tests.llm.support import make_prose, add_conflicting_columns
from tests.llm.test_chats import TURNS_SCHEMA
from tests.support import frame, collect_sorted_rows


def make_malformed_chat(rng, n_rows):
    roles = rng.choice(
        [["user", "assistant"], ["user", "assistant", "system", "tool", None]]
    )
    return [
        (
            rng.choice([turn, turn, turn, turn // 2, 3 * turn, None]),
            rng.choice(roles),
            rng.choice(
                [f"Line {turn}."] * 6 + [f"{turn}? \n", f"{turn},", "Yes!", " ", None]
            ),
        )
        for turn in range(n_rows)
    ]


def make_turns_df(spark, chats):
    return frame(
        spark, [(n, *row) for n, chat in enumerate(chats) for row in chat], TURNS_SCHEMA
    )


def test_auction_finds_shortest_paths_with_feasible_prices_on_random_graphs():
    rng = np.random.default_rng(0)
    for _ in range(30):
        costs = rng.integers(1, 30, (12, 12))
        graph = [
            [Arc(head, int(cost)) for head, cost in enumerate(row)] for row in costs
        ]
        distances, prices = costs[:, 11], [0] * 12
        for _ in range(12):
            distances = np.minimum(distances, (costs + distances).min(axis=1))
        for origin in range(11):
            assert run_auction(graph, prices, origin, 11) == distances[origin]
            path = find_first_tight_path(graph, prices, origin, 11)
            assert sum(arc.cost for arc in path) == distances[origin]
        assert (np.subtract.outer(prices, prices) <= costs)[:11].all()


@pytest.mark.parametrize("segment_rows", [conversation_repair.SEGMENT_ROWS, 2])
def test_repairs_match_brute_force_for_any_segment_size(
    spark, monkeypatch, segment_rows
):
    monkeypatch.setattr(conversation_repair, "SEGMENT_ROWS", segment_rows)
    monkeypatch.setattr(scans, "FOLD_VALUES", 5)
    rng = random.Random(3)
    chats = [
        make_malformed_chat(rng, rng.choice([1, 2, 3, 4, 7, 12, 40]))
        for _ in range(400)
    ]
    expected = [(n, *brute_force.repair_report(chat)) for n, chat in enumerate(chats)]
    assert (
        collect_sorted_rows(build_repair_report(make_turns_df(spark, chats)))
        == expected
    )
    assert set("".join(row[-2] for row in expected)) == set("DIKR")


def test_skewed_conversation_is_repaired_in_bounded_segments(spark, many_partitions):
    chat = [(turn, "user", f"Line {turn % 3000}.") for turn in range(4000)]
    repairs = repair_conversations(make_turns_df(spark, [chat, chat[:3]])).cache()
    assert (
        repairs.selectExpr("max(size(edits))").first()[0]
        <= 2 * conversation_repair.SEGMENT_ROWS
    )
    roles = ["user", "assistant"] * 1500
    assert [
        row[2:]
        for row in collect_sorted_rows(
            extract_repaired_turns(repairs).where("conv_id = 0")
        )
    ] == [(role, f"Line {turn}.") for turn, role in enumerate(roles)]
    repairs.unpersist()


def test_edit_costs_determine_selected_edits(spark):
    turns = make_turns_df(spark, [[(0, "user", "Hello?")]])

    def get_edits(costs):
        return repair_conversations(turns, costs).selectExpr("edits.edit").first()[0]

    assert (get_edits(EditCosts()), get_edits(EditCosts(delete=3))) == (
        ["K", "I"],
        ["D"],
    )
    with pytest.raises(ValueError):
        get_edits(EditCosts(insert=0))


def test_repair_report_handles_edge_cases(spark):
    chats = {
        None: [(None, None, None), (0, "assistant", "Hi.")],
        1: [(0, "user", "Why?")] * 2 + [(0, "assistant", make_prose(1, 200_000))],
        2: [(5, "system", "")],
        3: [],
    }
    rows = [(conv_id, *row) for conv_id, chat in chats.items() for row in chat]
    turns = add_conflicting_columns(
        frame(spark, rows, TURNS_SCHEMA), "edits", "segment", "rows", "count", "cost"
    )
    expected_ids = frame(spark, [(1,), (3,), (3,), (None,)], "conv_id bigint")
    assert collect_sorted_rows(build_repair_report(turns, expected_ids)) == [
        (conv_id, *brute_force.repair_report(chat)) for conv_id, chat in chats.items()
    ]
    assert build_repair_report(turns.limit(0)).isEmpty()
