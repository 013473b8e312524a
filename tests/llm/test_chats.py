"""Tests for reply trees and the chat template. All chat turns are synthetic."""

import random
import re

from pyspark.sql import functions as F

from cellartext.llm.chat_template import (
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from cellartext.llm.reply_trees import (
    _content_key,
    _prune_large_trees,
    select_best_paths,
    turns_to_paths,
)
from tests.llm.support import add_conflicting_columns
from tests.support import frame, collect_sorted_rows

MESSAGES_SCHEMA = (
    "conv_id int, message_id int, parent_id int, score double, role string, text string"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_turns_and_loss_texts(paths):
    """Return the parsed turns and loss texts, keyed by (conv_id, branch)."""
    text = F.col("formatted")
    spans = F.col("loss_spans")
    parsed = format_conversations(paths).select(
        "conv_id", "branch", parse_turns(text), extract_loss_texts(text, spans)
    )
    return {
        (conv_id, branch): (turns, loss)
        for conv_id, branch, turns, loss in parsed.collect()
    }


def test_best_paths_match_brute_force_ranking(spark):
    rng, rows, expected = random.Random(5), [], {}
    for conv_id, lookback in enumerate((2, 6, 60)):
        parents = [None] + [
            rng.randrange(max(0, n - lookback), n) for n in range(1, 40)
        ]
        scores, paths = [rng.randrange(3) for _ in parents], []
        for n, parent in enumerate(parents):
            rows.append((conv_id, n, parent, scores[n], "user", str(n)))
            paths.append([n] if parent is None else [*paths[parent], n])
        ranked = sorted(
            (-sum(scores[n] for n in path) / len(path), -len(path), path[-1])
            for path in paths
            if path[-1] not in parents
        )
        for branch, (*_, leaf) in enumerate(ranked[:3], 1):
            expected[conv_id, branch] = [("user", str(n)) for n in paths[leaf]], []
    assert (
        collect_turns_and_loss_texts(
            select_best_paths(frame(spark, rows, MESSAGES_SCHEMA), n_branches=3)
        )
        == expected
    )


def test_best_paths_handle_orphans_duplicate_ids_and_cycles(spark):
    orphan_and_reply = [
        (None, 1, 99, None, "user", "a"),
        (None, 2, 1, float("nan"), "user", "b"),
    ]
    duplicate_ids = [
        (1, 1, None, 1.0, "user", "worse"),
        *[(1, 1, None, 2.0, "user", "better")] * 2,
    ]
    cycle = [
        (2, 1, 2, 9.0, "user", "x"),
        (2, 2, 1, 9.0, "user", "y"),
        (2, 3, 2, 9.0, "user", "z"),
    ]
    messages = frame(spark, orphan_and_reply + duplicate_ids + cycle, MESSAGES_SCHEMA)
    paths = select_best_paths(
        add_conflicting_columns(messages, "node", "branch", "position")
    )
    assert collect_sorted_rows(paths.drop("role")) == [
        (None, 1, 0, 0, "a"),
        (None, 1, 0, 1, "b"),
        (1, 1, 2, 0, "better"),
    ]


def test_delimiter_injection_does_not_affect_turns_or_loss_mask(spark):
    rng = random.Random(6)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "<",
        "\\",
        "/",
        "turn>",
        "\n",
        "🍷",
        "$1",
        "### ",
    ]
    roles = ["assistant", "user", "<text>assistant"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7))))
        for _ in range(600)
    ]
    rows = [(n // 6, n * 10, *turn) for n, turn in enumerate(turns)]
    actual = collect_turns_and_loss_texts(
        turns_to_paths(frame(spark, rng.sample(rows, 600), TURNS_SCHEMA))
    )
    for conv_id in range(100):
        conv_turns = turns[6 * conv_id : 6 * conv_id + 6]
        assert actual[conv_id, 1] == (
            conv_turns,
            [text for role, text in conv_turns if role == "assistant"],
        )


def test_turns_to_paths_handles_edge_cases(spark):
    long_text = "é" * 500_000
    rows = [
        (1, None, None, "last"),
        (1, 0, "assistant", None),
        *[(1, 3, "assistant", long_text)] * 2,
    ]
    turns = add_conflicting_columns(
        frame(spark, [*rows, (None, 0, "user", "")], TURNS_SCHEMA), "score", "parent_id"
    )
    assert collect_turns_and_loss_texts(turns_to_paths(turns)) == {
        (1, 1): (
            [("assistant", ""), *[("assistant", long_text)] * 2, ("", "last")],
            ["", long_text, long_text],
        ),
        (None, 1): ([("user", "")], []),
    }
    assert collect_turns_and_loss_texts(turns_to_paths(turns.limit(0))) == {}


def test_formatting_turns_requires_a_single_shuffle(spark):
    rows = [
        (conv_id, turn, "user", f"text {turn}")
        for conv_id in range(40)
        for turn in range(2)
    ]
    formatted = format_conversations(turns_to_paths(frame(spark, rows, TURNS_SCHEMA)))
    plan = formatted._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(([a-z_]+)", plan) == ["conv_id"]


def test_large_tree_is_pruned_to_selected_messages_before_grouping(spark):
    replies = [
        (None, n, 0, float(n), "assistant", f"reply {n % 500}") for n in range(1, 2000)
    ]
    roots = [
        (conv_id, 0, None, 0.0, "user", "question") for conv_id in (None, *range(30))
    ]
    messages = frame(spark, roots + replies, MESSAGES_SCHEMA)
    actual = collect_turns_and_loss_texts(select_best_paths(messages))
    assert len(actual) == 31
    assert actual[None, 1] == (
        [("user", "question"), ("assistant", "reply 499")],
        ["reply 499"],
    )

    contents = messages.select(
        "conv_id", _content_key(), F.struct("role", "text").alias("message")
    )
    selected = contents.where(F.col("message.text").isin("question", "reply 499"))
    assert _prune_large_trees(contents, selected).where("conv_id IS NULL").count() == 2
