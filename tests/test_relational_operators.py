"""Tests for join, numbering, ranking, sampling, sketch and graph operators, mostly on skewed data."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cellartext.operators import components, joins, ranking, sketches
from cellartext.operators.buckets import assign_buckets
from cellartext.operators.numbering import number_rows
from cellartext.operators.sampling import sample_stratified
from cellartext.operators.storing import materialize, store_as_table
from tests import brute_force
from tests.support import (
    frame,
    override_partitioning,
    recorded_plans,
    collect_sorted_rows,
)


def test_materialize_reports_rows_bytes_and_metrics(spark):
    materialized = materialize(
        frame(spark, [("é", [1.0, 2.0]), (None, None)], "a string, b array<double>"),
        top=F.max("a"),
    )
    assert (materialized.rows, materialized.bytes, materialized.metrics) == (
        2,
        2 * 24 + 2 + 16,
        {"top": "é"},
    )
    assert materialize(materialized.frame.limit(0)).bytes == 0


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    facts_df = frame(
        spark,
        [(key,) for key in [0] * 50 + [None] * 30 + [1] * 20 + list(range(20))],
        "key int",
    )
    lookup_df = frame(
        spark, [(key, -key) for key in range(0, 30, 2)], "key int, value int"
    )
    actual = joins.lookup_join(facts_df, materialize(lookup_df), "key", how)
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_skewed_key_without_broadcasting_wide_rows(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2**16)
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    facts_df = (
        spark.range(800)
        .selectExpr("least(id, 2) AS key")
        .mapInArrow(count_rows, "key bigint")
    )
    lookup = materialize(
        spark.range(3).selectExpr("id AS key", "repeat('x', 50000) AS wide")
    )
    with recorded_plans(spark) as plans:
        joined_df = joins.lookup_join(facts_df, lookup, "key")
        partition_rows = joined_df.select(
            F.spark_partition_id(), F.length("wide")
        ).collect()
    assert (
        n_computed.value == len(partition_rows) == 800
        and max(Counter(partition_rows).values()) < 500
    )
    broadcasts = re.findall(r"BroadcastExchange\nInput.*", "".join(plans))
    assert broadcasts and not any("wide" in columns for columns in broadcasts)


def test_containment_join_matches_brute_force_without_nested_loop_join(spark, capsys):
    rng = random.Random(2)
    texts, substrings = (
        {"".join(rng.choices("ab.🍷", k=rng.randrange(n))) for _ in range(150)}
        for n in (9, 6)
    )
    texts_df = frame(spark, [(text,) for text in (*texts, None)], "t string")
    substrings_df = frame(
        spark, [(substring,) for substring in (*substrings, None)], "n string"
    )
    actual = joins.containment_join(texts_df, F.col("t"), substrings_df, F.col("n"))
    assert collect_sorted_rows(actual) == sorted(
        (text, substring)
        for text in texts
        for substring in substrings
        if substring in text
    )
    actual.explain()
    assert "NestedLoop" not in capsys.readouterr().out


def test_row_numbers_are_contiguous_across_partitions(spark, many_partitions):
    keys = random.Random(1).sample(range(2**40), 500)
    numbered = number_rows(
        frame(spark, [(key,) for key in keys], "key bigint"), [F.desc("key")], "n", 1
    )
    assert numbered.frame.rdd.getNumPartitions() > 1
    expected = list(enumerate(sorted(keys, reverse=True), 1))
    assert collect_sorted_rows(numbered.frame.select("n", "key")) == expected


def test_row_numbers_and_counts_are_correct_after_task_retries(spark, many_partitions):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    flaky_df = spark.range(100, numPartitions=4).mapInArrow(
        fail_at_end_of_first_attempt, "id bigint"
    )
    assert materialize(flaky_df).rows == 100
    assert collect_sorted_rows(number_rows(flaky_df, ["id"], "n").frame) == [
        (n, n) for n in range(100)
    ]


def test_buckets_are_assigned_in_id_order_when_group_spans_partitions(
    spark, many_partitions
):
    rng = random.Random(1)
    group_counts = Counter()
    expected = []
    for review_id in range(0, 900, 3):
        group = rng.choice(["hot"] * 6 + ["a", "z", None])
        group_counts[group] += 1
        expected.append(
            (review_id, group, group_counts[group], (group_counts[group] + 6) // 7)
        )
    reviews_df = frame(
        spark,
        [row[:2] for row in reversed(expected)],
        "review_id bigint, variety string",
    )
    assert collect_sorted_rows(assign_buckets(reviews_df, "variety", 7)) == expected


@pytest.mark.parametrize("tolerance", [0, 0.15])
def test_top_k_keeps_ties_at_cutoff(spark, many_partitions, tolerance):
    rng = random.Random(4)
    rows = [(rng.choice("aaab"), rng.randrange(30) / 10) for _ in range(200)] + [
        ("few", 0.0)
    ]
    df = frame(spark, rows, "group string, score double")
    score = F.col("score")

    def expected_top_k(in_same_group):
        ranked = (
            (
                *row,
                1
                + sum(
                    in_same_group(row, other) and other[1] - row[1] > tolerance
                    for other in rows
                ),
            )
            for row in rows
        )
        return sorted(row for row in ranked if row[2] <= 10)

    expected_per_group = expected_top_k(lambda row, other: row[0] == other[0])
    assert collect_sorted_rows(
        ranking.top_k_overall(df, score, 10, tolerance)
    ) == expected_top_k(lambda *_: True)
    assert (
        collect_sorted_rows(
            ranking.top_k_per_group_with_tolerance(df, "group", score, 10, tolerance)
        )
        == expected_per_group
    )
    if not tolerance:
        assert (
            collect_sorted_rows(
                ranking.top_k_per_group(df, "group", [score.desc()], 10)
            )
            == expected_per_group
        )


def test_stratified_sample_has_exact_sizes_and_is_independent_of_partitioning(
    spark, many_partitions
):
    sizes = {"down": 25, "up": 35, "none": 4, "large": 4000}
    strata = [name for name, size in sizes.items() for _ in range(size)]
    df = frame(spark, list(enumerate(strata)), "id int, stratum string")
    rates = dict.fromkeys(sizes, 10)
    sample = collect_sorted_rows(sample_stratified(df, "stratum", rates, "id", seed=1))
    assert Counter(name for _, name in sample) == {"down": 2, "up": 4, "large": 400}
    assert abs(sum(64 <= key < 2064 for key, _ in sample) - 200) <= 50
    assert sample == collect_sorted_rows(
        sample_stratified(df.repartition(3), "stratum", rates, "id", seed=1)
    )
    assert sample != collect_sorted_rows(
        sample_stratified(df, "stratum", rates, "id", seed=2)
    )


def test_frequent_items_stay_within_error_bound_when_sketch_overflows(spark):
    items = np.random.default_rng(0).zipf(1.1, 60_000).astype(str).tolist()
    rows = [("g", item) for item in items]
    df = frame(spark, rows, "group string, item string").repartition(8)
    estimated_counts = {
        item: n
        for _, item, n in collect_sorted_rows(
            sketches.find_frequent_items(df, "group", "item", 100)
        )
    }
    exact_counts = Counter(items)
    threshold = len(items) / 100
    assert {item for item, n in exact_counts.items() if n >= threshold} <= set(
        estimated_counts
    )
    assert all(
        0 <= n - exact_counts[item] < threshold / 2
        for item, n in estimated_counts.items()
    )


def test_store_as_table_resets_join_size_estimates(spark, capsys):
    df = spark.range(10)
    for _ in range(4):
        df = store_as_table(df.join(df, "id")).frame
    df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (Ki)?B\)", capsys.readouterr().out)


@pytest.mark.parametrize("edges_at_once", [components.EDGES_AT_ONCE, 40])
def test_connected_components_of_path_star_and_random_graphs(
    spark, monkeypatch, edges_at_once
):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", edges_at_once)
    rng = random.Random(6)
    edges = (
        [(n, n + 1) for n in range(99)]
        + [(150, n) for n in range(100, 200)]
        + [(299, 299)]
    )
    edges += [(rng.randrange(200, 299), rng.randrange(200, 299)) for _ in range(60)]
    adjacency = np.zeros((300, 300), bool)
    adjacency[tuple(zip(*edges))] = True
    expected_components = brute_force.find_connected_components(
        adjacency | adjacency.T, {node for edge in edges for node in edge}
    )
    with override_partitioning(spark, 4, edges_at_once):
        edges_df = frame(spark, edges, "src bigint, dst bigint")
        actual = components.connected_components(edges_df)
        roots = dict(
            collect_sorted_rows(
                components.find_component_roots(materialize(edges_df)).frame
            )
        )
    assert collect_sorted_rows(actual) == sorted(
        (node, nodes[0]) for nodes in expected_components for node in nodes
    )
    assert roots == {
        node: roots[nodes[0]] for nodes in expected_components for node in nodes
    }
    assert all(roots[nodes[0]] in nodes for nodes in expected_components)
