"""Tests for recovery from mid-batch failures and for streaming results not expressible in SQL."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from cellartext.operators.storing import materialize
from cellartext.plans import cleaning_sql, updates_sql, words_sql
from cellartext.plans.cleaning import load_rules, tidy_reviews
from cellartext.sources.schemas import DELIVERY_SCHEMA, REVIEW_SCHEMA, to_ddl
from cellartext.sources.tables import Outputs
from cellartext.streaming import replays, replays_sql, sinks
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_tables,
    fail_before_commit,
    frame,
    with_both_datasets,
    collect_sorted_rows,
    to_pandas,
    read_output_table,
)


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path))


@pytest.fixture
def rules(spark, odd_dir):
    return load_rules(spark, odd_dir)


@pytest.fixture
def deliver(spark, outputs):
    """Return a function that appends rows to the landing directory and streams all available data."""

    def run_stream(sink, rows, schema=REVIEW_SCHEMA):
        if rows:
            frame(spark, rows, schema).write.parquet(
                outputs.path("landing"), mode="append"
            )
        stream_df = spark.readStream.schema(to_ddl(schema)).parquet(
            outputs.path("landing")
        )
        sink.writer(stream_df).trigger(availableNow=True).start().awaitTermination()
        return sink.table.read()

    return run_stream


def make_merlot_reviews(*review_ids):
    return [
        {"review_id": n, "variety": "Merlot", "description": "oak the oak"}
        for n in review_ids
    ]


def test_batch_written_but_not_checkpointed_is_not_double_counted(
    spark, outputs, rules, deliver
):
    sink = sinks.running_word_counts(
        outputs, rules, materialize(frame(spark, [("the",)], "word string"))
    )

    def apply_then_fail(batch_df, label):
        sink.apply(batch_df, label)
        raise OSError("made-up failure")

    with pytest.raises(StreamingQueryException):
        deliver(sinks.Sink(sink.table, apply_then_fail), make_merlot_reviews(1, 2))
    assert collect_sorted_rows(deliver(sink, make_merlot_reviews(3))) == [
        ("red", "oak", 6, 3)
    ]


def test_bucket_assignment_resumes_after_failure_between_writes(
    spark, outputs, rules, deliver
):
    sink = sinks.build_bucket_sink(
        outputs, rules, materialize(frame(spark, [], "word string")), size=2
    )
    deliver(sink, make_merlot_reviews(7, 8, 9))
    with fail_before_commit("dealt"), pytest.raises(StreamingQueryException):
        deliver(sink, make_merlot_reviews(1, 2))
    buckets_df = deliver(sink, make_merlot_reviews(4, 5)).select("bucket", "review_id")
    assert collect_sorted_rows(buckets_df) == [
        (1, 7),
        (1, 8),
        (2, 1),
        (2, 9),
        (3, 2),
        (3, 4),
        (4, 5),
    ]


def test_upsert_ignores_late_arriving_older_versions(outputs, rules, deliver):
    def make_delivery(delivery_id, year, points):
        return {
            "delivery_id": delivery_id,
            "issued_at": datetime(year, 1, 1),
            "review_id": 1,
            "points": points,
        }

    sink = sinks.latest_deliveries(outputs, rules)
    sink.table.compact_after = 1
    for delivery in (
        make_delivery(5, 2024, None),
        make_delivery(4, 2024, 90),
        make_delivery(9, 2001, 80),
    ):
        latest_df = deliver(sink, [delivery, delivery], DELIVERY_SCHEMA | REVIEW_SCHEMA)
    assert collect_sorted_rows(latest_df.select("delivery_id", "points")) == [(5, None)]


def test_deliveries_are_deduplicated_across_batches(spark, outputs, rules, deliver):
    beta_df = frame(
        spark, [(1, "oak", 0.9), (2, "oak", 0.1)], "topic int, term string, beta double"
    )
    untyped_sink = sinks.untyped_deliveries(outputs, rules)
    scores_sink = sinks.topic_scores(outputs, beta_df)

    def apply_both_sinks(batch_df, label):
        untyped_sink.apply(batch_df, label)
        scores_sink.apply(batch_df, label)

    review = {"review_id": 1, "variety": "Unheard", "description": "Oak, oak."}
    delivery = review | {"delivery_id": 1, "issued_at": datetime(2024, 1, 1)}
    for _ in range(2):
        deliver(
            sinks.Sink(untyped_sink.table, apply_both_sinks),
            [delivery, delivery],
            DELIVERY_SCHEMA | REVIEW_SCHEMA,
        )
    assert collect_sorted_rows(untyped_sink.table.read().select("variety")) == [
        ("Unheard",)
    ]
    assert collect_sorted_rows(
        scores_sink.table.read().select("n_known", "cluster")
    ) == [(2, 1)]


def run_with_crashes_and_restart(job, table_name, *args):
    """Fail the job during a landing write and again mid-batch, then rerun it and return the result."""
    with fail_before_commit("landing", "portion-1"), pytest.raises(OSError):
        job(*args)
    with fail_before_commit(table_name, "batch-1"), pytest.raises(
        StreamingQueryException
    ):
        job(*args)
    return job(*args)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (replays.stream_tidy_reviews, "tidied", cleaning_sql.TIDIED_REVIEWS),
        (
            replays.stream_feed_upsert,
            "latest_deliveries",
            updates_sql.LATEST_DELIVERIES,
        ),
        (
            replays.stream_word_counts,
            "running_word_counts",
            replays_sql.WORD_COUNTS_BY_TYPE,
        ),
        (
            replays.stream_unclassified_varieties,
            "untyped_deliveries",
            replays_sql.UNCLASSIFIED_FEED_VARIETIES,
        ),
    ],
    ids=["tidy", "upsert", "words", "unclassified"],
)
def test_restarted_job_matches_uninterrupted_result(
    spark, odd_dir, tmp_path, job, table, statement
):
    result = run_with_crashes_and_restart(job, table, spark, odd_dir, str(tmp_path))
    assert_matches_sql(result, connect_tables(odd_dir), statement)


def test_streaming_into_existing_tidied_table_keeps_one_row_per_id(
    spark, odd_dir, shared_dir, tmp_path
):
    tidy_reviews(spark, odd_dir, str(tmp_path))
    streamed_df = replays.stream_tidy_reviews(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        streamed_df, connect_tables(odd_dir), cleaning_sql.TIDIED_REVIEWS
    )
    with pytest.raises(ValueError, match="landing was made from"):
        replays.stream_tidy_reviews(spark, shared_dir, str(tmp_path))


def test_streamed_buckets_match_batch_reviews_and_bucket_sizes(
    spark, data_dir, sql, tmp_path
):
    args = spark, data_dir, str(tmp_path)
    actual = to_pandas(
        run_with_crashes_and_restart(replays.stream_review_buckets, "dealt", *args)
    )
    expected = sql(words_sql.REVIEW_BUCKETS)
    for columns in (["review_id", "variety"], ["variety", "bucket"]):
        assert_same_rows(actual[columns], expected[columns])


@with_both_datasets
def test_topic_scores_are_consistent_with_saved_model(spark, data_dir, sql, tmp_path):
    args = spark, data_dir, str(tmp_path)
    scores_df = run_with_crashes_and_restart(
        replays.stream_topic_scores, "topic_scores", *args
    )
    assert [version.name for version in (tmp_path / "beta").iterdir()] == ["v000001"]
    actual = to_pandas(scores_df).sort_values("delivery_id")
    terms = brute_force.pivot_two_topics(read_output_table(spark, tmp_path, "beta"))
    log_ratios = dict(zip(terms["term"], terms["log_ratio"]))
    feed = sql(
        "SELECT DISTINCT delivery_id, review_id, description FROM review_feed ORDER BY 1"
    )
    token_lists = (
        brute_force.tokenize(brute_force.repair(text)) for text in feed["description"]
    )
    known_ratios = [
        [log_ratios[word] for word in tokens if word in log_ratios]
        for tokens in token_lists
    ]

    assert_same_rows(
        actual.iloc[:, :3],
        feed.iloc[:, :2].assign(n_known=list(map(len, known_ratios))),
    )
    assert actual[actual["n_known"] == 0].iloc[:, 3:].isna().all(axis=None)
    np.testing.assert_allclose(actual.query("n_known > 0").eval("topic1 + topic2"), 1)
    total_log_ratio = np.array(list(map(sum, known_ratios)))
    assert ((actual["cluster"] == 2) == (total_log_ratio > 0))[
        abs(total_log_ratio) > np.log2(100)
    ].mean() >= 0.95
