"""Tests for incremental table updates, focusing on failure recovery and idempotency."""

from datetime import datetime

import pytest

from cellartext.plans import (
    cleaning,
    cleaning_sql,
    ingest,
    updates,
    updates_sql,
    words_sql,
)
from cellartext.sources.schemas import TERM_COUNTS_SCHEMA
from cellartext.sources.tables import CountTable, KeyedTable, Outputs
from tests.odd_tables import write_tables
from tests.support import (
    assert_matches_sql,
    connect_tables,
    fail_before_commit,
    with_both_datasets,
    collect_sorted_rows,
)


@pytest.fixture
def tables(odd_dir):
    return connect_tables(odd_dir)


@pytest.fixture
def tidied(spark, tmp_path):
    return cleaning.get_tidied_table(Outputs(spark, str(tmp_path)))


def test_failed_merge_leaves_table_unchanged_and_retry_is_idempotent(
    spark, odd_dir, tmp_path, tables, tidied, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "compact_after", 2)
    cleaning.tidy_reviews(spark, odd_dir, str(tmp_path))
    with fail_before_commit("tidied"), pytest.raises(OSError):
        updates.merge_review_feed(spark, odd_dir, str(tmp_path))
    assert_matches_sql(tidied.read(), tables, cleaning_sql.TIDIED_REVIEWS)
    for _ in range(2):
        assert_matches_sql(
            updates.merge_review_feed(spark, odd_dir, str(tmp_path)),
            tables,
            updates_sql.MERGED_REVIEWS,
        )


def test_cleaning_rerun_overwrites_table_and_logs_null_type_count(
    spark, odd_dir, tmp_path, tables, tidied, caplog
):
    updates.merge_review_feed(spark, odd_dir, str(tmp_path))
    cleaning.tidy_reviews(spark, odd_dir, str(tmp_path))
    assert_matches_sql(tidied.read(), tables, cleaning_sql.TIDIED_REVIEWS)
    assert (
        f"{tidied.read().where('type IS NULL').count()} reviews have no type"
        in caplog.messages
    )


@with_both_datasets
def test_lookup_update_changes_only_type_column_and_is_idempotent(
    spark, data_dir, tmp_path, tidied
):
    tables = connect_tables(data_dir)
    tables.from_arrow(ingest.read_lookup_files(spark, data_dir).toArrow()).create(
        "new_entries"
    )
    classification_sql = cleaning_sql.build_classification_query(
        "FROM wine_reviews", f"{cleaning_sql.LOOKUP} UNION ALL FROM new_entries"
    )
    join_sql = f"({cleaning_sql.TIDIED_REVIEWS}) t LEFT JOIN ({classification_sql}) c ON c.variety = t.variety"
    changes_sql = f"""SELECT review_id, t.variety, t.type AS old_type, c.type AS new_type
        FROM {join_sql} WHERE t.type IS DISTINCT FROM c.type"""

    assert tables.sql(changes_sql).fetchall()
    assert_matches_sql(
        updates.reclassify_after_lookup_update(spark, data_dir, str(tmp_path)),
        tables,
        changes_sql,
    )
    assert updates.reclassify_after_lookup_update(
        spark, data_dir, str(tmp_path)
    ).isEmpty()
    assert_matches_sql(
        tidied.read(), tables, f"SELECT t.* REPLACE (c.type AS type) FROM {join_sql}"
    )


def test_refresh_applies_changes_exactly_once_after_partial_failure(
    spark, odd_dir, tmp_path, tables
):
    with fail_before_commit("label_words", "as-of-2"), pytest.raises(OSError):
        updates.refresh_term_counts(spark, odd_dir, str(tmp_path))
    changes_df = updates.refresh_term_counts(spark, odd_dir, str(tmp_path))
    assert_matches_sql(changes_df, tables, updates_sql.CHANGED_WORD_COUNTS)
    assert updates.refresh_term_counts(spark, odd_dir, str(tmp_path)).isEmpty()
    counts_table = CountTable(
        spark, str(tmp_path / "term_counts"), TERM_COUNTS_SCHEMA, ["document", "word"]
    )
    assert_matches_sql(
        counts_table.read(),
        tables,
        words_sql.build_variety_word_counts_query(updates_sql.MERGED_REVIEWS),
    )


def test_label_correction_restores_and_removes_words_of_unchanged_reviews(
    spark, tmp_path
):
    original_review = {"review_id": 2, "variety": "Red", "province": "Cedar Hill"}
    feed_record = original_review | {
        "delivery_id": 1,
        "issued_at": datetime(2024, 1, 1),
        "province": "Plum Bay",
    }
    reviews = [
        {"review_id": 1, "variety": "Red", "description": "cedar plum plum oak"},
        original_review,
    ]
    input_dir = write_tables(tmp_path, wine_reviews=reviews, review_feed=[feed_record])
    assert collect_sorted_rows(updates.refresh_term_counts(spark, input_dir)) == [
        ("Red", "cedar", 0, 1),
        ("Red", "plum", 2, 0),
    ]
