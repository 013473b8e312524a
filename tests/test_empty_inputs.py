"""Tests that model-fitting jobs handle empty input tables."""

import pytest

from cellartext.plans import (
    cleaning,
    colour_studies,
    end_to_end,
    intake,
    similarity,
    topics,
    validation,
)
from cellartext.streaming import replays
from tests.odd_tables import write_tables
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "job",
    [
        colour_studies.red_white_model_study,
        validation.variety_cross_validation,
        cleaning.classify_varieties_by_pattern,
        similarity.similar_review_classes,
        similarity.review_map,
        topics.topic_settings_study,
        intake.ingest_review_files,
        intake.repair_imported_reviews,
        intake.screen_review_outliers,
        replays.stream_topic_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert collect_sorted_rows(job(spark, empty_dir)) == []


def test_all_pipeline_stages_complete_on_empty_input(spark, empty_dir):
    stage_row_counts = collect_sorted_rows(
        end_to_end.clean_and_mine_run(spark, empty_dir)
    )
    assert dict(stage_row_counts) == dict.fromkeys(end_to_end.STAGES, 0)
