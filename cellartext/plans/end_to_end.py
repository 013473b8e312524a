"""Resumable multi-stage pipeline from raw reviews to the variety study's predictions."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.jobs import job
from cellartext.operators.distances import cosine_distances, matrix_from_pairs
from cellartext.operators.topics import fit_topics
from cellartext.operators.weighting import compute_tfidf_from_counts
from cellartext.plans.cleaning import get_tidied_table, load_and_tidy_reviews
from cellartext.plans.corpus import BUCKET_SIZE, CONTENT_LEMMAS_CONFIG, Corpus
from cellartext.plans.variety_study import (
    N_GROUPS,
    cluster_three_ways,
    with_dominant_topic,
)
from cellartext.sources.inputs import get_input_provenance
from cellartext.sources.tables import Outputs, Table

log = logging.getLogger(__name__)

STAGES = ("tidy", "counts", "distances", "topics", "predictions")


@dataclass(frozen=True)
class StagedRun:
    """A pipeline run whose stages each write one table and read upstream results from storage.

    A stage is complete once its table is committed, so an interrupted run resumes from the first
    incomplete stage and rerunning a completed run is a no-op. A stage table built from different
    reviews or with a different bucket size is rejected.
    """

    data_dir: str
    outputs: Outputs
    bucket_size: int = BUCKET_SIZE

    def run(self, last_stage: str = STAGES[-1]) -> None:
        """Run the incomplete stages up to and including ``last_stage``."""
        steps = (
            self._tidy,
            self._counts,
            self._distances,
            self._topics,
            self._predictions,
        )
        for stage, step in zip(STAGES[: STAGES.index(last_stage) + 1], steps):
            settings = {} if stage == "tidy" else {"bucket_size": self.bucket_size}
            provenance = get_input_provenance(
                self.outputs.spark, self.data_dir, "wine_reviews", **settings
            )
            if self.table(stage).exists():
                self.table(stage).folder.require_origin(provenance)
                log.info("Stage %s is already finished", stage)
            else:
                log.info("Running stage %s", stage)
                self.table(stage).replace(step(), provenance)

    def table(self, stage: str) -> Table:
        """Return the output table of a stage."""
        return (
            get_tidied_table(self.outputs)
            if stage == "tidy"
            else self.outputs.table(stage)
        )

    def row_counts(self) -> DataFrame:
        """Return the row count (``n_rows``) of each ``stage`` of a completed run."""
        n_rows = F.count("*").alias("n_rows")
        counts = (
            self.table(s).read().agg(F.lit(s).alias("stage"), n_rows) for s in STAGES
        )
        return reduce(DataFrame.union, counts)

    def _tidy(self) -> DataFrame:
        return load_and_tidy_reviews(self.outputs.spark, self.data_dir)

    def _counts(self) -> DataFrame:
        corpus = Corpus.from_tidied_table(
            self.data_dir, self.outputs, CONTENT_LEMMAS_CONFIG
        )
        return corpus.bucket_counts(self.bucket_size)

    def _distances(self) -> DataFrame:
        return cosine_distances(
            compute_tfidf_from_counts(self.table("counts").read())
        ).pairs()

    def _topics(self) -> DataFrame:
        model = fit_topics(self.table("counts").read(), N_GROUPS)
        # Write gamma before the stage's own table, so it always exists once the stage is complete.
        self.outputs.write("gamma", model.gamma)
        return model.beta

    def _predictions(self) -> DataFrame:
        counts = self.table("counts").read()
        documents = counts.select("document").distinct()
        distances = matrix_from_pairs(documents, self.table("distances").read())
        labels = cluster_three_ways(
            compute_tfidf_from_counts(counts), distances, self.outputs
        )
        return with_dominant_topic(labels, self.outputs.table("gamma").read())


@job
def clean_and_mine_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Run through the counts stage, resume for the model stages, and return per-stage row counts.

    Given the ``output_dir`` of an interrupted run, only the incomplete stages are executed.
    """
    outputs = Outputs(spark, output_dir)
    StagedRun(data_dir, outputs, bucket_size).run(last_stage="counts")
    resumed = StagedRun(data_dir, outputs, bucket_size)
    resumed.run()
    return resumed.row_counts()
