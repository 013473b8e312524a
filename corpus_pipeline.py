"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the schema of ``docs``. ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables.

In every stage, null text is treated as an empty string, text is never truncated, extra columns
pass through regardless of their names, and empty input produces empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.llm.decontamination import find_contamination
from cellartext.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from cellartext.llm.near_duplicates import drop_near_duplicates
from cellartext.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    export_tokens,
    trained_toxicity,
)
from cellartext.llm.tables import read_documents, read_table, get_table_sizes
from cellartext.llm.toxicity import score_toxicity
from cellartext.session import new_work_dir
from cellartext.sources.versions import VersionedFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at least 50% likely to be toxic. Duplicate rows get the same result."""
    scored = score_toxicity(_wrap_row_in_struct(docs), trained_toxicity(spark, sf_dir))
    return scored.where(F.col("score") < TOXICITY_THRESHOLD).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Duplicate rows get the same result."""
    flagged = find_contamination(
        _wrap_row_in_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.where(~F.col("contaminated")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so every source, including null, matches its weight."""
    return apply_mix(
        docs, plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return a read-back report."""
    return export_tokens(docs, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the output of the last one.

    Stages write to ``output_dir``, which defaults to a new subdirectory of the shared work
    directory. A run interrupted at any point resumes from the first incomplete stage in that
    directory. Existing stage outputs built from different input tables are rejected.
    """
    docs = read_documents(spark, sf_dir)
    output_dir = output_dir or new_work_dir(spark)
    input_fingerprint = get_table_sizes(
        spark, sf_dir, "documents", "labels", "benchmark"
    )
    for name, stage in STAGES:
        stage_folder = VersionedFolder(spark, f"{output_dir}/{name}")
        stage_folder.require_origin(input_fingerprint)
        if not stage_folder.current():
            stage_folder.publish(
                partial(_write_stage, stage, docs, sf_dir), origin=input_fingerprint
            )
        docs = spark.read.parquet(f"{get_stage_path(spark, output_dir, name)}/rows")
    return docs


def get_stage_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return a completed stage's directory, with Parquet ``rows`` and (last stage) ``tokens``."""
    versions = VersionedFolder(spark, f"{output_dir}/{name}").current()
    if not versions:
        raise FileNotFoundError(f"The stage {name} has not finished in {output_dir}.")
    return versions[-1].path


def _write_stage(
    stage: Callable[..., DataFrame], docs: DataFrame, sf_dir: str, path: str
) -> None:
    options = {"output_dir": path} if stage is write_tokens else {}
    stage(docs.sparkSession, docs, sf_dir, **options).write.parquet(f"{path}/rows")


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select the text and nest the full row in a struct to avoid collisions with result columns."""
    return docs.select("text", F.struct("*").alias("row"))
