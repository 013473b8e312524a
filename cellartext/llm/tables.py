"""Readers for the corpus tables, stored as Parquet files or directories under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from cellartext.sources.files import StoragePath
from cellartext.sources.inputs import repartition_if_small


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables, including any extra columns. All columns are nullable.

    - ``documents``: doc_id, text, source
    - ``labels``: doc_id, toxic (0 or 1), for a subset of the documents
    - ``benchmark``: item_id, text
    - ``conversations``: conv_id, turn, role, text
    - ``messages``: conv_id, message_id, parent_id, score, role, text
    - ``pages``: page_id, url
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_table_sizes(spark: SparkSession, data_dir: str, *names: str) -> dict[str, int]:
    """Map each table's full path to its size in bytes, as a fingerprint of a result's inputs."""
    paths = (StoragePath(spark, f"{data_dir}/{name}.parquet") for name in names)
    return {path.full_name(): path.size() for path in paths}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a small table to parallelise expensive per-row work."""
    size_bytes = StoragePath(spark, f"{data_dir}/documents.parquet").size()
    return repartition_if_small(
        read_table(spark, data_dir, "documents"), size_bytes, "doc_id"
    )
