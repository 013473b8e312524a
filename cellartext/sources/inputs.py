"""Read input tables, stored as Parquet or CSV files or directories under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from cellartext.sources.csv_files import read_csv
from cellartext.sources.files import StoragePath
from cellartext.sources.schemas import INPUT_SCHEMAS, to_ddl
from cellartext.sources.versions import Provenance

SMALLEST_SPLIT_BYTES = 4 * 2**20


def resolve_input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return ``<data_dir>/<name>.parquet``, or the ``.csv`` path if only that exists."""
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    return next(
        (
            path
            for path in (parquet_path, csv_path)
            if StoragePath(spark, path).exists()
        ),
        parquet_path,
    )


def get_input_provenance(
    spark: SparkSession, data_dir: str, name: str, **settings: str | int
) -> Provenance:
    """Return the input path, input size and settings that identify how a result was produced."""
    input_path = StoragePath(spark, resolve_input_path(spark, data_dir, name))
    return {"input": input_path.full_name(), "bytes": input_path.size(), **settings}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = resolve_input_path(spark, data_dir, name)
    schema = INPUT_SCHEMAS[name]
    if path.endswith(".csv"):
        return read_csv(spark, path, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw reviews, repartitioning small inputs to parallelize expensive per-row work."""
    size_bytes = StoragePath(
        spark, resolve_input_path(spark, data_dir, "wine_reviews")
    ).size()
    return repartition_if_small(read_input(spark, data_dir, "wine_reviews"), size_bytes)


def repartition_if_small(
    rows: DataFrame, size_bytes: int, key: str = "review_id"
) -> DataFrame:
    """Repartition a table too small for one file split per core. Larger ones aren't shuffled."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = size_bytes < num_cores * SMALLEST_SPLIT_BYTES
    return rows.repartition(num_cores, key) if is_small else rows
