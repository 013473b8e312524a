"""Read and write well-formed CSV files: input tables, exports for other tools and re-imports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.functions.csv_text import NULL_MARKER, clean_value
from cellartext.operators.numbering import number_rows
from cellartext.operators.storing import store_as_table
from cellartext.sources.files import StoragePath
from cellartext.sources.large_csv import read_large_csv
from cellartext.sources.schemas import TIDIED_SCHEMA, Schema, to_ddl
from cellartext.sources.versions import VersionedFolder

# Above this mean size, files are read in byte-range splits. Otherwise each is read by one task.
WHOLE_FILE_BYTES = 256 * 2**20
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_LINE_END = "\n"
_EXPORT_SCHEMA = {
    name: dtype for name, dtype in TIDIED_SCHEMA.items() if name != "review_id"
}


def read_csv(
    spark: SparkSession, path: str, schema: Schema, line_end: str | None = None
) -> DataFrame:
    """Read CSV files that have a header, mapping fields to the schema by position.

    Strings are trimmed, and blank or NA values become null. Line endings are auto-detected unless
    ``line_end`` is set. A malformed record fails the job; see ``raw_files`` for permissive readers.
    """
    if StoragePath(spark, path).mean_file_size() > WHOLE_FILE_BYTES:
        return _read_in_splits(spark, path, schema)
    reader = spark.read.options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
    string_cols = {
        name: clean_value(name) for name, dtype in schema.items() if dtype == "string"
    }
    return reader.csv(path, to_ddl(schema), lineSep=line_end).withColumns(string_cols)


def write_csv(rows: DataFrame, path: str) -> str:
    """Write a new version of an export, superseding earlier ones, and return its directory."""
    writer = rows.write.options(lineSep=_EXPORT_LINE_END, **_CSV_OPTIONS)
    return VersionedFolder(rows.sparkSession, path).publish(writer.csv)


def export_tidied(tidied_df: DataFrame, path: str) -> str:
    """Export tidied reviews, replacing ``review_id`` with an unnamed, gapless row number column."""
    numbered_df = number_rows(tidied_df, ["review_id"], "row", start=1).frame
    return write_csv(
        numbered_df.select("row", *_EXPORT_SCHEMA).toDF("", *_EXPORT_SCHEMA), path
    )


def import_tidied(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest committed export of tidied reviews, with the row number as ``id``."""
    versions = VersionedFolder(spark, path).current()
    if not versions:
        raise FileNotFoundError(f"No finished export in {path}")
    return read_csv(
        spark, versions[-1].path, {"id": "bigint"} | _EXPORT_SCHEMA, _EXPORT_LINE_END
    )


def _read_in_splits(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    first_malformed = F.min(F.when(F.col("malformed"), F.struct("file", "record_no")))
    parsed = store_as_table(
        read_large_csv(spark, path, schema), fault=F.to_json(first_malformed)
    )
    if parsed.metrics["fault"]:
        raise ValueError(f"A record is malformed: {parsed.metrics['fault']}")
    return parsed.frame.select(*schema)
