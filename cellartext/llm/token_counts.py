"""Cached token counting, so that a tokenizer never encodes the same text twice.

The cache is a Parquet table of ``(content_digest, n_tokens)``, partitioned by ``tokenizer``
version. It is append-only and each row is valid on its own, so an interrupted or repeated run can
leave missing or duplicate rows but never incorrect ones.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.llm.arrays import make_text_udf
from cellartext.llm.columns import digest, null_to_empty
from cellartext.llm.tokenizing import TokenizerFile
from cellartext.operators.joins import salted_join
from cellartext.operators.storing import materialize, store_as_table
from cellartext.sources.files import StoragePath

_CACHE_SCHEMA = "content_digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Return each ``doc_id`` with the UTF-8 ``n_bytes`` and the ``n_tokens`` of its full ``text``.

    Only distinct texts missing from ``cache_dir`` are encoded, and their counts are appended to the
    cache. Special tokens inside a text follow the tokenizer library's default behaviour.

    Null text is treated as empty. Each input row produces one output row, even if its id is null or
    duplicated. Long texts are not truncated, other columns are ignored regardless of their names,
    and empty input produces empty output.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/tokenizer={tokenizer.version_digest()}"
    contents = docs.select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        tokenizer.normalised("text").alias("content"),
    ).withColumn("content_digest", digest(F.col("content")))
    doc_digests = materialize(contents.drop("content"))

    distinct_digests = doc_digests.frame.select("content_digest").distinct()
    # Storing the cache misses as a table gives Spark accurate size statistics: if there are few,
    # it filters out the cache hits at the scan.
    misses = store_as_table(
        distinct_digests.join(_read_cache(spark, cache_path), "content_digest", "anti")
    )
    if misses.rows:
        get_encoder = tokenizer.shared(spark)
        count_udf = make_text_udf(
            lambda texts: pa.array(get_encoder().count(texts)), "bigint"
        )
        distinct_texts = contents.select("content_digest", "content").dropDuplicates(
            ["content_digest"]
        )
        uncached_texts = distinct_texts.join(misses.frame, "content_digest", "semi")
        new_counts = uncached_texts.select(
            "content_digest", count_udf("content").alias("n_tokens")
        )
        new_counts.write.mode("append").parquet(cache_path)

    counts = _read_cache(spark, cache_path).distinct()
    return salted_join(doc_digests, counts, "content_digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    paths = [cache_path] if StoragePath(spark, cache_path).exists() else []
    return spark.read.schema(_CACHE_SCHEMA).parquet(*paths)
