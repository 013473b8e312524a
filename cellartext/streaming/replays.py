"""Replay a stored input table through a streaming job, for backfills and recovery testing.

The table's rows are written to a landing directory in several batches, in no particular order. The
stream is stopped and restarted between batches. A replay interrupted at any other point resumes
where it left off when rerun with the same output directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.jobs import job
from cellartext.operators.storing import materialize
from cellartext.operators.topics import fit_topics
from cellartext.plans.cleaning import load_rules
from cellartext.plans.corpus import (
    BUCKET_SIZE,
    CONTENT_WORDS_CONFIG,
    Corpus,
    load_stop_list,
)
from cellartext.plans.words import variety_term_counts
from cellartext.sources.inputs import get_input_provenance, read_input
from cellartext.sources.schemas import INPUT_SCHEMAS, TIDIED_SCHEMA, to_ddl
from cellartext.sources.tables import Outputs
from cellartext.sources.versions import VersionedFolder
from cellartext.streaming import sinks

N_MICRO_BATCHES = 3


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    sink: sinks.Sink,
    **settings: str | int,
) -> DataFrame:
    """Stream an input table's unprocessed rows into a sink and return the sink's table.

    Raises ``ValueError`` if resumed with a different input or different ``settings``.
    """
    landing_dir = VersionedFolder(spark, f"{sink.table.folder.path}/landing")
    provenance = get_input_provenance(spark, data_dir, table_name, **settings)
    landing_dir.require_origin(provenance)
    input_df = read_input(spark, data_dir, table_name)
    # Hashing assigns each row to exactly one batch, even if the file splits change between writes.
    batch_id_col = F.pmod(F.xxhash64(*input_df.columns), N_MICRO_BATCHES)
    for batch_id in range(N_MICRO_BATCHES):
        if not landing_dir.has(label := f"portion-{batch_id}"):
            landing_dir.publish(
                input_df.where(batch_id_col == batch_id).write.parquet,
                label,
                provenance,
            )
        # Read only committed batches. The stream's checkpoint tracks the files already processed.
        committed_dirs = ",".join(
            version.path.rpartition("/")[2] for version in landing_dir.current()
        )
        reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[table_name]))
        stream_df = reader.parquet(f"{landing_dir.path}/{{{committed_dirs}}}")
        sink.writer(stream_df).trigger(availableNow=True).start().awaitTermination()
    return sink.table.read()


@job
def stream_tidy_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean reviews as they arrive and append them to the tidied table, exactly once."""
    sink = sinks.build_tidied_reviews_sink(
        Outputs(spark, output_dir), load_rules(spark, data_dir)
    )
    return replay(spark, data_dir, "wine_reviews", sink)


@job
def stream_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest cleaned version of each review from a feed with late and duplicate rows."""
    sink = sinks.latest_deliveries(
        Outputs(spark, output_dir), load_rules(spark, data_dir)
    )
    key_col, *other_cols = TIDIED_SCHEMA
    return replay(spark, data_dir, "review_feed", sink).select(
        key_col, "delivery_id", *other_cols
    )


@job
def stream_unclassified_varieties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the feed for unclassified varieties so that the type lists can be extended."""
    sink = sinks.untyped_deliveries(
        Outputs(spark, output_dir), load_rules(spark, data_dir)
    )
    by_variety = replay(spark, data_dir, "review_feed", sink).groupBy("variety")
    return by_variety.agg(
        F.count("*").alias("n_deliveries"),
        F.min("issued_at").alias("first_issued"),
        F.max("issued_at").alias("last_issued"),
    )


@job
def stream_word_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running word counts per wine type (red and white) as reviews arrive."""
    stop_list = materialize(load_stop_list(spark, data_dir, "short"))
    outputs = Outputs(spark, output_dir)
    rules = load_rules(spark, data_dir)
    sink = sinks.running_word_counts(outputs, rules, stop_list)
    return replay(spark, data_dir, "wine_reviews", sink)


@job
def stream_review_buckets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Assign incoming reviews to the variety study's buckets so full buckets can be used early."""
    outputs = Outputs(spark, output_dir)
    rules = load_rules(spark, data_dir)
    excluded_words = Corpus.from_raw(spark, data_dir, CONTENT_WORDS_CONFIG).excluded
    sink = sinks.build_bucket_sink(outputs, rules, excluded_words, bucket_size)
    return replay(spark, data_dir, "wine_reviews", sink, bucket_size=bucket_size)


@job
def stream_topic_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the red-versus-white topic model, then load it and score the feed's deliveries.

    An existing model in the output directory is reused so that all scores come from one model.
    """
    outputs = Outputs(spark, output_dir)
    model_table = outputs.table("beta")
    if not model_table.exists():
        beta_df = fit_topics(variety_term_counts(spark, data_dir), 2).beta
        outputs.write("vocabulary", beta_df.where(F.col("topic") == 1).select("term"))
        model_table.replace(beta_df)
    return replay(
        spark, data_dir, "review_feed", sinks.topic_scores(outputs, model_table.read())
    )
