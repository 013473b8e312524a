"""Streaming sinks, each of which incrementally updates one stored table.

Attach one to any streaming DataFrame of reviews or deliveries::

    sink = build_tidied_reviews_sink(outputs, rules)
    sink.writer(reviews).trigger(processingTime="1 minute").start()

Each micro-batch is written as one labelled increment, so writes are idempotent when Spark replays
a batch after a restart. State is kept in the tables rather than in the streaming state store:
deliveries can arrive arbitrarily late, so no watermark could safely expire it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cellartext.operators import words
from cellartext.operators.buckets import bucket_number
from cellartext.operators.classify import Rules
from cellartext.operators.joins import lookup_join
from cellartext.operators.numbering import number_within_groups
from cellartext.operators.storing import Stored, materialize
from cellartext.operators.tidy import repair_columns, tidy, add_variety_types
from cellartext.operators.topic_reports import get_stronger_topic
from cellartext.operators.topics import group_betas_by_word, score_texts
from cellartext.plans.cleaning import get_tidied_table
from cellartext.plans.corpus import BUCKET_SIZE, is_red_or_white, is_studied_variety
from cellartext.plans.updates import DELIVERY_ORDER, tidy_latest_deliveries
from cellartext.sources.schemas import (
    DELIVERY_SCHEMA,
    TIDIED_SCHEMA,
    WORD_COUNTS_SCHEMA,
)
from cellartext.sources.tables import CountTable, KeyedTable, Outputs, Table


@dataclass(frozen=True)
class Sink:
    """A target table and the function that applies a labelled micro-batch to it."""

    table: Table
    apply: Callable[[DataFrame, str], None]

    @classmethod
    def adding(
        cls, table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> "Sink":
        """Create a sink that adds ``transform(batch)`` to its table."""
        return cls(table, lambda batch, label: table.add(transform(batch), label))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that only needs a trigger. Its checkpoint is stored with the table."""
        checkpoint_path = f"{self.table.folder.path}/progress"
        writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
        return writer.foreachBatch(
            lambda batch, batch_id: self.apply(batch, f"batch-{batch_id}")
        )


def build_tidied_reviews_sink(outputs: Outputs, rules: Rules) -> Sink:
    """Add cleaned reviews to the tidied table. New varieties are classified as they appear."""
    return Sink.adding(get_tidied_table(outputs), lambda reviews: tidy(reviews, rules))


def latest_deliveries(outputs: Outputs, rules: Rules) -> Sink:
    """Upsert each review's latest delivery, cleaned. Late-arriving older versions are ignored."""
    path = outputs.path("latest_deliveries")
    table = KeyedTable(
        outputs.spark,
        path,
        DELIVERY_SCHEMA | TIDIED_SCHEMA,
        "review_id",
        DELIVERY_ORDER,
    )
    return Sink.adding(
        table, lambda deliveries: tidy_latest_deliveries(deliveries, rules)
    )


def untyped_deliveries(outputs: Outputs, rules: Rules) -> Sink:
    """Store deliveries whose variety cannot be classified, deduplicated by ``delivery_id``."""
    schema = DELIVERY_SCHEMA | {"variety": "string"}
    table = KeyedTable(
        outputs.spark, outputs.path("untyped_deliveries"), schema, "delivery_id"
    )
    is_untyped = F.col("variety").isNotNull() & F.col("type").isNull()
    return Sink.adding(
        table, lambda batch: add_variety_types(batch, rules).where(is_untyped)
    )


def running_word_counts(outputs: Outputs, rules: Rules, stop_list: Stored) -> Sink:
    """Maintain running ``n`` (occurrences) and ``n_reviews`` per word and type (red or white)."""
    schema = {"type": "string"} | WORD_COUNTS_SCHEMA | {"n_reviews": "bigint"}
    table = CountTable(
        outputs.spark, outputs.path("running_word_counts"), schema, ["type", "word"]
    )

    def count_batch_words(reviews: DataFrame) -> DataFrame:
        red_white_reviews = _classify_and_repair(reviews, rules).where(
            is_red_or_white()
        )
        return words.count_words_and_reviews(red_white_reviews, stop_list, "type")

    return Sink.adding(table, count_batch_words)


def build_bucket_sink(
    outputs: Outputs, rules: Rules, non_content_words: Stored, size: int = BUCKET_SIZE
) -> Sink:
    """Assign studied reviews with a content word to per-variety buckets, filling each in turn."""
    key_schema = {"variety": "string"}
    schema = {"review_id": "bigint"} | key_schema | {"bucket": "bigint"}
    table = Table(outputs.spark, outputs.path("buckets"), schema)
    offsets = CountTable(
        outputs.spark, outputs.path("dealt"), key_schema | {"n": "bigint"}, ["variety"]
    )

    def assign_buckets(reviews: DataFrame, label: str) -> None:
        studied = _classify_and_repair(reviews, rules).where(is_studied_variety())
        tokens = words.explode_words(studied, "review_id", "variety")
        eligible = (
            words.drop_words(tokens, non_content_words)
            .select("review_id", "variety")
            .distinct()
        )
        numbered = number_within_groups(eligible, "variety", ["review_id"], "seq")
        bucket = bucket_number(F.zeroifnull("n") + F.col("seq"), size)
        with_offsets = lookup_join(numbered, materialize(offsets.read()), "variety")
        # Update the offsets last, so a replay after a failure between the writes reads the same ones.
        table.add(with_offsets.withColumn("bucket", bucket), label)
        offsets.add(words.count_by(numbered, "variety"), label)

    return Sink(table, assign_buckets)


def topic_scores(outputs: Outputs, beta: DataFrame) -> Sink:
    """Score each distinct delivery with the two-topic model defined by the ``beta`` table."""
    schema = {
        "delivery_id": "bigint",
        "review_id": "bigint",
        "n_known": "bigint",
        "topic1": "double",
        "topic2": "double",
        "cluster": "int",
    }
    table = KeyedTable(
        outputs.spark, outputs.path("topic_scores"), schema, "delivery_id"
    )
    model = group_betas_by_word(beta)

    def score_batch(deliveries: DataFrame) -> DataFrame:
        key_columns = ("delivery_id", "review_id")
        texts = deliveries.select(*key_columns, "description").distinct()
        scored = score_texts(
            repair_columns(texts, ["description"]), model, *key_columns
        )
        gammas = {"topic1": F.col("gammas")[0], "topic2": F.col("gammas")[1]}
        return scored.withColumns(gammas).withColumn("cluster", get_stronger_topic())

    return Sink.adding(table, score_batch)


def _classify_and_repair(reviews: DataFrame, rules: Rules) -> DataFrame:
    return repair_columns(add_variety_types(reviews, rules), ["description"])
