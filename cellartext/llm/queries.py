"""Job entry points that run the corpus operators on a table directory with production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.llm.chat_template import format_conversations
from cellartext.llm.columns import nested_literal
from cellartext.llm.conversation_repair import (
    repair_conversations,
    extract_repaired_turns,
)
from cellartext.llm.decontamination import find_contamination
from cellartext.llm.licence_templates import BASE_PHRASES
from cellartext.llm.licences import distinct_labels, scan_licences
from cellartext.llm.line_dedup import dedup_batch, dedup_lines
from cellartext.llm.mixing import assign_round_robin_weights, plan_mix
from cellartext.llm.near_duplicates import near_duplicates
from cellartext.llm.periodic_runs import find_periodic_runs
from cellartext.llm.quality import assess_quality
from cellartext.llm.reply_trees import select_best_paths, turns_to_paths
from cellartext.llm.reports import build_line_dedup_report
from cellartext.llm.sorted_runs import SortedRunStore
from cellartext.llm.tables import read_documents, read_table
from cellartext.llm.token_counts import count_tokens
from cellartext.llm.token_files import read_token_files, write_token_files
from cellartext.llm.tokenizing import TokenizerFile
from cellartext.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cellartext.llm.url_filter import filter_urls
from cellartext.session import new_work_dir

log = logging.getLogger(__name__)

SOURCE_WEIGHTS = (5, 2, 1)
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
TOXICITY_THRESHOLD = 0.5
URL_RULES = (
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of the three base phrases."""
    base_phrases = [template.wording for template in BASE_PHRASES]
    base_matches = F.filter(
        "matches", lambda match: match["wording"].isin(base_phrases)
    )
    return scan_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        F.array_join(distinct_labels(base_matches), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Plan how many words to sample per document, with round-robin source weights of 5, 2 and 1."""
    docs = read_documents(spark, data_dir)
    return plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), seed=seed
    ).drop("row_digest")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, quality probability and keep/drop decision."""
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    quality_df = assess_quality(read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id", *base_cols, "kept", "quality_probability", "objections"
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, min_percent: int = 75
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained copy."""
    return near_duplicates(read_documents(spark, data_dir), min_percent).drop(
        "kept_digest"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document. Runs with the same ``output_dir`` share a cache."""
    cache_dir = f"{output_dir or new_work_dir(spark)}/token_count_cache"
    counts = count_tokens(
        read_documents(spark, data_dir), TokenizerFile.read(tokenizer), cache_dir
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = TRAINING_TOKENIZER,
) -> DataFrame:
    """Write all documents to token files and return an index built by reading them back."""
    return export_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer: str = TRAINING_TOKENIZER
) -> DataFrame:
    """Write a new ``tokens`` directory, then read back each document's offset, size and CRC-32."""
    path = f"{output_dir or new_work_dir(docs.sparkSession)}/tokens"
    write_token_files(docs, path, TokenizerFile.read(tokenizer), END_ID)
    log.info("The token files are in %s", path)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled examples."""
    scored_df = score_toxicity(
        read_documents(spark, data_dir), trained_toxicity(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "evidence"
    )


def trained_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the 20% held-out test split."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, with the matched items and positions."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination_df = find_contamination(read_documents(spark, data_dir), benchmark)
    n_items = F.size("leaks").cast("long").alias("n_items")
    return contamination_df.select("doc_id", "contaminated", n_items, "leaks")


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_table: str = ""
) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL.

    ``rules_table`` names a table of ``(host, path, verdict)`` to use instead of ``URL_RULES``.
    """
    if rules_table:
        rules = read_table(spark, data_dir, rules_table)
    else:
        rules_literal = nested_literal(
            URL_RULES, "array<struct<host: string, path: string, verdict: string>>"
        )
        rules = spark.range(1).select(F.inline(rules_literal))
    verdicts_df = filter_urls(read_table(spark, data_dir, "pages"), rules)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text with a loss mask."""
    turns = read_table(spark, data_dir, "conversations")
    return format_conversations(turns_to_paths(turns))


def formatted_branches(
    spark: SparkSession, data_dir: str, n_branches: int = 1
) -> DataFrame:
    """Format the top-scoring branches of each reply tree in ``messages``, one text per branch."""
    return format_conversations(
        select_best_paths(read_table(spark, data_dir, "messages"), n_branches)
    )


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair conversations with the minimum-cost edits that make their roles alternate."""
    return extract_repaired_turns(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def collapsed_documents(
    spark: SparkSession, data_dir: str, min_words: int = 24
) -> DataFrame:
    """Return the documents and their periodic runs, collapsing each run to a single period."""
    runs_df = find_periodic_runs(read_documents(spark, data_dir), min_words)
    text = F.when(F.size("runs") > 0, F.col("collapsed")).otherwise(F.col("text"))
    return runs_df.withColumn("text", text).drop("collapsed")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the highest ``doc_id``."""
    return dedup_lines(read_documents(spark, data_dir))


def delivery_without_boilerplate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    number: int = 0,
    n_buckets: int = 256,
) -> DataFrame:
    """Remove boilerplate from batch ``number``. Batches share the sorted runs in ``output_dir``."""
    run_store = SortedRunStore(spark, f"{output_dir}/line_runs", n_buckets)
    return dedup_batch(read_documents(spark, data_dir), run_store, number)


def boilerplate_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the boilerplate lines dropped per document, with a digest of the remaining text."""
    return build_line_dedup_report(read_documents(spark, data_dir))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
