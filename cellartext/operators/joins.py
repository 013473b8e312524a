"""Joins that handle data skew, where a few hot keys account for most of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.operators.storing import Stored, checkpoint, ensure_materialized

BROADCAST_BYTES = 64 * 2**20
# Approximate upper bound on the bytes of fact rows that each task sorts in a salted join.
JOINED_BYTES = 128 * 2**20
_PREFIX_LENGTH = 3
# Number of side tables that must fit within the broadcast threshold together.
_SIDE_TABLES = 8


def fits_broadcast(n_bytes: int) -> bool:
    """Return whether data of this measured size is within the broadcast threshold."""
    return n_bytes <= BROADCAST_BYTES


def broadcast_if_small(table: Stored) -> DataFrame:
    """Add a broadcast hint if the table's measured size is small; otherwise let Spark decide.

    Spark only learns a checkpoint's size by shuffling it, along with the other side of the join.
    """
    return (
        F.broadcast(table.frame)
        if fits_broadcast(_SIDE_TABLES * table.bytes)
        else table.frame
    )


def repartition_by_size(rows: DataFrame, n_tasks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``n_tasks`` partitions, or let Spark choose if that is small.

    Spark uses a fixed partition count or sizes partitions by their compressed bytes. Either can
    give a task far more data than it can sort or aggregate in memory.
    """
    if n_tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(n_tasks, *keys)


def lookup_join(
    facts: DataFrame, lookup: Stored, key: str, how: str = "left"
) -> DataFrame:
    """Join a fact table to a lookup table with one row per key (left, inner, semi or anti).

    Uses a broadcast join if the lookup fits in ``BROADCAST_BYTES``, and a salted join otherwise.
    """
    if fits_broadcast(lookup.bytes):
        return facts.join(F.broadcast(lookup.frame), key, how)
    return salted_join(facts, lookup.frame, key, how)


def salted_join(
    facts: DataFrame | Stored, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join like :func:`lookup_join` in one shuffle, salting hot keys to spread them across tasks.

    The fact table is computed only once. A key is hot if it has more rows than an average task,
    and gets one salt value per task's worth of rows. Only the hashes of hot keys are broadcast:
    they take 16 bytes each, and there are fewer of them than tasks.
    """
    stored = ensure_materialized(facts)
    n_shuffle_partitions = int(
        lookup.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = max(n_shuffle_partitions, stored.bytes // JOINED_BYTES)
    rows_per_task = stored.rows // n_tasks + 1
    key_hash = F.xxhash64(
        F.col(key).try_cast(stored.frame.schema[key].dataType.simpleString())
    )
    salt_counts = stored.frame.groupBy(key_hash.alias("_hot")).agg(
        F.ceil(F.count("*") / rows_per_task).alias("_n_salts")
    )
    hot_keys = F.broadcast(checkpoint(salt_counts.where(F.col("_n_salts") > 1)))
    n_salts = F.coalesce("_n_salts", F.lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = rows.join(hot_keys, key_hash == F.col("_hot"), "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_hot", "_n_salts")

    salted_facts = add_salt(
        stored.frame, F.pmod(F.xxhash64(F.monotonically_increasing_id()), n_salts)
    )
    if n_tasks > n_shuffle_partitions:
        salted_facts = salted_facts.repartition(n_tasks, key, "_salt")
    salted_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_facts.join(salted_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def containment_join(
    values: DataFrame,
    text: Column,
    needles: DataFrame,
    needle: Column,
    keep_all: bool = False,
) -> DataFrame:
    """Join each row of ``values`` to the ``needles`` that are literal substrings of its text.

    This is an equi-join of each needle's prefix with the text's character n-grams, so a text is
    only tested against needles whose prefix it contains. With ``keep_all``, every non-null text
    has at least one output row; the row added to guarantee this has a null needle.
    """
    patterns = (f"(?s)(?=(.{{0,{length}}}))" for length in range(1, _PREFIX_LENGTH + 1))
    ngrams = F.concat(
        *(F.regexp_extract_all("_text", F.lit(pattern)) for pattern in patterns)
    )
    prefix_matches = F.substring("_needle", 1, _PREFIX_LENGTH) == F.col("_piece")
    join_condition = prefix_matches & F.contains("_text", "_needle")
    is_empty_ngram = F.col("_piece") == ""
    return (
        values.withColumn("_text", text)
        .withColumn("_piece", F.explode(F.array_distinct(ngrams)))
        .join(
            needles.withColumn("_needle", needle),
            join_condition,
            "left" if keep_all else "inner",
        )
        .where(F.col("_needle").isNotNull() | is_empty_ngram)
        .drop("_text", "_piece", "_needle")
    )
