"""Source tables for word clouds, word-pair graphs and word-spread charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.operators.agreement import count_types
from cellartext.operators.components import connected_components
from cellartext.operators.ranking import top_k_overall, top_k_per_group
from cellartext.operators.storing import checkpoint, materialize
from cellartext.operators.words import count_by


def cloud_words(words: DataFrame, n_words: int = 40, min_count: int = 3) -> DataFrame:
    """Return the most frequent words of each ``type``, breaking ties alphabetically."""
    frequent = count_by(words, "type", "word").where(F.col("n") >= min_count)
    return top_k_per_group(frequent, "type", [F.desc("n"), "word"], n_words)


def find_most_divergent_terms(
    shares: DataFrame,
    first_col: str,
    second_col: str,
    n_terms: int = 30,
    min_share: float = 0.001,
    tolerance: float = 0,
) -> DataFrame:
    """Return the frequent terms whose relative frequencies differ most between two columns.

    Terms are ranked by the absolute value of ``log_ratio`` = log2(second_col / first_col).
    """
    frequent = shares.where(F.greatest(first_col, second_col) > min_share)
    with_ratio = frequent.withColumn(
        "log_ratio", F.log2(F.col(second_col) / F.col(first_col))
    )
    return top_k_overall(with_ratio, F.abs("log_ratio"), n_terms, tolerance).drop(
        "place"
    )


def find_discriminative_words(words: DataFrame) -> DataFrame:
    """Return the words whose add-one smoothed frequencies in red and white text differ most."""
    counts = materialize(
        count_types(words, "word"), red=F.sum("n_red"), white=F.sum("n_white")
    )

    def smoothed_share(colour: str) -> Column:
        total = (counts.metrics[colour] or 0) + counts.rows
        return ((F.col(f"n_{colour}") + 1) / total).alias(f"{colour}_share")

    smoothed = counts.frame.select(
        "word", smoothed_share("red"), smoothed_share("white")
    )
    return find_most_divergent_terms(
        smoothed, "red_share", "white_share", tolerance=1e-12
    )


def pair_graph(
    pairs: DataFrame, red_threshold: int = 400, white_threshold: int = 150
) -> DataFrame:
    """Return directed ``word1`` to ``word2`` edges whose count exceeds their type's threshold."""
    threshold = F.when(F.col("type") == "red", red_threshold).otherwise(white_threshold)
    return count_by(pairs, "type", "word1", "word2").where(F.col("n") > threshold)


def build_graph_nodes(edges: DataFrame) -> DataFrame:
    """Return each type's words with their in-degree, out-degree and connected ``component``.

    A component is labelled with its alphabetically first word.
    """
    src, dst = (F.concat_ws(" ", "type", word_col) for word_col in ("word1", "word2"))
    edge_list = checkpoint(edges.select(src.alias("src"), dst.alias("dst")))
    endpoints = edge_list.select(
        F.posexplode(F.array("src", "dst")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == 0).alias("out_degree"),
        F.count_if(F.col("end") == 1).alias("in_degree"),
    )
    return degrees.join(connected_components(edge_list), "node").select(
        F.substring_index("node", " ", 1).alias("type"),
        F.substring_index("node", " ", -1).alias("word"),
        "out_degree",
        "in_degree",
        F.substring_index("component", " ", -1).alias("component"),
    )
