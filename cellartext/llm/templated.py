"""Candidate pair generation, with no false negatives, for texts built from shared templates.

Pages from one template have no rare shingles, so every single-shingle bucket holds a fixed fraction
of all pages. Shingles that occur in exactly the same texts are grouped into one *part*, which makes
each text a short vector over its parts. The cosine of two vectors is the number of shared shingles
divided by the square root of the product of the set sizes, which is at least 2J / (1 + J) for
Jaccard similarity J. The cosine threshold join finds these pairs by bucketing on several parts at
once, so buckets stay small regardless of the number of texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellartext.llm.prefix_filter import explode_shingles
from cellartext.operators.cosine_join import find_similar_pairs
from cellartext.operators.joins import lookup_join, broadcast_if_small
from cellartext.operators.matrix import TermMatrix, build_count_matrix
from cellartext.operators.storing import store_as_table, materialize_compact

# Join cost is quadratic in the parts per text. The caller must handle texts above this limit.
MAX_PARTS = 128


def find_templated_pairs(
    texts: DataFrame, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with at most ``MAX_PARTS`` parts and the candidate pairs among them.

    ``texts`` must hold distinct ``(node, text)`` rows. The candidates include every pair of
    returned nodes whose similarity is at least ``min_percent``.
    """
    postings = store_as_table(texts.select("node", explode_shingles("text"))).frame
    node_set_hash = F.bit_xor(F.xxhash64("node")).alias("word")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(node_set_hash, F.count("*").alias("n"))
        .where("n > 1")
    )
    part_id = F.coalesce("word", F.xxhash64("node")).alias("word")
    hashed_postings = lookup_join(
        postings, materialize_compact(shared_shingles.drop("n")), "shingle"
    )
    part_counts = materialize_compact(
        hashed_postings.groupBy("node", part_id).agg(F.count("*").alias("n"))
    ).frame

    eligible_nodes = (
        part_counts.groupBy("node")
        .count()
        .where(F.col("count") <= MAX_PARTS)
        .select("node")
    )
    stored_nodes = materialize_compact(eligible_nodes)
    nodes = broadcast_if_small(stored_nodes)
    if not stored_nodes.rows:
        return nodes, stored_nodes.frame.select("node", "node")
    counts = build_count_matrix(
        part_counts.join(nodes, "node", "semi").toDF("document", "word", "n")
    )
    sqrt_vectors = counts.vectors().withColumn(
        "values", F.transform("values", lambda n: F.sqrt(n))
    )
    matrix = TermMatrix.of_vectors(
        materialize_compact(sqrt_vectors).frame, counts.vocabulary, counts.n_cells
    )
    min_cosine = 2 * min_percent / (100 + min_percent) - 1e-8
    return nodes, find_similar_pairs(matrix, min_cosine)
