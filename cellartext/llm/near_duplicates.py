"""Cluster near-duplicate documents using LSH banding over SetSketch registers.

1. Sketch every text and collapse exact duplicates into a single node.
2. Bucket nodes that match on a band of registers. Members of oversized buckets are reassigned by
   exact prefix filtering (:mod:`cellartext.llm.prefix_filter`), so none are dropped.
3. Compare each member with its bucket leader only. Members left outside the leader's cluster are
   then compared with bucket members from other clusters. If there are many, as with pages built
   from one template, they are paired by an exact similarity join (:mod:`cellartext.llm.templated`).
4. For each candidate pair, compute a maximum likelihood similarity estimate from the sketches.
   Unless that rules out the threshold, fetch the texts and verify the pair on full shingle sets.

A group of duplicates therefore costs about one comparison per member. There are no false positives.
The false negative rate is about 1 in 100,000 at the threshold and 1 in 10**10 at 85% similarity.
To limit skew, large buckets and high-degree leaders only go through partial aggregations, salted
joins, and joins against a materialized lookup, where adaptive query execution splits large
partitions. Most steps touch a small fraction of the corpus, so each is sized from the previous
step's materialized output: small inputs use few tasks and broadcast joins.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.llm import set_sketch
from cellartext.llm.arrays import to_struct_array, make_text_udf, readable
from cellartext.llm.columns import digest, record, with_struct_fields
from cellartext.llm.prefix_filter import build_prefix_postings
from cellartext.llm.shingles import count_shared_shingles, compute_shingle_sets
from cellartext.llm.templated import find_templated_pairs
from cellartext.operators.components import find_component_roots
from cellartext.operators.joins import salted_join, broadcast_if_small
from cellartext.operators.storing import Stored, checkpoint, materialize_compact

# Buckets with more members than this fall back to prefix filtering. Those with more than this many
# members outside the leader's cluster use the exact similarity join.
LARGE_BUCKET_SIZE = 32
# Reject a pair without verification only if the log-likelihood ratio in favor of a below-threshold
# similarity exceeds this value.
REJECTION_LOG_RATIO = 12
_MEMBERS_PER_SALT = 256


def near_duplicates(docs: DataFrame, min_percent: int = 75) -> DataFrame:
    """Return each ``doc_id`` with its cluster and the ``n_shingles`` of its full ``text``.

    Two texts match if the Jaccard similarity of their five-word shingles is at least ``min_percent``.
    ``component_id`` is the smallest ID in the connected component, ``kept`` indicates whether that
    is the row's own ID, and ``kept_digest`` is the hash of that document's text.

    Null text and text with no words have no shingles and never match. Each input row produces one
    output row, so duplicate rows produce identical results. Null IDs sort last, so ``component_id``
    is null only if the cluster has no other ID. Long texts are never truncated, extra columns are
    ignored regardless of name, and empty input returns an empty DataFrame.
    """
    texts = docs.select("doc_id", readable("text").alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    sketch_col = make_text_udf(
        _compute_sketches, "n_shingles bigint, registers binary"
    )("text")
    sketched_docs = materialize_compact(
        with_struct_fields(texts, sketch_col).drop("text")
    )
    exact_groups = sketched_docs.frame.where("n_shingles > 0").groupBy(
        "digest", "n_shingles", "registers"
    )
    distinct_docs = exact_groups.agg(F.min("doc_id").alias("doc_id"))
    nodes = materialize_compact(
        distinct_docs.withColumn("node", F.monotonically_increasing_id())
    ).frame

    clusters = _cluster_duplicates(nodes, texts, min_percent)
    clustered = materialize_compact(
        _with_cluster_id(nodes.select("node", "doc_id", "digest"), clusters)
    ).frame
    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first")
    canonical_docs = materialize_compact(clustered.groupBy("node_class").agg(first_doc))
    canonical_by_digest = clustered.join(
        broadcast_if_small(canonical_docs), "node_class"
    )
    joined = salted_join(
        sketched_docs,
        checkpoint(canonical_by_digest.select("digest", "first")),
        "digest",
    )
    component_id = F.coalesce("first.doc_id", "doc_id")
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.coalesce("first.digest", "digest").alias("kept_digest"),
    )


def drop_near_duplicates(docs: DataFrame, min_percent: int = 75) -> DataFrame:
    """Keep exactly one row per cluster, with all columns, even if IDs are null or duplicated."""
    canonical_docs = near_duplicates(docs, min_percent).where("kept")
    canonical_keys = canonical_docs.select(
        record(id=F.col("doc_id"), digest=F.col("kept_digest")).alias("key")
    )
    join_key = record(id=F.col("doc_id"), digest=digest(readable("text"))).alias("key")
    rows = docs.select(F.struct("*").alias("row"), join_key).dropDuplicates(["key"])
    return rows.join(checkpoint(canonical_keys).distinct(), "key", "semi").select(
        "row.*"
    )


def _compute_sketches(texts: pa.Array) -> pa.Array:
    shingle_sets = compute_shingle_sets(texts)
    registers = set_sketch.registers_to_binary(set_sketch.sketch(shingle_sets))
    return to_struct_array(n_shingles=shingle_sets.lengths(), registers=registers)


def _cluster_duplicates(nodes: DataFrame, texts: DataFrame, min_percent: int) -> Stored:
    """Map each ``node`` with at least one match to the ``root`` of its connected component."""
    band_keys = set_sketch.band_keys("registers", min_percent / 100)
    bands = nodes.select("node", F.explode(band_keys).alias("bucket"))
    bucket_sizes = materialize_compact(
        bands.groupBy("bucket").count().where("count > 1")
    )
    collisions = materialize_compact(
        bands.join(broadcast_if_small(bucket_sizes), "bucket")
    ).frame
    node_stats = collisions.groupBy("node").agg(
        F.sum("count").alias("centrality"),
        (F.max("count") > LARGE_BUCKET_SIZE).alias("is_crowded"),
        F.collect_list(
            F.when(F.col("count") <= LARGE_BUCKET_SIZE, F.col("bucket"))
        ).alias("small_buckets"),
    )
    distinct_texts = texts.select("digest", "text").dropDuplicates(["digest"])
    stored = materialize_compact(
        nodes.join(node_stats, "node")
        .join(distinct_texts, "digest")
        .drop("digest", "doc_id"),
        crowded_bytes=F.sum(F.when(F.col("is_crowded"), F.octet_length("text"))),
        text_bytes=F.zeroifnull(F.sum(F.octet_length("text"))),
    )
    candidate_nodes = stored.frame
    sketches = stored.select("node", "n_shingles", "registers")
    sketches = broadcast_if_small(
        replace(sketches, bytes=stored.bytes - stored.metrics["text_bytes"])
    )
    postings = candidate_nodes.selectExpr(
        "explode(small_buckets) AS bucket",
        "node",
        "centrality",
        "n_shingles",
        "n_shingles AS room",
    )
    if n_bytes := stored.metrics["crowded_bytes"]:
        prefix_postings = build_prefix_postings(
            candidate_nodes.where("is_crowded"), n_bytes, min_percent
        )
        postings = postings.unionByName(prefix_postings)

    members = _assign_bucket_leaders(materialize_compact(postings).frame, min_percent)
    leader_pairs = members.where("node != leader").select("node", "leader")
    edges = _verify_candidates(leader_pairs, sketches, candidate_nodes, min_percent)
    clusters = find_component_roots(edges)
    cross_cluster_pairs = _find_cross_cluster_members(
        members, clusters, candidate_nodes, min_percent
    )
    new_edges = _verify_candidates(
        cross_cluster_pairs, sketches, candidate_nodes, min_percent
    )
    return find_component_roots(edges.union(new_edges)) if new_edges.rows else clusters


def _assign_bucket_leaders(postings: DataFrame, min_percent: int) -> DataFrame:
    """Make each bucket's most central node its leader and drop postings that cannot match in it."""
    buckets = postings.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("leader"),
        F.min("n_shingles").alias("fewest_shingles"),
        F.count("*").alias("n_members"),
    )
    members = postings.join(
        broadcast_if_small(materialize_compact(buckets.where("n_members > 1"))),
        "bucket",
    )
    can_match = _meets_jaccard_threshold(
        F.col("room"), "n_shingles", "fewest_shingles", min_percent
    )
    return materialize_compact(
        members.where(can_match).drop("centrality", "fewest_shingles")
    ).frame


def _find_cross_cluster_members(
    members: DataFrame, clusters: Stored, candidate_nodes: DataFrame, min_percent: int
) -> DataFrame:
    """Pair members outside their leader's cluster with possible matches in other clusters."""
    non_leaders = _with_cluster_id(members.where("node != leader"), clusters)
    clustered = materialize_compact(
        _with_cluster_id(non_leaders, clusters, "leader")
    ).frame
    unmatched = clustered.where("node_class != leader_class")
    hot_buckets = materialize_compact(
        unmatched.groupBy("bucket").count().where(F.col("count") > LARGE_BUCKET_SIZE)
    )
    if not hot_buckets.rows:
        return _generate_bucket_pairs(
            clustered.withColumn("is_joined", F.lit(False)), min_percent
        )
    hot_nodes = materialize_compact(
        unmatched.join(broadcast_if_small(hot_buckets), "bucket", "semi").select("node")
    )
    joined_nodes, pairs = find_templated_pairs(
        candidate_nodes.join(broadcast_if_small(hot_nodes), "node", "semi"), min_percent
    )
    flagged = clustered.join(
        joined_nodes.withColumn("is_joined", F.lit(True)), "node", "left"
    )
    return _generate_bucket_pairs(
        flagged.fillna({"is_joined": False}), min_percent
    ).union(pairs)


def _generate_bucket_pairs(members: DataFrame, min_percent: int) -> DataFrame:
    """Pair each member outside its leader's cluster with bucket members from other clusters.

    Pairs are skipped if both nodes were already covered by the exact similarity join.
    """
    n_salts = F.ceil(F.col("n_members") / _MEMBERS_PER_SALT)
    unmatched = members.where("node_class != leader_class").select(
        "bucket",
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt"),
        F.array_distinct(F.array(F.lit(False), ~F.col("is_joined"))).alias("kinds"),
        F.struct("node", "node_class", "n_shingles", "room").alias("outsider"),
    )
    probes = unmatched.withColumn("is_joined", F.explode("kinds"))
    salted = members.withColumn("salt", F.pmod(F.xxhash64("node"), n_salts))
    max_overlap = F.least("room", "outsider.room")
    return (
        salted.join(probes, ["bucket", "salt", "is_joined"])
        .where("node_class != outsider.node_class")
        .where(
            _meets_jaccard_threshold(
                max_overlap, "n_shingles", "outsider.n_shingles", min_percent
            )
        )
        .select("node", "outsider.node")
    )


def _verify_candidates(
    candidate_pairs: DataFrame,
    sketches: DataFrame,
    candidate_nodes: DataFrame,
    min_percent: int,
) -> Stored:
    """Return the candidate pairs that meet the similarity threshold as edges ``(a, b)``."""
    ordered = candidate_pairs.toDF("a", "b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    pairs = materialize_compact(ordered.distinct())
    if pairs.rows:
        with_sketches = _join_pair_attributes(pairs.frame, sketches, "registers")
        is_plausible = _passes_sketch_filter(min_percent / 100)
        pairs = materialize_compact(with_sketches.where(is_plausible).select("a", "b"))
    if pairs.rows:
        overlap_udf = make_text_udf(
            lambda *text_arrays: pa.array(count_shared_shingles(*text_arrays)), "bigint"
        )
        overlaps = with_struct_fields(
            _join_pair_attributes(pairs.frame, candidate_nodes, "text"),
            record(n_shared=overlap_udf("a_text", "b_text")),
        )
        is_match = _meets_jaccard_threshold(
            F.col("n_shared"), "a_n_shingles", "b_n_shingles", min_percent
        )
        pairs = materialize_compact(overlaps.where(is_match).select("a", "b"))
    return pairs


def _passes_sketch_filter(threshold: float) -> Column:
    @F.arrow_udf("boolean")
    def passes_likelihood_test(
        left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array
    ) -> pa.Array:
        registers = map(set_sketch.from_column, (left, right))
        joint = set_sketch.JointLikelihood(
            *registers, n_left.to_numpy(), n_right.to_numpy()
        )
        estimate = joint.estimate()
        match_log_likelihood = joint.log_likelihood(np.maximum(estimate, threshold))
        return pa.array(
            joint.log_likelihood(estimate) - match_log_likelihood <= REJECTION_LOG_RATIO
        )

    return passes_likelihood_test(
        "a_registers", "b_registers", "a_n_shingles", "b_n_shingles"
    )


def _join_pair_attributes(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    for side in ("a", "b"):
        attributes = nodes.select("node", "n_shingles", column)
        pairs = pairs.join(
            attributes.toDF(side, f"{side}_n_shingles", f"{side}_{column}"), side
        )
    return pairs


def _with_cluster_id(
    df: DataFrame, clusters: Stored, node_col: str = "node"
) -> DataFrame:
    """Add the cluster ID as ``<node_col>_class``. Nodes with no edges form singleton clusters."""
    cluster_col = f"{node_col}_class"
    joined = df.join(
        broadcast_if_small(clusters).toDF(node_col, cluster_col), node_col, "left"
    )
    return joined.withColumn(cluster_col, F.coalesce(cluster_col, node_col))


def _meets_jaccard_threshold(
    n_shared: Column, n_left: str, n_right: str, min_percent: int
) -> Column:
    return 100 * n_shared >= min_percent * (F.col(n_left) + F.col(n_right) - n_shared)
