"""HDBSCAN cluster selection from edges ``a``-``b`` weighted by mutual reachability ``distance``.

The hierarchy is built alongside a minimum spanning tree using Boruvka's algorithm. Each supernode
(``basin``), initially a single document, selects its minimum outgoing edge. Supernodes connected by
these edges are contracted into one for the next level. There are at most log2(documents) levels.

The distance never increases along the selected edges, so a supernode has one connected core, and
its components merge into that core in order, each at the distance of its own edge (``reach``). The
stabilities of the clusters that the core forms are therefore segmented prefix sums over the
supernode's components, distributed across tasks if the supernode is large. Density is 1 / reach.
"""

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.operators.components import find_component_roots, relabel_edges
from cellartext.operators.joins import lookup_join
from cellartext.operators.numbering import number_rows
from cellartext.operators.scans import Running, add_exclusive_running_totals
from cellartext.operators.storing import Stored, checkpoint, materialize, store_as_table
from cellartext.session import run_concurrently

# A ``piece`` is a connected component, identified by its smallest document index. One with at least
# ``min_points`` documents is a candidate cluster. ``leaving`` is the sum of the densities at which
# its documents drop out, ``below`` is the stability of the best selection among its descendants,
# and ``reach`` is the distance at which it merges into its supernode's core.
_COMPONENT_COLUMNS = ("basin", "piece", "size", "leaving", "below", "reach")
_DENSITY_SQL = "coalesce(try_divide(1, reach), double('inf'))"


def select_stable_clusters(
    links: DataFrame, n_documents: int, min_points: int
) -> DataFrame:
    """Return the ``cluster`` of each non-noise ``index``, numbered from 1 by smallest member."""
    spark = links.sparkSession
    edges = store_as_table(links)
    members = spark.range(n_documents).selectExpr(
        "id index", "id piece", "bigint(NULL) label"
    )
    exits = _find_min_outgoing_edges(edges)
    # Each document starts as the core of its own supernode.
    active = exits.frame.selectExpr(
        "basin", "basin", "1L", "0D", "0D", "distance"
    ).toDF(*_COMPONENT_COLUMNS)
    next_level = _contract_graph(edges, exits)
    while next_level:
        parents, edges = next_level
        with_parents = lookup_join(active, parents.renamed(node="basin"), "basin").drop(
            "basin"
        )
        pieces, exits = run_concurrently(
            spark,
            partial(store_as_table, with_parents.withColumnRenamed("parent", "basin")),
            partial(_find_min_outgoing_edges, edges),
        )
        with_exits = lookup_join(pieces.frame, exits, "basin").fillna(
            math.inf, "distance"
        )
        # Merges at equal distances must happen together, so components at or beyond the outgoing
        # edge's distance are deferred to the next level.
        merges_now = F.col("reach") < F.col("distance")
        (assignments, cores), next_level = run_concurrently(
            spark,
            partial(
                _merge_components, with_exits.where(merges_now), pieces.rows, min_points
            ),
            partial(_contract_graph, edges, exits),
        )
        members = lookup_join(
            members, replace(pieces, frame=assignments), "piece"
        ).select(
            "index",
            F.coalesce("core", "piece").alias("piece"),
            F.coalesce("new_label", "label").alias("label"),
        )
        active = cores.union(with_exits.where(~merges_now).select(*_COMPONENT_COLUMNS))

    labelled = store_as_table(members.dropna(subset="label")).frame
    cluster_ids = number_rows(
        labelled.select("label").distinct(), ["label"], "cluster", start=1
    )
    return lookup_join(labelled, cluster_ids, "label").select(
        "index", F.col("cluster").cast("int")
    )


def _find_min_outgoing_edges(links: Stored) -> Stored:
    """Return the ``distance`` and ``other`` endpoint of each ``basin``'s minimum outgoing edge."""
    directed_edges = links.frame.selectExpr(
        "distance", "stack(2, a, b, b, a) AS (basin, other)"
    )
    min_edges = directed_edges.groupBy("basin").agg(
        F.min(F.struct("distance", "other")).alias("exit")
    )
    return materialize(min_edges.select("basin", "exit.*"))


def _contract_graph(links: Stored, exits: Stored) -> tuple[Stored, Stored] | None:
    """Return each supernode's parent and the minimum edges between parents, or None if no edges."""
    if not links.rows:
        return None
    parents = find_component_roots(exits.select("basin", "other")).renamed(
        root="parent"
    )
    by_endpoints = relabel_edges(links.frame, parents).groupBy("a", "b")
    return parents, store_as_table(
        by_endpoints.agg(F.min("distance").alias("distance"))
    )


def _merge_components(
    pieces: DataFrame, n_pieces: int, min_points: int
) -> tuple[DataFrame, DataFrame]:
    """Merge each supernode's components into its core, up to its outgoing edge's ``distance``.

    Returns two DataFrames: each ``piece`` with its ``core`` and the cluster selected for it at this
    level, if any, as ``new_label``; and the cores as components for the next level.
    """
    is_large = F.col("size") >= min_points
    stability = F.expr(f"leaving - size * {_DENSITY_SQL}")
    scored = pieces.withColumn("stability", F.when(is_large, stability))
    merge_events = checkpoint(_build_merge_events(scored, n_pieces, min_points))
    spans = _spans(merge_events, n_pieces)

    last_span = F.max_by(
        F.struct("piece", "size", "leaving", "below", "distance"), "span"
    )
    # A cluster selected at a later span supersedes all of its descendants.
    selected = F.max(F.when(_is_cluster_selected(), F.struct("span", "piece")))
    cores = materialize(
        spans.groupBy("basin").agg(last_span.alias("last"), selected.alias("chosen"))
    )
    with_spans = scored.join(
        merge_events.select("basin", "reach", "span", "n_children"), ["basin", "reach"]
    )
    label = F.coalesce(
        F.when(F.col("span") <= F.col("chosen.span"), F.col("chosen.piece")),
        F.when((F.col("n_children") > 1) & _is_cluster_selected(), F.col("piece")),
    )
    assignments = lookup_join(with_spans, cores, "basin").select(
        "piece", "last.piece", label
    )
    merged_cores = cores.frame.select("basin", "last.*").toDF(*_COMPONENT_COLUMNS)
    return assignments.toDF("piece", "core", "new_label"), merged_cores


def _build_merge_events(pieces: DataFrame, n_pieces: int, min_points: int) -> DataFrame:
    """Return one row per ``reach`` at which a core grows, with its contribution to the cluster.

    The core remains the same cluster for one ``span``, which ends when a large component merges in.
    ``n_children`` counts the large components in the merge, including the core. ``gain`` is the
    amount that the incoming components add to ``below``.
    """
    is_large = F.col("stability").isNotNull()
    merges = pieces.groupBy("basin", "distance", "reach").agg(
        F.min("piece").alias("first"),
        F.sum("size").alias("added"),
        F.count_if(is_large).alias("n_large"),
        F.max(F.when(is_large, F.struct("size", "leaving", "below"))).alias("large"),
        F.sum(F.when(is_large, F.greatest("stability", "below"))).alias("best"),
    )
    with_totals = add_exclusive_running_totals(
        merges,
        "basin",
        "reach",
        n_pieces,
        core=Running(F.col("first"), F.min, F.least),
        core_size=Running(F.col("added")),
        core_span=Running(F.col("n_large")),
    )
    return with_totals.fillna(0, ["core_size", "core_span"]).selectExpr(
        "basin",
        "distance",
        "reach",
        "least(core, first) AS piece",
        "core_size + added AS size",
        "core_span + n_large AS span",
        f"{_DENSITY_SQL} AS density",
        f"core_size >= {min_points} AS core_is_large",
        "n_large + int(core_is_large) AS n_children",
        "CASE WHEN core_is_large AND n_large > 0 THEN core_span END AS ended_span",
        f"""CASE WHEN size < {min_points} THEN 0
            WHEN n_children != 1 THEN size * density
            WHEN core_is_large THEN added * density
            ELSE large.leaving + (size - large.size) * density END AS leaving""",
        "zeroifnull(if(n_children > 1, best, large.below)) AS gain",
    )


def _spans(merge_events: DataFrame, n_pieces: int) -> DataFrame:
    """Return a component row per cluster that a core forms. The last has no ``stability`` yet."""
    span_ends = merge_events.selectExpr(
        "basin", "ended_span AS span", "density AS birth"
    ).dropna()
    by_span = merge_events.unionByName(span_ends, allowMissingColumns=True).groupBy(
        "basin", "span"
    )
    spans = by_span.agg(
        F.min("piece").alias("piece"),
        *(F.max(name).alias(name) for name in ("size", "distance")),
        *(F.sum(name).alias(name) for name in ("leaving", "gain")),
        (F.sum("leaving") - F.max("size") * F.max("birth")).alias("stability"),
    )
    # The recurrence is below[i] = gain[i] + max(stability[i - 1], below[i - 1]). Unrolled, this is
    # the cumulative gain plus the largest excess, if any, of an earlier span's stability over its
    # own cumulative gain.
    with_gains = add_exclusive_running_totals(
        spans, "basin", "span", n_pieces, gains=Running(F.col("gain"))
    )
    with_gains = with_gains.withColumn("gains", F.zeroifnull("gains") + F.col("gain"))
    max_excess = Running(
        F.nanvl(F.col("stability") - F.col("gains"), F.lit(0.0)), F.max, F.greatest
    )
    with_excess = add_exclusive_running_totals(
        with_gains, "basin", "span", n_pieces, lead=max_excess
    )
    return with_excess.withColumn(
        "below", F.col("gains") + F.greatest("lead", F.lit(0.0))
    )


def _is_cluster_selected() -> Column:
    """Check whether a cluster is at least as stable as the best selection of its descendants.

    The tolerance absorbs floating-point differences caused by summation order.
    """
    return F.col("stability") >= F.col("below") * (1 - 1e-12)
