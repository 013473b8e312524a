"""Select the best root-to-leaf paths of reply trees using pointer jumping (iterated self-joins).

Each self-join doubles the distance from a message to its ancestor pointer, so a tree of depth d
takes about log2(d) joins, on ids and scores only. Leaves are then ranked by path score, and the
same jump tables expand the selected leaves into their ancestors. Message texts are attached last,
in a single shuffle by conversation that formatting reuses.

A tree never has to fit in a single task. Messages with very many replies only cause skew in joins
that adaptive query execution can split. Large trees are pruned to their best leaves, and their
texts to those on the selected paths, before being shuffled to one partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellartext.llm.columns import digest, null_to_empty, record
from cellartext.operators.numbering import number_rows
from cellartext.operators.storing import checkpoint, materialize, store_as_table

# Approximate shuffle size of a message row, excluding its text.
_ROW_BYTES = 128


def select_best_paths(messages: DataFrame, n_branches: int = 1) -> DataFrame:
    """Return the messages on the ``n_branches`` best root-to-leaf paths of each conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``.
    Paths are ranked by mean score; ties go to the longer path, then to the lower leaf id. The
    result has ``conv_id``, ``branch`` (1-based), ``branch_score``, ``position`` (0-based), ``role``
    and ``text``.

    A message whose parent is null or missing from its conversation is a root. Null and NaN scores
    count as 0, and rows with a null ``conv_id`` form one conversation. Rows with the same ids are
    deduplicated, keeping the highest score. Messages in or below a reply cycle are excluded. Extra
    columns are ignored regardless of name. Empty input produces empty output.
    """
    links = messages.select(
        "conv_id", "message_id", "parent_id", "score", _content_key()
    )
    return _join_texts(_select_path_links(links, n_branches), messages)


def turns_to_paths(turns: DataFrame) -> DataFrame:
    """Convert linear ``(conv_id, turn, role, text)`` rows to the :func:`select_best_paths` output.

    All rows are kept, including duplicates. Gaps in ``turn`` are ignored, null turns sort last, and
    rows with the same turn are ordered by role and a digest of the text.
    """
    turn_keys = checkpoint(turns.select("conv_id", "turn", "role", _content_key()))
    sort_cols = [
        "conv_id",
        F.asc_nulls_last("turn"),
        F.asc_nulls_last("role"),
        "content",
    ]
    numbered = number_rows(turn_keys, sort_cols, "message_id").frame
    # The parent id of a conversation's first message is outside that conversation, so it is a root.
    links = numbered.withColumns(
        {"parent_id": F.col("message_id") - 1, "score": F.lit(0.0)}
    )
    return _join_texts(_select_path_links(links, n_branches=1), turns)


def _content_key() -> Column:
    """Return a digest of role and text, used as a surrogate key until paths are selected."""
    return digest(F.to_json(F.struct("role", "text"))).alias("content")


def _join_texts(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """Replace each ``content`` key with its ``role`` and ``text``, partitioned by conversation.

    Uses a window instead of a join to preserve the partitioning that formatting needs.
    """
    paths = checkpoint(paths)
    texts = messages.select(
        "conv_id", _content_key(), F.struct("role", "text").alias("message")
    )
    combined = paths.unionByName(
        _prune_large_trees(texts, paths), allowMissingColumns=True
    )
    content_window = Window.partitionBy("conv_id", "content").orderBy(
        F.asc_nulls_first("branch")
    )
    message = F.first("message").over(
        content_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = combined.repartition("conv_id").withColumn("message", message)
    return filled.where("branch IS NOT NULL").select(
        *paths.drop("content").columns, "message.*"
    )


def _prune_large_trees(texts: DataFrame, paths: DataFrame) -> DataFrame:
    """Keep only the selected messages of trees larger than the average shuffle partition.

    Only the id hashes of these trees are broadcast, and there are fewer of them than partitions.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tree_hash = F.xxhash64("conv_id").alias("tree")
    n_bytes = F.sum(F.octet_length(null_to_empty("message.text")) + _ROW_BYTES).alias(
        "n_bytes"
    )
    sizes = materialize(
        texts.groupBy(tree_hash).agg(n_bytes),
        total=F.sum("n_bytes"),
        most=F.max("n_bytes"),
    )
    if not sizes.rows or sizes.metrics["most"] * n_partitions <= sizes.metrics["total"]:
        return texts
    large_trees = F.broadcast(
        sizes.frame.where(F.col("n_bytes") > sizes.metrics["total"] // n_partitions)
    )
    join_key = F.struct("conv_id", "content").alias("key")
    keyed = texts.select("*", tree_hash, join_key)
    deduplicated = keyed.join(large_trees, "tree", "semi").dropDuplicates(["key"])
    selected = deduplicated.join(paths.select(join_key).distinct(), "key", "semi")
    return (
        keyed.join(large_trees, "tree", "anti")
        .unionByName(selected)
        .select(*texts.columns)
    )


def _select_path_links(links: DataFrame, n_branches: int) -> DataFrame:
    score = F.nanvl(F.zeroifnull(F.col("score").cast("double")), F.lit(0.0)).alias(
        "score"
    )
    parent_id = (
        F.col("parent_id").cast(links.schema["message_id"].dataType).alias("parent_id")
    )
    by_node = links.groupBy(_node_key("conv_id", "message_id").alias("node"))
    deduplicated = by_node.agg(
        F.max(F.struct(score, parent_id, "content")).alias("message")
    )
    nodes = store_as_table(deduplicated.select("node", "message.*")).frame
    parent = F.when(
        F.isnotnull("parent_id"), _node_key("node.conv_id", "parent_id")
    ).alias("above")
    parent_pointers = nodes.select(
        "node", parent, F.lit(1).cast("long").alias("length"), "score"
    )
    root_paths, jump_tables = _compute_ancestors(parent_pointers)

    parents = parent_pointers.select(F.col("above").alias("node")).distinct()
    mean_score = (F.col("score") / F.col("length")).alias("branch_score")
    leaves = root_paths.join(parents, "node", "anti").select(
        "node", "length", mean_score
    )
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        F.desc("branch_score"), F.desc("length"), "node.id"
    )
    ranked = leaves.withColumn("branch", F.row_number().over(rank_window))
    path_nodes = ranked.where(F.col("branch") <= n_branches).select(
        "node", "branch", "branch_score", (F.col("length") - 1).alias("position")
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        path_nodes = store_as_table(path_nodes).frame
        position = F.col("position") - 2**level
        shifted = path_nodes.where(position >= 0).withColumn("position", position)
        ancestors = (
            shifted.join(jump_table, "node")
            .drop("node")
            .withColumnRenamed("above", "node")
        )
        path_nodes = path_nodes.unionByName(ancestors)
    return path_nodes.join(nodes, "node").select(
        "node.conv_id", "branch", "branch_score", "position", "content"
    )


def _node_key(conv_id_col: str, message_id_col: str) -> Column:
    """Build a message's join key. Wrapping the ids in a struct makes the join null-safe."""
    return record(conv_id=F.col(conv_id_col), id=F.col(message_id_col))


def _compute_ancestors(pointers: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's root path ``length`` and ``score``, and its 1st, 2nd, 4th ... ancestors.

    Each row aggregates ``length`` messages from its node upwards; ``above`` is the next ancestor.
    """
    jump_tables, n_unresolved = [], None
    while True:
        stored = store_as_table(pointers, n_open=F.count("above"))
        resolved, unresolved = map(
            stored.frame.where, ("above IS NULL", "above IS NOT NULL")
        )
        # Each iteration resolves at least one node as long as any unresolved node can reach a root.
        if stored.metrics["n_open"] in (0, n_unresolved):
            return resolved, jump_tables
        n_unresolved = stored.metrics["n_open"]
        jump_tables.append(unresolved.select("node", "above"))
        ancestor_pointers = stored.frame.select(
            F.col("node").alias("above"),
            F.struct("above", "length", "score").alias("upper"),
        )
        pointers = resolved.union(
            unresolved.join(ancestor_pointers, "above", "left").select(
                "node",
                "upper.above",
                F.col("length") + F.zeroifnull("upper.length"),
                F.col("score") + F.zeroifnull("upper.score"),
            )
        )
