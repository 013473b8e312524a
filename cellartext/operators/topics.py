"""Latent Dirichlet allocation, fitted by maximum a posteriori EM (Asuncion et al., 2009).

Spark ML's estimator collects the full topic-term matrix on one machine, which does not scale to
bigrams. Here the model is a table of each word's expected count per topic. Each iteration infers
every document's optimal topic mixture under the previous table, allocates its word counts to topics
and aggregates them into the next table. Updates use adaptive overrelaxation (Salakhutdinov and
Roweis, 2003): the step size grows while the likelihood improves, and an overshoot is rolled back.

A small table is loaded in full by every task; a large one is joined. Documents too long for one
task are split into pieces and use the same Newton steps as other documents, aggregated over the
pieces. The result depends only on the initialization, not on the join strategy or partitioning.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.functions.text import tokens
from cellartext.operators import topic_steps as steps
from cellartext.operators.batches import (
    SparseRows,
    to_array_column,
    from_bytes,
    sum_arrays,
    to_bytes,
)
from cellartext.operators.count_blocks import (
    BLOCK_KEY,
    Block,
    CountBlocks,
    compute_document_sizes,
    read_blocks,
)
from cellartext.operators.joins import fits_broadcast, lookup_join
from cellartext.operators.storing import (
    Stored,
    ensure_materialized,
    make_task_loader,
    release_table,
    release_shuffles,
    materialize,
    store_as_table,
)
from cellartext.operators.topic_start import initialize_topic_counts

log = logging.getLogger(__name__)

SEED = 2020
# Convergence threshold for the relative change in log-likelihood between iterations.
TOLERANCE = 1e-4
MAX_PASSES = 500
# Approximate number of cells per block in each EM iteration.
BLOCK_CELLS = 2**16
# Step size multiplier after each improvement, and the maximum step size (1 is a plain EM step).
STRIDE_GROWTH, LONGEST_STRIDE = 1.8, 6.0


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model as two long-format tables. Topics are numbered from 1.

    ``beta`` has ``topic``, ``term`` and ``beta``, the term's probability in the topic. ``gamma``
    has ``document``, ``topic`` and ``gamma``, the topic's proportion in the document.
    """

    beta: DataFrame
    gamma: DataFrame


def fit_topics(
    counts: DataFrame | Stored, k: int, seed: int = SEED, start_cells: int = 2**16
) -> TopicModel:
    """Fit ``k`` topics to all documents and all words of a count table.

    Initialization fits documents in blocks of ``start_cells`` cells, regardless of table size.
    Like the seed, this value can affect which local optimum is reached.
    """
    stored = ensure_materialized(counts)
    sizes = compute_document_sizes(stored.frame)
    release_shuffles(stored)
    blocks = CountBlocks.of(stored, sizes, start_cells)
    release_shuffles(stored)
    partial_counts = initialize_topic_counts(
        blocks, k, sizes.metrics["typical_length"], seed
    )
    if start_cells != BLOCK_CELLS:
        blocks = CountBlocks.of(stored, sizes, BLOCK_CELLS)
    initial_counts = partial_counts.groupBy("word").agg(
        _sum_elementwise("counts", k).alias("counts")
    )
    topics = _fit_until_converged(
        blocks, store_as_table(initial_counts, counts=_sum_elementwise("counts", k))
    )
    return TopicModel(
        topics.beta(),
        _compute_gamma(_add_long_document_mixtures(blocks, topics)[0], topics),
    )


def group_betas_by_word(beta: DataFrame) -> Stored:
    """Collect a beta table into one array per word, the format :func:`score_texts` expects."""
    return _collect_topic_weights(
        beta.withColumnRenamed("term", "word"), "word", "beta"
    )


def compute_perplexities(counts: DataFrame, model: TopicModel) -> DataFrame:
    """Return one row with a count table's ``n_words`` and its ``perplexity`` under ``model``.

    The model must cover the same documents. ``baseline`` is the perplexity of a unigram model.
    """
    cells = lookup_join(counts, group_betas_by_word(model.beta), "word")
    cells = lookup_join(
        cells, _collect_topic_weights(model.gamma, "document", "gamma"), "document"
    )
    probability = F.expr(
        "aggregate(zip_with(betas, gammas, (b, g) -> b * g), 0D, (sum, p) -> sum + p)"
    )
    by_word = cells.groupBy("word").agg(
        F.sum("n").alias("total"), F.sum(F.col("n") * F.log(probability)).alias("fit")
    )
    return by_word.selectExpr(
        "sum(total) AS n_words",
        "sum(total) / exp(sum(total * ln(total)) / sum(total)) AS baseline",
        "exp(-sum(fit) / sum(total)) AS perplexity",
    )


def score_texts(texts: DataFrame, model: Stored, *document: str) -> DataFrame:
    """Infer the ``gammas`` of each new ``description``, holding the topics fixed.

    ``n_known`` counts the in-vocabulary words. If there are none, ``gammas`` is null.
    """

    @F.arrow_udf("array<double>")
    def infer_gammas(word_betas: pa.Array) -> pa.Array:
        row_indices = np.repeat(np.arange(len(word_betas)), word_betas.value_lengths())
        if not len(row_indices):
            return pa.nulls(len(word_betas), pa.list_(pa.float64()))
        cells = SparseRows(
            row_indices,
            np.arange(len(row_indices)),
            np.ones(len(row_indices)),
            len(word_betas),
        )
        betas = _to_matrix(word_betas.flatten(), len(word_betas.flatten()[0]))
        return to_array_column(steps.infer_mixtures(cells, betas).T)

    words = texts.select(
        *document, F.explode_outer(tokens("description")).alias("word")
    )
    by_text = lookup_join(words, model, "word").groupBy(*document)
    text_betas = by_text.agg(
        F.count("betas").alias("n_known"), F.collect_list("betas").alias("known")
    )
    return text_betas.withColumn(
        "gammas", F.when(F.col("n_known") > 0, infer_gammas("known"))
    ).drop("known")


def _collect_topic_weights(weights: DataFrame, key: str, name: str) -> Stored:
    sorted_weights = F.sort_array(F.collect_list(F.struct("topic", name)))
    return materialize(weights.groupBy(key).agg(sorted_weights[name].alias(f"{name}s")))


class _TopicState:
    """Topics defined by an array column of per-word counts in a stored table.

    The table must have a metric of the same name holding the column's element-wise sum.
    """

    def __init__(self, table: Stored, column: str = "counts") -> None:
        self._words = table.frame.select("word", F.col(column).alias("counts"))
        self._totals = np.array(table.metrics[column]) + table.rows * steps.TERM_PRIOR
        self.k = len(self._totals)
        self.is_small = fits_broadcast(table.bytes)
        if self.is_small:
            self._read = make_task_loader(table, "word", column)

    def beta(self) -> DataFrame:
        """Return the topic-term probabilities. See :class:`TopicModel` for the schema."""
        total = F.lit(self._totals.tolist())[F.col("pos")]
        return self._words.select("word", F.posexplode("counts")).select(
            (F.col("pos") + 1).alias("topic"),
            F.col("word").alias("term"),
            ((F.col("col") + steps.TERM_PRIOR) / total).alias("beta"),
        )

    def apply(
        self,
        blocks: DataFrame,
        func: Callable[[Block, np.ndarray, np.ndarray], dict],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its words' counts and betas; return the output columns."""
        totals = self._totals[:, None]

        def process_batch(
            batch: pa.RecordBatch, words: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            """Yield one block at a time, as a whole batch's output would be several times its size."""
            topic_counts = _to_matrix(words.columns[-1], len(totals))
            word_indices = np.asarray(
                pc.index_in(batch["words"].flatten(), words["word"])
            )
            end_offsets = np.cumsum(batch["words"].value_lengths())
            for block, block_indices in zip(
                read_blocks(batch), np.split(word_indices, end_offsets)
            ):
                counts = topic_counts.take(block_indices, axis=1)
                yield pa.record_batch(
                    func(block, counts, (counts + steps.TERM_PRIOR) / totals)
                )

        if self.is_small:
            load_words = self._read
            return blocks.mapInArrow(
                lambda batches: chain.from_iterable(
                    map(process_batch, batches, repeat(load_words()))
                ),
                schema,
            )

        # Each word appears at most once per block, so even frequent words do not skew the join.
        block_words = blocks.select(*BLOCK_KEY, F.explode("words")).toDF(
            "of_node", "of_piece", "word"
        )
        counts_by_block = block_words.join(self._words, "word").groupBy(
            "of_node", "of_piece"
        )
        cogrouped = blocks.groupBy(*BLOCK_KEY).cogroup(counts_by_block)
        return cogrouped.applyInArrow(
            lambda block, words: pa.Table.from_batches(
                process_batch(*block.to_batches(), words)
            ),
            schema,
        )


def _fit_until_converged(blocks: CountBlocks, start: Stored) -> _TopicState:
    topics = _TopicState(start)
    mixtures = None
    best_table = start
    best_likelihood = -np.inf
    # The initial values are on a different scale from the counts, so start with a plain EM step.
    last_step_size = step_size = 1.0
    for _ in range(MAX_PASSES):
        block_rows, mixtures = _add_long_document_mixtures(blocks, topics, mixtures)
        table = _update_topic_counts(block_rows, topics, step_size)
        likelihood = table.metrics["likelihood"]
        log.debug(
            "Topic pass: log-likelihood %.1f after a stride of %.1f",
            likelihood,
            last_step_size,
        )
        within_tolerance = abs(likelihood - best_likelihood) <= TOLERANCE * abs(
            likelihood
        )
        # A large step can overshoot the maximum to a similar likelihood without having converged.
        if within_tolerance and last_step_size < 2:
            release_table(best_table)
            return _TopicState(table)
        if (within_tolerance or likelihood < best_likelihood) and last_step_size > 1:
            release_table(table)
            topics = _TopicState(best_table)
            last_step_size = 1.0
        else:
            release_table(best_table)
            topics = _TopicState(table, "beyond")
            last_step_size = step_size
            best_table, best_likelihood = table, likelihood
        step_size = min(last_step_size * STRIDE_GROWTH, LONGEST_STRIDE)
    raise ArithmeticError(f"The topics have not settled after {MAX_PASSES} passes.")


def _update_topic_counts(
    blocks: DataFrame, topics: _TopicState, step_size: float
) -> Stored:
    """Compute each word's expected ``counts``, and extrapolate by ``step_size`` into ``beyond``."""

    def compute_expected_counts(
        block: Block, counts: np.ndarray, betas: np.ndarray
    ) -> dict:
        cells = block.cells
        mixtures = _infer_block_mixtures(block, betas)
        joint = mixtures.take(cells.row, axis=1) * betas.take(cells.column, axis=1)
        probabilities = joint.sum(axis=0)
        return {
            "word": block.listed("words"),
            "counts": to_array_column(
                steps.term_counts(cells, joint * (cells.value / probabilities)).T
            ),
            "before": to_array_column(counts.T),
            "fit": cells.column_sums(cells.value * np.log(probabilities), 0),
        }

    def extrapolate(topic: int) -> Column:
        """Extrapolate a count with a lower bound, as it could not recover from reaching 0."""
        updated = F.sum(F.col("counts")[topic])
        previous = F.max(F.col("before")[topic])
        return F.greatest(
            previous + step_size * (updated - previous), updated / step_size
        )

    k = topics.k
    schema = "word string, counts array<double>, before array<double>, fit double"
    by_word = topics.apply(blocks, compute_expected_counts, schema).groupBy("word")
    aggregated = by_word.agg(
        _sum_elementwise("counts", k).alias("counts"),
        F.array(*map(extrapolate, range(k))).alias("beyond"),
        F.sum("fit").alias("fit"),
    )
    totals = {column: _sum_elementwise(column, k) for column in ("counts", "beyond")}
    return store_as_table(aggregated, likelihood=F.zeroifnull(F.sum("fit")), **totals)


def _add_long_document_mixtures(
    blocks: CountBlocks, topics: _TopicState, mixtures: Stored | None = None
) -> tuple[DataFrame, Stored | None]:
    """Join each long document's optimal ``mixture`` onto its pieces.

    Returns the blocks and the mixtures keyed by ``node``. The solver is warm-started from
    ``mixtures``, so it needs few steps once the topics change little.
    """
    if not blocks.has_pieces:
        return blocks.rows, None

    def compute_curvature(block: Block, _: np.ndarray, betas: np.ndarray) -> dict:
        (matrix,) = steps.compute_curvature_matrices(
            block.cells, _infer_block_mixtures(block, betas), betas
        )
        return {"node": block.row["node"], "curvature": [to_bytes(matrix)]}

    @F.arrow_udf("mixture array<double>, has_settled boolean")
    def update_mixture(
        mixture: pa.Array, matrices: pa.Array, step: pa.Array
    ) -> pa.Array:
        previous = _to_matrix(mixture, len(mixture[0]))
        updated = steps.take_newton_step(
            previous, np.array([*map(from_bytes, matrices)]), step[0].as_py()
        )
        fields = to_array_column(updated.T), steps.has_converged(previous, updated)
        return pa.StructArray.from_arrays(fields, ["mixture", "has_settled"])

    pieces = blocks.rows.where("piece > 0")
    uniform = F.lit([1 / topics.k] * topics.k)
    mixtures = mixtures or materialize(
        pieces.where("piece = 1").select("node", uniform.alias("mixture"))
    )
    for step in range(steps.MAX_MIXTURE_STEPS):
        joined_pieces = lookup_join(pieces, mixtures, "node")
        piece_curvatures = topics.apply(
            joined_pieces, compute_curvature, "node bigint, curvature binary"
        )
        curvatures = sum_arrays(piece_curvatures, ["node"], "curvature").join(
            mixtures.frame, "node"
        )
        updates = curvatures.withColumn(
            "next", update_mixture("mixture", "curvature", F.lit(step))
        )
        mixtures = store_as_table(
            updates.select("node", "next.*"), done=F.bool_and("has_settled")
        )
        if mixtures.metrics["done"]:
            break
    joined_pieces = lookup_join(pieces, mixtures, "node")
    return (
        joined_pieces.unionByName(
            blocks.rows.where("piece = 0"), allowMissingColumns=True
        ),
        mixtures,
    )


def _infer_block_mixtures(block: Block, betas: np.ndarray) -> np.ndarray:
    if block.is_piece:
        return _to_matrix(block.row["mixture"], len(betas))
    return steps.infer_mixtures(block.cells, betas)


def _compute_gamma(blocks: DataFrame, topics: _TopicState) -> DataFrame:
    def infer_document_mixtures(block: Block, _: np.ndarray, betas: np.ndarray) -> dict:
        mixtures = to_array_column(_infer_block_mixtures(block, betas).T)
        return {"document": block.listed("documents"), "mixture": mixtures}

    document_type = blocks.schema["documents"].dataType.elementType.simpleString()
    schema = f"document {document_type}, mixture array<double>"
    mixtures = topics.apply(blocks.where("piece <= 1"), infer_document_mixtures, schema)
    exploded = mixtures.select(
        "document", F.posexplode("mixture").alias("topic", "gamma")
    )
    return exploded.withColumn("topic", F.col("topic") + 1)


def _sum_elementwise(column: str, k: int) -> Column:
    return F.expr(
        f"array({', '.join(f'zeroifnull(sum({column}[{i}]))' for i in range(k))})"
    )


def _to_matrix(arrays: pa.Array | pa.ChunkedArray, k: int) -> np.ndarray:
    return np.ascontiguousarray(np.asarray(pc.list_flatten(arrays)).reshape(-1, k).T)
