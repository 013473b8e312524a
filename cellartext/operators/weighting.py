"""Tf-idf weights, pruned by minimum document frequency.

``tf`` is a word's relative frequency in its document before pruning. ``idf`` is
log2(documents / df) without smoothing, which differs from Spark ML's estimator.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellartext.operators.joins import lookup_join
from cellartext.operators.matrix import TermMatrix
from cellartext.operators.numbering import number_rows
from cellartext.operators.ragged import to_list_array, get_parent_indices
from cellartext.operators.storing import (
    Stored,
    checkpoint,
    ensure_materialized,
    materialize,
)
from cellartext.operators.words import count_bag_words

# Keep only words that occur in more than one in this many documents (sparsity 0.999).
MIN_DOC_FREQ_ONE_IN = 1000
# Maximum size of a vocabulary broadcast to the vectorising tasks. Larger ones are joined.
VECTORISER_BYTES = 4 * 2**20


@dataclass(frozen=True)
class TermFrequencies:
    """A table of ``counts``, and its ``cells`` with ``tf`` added. Documents may be of any size."""

    cells: DataFrame
    counts: Stored
    n_documents: int

    @property
    def n_cells(self) -> int:
        """The number of rows in ``cells``."""
        return self.counts.rows

    @classmethod
    def of(cls, counts: DataFrame | Stored) -> "TermFrequencies":
        """Compute ``tf`` by aggregating document totals and joining them back.

        A window would force all rows of a document into a single task.
        """
        stored = ensure_materialized(counts)
        totals = materialize(
            stored.frame.groupBy("document").agg(F.sum("n").alias("total"))
        )
        joined = lookup_join(stored.frame, totals, "document")
        cells = joined.withColumn("tf", F.col("n") / F.col("total")).drop("total")
        return cls(cells, stored, totals.rows)

    @classmethod
    def of_short_documents(cls, counts: DataFrame) -> "TermFrequencies":
        """Compute ``tf`` with a window, which needs no shuffle if partitioned by document."""
        document_window = Window.partitionBy("document")
        columns = {
            "tf": F.col("n") / F.sum("n").over(document_window),
            "is_first": F.col("word") == F.min("word").over(document_window),
        }
        stored = materialize(
            counts.withColumns(columns), n_documents=F.count_if("is_first")
        )
        return cls(stored.frame.drop("is_first"), stored, stored.metrics["n_documents"])

    def tf_idf(self) -> DataFrame:
        """Return the cells that remain after pruning, with ``df``, ``idf`` and ``weight``."""
        vocabulary = materialize(
            _prune_and_add_idf(self.counts.frame, self.n_documents)
        )
        joined = lookup_join(self.cells, vocabulary, "word", "inner")
        return joined.withColumn("weight", F.col("tf") * F.col("idf"))

    def tf_idf_matrix(self) -> TermMatrix:
        """Return the :meth:`tf_idf` weights as a matrix whose vocabulary has ``df`` and ``idf``.

        Every model reads the cells several times, so they are joined once and checkpointed.
        """
        vocabulary = _build_vocabulary(self.counts.frame, self.n_documents)
        weight = (F.col("tf") * F.col("idf")).alias("value")
        cells = lookup_join(self.cells, vocabulary, "word").select(
            "document", "term", weight
        )
        return TermMatrix(checkpoint(cells), vocabulary, self.n_cells)


def compute_tfidf_from_counts(counts: DataFrame | Stored) -> TermMatrix:
    """Compute the tf-idf matrix of a count table whose documents aggregate texts, e.g. by variety."""
    return TermFrequencies.of(counts).tf_idf_matrix()


def compute_tfidf_from_bags(bags: DataFrame | Stored) -> TermMatrix:
    """Compute the tf-idf matrix of individual texts, each a ``document`` with a ``words`` array.

    Pruning caps the vocabulary at ``MIN_DOC_FREQ_ONE_IN`` times the mean text length, regardless
    of the number of texts. It can therefore usually be broadcast to vectorise without a shuffle.
    """
    stored = ensure_materialized(bags)
    document_words = stored.frame.select(
        F.explode(F.array_distinct("words")).alias("word")
    )
    vocabulary = _build_vocabulary(document_words, stored.rows)
    if not 0 < vocabulary.bytes <= VECTORISER_BYTES:
        return compute_tfidf_from_counts(count_bag_words(stored.frame))

    vectors = _vectorise_bags(stored.frame, vocabulary.frame.toArrow().sort_by("term"))
    return TermMatrix.of_vectors(vectors, vocabulary, n_cells=stored.bytes // 8)


def _vectorise_bags(bags: DataFrame, vocabulary: pa.Table) -> DataFrame:
    """Convert bags in batches to sparse vectors of sorted ``indices`` and tf-idf ``values``."""
    vocabulary_bc = bags.sparkSession.sparkContext.broadcast(
        vocabulary.select(["word", "idf"])
    )

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary_bc.value["word"]
        idf = vocabulary_bc.value["idf"].to_numpy()
        for batch in batches:
            lengths = np.asarray(batch["words"].value_lengths())
            term_indices = np.asarray(
                pc.index_in(batch["words"].flatten(), words).fill_null(-1)
            )
            keys = (get_parent_indices(lengths) * len(idf) + term_indices)[
                term_indices >= 0
            ]
            unique_keys, counts = np.unique(keys, return_counts=True)
            row, term = np.divmod(unique_keys, len(idf))
            sizes = np.bincount(row, minlength=len(batch))
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "indices": to_list_array(term.astype(np.int32), sizes),
                    "values": to_list_array(counts * idf[term] / lengths[row], sizes),
                }
            )

    document_type = bags.schema["document"].dataType.simpleString()
    schema = f"document {document_type}, indices array<int>, values array<double>"
    return bags.select("document", "words").mapInArrow(vectorise, schema)


def _prune_and_add_idf(cells: DataFrame, n_documents: int) -> DataFrame:
    doc_freqs = cells.groupBy("word").agg(F.count("*").alias("df"))
    frequent_words = doc_freqs.where(F.col("df") * MIN_DOC_FREQ_ONE_IN > n_documents)
    return frequent_words.withColumn("idf", F.log2(n_documents / F.col("df")))


def _build_vocabulary(cells: DataFrame, n_documents: int) -> Stored:
    return number_rows(
        _prune_and_add_idf(cells, n_documents), [F.desc("df"), "word"], "term"
    )
