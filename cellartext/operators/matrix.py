"""Document-term matrices over an indexed vocabulary.

Count tables have the columns ``document``, ``word`` and ``n``, with one row per document and word.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.operators.joins import lookup_join, repartition_by_size
from cellartext.operators.numbering import number_rows
from cellartext.operators.storing import Stored, ensure_materialized

_CELLS_PER_CORE = 100_000
# Approximate number of cells that each task aggregates into vectors.
GATHERED_CELLS = 2**20


@dataclass(frozen=True)
class TermMatrix:
    """A sparse document-term matrix in long (coordinate) format.

    Attributes:
        cells: ``document``, ``term`` and ``value``. Rows with a null ``term`` and ``value``
            represent pruned words, so a document with an all-zero vector is still present.
        vocabulary: each ``word`` and its 0-based ``term`` index, by descending document frequency.
        n_cells: an upper bound on the row count of ``cells``.
        ready_vectors: the result of :meth:`vectors`, if available without aggregating the cells.
    """

    cells: DataFrame
    vocabulary: Stored
    n_cells: int
    ready_vectors: DataFrame | None = None

    @classmethod
    def of_vectors(
        cls, vectors: DataFrame, vocabulary: Stored, n_cells: int
    ) -> "TermMatrix":
        """Build a matrix from a DataFrame with the schema returned by :meth:`vectors`."""
        cells = vectors.select(
            "document", F.inline_outer(F.arrays_zip("indices", "values"))
        )
        return cls(
            cells.toDF("document", "term", "value"), vocabulary, n_cells, vectors
        )

    @property
    def n_terms(self) -> int:
        """The size of the vocabulary."""
        return self.vocabulary.rows

    def vectors(self) -> DataFrame:
        """Return one row of ``indices`` and ``values`` per document. Meant for short documents."""
        if self.ready_vectors is not None:
            return self.ready_vectors
        cells = repartition_by_size(
            self.cells, self.n_cells // GATHERED_CELLS + 1, "document"
        )
        return collect_sparse_vectors(cells, ["document"], F.col("term"))

    def unit_length(self) -> "TermMatrix":
        """L2-normalize each vector, leaving zero vectors unchanged. Meant for short documents."""
        norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x**2))
        divisors = F.array_repeat(
            F.coalesce(F.nullifzero(norm), F.lit(1.0)), F.size("values")
        )
        normalized = F.zip_with(
            "values", divisors, lambda value, divisor: value / divisor
        )
        vectors = self.vectors().withColumn("values", normalized)
        return TermMatrix.of_vectors(vectors, self.vocabulary, self.n_cells)

    def spread(self, vectors: DataFrame) -> DataFrame:
        """Repartition small inputs across all cores, as Spark would use one or two partitions."""
        n_cores = vectors.sparkSession.sparkContext.defaultParallelism
        is_small = self.n_cells < n_cores * _CELLS_PER_CORE
        return vectors.repartition(n_cores, "document") if is_small else vectors


def collect_sparse_vectors(
    cells: DataFrame, keys: list[str], index: Column
) -> DataFrame:
    """Collect each key's cells into parallel arrays sorted by ``index``, skipping null indices."""
    cell = F.when(
        index.isNotNull(), F.struct(index.cast("int").alias("index"), "value")
    )
    collected_df = cells.groupBy(*keys).agg(
        F.sort_array(F.collect_list(cell)).alias("_cells")
    )
    array_cols = {"indices": F.col("_cells.index"), "values": F.col("_cells.value")}
    return collected_df.withColumns(array_cols).drop("_cells")


def compute_document_frequencies(counts: DataFrame) -> DataFrame:
    """Return each word's document frequency ``n_documents`` and total count ``n``."""
    return counts.groupBy("word").agg(
        F.count("*").alias("n_documents"), F.sum("n").alias("n")
    )


def build_count_matrix(counts: DataFrame | Stored) -> TermMatrix:
    """Build a matrix of raw term counts over the full vocabulary."""
    materialized = ensure_materialized(counts)
    doc_freq_df = compute_document_frequencies(materialized.frame).drop("n")
    vocabulary = number_rows(
        doc_freq_df, [F.desc("n_documents"), "word"], "term"
    ).select("word", "term")
    cells = lookup_join(materialized.frame, vocabulary, "word")
    return TermMatrix(
        cells.select("document", "term", F.col("n").alias("value")),
        vocabulary,
        materialized.rows,
    )
