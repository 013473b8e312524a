"""Dimensionality reduction for documents: classical MDS and PCA."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.operators import batches
from cellartext.operators.batches import (
    SparseRows,
    to_array_column,
    from_bytes,
    to_bytes,
)
from cellartext.operators.distances import DistanceMatrix, read_tiles
from cellartext.operators.eigen import SEED, LocalSpace, extended, leading_eigenpairs
from cellartext.operators.joins import fits_broadcast, lookup_join
from cellartext.operators.matrix import TermMatrix
from cellartext.operators.storing import Stored, checkpoint, materialize, store_as_table

AXES = ("x", "y", "z", "w")
_SCALING_WIDTH, _SCALING_TOLERANCE = 64, 1e-6
_COMPONENT_WIDTH, _COMPONENT_TOLERANCE = 24, 1e-2
_TERMS_PER_BLOCK = 4096


def compute_classical_mds(distances: DistanceMatrix, n_axes: int = 2) -> DataFrame:
    """Compute coordinates ``x``, ``y``, ... that best preserve pairwise document distances.

    The coordinates are the leading eigenvectors of the double-centred squared distance matrix,
    which is never materialized. An axis without a positive eigenvalue is all zeros.
    """
    if distances.size < 2:
        origin_df = distances.documents.frame.withColumn("place", F.lit([0.0] * n_axes))
        return _to_axis_columns(origin_df, n_axes)

    def multiply_squared_distances(directions: DataFrame, _: int) -> DataFrame:
        tiles = distances.tiles_with(materialize(directions), "part")
        products_df = tiles.mapInArrow(
            _multiply_tiles_by_parts, "block bigint, part binary"
        )
        return batches.sum_arrays(products_df, ["block"], "part")

    shape = distances.size, distances.block_size, _SCALING_WIDTH
    subspace = _BlockSubspace(
        distances.tiles.sparkSession, *shape, multiply_squared_distances, centred=True
    )
    weights = _scale_eigenvectors(
        *leading_eigenpairs(subspace, n_axes, _SCALING_TOLERANCE)
    )
    coords_df = _blocks_to_rows(subspace.combined(weights)).toDF("index", "place")
    return _to_axis_columns(distances.for_every_document(coords_df), n_axes)


def compute_pca(matrix: TermMatrix, n_axes: int = 2) -> DataFrame:
    """Centre the unit vectors of short documents and project them onto the principal components.

    The cost is linear in the number of documents. The components span the whole vocabulary, so
    they are broadcast if they are small enough and joined to the documents otherwise.
    """
    vectors = materialize(matrix.spread(matrix.vectors()))
    if not matrix.n_terms:
        coords_df = vectors.frame.withColumn("place", F.lit([0.0] * n_axes))
    elif fits_broadcast(8 * _COMPONENT_WIDTH * matrix.n_terms):
        coords_df = _project_with_broadcasts(vectors, matrix.n_terms, n_axes)
    else:
        coords_df = _project_with_joins(vectors, matrix.n_terms, n_axes)
    return _to_axis_columns(coords_df, n_axes)


def _project_with_broadcasts(vectors: Stored, n_terms: int, n_axes: int) -> DataFrame:
    def sum_columns(batch: pa.RecordBatch) -> np.ndarray:
        cells = SparseRows.of(batch["indices"], batch["values"]).unit_length()
        return cells.column_sums(cells.value, n_terms)

    def multiply_scatter(batch: pa.RecordBatch, directions: np.ndarray) -> np.ndarray:
        cells = SparseRows.of(batch["indices"], batch["values"]).unit_length()
        weighted = (
            scores[cells.row] * cells.value for scores in cells.times(directions.T).T
        )
        return np.column_stack(
            [cells.column_sums(values, n_terms) for values in weighted]
        )

    def multiply_covariance(directions: np.ndarray) -> np.ndarray:
        scatter = batches.sum_with_model(vectors.frame, directions, multiply_scatter)
        return scatter / vectors.rows - np.outer(mean, mean @ directions)

    mean = batches.reduce_batches(vectors.frame, sum_columns) / vectors.rows
    subspace = LocalSpace(multiply_covariance, n_terms, _COMPONENT_WIDTH)
    _, weights = leading_eigenpairs(subspace, n_axes, _COMPONENT_TOLERANCE)
    components = subspace.columns @ weights
    broadcast_model = vectors.frame.sparkSession.sparkContext.broadcast(
        (components, mean @ components)
    )

    @F.arrow_udf("array<double>")
    def project(indices: pa.Array, values: pa.Array) -> pa.Array:
        directions, projected_mean = broadcast_model.value
        scores = SparseRows.of(indices, values).unit_length().times(directions.T)
        return to_array_column(scores - projected_mean)

    return vectors.frame.withColumn("place", project("indices", "values"))


def _project_with_joins(vectors: Stored, n_terms: int, n_axes: int) -> DataFrame:
    spark = vectors.frame.sparkSession
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x * x))
    entries = F.inline_outer(F.arrays_zip("indices", "values")).alias("term", "value")
    exploded_df = vectors.frame.withColumn("length", norm).select(
        "document", "length", entries
    )
    cells = checkpoint(
        exploded_df.withColumn("value", F.try_divide("value", "length")).drop("length")
    )

    def compute_weighted_sums(
        df: DataFrame, join_key: str, group_key: str, width: int
    ) -> DataFrame:
        products = (
            F.zeroifnull(F.sum(F.col("value") * F.col("row")[i])) for i in range(width)
        )
        joined_df = lookup_join(
            cells, store_as_table(df.toDF(join_key, "row")), join_key
        )
        return joined_df.groupBy(group_key).agg(F.array(*products).alias("row"))

    def compute_scores(directions: DataFrame, width: int) -> DataFrame:
        mean = F.array(*(F.avg(F.col("row")[i]) for i in range(width)))
        raw_scores = materialize(
            compute_weighted_sums(
                _blocks_to_rows(directions), "term", "document", width
            ),
            mean=mean,
        )
        centred = F.zip_with(
            "row", F.lit(raw_scores.metrics["mean"]), lambda score, avg: score - avg
        )
        return raw_scores.frame.select("document", centred.alias("place"))

    def multiply_scatter(directions: DataFrame, width: int) -> DataFrame:
        term_sums_df = compute_weighted_sums(
            compute_scores(directions, width), "document", "term", width
        )
        all_terms_df = (
            spark.range(n_terms).toDF("term").join(term_sums_df, "term", "left")
        )
        row = F.struct("term", F.coalesce("row", F.lit([0.0] * width)).alias("row"))
        by_block = all_terms_df.groupBy(
            (F.col("term") - F.col("term") % _TERMS_PER_BLOCK).alias("block")
        )
        return _pack_blocks(
            by_block.agg(F.sort_array(F.collect_list(row))["row"].alias("rows"))
        )

    shape = n_terms, _TERMS_PER_BLOCK, _COMPONENT_WIDTH
    subspace = _BlockSubspace(spark, *shape, multiply_scatter, centred=False)
    _, weights = leading_eigenpairs(subspace, n_axes, _COMPONENT_TOLERANCE)
    return compute_scores(subspace.combined(weights), n_axes)


class _BlockSubspace:
    """An eigensolver search subspace, stored as a table with one row per block of matrix rows.

    If ``centred`` is set, the columns are mean-centred when used. ``multiply`` takes a DataFrame of
    direction vectors (``block``, ``part``) and the number of vectors. It returns the product of the
    matrix and those vectors, with the same schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        size: int,
        block_size: int,
        width: int,
        multiply: Callable[[DataFrame, int], DataFrame],
        centred: bool,
    ) -> None:
        self.width = width
        self._size = size
        self._multiply = multiply
        self._centred = centred

        @F.arrow_udf("binary")
        def generate_random_columns(block_starts: pa.Array) -> pa.Array:
            def generate_block(start: int) -> bytes:
                shape = min(block_size, size - start), 2 * width
                return to_bytes(np.random.default_rng([SEED, start]).normal(size=shape))

            return pa.array(map(generate_block, block_starts.to_pylist()), pa.binary())

        n_partitions = min(
            size // block_size + 1, spark.sparkContext.defaultParallelism
        )
        block_starts_df = spark.range(0, size, block_size, n_partitions).toDF("block")
        self._become(
            block_starts_df.withColumn("columns", generate_random_columns("block"))
        )

    def inner_products(self) -> np.ndarray:
        return self._gram

    def combined(self, weights: np.ndarray) -> DataFrame:
        """Multiply the subspace columns by ``weights``, returning one ``part`` per ``block``."""
        means = self._means
        part = batches.make_array_udf(lambda columns: (columns - means) @ weights)(
            "columns"
        )
        return self._blocks.select("block", part.alias("part"))

    def extend(self, keep: np.ndarray, new: np.ndarray) -> None:
        product_df = self._multiply(self.combined(new), new.shape[1])
        updated_columns = batches.make_array_udf(partial(extended, keep=keep, new=new))(
            "columns", "part"
        )
        self._become(
            self._blocks.join(product_df, "block").select(
                "block", updated_columns.alias("columns")
            )
        )

    def _become(self, blocks_df: DataFrame) -> None:
        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            columns = np.vstack([from_bytes(block) for block in batch["columns"]])
            return np.vstack([columns.sum(axis=0), columns.T @ columns])

        self._blocks = store_as_table(blocks_df).frame
        sums = batches.reduce_batches(self._blocks, compute_moments)
        self._means = sums[0] / self._size if self._centred else np.zeros_like(sums[0])
        self._gram = sums[1:] - np.outer(sums[0], self._means)


def _blocks_to_rows(blocks_df: DataFrame) -> DataFrame:
    """Explode a block matrix into one (row index, values array) record per matrix row."""

    @F.arrow_udf("array<array<double>>")
    def unpack(blocks: pa.Array) -> pa.Array:
        return pa.array([from_bytes(block).tolist() for block in blocks])

    exploded_df = blocks_df.select("block", F.posexplode_outer(unpack("part")))
    return exploded_df.select(F.col("block") + F.col("pos"), "col")


def _pack_blocks(blocks_df: DataFrame) -> DataFrame:
    """Serialize the ``rows`` array of each ``block`` into a single binary ``part``."""

    @F.arrow_udf("binary")
    def pack(rows: pa.Array) -> pa.Array:
        return pa.array(
            [to_bytes(np.array(block)) for block in rows.to_pylist()], pa.binary()
        )

    return blocks_df.select("block", pack("rows").alias("part"))


def _multiply_tiles_by_parts(
    tiles: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in tiles:
        for tile, *parts in zip(
            read_tiles(batch), batch["column_part"], batch["row_part"]
        ):
            for (rows, _, values), part in zip(tile.both_ways(), parts):
                product = -(values**2) @ from_bytes(part) / 2
                yield pa.record_batch({"block": rows[:1], "part": [to_bytes(product)]})


def _scale_eigenvectors(eigenvalues: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scale each unit eigenvector by the square root of its eigenvalue, or by 0 if not positive."""
    return weights * np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues.max(), eigenvalues, 0)
    )


def _to_axis_columns(coords_df: DataFrame, n_axes: int) -> DataFrame:
    return coords_df.select(
        "document", *(F.col("place")[i].alias(AXES[i]) for i in range(n_axes))
    )
