"""Executor-side exact nearest-neighbour search by dot product, using a block-max inverted index.

Rare terms have short posting lists, which a query scans in full. Posting lists of common terms are
split into blocks of examples, and the index stores each term's maximum weight per block (Ding and
Suel, 2011). This gives an upper bound on the score of any example in a block. A query scores the
blocks with the highest bounds first, then only those that could still improve its top k.
"""

from typing import NamedTuple

import numpy as np

from cellartext.operators.batches import SparseRows
from cellartext.operators.ragged import (
    lengths_to_offsets,
    concat_ranges,
    iter_slices_by_cost,
)

BLOCK_EXAMPLES = 128
# Number of terms treated as common, by document frequency. Affects speed but not results.
COMMON_TERMS = 1024
# Similarities are rounded to this many decimals so floating-point noise doesn't break true ties.
DECIMALS = 10
_INITIAL_BLOCKS = 2
# Queries are processed in batches that hold about this many scores and postings in memory.
_CELLS_AT_ONCE = 2**21


class Neighbours(NamedTuple):
    """One row per query, most similar first, padded with example -1 and similarity 0."""

    examples: np.ndarray
    similarities: np.ndarray


class BlockMaxIndex:
    """An index over non-negative vectors with an L2 norm of 1 or 0."""

    def __init__(self, examples: SparseRows, n_terms: int) -> None:
        doc_freq = np.bincount(examples.column, minlength=n_terms)
        common_terms = np.argsort(-doc_freq, kind="stable")[:COMMON_TERMS]
        self._common_place = np.full(n_terms, -1)
        self._n_common = len(common_terms)
        self._common_place[common_terms] = np.arange(len(common_terms))

        # Group examples by their highest-weighted common term to keep the block bounds tight.
        padded = examples._replace(
            n_rows=(examples.n_rows // BLOCK_EXAMPLES + 1) * BLOCK_EXAMPLES
        )
        weights = self._common_weights(padded)
        self._order = np.argsort(weights.argmax(axis=1), kind="stable")
        self._blocks = weights[self._order].reshape(
            -1, BLOCK_EXAMPLES, len(common_terms)
        )
        self._maxima = self._blocks.max(axis=1)
        self._longest = np.sqrt(np.vecdot(self._blocks, self._blocks).max(axis=1))

        rare_entries = np.flatnonzero(self._common_place[examples.column] < 0)
        rare_entries = rare_entries[np.argsort(examples.column[rare_entries])]
        self._places = np.argsort(self._order)[examples.row[rare_entries]]
        self._weights = examples.value[rare_entries]
        self._n_postings = np.where(self._common_place < 0, doc_freq, 0)
        self._first_postings = lengths_to_offsets(self._n_postings)

    def nearest(self, queries: SparseRows, k: int) -> Neighbours:
        """Return each query's ``k`` most similar examples among those that share a term with it.

        Ties are broken by lowest example index.
        """
        shape = (queries.n_rows, min(k, len(self._order)))
        n_padded = len(self._order)
        sort_keys = np.zeros(shape, np.int64)
        offsets = lengths_to_offsets(queries.sizes())
        costs = (
            queries.row_sums(self._n_postings[queries.column]).astype(int) + n_padded
        )
        for chunk in iter_slices_by_cost(costs + self._n_common, _CELLS_AT_ONCE):
            row, column, value = (
                a[offsets[chunk.start] : offsets[chunk.stop]] for a in queries[:3]
            )
            batch = SparseRows(
                row - chunk.start, column, value, chunk.stop - chunk.start
            )
            scores = np.rint(self._scores(batch, shape[1]) * 10**DECIMALS).astype(
                np.int64
            )
            top_keys = np.partition(self._order - scores * n_padded, shape[1] - 1)[
                :, : shape[1]
            ]
            sort_keys[chunk] = np.sort(top_keys)
        neg_scores, examples = np.divmod(sort_keys, n_padded)
        return Neighbours(
            np.where(neg_scores < 0, examples, -1), -neg_scores / 10**DECIMALS
        )

    def _scores(self, queries: SparseRows, k: int) -> np.ndarray:
        """Compute exact similarities for top-``k`` candidates and lower bounds for the rest."""
        scores = self._rare_scores(queries)
        weights = self._common_weights(queries)
        block_scores = scores.reshape(queries.n_rows, -1, BLOCK_EXAMPLES)
        norm_bounds = np.outer(np.sqrt(np.vecdot(weights, weights)), self._longest)
        bounds = block_scores.max(axis=2) + np.minimum(
            weights @ self._maxima.T, norm_bounds
        )
        is_initial = np.argsort(-bounds, axis=1).argsort(axis=1) < _INITIAL_BLOCKS
        self._read_blocks(weights, is_initial, block_scores)
        threshold = np.partition(scores, -k)[:, -k, None] - 2 / 10**DECIMALS
        self._read_blocks(
            weights, ~is_initial & (bounds > np.maximum(threshold, 0)), block_scores
        )
        return scores

    def _rare_scores(self, queries: SparseRows) -> np.ndarray:
        lengths = self._n_postings[queries.column]
        n_padded = len(self._order)
        postings = concat_ranges(self._first_postings[queries.column], lengths)
        flat_indices = (
            np.repeat(queries.row * n_padded, lengths) + self._places[postings]
        )
        products = np.repeat(queries.value, lengths) * self._weights[postings]
        sums = np.bincount(flat_indices, products, queries.n_rows * n_padded)
        return sums.astype(float, copy=False).reshape(queries.n_rows, n_padded)

    def _common_weights(self, rows: SparseRows) -> np.ndarray:
        common_index = self._common_place[rows.column]
        mask = common_index >= 0
        common_rows = SparseRows(
            rows.row[mask], common_index[mask], rows.value[mask], rows.n_rows
        )
        return common_rows.dense(self._n_common)

    def _read_blocks(
        self, weights: np.ndarray, block_mask: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add the common-term contributions to ``scores`` for each query's selected blocks."""
        for block in np.flatnonzero(block_mask.any(axis=0)):
            query_indices = np.flatnonzero(block_mask[:, block])
            scores[query_indices, block] += (
                weights[query_indices] @ self._blocks[block].T
            )
