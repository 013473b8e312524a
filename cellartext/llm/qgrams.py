"""Executor-side approximate string matching of short patterns within an edit distance budget.

Every s-th q-gram of a pattern is indexed. By the q-gram lemma, one edit destroys at most q / s of
them, so a text within k edits of the pattern contains all the others on k + 1 adjacent diagonals.
Hits are counted in overlapping bands of diagonals (Rasmussen, Stoye and Myers, 2006). Only bands
that reach the hit threshold are aligned, and the filter has no false negatives.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cellartext.llm.arrays import Ragged
from cellartext.operators.ragged import (
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    iter_slices_by_cost,
)

# Stride between a pattern's indexed q-grams. The effective stride is gcd(q, _GRAM_STEP).
_GRAM_STEP = 4
# Batch sizes for hit counting and alignment.
_HITS_AT_ONCE, _BANDS_AT_ONCE = 2**20, 2**14


class Occurrences(NamedTuple):
    """Matches as parallel arrays of pattern index, exclusive end offset and edit distance."""

    patterns: np.ndarray
    ends: np.ndarray
    edits: np.ndarray


class TextNormalizer:
    """Normalizes case, whitespace and punctuation."""

    def __init__(self) -> None:
        characters = map(chr, range(0x110000))
        normalized = (
            ord(char.lower()[0] if char.isalnum() else " ") for char in characters
        )
        self._table = np.fromiter(normalized, np.uint32)

    def __call__(self, texts: Sequence[str], gap: int = 1) -> tuple[np.ndarray, Ragged]:
        """Return the normalized code points, with at least ``gap`` zeros after each text.

        Also return each code point's position in the concatenated input and each text's start
        offset in it. Every normalized text starts at a multiple of ``gap``, so its bands are
        independent of the other texts.
        """
        joined = (" " * gap).join([*texts, ""])
        points = self._table.take(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
        starts = lengths_to_offsets([len(text) + gap for text in texts])
        points[concat_ranges(starts[1:] - gap, np.full(len(texts), gap))] = 0
        keep_mask = points != ord(" ")
        keep_mask[1:] |= points[:-1] > ord(" ")
        positions = np.flatnonzero(keep_mask)
        bounds = np.searchsorted(positions, starts)
        pad_indices = np.repeat(bounds[1:], -np.diff(bounds) % gap)
        positions = np.insert(positions, pad_indices, positions[pad_indices - 1])
        return points.take(positions), Ragged(positions, starts)


def index_patterns(
    patterns: Sequence[str], budgets: np.ndarray, q: int, width: int
) -> pa.RecordBatch:
    """Build a q-gram index over normalized patterns, stored as a single row of arrays.

    Patterns must have ``q`` to ``width`` characters. Each edit budget must be less than the
    pattern's length divided by ``q``, so that at least one q-gram stays intact.
    """
    lengths = np.array([len(pattern) for pattern in patterns])
    step = math.gcd(q, _GRAM_STEP)
    points = np.array(patterns, f"<U{width}").view(np.uint32)
    n_grams = (lengths - q) // step + 1
    pattern_ids = get_parent_indices(n_grams)
    offsets = step * concat_ranges(np.zeros_like(n_grams), n_grams)
    hashes = _hash_qgrams(points, q)[pattern_ids * width + offsets]
    # The high bits of a hash select its posting list. Collisions can only add false positive hits.
    n_bits = min(len(np.unique(hashes)).bit_length() + 5, 22)
    order = np.argsort(hashes)
    counts = np.bincount(hashes >> 32 - n_bits, minlength=2**n_bits)
    arrays = {
        "q": np.array([q]),
        "lengths": lengths,
        "budgets": budgets,
        "needed": n_grams - budgets * (q // step),
        "points": points,
        "pattern": pattern_ids[order].astype(np.int32),
        "offset": offsets[order].astype(np.int32),
        "is_used": (counts > 0).view(np.uint8),
        "starts": lengths_to_offsets(counts).astype(np.int32),
    }
    return pa.record_batch(
        {name: to_list_array(array, [len(array)]) for name, array in arrays.items()}
    )


def _hash_qgrams(points: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(points) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += points[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


class QGramIndex:
    """Zero-copy view of :func:`index_patterns` output. ``band_step`` must exceed all budgets."""

    def __init__(self, index_batch: pa.RecordBatch, band_step: int) -> None:
        def get_array(name: str) -> np.ndarray:
            return index_batch[name].values.to_numpy()

        self._q = int(get_array("q")[0])
        self.band_step = band_step
        self.lengths = get_array("lengths")
        self._budgets = get_array("budgets")
        self._needed = get_array("needed")
        self._points = get_array("points").reshape(len(self.lengths), -1)
        self._pattern = get_array("pattern")
        self._offset = get_array("offset")
        self._is_used = get_array("is_used")
        self._starts = get_array("starts")
        self._shift = 33 - len(self._is_used).bit_length()

    def find(self, text: np.ndarray) -> Occurrences:
        """Return the best alignment in each band, if it is within the pattern's edit budget."""
        bands = self._full_bands(text)
        batches = np.split(bands, range(_BANDS_AT_ONCE, len(bands), _BANDS_AT_ONCE))
        return Occurrences(
            *map(np.concatenate, zip(*(self._align(text, batch) for batch in batches)))
        )

    def _full_bands(self, text: np.ndarray) -> np.ndarray:
        """Return the bands that reach the hit threshold, encoded as ``pattern << 32 | bin``.

        A band consists of two adjacent bins.
        """
        slots = _hash_qgrams(text, self._q) >> self._shift
        positions = np.flatnonzero(self._is_used.take(slots))
        slots = slots[positions]
        starts = self._starts.take(slots)
        n_hits = self._starts.take(slots + 1) - starts
        width = self._points.shape[1]
        min_hits = self._needed.min()
        candidate_bands = [np.zeros(0, np.int64)]
        for batch in iter_slices_by_cost(n_hits, _HITS_AT_ONCE):
            # Overlap batches by the maximum match length so every match fits entirely in one batch.
            batch = slice(batch.start, batch.stop + width + self.band_step)
            postings = concat_ranges(starts[batch], n_hits[batch])
            diagonals = (
                np.repeat(positions[batch] + width, n_hits[batch])
                - self._offset[postings]
            )
            bins = (
                self._pattern[postings].astype(np.int64) << 32
                | diagonals // self.band_step + 1
            )
            bins.sort()
            first = np.flatnonzero(
                bins[min_hits - 1 :] - bins[: max(len(bins) - min_hits + 1, 0)] <= 1
            )
            last = first + self._needed[bins[first] >> 32] - 1
            low = bins[first[last < len(bins)]]
            high = bins[last[last < len(bins)]]
            candidate_bands += [
                np.unique(low[high - low <= 1]),
                np.unique(low[high == low] - 1),
            ]
        return np.unique(np.concatenate(candidate_bands))

    def _align(self, text: np.ndarray, bands: np.ndarray) -> Occurrences:
        """Compute the banded edit distance from each full pattern to its closest text substring."""
        pattern_ids = bands >> 32
        band_starts = (
            (bands & (2**32 - 1)) - 1
        ) * self.band_step - self._points.shape[1]
        diag_offsets = np.arange(2 * self.band_step, dtype=np.int16)[:, None]
        margin = 2 * (self._points.shape[1] + len(diag_offsets))
        padded = np.pad(text, margin)
        costs = np.zeros((len(diag_offsets), len(bands)), np.int16)
        matches = []
        for row in range(self._points.shape[1]):
            next_costs = costs + (
                padded[band_starts + (margin + row) + diag_offsets]
                != self._points[pattern_ids, row]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - diag_offsets) + diag_offsets
            edits = costs.min(axis=0)
            is_within_budget = edits <= self._budgets[pattern_ids]
            is_match = is_within_budget & (self.lengths[pattern_ids] == row + 1)
            ends = band_starts[is_match] + costs[:, is_match].argmin(axis=0) + row + 1
            matches.append((pattern_ids[is_match], ends, edits[is_match]))
            is_active = is_within_budget & ~is_match
            pattern_ids = pattern_ids[is_active]
            band_starts = band_starts[is_active]
            costs = costs[:, is_active]
        return Occurrences(*map(np.concatenate, zip(*matches)))
