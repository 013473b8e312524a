"""Task-local detection of cubic runs: maximal word spans that repeat a period at least three times.

At scale tau, a position is *synchronising* if the minimum hash of the tau-word windows starting
within the next tau words occurs at either end (Kempa and Kociumaka, 2019). This depends only on the
position's *context*, its next 2 * tau words, so inside a run these positions recur with the run's
period. Pairs of them with equal contexts give candidate periods from 1.5 * tau to 3 * tau, after
which tau is doubled.

Windows with a period of tau / 3 or less are excluded, since all of their positions would otherwise
be synchronising. These highly periodic regions are found by direct comparison for the smallest
periods, and at lower scales for the rest. Candidates are verified word by word, so a hash collision
costs time but never changes the result.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from cellartext.llm.arrays import Ragged
from cellartext.operators.ragged import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)

FIRST_SCALE = 4
_PERIODIC_SENTINEL = np.uint32(2**32 - 1)


class Runs(NamedTuple):
    """Word spans and their periods, stored as parallel arrays."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray

    def take(self, selector: np.ndarray) -> "Runs":
        """Select runs by boolean mask or index array."""
        return Runs(*(field[selector] for field in self))


def find_cubic_runs(texts: Ragged) -> tuple[np.ndarray, Runs]:
    """Find the cubic runs in texts given as lists of non-negative word ids.

    Return the text index of each run and the runs themselves, sorted by text and start position.
    """
    # Sort longest first so that each scale only reads a prefix of the texts. Separators are unique
    # negative values, so they never match.
    order = np.argsort(-texts.lengths(), kind="stable")
    lengths = texts.lengths()[order]
    text_starts = lengths_to_offsets(lengths + 1) + 1
    words = -1 - np.arange(text_starts[-1], dtype=np.int32)
    words[concat_ranges(text_starts[:-1], lengths)] = texts.values[
        concat_ranges(texts.offsets[order], lengths)
    ]

    runs = _concat_runs(
        *(
            _find_runs_with_period(words, period)
            for period in range(1, 3 * FIRST_SCALE // 2)
        )
    )
    scale = FIRST_SCALE
    hashes = _doubled(_doubled(words.view(np.uint32), 1), 2)
    while n_texts := np.count_nonzero(2 * lengths >= 9 * scale):
        hashes = hashes[: text_starts[n_texts]]
        positions = synchronising_set(hashes, scale, runs)
        context_hashes = _doubled(hashes, scale)
        runs = _concat_runs(
            runs,
            _verify_candidates(
                words, *_find_candidate_periods(positions, context_hashes, scale), scale
            ),
        )
        scale, hashes = 2 * scale, context_hashes

    runs = _deduplicate_runs(runs)
    rank = np.searchsorted(text_starts, runs.start, "right") - 1
    output_order = np.lexsort((runs.period, runs.start, order[rank]))
    return order[rank][output_order], runs._replace(
        start=runs.start - text_starts[rank]
    ).take(output_order)


def synchronising_set(hashes: np.ndarray, scale: int, known: Runs) -> np.ndarray:
    """Return the synchronising positions for the given window hashes.

    ``known`` must include every run with a period of up to ``scale / 3``.
    """
    periodic_runs = known.take((3 * known.period <= scale) & (known.length >= scale))
    priorities = hashes >> 1
    priorities[
        concat_ranges(periodic_runs.start, periodic_runs.length - scale + 1).clip(
            max=len(priorities) - 1
        )
    ] = _PERIODIC_SENTINEL
    sliding_min, width = priorities, 1
    while width < scale:
        sliding_min = np.minimum(sliding_min[:-width], sliding_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(priorities[:-scale], priorities[scale:])
    return np.flatnonzero(
        (endpoint_min <= sliding_min[:-1]) & (endpoint_min != _PERIODIC_SENTINEL)
    )


def _doubled(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine hashes of ``width``-word windows into hashes of windows twice as wide."""
    mixed = hashes[:-width] * np.uint32(0x9E3779B1) + hashes[width:]
    mixed ^= mixed >> 15
    mixed *= np.uint32(0x85EBCA6B)
    return mixed


def _find_runs_with_period(words: np.ndarray, period: int) -> Runs:
    edges = np.flatnonzero(np.diff(words[:-period] == words[period:], prepend=False))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2] + period
    return Runs(starts, lengths, np.full(len(starts), period)).take(
        lengths >= 3 * period
    )


def _find_candidate_periods(
    positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return this scale's candidate periods and positions, sorted by period and then position.

    Each position's context recurs one period later. A context that isn't highly periodic recurs at
    most nine times within the search range, which bounds the loop.
    """
    keys = np.sort(context_hashes[positions].astype(np.int64) << 31 | positions)
    active, candidates = np.arange(len(keys)), []
    for lookahead in count(1):
        active = active[active + lookahead < len(keys)]
        gaps = keys[active + lookahead] - keys[active]
        active = active[gaps < 3 * scale]
        gaps = gaps[gaps < 3 * scale]
        candidates.append((gaps << 31 | keys[active] % 2**31)[2 * gaps >= 3 * scale])
        if not len(active):
            return np.divmod(np.sort(np.concatenate(candidates)), 2**31)


def _verify_candidates(
    words: np.ndarray, periods: np.ndarray, positions: np.ndarray, scale: int
) -> Runs:
    """Verify candidates against the surrounding words, comparing each word only once per period.

    A run yields a candidate in each repetition of its period, so the intervals around them merge
    into one that includes the mismatches at both ends of the run.
    """
    low = np.maximum(positions - periods, 0)
    high = np.minimum(positions + periods + 2 * scale + 1, len(words) - periods)
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (periods[1:] != periods[:-1]) | (low[1:] > high[:-1])
    low = low[is_boundary[:-1]]
    high = high[is_boundary[1:]]
    periods = periods[is_boundary[:-1]]

    interval = get_parent_indices(high - low)
    position = concat_ranges(low, high - low)
    is_mismatch = words[position] != words[position + periods[interval]]
    interval = interval[is_mismatch]
    position = position[is_mismatch]
    period = periods[interval[1:]]
    spans = Runs(position[:-1] + 1, np.diff(position) - 1 + period, period)
    return spans.take((interval[1:] == interval[:-1]) & (spans.length >= 3 * period))


def _deduplicate_runs(runs: Runs) -> Runs:
    """Keep the smallest period for each span, since multiples of it yield the same span."""
    runs = runs.take(np.lexsort((runs.period, runs.length, runs.start)))
    return runs.take(
        (np.diff(runs.start, prepend=-1) | np.diff(runs.length, prepend=-1)) != 0
    )


def _concat_runs(*parts: Runs) -> Runs:
    return Runs(*map(np.concatenate, zip(*parts)))
