"""Executor-side helpers for ragged arrays: variable-length lists stored in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each flattened element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def iter_slices_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Split all items into slices that each cost at most ``max_cost`` or hold a single item."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + max_cost, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_equal_key_pairs(
    keys: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs with equal keys in a sorted array, about ``batch_size`` at a time."""
    indices = np.arange(len(keys))
    pair_counts = np.searchsorted(keys, keys, "right") - indices - 1
    for chunk in iter_slices_by_cost(pair_counts, batch_size):
        yield np.repeat(indices[chunk], pair_counts[chunk]), concat_ranges(
            indices[chunk] + 1, pair_counts[chunk]
        )
