"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive summary of a set in 16-bit registers.

Each element generates an exponentially distributed value per register. A register stores the
minimum over the set, quantized to exponentially spaced levels: ``floor(1 - log_BASE(minimum))``.
The sketch of a union is the register-wise maximum, and the probability that two sets collide on a
register is at least their Jaccard similarity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cellartext.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    to_binary_array,
    to_ragged_bytes,
    splitmix64_hash,
)
from cellartext.operators.ragged import get_parent_indices

N_REGISTERS = 128
# The paper's parameters for 16-bit registers, valid for sets of 1 to 10**18 elements.
BASE, RATE, TOP_LEVEL = 1.001, 20, 2**16 - 1
# Maximum probability that a pair exactly at the similarity threshold collides in no LSH band.
FALSE_NEGATIVE_RATE = 1e-5


def sketch(sets: Ragged) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set yields all zeros.

    Each element draws values in ascending order with exponential increments, assigning each to a
    random register. It stops once it cannot lower any minimum, so large sets need few draws per
    element.
    """
    minima = np.full((len(sets.offsets) - 1, N_REGISTERS), np.inf)
    seeds = sets.values
    set_indices = get_parent_indices(sets.lengths())
    running_sums, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64)
        bits = (splitmix64_hash(seeds + GOLDEN_GAMMA * draws[:, None]) >> 1).view(
            np.int64
        )
        values = np.log(((bits >> 10) + 0.5) / 2**53) / -(RATE * N_REGISTERS)
        for row in values:
            running_sums = np.add(row, running_sums, out=row)
        flat_indices = set_indices * N_REGISTERS + (bits & (N_REGISTERS - 1))
        np.minimum.at(minima.reshape(-1), flat_indices.reshape(-1), values.reshape(-1))
        active = np.flatnonzero(running_sums < minima.max(axis=1)[set_indices])
        seeds = seeds[active]
        set_indices = set_indices[active]
        running_sums = running_sums[active]
        n_drawn += len(draws)
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, TOP_LEVEL).astype(
        "<u2"
    )


def registers_to_binary(registers: np.ndarray) -> pa.Array:
    """Serialize rows of registers to an Arrow binary column."""
    return to_binary_array(
        Ragged(registers.reshape(-1), np.arange(len(registers) + 1) * N_REGISTERS)
    )


def from_column(column: pa.Array) -> np.ndarray:
    """Deserialize an Arrow binary column into rows of registers."""
    return to_ragged_bytes(column).values.view("<u2").reshape(-1, N_REGISTERS)


def band_keys(registers: Column | str, threshold: float) -> Column:
    """Return one hash per LSH band, using the widest bands that ``FALSE_NEGATIVE_RATE`` allows."""
    widths = range(1, N_REGISTERS + 1)
    valid_widths = (
        n
        for n in widths
        if (1 - threshold**n) ** (N_REGISTERS // n) <= FALSE_NEGATIVE_RATE
    )
    n_bytes = 2 * max(valid_widths, default=1)
    starts = range(1, 2 * N_REGISTERS - n_bytes + 2, n_bytes)
    return F.array(
        *(
            F.xxhash64(F.lit(pos), F.substring(registers, pos, n_bytes))
            for pos in starts
        )
    )


class JointLikelihood:
    """Likelihood model for the Jaccard similarity of sketch pairs with known set cardinalities."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        n_left: np.ndarray,
        n_right: np.ndarray,
    ) -> None:
        outcomes = left > right, left < right, left == right
        self._counts = np.array([outcome.sum(axis=1) for outcome in outcomes])
        self._shares = np.array([n_left, n_right]) / (n_left + n_right)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of each pair's greater, smaller and equal register counts."""
        diff_fractions = self._shares - self._shares[::-1] * similarity
        p_greater = -np.log1p(-diff_fractions * (BASE - 1) / BASE) / np.log(BASE)
        probabilities = np.vstack([p_greater, 1 - p_greater.sum(axis=0)])
        return (self._counts * np.log(np.maximum(probabilities, 1e-300))).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Estimate each pair's similarity by ternary search over the concave log-likelihood."""
        high = self._shares.min(axis=0) / self._shares.max(axis=0)
        low = np.zeros_like(high)
        for _ in range(24):
            mid_low = (2 * low + high) / 3
            mid_high = (low + 2 * high) / 3
            is_increasing = self.log_likelihood(mid_low) < self.log_likelihood(mid_high)
            low = np.where(is_increasing, mid_low, low)
            high = np.where(is_increasing, high, mid_high)
        return (low + high) / 2
