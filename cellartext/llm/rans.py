"""Static range asymmetric numeral systems (Duda, 2013) with interleaved lanes (Giesen, 2014).

Token ids are split into blocks that share one frequency table. Within a block, ``LANES`` coders
consume the ids round-robin and write 32-bit words to a single stream. Each block stores the coders'
final states as a checkpoint, so it can be decoded independently. Each step is vectorized across all
lanes of all blocks.
"""

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cellartext.operators.ragged import lengths_to_offsets

LANES = 32
BLOCK_TOKENS = 2**15
# Frequencies sum to 2 ** PRECISION, which is also the exclusive upper bound on token ids.
PRECISION = 20

_TOTAL_FREQUENCY = 2**PRECISION
_STATE_LOWER_BOUND = 2**31


class EncodedBlock(NamedTuple):
    """A block of encoded ids. ``checksum`` is their CRC-32 as little-endian 32-bit integers."""

    n_tokens: int
    checkpoint: bytes
    words: bytes
    checksum: int


def build_frequency_table(ids: np.ndarray) -> np.ndarray:
    """Return id counts normalized to sum to ``2 ** PRECISION``, at least 1 per observed id."""
    if ids.max() >= _TOTAL_FREQUENCY:
        raise ValueError(f"Token ids must be below {_TOTAL_FREQUENCY}.")
    counts = np.bincount(ids)
    frequencies = counts * (_TOTAL_FREQUENCY - np.count_nonzero(counts)) // len(ids) + (
        counts > 0
    )
    frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return frequencies.astype("<u4")


def encode(ids: np.ndarray, freq_table: np.ndarray) -> list[EncodedBlock]:
    """Encode token ids into blocks. Every id must have a nonzero frequency in ``freq_table``."""
    chunks = np.split(
        ids.astype("<u4", copy=False), range(BLOCK_TOKENS, len(ids), BLOCK_TOKENS)
    )
    n_steps = -(-len(chunks[0]) // LANES)
    # Pad the last block with a symbol of probability 1, which leaves the coder state unchanged.
    symbols = np.full((len(chunks), n_steps, LANES), len(freq_table), np.int32)
    symbols.reshape(-1)[: len(ids)] = ids
    frequencies = np.append(freq_table, _TOTAL_FREQUENCY).astype(np.uint64)
    cum_freqs = np.append(lengths_to_offsets(freq_table)[:-1], 0).astype(np.uint64)

    states = np.full((len(chunks), LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(symbols.shape, "<u4")
    is_emitted = np.empty(symbols.shape, bool)
    for step in reversed(range(n_steps)):
        symbol = symbols[:, step].astype(np.intp)
        frequency = frequencies[symbol]
        needs_renorm = (states >> (63 - PRECISION)) >= frequency
        words[:, step], is_emitted[:, step] = states, needs_renorm
        states >>= needs_renorm.astype(np.uint64) << 5
        states += (
            states // frequency * (_TOTAL_FREQUENCY - frequency) + cum_freqs[symbol]
        )
    return [
        EncodedBlock(
            len(chunk),
            state.astype("<u8").tobytes(),
            word[mask].tobytes(),
            zlib.crc32(chunk),
        )
        for chunk, state, word, mask in zip(chunks, states, words, is_emitted)
    ]


def decode(blocks: Sequence[EncodedBlock], freq_table: np.ndarray) -> np.ndarray:
    """Decode any blocks encoded with ``freq_table``. Raise ``ValueError`` on corrupt data."""
    if freq_table.sum() != _TOTAL_FREQUENCY or any(
        len(block.checkpoint) != 8 * LANES for block in blocks
    ):
        raise ValueError("A frequency table or checkpoint is damaged.")
    frequencies = freq_table.astype(np.int64)
    cum_freqs = lengths_to_offsets(freq_table)
    slot_to_symbol = np.repeat(
        np.arange(len(freq_table), dtype=np.min_scalar_type(len(freq_table))),
        freq_table,
    )
    words = np.frombuffer(b"".join(block.words for block in blocks) + bytes(4), "<u4")
    cursors = lengths_to_offsets([len(block.words) // 4 for block in blocks])[:-1]
    states = np.frombuffer(
        b"".join(block.checkpoint for block in blocks), "<i8"
    ).astype(np.int64)

    n_steps = -(-max(block.n_tokens for block in blocks) // LANES)
    symbols = np.empty((len(blocks), n_steps, LANES), "<u4")
    for step in range(n_steps):
        slot = states & (_TOTAL_FREQUENCY - 1)
        symbol = slot_to_symbol[slot].astype(np.intp)
        symbols[:, step] = symbol.reshape(-1, LANES)
        states = frequencies[symbol] * (states >> PRECISION) + slot - cum_freqs[symbol]
        # Renormalize: lanes below the lower bound read their block's next words, in lane order.
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        n_reads = np.bincount(renorm_lanes // LANES, minlength=len(blocks))
        cursors += n_reads
        word_indices = np.repeat(cursors - np.cumsum(n_reads), n_reads) + np.arange(
            len(renorm_lanes)
        )
        states[renorm_lanes] = states[renorm_lanes] << 32 | words.take(
            word_indices, mode="clip"
        )

    chunks = [ids.reshape(-1)[: block.n_tokens] for ids, block in zip(symbols, blocks)]
    if any(zlib.crc32(chunk) != block.checksum for chunk, block in zip(chunks, blocks)):
        raise ValueError("A block of token ids doesn't match its checksum.")
    return np.concatenate(chunks)
