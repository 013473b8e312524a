"""Executor-side helpers that compute the word shingle sets of texts as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellartext.llm.arrays import GOLDEN_GAMMA, Ragged, to_ragged_bytes, splitmix64_hash
from cellartext.operators.ragged import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)

SHINGLE_WORDS = 5


def compute_shingle_sets(texts: pa.Array) -> Ragged:
    """Return each text's sorted, distinct five-word shingle hashes, ignoring ASCII case.

    Words are split on ASCII whitespace. A text with one to four words yields a single shingle, and
    a text with no words yields an empty set.
    """
    word_hashes = _hash_words(texts)
    n_words = word_hashes.lengths()
    # Zero-pad after each text's words so that shingles never cross a text boundary.
    offsets = lengths_to_offsets(n_words + SHINGLE_WORDS)
    padded = np.zeros(offsets[-1] + SHINGLE_WORDS, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = word_hashes.values
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(SHINGLE_WORDS):
        hashes = (hashes ^ (hashes >> 32)) * GOLDEN_GAMMA + padded[
            shift : shift + len(hashes)
        ]

    n_shingles = np.maximum(n_words - SHINGLE_WORDS + 1, n_words > 0)
    shingles = Ragged.of_lengths(
        hashes[concat_ranges(offsets[:-1], n_shingles)], n_shingles
    )
    for text_shingles in shingles.lists():
        text_shingles.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return Ragged(
        shingles.values[is_first[:-1]],
        lengths_to_offsets(is_first[:-1])[shingles.offsets],
    )


def count_shared_shingles(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the intersection size of the full shingle sets for each pair of texts."""
    pairs = zip(compute_shingle_sets(left).lists(), compute_shingle_sets(right).lists())
    return np.array(
        [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs], np.int64
    )


def _hash_words(texts: pa.Array) -> Ragged:
    """Hash each word in 8-byte chunks, mixing in each chunk's position within the word."""
    lowercased = pc.ascii_lower(texts).cast(pa.string())
    data, text_offsets = to_ragged_bytes(
        pc.binary_join_element_wise(lowercased, " " * 8, "")
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]

    n_chunks = (ends - starts + 7) >> 3
    first_chunks = lengths_to_offsets(n_chunks)[:-1]
    word_indices = get_parent_indices(n_chunks)
    byte_offsets = (starts - 8 * first_chunks)[word_indices] + 8 * np.arange(
        len(word_indices)
    )
    bytes_left = (ends[word_indices] - byte_offsets).view(np.uint64)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    chunks = uint64_view[byte_offsets] << (64 - 8 * np.minimum(bytes_left, 8))
    hashes = np.add.reduceat(
        splitmix64_hash(chunks + bytes_left * GOLDEN_GAMMA), first_chunks
    )
    return Ragged(hashes, np.searchsorted(starts, text_offsets))
