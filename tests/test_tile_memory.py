"""Tests for a task's peak memory when multiplying two blocks of long document vectors."""

import tracemalloc

import numpy as np
import pyarrow as pa

from cellartext.operators import distances
from cellartext.operators.batches import to_array_column


def test_dense_block_multiplication_peak_memory_is_close_to_input_size():
    vectors = np.random.default_rng(0).random((128, 4000))
    tile_columns = {
        "first_row": [0] * 128,
        "first_column": [64] * 128,
        "band": [0] * 128,
    }
    term_indices = np.tile(np.arange(4000, dtype=np.int32), (128, 1))
    vector_columns = {
        "indices": to_array_column(term_indices),
        "values": to_array_column(vectors),
    }
    table = pa.table({**tile_columns, "row": np.arange(128), **vector_columns})
    tracemalloc.start()
    try:
        distances._multiply_blocks(table, 128, 64)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * vectors.nbytes
