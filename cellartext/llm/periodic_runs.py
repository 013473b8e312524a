"""Detect periodic runs: consecutively repeated word sequences, typical of degenerate model output.

Runs of every period are found exactly, in O(n log n) time for n words, using synchronising sets
(:mod:`cellartext.llm.synchronising_sets`). Each text is processed within its partition, so there is
no shuffle and duplicate texts cannot cause skew.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.llm.arrays import Ragged, to_struct_array, make_text_udf
from cellartext.llm.columns import with_struct_fields
from cellartext.llm.synchronising_sets import Runs, find_cubic_runs
from cellartext.operators.ragged import to_list_array, lengths_to_offsets

_RESULT_SCHEMA = """
    n_words bigint,
    runs array<struct<start: bigint, length: bigint, period: bigint>>,
    collapsed string
"""


def find_periodic_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` columns computed from the full ``text``.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of at
    least ``min_words`` words and at least ``min_repeats`` times its smallest period. Each run has a
    zero-based ``start``, a ``length`` and a ``period``. Runs may nest or overlap and are sorted by
    start, then period. ``collapsed`` drops every word after the first period of each run and joins
    the remaining words with single spaces.

    Null, empty or blank text has no words or runs and collapses to an empty string. Long texts are
    never truncated, and memory use is linear in text size. Duplicate rows are preserved, and empty
    input returns an empty DataFrame. Other columns pass through unless overwritten by one of the
    three output columns.
    """
    if min_repeats < 3:
        raise ValueError("A run must repeat its period at least three times.")

    def detect_runs(texts: pa.Array) -> pa.Array:
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).cast(pa.string())
        n_words = np.bincount(
            pc.list_parent_indices(tokens).filter(is_word), minlength=len(texts)
        )
        word_ids = Ragged.of_lengths(
            words.dictionary_encode().indices.to_numpy(), n_words
        )

        text_idx, runs = find_cubic_runs(word_ids)
        is_long_enough = runs.length >= np.maximum(min_words, min_repeats * runs.period)
        text_idx = text_idx[is_long_enough]
        runs = runs.take(is_long_enough)
        keep_mask = _non_repeat_mask(
            runs._replace(start=runs.start + word_ids.offsets[text_idx]), words
        )
        kept_words = to_list_array(
            words.filter(keep_mask),
            np.diff(lengths_to_offsets(keep_mask)[word_ids.offsets]),
        )
        return to_struct_array(
            n_words=n_words,
            runs=to_list_array(
                to_struct_array(**runs._asdict()),
                np.bincount(text_idx, minlength=len(texts)),
            ),
            collapsed=pc.binary_join(kept_words, " "),
        )

    return with_struct_fields(docs, make_text_udf(detect_runs, _RESULT_SCHEMA)("text"))


def get_most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if none exist."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_higher_ratio = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_higher_ratio, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def _non_repeat_mask(runs: Runs, words: pa.Array) -> np.ndarray:
    start_counts = np.bincount(runs.start + runs.period, minlength=len(words) + 1)
    end_counts = np.bincount(runs.start + runs.length, minlength=len(words) + 1)
    return np.cumsum(start_counts - end_counts)[:-1] == 0
