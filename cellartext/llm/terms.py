"""Task-local term counting and tf-idf vectorisation."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellartext.operators.batches import SparseRows
from cellartext.operators.ragged import lengths_to_offsets, concat_ranges


def term_counts(texts: pa.Array) -> tuple[SparseRows, pa.Array]:
    """Return per-text term counts and the vocabulary of lower-cased runs of letters and digits."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    # Run the slow, Unicode-aware split only once per distinct token.
    split = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM\pN]+"
    )
    is_word = pc.not_equal(split.flatten(), "")
    words = split.flatten().filter(is_word).cast(pa.string())
    n_words = np.bincount(
        pc.list_parent_indices(split).filter(is_word), minlength=len(split)
    )
    encoded_words = words.dictionary_encode()

    token_ids = encoded_tokens.indices.to_numpy()
    rows = pc.list_parent_indices(tokens).to_numpy()
    word_ids = encoded_words.indices.to_numpy()[
        concat_ranges(lengths_to_offsets(n_words)[token_ids], n_words[token_ids])
    ]
    keys, counts = np.unique(
        np.repeat(rows, n_words[token_ids]) << 32 | word_ids, return_counts=True
    )
    return (
        SparseRows(keys >> 32, keys & (2**32 - 1), counts, len(texts)),
        encoded_words.dictionary,
    )


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Count terms against a fixed vocabulary.

    Each out-of-vocabulary word gets its own entry in one extra, final column.
    """
    counts, words = term_counts(texts)
    # Arrow builds a hash table from the second argument, so pass the smaller batch vocabulary there.
    vocab_to_local = pc.index_in(vocabulary, words).fill_null(len(words)).to_numpy()
    local_to_vocab = np.full(len(words) + 1, len(vocabulary))
    local_to_vocab[vocab_to_local] = np.arange(len(vocabulary))
    return counts._replace(column=local_to_vocab[counts.column])


def to_tfidf_vectors(counts: SparseRows, weights: np.ndarray) -> SparseRows:
    """Compute ``1 + log(count)`` times the term weight for each entry, then L2-normalise the rows."""
    return counts._replace(
        value=(1 + np.log(counts.value)) * weights[counts.column]
    ).unit_length()
