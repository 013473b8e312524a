"""Word tokenization."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nesting the rarer classes lets Java match a letter with a single test, which is a third faster.
_WORD_RUN = r"[\p{L}[\p{M}\p{N}_]]+"
_TOKEN = rf"{_WORD_RUN}(?:['’.]{_WORD_RUN})*+"

# A tokenizer that maps a text to an array of lowercase words, such as :func:`tokens`.
Splitter = Callable[[Column | str], Column]


def tokens(text: Column | str) -> Column:
    """Tokenize a text into lowercase words, preserving their order.

    A word is a run of letters, marks, numbers and underscores. A single internal apostrophe or dot
    is kept, so "It's 13.5% full-bodied." yields it's, 13.5, full and bodied.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), 0)


def has_digit(word: Column | str) -> Column:
    """Check whether a word contains a decimal digit in any script."""
    return F.regexp_like(word, F.lit(r"\p{Nd}"))


def make_bigrams(words: Column | str) -> Column:
    """Return the adjacent pairs of an array as structs of ``word1`` and ``word2``."""
    n_pairs = F.greatest(F.array_size(words) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(words, 1, n_pairs).alias("word1"),
        F.slice(words, 2, n_pairs).alias("word2"),
    )
