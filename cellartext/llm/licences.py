"""Detect licence notices using a positional index of their rarest words.

The first pass computes the document frequency of each template word. Each template is then indexed
by its highest-IDF words, using one more word than a match may omit so that every match contains at
least one. In the second pass, each occurrence of an indexed word yields a candidate start position.
The template's other words are checked at their offsets from that start, and its key phrases are
verified. Both passes are plain SQL expressions, and no text is shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.llm.columns import (
    bind_once,
    nested_literal,
    null_to_empty,
    record,
    with_struct_fields,
)
from cellartext.llm.licence_templates import BASE_PHRASES, NOTICES, Template

# Matches runs of digits, letters and non-ASCII characters in lowercased text.
LICENCE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The index is embedded in the query plan, so cap the total number of template words.
MAX_TEMPLATE_WORDS = 100_000

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_POSTINGS_TYPE = "map<string, array<struct<template: int, position: int>>>"
_PATTERNS_TYPE = """array<struct<
    label: string, wording: string, words: array<string>, phrases: array<string>,
    needed: int, slack: int
>>"""


class _Pattern(NamedTuple):
    """A tokenized template, with the number of words that must match and their position tolerance."""

    label: str
    wording: str
    words: list[str]
    phrases: list[str]
    needed: int
    slack: int


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = BASE_PHRASES + NOTICES,
    min_coverage: float = 0.7,
    slack: int = 3,
) -> DataFrame:
    """Scan each row's full ``text`` and add ``n_words``, ``matches``, ``labels`` and ``score``.

    Each match has the template's ``label`` and ``wording``, its ``start`` as a zero-based word
    offset, and its ``coverage``: the fraction of template words found within ``slack`` positions of
    their expected position. A notice with inserted or omitted words can match at neighbouring
    starts. ``labels`` holds the sorted distinct labels of the matches, and ``score`` is their
    maximum coverage. Word frequencies only affect which words are indexed.

    A null or empty text has no words, no matches and a score of 0. Overlapping and tied matches are
    all reported. Rows are evaluated independently, including duplicates, and empty input produces
    empty output. Existing columns with the four output names are replaced, and all others are
    preserved.
    """
    patterns = [
        _pattern(template, min_coverage, slack) for template in dict.fromkeys(templates)
    ]
    if not 0 < sum(len(pattern.words) for pattern in patterns) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates must have 1 to {MAX_TEMPLATE_WORDS} words in all."
        )
    words = _words(null_to_empty("text"))
    vocabulary = sorted({word for pattern in patterns for word in pattern.words})
    postings = _build_rare_word_postings(
        patterns, _compute_idf(docs, words, vocabulary)
    )

    def build_result(doc_words: Column) -> Column:
        return bind_once(
            _find_matches(doc_words, patterns, postings),
            lambda matches: record(
                n_words=F.size(doc_words).cast("long"),
                matches=matches,
                labels=distinct_labels(matches),
                score=F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)),
            ),
        )

    return with_struct_fields(docs, bind_once(words, build_result))


def distinct_labels(matches: Column) -> Column:
    """Return the sorted distinct labels of ``matches``."""
    return F.sort_array(F.array_distinct(matches["label"]))


def _words(text: Column) -> Column:
    """Tokenize like ``LICENCE_WORD_PATTERN``, using a split that is several times faster."""
    spaces = " " * len(_SEPARATORS)
    normalized = F.translate(
        text, ascii_uppercase + _SEPARATORS, ascii_lowercase + spaces
    )
    return F.array_remove(F.split(normalized, " "), "")


def _pattern(template: Template, min_coverage: float, slack: int) -> _Pattern:
    def tokenize(text: str) -> list[str]:
        return re.findall(LICENCE_WORD_PATTERN, text.encode().lower().decode())

    words = tokenize(template.wording)
    phrases = [
        f" {' '.join(tokenize(text))} "
        for text in template.key_phrases or [template.wording]
    ]
    if not template.key_phrases:
        min_coverage, slack = 1, 0
    min_words = max(1, math.ceil(min_coverage * len(words)))
    return _Pattern(template.label, template.wording, words, phrases, min_words, slack)


def _compute_idf(
    docs: DataFrame, words: Column, vocabulary: list[str]
) -> dict[str, float]:
    """Compute each word's smoothed IDF. An empty-string sentinel counts the documents."""
    doc_terms = F.array_union(
        F.filter(words, lambda word: word.isin(vocabulary)), F.array(F.lit(""))
    )
    doc_freqs = dict(
        docs.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    n_docs = doc_freqs.get("", 0)
    return {
        word: math.log((n_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_rare_word_postings(
    patterns: list[_Pattern], idf: Mapping[str, float]
) -> dict[str, list]:
    postings = defaultdict(list)
    for template_id, pattern in enumerate(patterns):
        rarest_first = sorted(enumerate(pattern.words), key=lambda pair: -idf[pair[1]])
        for position, word in rarest_first[: len(pattern.words) - pattern.needed + 1]:
            postings[word].append({"template": template_id, "position": position})
    return postings


def _find_matches(
    words: Column, patterns: list[_Pattern], postings: Mapping[str, list]
) -> Column:
    index = nested_literal(postings, _POSTINGS_TYPE)
    pattern_table = nested_literal(
        [pattern._asdict() for pattern in patterns], _PATTERNS_TYPE
    )

    # Pack the start position and template id into one integer: Spark deduplicates numbers by
    # hashing, but structs by pairwise comparison.
    def generate_candidates(position: Column) -> Column:
        return F.transform(
            index[words[position]],
            lambda posting: (position - posting["position"]) * 2**32
            + posting["template"],
        )

    def verify_candidate(candidate: Column) -> Column:
        start = F.shiftright(candidate, 32).cast("int")
        pattern = pattern_table[F.pmod(candidate, F.lit(2**32)).cast("int")]
        return bind_once(
            pattern, lambda bound_pattern: _best_match_near(words, bound_pattern, start)
        )

    hit_positions = F.transform(
        words, lambda word, position: F.when(word.isin(list(postings)), position)
    )
    candidates = F.array_distinct(
        F.flatten(
            F.transform(F.filter(hit_positions, F.isnotnull), generate_candidates)
        )
    )
    return F.filter(
        F.transform(F.sort_array(candidates), verify_candidate), F.isnotnull
    )


def _best_match_near(words: Column, pattern: Column, start: Column) -> Column:
    """Return the best match within the slack of ``start``, as the indexed word may itself be shifted."""
    slack = pattern["slack"]

    def score_shift(shift: Column) -> Column:
        return bind_once(
            _match_at(words, pattern, start + shift),
            lambda match: record(
                coverage=match["coverage"], closeness=-F.abs(shift), match=match
            ),
        )

    best_match = F.array_max(F.transform(F.sequence(-slack, slack), score_shift))[
        "match"
    ]
    return F.when(_has_phrases(words, pattern, start, 2 * slack), best_match)


def _has_phrases(
    words: Column, pattern: Column, start: Column, margin: Column
) -> Column:
    span_start = F.greatest(start - margin, F.lit(0))
    length = F.greatest(
        start + F.size(pattern["words"]) + margin - span_start, F.lit(0)
    )
    padded = F.concat(
        F.lit(" "),
        F.array_join(F.slice(words, span_start + 1, length), " "),
        F.lit(" "),
    )
    return F.forall(pattern["phrases"], lambda phrase: F.contains(padded, phrase))


def _match_at(words: Column, pattern: Column, start: Column) -> Column:
    """Return the match of ``pattern`` at word offset ``start``, or null if it does not match."""
    slack = pattern["slack"]
    length = F.size(pattern["words"])

    def is_within_slack(word: Column, position: Column) -> Column:
        allowed_positions = F.sequence(
            start + position - slack, start + position + slack
        )
        return F.exists(allowed_positions, lambda i: F.get(words, i).eqNullSafe(word))

    n_matched = F.size(F.filter(pattern["words"], is_within_slack))
    has_phrases = _has_phrases(words, pattern, start, slack)
    match = record(
        label=pattern["label"],
        wording=pattern["wording"],
        start=F.greatest(start, F.lit(0)).cast("long"),
        coverage=n_matched / length,
    )
    return F.when((n_matched >= pattern["needed"]) & has_phrases, match)
