"""Score text quality using weak supervision.

Each labeling rule votes good, votes bad, or abstains. No labeled data is required: expectation-
maximization (EM) estimates each rule's accuracy from the agreement between rules across the corpus,
and texts are filtered on their posterior probability of being good. A rule that often casts the
only negative vote is therefore outvoted, whereas requiring every rule to pass would drop the text.

Text metrics are computed with SQL expressions in a single pass, without shuffling the texts. The
model is fitted only on the count of each vote combination.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.llm.columns import (
    WORD_PATTERN,
    bind_once,
    count_matches,
    find_all,
    null_to_empty,
    record,
    with_struct_fields,
)
from cellartext.operators.storing import checkpoint

REPEAT_WINDOW = 5
# Fitting collects one count per vote combination to the driver: at most 3 ** MAX_RULES rows.
MAX_RULES = 12
# Prior on each rule's accuracy, as pseudo-counts of correct votes and total votes.
PRIOR_RIGHT, PRIOR_VOTES = 8, 10
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 100_000
# An alphabetic word with at most one leading and one trailing non-letter character.
_PLAIN_WORD = r"(?<!\S)[^\p{L}\s]?+\p{L}[\p{L}\p{M}'’-]*+\S?+(?!\S)"
_SENTENCE_END = r"(?<![!?])[.!?。][\"'”»)]?\s*$"


class LabelingRule(NamedTuple):
    """SQL predicates over :func:`measure_texts` columns. The rule abstains if neither is true."""

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        """Return -1 for bad, 1 for good and 0 to abstain."""
        return (
            F.when(F.expr(self.bad_if), -1).when(F.expr(self.good_if), 1).otherwise(0)
        )


RULES = (
    LabelingRule(
        "letters", "n_letters < 0.8 * word_chars", "n_letters > 0.9 * word_chars"
    ),
    LabelingRule(
        "plain_words", "n_plain_words < 0.6 * n_words", "n_plain_words > 0.8 * n_words"
    ),
    LabelingRule(
        "sentences",
        "n_sentence_lines < 0.2 * n_lines",
        "n_sentence_lines > 0.8 * n_lines",
    ),
    LabelingRule("symbols", "n_symbols > 0.1 * n_words"),
    LabelingRule("capitals", "n_capitals > 0.3 * n_letters"),
    LabelingRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    LabelingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    LabelingRule("repeated_words", "n_repeat_words > 0.15 * n_words"),
    LabelingRule("length", "n_words < 20"),
)


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the prior probability that a text is good and each rule's accuracy."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Sequence[int] | Sequence[Column]) -> float | Column:
        """Return the log odds that a text with these votes is good."""
        weighted_votes = (
            vote * _logit(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return sum(weighted_votes, _logit(self.good_share))


def assess_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Fit a label model on all rows and return text metrics and a quality label per ``doc_id``.

    Null or empty text has all-zero metrics and fails the baseline check. Each input row produces
    one output row, even if its ID is null or duplicated, and identical texts get identical results.
    ``min_probability`` is inclusive. Long texts are never truncated, extra columns are ignored
    regardless of name, and empty input returns an empty DataFrame.
    """
    metrics = checkpoint(measure_texts(docs.select("doc_id", "text")).drop("text"))
    return apply_label_model(
        metrics, fit_label_model(metrics, rules), rules, min_probability
    )


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the labeling rules, computed over each row's full ``text``.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_repeat_words`` counts the words covered by five-word windows occurring more than once.
    """
    text = null_to_empty("text")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def compute_metrics(words: Column, lines: Column) -> Column:
        word_chars = F.length(F.array_join(words, ""))
        sentence_lines = F.filter(
            lines, lambda line: F.right(line, F.lit(4)).rlike(_SENTENCE_END)
        )
        metrics = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches(text, r"[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": bind_once(
                _sliding_windows(words), _count_words_in_repeated_windows
            ),
            "n_lines": F.size(lines),
            "n_sentence_lines": F.size(sentence_lines),
            "n_letters": word_chars - count_matches(text, r"[^\p{L}\p{M}\s]"),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_plain_words": count_matches(text, _PLAIN_WORD),
        }
        return record(**{name: value.cast("long") for name, value in metrics.items()})

    metrics_struct = bind_once(
        find_all(text, WORD_PATTERN),
        lambda words: bind_once(
            non_blank_lines, lambda lines: compute_metrics(words, lines)
        ),
    )
    return with_struct_fields(docs, metrics_struct)


def fit_label_model(
    metrics: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Estimate rule accuracies, assuming conditionally independent rules no worse than chance."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"There must be 1 to {MAX_RULES} rules.")
    combinations = metrics.groupBy(F.array(*(rule.vote() for rule in rules))).count()
    vote_counts = {tuple(votes): n for votes, n in sorted(combinations.collect())}
    prior_accuracy = PRIOR_RIGHT / PRIOR_VOTES
    model = LabelModel(0.5, (prior_accuracy,) * len(rules))
    for _ in range(_MAX_ITERATIONS):
        previous = model
        model = _run_em_step(model, vote_counts)
        accuracy_delta = math.dist(model.accuracies, previous.accuracies)
        if accuracy_delta + abs(model.good_share - previous.good_share) < _TOLERANCE:
            return model
    raise RuntimeError(
        f"The rules' accuracies did not settle in {_MAX_ITERATIONS} steps."
    )


def apply_label_model(
    metrics: DataFrame,
    model: LabelModel,
    rules: Sequence[LabelingRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``base_failed``, ``kept``, ``quality_probability`` and ``objections`` columns.

    ``objections`` lists the names of the rules that voted bad. Regardless of the votes, a text is
    rejected if it fails the baseline check: fewer than ten words, or more than 20% repeated words.
    """
    votes = [rule.vote() for rule in rules]
    probability = 1 / (1 + F.exp(-model.log_odds(votes)))
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    failed_rules = (F.when(vote < 0, rule.name) for rule, vote in zip(rules, votes))
    return metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= min_probability),
            "quality_probability": probability,
            "objections": F.concat_ws(",", *failed_rules),
        }
    )


def _run_em_step(
    model: LabelModel, vote_counts: Mapping[tuple[int, ...], int]
) -> LabelModel:
    """Compute the expected number of good texts per vote combination, then update the model."""
    n_good = {
        votes: n / (1 + math.exp(-model.log_odds(votes)))
        for votes, n in vote_counts.items()
    }

    def estimate_accuracy(rule_idx: int) -> float:
        non_abstaining = [
            (votes, n) for votes, n in vote_counts.items() if votes[rule_idx]
        ]
        n_correct = sum(
            n_good[votes] if votes[rule_idx] > 0 else n - n_good[votes]
            for votes, n in non_abstaining
        )
        return max(
            0.5,
            (n_correct + PRIOR_RIGHT)
            / (sum(n for _, n in non_abstaining) + PRIOR_VOTES),
        )

    good_share = (sum(n_good.values()) + 1) / (sum(vote_counts.values()) + 2)
    return LabelModel(
        good_share, tuple(map(estimate_accuracy, range(len(model.accuracies))))
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _sliding_windows(words: Column) -> Column:
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return F.transform(
        first_words,
        lambda _, start: F.concat_ws(
            " ", *(words[start + k] for k in range(REPEAT_WINDOW))
        ),
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting makes duplicate windows adjacent. To avoid double counting overlaps, each repeated
    window only contributes the words before the start of the next one.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_window, next_window = (
                F.get(sorted_windows, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: F.get(starts, index + 1) - start
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    indexed_windows = F.transform(
        windows, lambda window, start: record(window=window, start=start)
    )
    n_covered = bind_once(
        bind_once(F.sort_array(indexed_windows), find_duplicate_starts),
        count_covered_words,
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), n_covered
    ).otherwise(0)
