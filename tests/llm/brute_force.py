"""Plain Python reference implementations of the corpus operators."""

import hashlib
import heapq
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_duplicate_clusters(texts, min_jaccard_pct=75):
    """Return, for each text, the lowest index in its connected component of near-duplicates."""
    shingle_sets = list(map(shingles, texts))
    inverted_index = defaultdict(list)
    for doc_id, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    labels = list(range(len(texts)))
    for (a, b), n in overlaps.items():
        if labels[a] != labels[b] and 100 * n >= min_jaccard_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance between the pattern and any substring of the text."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def compute_capped_targets(sizes, weights, max_copies=3):
    """Allocate all words by weight, repeatedly redistributing the excess from capped sources."""
    targets, capped = {}, set()
    while not targets or any(
        targets[source] > max_copies * sizes[source] for source in sizes
    ):
        capped |= {
            source for source in targets if targets[source] > max_copies * sizes[source]
        }
        budget = sum(sizes.values()) - sum(
            max_copies * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            source: (
                max_copies * size
                if source in capped
                else budget * weights[source] / uncapped_weight
            )
            for source, size in sizes.items()
        }
    return targets


def periodic_runs(words, min_words=24, min_repeats=3):
    """Return (start, length, period) for every run by testing each period on the whole text."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.concatenate(
            [[False], word_ids[:-period] == word_ids[period:], [False]]
        )
        spans = np.flatnonzero(np.diff(matches)).reshape(-1, 2)
        lengths = spans[:, 1] - spans[:, 0] + period
        long_enough = lengths >= max(min_words, min_repeats * period)
        for start, length in zip(spans[long_enough, 0], lengths[long_enough]):
            min_periods.setdefault((int(start), int(length)), period)
    return sorted(
        ((*run, period) for run, period in min_periods.items()),
        key=lambda r: (r[0], r[2]),
    )


def collapsed(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_boilerplate(rows, min_chars=40, min_documents=5):
    """Return (doc_id, cleaned text, original line count, dropped line count) for each input row."""

    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line, results = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(
                -math.inf if doc_id is None else doc_id
            )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < min_chars
            or len(doc_ids_by_line[normalize(line)]) < min_documents
            or max(doc_ids_by_line[normalize(line)])
            == (-math.inf if doc_id is None else doc_id)
        ]
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


def find_turn_errors(messages):
    """Return the first validation error for each (role, text) message, or None if it is valid."""
    errors = []
    for i, (role, text) in enumerate(messages):
        non_whitespace = "".join(split_on_whitespace(text))
        checks = {
            "blank": not non_whitespace,
            "duplicate": (role, text) in messages[:i],
            "truncated": not non_whitespace.endswith((".", "!", "?")),
        }
        errors.append(next((name for name, failed in checks.items() if failed), None))
    return errors


def find_min_cost_repair(messages):
    """Return the cheapest repair as (cost, edit script, turns), using uniform-cost search."""
    errors = find_turn_errors(messages)
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, pos, turns = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in turns)
        if not re.fullmatch("s?(ua)*u?", role_codes) or (pos, role_codes) in visited:
            continue
        if pos == len(messages) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, edit_script, list(turns)
        visited.add((pos, role_codes))
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(messages):
            edits.append((4, "D", 1, []))
        if pos < len(messages) and errors[pos] in (None, "truncated"):
            penalty, text = 3 * (errors[pos] == "truncated"), messages[pos][1]
            edits.append((penalty, "K", 1, [messages[pos]]))
            edits += [
                (3 + penalty, "R", 1, [(role, text)]) for role in ("user", "assistant")
            ]
        for edit_cost, op, n_consumed, added in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + op,
                    pos + n_consumed,
                    (*turns, *added),
                ),
            )


def repair_report(rows):
    """Return the expected repair report for one conversation's (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row))
    messages = [row[1:] for row in rows]
    turn_ids = {row[0] for row in rows} - {None}
    transitions = [
        first[:1] + second[:1] for (first, _), (second, _) in pairwise(messages)
    ]
    cost, edit_script, repaired = find_min_cost_repair(messages)
    return (
        max(turn_ids) - min(turn_ids) + 1 - len(turn_ids) if turn_ids else 0,
        *map(find_turn_errors(messages).count, ("blank", "duplicate", "truncated")),
        sum(transition not in ("su", "ua", "au") for transition in transitions),
        cost,
        edit_script,
        sha256("\n".join(f"{role}:{text}" for role, text in repaired)),
    )


def run_report(text):
    """Return the expected periodic run report for one text."""
    words = split_on_whitespace(text)
    runs = periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        sha256(
            "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        ),
        sha256(collapsed(words, runs)),
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tf_idf_vectors(examples, labels, texts, odds_exponent):
    """Return unit TF-IDF vectors for the examples and the texts, assuming no near-duplicates."""
    counts = [
        Counter(re.findall(r"[^\W_]+", text.lower())) for text in [*examples, *texts]
    ]
    labels_by_word = defaultdict(list)
    for words, label in zip(counts, labels):
        for word in words:
            labels_by_word[word].append(label)

    def compute_weight(word):
        n, z = len(labels_by_word[word]), 3.5
        idf = 1 + math.log((1 + len(examples)) / (1 + n))
        if not n:
            return idf
        positive_rate = sum(labels_by_word[word]) / n
        margin = z * math.sqrt(
            positive_rate * (1 - positive_rate) / n + (z / 2 / n) ** 2
        )
        wilson_lower = (positive_rate + z * z / 2 / n - margin) / (1 + z * z / n)
        return (
            idf
            * max((1 / np.mean(labels) - 1) * wilson_lower / (1 - wilson_lower), 1)
            ** odds_exponent
        )

    vocabulary = sorted(set().union(*counts))
    dense = np.array([[words[word] for word in vocabulary] for words in counts])
    vectors = np.where(dense, 1 + np.log(dense.clip(min=1)), 0) * [
        *map(compute_weight, vocabulary)
    ]
    return np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [len(examples)]
    )


def leaks(text, items):
    """Return (item_id, matched window count, min edit distance) for each item found in the text."""

    def normalize(raw):
        return "".join(f"{word} " for word in re.findall(r"[^\W_]+", raw.lower()))

    matches = []
    for item_id, item in (
        (item_id, normalize(item).strip()) for item_id, item in items
    ):
        if len(item) < 24:
            match_distances = [0] * (f" {item} " in f" {normalize(text)}")
        else:
            windows = {item[i : i + 64] for i in range(0, len(item) - 64, 16)} | {
                item[-64:]
            }
            distances = [
                substring_edit_distance(window, normalize(text)) for window in windows
            ]
            match_distances = [n for n in distances if n <= min(len(item), 64) // 10]
        if match_distances:
            matches.append((item_id, len(match_distances), min(match_distances)))
    return matches
