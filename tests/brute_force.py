"""Naive, Spark-free reference implementations to test the library against."""

import csv
import io
import re

import numpy as np
import pandas as pd
import regex


def tokenize(text):
    return regex.findall(
        r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*", (text or "").lower()
    )


def damage(text, charset="windows-1252"):
    return "".join(
        bytes([byte]).decode(charset, "ignore") or chr(byte) for byte in text.encode()
    )


def repair(text):
    try:
        encoded = (
            c.encode("latin-1" if ord(c) < 256 else "windows-1252") for c in text
        )
        return b"".join(encoded).decode()
    except (UnicodeError, TypeError):
        return text


def repair_fragments(text):
    n_passes = 0
    while True:
        fragments, pos = [], 0
        while pos < len(text):
            lengths = (
                () if text[pos].isascii() else range(2, min(4, len(text) - pos) + 1)
            )
            length = next(
                (n for n in lengths if len(repair(text[pos : pos + n])) == 1), 1
            )
            fragments.append(repair(text[pos : pos + length]))
            pos += length
        if "".join(fragments) == text:
            return text, n_passes
        text, n_passes = "".join(fragments), n_passes + 1


def parse_csv_records(content):
    records = filter(
        None, csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    )
    trimmed = ([field.strip(" \t") for field in record] for record in records)
    return [
        [None if field in ("", "NA") else field for field in record]
        for record in trimmed
    ]


def tf_idf(counts):
    """Return the dense document-term TF-IDF matrix of a count table, sorted by document."""
    document, word, n = counts.columns
    doc_freq = counts.groupby(word)[n].transform("size")
    n_documents = counts[document].nunique()
    weight = (
        counts[n]
        / counts.groupby(document)[n].transform("sum")
        * np.log2(n_documents / doc_freq)
    )
    filtered = counts.assign(weight=weight)[doc_freq > n_documents / 1000]
    dense = filtered.pivot(index=document, columns=word, values="weight")
    return dense.reindex(sorted(set(counts[document]))).fillna(0)


def normalize_rows(vectors):
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.asarray(vectors) / np.where(norms > 0, norms, 1)


def cosine_distances(vectors):
    unit_vectors = normalize_rows(vectors)
    distances = np.triu(1 - unit_vectors @ unit_vectors.T, 1).round(12)
    distances[distances < 1e-9] = 0
    return distances + distances.T


def ward_merges(distances):
    """Return (a, b, height, size) tuples in merge order, using the Lance-Williams update."""
    squared = distances**2
    size = np.ones(len(distances))
    merges = []
    np.fill_diagonal(squared, np.inf)
    for _ in range(len(distances) - 1):
        a, b = np.unravel_index(
            (squared <= squared.min() + 1e-13).argmax(), squared.shape
        )
        merges.append((a, b, np.sqrt(squared[a, b]), int(size[a] + size[b])))
        weighted = (size[a] + size) * squared[a] + (size[b] + size) * squared[b]
        weighted -= size * squared[a, b]
        squared[a] = squared[:, a] = weighted / (size[a] + size[b] + size)
        squared[b] = squared[:, b] = np.inf
        size[a] += size[b]
    return merges


def build_merge_tree(vectors):
    merges = ward_merges(cosine_distances(vectors))
    rows = [
        (vectors.index[a], vectors.index[b], height, size)
        for a, b, height, size in merges
    ]
    return pd.DataFrame(
        rows, columns=["cluster_a", "cluster_b", "height", "n_documents"]
    )


def ward_clusters(distances, k):
    labels = np.arange(len(distances))
    for a, b, _, _ in ward_merges(distances)[: max(len(distances) - k, 0)]:
        labels[labels == b] = a
    return (np.unique(labels, return_inverse=True)[1] + 1).tolist()


def find_connected_components(adjacency, nodes):
    components, unvisited = [], set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = unvisited.intersection(
                np.flatnonzero(adjacency[node]).tolist()
            )
            unvisited -= neighbours
            component += neighbours
        components.append(sorted(component))
    return components


def groups_to_labels(groups, n_points):
    labels = np.zeros(n_points, int)
    for label, members in enumerate(sorted(groups, key=min), 1):
        labels[members] = label
    return labels.tolist()


def mutual_reachability_distances(distances, min_points):
    core_distances = np.sort(distances, axis=1)[:, min_points - 1]
    return np.maximum(distances, np.maximum.outer(core_distances, core_distances))


def radius_clusters(distances, radius, min_points=10):
    components = find_connected_components(
        mutual_reachability_distances(distances, min_points) <= radius,
        range(len(distances)),
    )
    return groups_to_labels(
        [members for members in components if len(members) > 1], len(distances)
    )


def hdbscan(distances, min_points=10):
    """Run HDBSCAN top-down, as defined: remove edges by decreasing mutual reachability distance."""
    if len(distances) < 2 * min_points:
        return [0] * len(distances)
    minimax = mutual_reachability_distances(distances, min_points)
    for via in range(len(distances)):
        minimax = np.minimum(minimax, np.maximum.outer(minimax[via], minimax[via]))

    def select_clusters(members, birth_density):
        remaining, stability, large_components = members, 0, [members]
        while len(large_components) == 1:
            max_distance = minimax[np.ix_(remaining, remaining)].max()
            density = 1 / max_distance if max_distance else np.inf
            connected = minimax[np.ix_(remaining, remaining)] < max_distance
            np.fill_diagonal(connected, True)
            components = (
                pd.Series(remaining).groupby(connected.argmax(axis=1)).agg(list)
            )
            large_components = [
                points for points in components if len(points) >= min_points
            ]
            retained = large_components[0] if len(large_components) == 1 else []
            stability += (len(remaining) - len(retained)) * (
                density - (birth_density or 0)
            )
            remaining = retained
        children = [select_clusters(points, density) for points in large_components]
        subtree_stability = sum(child_stability for child_stability, _ in children)
        if birth_density is not None and stability >= subtree_stability:
            return stability, [members]
        return subtree_stability, [
            cluster for _, selected in children for cluster in selected
        ]

    return groups_to_labels(
        select_clusters(list(range(len(distances))), None)[1], len(distances)
    )


def compute_classical_mds(distances, n_axes):
    centring = np.eye(len(distances)) - 1 / len(distances)
    eigenvalues, eigenvectors = np.linalg.eigh(
        -0.5 * centring @ distances**2 @ centring
    )
    coordinates = (
        eigenvectors * np.sqrt(np.where(eigenvalues > 1e-12, eigenvalues, 0))
    )[:, ::-1]
    return np.pad(coordinates, ((0, 0), (0, n_axes)))[:, :n_axes]


def top_terms(beta):
    rank = beta.groupby("topic")["beta"].rank("min", ascending=False).astype(int)
    plot_key = beta["term"] + "___" + beta["topic"].astype(str)
    return beta.assign(place=rank, plot_key=plot_key)[rank <= 10]


def pivot_two_topics(beta):
    wide = beta.pivot(index="term", columns="topic", values="beta")
    wide.columns = ["topic1", "topic2"]
    return wide.assign(log_ratio=np.log2(wide["topic2"] / wide["topic1"])).reset_index()


def term_spread(beta):
    common = pivot_two_topics(beta).query("topic1 > 0.001 or topic2 > 0.001")
    return common[common["log_ratio"].abs().rank(method="min", ascending=False) <= 30]


def shared_terms(beta):
    shared = pivot_two_topics(
        beta[beta["beta"].rank(method="min", ascending=False) <= 100]
    ).dropna()
    side = np.where(shared["topic1"] > shared["topic2"], "red", "white")
    return shared.assign(side=side).drop(columns="log_ratio")


def porter2(word):
    """Stem a word by following the published Porter2 steps, with R1 and R2 as start offsets."""
    irregular = "skis:ski skies:sky dying:die lying:lie tying:tie idly:idl gently:gentl ugly:ugli"
    exceptions = _pairs(f"{irregular} early:earli only:onli singly:singl")
    invariant = ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
    if len(word) <= 2 or word in invariant or word in exceptions:
        return exceptions.get(word, word)
    letters = list(word.removeprefix("'"))
    for i, letter in enumerate(letters):
        if letter == "y" and (i == 0 or letters[i - 1] in "aeiouy"):
            letters[i] = "Y"
    word = "".join(letters)

    def find_region(offset):
        match = re.compile("[aeiouy][^aeiouy]").search(word, offset)
        return match.end() if match else len(word)

    r1 = next(
        (len(p) for p in ("gener", "commun", "arsen") if word.startswith(p)),
        find_region(0),
    )
    r2 = find_region(r1)

    word, _ = _split_longest_suffix(word, ["'", "'s", "'s'"])
    stem, suffix = _split_longest_suffix(word, ["sses", "ied", "ies", "s", "us", "ss"])
    if suffix == "sses":
        word = stem + "ss"
    elif suffix in ("ied", "ies"):
        word = stem + ("i" if len(stem) > 1 else "ie")
    elif suffix == "s" and re.search("[aeiouy]", stem[:-1]):
        word = stem
    if word in (
        "inning",
        "outing",
        "canning",
        "herring",
        "earring",
        "proceed",
        "exceed",
        "succeed",
    ):
        return word

    stem, suffix = _split_longest_suffix(
        word, ["eed", "eedly", "ed", "edly", "ing", "ingly"]
    )
    if suffix.startswith("eed"):
        word = stem + "ee" if len(stem) >= r1 else word
    elif suffix and re.search("[aeiouy]", stem):
        word = stem
        if word.endswith(("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")):
            word = word[:-1]
        elif word.endswith(("at", "bl", "iz")) or (
            len(word) <= r1 and _ends_with_short_syllable(word)
        ):
            word += "e"
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in "aeiouy":
        word = word[:-1] + "i"

    step2 = """tional:tion enci:ence anci:ance abli:able entli:ent izer:ize ization:ize ational:ate
        ation:ate ator:ate alism:al aliti:al alli:al fulness:ful ousli:ous ousness:ous iveness:ive
        iviti:ive biliti:ble bli:ble ogi:og fulli:ful lessli:less li:"""
    step3 = (
        "tional:tion ational:ate alize:al icate:ic iciti:ic ical:ic ful: ness: ative:"
    )
    step4 = """al: ance: ence: er: ic: able: ible: ant: ement: ment: ent: ism: ate: iti: ous: ive:
        ize: ion:"""
    preceded_by = {"ogi": "l", "li": tuple("cdeghkmnrt"), "ion": ("s", "t")}
    for replacements, region in (
        (_pairs(step2), r1),
        (_pairs(step3), r1),
        (_pairs(step4), r2),
    ):
        stem, suffix = _split_longest_suffix(word, replacements)
        in_region = len(stem) >= (r2 if suffix == "ative" else region)
        if suffix and in_region and stem.endswith(preceded_by.get(suffix, "")):
            word = stem + replacements[suffix]

    stem = word[:-1]
    has_silent_e = word.endswith("e") and (
        len(stem) >= r2 or (len(stem) >= r1 and not _ends_with_short_syllable(stem))
    )
    if has_silent_e or (word.endswith("ll") and len(stem) >= r2):
        word = stem
    return word.replace("Y", "y")


def _pairs(text):
    return dict(pair.split(":") for pair in text.split())


def _split_longest_suffix(word, suffixes):
    suffix = max(filter(word.endswith, suffixes), key=len, default="")
    return word.removesuffix(suffix), suffix


def _ends_with_short_syllable(word):
    return re.search("[^aeiouy][aeiouy][^aeiouywxY]$|^[aeiouy][^aeiouy]$", word)
