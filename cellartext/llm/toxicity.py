"""Toxicity scoring with a k-nearest-neighbour classifier over labelled examples.

Every word of every example is indexed. A text's nearest examples, by exact cosine similarity of
tf-idf vectors, cast distance-weighted votes and are returned as evidence. Platt scaling, fitted by
cross-validation on the examples, converts the vote into a probability.

A few words can make a long text toxic, but with plain tf-idf its neighbours would only share its
topic. A word's IDF is therefore boosted to the extent that the labels show a significant
association with toxic texts. All other words keep their IDF, and none are dropped.

The model is fitted on a bounded sample and broadcast, so scoring needs no shuffle.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.llm import set_sketch
from cellartext.llm.arrays import (
    to_struct_array,
    make_text_udf,
    broadcast_with_worker_cache,
)
from cellartext.llm.block_max import BlockMaxIndex, Neighbours
from cellartext.llm.columns import with_struct_fields
from cellartext.llm.shingles import compute_shingle_sets
from cellartext.llm.terms import count_terms, term_counts, to_tfidf_vectors
from cellartext.operators.batches import SparseRows, to_array_column
from cellartext.operators.ragged import to_list_array, get_parent_indices
from cellartext.operators.storing import materialize

# Maximum total size of the examples' word counts, which are broadcast.
MAX_EXAMPLE_BYTES = 256 * 2**20
# A word's association with toxicity only counts beyond this many standard errors.
CONFIDENCE_Z_SCORE = 3.5
# A neighbour's vote has weight cosine / (distance + DISTANCE_EPSILON).
DISTANCE_EPSILON = 1e-6
# Each class gets a small prior vote to temper weak evidence, and a share of every vote to allow
# for label noise.
PRIOR_VOTE, DOUBT = 0.1, 0.01
# The minimum slope ensures that a duplicate of an example gets its label, however noisy the rest are.
SLOPE_BOUNDS = (0.5, 20.0)
N_FOLDS = 5
# Examples that match on any of this many MinHashes (pairs of sketch registers) are near-duplicates.
_N_MINHASHES = 8
_EXAMPLE_SCHEMA = "words string, counts array<bigint>, marks array<bigint>"
_SCORE_SCHEMA = (
    "score double, evidence array<struct<doc_id: bigint, toxic: int, cosine: double>>"
)


class ToxicityModel(NamedTuple):
    """The examples' full word counts, ordered by id, and the calibration parameters.

    ``weights`` has one entry per ``vocabulary`` word and a final one for out-of-vocabulary words.
    """

    vocabulary: pa.Array
    weights: np.ndarray
    examples: SparseRows
    doc_ids: np.ndarray
    labels: np.ndarray
    k: int
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5000,
    emphasis: float = 2,
    k: int = 10,
) -> ToxicityModel:
    """Fit a model on ``(doc_id, text)`` documents and ``(doc_id, toxic)`` training labels.

    Up to ``max_examples`` labelled ids are sampled by hash. A word's IDF is multiplied by its lift
    to the power ``emphasis``; 0 gives plain tf-idf. The lift is a lower bound on the factor by which
    the word raises the odds that an example is toxic. Near-duplicates count once towards it, since
    every word of a heavily duplicated text would otherwise look significant.

    Labels with a null id, a null value or no matching document are ignored, as are extra columns.
    An id with conflicting labels is treated as toxic, and an id with several texts uses the
    lexicographically greatest. With no examples, every score is 0.
    """
    table = _sample_examples(docs, labels, max_examples)
    toxic = table["toxic"].to_numpy()
    lengths = np.asarray(pc.list_value_length(table["counts"]))
    joined_words = table["words"].combine_chunks().filter(lengths > 0)
    words = pc.split_pattern(joined_words, " ").flatten().dictionary_encode()
    entries = np.asarray(words.indices), np.asarray(pc.list_flatten(table["counts"]))
    counts = SparseRows(get_parent_indices(lengths), *entries, len(table))
    minhashes = np.asarray(pc.list_flatten(table["marks"])).reshape(-1, _N_MINHASHES)

    is_original = _is_first_occurrence(2 * minhashes + toxic[:, None])
    weights = _compute_word_weights(
        counts, len(words.dictionary) + 1, toxic, is_original, emphasis
    )
    # Near-duplicates usually share their first MinHash, so they land in the same fold.
    cv_data = _pack_counts(counts), toxic, is_original, minhashes[:, 0] % N_FOLDS
    calibration = _fit_platt_scaling(
        *_compute_out_of_fold_votes(docs.sparkSession, cv_data, emphasis, k)
    )
    doc_ids = table["doc_id"].to_numpy()
    return ToxicityModel(
        words.dictionary, weights, counts, doc_ids, toxic, k, *calibration
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full ``text``, and its nearest examples as ``evidence``.

    The score depends only on the text, so identical texts get identical scores. Duplicate rows are
    kept. A text that is null, empty or without words has no neighbours, and a text without
    neighbours scores 0. Ties between examples are broken by smallest id. Existing ``score`` and
    ``evidence`` columns are replaced, all others are preserved, and empty input produces empty
    output.
    """
    vocabulary, weights, examples, doc_ids, labels, k, slope, intercept = model

    def build_index(payload: tuple) -> tuple[pa.Array, np.ndarray, BlockMaxIndex]:
        words, word_weights, packed_counts = payload
        vectors = to_tfidf_vectors(_unpack_counts(*packed_counts), word_weights)
        return words, word_weights, BlockMaxIndex(vectors, len(word_weights))

    get_index = broadcast_with_worker_cache(
        docs.sparkSession, (vocabulary, weights, _pack_counts(examples)), build_index
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        words, word_weights, index = get_index()
        neighbours = index.nearest(
            to_tfidf_vectors(count_terms(texts, words), word_weights), k
        )
        is_found = neighbours.examples >= 0
        example_indices = neighbours.examples[is_found]
        evidence = to_struct_array(
            doc_id=doc_ids[example_indices],
            toxic=labels[example_indices],
            cosine=neighbours.similarities[is_found],
        )
        return to_struct_array(
            score=_logistic(
                slope * _compute_knn_log_odds(neighbours, labels) + intercept
            )
            * is_found.any(axis=1),
            evidence=to_list_array(evidence, is_found.sum(axis=1)),
        )

    return with_struct_fields(docs, make_text_udf(score_batch, _SCORE_SCHEMA)("text"))


def _sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> pa.Table:
    """Collect a sample in id order, with distinct ``words``, ``counts`` and MinHashes (``marks``)."""

    def extract_features(texts: pa.Array) -> pa.Array:
        counts, words = term_counts(texts)
        minhashes = set_sketch.sketch(compute_shingle_sets(texts)).view("<u4")[
            :, :_N_MINHASHES
        ]
        return to_struct_array(
            words=pc.binary_join(
                to_list_array(words.take(counts.column), counts.sizes()), " "
            ),
            counts=to_list_array(counts.value, counts.sizes()),
            marks=to_array_column(minhashes.astype(np.int64)),
        )

    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(
        F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled_docs = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = labelled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = materialize(
        with_struct_fields(
            texts, make_text_udf(extract_features, _EXAMPLE_SCHEMA)("text")
        ).drop("text")
    )
    if examples.bytes > MAX_EXAMPLE_BYTES:
        raise ValueError("The examples are too large to broadcast: lower max_examples.")
    return examples.frame.toArrow().sort_by("doc_id")


def _pack_counts(counts: SparseRows) -> list[np.ndarray]:
    """Downcast row sizes, column indices and counts to the smallest dtypes for broadcasting."""
    arrays = counts.sizes(), counts.column, counts.value
    return [array.astype(np.min_scalar_type(array.max(initial=0))) for array in arrays]


def _unpack_counts(
    sizes: np.ndarray, columns: np.ndarray, counts: np.ndarray
) -> SparseRows:
    return SparseRows(
        get_parent_indices(sizes), columns.astype(int), counts.astype(float), len(sizes)
    )


def _is_first_occurrence(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that hold the first occurrence of their key in every column."""
    first_indices = np.concatenate(
        [np.unique(column, return_index=True)[1] for column in keys.T]
    )
    return np.bincount(first_indices, minlength=len(keys)) == keys.shape[1]


def _compute_word_weights(
    counts: SparseRows,
    n_words: int,
    toxic: np.ndarray,
    is_original: np.ndarray,
    emphasis: float,
) -> np.ndarray:
    """Return smoothed IDF times ``lift ** emphasis``, using the Wilson lower bound for the lift."""
    idf = 1 + np.log(
        (1 + counts.n_rows) / (1 + np.bincount(counts.column, minlength=n_words))
    )
    doc_freq = counts.column_sums(is_original[counts.row], n_words)
    toxic_freq = counts.column_sums((is_original * toxic)[counts.row], n_words)
    adjusted_variance = (
        toxic_freq * (1 - toxic_freq / np.maximum(doc_freq, 1))
        + CONFIDENCE_Z_SCORE**2 / 4
    )
    margin = CONFIDENCE_Z_SCORE * np.sqrt(adjusted_variance)
    lower_bound = (toxic_freq + CONFIDENCE_Z_SCORE**2 / 2 - margin) / (
        doc_freq + CONFIDENCE_Z_SCORE**2
    )
    n_clean, n_toxic = np.bincount(toxic[is_original], minlength=2)
    lift = lower_bound / (1 - lower_bound) * n_clean / max(n_toxic, 1)
    return idf * np.maximum(lift, 1) ** emphasis


def _compute_out_of_fold_votes(
    spark: SparkSession, cv_data: tuple, emphasis: float, k: int
) -> list[np.ndarray]:
    """Return the out-of-fold vote and label of each deduplicated example, using one task per fold."""
    cv_broadcast = spark.sparkContext.broadcast(cv_data)

    def score_folds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_counts, toxic, is_original, folds = cv_broadcast.value
        counts = _unpack_counts(*packed_counts)
        n_words = counts.column.max(initial=0) + 1
        for fold in (fold for batch in batches for fold in batch["id"].to_pylist()):
            is_train = folds != fold
            is_test = (folds == fold) & is_original
            train_counts = counts.where(is_train)
            weights = _compute_word_weights(
                train_counts, n_words, toxic[is_train], is_original[is_train], emphasis
            )
            index = BlockMaxIndex(to_tfidf_vectors(train_counts, weights), n_words)
            neighbours = index.nearest(
                to_tfidf_vectors(counts.where(is_test), weights), k
            )
            yield pa.record_batch(
                {
                    "vote": _compute_knn_log_odds(neighbours, toxic[is_train]),
                    "toxic": toxic[is_test],
                }
            )

    votes = (
        spark.range(0, N_FOLDS, 1, N_FOLDS)
        .mapInArrow(score_folds, "vote double, toxic int")
        .toArrow()
    )
    cv_broadcast.destroy()
    return [column.to_numpy() for column in votes.columns]


def _fit_platt_scaling(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by maximising the concave log-likelihood of Platt's smoothed targets."""
    n_toxic, n_clean = toxic.sum(), (1 - toxic).sum()
    targets = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))

    def compute_residuals(slope: float, intercept: float) -> np.ndarray:
        return _logistic(slope * votes + intercept) - targets

    def fit_intercept(slope: float) -> float:
        return _find_root(
            lambda intercept: compute_residuals(slope, intercept).sum(), -500, 500
        )

    slope = _find_root(
        lambda slope: compute_residuals(slope, fit_intercept(slope)) @ votes,
        *SLOPE_BOUNDS
    )
    return slope, fit_intercept(slope)


def _find_root(func: Callable[[float], float], low: float, high: float) -> float:
    """Find the root of an increasing function by bisection, clamped to ``[low, high]``."""
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if func(mid) < 0 else (low, mid)
    return low


def _compute_knn_log_odds(neighbours: Neighbours, labels: np.ndarray) -> np.ndarray:
    """Return the log ratio of the toxic neighbours' total weight to that of the clean neighbours."""
    weights = neighbours.similarities / (1 - neighbours.similarities + DISTANCE_EPSILON)
    toxic = np.append(labels, 0)[neighbours.examples]
    smoothed_labels = toxic + DOUBT, 1 - toxic + DOUBT
    toxic_weight, clean_weight = (
        (weights * label).sum(axis=1) + PRIOR_VOTE for label in smoothed_labels
    )
    return np.log(toxic_weight / clean_weight)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
