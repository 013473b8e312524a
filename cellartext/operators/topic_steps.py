"""Topic model update steps that run inside a task. All matrices have one row per topic."""

from itertools import combinations_with_replacement

import numpy as np

from cellartext.operators.batches import SparseRows

# Dirichlet priors, as pseudo-counts per topic in a document and per term in a topic.
MIXTURE_PRIOR = 0.1
TERM_PRIOR = 0.01
# A mixture has converged once no proportion's relative change in a step exceeds this tolerance.
# The remaining error is on the order of its square.
MIXTURE_TOLERANCE = 1e-4
MAX_MIXTURE_STEPS = 100
_UNDAMPED_STEPS = 6
# Dirichlet concentration of the initial model's random mixtures, and its number of EM iterations.
_START_CONCENTRATION, _START_STEPS = 0.4, 40


def compute_expected_counts(
    cells: SparseRows, mixtures: np.ndarray, cell_betas: np.ndarray
) -> np.ndarray:
    """Run the E-step, distributing each document-term count across the topics."""
    joint = mixtures.take(cells.row, axis=1)
    joint *= cell_betas
    joint *= cells.value / joint.sum(axis=0)
    return joint


def term_counts(cells: SparseRows, expected_counts: np.ndarray) -> np.ndarray:
    """Sum each topic's expected counts by term."""
    return np.array(
        [cells.column_sums(topic_counts, 0) for topic_counts in expected_counts]
    )


def infer_mixtures(cells: SparseRows, betas: np.ndarray) -> np.ndarray:
    """Return the MAP mixtures for fixed topics, iterating on each until it converges."""
    mixtures = np.full((len(betas), cells.n_rows), 1 / len(betas))
    active_rows = np.arange(cells.n_rows)
    for step in range(MAX_MIXTURE_STEPS):
        current = mixtures[:, active_rows]
        mixtures[:, active_rows] = updated = take_newton_step(
            current, compute_curvature_matrices(cells, current, betas), step
        )
        is_active = ~has_converged(current, updated)
        if not is_active.any():
            break
        if not is_active.all():
            cells = cells.where(is_active)
            active_rows = active_rows[is_active]
    return mixtures


def compute_curvature_matrices(
    cells: SparseRows, mixtures: np.ndarray, betas: np.ndarray
) -> np.ndarray:
    """Compute each document's curvature matrix for :func:`take_newton_step`.

    The matrix is additive over the document's cells.
    """
    sqrt_cells = cells._replace(value=np.sqrt(cells.value))
    responsibilities = compute_expected_counts(
        sqrt_cells, mixtures, betas.take(cells.column, axis=1)
    )
    row_sizes = cells.sizes()
    is_nonempty = row_sizes > 0
    row_offsets = row_sizes.cumsum() - row_sizes
    curvature = np.zeros((cells.n_rows, len(betas), len(betas)))
    for i, j in combinations_with_replacement(range(len(betas)), 2):
        sums = np.add.reduceat(
            responsibilities[i] * responsibilities[j], row_offsets[is_nonempty]
        )
        curvature[is_nonempty, i, j] = curvature[is_nonempty, j, i] = sums
    return curvature


def take_newton_step(
    mixtures: np.ndarray, curvature: np.ndarray, step: int
) -> np.ndarray:
    """Take one primal-dual Newton step towards the unique maximum of each mixture's posterior.

    After the first few steps, the update is damped so that no proportion falls by more than two
    thirds, which guarantees that the posterior increases.
    """
    counts = curvature.sum(axis=2)
    excess = (counts + MIXTURE_PRIOR).sum(axis=1, keepdims=True) * mixtures.T - counts
    regularized = curvature + np.maximum(excess, MIXTURE_PRIOR)[..., None] * np.eye(
        len(mixtures)
    )
    relative_change = np.linalg.solve(regularized, (MIXTURE_PRIOR - excess)[..., None])[
        ..., 0
    ].T
    if step < _UNDAMPED_STEPS:
        relative_change = np.maximum(relative_change, -0.95)
    else:
        relative_change = relative_change / np.maximum(
            -1.5 * relative_change.min(axis=0), 1
        )
    return _normalize_with_prior(mixtures * (1 + relative_change), 0, axis=0)


def has_converged(previous: np.ndarray, current: np.ndarray) -> np.ndarray:
    """Check whether each mixture's largest relative change is within ``MIXTURE_TOLERANCE``."""
    return np.abs(current / previous - 1).max(axis=0) <= MIXTURE_TOLERANCE


def estimate_initial_mixtures(cells: SparseRows, k: int, seed: int) -> np.ndarray:
    """Fit an approximate model to these cells alone using EM and return its mixtures."""
    mixtures = (
        np.random.default_rng(seed)
        .dirichlet([_START_CONCENTRATION] * k, cells.n_rows)
        .T
    )
    expected_counts = mixtures.take(cells.row, axis=1) * cells.value
    row_offsets = np.searchsorted(cells.row, np.arange(cells.n_rows))
    for _ in range(_START_STEPS):
        betas = _normalize_with_prior(
            term_counts(cells, expected_counts), TERM_PRIOR, axis=1
        )
        mixtures = _normalize_with_prior(
            np.add.reduceat(expected_counts, row_offsets, axis=1), MIXTURE_PRIOR, axis=0
        )
        expected_counts = compute_expected_counts(
            cells, mixtures, betas.take(cells.column, axis=1)
        )
    return mixtures


def _normalize_with_prior(counts: np.ndarray, prior: float, axis: int) -> np.ndarray:
    smoothed = counts + prior
    return smoothed / smoothed.sum(axis, keepdims=True)
