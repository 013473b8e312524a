"""Matrix-free eigensolver for a symmetric matrix where each matrix product is a Spark job.

A block Krylov method needs only a few such jobs. Its *search space* is a tall-and-skinny matrix:
the left half of the columns holds the basis vectors, and the right half their products with the
matrix. The solver uses only the Gram matrix of those columns, so the space can be distributed.
"""

import logging
from collections.abc import Callable
from typing import Protocol

import numpy as np

log = logging.getLogger(__name__)

SEED = 2020
MAX_PASSES = 100
# A search space retains the basis vectors of RETAINED_PASSES passes. MAX_LOCAL_CELLS is the budget
# for the number of basis vector entries that a local space adds per pass.
RETAINED_PASSES = 8
MAX_LOCAL_CELLS = 2**21


class SearchSpace(Protocol):
    """A subspace that starts as ``2 * width`` random columns.

    Each pass adds up to ``width`` basis vectors.
    """

    width: int

    def inner_products(self) -> np.ndarray:
        """Return the Gram matrix of the columns."""

    def extend(self, keep: np.ndarray, new: np.ndarray) -> None:
        """Apply the matrix to ``columns @ new`` and rebuild the columns with :func:`extended`."""


def extended(
    columns: np.ndarray, product: np.ndarray, keep: np.ndarray, new: np.ndarray
) -> np.ndarray:
    """Build rows of the next search space from the same rows of ``columns`` and ``product``."""
    basis, products = np.hsplit(columns, 2)
    return np.hstack([basis @ keep, columns @ new, products @ keep, product])


class LocalSpace:
    """An in-memory search space. The caller must check that ``size`` is small enough."""

    def __init__(
        self, multiply: Callable[[np.ndarray], np.ndarray], size: int, width: int
    ) -> None:
        self.width = min(size, width, max(6, MAX_LOCAL_CELLS // size))
        initial_basis = np.linalg.qr(
            np.random.default_rng(SEED).normal(size=(size, self.width))
        ).Q
        self.columns = np.hstack([initial_basis, initial_basis])
        self._multiply = multiply

    def inner_products(self) -> np.ndarray:
        """See :class:`SearchSpace`."""
        return self.columns.T @ self.columns

    def extend(self, keep: np.ndarray, new: np.ndarray) -> None:
        """See :class:`SearchSpace`."""
        self.columns = extended(
            self.columns, self._multiply(self.columns @ new), keep, new
        )


def leading_eigenpairs(
    space: SearchSpace, k: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues, and their eigenvectors as weights of the columns.

    Each pass solves the eigenproblem projected onto the space, then extends the space with the
    residuals of the leading Ritz vectors. If the matrix has fewer than ``k`` rows, the result is
    zero-padded.
    """
    keep = np.empty((space.width, 0))
    new = np.eye(2 * space.width, space.width)
    for step in range(MAX_PASSES):
        space.extend(keep, new)
        gram = space.inner_products()
        values, ritz_vectors = _solve_rayleigh_ritz(gram)
        residuals = np.vstack([-ritz_vectors * values, ritz_vectors])[:, : space.width]
        residual_gram = residuals.T @ gram @ residuals
        residual_norms = np.sqrt(np.abs(residual_gram.diagonal()[:k]))
        log.debug("Eigenvector pass %d: errors %s", step, residual_norms)
        # Norms derived from inner products are only accurate to half of a double's digits.
        noise_floor = 1e-7 * np.abs(values).max() + 1e-12
        if (residual_norms <= tolerance * np.abs(values[:k]) + noise_floor).all():
            break
        keep = ritz_vectors[:, : (RETAINED_PASSES - 1) * space.width]
        new = residuals @ _compute_orthonormal_weights(
            residual_gram, shortest=noise_floor / 2
        )
    else:
        raise ArithmeticError(
            f"The eigenvectors have not converged after {MAX_PASSES} passes."
        )
    n_missing = max(0, k - len(values))
    weights = np.pad(ritz_vectors[:, :k], ((0, len(ritz_vectors)), (0, n_missing)))
    return np.pad(values[:k], (0, n_missing)), weights


def _solve_rayleigh_ritz(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values, largest first, and the Ritz vectors as weights of the basis."""
    overlap, projected = np.hsplit(gram[: len(gram) // 2], 2)
    orthonormal = _compute_orthonormal_weights(overlap, shortest=0.01)
    values, rotation = np.linalg.eigh(orthonormal.T @ projected @ orthonormal)
    return values[::-1], orthonormal @ rotation[:, ::-1]


def _compute_orthonormal_weights(gram: np.ndarray, shortest: float) -> np.ndarray:
    """Return weights that orthonormalize the columns with this Gram matrix.

    Directions with a singular value of at most ``shortest`` are dropped.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_significant = eigenvalues > shortest**2
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
