import numpy as np
import pytest

from cellartext.operators.eigen import LocalSpace, leading_eigenpairs


@pytest.mark.parametrize("size", [1, 3, 50, 200])
@pytest.mark.parametrize(
    "spectrum", [[], [5], [2, 2, 2], [3, -90, 1e-3], np.linspace(-1, 1, 200)]
)
def test_leading_eigenpairs_converge_in_few_passes(size, spectrum):
    true_eigenvalues = np.pad(np.asarray(spectrum, float), (0, size))[:size]
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(size, size))).Q
    matrix = rotation * true_eigenvalues @ rotation.T
    multiply_calls = []

    def multiply(block):
        multiply_calls.append(block)
        return matrix @ block

    space = LocalSpace(multiply, size, width=64)
    eigenvalues, weights = leading_eigenpairs(space, 4, tolerance=1e-6)
    eigenvectors = space.columns @ weights
    np.testing.assert_allclose(
        eigenvalues, np.pad(np.sort(true_eigenvalues)[::-1], (0, 4))[:4], atol=1e-9
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-6
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.diag(np.arange(4) < size), atol=1e-8
    )
    assert len(multiply_calls) <= 6
