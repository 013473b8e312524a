"""Ward's hierarchical clustering of a bounded number of groups, given only their sizes and means.

The distributed operators first reduce their documents to such groups: the cells of k-means
candidates, the topics of blocks, the leaves of a hierarchy or a sample of landmarks.
"""

from typing import NamedTuple

import numpy as np

from cellartext.operators.components import find_local_components

# Relative tolerance within which merge costs count as tied, to absorb floating-point error.
_TIE_TOLERANCE = 1e-11


class Dendrogram(NamedTuple):
    """Ordered merges of group ``b`` into ``a < b``, each adding ``cost`` to the sum of squares."""

    n_groups: int
    a: np.ndarray
    b: np.ndarray
    cost: np.ndarray

    def cut(self, k: int) -> np.ndarray:
        """Assign the groups to at most ``k`` clusters, numbered from 0 by lowest group index."""
        merges = slice(max(self.n_groups - k, 0))
        roots = find_local_components(self.n_groups, self.a[merges], self.b[merges])
        return np.unique(roots, return_inverse=True)[1]


def gram_to_squared_distances(gram: np.ndarray) -> np.ndarray:
    """Convert a Gram matrix to pairwise squared Euclidean distances."""
    return np.maximum(np.add.outer(gram.diagonal(), gram.diagonal()) - gram - gram.T, 0)


def agglomerate(squared_distances: np.ndarray, sizes: np.ndarray) -> Dendrogram:
    """Cluster groups with positive ``sizes`` by Ward linkage. Ties go to the lowest index pair."""
    sizes, n_groups = np.array(sizes, float), len(sizes)
    costs = squared_distances / np.add.outer(1 / sizes, 1 / sizes)
    np.fill_diagonal(costs, np.inf)
    tree = Dendrogram(
        n_groups, *(np.zeros(max(n_groups - 1, 0), t) for t in (int, int, float))
    )
    for step in range(n_groups - 1):
        a, b = divmod(np.argmax(costs <= costs.min() * (1 + _TIE_TOLERANCE)), n_groups)
        tree.a[step], tree.b[step], tree.cost[step] = a, b, costs[a, b]
        # Update the merge costs with the Lance-Williams (1967) recurrence.
        pooled = (
            (sizes[a] + sizes) * costs[a]
            + (sizes[b] + sizes) * costs[b]
            - sizes * costs[a, b]
        )
        costs[a] = costs[:, a] = np.maximum(pooled, 0) / (sizes[a] + sizes[b] + sizes)
        costs[b] = costs[:, b] = np.inf
        sizes[a] += sizes[b]
    return tree
