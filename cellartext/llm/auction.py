"""Executor-side shortest paths using the auction algorithm (Bertsekas, 1991).

Every node has a price that never exceeds an outgoing arc's cost plus the price of that arc's head.
An arc is *tight* when the two are equal, and a path of tight arcs is a shortest path. Costs must be
integers, every cycle must have positive cost, and every node must be able to reach the destination.
"""

from collections.abc import Sequence
from typing import Any, NamedTuple


class Arc(NamedTuple):
    """An outgoing edge with an optional caller-defined label."""

    head: int
    cost: int
    label: Any = None


Graph = Sequence[Sequence[Arc]]


def run_auction(graph: Graph, prices: list[int], origin: int, destination: int) -> int:
    """Raise ``prices`` in place until a tight path reaches the destination, and return its cost.

    The path is extended along the first tight arc of its last node. If there is none, that node's
    price is raised to its minimum arc cost plus head price, and the path is contracted. The prices
    remain valid for other origins.
    """
    path = [origin]
    while (node := path[-1]) != destination:
        best_arc = min(graph[node], key=lambda arc: arc.cost + prices[arc.head])
        best_price = best_arc.cost + prices[best_arc.head]
        if prices[node] == best_price:
            path.append(best_arc.head)
        else:
            prices[node] = best_price
            if node != origin:
                path.pop()
    return prices[origin] - prices[destination]


def find_first_tight_path(
    graph: Graph, prices: list[int], origin: int, destination: int
) -> list[Arc]:
    """Return the shortest path under converged prices, breaking ties by each node's arc order.

    No backtracking is needed: the auction has already tried every earlier tight arc and raised
    prices until it was no longer tight.
    """
    path, node = [], origin
    while node != destination:
        path.append(
            next(
                arc
                for arc in graph[node]
                if prices[node] == arc.cost + prices[arc.head]
            )
        )
        node = path[-1].head
    return path
