"""Executor-side search for the minimum-cost edits that give consecutive turns a valid role order.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
Each lattice node is a (rows consumed, grammar state) pair, and each arc is an edit.

Rows are encoded as a *shape* string with one letter per row: ``s``, ``u`` or ``a`` for those roles
and ``o`` for any other, uppercase if the text is truncated, or ``x`` if the row must be deleted.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from cellartext.llm.auction import Arc, Graph, find_first_tight_path, run_auction

# Each state is named after the role of the last turn.
STATES = EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_TRANSITIONS = {
    (EMPTY, "s"): SYSTEM,
    (EMPTY, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
# Roles that must be appended to complete the conversation, indexed by final state.
_MISSING_FINAL_ROLES = ((), ("user", "assistant"), ("assistant",), ())


class EditCosts(NamedTuple):
    """Integer edit costs. Keeping a row is free, but any retained truncated row incurs a penalty."""

    delete: int = 4
    insert: int = 3
    rerole: int = 3
    truncated: int = 3

    def of_ending(self) -> list[int]:
        """Return the cost of ending the conversation in each state."""
        return [self.insert * len(roles) for roles in _MISSING_FINAL_ROLES]


class EditStep(NamedTuple):
    """An edit's one-letter code, the row it consumes (if any), the role it assigns (if any) and cost."""

    edit: str
    row: int | None
    role: str | None
    cost: int


def find_min_cost_steps(
    shape: str, entry_state: int, exit_costs: Sequence[int], costs: EditCosts
) -> tuple[list[EditStep], int]:
    """Return the minimum-cost edits from ``entry_state`` and the resulting exit state.

    ``exit_costs`` is the remaining cost after these rows, per state. Ties go to the
    lexicographically smallest sequence of edit codes.
    """
    graph, prices = _build_lattice(shape, exit_costs, costs)
    run_auction(graph, prices, entry_state, len(graph))
    *steps, exit_state = (
        arc.label
        for arc in find_first_tight_path(graph, prices, entry_state, len(graph))
    )
    return steps, exit_state


def get_final_insertions(state: int, costs: EditCosts) -> list[EditStep]:
    """Return the insertions needed to complete a conversation that ends in ``state``."""
    return [
        EditStep("I", None, role, costs.insert) for role in _MISSING_FINAL_ROLES[state]
    ]


def crossing_costs(shape: str, costs: EditCosts) -> list[tuple[int, ...]]:
    """Return the matrix of minimum costs for these rows, indexed by entry state and exit state.

    Exiting in a state other than the target is allowed at a penalty, so the auctions always
    terminate. Paying it never improves a repair, since no state can save more than one deletion and
    two insertions over another.
    """
    penalty = costs.delete + 2 * costs.insert
    costs_by_exit = []
    for target_state in STATES:
        graph, prices = _build_lattice(
            shape, [penalty * (state != target_state) for state in STATES], costs
        )
        costs_by_exit.append(
            [
                run_auction(graph, prices, entry_state, len(graph))
                for entry_state in STATES
            ]
        )
    return list(zip(*costs_by_exit))


def _build_lattice(
    shape: str, exit_costs: Sequence[int], costs: EditCosts
) -> tuple[Graph, list[int]]:
    """Build the adjacency lists, and initial prices that assume each remaining row's cheapest edit."""
    graph = [
        _build_edit_arcs(row, code, state, costs)
        for row, code in enumerate(shape)
        for state in STATES
    ]
    graph += [
        [Arc(len(graph) + len(STATES), exit_costs[state], state)] for state in STATES
    ]
    min_row_costs = (
        (
            costs.delete
            if code == "x"
            else min(costs.delete, costs.truncated * code.isupper())
        )
        for code in reversed(shape)
    )
    lower_bounds = reversed(list(accumulate(min_row_costs, initial=min(exit_costs))))
    return graph, [*(price for price in lower_bounds for _ in STATES), 0]


def _build_edit_arcs(row: int, code: str, state: int, costs: EditCosts) -> list[Arc]:
    """Build the outgoing arcs of one node, sorted by edit code."""
    row_offset = len(STATES) * row
    next_offset = len(STATES) * (row + 1)
    expected_role = "assistant" if state == USER else "user"
    steps = [
        (next_offset + state, EditStep("D", row, None, costs.delete)),
        (
            row_offset + _TRANSITIONS[state, expected_role[0]],
            EditStep("I", None, expected_role, costs.insert),
        ),
    ]
    if code != "x":
        penalty = costs.truncated * code.isupper()
        if (state, code.lower()) in _TRANSITIONS:
            steps.append(
                (
                    next_offset + _TRANSITIONS[state, code.lower()],
                    EditStep("K", row, None, penalty),
                )
            )
        steps.append(
            (
                next_offset + _TRANSITIONS[state, expected_role[0]],
                EditStep("R", row, expected_role, costs.rerole + penalty),
            )
        )
    return [Arc(head, step.cost, step) for head, step in steps]
