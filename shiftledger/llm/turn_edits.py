"""Minimum-cost edits that give a conversation a valid role order, using Hirschberg's algorithm.

A valid conversation is either empty or an optional system turn followed by user/assistant turn pairs.
This is a four-state automaton. A *step* is a transition table listing each state's successors and their
costs, ordered by audit string (the initials of the edits that lead there). Each turn is a step, and
consecutive steps compose into a single step, so long conversations can be solved hierarchically.

A turn's audit string ends with that turn's own edit, so the strings are prefix-free. Of two paths through
the same turns, the one whose first half has the smaller audit string therefore sorts first overall.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

STATES = OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# Transition table: the `(next_state, cost)` pairs for each state.
Step = Sequence[Sequence[Sequence[int]]]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for truncated turns that are not deleted. Keeping a turn is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError("every edit must cost something")


class Edit(NamedTuple):
    """An edit's one-letter code, its cost, and the role it assigns, if any."""

    edit: str
    cost: int
    role: str | None = None


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose consecutive steps into a single step."""
    return [_forward_costs(steps, state) for state in STATES]


def find_min_cost_path(
    steps: Sequence[Step], start: int, end: int | None, costs: EditCosts
) -> list[int]:
    """Return the state at every step boundary of the minimum-cost path. Ties go to the smallest audit string.

    If `end` is None, the conversation ends here and the path includes the cost of `get_closing_edits`.
    """
    if end is not None:
        return [start, *_find_intermediate_states(steps, start, end), end]
    closing_step = [
        [(OPENING, _total_cost(get_closing_edits(state, costs)))] for state in STATES
    ]
    return [start, *_find_intermediate_states([*steps, closing_step], start, OPENING)]


def get_closing_edits(state: int, costs: EditCosts) -> list[Edit]:
    """Return the insertions needed to end the conversation in an accepting state."""
    if state in (OPENING, AFTER_ASSISTANT):
        return []
    role, next_state = _expected_transition(state)
    return [Edit(INSERT, costs.insert, role), *get_closing_edits(next_state, costs)]


@cache
def turn_step(initial: str, fault: str | None, costs: EditCosts) -> Step:
    """Build the step for one turn from its role's first letter and its fault."""
    transitions_by_state = (
        turn_edits(state, initial, fault, costs) for state in STATES
    )
    return [
        [(next_state, _total_cost(edits)) for next_state, edits in transitions.items()]
        for transitions in transitions_by_state
    ]


@cache
def turn_edits(
    state: int, initial: str, fault: str | None, costs: EditCosts
) -> dict[int, list[Edit]]:
    """Map each reachable state to its best edits (insertions, then the turn's own edit), in audit string order."""
    candidates, insertions = [], []
    penalty = costs.truncated if fault == TRUNCATED else 0
    # A third insertion would only return to the state reached by the first.
    for _ in range(3):
        role, next_state = _expected_transition(state)
        candidates.append(([*insertions, Edit(DELETE, costs.delete)], state))
        if fault not in (BLANK, DUPLICATE):
            role_edit = (
                Edit(KEEP, penalty)
                if initial == role[0]
                else Edit(REROLE, costs.rerole + penalty, role)
            )
            candidates.append(([*insertions, role_edit], next_state))
            if initial == "s" and state == OPENING:
                candidates.append(([Edit(KEEP, penalty)], AFTER_SYSTEM))
        insertions = [*insertions, Edit(INSERT, costs.insert, role)]
        state = next_state
    best_edits: dict[int, list[Edit]] = {}
    for edits, next_state in sorted(
        candidates,
        key=lambda candidate: (_total_cost(candidate[0]), _format_audit(candidate[0])),
    ):
        best_edits.setdefault(next_state, edits)
    return dict(sorted(best_edits.items(), key=lambda item: _format_audit(item[1])))


def _find_intermediate_states(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """Find the states between steps: pick the midpoint by forward and backward cost, then recurse on each half."""
    if len(steps) < 2:
        return []
    left = steps[: len(steps) // 2]
    right = steps[len(steps) // 2 :]
    remaining_costs = _backward_costs(right, end)
    state, _ = min(
        _forward_costs(left, start),
        key=lambda state_cost: state_cost[1] + remaining_costs[state_cost[0]],
    )
    return [
        *_find_intermediate_states(left, start, state),
        state,
        *_find_intermediate_states(right, state, end),
    ]


def _forward_costs(steps: Sequence[Step], start: int) -> list[tuple[int, int]]:
    """Return each reachable state with its minimum cost, ordered by the smallest audit string at that cost."""
    state_costs = {start: 0}
    for step in steps:
        next_costs: dict[int, int] = {}
        for state, cost in state_costs.items():
            for next_state, step_cost in step[state]:
                if cost + step_cost < next_costs.get(next_state, math.inf):
                    # Paths are visited in audit string order, so reinsert a cheaper one at the end to keep that order.
                    next_costs.pop(next_state, None)
                    next_costs[next_state] = cost + step_cost
        state_costs = next_costs
    return list(state_costs.items())


def _backward_costs(steps: Sequence[Step], end: int) -> list[float]:
    """Return the minimum cost from each state through the steps to `end`."""
    remaining_costs = [0 if state == end else math.inf for state in STATES]
    for step in reversed(steps):
        remaining_costs = [
            min(cost + remaining_costs[next_state] for next_state, cost in transitions)
            for transitions in step
        ]
    return remaining_costs


def _expected_transition(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after its turn."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _total_cost(edits: list[Edit]) -> int:
    return sum(edit.cost for edit in edits)


def _format_audit(edits: list[Edit]) -> str:
    return "".join(edit.edit for edit in edits)
