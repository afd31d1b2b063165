"""Iterative-deepening A* (IDA*) for the minimum-cost edits that make conversation roles alternate.

A valid conversation is empty, or an optional system turn followed by user/assistant pairs. The
search runs this state machine over a bounded sequence of *steps*. A step is either a row, whose
transitions are single edits, or a segment of rows, whose transitions are its minimum-cost routes.

Rows are encoded as symbols: ``s``, ``u``, ``a`` or ``o`` for the role (upper case if the text is
truncated), ``x`` for a row that must be deleted, and ``$`` for the end of the conversation.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import inf
from typing import NamedTuple

START, BRIEFED, ASKED, ANSWERED, DONE = range(5)
OTHER_ROLE, UNUSABLE, END = "o", "x", "$"
# Valid pairs of consecutive roles, by their initials.
VALID_ROLE_PAIRS = ("su", "ua", "au")
DELETE_COST = 4
INSERT_COST = 3
REROLE_COST = 3
TRUNCATED_COST = 3

_KEEP_TRANSITIONS = {
    (START, "s"): BRIEFED,
    (START, "u"): ASKED,
    (BRIEFED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}


class Transition(NamedTuple):
    """A transition to state ``target``. Equal-cost paths are ordered lexicographically by label."""

    label: str | int
    cost: int
    target: int
    advances: bool = True


# The outgoing transitions of each state except DONE, sorted by label.
Step = Sequence[Sequence[Transition]]


class ShortestPathSearch:
    """IDA* search for minimum-cost paths through all ``steps`` to the state ``goal``.

    ``surcharges`` tighten the heuristic. Each is an extra cost that every path incurs from that
    step onward, on top of the step's cheapest transition.
    """

    def __init__(
        self, steps: Sequence[Step], goal: int, surcharges: Sequence[int] = ()
    ) -> None:
        if goal < ASKED:
            # The first two states cannot be re-entered, so prune transitions past the goal.
            # The remaining edits are forced, so surcharges are not needed.
            steps = [
                [[e for e in edges if e.target <= goal] for edges in step]
                for step in steps
            ]
            surcharges = ()
        min_costs = [
            min(
                (edge.cost for edges in step for edge in edges if edge.advances),
                default=inf,
            )
            for step in steps
        ]
        for position, surcharge in enumerate(surcharges):
            min_costs[position] += surcharge
        self._steps, self._goal = steps, goal
        self._floors = [*accumulate(reversed(min_costs))][::-1]
        # Transposition table: the minimum budget needed at each node where a search failed.
        self.failed: dict[tuple[int, int], float] = {}

    def path_from(self, entry: int) -> list[Transition] | None:
        """Return the first path found by iterative deepening, or None if there is no path."""
        while (bound := self._estimate(0, entry)) < inf:
            if (reversed_path := self._descend(0, entry, bound)) is not None:
                return reversed_path[::-1]
        return None

    def _estimate(self, position: int, state: int) -> float:
        if position == len(self._steps):
            return 0 if state == self._goal else inf
        return self.failed.get((position, state), self._floors[position])

    def _descend(
        self, position: int, state: int, budget: float
    ) -> list[Transition] | None:
        if position == len(self._steps):
            return []
        min_budget = inf
        for edge in self._steps[position][state]:
            next_node = position + edge.advances, edge.target
            if edge.cost + self._estimate(*next_node) <= budget:
                if (
                    reversed_path := self._descend(*next_node, budget - edge.cost)
                ) is not None:
                    reversed_path.append(edge)
                    return reversed_path
            min_budget = min(min_budget, edge.cost + self._estimate(*next_node))
        self.failed[position, state] = min_budget
        return None


def cheapest_edits(symbols: str, entry: int, goal: int) -> list[dict]:
    """Return the minimum-cost edit sequence from state ``entry`` to state ``goal``.

    Each item has the ``edit`` label, its ``cost``, the ``row`` it consumes and the ``role`` it sets.
    """
    edits, row = [], 0
    for edge in ShortestPathSearch(
        _row_steps(symbols), goal, _count_role_conflicts(symbols)
    ).path_from(entry):
        if edge.target != DONE:
            role = "user" if edge.target == ASKED else "assistant"
            edits.append(
                {
                    "edit": edge.label,
                    "cost": edge.cost,
                    "row": row if edge.advances else None,
                    "role": role if edge.label in "IR" else None,
                }
            )
        row += edge.advances
    return edits


def routes_through_rows(symbols: str) -> list[dict]:
    """Return the minimum-cost route between each pair of states for one conversation segment."""
    return _find_routes(_row_steps(symbols), _count_role_conflicts(symbols))


def routes_through_stretches(stretches: Sequence[Sequence[dict]]) -> list[dict]:
    """Combine the routes of adjacent segments into minimum-cost routes across all of them."""
    steps = [[[] for _ in range(DONE)] for _ in stretches]
    for step, routes in zip(steps, stretches):
        for rank, route in enumerate(routes):
            step[route["entry"]].append(Transition(rank, route["cost"], route["goal"]))
    return _find_routes(steps)


def _find_routes(steps: Sequence[Step], surcharges: Sequence[int] = ()) -> list[dict]:
    """Return routes sorted by entry state and edits; ``via`` lists the states at step boundaries.

    Every route ends by consuming the last row, so none is a prefix of another, and whole
    conversations are ordered by their first differing segment.
    """
    paths = []
    for goal in {edge.target for edges in steps[-1] for edge in edges if edge.advances}:
        search = ShortestPathSearch(steps, goal, surcharges)
        paths += [
            (entry, path) for entry in range(DONE) if (path := search.path_from(entry))
        ]
    return [
        {
            "entry": entry,
            "goal": path[-1].target,
            "cost": sum(edge.cost for edge in path),
            "via": [entry, *(edge.target for edge in path if edge.advances)],
        }
        for entry, path in sorted(paths)
    ]


def _row_steps(symbols: str) -> list[Step]:
    steps = {
        symbol: [_candidate_edits(symbol, state) for state in range(DONE)]
        for symbol in set(symbols)
    }
    return [steps[symbol] for symbol in symbols]


def _candidate_edits(symbol: str, state: int) -> list[Transition]:
    """Return the edits allowed at a row, in ASCII order: Delete, Insert before it, Keep, Rerole."""
    next_state = ANSWERED if state == ASKED else ASKED
    insert = Transition("I", INSERT_COST, next_state, advances=False)
    if symbol == END:
        return [Transition("", 0, DONE) if state in (START, ANSWERED) else insert]
    edges = [Transition("D", DELETE_COST, state), insert]
    if symbol != UNUSABLE:
        penalty = TRUNCATED_COST * symbol.isupper()
        if (state, symbol.lower()) in _KEEP_TRANSITIONS:
            edges.append(
                Transition("K", penalty, _KEEP_TRANSITIONS[state, symbol.lower()])
            )
        edges.append(Transition("R", REROLE_COST + penalty, next_state))
    return edges


def _count_role_conflicts(symbols: str) -> list[int]:
    """Return per-row surcharges for adjacent rows whose invalid role pair requires an edit.

    No row is counted in more than one pair.
    """
    surcharges, next_symbol = [0] * len(symbols), None
    for position, symbol in reversed([*enumerate(symbols)]):
        if symbol == UNUSABLE:
            continue
        if symbol.lower() in (OTHER_ROLE, END):
            next_symbol = None
        elif next_symbol and (symbol + next_symbol).lower() not in VALID_ROLE_PAIRS:
            delete_cost = DELETE_COST - TRUNCATED_COST * (
                symbol.isupper() or next_symbol.isupper()
            )
            surcharges[position], next_symbol = (
                min(INSERT_COST, REROLE_COST, delete_cost),
                None,
            )
        else:
            next_symbol = symbol
    return surcharges
