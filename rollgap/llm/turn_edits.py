"""Find the minimum-cost edits that make a sequence of turns a valid dialogue, using min-plus matrix products.

A valid dialogue is either empty, or an optional system turn followed by one or more user/assistant pairs. A four-state
automaton accepts it. Each turn is represented by a *symbol*: the initial of its role, and its fault. A *transition*
holds the minimum-cost edits for a span of turns between every pair of states. Transitions can be multiplied, so a run
of n equal symbols uses exponentiation by squaring with cached powers instead of n steps.

Edits are encoded as letters: Delete, Insert, Keep and Rerole (change the role). Ties are broken lexicographically.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import groupby
from math import inf
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Maps (state, role initial) to the next state. Any other combination is invalid.
_NEXT_STATE = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)

# A third consecutive insertion would only return to the state reached after the first.
_INSERTIONS = ("", "I", "II")

Symbol = tuple[str, str | None]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping is free, and a truncated turn that is not deleted adds a ``truncated`` penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "costs must not be negative, and an insertion must cost something"
            )

    def of(self, edit: str, fault: str | None) -> int:
        """Return the cost of editing a turn with the given fault, or of inserting a turn before it."""
        base_cost = {"D": self.delete, "I": self.insert, "K": 0, "R": self.rerole}[edit]
        return base_cost + (
            self.truncated if fault == "truncated" and edit in "KR" else 0
        )


def expected_role(state: int) -> str:
    """Return the role for a turn that is inserted or has its role changed in ``state``."""
    return "assistant" if state == AFTER_USER else "user"


def next_state(state: int, edits: str, role_initial: str = "") -> int | None:
    """Return the state after applying ``edits`` at a turn with ``role_initial``, or None if it cannot be kept there."""
    for edit in edits.replace("D", ""):
        state = _NEXT_STATE.get(
            (state, role_initial if edit == "K" else expected_role(state)[0])
        )
    return state


class Transition(NamedTuple):
    """The minimum-cost paths through a span of turns, as matrices indexed by source state and then target state.

    Attributes:
        costs: The cost of each path, or infinity if there is no path.
        ranks: The lexicographic rank of each path among those with the same source state. No path is a prefix of
            another, so ranks break ties regardless of later edits.
        choices: The edits for a single turn, or the intermediate state between the factors for a product.
        factors: The two operands if this transition is a product, otherwise empty.
    """

    costs: Sequence[Sequence[float]]
    ranks: Sequence[Sequence[int]]
    choices: Sequence[Sequence] = ()
    factors: tuple[Transition, ...] = ()

    @classmethod
    def of_best(
        cls, paths: list[list[tuple]], factors: tuple[Transition, ...] = ()
    ) -> Transition:
        """Build a transition from the (cost, sort key, choice) of the best path between each pair of states."""
        costs, keys, choices = zip(*(zip(*row) for row in paths))
        return cls(
            costs, [list(map(sorted(row).index, row)) for row in keys], choices, factors
        )

    def then(self, other: Transition) -> Transition:
        """Return the min-plus product: this transition followed by ``other``."""

        def join_paths(source: int, via: int, target: int) -> tuple:
            cost = self.costs[source][via] + other.costs[via][target]
            return cost, (self.ranks[source][via], other.ranks[via][target]), via

        paths = [
            [
                min(join_paths(source, via, target) for via in STATES)
                for target in STATES
            ]
            for source in STATES
        ]
        return Transition.of_best(paths, (self, other))

    def unroll(self, source: int, target: int) -> Iterator[tuple[Transition, int, int]]:
        """Yield the leaf transitions in order, each with its source and target states on the best path."""
        stack = [(self, source, target)]
        while stack:
            transition, source, target = step = stack.pop()
            if transition.factors:
                (first, second), via = (
                    transition.factors,
                    transition.choices[source][target],
                )
                stack += (second, via, target), (first, source, via)
            else:
                yield step


class TransitionBuilder:
    """Builds transitions for one set of edit costs, caching each symbol's transitions for power-of-two run lengths."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self._powers: dict[Symbol, list[Transition]] = {}
        self._closing = self._cheapest(
            [
                (state, START, edits)
                for state in STATES
                for edits in _INSERTIONS
                if next_state(state, edits) in _ACCEPTING_STATES
            ]
        )

    def transition(self, symbols: Sequence[Symbol], is_final: bool) -> Transition:
        """Return the transition for a span of turns. If ``is_final``, it completes the dialogue and ends in ``START``."""
        runs = ((symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols))
        powers = [
            self._power(symbol, bit)
            for symbol, n in runs
            for bit in range(n.bit_length())
            if n >> bit & 1
        ]
        return reduce(Transition.then, [*powers, self._closing] if is_final else powers)

    def edits(
        self,
        symbols: Sequence[Symbol],
        is_final: bool = True,
        source: int = START,
        target: int = START,
    ) -> str:
        """Return the minimum-cost edit string between two states, by default for a whole conversation."""
        return "".join(
            leaf.choices[i][j]
            for leaf, i, j in self.transition(symbols, is_final).unroll(source, target)
        )

    def _power(self, symbol: Symbol, bit: int) -> Transition:
        powers = self._powers.setdefault(symbol, [])
        while len(powers) <= bit:
            powers.append(
                powers[-1].then(powers[-1]) if powers else self._single(*symbol)
            )
        return powers[bit]

    def _single(self, role_initial: str, fault: str | None) -> Transition:
        allowed_edits = "D" if fault in ("blank", "duplicate") else "DKR"
        candidates = [
            insertions + edit for insertions in _INSERTIONS for edit in allowed_edits
        ]
        return self._cheapest(
            [
                (state, next_state(state, edits, role_initial), edits)
                for state in STATES
                for edits in candidates
            ],
            fault,
        )

    def _cheapest(
        self, candidates: list[tuple[int, int | None, str]], fault: str | None = None
    ) -> Transition:
        paths = [[(inf, "", "")] * len(STATES) for _ in STATES]
        for source, target, edits in candidates:
            if target is not None:
                cost = float(sum(self.costs.of(edit, fault) for edit in edits))
                paths[source][target] = min(paths[source][target], (cost, edits, edits))
        return Transition.of_best(paths)
