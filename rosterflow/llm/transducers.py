"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path, and the maximum-weight path is used (the max-times semiring).
"""

from collections.abc import Callable, Hashable, Iterable, Mapping
from dataclasses import dataclass

type State = Hashable
# (output symbol, weight, target state)
type Arc = tuple[str, float, State]


@dataclass(frozen=True)
class Transducer:
    """A start state, each state's arcs keyed by input symbol, and each state's final weight."""

    start: State
    arcs: Mapping[State, Mapping[str, list[Arc]]]
    finals: Mapping[State, float]

    @classmethod
    def build(
        cls,
        alphabet: Iterable[str],
        start: State,
        transition: Callable[[State, str], Iterable[Arc]],
        final: Callable[[State], float] = lambda _: 1.0,
    ) -> "Transducer":
        """Build the transition table for all states reachable from ``start`` through ``transition``."""
        arcs, stack = {}, [start]
        while stack:
            if (state := stack.pop()) not in arcs:
                arcs[state] = {
                    symbol: list(transition(state, symbol)) for symbol in alphabet
                }
                stack += [
                    target
                    for symbol_arcs in arcs[state].values()
                    for _, _, target in symbol_arcs
                ]
        return cls(start, arcs, {state: final(state) for state in arcs})

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which takes this transducer's output as its input."""

        def compose_arcs(states: tuple[State, State], symbol: str) -> Iterable[Arc]:
            for intermediate_symbol, weight, target in self.arcs[states[0]][symbol]:
                for output_symbol, other_weight, other_target in other.arcs[states[1]][
                    intermediate_symbol
                ]:
                    yield output_symbol, weight * other_weight, (target, other_target)

        def get_final_weight(states: tuple[State, State]) -> float:
            return self.finals[states[0]] * other.finals[states[1]]

        return self.build(
            self.arcs[self.start],
            (self.start, other.start),
            compose_arcs,
            get_final_weight,
        )

    def best_weight(self, lattice: Iterable[Iterable[tuple[str, float]]]) -> float:
        """Return the Viterbi path weight over a lattice of weighted symbols per position, or 0 if no path exists."""
        state_weights = {self.start: 1.0}
        for candidates in lattice:
            next_weights: dict[State, float] = {}
            for state, path_weight in state_weights.items():
                for symbol, symbol_weight in candidates:
                    for _, weight, target in self.arcs[state][symbol]:
                        next_weights[target] = max(
                            next_weights.get(target, 0.0),
                            path_weight * symbol_weight * weight,
                        )
            state_weights = next_weights
        return max(
            (weight * self.finals[state] for state, weight in state_weights.items()),
            default=0.0,
        )
