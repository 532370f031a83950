"""Composable, deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

Arc = tuple[Hashable, Hashable, float]


@dataclass(frozen=True)
class Transducer:
    """A transition table where `arcs[state][symbol]` is (next state, output symbol, weight). The start state is 0."""

    arcs: tuple[dict[Hashable, Arc], ...]

    @classmethod
    def from_rule(
        cls,
        rule: Callable[[Hashable, Hashable], Arc],
        start: Hashable,
        alphabet: Sequence,
    ) -> "Transducer":
        """Build a transducer by evaluating `rule(state, symbol)` for every state reachable from `start`."""
        states, state_ids, arcs = [start], {start: 0}, []
        while len(arcs) < len(states):
            state, transitions = states[len(arcs)], {}
            for symbol in alphabet:
                next_state, output_symbol, weight = rule(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                transitions[symbol] = state_ids[next_state], output_symbol, weight
            arcs.append(transitions)
        return cls(tuple(arcs))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into `other` and multiplies their weights."""

        def composed_rule(state: tuple[int, int], symbol: Hashable) -> Arc:
            first_state, intermediate_symbol, first_weight = self.arcs[state[0]][symbol]
            second_state, output_symbol, second_weight = other.arcs[state[1]][
                intermediate_symbol
            ]
            return (
                (first_state, second_state),
                output_symbol,
                first_weight * second_weight,
            )

        return Transducer.from_rule(composed_rule, (0, 0), list(self.arcs[0]))

    def run(self, symbols: Iterable[Hashable]) -> Iterator[tuple[Hashable, float]]:
        """Yield the output symbol and weight for each input symbol."""
        arcs, state = self.arcs, 0
        for symbol in symbols:
            state, output_symbol, weight = arcs[state][symbol]
            yield output_symbol, weight
