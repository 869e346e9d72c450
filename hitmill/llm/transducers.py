"""Sequential weighted finite-state transducers and their composition."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self


class Arc(NamedTuple):
    """A transition: the next state, the output symbol and a multiplier for the symbol's weight."""

    state: Hashable
    output: int
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transition table with exactly one arc per state and symbol. State 0 is the start state."""

    arcs: Sequence[Sequence[Arc]]

    @classmethod
    def from_rule(
        cls, start: Hashable, rule: Callable[[Hashable, int], Arc], n_symbols: int
    ) -> Self:
        """Build the table by applying `rule` from `start`. The reachable set must be finite."""
        states, state_ids, table = [start], {start: 0}, []
        for state in states:
            arcs = [rule(state, symbol) for symbol in range(n_symbols)]
            for arc in arcs:
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            table.append(
                [Arc(state_ids[arc.state], int(arc.output), arc.weight) for arc in arcs]
            )
        return cls(table)

    def compose(self, other: Self) -> Self:
        """Return a transducer that applies `other` to the output of this one."""

        def composed_rule(states: tuple[int, int], symbol: int) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return self.from_rule((0, 0), composed_rule, len(self.arcs[0]))

    def path(self, symbols: Iterable[int]) -> Iterator[Arc]:
        """Yield the arc taken for each input symbol."""
        state = 0
        for symbol in symbols:
            arc = self.arcs[state][symbol]
            state = arc.state
            yield arc
