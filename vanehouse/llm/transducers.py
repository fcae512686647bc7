"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights multiply along a path, and the highest-weight path is selected (the max-times semiring).
"""

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

Arc = tuple[str, float, Hashable]
"""An (output symbol, weight, next state) tuple."""


@dataclass(frozen=True)
class Transducer:
    """``arcs[state][symbol]`` lists transitions. The start state is 0; final weight 0 rejects."""

    arcs: list[dict[str, list[Arc]]]
    finals: list[float]

    @classmethod
    def explore(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        get_arcs: Callable[[Hashable, str], Iterable[Arc]],
        final: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer from the states reachable from ``start`` via ``get_arcs``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({symbol: [] for symbol in alphabet})
            for symbol, outgoing in arcs[-1].items():
                for output, weight, target in get_arcs(state, symbol):
                    if target not in state_ids:
                        state_ids[target] = len(states)
                        states.append(target)
                    outgoing.append((output, weight, state_ids[target]))
        return cls(arcs, [float(final(state)) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def get_arcs(pair: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for intermediate, weight, target in self.arcs[pair[0]][symbol]:
                for output, other_weight, other_target in other.arcs[pair[1]][
                    intermediate
                ]:
                    yield output, weight * other_weight, (target, other_target)

        return Transducer.explore(
            self.arcs[0],
            (0, 0),
            get_arcs,
            lambda pair: self.finals[pair[0]] * other.finals[pair[1]],
        )

    def best_path(
        self, symbols: Sequence[str], strengths: Sequence[float]
    ) -> tuple[float, tuple[str, ...]]:
        """Return the best accepting path's weight (0 if none) and the outputs of its rewrites.

        Rewriting a symbol to a different one also multiplies the weight by the input's strength.
        """
        paths = {0: (1.0, ())}
        for symbol, strength in zip(symbols, strengths, strict=True):
            next_paths = {}
            for state, (path_weight, rewrites) in paths.items():
                for output, weight, target in self.arcs[state][symbol]:
                    if output == symbol:
                        path = (path_weight * weight, rewrites)
                    else:
                        path = (path_weight * weight * strength, (*rewrites, output))
                    next_paths[target] = max(path, next_paths.get(target, path))
            paths = next_paths
        final_paths = (
            (weight * self.finals[state], outputs)
            for state, (weight, outputs) in paths.items()
        )
        return max(final_paths, default=(0.0, ()))
