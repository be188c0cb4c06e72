"""An array-backed suffix automaton over the words in a shard of passages."""

from typing import NamedTuple

import numpy as np

from tidewatt.llm.arrays import offsets_to_row_indices

UNKNOWN_SYMBOL = -1

_SYMBOL_BITS = 32


class SuffixAutomaton(NamedTuple):
    """Recognizes every substring of an ``n``-symbol sequence with at most ``2n`` states and ``3n`` transitions.

    Each state represents the substrings that share a set of end positions. ``longest`` is the length of
    its longest substring, ``link`` its suffix link, and ``first_end`` its first end position. ``moves``
    holds the sorted transition keys, each packing a state and a symbol, and ``targets`` their next states.
    """

    longest: np.ndarray
    link: np.ndarray
    first_end: np.ndarray
    moves: np.ndarray
    targets: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> "SuffixAutomaton":
        """Build the automaton in linear time using the online algorithm of Blumer et al. (1985)."""
        longest = [0]
        link = [-1]
        first_end = [-1]
        transitions = [{}]
        last = 0
        for position, symbol in enumerate(symbols.tolist()):
            state, last = last, len(transitions)
            longest.append(position + 1)
            link.append(0)
            first_end.append(position)
            transitions.append({})
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = link[state]
            if state < 0:
                continue
            target = transitions[state][symbol]
            if longest[target] == longest[state] + 1:
                link[last] = target
                continue
            clone = len(transitions)
            longest.append(longest[state] + 1)
            link.append(link[target])
            first_end.append(first_end[target])
            transitions.append(transitions[target].copy())
            link[target] = link[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = link[state]
        keys = np.array(
            [
                state << _SYMBOL_BITS | symbol
                for state, edges in enumerate(transitions)
                for symbol in edges
            ]
        )
        targets = np.array(
            [target for edges in transitions for target in edges.values()], np.int32
        )
        order = np.argsort(keys)
        return cls(
            *(np.array(a, np.int32) for a in (longest, link, first_end)),
            keys[order],
            targets[order]
        )

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, max_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match, capped at ``max_length`` symbols, ending at each position of each row.

        Returns each match's length and the end of its first occurrence in the indexed sequence.
        Vectorized across rows: at each step, a row either consumes a symbol or follows a suffix link.
        """
        lengths, states = np.zeros((2, len(symbols)), dtype=np.int64)
        row_end = bounds[1:][offsets_to_row_indices(bounds)]
        position = bounds[:-1][np.diff(bounds) > 0]
        state, length = np.zeros((2, len(position)), dtype=np.int64)
        while len(position):
            key = state << _SYMBOL_BITS | symbols[position]
            transition = np.minimum(
                np.searchsorted(self.moves, key), len(self.moves) - 1
            )
            found = self.moves[transition] == key
            consumed = found | (state == 0)
            state = np.where(
                found, self.targets[transition], np.maximum(self.link[state], 0)
            ).astype(np.int64)
            length = np.where(found, length + 1, self.longest[state])
            follow_link = (length > max_length) & (
                self.longest[self.link[state]] >= max_length
            )
            state = np.where(follow_link, self.link[state], state)
            length = np.minimum(length, max_length)
            lengths[position], states[position] = length, state
            active = position + consumed < row_end[position]
            position = (position + consumed)[active]
            state = state[active]
            length = length[active]
        return lengths, self.first_end[states]
