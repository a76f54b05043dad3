"""A generalised suffix automaton over token sequences (Blumer et al., 1985 and 1987)."""

from collections.abc import Sequence

import numpy as np

from starsift.llm.ragged import RaggedArray


class SuffixAutomaton:
    """Recognises every substring of the input sequences in linear space. Token ids must be numbered from 0.

    ``ends[state]`` lists where the state's substrings end, as (sequence index, exclusive end offset).
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._next: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        prefixes = []
        for seq_idx, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, seq_idx, end))

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._next]
        self._whole: list[list[tuple[int, int]]] = [[] for _ in self._next]
        for state, seq_idx, end in prefixes:
            self.ends[state].append((seq_idx, end))
            if end == len(sequences[seq_idx]):
                self._whole[state].append((seq_idx, end))
        states_by_length = sorted(
            range(1, len(self._next)), key=self._longest.__getitem__
        )
        for state in states_by_length:
            self._whole[state] += self._whole[self._link[state]]
        for state in reversed(states_by_length):
            self.ends[self._link[state]] += self.ends[state]

        self._ends_sequence = np.array([bool(matches) for matches in self._whole])
        # The extra trailing entry maps the out-of-vocabulary token -1 to the root.
        self._first_states = np.array(
            [self._next[0].get(t, 0) for t in range(max(self._next[0], default=0) + 2)]
        )
        self._pairs = np.array(
            [
                a << 32 | b
                for sequence in sequences
                for a, b in zip(sequence, sequence[1:])
            ],
            int,
        )

    def matching_statistics(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest matching substring that ends at each token.

        Out-of-vocabulary tokens are -1. A match longer than one token ends in a known bigram, so the automaton
        only needs to be advanced at those positions.
        """
        tokens = texts.values
        states = self._first_states[tokens]
        lengths = (states > 0).astype(np.int32)
        positions = np.flatnonzero(lengths[1:] & lengths[:-1] & ~texts.firsts()[1:]) + 1
        positions = positions[
            np.isin(
                tokens[positions - 1].astype(np.int64) << 32 | tokens[positions],
                self._pairs,
            )
        ]

        matches, next_pos, state, length = [], -1, 0, 0
        for pos, token, restart in zip(
            positions.tolist(),
            tokens[positions].tolist(),
            states[positions - 1].tolist(),
        ):
            if pos != next_pos:
                state, length = restart, 1
            while token not in self._next[state]:
                state = self._link[state]
                length = self._longest[state]
            state = self._next[state][token]
            length = length + 1
            next_pos = pos + 1
            matches.append((state, length))
        states[positions], lengths[positions] = (
            np.array(matches, np.int64).reshape(-1, 2).T
        )
        return states, lengths

    def whole_sequences(
        self, states: np.ndarray, lengths: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return (start, sequence index) for every full-sequence match, given the matching statistics."""
        return [
            (pos + 1 - seq_length, seq_idx)
            for pos in np.flatnonzero(self._ends_sequence[states]).tolist()
            for seq_idx, seq_length in self._whole[states[pos]]
            if seq_length <= lengths[pos]
        ]

    def _extend(self, last: int, token: int) -> int:
        if token in self._next[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        while last >= 0 and token not in self._next[last]:
            self._next[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self._next[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._next[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(token) == target:
            self._next[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._next) - 1
