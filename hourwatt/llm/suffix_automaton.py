"""A generalised suffix automaton (Blumer et al., 1985) that accepts every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A substring index over multiple token sequences.

    State 0 represents the empty string. ``ends[state]`` lists the end positions of the state's substrings as
    (sequence index, exclusive end) pairs.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._longest = [-1], [0]
        prefixes = []
        for sequence_idx, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, sequence_idx, end))
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, sequence_idx, end in prefixes:
            while state:
                self.ends[state].append((sequence_idx, end))
                state = self._links[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each input token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def matches(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Expand a matching statistic into match lengths of at least ``min_length``, keyed by (sequence index, end)."""
        match_lengths: dict[tuple[int, int], int] = {}
        while state and length >= min_length:
            for end_position in self.ends[state]:
                match_lengths.setdefault(end_position, length)
            state = self._links[state]
            length = self._longest[state]
        return match_lengths

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._moves[last_state]:
            return self._solid_target(last_state, token)
        new_state = self._add({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._solid_target(state, token)
        return new_state

    def _solid_target(self, state: int, token: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``token``, cloning the target if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add(
            dict(self._moves[target]), self._links[target], self._longest[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
