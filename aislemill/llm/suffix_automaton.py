"""A generalised suffix automaton over multiple token sequences (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Occurrence(NamedTuple):
    """A match of up to ``length`` tokens that ends at position ``end`` (exclusive) in one of the sequences."""

    sequence: int
    end: int
    length: int


class SuffixAutomaton:
    """Accepts every substring of the input sequences. State 0 represents the empty string.

    For each sequence, ``occurrences[s]`` records where the longest matching suffix of the strings in
    state ``s`` occurs, provided that suffix has at least ``min_length`` tokens.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], min_length: int = 1):
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        prefixes, state = [], 0
        for sequence_index, sequence in enumerate(sequences):
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, sequence_index, end))
            # End each sequence with a unique negative sentinel so that no match spans two sequences.
            state = self._extend(state, -1 - sequence_index)
        self.occurrences = self._locate(prefixes, min_length)

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching suffix after each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            state = self._moves[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, state: int, token: int) -> int:
        new_state = self._add_state({}, 0, self._longest[state] + 1)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state < 0:
            return new_state
        target = self._link[new_state] = self._moves[state][token]
        if self._longest[target] > self._longest[state] + 1:
            clone = self._add_state(
                dict(self._moves[target]), self._link[target], self._longest[state] + 1
            )
            self._link[new_state] = self._link[target] = clone
            while state >= 0 and self._moves[state][token] == target:
                self._moves[state][token] = clone
                state = self._link[state]
        return new_state

    def _locate(
        self, prefixes: list[tuple[int, int, int]], min_length: int
    ) -> list[list[Occurrence]]:
        occurrences: list[list[Occurrence]] = [[] for _ in self._moves]
        for state, sequence_index, end in prefixes:
            while self._longest[state] >= min_length:
                occurrences[state].append(
                    Occurrence(sequence_index, end, self._longest[state])
                )
                state = self._link[state]
        for state in sorted(range(1, len(occurrences)), key=self._longest.__getitem__):
            seen_sequences = {occ.sequence for occ in occurrences[state]}
            occurrences[state] += [
                occ
                for occ in occurrences[self._link[state]]
                if occ.sequence not in seen_sequences
            ]
        return occurrences
