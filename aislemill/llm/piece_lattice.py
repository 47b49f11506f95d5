"""Optimal subword segmentation in a single Viterbi pass over an Aho-Corasick automaton.

After each character, the automaton's output links list the pieces that end there, and each one
relaxes the best score at that position. In a unigram model a piece adds its log-probability.
BPE scores are only merge ranks, so there a piece adds 0 if applying the merges to it and the
previous piece reproduces that pair, and negative infinity otherwise. Exactly one path then has a
finite score, and it equals the BPE encoding of the whole text (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

from aislemill.llm import arrays

# A unigram model scores an unknown character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# Maximum size of each per-worker LRU cache (automaton transitions and piece pairs).
MAX_CACHED_PAIRS = 2**18

# Longer texts use the scalar search, since they would be the only active row in most vectorised steps.
LOCKSTEP_CHARS = 256


class PieceAutomaton:
    """An Aho-Corasick automaton over code points. State 0 is the root, and piece 0 is the empty string.

    ``piece[s]`` is the index of the piece that state ``s`` represents, or 0. ``output[s]`` is the
    state of the longest piece that is a proper suffix of that state's string, or 0.
    """

    def __init__(self, pieces: Sequence[str]):
        self._moves: list[dict[int, int]] = [{}]
        terminal_states = [self._insert(piece) for piece in pieces]
        self._failure = [0] * len(self._moves)
        self.piece, self.output = np.zeros((2, len(self._moves)), np.int64)
        self.piece[terminal_states] = np.arange(len(pieces))
        queue = deque(self._moves[0].values())
        while queue:
            parent = queue.popleft()
            for code_point, state in self._moves[parent].items():
                suffix = self._failure[state] = self.step(
                    self._failure[parent], code_point
                )
                self.output[state] = (
                    suffix if self.piece[suffix] else self.output[suffix]
                )
                queue.append(state)

    def step(self, state: int, code_point: int) -> int:
        while state and code_point not in self._moves[state]:
            state = self._failure[state]
        return self._moves[state].get(code_point, 0)

    def pieces_ending_in(self, state: int) -> Iterator[int]:
        """Yield the pieces along the output links from ``state``, longest first."""
        while state:
            if piece := self.piece.item(state):
                yield piece
            state = self.output.item(state)

    def _insert(self, piece: str) -> int:
        state = 0
        for code_point in map(ord, piece):
            state = self._moves[state].setdefault(code_point, len(self._moves))
            if state == len(self._moves):
                self._moves.append({})
        return state


class PieceLattice:
    """Viterbi search over the piece lattice. Symbol ids number the pieces from 1, then all code points.

    Args:
        scores: The score of each piece.
        is_bpe: Whether the scores are BPE merge ranks.
    """

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self._scores, self._by_merges = scores, is_bpe
        self._pieces = ["", *scores]
        self._automaton = PieceAutomaton(self._pieces)
        # Index 0 is the single-character fallback, used when no candidate piece remains.
        self._lengths = np.array([1, *map(len, scores)])
        self._log_probabilities = np.array(
            [min(scores.values()) - UNKNOWN_PENALTY, *scores.values()]
        )
        self._step, self._merge_gain = _PairCache(self._automaton.step), _PairCache(
            self._try_merges
        )

    def spelling(self, symbol: int) -> str:
        return (
            self._pieces[symbol]
            if symbol < len(self._pieces)
            else chr(symbol - len(self._pieces))
        )

    def best_paths(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best-path symbols for a batch of texts, and each text's offset into them."""
        is_long = np.diff(offsets) > LOCKSTEP_CHARS
        end_symbols = self._search_together(
            code_points, offsets, np.flatnonzero(~is_long)
        )
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            end_symbols[start:end] = self._search_alone(code_points[start:end].tolist())
        return end_symbols[end_symbols > 0], arrays.lengths_to_offsets(
            arrays.count_true(end_symbols, offsets)
        )

    def _search_together(
        self, code_points: np.ndarray, offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Search the selected texts in lockstep. Return the best-path symbol ending at each character, or 0."""
        order = text_indices[np.argsort(-np.diff(offsets)[text_indices], kind="stable")]
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        # Each text has one lattice node before its first character and one after every character.
        node_offsets = offsets + np.arange(len(offsets))
        best_score = np.full(node_offsets[-1], -math.inf)
        last_symbol, last_length = np.zeros((2, node_offsets[-1]), np.int32)
        start_nodes = node_offsets[order]
        states = np.zeros(len(order), np.int64)
        best_score[start_nodes] = 0

        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            chars = code_points[starts[:n_active] + position]
            states = self._step.of_arrays(states[:n_active], chars)
            ends = start_nodes[:n_active] + position + 1
            links = np.where(
                self._automaton.piece[states], states, self._automaton.output[states]
            )
            while len(ends):
                piece = self._automaton.piece[links]
                symbol = np.where(piece, piece, len(self._pieces) + chars)
                length = self._lengths[piece]
                if self._by_merges:
                    score = best_score[ends - length] + self._merge_gain.of_arrays(
                        last_symbol[ends - length], symbol
                    )
                else:
                    score = best_score[ends - length] + self._log_probabilities[piece]
                improved = score > best_score[ends]
                relaxed = ends[improved]
                best_score[relaxed], last_symbol[relaxed], last_length[relaxed] = (
                    score[improved],
                    symbol[improved],
                    length[improved],
                )
                pending = (length > 1) & ~(improved & self._by_merges)
                ends = ends[pending]
                links = self._automaton.output[links[pending]]
                chars = chars[pending]

        on_path = np.zeros(node_offsets[-1], bool)
        ends = node_offsets[1:] - 1
        while len(ends := ends[last_symbol[ends] > 0]):
            on_path[ends] = True
            ends -= last_length[ends]
        return np.delete(last_symbol * on_path, node_offsets[:-1])

    def _search_alone(self, code_points: list[int]) -> np.ndarray:
        """Run the same search on a single text, without vectorisation."""
        best_score = [0.0]
        last_symbol = [0]
        last_length = [0]
        state = 0
        for code_point in code_points:
            state = self._automaton.step(state, code_point)
            best_candidate = -math.inf, 0, 1
            for piece in (*self._automaton.pieces_ending_in(state), 0):
                symbol = piece or len(self._pieces) + code_point
                length = len(self._pieces[piece]) or 1
                gain = (
                    self._merge_gain.of(last_symbol[-length], symbol)
                    if self._by_merges
                    else self._log_probabilities[piece]
                )
                if best_score[-length] + gain > best_candidate[0]:
                    best_candidate = best_score[-length] + gain, symbol, length
                if length == 1:
                    break
            for column, value in zip(
                (best_score, last_symbol, last_length), best_candidate
            ):
                column.append(value)

        end_symbols = np.zeros(len(code_points), np.int32)
        end = len(code_points)
        while end:
            end_symbols[end - 1] = last_symbol[end]
            end -= last_length[end]
        return end_symbols

    def _try_merges(self, prev_symbol: int, symbol: int) -> float:
        """Return 0 if BPE-merging the characters of both symbols reproduces the pair, otherwise ``-inf``."""
        expected = [self.spelling(sym) for sym in (prev_symbol, symbol) if sym]
        parts = list("".join(expected))
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            if (max_score := max(scores)) == -math.inf:
                break
            index = scores.index(max_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return 0.0 if parts == expected else -math.inf


class _PairCache:
    """An LRU cache for a function of two integers, with scalar and vectorised lookups."""

    def __init__(self, function: Callable[[int, int], float]):
        self._of_pair = lru_cache(MAX_CACHED_PAIRS)(
            lambda pair: function(*divmod(pair, 2**32))
        )

    def of(self, first: int, second: int) -> float:
        return self._of_pair(first << 32 | second)

    def of_arrays(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        pairs = pc.dictionary_encode(first.astype(np.int64) << 32 | second)
        return np.array(list(map(self._of_pair, pairs.dictionary.to_numpy().tolist())))[
            pairs.indices
        ]
