"""License detection: find the spans of a document that match a license template, and their coverage.

A suffix automaton indexes every word sequence in the templates. Streaming a document through it
yields the longest match against each template at each word. Long matches that occur in the same order
in the document and the template are chained, so a notice is detected even with names or years filled in.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aislemill.llm import arrays
from aislemill.llm.batches import ColumnBatch, expand_struct, apply_text_udf
from aislemill.llm.license_templates import TEMPLATES, LicenseTemplate
from aislemill.llm.suffix_automaton import SuffixAutomaton
from aislemill.llm.words import ALPHANUMERIC, TokenizedTexts

_SCAN_RESULT_SCHEMA = """
    n_words BIGINT,
    spans ARRAY<STRUCT<
        first_word: BIGINT, last_word: BIGINT, template: STRING, label: STRING, covered_words: BIGINT,
        coverage: DOUBLE>>"""


class LicenseSpan(NamedTuple):
    """An inclusive, zero-based word range that matches the fraction ``coverage`` of a template."""

    first_word: int
    last_word: int
    template: str
    label: str
    covered_words: int
    coverage: float


class _MatchChain(NamedTuple):
    """A chain of matches over ``covered`` template words, spanning ``[start, end)`` in the document."""

    covered: int
    start: int
    end: int
    template_end: int


@dataclass(frozen=True)
class LicenseScanner:
    """Detects licenses by chaining matches of at least ``min_match`` words across gaps of up to ``max_gap`` words.

    A chain is reported if it covers at least ``min_coverage`` of its template. When chains for similar
    licenses overlap, the highest-scoring one is kept. Every occurrence of a verbatim template is reported.
    """

    templates: Sequence[LicenseTemplate] = TEMPLATES
    min_match: int = 3
    max_gap: int = 20
    min_coverage: float = 0.5

    def scan(self, texts: pa.Array) -> ColumnBatch:
        """Return ``n_words`` and the sorted license ``spans`` for each text."""
        words = _split_words(texts)
        vocabulary, _, _ = self._index
        tokens = pc.index_in(words.values(), vocabulary).fill_null(-1).to_numpy()
        # An out-of-vocabulary word resets the automaton, so only scan the segments between such words.
        starts = np.flatnonzero(
            arrays.run_start_mask(tokens >= 0) | arrays.run_start_mask(words.owners)
        )
        ends = np.append(starts, len(tokens))[1:]
        is_candidate = (tokens[starts] >= 0) & (ends - starts >= self.min_match)
        segments = defaultdict(list)
        for start, end in zip(
            starts[is_candidate].tolist(), ends[is_candidate].tolist()
        ):
            text_idx = words.owners[start]
            segments[text_idx].append(
                (start - int(words.offsets[text_idx]), tokens[start:end].tolist())
            )
        spans = [
            self._spans(segments[text_idx]) if text_idx in segments else []
            for text_idx in range(len(texts))
        ]
        return {"n_words": words.counts, "spans": spans}

    @cached_property
    def _index(self) -> tuple[pa.Array, list[int], SuffixAutomaton]:
        """The template vocabulary, the word count of each template, and the suffix automaton."""
        words = _split_words(
            pa.array([template.text for template in self.templates], pa.string())
        )
        if (words.counts < self.min_match).any():
            raise ValueError(f"a template has fewer than {self.min_match} words")
        encoded = words.values().dictionary_encode()
        sequences = [
            part.tolist()
            for part in np.split(encoded.indices.to_numpy(), words.offsets[1:-1])
        ]
        return (
            encoded.dictionary,
            words.counts.tolist(),
            SuffixAutomaton(sequences, self.min_match),
        )

    def _spans(self, segments: list[tuple[int, list[int]]]) -> list[LicenseSpan]:
        _, lengths, _ = self._index
        verbatim_spans, chained_spans = [], []
        for template_idx, matches in self._maximal_matches(segments).items():
            template = self.templates[template_idx]
            length = lengths[template_idx]
            min_covered = length if template.verbatim else self.min_coverage * length
            for covered, start, end, _ in (
                matches if template.verbatim else self._chains(matches)
            ):
                if covered >= min_covered:
                    span = LicenseSpan(
                        start,
                        end - 1,
                        template.name,
                        template.label,
                        covered,
                        covered / length,
                    )
                    (verbatim_spans if template.verbatim else chained_spans).append(
                        span
                    )
        return sorted([*verbatim_spans, *_resolve_overlapping_spans(chained_spans)])

    def _maximal_matches(
        self, segments: list[tuple[int, list[int]]]
    ) -> dict[int, list[_MatchChain]]:
        """Return each template's maximal exact matches as single-match chains."""
        _, _, automaton = self._index
        matches_by_template: dict[int, dict[tuple[int, int], _MatchChain]] = (
            defaultdict(dict)
        )
        for offset, tokens in segments:
            for end, (state, match_length) in enumerate(
                automaton.matching_statistics(tokens), offset + 1
            ):
                if match_length < self.min_match:
                    continue
                for template_idx, template_end, max_length in automaton.occurrences[
                    state
                ]:
                    length = min(match_length, max_length)
                    match = _MatchChain(length, end - length, end, template_end)
                    matches_by_template[template_idx][
                        match.start, template_end - length
                    ] = match
        return {
            template_idx: list(matches.values())
            for template_idx, matches in matches_by_template.items()
        }

    def _chains(self, matches: list[_MatchChain]) -> list[_MatchChain]:
        """Return the best chain per start position. Each match extends the active chain that maximizes coverage."""
        best_by_start: dict[int, _MatchChain] = {}
        active_chains: list[_MatchChain] = []
        for match in sorted(matches, key=lambda match: match.start):
            active_chains = [
                chain
                for chain in active_chains
                if match.start - chain.end <= self.max_gap
            ]
            longest = max([match, *self._continuations(active_chains, match)])
            active_chains.append(longest)
            best_by_start[longest.start] = max(
                longest, best_by_start.get(longest.start, longest)
            )
        return list(best_by_start.values())

    def _continuations(
        self, chains: list[_MatchChain], match: _MatchChain
    ) -> Iterator[_MatchChain]:
        for chain in chains:
            template_advance = match.template_end - chain.template_end
            added_words = min(match.covered, template_advance, match.end - chain.end)
            if added_words > 0 and template_advance - match.covered <= self.max_gap:
                yield _MatchChain(
                    chain.covered + added_words,
                    chain.start,
                    match.end,
                    match.template_end,
                )


def scan_licenses(
    docs: DataFrame, scanner: LicenseScanner = LicenseScanner()
) -> DataFrame:
    """Scan each row's full text and return ``doc_id``, ``n_words`` and the sorted license ``spans``.

    Words are runs of digits, letters and non-ASCII characters; only ASCII letters are lowercased.
    Null or empty text has no words and no spans. Duplicate rows and null ids are preserved, and other
    columns are ignored. No shuffle is required.
    """
    return docs.select(
        "doc_id",
        expand_struct(apply_text_udf("text", scanner.scan, _SCAN_RESULT_SCHEMA)),
    )


def _split_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split(pc.ascii_lower(texts), ALPHANUMERIC)


def _resolve_overlapping_spans(spans: list[LicenseSpan]) -> Iterator[LicenseSpan]:
    """Drop spans that are mostly covered by higher-scoring spans. Ties are broken by position, then name."""
    covered_positions: set[int] = set()
    for span in sorted(
        spans, key=lambda span: (-span.covered_words * span.coverage, span)
    ):
        positions = range(span.first_word, span.last_word + 1)
        if 2 * len(covered_positions.intersection(positions)) <= len(positions):
            covered_positions.update(positions)
            yield span
