"""Test license scanning against equivalent SQL, and the suffix automaton against a brute-force search."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislemill.llm import jobs
from aislemill.llm.equivalent_sql import LICENSE_PHRASES_SQL
from aislemill.llm.license_templates import NOTICES, LicenseTemplate
from aislemill.llm.licenses import LicenseScanner, LicenseSpan
from aislemill.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    replace_words,
    generate_text,
    write_corpus,
)
from tests.support.compare import collect_sorted_rows

PHRASES = [
    "Under the MIT-license; CC BY-NC, cc_by_nc and cc cc by nc",
    "under the mit and the mit license",
    "ünder the mit license apache license version 20",
    "apache license version 2.0",
    "ends under the",
    "mit license begins",
    "This work is licensed under the GNU General Public License, version 3. All rights reserved. CC BY-NC",
]


def scan_spans(text, scanner=LicenseScanner()):
    return scanner.scan(pa.array([text]))["spans"][0]


def test_base_phrases_match_sql(spark, sample_tables, tmp_path):
    synthetic_dir = write_corpus(
        tmp_path,
        documents=enumerate(
            [*PHRASES, *EDGE_CASE_TEXTS, *(notice.text for notice in NOTICES)]
        ),
    )
    for data_dir in (sample_tables, synthetic_dir):
        assert_matches_sql(
            jobs.license_findings(spark, data_dir), data_dir, LICENSE_PHRASES_SQL
        )
    findings_df = jobs.license_findings(spark, synthetic_dir).where("doc_id = 6")
    assert collect_sorted_rows(findings_df, "base_labels", "labels", "score") == [
        ("cc-by-nc", "all-rights-reserved,cc-by-nc,gpl-3", 1.0)
    ]


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.label)
def test_distinguishes_each_notice_from_similar_templates(notice):
    commented_text = (
        f"{generate_text(1, 30)}\n"
        + notice.text.replace("\n", "\n * ")
        + f"\n{generate_text(2, 30)}"
    )
    (span,) = scan_spans(commented_text, LicenseScanner(NOTICES))
    assert (span.first_word, span.label, span.coverage) == (30, notice.label, 1.0)


def test_chains_in_order_matches_across_short_gaps():
    license_text = generate_text(1, 60)
    scanner = LicenseScanner([LicenseTemplate("own", "made-up", license_text)])
    words = license_text.split()
    first, second, third = (
        " ".join(words[start : start + 20]) for start in (0, 20, 40)
    )
    assert scan_spans(replace_words(license_text, 10, 30, 50), scanner) == [
        LicenseSpan(0, 59, "own", "made-up", 57, 0.95)
    ]
    assert scan_spans(f"{first} {generate_text(2, 20)} {second} {third}", scanner) == [
        LicenseSpan(0, 79, "own", "made-up", 60, 1.0)
    ]
    assert [
        span.first_word
        for span in scan_spans(f"{license_text} {license_text}", scanner)
    ] == [0, 60]
    assert (
        scan_spans(f"{first} {generate_text(2, 21)} {second}", scanner)
        == scan_spans(f"{third} {second} {first}", scanner)
        == []
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abc", max_size=12), min_size=1, max_size=4),
    st.text("abcd", max_size=20),
)
def test_matching_statistics_give_longest_match_per_sequence(sequences, text):
    automaton = SuffixAutomaton([sequence.encode() for sequence in sequences])
    for end, (state, matched_length) in enumerate(
        automaton.matching_statistics(text.encode()), 1
    ):
        match_lengths = [0] * len(sequences)
        for sequence_index, sequence_end, max_length in automaton.occurrences[state]:
            match_lengths[sequence_index] = length = min(matched_length, max_length)
            assert (
                sequences[sequence_index][sequence_end - length : sequence_end]
                == text[end - length : end]
            )
        assert match_lengths == [
            max(n for n in range(end + 1) if text[end - n : end] in sequence)
            for sequence in sequences
        ]
