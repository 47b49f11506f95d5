"""Test every job on nulls, empty and very long texts, duplicate rows, column name conflicts and empty tables."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from aislemill.llm.jobs import JOBS
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus

CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "row",
    "group",
    "host",
    "count",
    "label",
    "shard",
    "document",
    "tokens",
    "a.b",
)

LONG = generate_text(1, 200_000)
REPEATED = generate_text(2, 40)
DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, LONG),
    (51, REPEATED),
    (51, REPEATED),
    (None, generate_text(3, 40)),
]
PAGES = [
    *((page_id, f"http://odd.example/{page_id}", text) for page_id, text in DOCUMENTS),
    (60, None, None),
    (61, "no scheme", "<p>cut off <a href="),
    (
        62,
        "http://odd.example/" + "/".join(generate_text(4, 2000).split()),
        "<![broken[ <p>text",
    ),
]
LABELS = [
    (0, 0, 1),
    (1, None, None),
    (50, 1, 0),
    (51, 1, 0),
    (51, 0, 1),
    (None, 1, 1),
    (99, 7, 7),
]
BENCHMARK = [(1, None), (2, ""), (None, REPEATED), (None, REPEATED), (3, LONG[-200:])]

PAGE_LEVEL_JOBS = ("archived_pages", "url_verdicts", "page_texts")

# Expected output of each job for ID 0, whose text is null.
EXPECTED_FOR_NULL_TEXT = {
    "archived_pages": {"payload_bytes": 0, "record_type": "revisit", "refers_to": 60},
    "url_verdicts": {
        "host": "odd.example",
        "path": "/0",
        "rule": None,
        "verdict": "allow",
    },
    "page_texts": {"text": "", "n_chars": 0},
    "license_findings": {
        "n_words": 0,
        "n_base": 0,
        "first_word": None,
        "labels": "",
        "score": 0.0,
    },
    "toxicity_scores": {"held_out": False},
    "quality_verdicts": {
        "n_words": 0,
        "word_chars": 0,
        "base_failed": True,
        "kept": False,
    },
    "near_duplicate_groups": {"n_shingles": 0, "component_id": 0, "kept": True},
    "benchmark_leaks": {"contaminated": False, "n_items": 0},
    "token_counts": {"n_bytes": 0, "n_tokens": 0, "over_limit": False},
    "piece_ids": {"token_ids": [], "n_tokens": 0, "round_trip": True},
}

# Expected values that confirm a job processed the very long text without truncating it.
EXPECTED_FOR_LONG_TEXT = {
    "archived_pages": {"payload_bytes": len(LONG)},
    "page_texts": {"text": LONG},
    "license_findings": {"n_words": 200_000},
    "quality_verdicts": {"n_words": 200_000},
    "near_duplicate_groups": {
        "n_shingles": len(set(zip(*(LONG.split()[start:] for start in range(4)))))
    },
    "benchmark_leaks": {"contaminated": True},
    "token_counts": {"n_bytes": len(LONG), "over_limit": True},
    "piece_ids": {"round_trip": True},
}


def run_all_jobs(spark, data_dir):
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                lambda job: job(spark, data_dir).toArrow().to_pylist(), job
            )
            for name, job in JOBS.items()
        }


def get_row_id(job_name, row):
    return row["page_id" if job_name in PAGE_LEVEL_JOBS else "doc_id"]


@pytest.fixture(scope="module")
def on_odd_rows(spark, tmp_path_factory):
    tables = {
        "documents": DOCUMENTS,
        "pages": PAGES,
        "labels": LABELS,
        "benchmark": BENCHMARK,
    }
    return run_all_jobs(
        spark,
        write_corpus(tmp_path_factory.mktemp("odd"), CONFLICTING_COLUMNS, **tables),
    )


@pytest.fixture(scope="module")
def on_no_rows(spark, tmp_path_factory):
    return run_all_jobs(spark, write_corpus(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("name", JOBS)
def test_returns_one_output_row_per_input_row(on_odd_rows, name):
    input_rows = PAGES if name in PAGE_LEVEL_JOBS else DOCUMENTS
    assert Counter(
        get_row_id(name, row) for row in on_odd_rows[name].result()
    ) == Counter(row[0] for row in input_rows)


@pytest.mark.parametrize(
    ("name", "row_id", "expected"),
    [
        pytest.param(name, row_id, expected, id=f"{name}-{row_id}")
        for row_id, cases in ((0, EXPECTED_FOR_NULL_TEXT), (50, EXPECTED_FOR_LONG_TEXT))
        for name, expected in cases.items()
    ],
)
def test_handles_null_and_very_long_texts(on_odd_rows, name, row_id, expected):
    (row,) = (
        row for row in on_odd_rows[name].result() if get_row_id(name, row) == row_id
    )
    assert {column: row[column] for column in expected} == expected


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(on_no_rows, name):
    assert on_no_rows[name].result() == []
