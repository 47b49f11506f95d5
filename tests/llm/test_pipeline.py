"""Test that each pipeline stage removes exactly the bad documents injected for it."""

from __future__ import annotations

import corpus_pipeline
from aislemill.llm.jobs import read_corpus_table
from aislemill.storage import stage
from tests.llm.corpus import replace_words, generate_text, write_corpus
from tests.support.compare import collect_sorted_rows

PASSAGE = generate_text(900, 20)
CLEAN_DOCUMENTS = [
    *((doc_id, generate_text(doc_id, 60 + 3 * doc_id)) for doc_id in range(60)),
    (60, generate_text(60, 50_000)),
]

# The toxic term "zorblax" and the low-quality texts are synthetic. IDs of 1000 and above are unlabelled.
BAD_DOCUMENTS_BY_STAGE = {
    "toxicity": [
        (doc_id, generate_text(doc_id, 100) + " zorblax" * 3)
        for doc_id in (*range(100, 130), 1000)
    ],
    "quality_rules": [
        *(
            (doc_id, generate_text(doc_id, 100).replace(" ", "### "))
            for doc_id in (*range(200, 230), 1001)
        ),
        (1002, None),
        (1003, ""),
        (1004, " ".join([generate_text(1004, 30)] * 2)),
    ],
    "near_dedup": [
        (1005, CLEAN_DOCUMENTS[1][1]),
        (1006, replace_words(CLEAN_DOCUMENTS[40][1], 7)),
        CLEAN_DOCUMENTS[3],
    ],
    "decontamination": [
        (1007, f"{generate_text(1007, 80)} {replace_words(PASSAGE, 6, 13)}")
    ],
}


def test_bad_documents_are_removed_at_expected_stage(spark, tmp_path):
    clean_rows = [*CLEAN_DOCUMENTS, (None, generate_text(61, 80))]
    remaining_rows = clean_rows + [
        row for rows in BAD_DOCUMENTS_BY_STAGE.values() for row in rows
    ]
    labels = [
        (doc_id, int(doc_id < 200), int(100 <= doc_id < 200)) for doc_id in range(230)
    ]
    tables = {
        "documents": remaining_rows,
        "labels": labels,
        "benchmark": [(1, PASSAGE)],
    }
    data_dir = write_corpus(
        tmp_path, ("kept", "score", "row", "document", "count", "a.b"), **tables
    )

    docs_df = read_corpus_table(spark, data_dir, "documents")
    schema, (*filter_stages, (_, tokenize)) = docs_df.schema, corpus_pipeline.STAGES
    for name, apply_filter in filter_stages:
        docs_df = stage(apply_filter(spark, docs_df, data_dir))
        for row in BAD_DOCUMENTS_BY_STAGE[name]:
            remaining_rows.remove(row)
        assert docs_df.schema == schema
        assert sorted(
            collect_sorted_rows(docs_df, "doc_id", "text"), key=str
        ) == sorted(remaining_rows, key=str), name
    assert collect_sorted_rows(tokenize(spark, docs_df, data_dir), "round_trip") == [
        (True,)
    ] * len(clean_rows)


def test_empty_corpus_returns_no_rows_with_expected_columns(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "token_ids", "n_tokens", "round_trip"],
        0,
    )
