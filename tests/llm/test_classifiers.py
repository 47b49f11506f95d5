"""Test the toxicity and quality classifiers for held-out accuracy and data leakage."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from aislemill.llm import jobs
from aislemill.llm.boosting import Booster
from aislemill.llm.equivalent_sql import TEXT_STATISTICS_SQL
from aislemill.llm.toxicity import train_toxicity
from aislemill.llm.training import sample_labelled_docs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    frame,
    generate_text,
    write_corpus,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import rows_of

# "zorblax" is a made-up word that stands in for a toxic term.
TOXICITY_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 50) + " Zorblax!" * (doc_id % 4 == 0))
    for doc_id in range(120)
]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def join_held_out_labels(result_df, data_dir):
    labels = {
        row["doc_id"]: row
        for row in rows_of(data_dir, "labels")
        if held_out(row["doc_id"])
    }
    return [
        row | labels[row["doc_id"]]
        for row in result_df.toArrow().to_pylist()
        if row["doc_id"] in labels
    ]


def test_detects_toxic_texts_in_held_out_set(spark, large_tables):
    rows = join_held_out_labels(jobs.toxicity_scores(spark, large_tables), large_tables)
    assert all(
        row["held_out"] and row["predicted"] == (row["score"] >= 0.5) for row in rows
    )
    assert np.mean([row["predicted"] for row in rows if row["toxic"]]) > 0.88
    assert np.mean([row["predicted"] for row in rows if not row["toxic"]]) < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [(doc_id, 1, int(held_out(doc_id))) for doc_id, _ in TOXICITY_DOCUMENTS]
    marked_docs = [
        (doc_id, text + " quux" * held_out(doc_id))
        for doc_id, text in TOXICITY_DOCUMENTS
    ]
    scores_df = jobs.toxicity_scores(
        spark, write_corpus(tmp_path, documents=marked_docs, labels=labels)
    )
    assert len(set(collect_sorted_rows(scores_df, "score", "predicted"))) == 1


def test_score_uses_full_text_and_is_independent_of_batch(spark):
    labels_df = frame(
        spark,
        "labels",
        [(doc_id, 1, int("Zorblax" in text)) for doc_id, text in TOXICITY_DOCUMENTS],
    )
    model = train_toxicity(frame(spark, "documents", TOXICITY_DOCUMENTS), labels_df)
    texts = [
        generate_text(500, 50),
        generate_text(501, 50) + " zorblaxes, zorblax",
        generate_text(502, 5000) + " ZORBLAX" * 60,
    ]
    texts += ["zor", "blax", ""]
    scores = model.probabilities(pa.array(texts))
    assert (scores >= 0.5).tolist() == [False, True, True, False, False, False]
    assert scores == pytest.approx(
        [model.probabilities(pa.array([text]))[0] for text in texts]
    )


def test_training_sample_respects_limit_and_uses_majority_label(spark):
    docs_df = frame(
        spark,
        "documents",
        [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "a"), (5, "c")],
    )
    votes = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, 0),
        (4, 1),
        (5, None),
        (5, 2),
        (6, 1),
    ]
    labels_df = frame(spark, "labels", [(doc_id, None, vote) for doc_id, vote in votes])
    assert collect_sorted_rows(
        sample_labelled_docs(docs_df, labels_df, "toxic", 10)
    ) == [("", 0), ("a", 1)]
    assert sample_labelled_docs(docs_df, labels_df, "toxic", 1).count() == 1


def test_text_statistics_match_sql(spark, sample_tables, tmp_path):
    nine_words = generate_text(0, 9)
    boundary_texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        f"{nine_words} {generate_text(2, 42)} {nine_words}",
        f"{nine_words} {generate_text(2, 41)} {nine_words}",
        nine_words,
        nine_words,
    ]
    for data_dir in (
        sample_tables,
        write_corpus(tmp_path, documents=enumerate(EDGE_CASE_TEXTS + boundary_texts)),
    ):
        assert_matches_sql(
            jobs.quality_verdicts(spark, data_dir), data_dir, TEXT_STATISTICS_SQL
        )


def test_boosted_trees_reject_low_quality_texts_that_pass_base_rules(
    spark, large_tables
):
    rows = join_held_out_labels(
        jobs.quality_verdicts(spark, large_tables), large_tables
    )
    assert not any(row["kept"] for row in rows if row["base_failed"])
    passed_rows = [row for row in rows if not row["base_failed"]]
    assert np.mean([row["kept"] for row in passed_rows if row["quality"]]) > 0.99
    assert np.mean([row["kept"] for row in passed_rows if not row["quality"]]) < 0.05


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + np.sin(9 * features[:, 1])
        + 4 * abs(features[:, 2] - 0.5)
        > 1.4
    )
    unconstrained, constrained = (
        Booster().fit(features, labels, constraints)
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert np.mean((unconstrained.probabilities(features) > 0.5) == labels) > 0.95
    for feature, direction in ((0, 1), (1, -1)):
        increased = features + np.eye(3)[feature] * rng.random((3000, 1))
        assert (
            direction
            * (
                constrained.probabilities(increased)
                - constrained.probabilities(features)
            )
            >= -1e-12
        ).all()
        assert (
            direction
            * (
                unconstrained.probabilities(increased)
                - unconstrained.probabilities(features)
            )
            < 0
        ).any()
