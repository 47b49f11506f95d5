"""Training data sampling and the holdout split for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislemill.llm.batches import sanitize_text

# Maximum number of labelled documents used to fit a classifier. Scoring always covers all documents.
MAX_TRAINING_ROWS = 20_000

NUM_FOLDS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% evaluation holdout. Null ids are never held out."""
    return (F.crc32(F.col(id_col).cast("string")) % NUM_FOLDS).eqNullSafe(0)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` labelled ids, sampled deterministically by hash.

    Only 0 and 1 in ``label_col`` are valid labels. Conflicting labels for an id are resolved by majority
    vote, and ties are dropped. Rows are deduplicated so that a frequently copied text can't bias the model.
    """
    votes_df = (
        labels.where(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("vote"))
    )
    majority_df = votes_df.where("vote != 0.5").selectExpr(
        "doc_id", "int(vote > 0.5) AS label"
    )
    matched_df = majority_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_df = matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled_df = docs.select("doc_id", "text").join(F.broadcast(sampled_df), "doc_id")
    return labelled_df.select(sanitize_text("text").alias("text"), "label").distinct()
