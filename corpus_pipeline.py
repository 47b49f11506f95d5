"""Five-stage pipeline that turns raw documents into the token ids of a clean training corpus.

Each stage processes the full output of the previous one. The filter stages return their rows unchanged,
with every column, so extra input columns never cause name collisions. All stages accept an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislemill.llm.decontamination import drop_contaminated
from aislemill.llm.jobs import (
    PIECE_MODEL,
    read_corpus_table,
    resolve_tokenizer_path,
    read_training_labels,
)
from aislemill.llm.near_duplicates import drop_near_duplicates
from aislemill.llm.pieces import PieceModel, encode_documents
from aislemill.llm.quality import train_quality
from aislemill.llm.toxicity import train_toxicity
from aislemill.operators.evaluation import spread
from aislemill.storage import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop the documents it predicts are toxic.

    Null text is treated as an empty string. If there are no labels, nothing is dropped.
    """
    model = train_toxicity(docs, read_training_labels(spark, sf_dir))
    return spread(docs).where(model.verdict("text")["predicted"] == 0)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive or rejected by the boosted-tree model."""
    model = train_quality(docs, read_training_labels(spark, sf_dir))
    return spread(docs).where(model.verdict("text")["kept"])


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. All rows with a null id are kept."""
    return drop_near_duplicates(spread(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Documents with null text are kept."""
    return drop_contaminated(
        spread(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and check that decoding round-trips. Null text yields no ids."""
    return encode_documents(
        spread(docs), PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results as Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, apply_filter in filter_stages:
        docs = stage(apply_filter(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
