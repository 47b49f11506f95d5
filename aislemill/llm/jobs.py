"""Jobs that run each operator on a directory of corpus tables with production settings.

The input tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored at ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.llm.capture_index import build_capture_histories
from aislemill.llm.decontamination import flag_contamination
from aislemill.llm.html_extraction import extract_main_text
from aislemill.llm.license_templates import BASE_PHRASES
from aislemill.llm.licenses import scan_licenses
from aislemill.llm.minhash import BitMinHash
from aislemill.llm.near_duplicates import group_near_duplicates
from aislemill.llm.pieces import PieceModel, encode_documents
from aislemill.llm.quality import score_quality, train_quality
from aislemill.llm.token_counts import Vocabulary, count_tokens
from aislemill.llm.toxicity import score_toxicity, train_toxicity
from aislemill.llm.training import is_held_out
from aislemill.llm.url_filters import ALLOW, BLOCK, filter_urls, mine_url_rules
from aislemill.llm.urls import url_path
from aislemill.llm.warc import read_archives, write_archives
from aislemill.operators.evaluation import spread
from aislemill.sources.tables import table_path
from aislemill.storage import unique_folder_path, stage

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# Static URL rules as (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the 20% held out for classifier evaluation."""
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to the original text."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_documents(_read_documents(spark, data_dir), model)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    model = train_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir),
    )
    scored = score_toxicity(_read_documents(spark, data_dir), model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the heuristic rules and the tree model."""
    model = train_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir),
    )
    return score_quality(_read_documents(spark, data_dir), model)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with some words substituted."""
    return flag_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (4-word shingles, Jaccard similarity >= 80%)."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), BitMinHash(shingle_words=4)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages to WARC files in ``target``, read them back and return their merged index."""
    pages = read_corpus_table(spark, data_dir, "pages")
    manifest = write_archives(
        pages, f"{target}/warc" if target else unique_folder_path(spark, "warc")
    )
    index = build_capture_histories(read_archives(manifest, with_payload=False))
    return index.select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "timestamp", "ordinal", "capture_number"),
        *(("archive", "offset", "length") if target else ()),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license matches: base phrase positions, all labels and maximum coverage."""

    def format_labels(spans_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{spans_col}.label")), ",")

    base_names = [template.name for template in BASE_PHRASES]
    scanned = scan_licenses(_read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(base_names))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the static rules, falling back to rules mined from the labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    static_rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    labelled_urls = build_labelled_urls(
        pages, read_corpus_table(spark, data_dir, "labels")
    )
    return filter_urls(pages, static_rules, mine_url_rules(labelled_urls))


def build_labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``url`` and ``verdict`` of each page that maps to a labelled document.

    The join key, ``doc_id``, is the number at the end of the URL path. Toxic or low-quality documents are blocked.
    """
    should_block = F.bool_or(F.expr("toxic <=> 1 OR quality <=> 0"))
    labels_by_doc = labels.where("toxic IS NOT NULL OR quality IS NOT NULL").groupBy(
        "doc_id"
    )
    verdicts = stage(
        labels_by_doc.agg(F.when(should_block, BLOCK).otherwise(ALLOW).alias("verdict"))
    )
    doc_id = F.regexp_extract(url_path("url"), r"/(\d+)(/|\.\w+)?$", 1).try_cast("long")
    return pages.select("url", doc_id.alias("doc_id")).join(verdicts, "doc_id")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the context window."""
    vocabulary = Vocabulary.load(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    counts = count_tokens(_read_documents(spark, data_dir), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with boilerplate removed."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "repeated_blocks",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


JOBS = {
    job.__name__: job
    for job in (
        archived_pages,
        url_verdicts,
        page_texts,
        license_findings,
        toxicity_scores,
        quality_verdicts,
        near_duplicate_groups,
        benchmark_leaks,
        token_counts,
        piece_ids,
    )
}
