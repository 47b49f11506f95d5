"""Toxicity scoring with character n-grams scaled by naive Bayes ratios (Wang and Manning, ACL 2012).

Training first computes each hashed n-gram's document frequency in toxic and clean texts. The
log-count ratio scales the n-gram's feature, and a logistic regression is fitted on the result.
Ratio and coefficient are multiplied into one weight, so scoring is a single pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from aislemill.llm import arrays
from aislemill.llm.batches import (
    ColumnBatch,
    slice_by_bytes,
    expand_struct,
    apply_text_udf,
    map_batches,
)
from aislemill.llm.training import MAX_TRAINING_ROWS, sample_labelled_docs
from aislemill.llm.words import ALPHANUMERIC
from aislemill.storage import stage

NGRAM_LENGTHS = (3, 5, 7, 9)
BUCKET_BITS = 22
THRESHOLD = 0.5
REGULARISATION = 1e-4

_SPACE = ord(" ")
_PUNCTUATION_TO_SPACE = bytes(
    byte if ALPHANUMERIC[byte] else _SPACE for byte in range(256)
)
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with the selected n-gram ``buckets``, their ``weights`` and a log-odds ``intercept``."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        code_points, offsets = _normalize_to_code_points(texts)
        position_weights = np.zeros(len(code_points))
        for buckets in _ngram_buckets(code_points):
            position_weights[: len(buckets)] += self._weight_of.take(buckets)
        totals = np.add.reduceat(position_weights, offsets[:-1])
        return arrays.sigmoid(self.intercept + totals * _length_scale(offsets))

    def verdict(self, text: Column | str) -> Column:
        """Return a struct column with ``score`` (0 to 1) and ``predicted`` (1 for a toxic text)."""

        def score_batch(texts: pa.Array) -> ColumnBatch:
            scores = self.probabilities(texts)
            return {
                "score": scores,
                "predicted": (scores >= THRESHOLD).astype(np.int32),
            }

        return apply_text_udf(text, score_batch, "score DOUBLE, predicted INT")

    @cached_property
    def _weight_of(self) -> np.ndarray:
        dense_weights = np.zeros(2**BUCKET_BITS, np.float32)
        dense_weights[self.buckets] = self.weights
        return dense_weights


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for each row, based only on its full text.

    A null or empty text is scored from the intercept alone. Duplicate rows and null ids are
    preserved, and other columns are ignored.
    """
    return docs.select("doc_id", expand_struct(model.verdict("text")))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model to the ``toxic`` column of ``labels``, using at most ``max_rows`` documents.

    If either class is missing or no n-gram is significant, every text is scored with the smoothed
    toxic class prior. With no examples at all the prior is one third, so nothing is rejected.
    """
    sample_df = stage(sample_labelled_docs(docs, labels, "toxic", max_rows))
    n_examples, n_toxic = sample_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    buckets = np.empty(0, np.int32)
    ratios = np.empty(0)
    if 0 < n_toxic < n_examples:
        buckets, ratios = _log_count_ratios(sample_df, n_examples)
    if not len(buckets):
        return ToxicityModel(
            buckets, ratios, math.log((n_toxic + 0.5) / (n_examples - n_toxic + 1))
        )
    # Standardising the features would undo the log-count ratio scaling.
    estimator = LogisticRegression(
        regParam=REGULARISATION, standardization=False, maxIter=60, tol=1e-5
    )
    lr_model = estimator.fit(stage(_build_scaled_features(sample_df, buckets, ratios)))
    return ToxicityModel(
        buckets, ratios * lr_model.coefficients.toArray(), lr_model.intercept
    )


def _normalize_to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the lowercased, space-padded texts, with punctuation as spaces."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    data, _ = arrays.to_byte_buffers(padded)
    normalized = data.tobytes().translate(_PUNCTUATION_TO_SPACE).decode()
    offsets = arrays.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    return arrays.code_points(normalized), offsets


def _ngram_buckets(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bucket at every position, or 0 where the n-gram spans words."""
    hashes = code_points * _MULTIPLIER
    is_within_word = np.ones(len(code_points), bool)
    is_word_char = code_points != _SPACE
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[length - 1 :]
        ) * _MULTIPLIER
        is_within_word = is_within_word[:-1]
        if length > 2:
            is_within_word &= is_word_char[length - 2 : -1]
        if length in NGRAM_LENGTHS:
            yield (hashes >> (32 - BUCKET_BITS)) * is_within_word


def _length_scale(offsets: np.ndarray) -> np.ndarray:
    """Return each text's length normalisation factor, since noise grows with the square root of length."""
    return (np.diff(offsets) / 1000 + 0.2) ** -0.5


def _count_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, bucket_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sorted (text index, bucket, count) arrays for the buckets selected by ``bucket_mask``."""
    text_indices = arrays.owners(offsets)
    keys = []
    for buckets in _ngram_buckets(code_points):
        positions = np.flatnonzero(bucket_mask.take(buckets))
        keys.append(text_indices[positions] << BUCKET_BITS | buckets[positions])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return *np.divmod(unique_keys, 2**BUCKET_BITS), counts


def _count_docs_per_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    doc_freq = np.zeros((2, 2**BUCKET_BITS), np.int32)
    bucket_mask = np.ones(2**BUCKET_BITS, bool)
    bucket_mask[0] = False
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            text_index, bucket, _ = _count_ngrams(
                *_normalize_to_code_points(batch["text"][chunk]), bucket_mask
            )
            label = batch["label"][chunk].to_numpy()[text_index]
            np.add.at(
                doc_freq.reshape(-1), label * 2**BUCKET_BITS + bucket, np.int32(1)
            )
    seen_buckets = np.flatnonzero(doc_freq.any(axis=0))
    yield {
        "bucket": seen_buckets,
        "clean": doc_freq[0, seen_buckets],
        "toxic": doc_freq[1, seen_buckets],
    }


def _log_count_ratios(
    sample_df: DataFrame, n_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets whose counts differ significantly by class, and their smoothed log ratios.

    A ratio that is not significant under a likelihood-ratio test is treated as zero. The regression
    would otherwise overfit to n-grams seen in just one toxic text.
    """
    partial_df = map_batches(
        sample_df, _count_docs_per_bucket, "bucket INT, clean INT, toxic INT"
    )
    counts_df = stage(
        partial_df.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    (toxic_share,) = counts_df.selectExpr(
        "(zeroifnull(sum(toxic)) + 1) / (zeroifnull(sum(toxic + clean)) + 2)"
    ).first()

    def llr_term(count_col: str, expected_share: float) -> Column:
        expected = (F.col("clean") + F.col("toxic")) * expected_share
        return F.col(count_col) * F.ln(F.greatest(count_col, F.lit(1)) / expected)

    significant_df = counts_df.where(
        llr_term("toxic", toxic_share) + llr_term("clean", 1 - toxic_share)
        > math.log(n_examples)
    )
    ratio = F.ln(
        (F.col("toxic") / toxic_share + 2) / (F.col("clean") / (1 - toxic_share) + 2)
    )
    # Safe to collect: there are at most 2 ** BUCKET_BITS rows, regardless of corpus size.
    table = (
        significant_df.select("bucket", ratio.alias("ratio"))
        .toArrow()
        .sort_by("bucket")
    )
    return table["bucket"].to_numpy(), table["ratio"].to_numpy()


def _build_scaled_features(
    sample_df: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return each example's ``label`` and sparse ``features``: length-normalised counts times ratios."""
    vector_schema = pa.schema(to_arrow_type(VectorUDT()))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_mask = np.zeros(2**BUCKET_BITS, bool)
        bucket_mask[buckets] = True
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
        ):
            code_points, offsets = _normalize_to_code_points(rows["text"])
            text_index, bucket, count = _count_ngrams(code_points, offsets, bucket_mask)
            feature_index = np.searchsorted(buckets, bucket).astype(np.int32)
            row_offsets = np.searchsorted(text_index, np.arange(len(rows) + 1))
            sparse_vectors = {
                "type": [0] * len(rows),
                "size": [len(buckets)] * len(rows),
                "indices": arrays.list_array(feature_index, row_offsets),
                "values": arrays.list_array(
                    count * ratios[feature_index] * _length_scale(offsets)[text_index],
                    row_offsets,
                ),
            }
            features = pa.RecordBatch.from_pydict(
                sparse_vectors, vector_schema
            ).to_struct_array()
            yield pa.record_batch({"label": rows["label"], "features": features})

    return sample_df.mapInArrow(
        vectorize, StructType().add("label", "integer").add("features", VectorUDT())
    )
