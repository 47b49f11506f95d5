"""Quality filtering with two heuristic rules and gradient-boosted trees over per-document statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from aislemill.llm import arrays
from aislemill.llm.batches import ColumnBatch, expand_struct, apply_text_udf
from aislemill.llm.boosting import Booster, Forest
from aislemill.llm.training import MAX_TRAINING_ROWS, sample_labelled_docs
from aislemill.llm.words import TokenizedTexts, window_hashes

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

# How the score may vary with each feature: -1 is non-increasing, 1 non-decreasing and 0 unconstrained.
MONOTONE_CONSTRAINTS = {
    "words": 0,
    "word_length": 0,
    "line_length": 0,
    "symbol_share": -1,
    "capital_share": -1,
    "digit_share": 0,
    "letter_share": 1,
    "duplicate_line_share": -1,
    "repeated_share": -1,
    "stutter_share": -1,
    "distinct_share": 1,
}

_QUALITY_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, score DOUBLE"""

# A non-ASCII character is counted once, by its UTF-8 lead byte, and treated as a letter.
_CAPITALS = range(ord("A"), ord("Z") + 1)
_DIGITS = range(ord("0"), ord("9") + 1)
_LETTERS = [*_CAPITALS, *range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
_WORD_CHARACTERS = [
    byte for byte in range(256) if not (bytes([byte]).isspace() or 0x80 <= byte < 0xC0)
]


@dataclass(frozen=True)
class QualityModel:
    """A tree ensemble over the features in ``MONOTONE_CONSTRAINTS``, and the minimum score to keep a text."""

    forest: Forest
    threshold: float = 0.5

    def verdict(self, text: Column | str) -> Column:
        """Return a struct column with the fields described in :func:`score_quality`."""

        def score_batch(texts: pa.Array) -> ColumnBatch:
            counts = text_statistics(texts)
            too_repetitive = (
                100 * counts["n_repeat_words"]
                > MAX_REPEATED_PERCENT * counts["n_words"]
            )
            failed = (counts["n_words"] < MIN_WORDS) | too_repetitive
            score = self.forest.probabilities(_build_feature_matrix(counts))
            return {
                **counts,
                "base_failed": failed,
                "kept": ~failed & (score >= self.threshold),
                "score": score,
            }

        return apply_text_udf(text, score_batch, _QUALITY_SCHEMA)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Compute full-text statistics and the filter decision for each row, without a shuffle.

    Words are split on ASCII whitespace. Besides ``doc_id`` and ``n_words``, the output has:

    - ``word_chars``: the number of code points in words; ``n_symbols``: how many are in ``SYMBOLS``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by an 8-word window that occurs more than once.
    - ``base_failed``: the text has fewer than 20 words, or over 30% of them are repeated.
    - ``score``: the predicted probability of good quality; ``kept``: the text passes both rules and model.

    A null text is treated as empty, so it has zero counts and fails. Duplicate rows and null ids are
    preserved, and other columns are ignored.
    """
    return docs.select("doc_id", expand_struct(model.verdict("text")))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    booster: Booster = Booster(),
) -> QualityModel:
    """Fit the trees to the ``quality`` column of ``labels``, using at most ``max_rows`` documents.

    Only their features (88 bytes per document) are collected to the driver. Without labels, the trees
    accept every text.
    """

    def extract_features(texts: pa.Array) -> ColumnBatch:
        return dict(
            zip(MONOTONE_CONSTRAINTS, _build_feature_matrix(text_statistics(texts)).T)
        )

    feature_cols = expand_struct(
        apply_text_udf(
            "text",
            extract_features,
            ", ".join(f"{name} DOUBLE" for name in MONOTONE_CONSTRAINTS),
        )
    )
    sample_df = sample_labelled_docs(docs, labels, "quality", max_rows).select(
        "label", feature_cols
    )
    table = sample_df.orderBy(*MONOTONE_CONSTRAINTS, "label").limit(max_rows).toArrow()
    features = np.column_stack(
        [table[name].to_numpy() for name in MONOTONE_CONSTRAINTS]
    )
    return QualityModel(
        booster.fit(
            features, table["label"].to_numpy(), list(MONOTONE_CONSTRAINTS.values())
        )
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return word, character, line and repetition counts for each text."""
    data, offsets = arrays.to_byte_buffers(texts)
    byte_counts = np.bincount(
        arrays.owners(offsets) << 8 | data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    return {
        "word_chars": byte_counts[:, _WORD_CHARACTERS].sum(axis=1),
        "n_symbols": byte_counts[:, list(SYMBOLS)].sum(axis=1),
        "n_capitals": byte_counts[:, _CAPITALS].sum(axis=1),
        "n_digits": byte_counts[:, _DIGITS].sum(axis=1),
        "n_letters": byte_counts[:, _LETTERS].sum(axis=1),
        **_word_statistics(TokenizedTexts.split(texts)),
        **_line_statistics(texts),
    }


def _word_statistics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    # Salt the hashes with the text index so that equal words in different texts don't match.
    salted_hashes = arrays.mix64(words.hashes + words.owners.astype(np.uint64))
    starts = words.window_starts(REPEAT_WINDOW)
    window_ids = arrays.factorize(
        window_hashes(salted_hashes, range(REPEAT_WINDOW))[starts]
    )
    is_repeat_start = np.zeros(len(salted_hashes), bool)
    is_repeat_start[starts] = np.bincount(window_ids)[window_ids] > 1
    return {
        "n_words": words.counts,
        "n_repeat_words": arrays.count_true(
            arrays.dilate_mask(is_repeat_start, REPEAT_WINDOW), words.offsets
        ),
        "n_stutters": arrays.count_true(
            ~arrays.run_start_mask(salted_hashes), words.offsets
        ),
        "n_distinct": arrays.count_true(
            arrays.first_occurrence_mask(salted_hashes), words.offsets
        ),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    offsets = lines_by_text.offsets.to_numpy()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    is_first_occurrence = arrays.first_occurrence_mask(
        arrays.owners(offsets) << 32 | arrays.factorize(lines)
    )
    return {
        "n_lines": arrays.count_true(has_word, offsets),
        "n_dup_lines": arrays.count_true(has_word & ~is_first_occurrence, offsets),
    }


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    features = {
        "words": counts["n_words"],
        "word_length": counts["word_chars"] / n_words,
        "line_length": counts["n_words"] / n_lines,
        "symbol_share": counts["n_symbols"] / n_chars,
        "capital_share": counts["n_capitals"] / n_chars,
        "digit_share": counts["n_digits"] / n_chars,
        "letter_share": counts["n_letters"] / n_chars,
        "duplicate_line_share": counts["n_dup_lines"] / n_lines,
        "repeated_share": counts["n_repeat_words"] / n_words,
        "stutter_share": counts["n_stutters"] / n_words,
        "distinct_share": counts["n_distinct"] / n_words,
    }
    return np.column_stack([features[name] for name in MONOTONE_CONSTRAINTS])
