"""Exact token counts from a tokenizer library, computed in Arrow batches that return only lengths.

Texts are split at whitespace that no token spans. This turns even very large texts into short
segments, which are deduplicated within a batch before encoding. Both the text batches and the
tokenizer calls are sized by bytes, which bounds memory use per task.
"""

from __future__ import annotations

import os
import sys
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aislemill.llm import arrays
from aislemill.llm.batches import (
    ColumnBatch,
    slice_by_bytes,
    expand_struct,
    apply_text_udf,
)

TEXT_BATCH_BYTES = 16 * 2**20
ENCODING_BATCH_BYTES = 2**16

# Candidate separator sets, finest first. Line breaks matter for scripts that have no spaces.
_SEPARATORS = (b" \t\n\r", b" ")

# A separator set is used only if splitting this text on it leaves the token count unchanged.
_PROBE_TEXT = "It's one of the 12 345  tests, isn't it ?\n\n  Yes :\tnaïve e \u0301 ΟΔΟΣ 東京 \u00a0 <s> in\nthe\r\nend. "


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``tokenizers`` .json file or a ``sentencepiece`` .model file."""

    content: bytes
    suffix: str

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(path.read_bytes(), path.suffix)


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, batch_bytes: int = TEXT_BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full text, without a shuffle.

    No special tokens are added, and there is no truncation or padding. Special-token strings in a text
    follow the library's default handling. A null or empty text has 0 bytes and 0 tokens. Duplicate
    rows and null ids are preserved, and other columns are ignored.
    """

    def count_batch(texts: pa.Array) -> ColumnBatch:
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": _get_token_counter(vocabulary).count(texts),
        }

    counts = apply_text_udf(
        "text", count_batch, "n_bytes BIGINT, n_tokens BIGINT", batch_bytes
    )
    return docs.select("doc_id", expand_struct(counts))


class TokenCounter:
    """Executor-side token counter. Runs single-threaded, since each task has one core."""

    def __init__(self, vocabulary: Vocabulary):
        # SentencePiece prepends a space to every input, so the space at each split point is dropped.
        self._adds_space = vocabulary.suffix == ".model"
        if self._adds_space:
            processor = SentencePieceProcessor(model_proto=vocabulary.content)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(vocabulary.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda texts: tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        probe = pa.array([_PROBE_TEXT])
        (expected_count,) = self._count_whole(probe)
        candidates = [b" "] if self._adds_space else _SEPARATORS
        self.separators = next(
            (
                seps
                for seps in candidates
                if self._count_segments(probe, seps)[0] == expected_count
            ),
            b"",
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        return (
            self._count_segments(texts, self.separators)
            if self.separators
            else self._count_whole(texts)
        )

    def _count_whole(self, texts: pa.Array) -> np.ndarray:
        lengths = np.zeros(len(texts), np.int64)
        for chunk in slice_by_bytes(texts, ENCODING_BATCH_BYTES):
            lengths[chunk] = [
                len(encoding) for encoding in self._encode(texts[chunk].to_pylist())
            ]
        return lengths

    def _count_segments(self, texts: pa.Array, separators: bytes) -> np.ndarray:
        data, offsets = arrays.to_byte_buffers(texts)
        split_points = find_safe_split_points(data, offsets, separators)
        if self._adds_space:
            data = np.delete(data, split_points)
            offsets = offsets - np.searchsorted(split_points, offsets)
            split_points = split_points - np.arange(len(split_points))
        segment_offsets = np.sort(np.concatenate([offsets, split_points]))
        segments = arrays.binary_array(data, segment_offsets).dictionary_encode()
        lengths = self._count_whole(segments.dictionary.cast(pa.large_string()))
        cumulative_counts = arrays.lengths_to_offsets(
            lengths[segments.indices.to_numpy()]
        )
        return np.diff(cumulative_counts[np.searchsorted(segment_offsets, offsets)])


def find_safe_split_points(
    data: np.ndarray, offsets: np.ndarray, separators: bytes = b" "
) -> np.ndarray:
    """Return the positions of ``separators`` inside texts that follow a non-whitespace character.

    Tokenizers either attach such a separator to the next token or drop it. Splitting within a run of
    whitespace is unsafe, because the run may be merged into one token.
    """
    is_inner_space = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_inner_space[:-1] |= data == separator
    is_inner_space[offsets] = is_inner_space[offsets - 1] = False
    candidates = np.flatnonzero(is_inner_space)
    prev_bytes = data[candidates - 1]
    is_safe = prev_bytes > ord(" ")
    after_multibyte = np.flatnonzero(prev_bytes > 127)
    trailing_bytes = np.zeros(len(after_multibyte), np.int64)
    for length in (1, 2, 3):
        trailing_bytes |= data[candidates[after_multibyte] - length].astype(
            np.int64
        ) << 8 * (length - 1)
        is_safe[after_multibyte[np.isin(trailing_bytes, _non_ascii_spaces())]] = False
    return candidates[is_safe]


@lru_cache(maxsize=1)
def _non_ascii_spaces() -> list[int]:
    """Return non-ASCII whitespace and the SentencePiece space marker, as UTF-8 bytes packed into integers."""
    spaces = [*filter(str.isspace, map(chr, range(128, sys.maxunicode + 1))), "▁"]
    return [int.from_bytes(space.encode(), "big") for space in spaces]


@lru_cache(maxsize=1)
def _get_token_counter(vocabulary: Vocabulary) -> TokenCounter:
    return TokenCounter(vocabulary)
