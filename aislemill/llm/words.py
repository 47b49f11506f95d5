"""Vectorized word tokenization and hashing for batches of texts, with no per-word Python objects."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from aislemill.llm import arrays


def build_byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    included = set(byte_values)
    return bytes(byte in included for byte in range(256))


def byte_class_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a class from :func:`build_byte_class`."""
    return np.frombuffer(data.tobytes().translate(table), bool)


# Both classes include every non-ASCII byte, so multi-byte characters are never split.
NON_SPACE = build_byte_class(set(range(256)) - set(b" \t\n\v\f\r"))
ALPHANUMERIC = build_byte_class(
    byte for byte in range(256) if byte > 127 or chr(byte).isalnum()
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized into words.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``offsets[t]:offsets[t + 1]``.
    """

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> TokenizedTexts:
        """Tokenize each text into maximal runs of ``word_bytes``."""
        data, byte_offsets = arrays.to_byte_buffers(texts)
        is_word_byte = byte_class_mask(data, word_bytes)
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, is_word_byte, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return arrays.owners(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches. Words are read in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts

        def hash_blocks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            content_hashes = arrays.mix64(
                blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return arrays.mix64(content_hashes + remaining_bytes.astype(np.uint64))

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        block_offsets = 8 * arrays.concat_ranges(
            np.ones_like(extra_blocks), extra_blocks
        )
        word_idx = np.repeat(long_words, extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
            ),
        )
        return hashes

    def spaced(
        self, pad_width: int, pad_value: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes with ``pad_width`` padding values around each text, and each text's new start index."""
        padded = np.full(
            len(self.starts) + pad_width * len(self.offsets), pad_value, np.uint64
        )
        text_starts = self.offsets[:-1] + pad_width * np.arange(1, len(self.offsets))
        padded[arrays.concat_ranges(text_starts, self.counts)] = self.hashes
        return padded, text_starts

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def values(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        return arrays.binary_array(
            self.data[self.inside], arrays.lengths_to_offsets(self.ends - self.starts)
        )


def window_hashes(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """For each word, combine the hashes of the words at the given ``offsets`` after it, ignoring text boundaries."""
    combined = np.zeros_like(hashes)
    for offset in offsets:
        combined *= arrays.GOLDEN_GAMMA
        combined[: max(len(hashes) - offset, 0)] += hashes[offset:]
    return arrays.mix64(combined)
