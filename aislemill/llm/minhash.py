"""Word shingles and their b-bit MinHash signatures (Li and König, WWW 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislemill.llm import arrays
from aislemill.llm.batches import slice_by_bytes
from aislemill.llm.words import TokenizedTexts, window_hashes

# Maximum false negative rate of the similarity estimate for a pair exactly at the threshold.
ESTIMATE_MISS_RATE = 1e-6


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 64-bit hashes of the distinct shingles of each text."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of ``width`` words. A shorter, non-empty text yields one shingle."""
        chunks = [
            _distinct_shingles(texts[chunk_slice], width)
            for chunk_slice in slice_by_bytes(texts)
        ]
        return cls(*map(np.concatenate, zip(*chunks)))

    @cached_property
    def offsets(self) -> np.ndarray:
        return arrays.lengths_to_offsets(self.sizes)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-shingle values to one value per set. Empty sets yield 0."""
        non_empty = self.sizes > 0
        reduced = np.zeros(len(self.sizes), values.dtype)
        reduced[non_empty] = ufunc.reduceat(values, self.offsets[:-1][non_empty])
        return reduced

    def intersections(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Count the shingles that each candidate set shares with the query set."""
        ids, in_query = self._marking_table
        query_ids = ids[self.offsets[query] : self.offsets[query + 1]]
        in_query[query_ids] = True
        is_shared = in_query[
            ids[arrays.concat_ranges(self.offsets[candidates], self.sizes[candidates])]
        ]
        in_query[query_ids] = False
        return arrays.count_true(
            is_shared, arrays.lengths_to_offsets(self.sizes[candidates])
        )

    @cached_property
    def _marking_table(self) -> tuple[np.ndarray, np.ndarray]:
        return arrays.factorize(self.hashes), np.zeros(len(self.hashes), bool)


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    padded, starts = words.spaced(width - 1)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = window_hashes(padded, range(width))[arrays.concat_ranges(starts, counts)]
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = arrays.run_start_mask(hashes)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], arrays.count_true(is_first_occurrence, offsets)


@dataclass(frozen=True)
class BitMinHash:
    """A b-bit MinHash scheme for detecting near-duplicates with a Jaccard similarity of at least ``percent``.

    Each shingle set has ``permutations`` MinHash values, whose lowest ``bits`` are packed into its signature
    (64 bytes by default). The leading values also form ``bands`` LSH bands of ``band_rows`` rows. With the
    defaults, a pair shares no band with probability 3e-6 at 80% similarity, and 7e-9 at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    bits: int = 2
    bands: int = 32
    band_rows: int = 5

    def __post_init__(self) -> None:
        if self.permutations % 64 or self.bands * self.band_rows > self.permutations:
            raise ValueError(
                "permutations must be a multiple of 64, and enough to fill the bands"
            )

    def minima(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Compute the MinHash values, with one row per set and one column per permutation."""
        values = (shingle_sets.hashes >> 32).astype(np.uint32)
        seeds = arrays.mix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
        min_values = [
            shingle_sets.reduce(np.minimum, values * multiplier)
            for multiplier in seeds.astype(np.uint32) | 1
        ]
        # Rehash: a product's low bits depend on the shingle's low bits, so they would correlate across permutations.
        return arrays.mix64(np.column_stack(min_values) + seeds)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Compute the LSH band hashes, with one row per set and one column per band."""
        banded = minima[:, : self.bands * self.band_rows].reshape(
            len(minima), self.bands, self.band_rows
        )
        return banded.sum(axis=2).view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack each set's MinHash values into 64-bit words, with one bit plane per retained bit."""
        bit_planes = np.stack(
            [(minima >> bit & 1).astype(bool) for bit in range(self.bits)], axis=1
        )
        return np.packbits(bit_planes, axis=2).view(np.uint64)

    def estimate(self, query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the number of MinHash values whose retained bits all match."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(candidates ^ query, axis=1)
        ).sum(axis=1)
        return self._corrected(1 - mismatches / self.permutations)

    @cached_property
    def least_estimate(self) -> float:
        """The cutoff for estimates, which rejects at most ``ESTIMATE_MISS_RATE`` of the pairs at the threshold."""
        n = self.permutations
        p_collision = 2.0**-self.bits
        p_match = p_collision + (1 - p_collision) * self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(
            (sum(tail <= ESTIMATE_MISS_RATE for tail in cdf) - 0.5) / n
        )

    def _corrected(self, match_rate: np.ndarray | float) -> np.ndarray | float:
        """Correct the match rate for random collisions in the low bits of different MinHash values."""
        p_collision = 2.0**-self.bits
        return (match_rate - p_collision) / (1 - p_collision)
