"""A blocked Bloom filter, built with Spark and queried with NumPy (Putze, Sanders and Singler, 2007)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MB. Having more hashes than blocks raises the false positive rate but never causes false negatives.
MAX_BLOCKS = 2**22

# Each hash sets four bits, whose positions come from the 6-bit fields at these offsets in the hash.
_PROBE_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter with 64-bit blocks. Each hash sets bits in a single block, selected by its low bits."""

    blocks: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: str) -> BloomFilter:
        """Build a filter from a column of 64-bit hashes. Scans ``df`` twice."""
        num_blocks = min(2 ** (4 * df.count()).bit_length(), MAX_BLOCKS)
        mask = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({hash_col}, {shift}) & 63))"
            for shift in _PROBE_SHIFTS
        )
        by_block = df.groupBy(F.expr(f"int({hash_col} & {num_blocks - 1}) AS block"))
        block_bits = by_block.agg(F.expr(f"bit_or({mask}) AS bits")).toArrow()
        blocks = np.zeros(num_blocks, np.uint64)
        blocks[block_bits["block"].to_numpy()] = (
            block_bits["bits"].to_numpy().view(np.uint64)
        )
        return cls(blocks)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a membership mask for unsigned hashes, with possible false positives but no false negatives."""
        blocks = self.blocks.take(hashes.view(np.int64) & (len(self.blocks) - 1))
        present = np.ones_like(hashes)
        for shift in _PROBE_SHIFTS:
            present &= blocks >> (hashes >> shift & 63)
        return present.astype(bool)
