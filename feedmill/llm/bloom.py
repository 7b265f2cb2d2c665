"""A size-bounded Bloom filter, built with Spark and used by tasks to prefilter rows before a join."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr

KEYS_PER_BLOCK = 4
MIN_BLOCKS = 1 << 16
MAX_BLOCKS = 1 << 22
# The low bits of a hash select a 64-bit block, and four groups of six high bits select the bits to set in it.
BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of 64-bit hashes, up to 32 MiB. Overfilling adds false positives, never false negatives."""

    blocks: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, hash_column: str, count: int) -> BloomFilter:
        """Build a filter from a column of approximately ``count`` hashes."""
        num_blocks = min(
            max(1 << (count // KEYS_PER_BLOCK).bit_length(), MIN_BLOCKS), MAX_BLOCKS
        )
        bit_masks = [
            expr(f"shiftleft(1L, int(shiftright(`{hash_column}`, {shift}) & 63))")
            for shift in BIT_SHIFTS
        ]
        nonzero_blocks = (
            rows.groupBy(col(hash_column).bitwiseAND(num_blocks - 1).alias("block"))
            .agg(bit_or(reduce(Column.bitwiseOR, bit_masks)).alias("bits"))
            .toArrow()
        )
        blocks = np.zeros(num_blocks, np.int64)
        blocks[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
        return cls(blocks)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        blocks = self.blocks[hashes & (len(self.blocks) - 1)]
        might_contain = _has_bits(blocks, hashes, BIT_SHIFTS[:1])
        # The first bit rules out most hashes, so test the other bits only for the remaining candidates.
        candidates = np.flatnonzero(might_contain)
        might_contain[candidates] = _has_bits(
            blocks[candidates], hashes[candidates], BIT_SHIFTS[1:]
        )
        return might_contain


def _has_bits(
    blocks: np.ndarray, hashes: np.ndarray, shifts: tuple[int, ...]
) -> np.ndarray:
    return (
        reduce(np.bitwise_and, (blocks >> ((hashes >> shift) & 63) for shift in shifts))
        & 1
    ) == 1
