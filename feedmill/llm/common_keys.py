"""A size-limited broadcast index of a table's most frequent keys, for fast lookups on executors."""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, log2

from feedmill.llm.words import mix64
from feedmill.operators.keys import BROADCAST_LIMIT_BYTES

BYTES_PER_ENTRY = 16
MAX_KEYS = BROADCAST_LIMIT_BYTES // BYTES_PER_ENTRY
BINS_PER_DOUBLING = 4
KEYS_PER_STEP = 1 << 16


def build_top_keys_filter(rows: DataFrame, max_keys: int) -> Column:
    """Build a filter on ``count`` that keeps at most the top ``max_keys`` rows, using a small log-scale histogram."""
    count_bin = floor(BINS_PER_DOUBLING * log2("count"))
    for bin_id, bin_size in sorted(
        rows.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (max_keys := max_keys - bin_size) < 0:
            return count_bin > bin_id
    return lit(True)


class CommonKeys:
    """A broadcast lookup table over a bounded set of rows, each with a unique 64-bit hash ``key`` and optional value.

    ``keys`` is sorted. Both ``keys`` and ``values`` end with a sentinel entry, so index -1 (not found) has value 0.
    """

    def __init__(self, rows: DataFrame, value: str | None = None) -> None:
        table = rows.select("key", *filter(None, [value])).orderBy("key").toArrow()
        self.bits = (len(table) + 1).bit_length()
        self._columns = [
            rows.sparkSession.sparkContext.broadcast(
                np.concatenate([*column.chunks, [sentinel]])
            )
            for column, sentinel in zip(table.columns, [np.iinfo(np.int64).max, 0])
        ]

    @property
    def keys(self) -> np.ndarray:
        return self._columns[0].value

    @property
    def values(self) -> np.ndarray:
        return self._columns[1].value

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index, or -1 if absent. Hashes are uniform, so the top bits locate it in a probe or two."""
        indices = self._first_places[self._first_bits(keys)]
        probed_keys = self.keys[indices]
        pending = np.flatnonzero(probed_keys < keys)
        while len(pending):
            indices[pending] += 1
            probed_keys[pending] = self.keys[indices[pending]]
            pending = pending[probed_keys[pending] < keys[pending]]
        return np.where(
            (probed_keys == keys) & (indices < len(self.keys) - 1), indices, -1
        )

    def count_pairs(self, left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
        """Return the distinct key pairs and their counts, packed to compress well in a shuffle.

        A pair of common keys is stored as one small integer holding both indices, and 0. Other pairs are unchanged.
        """
        high, low = self.places(left), self.places(right)
        is_common = (high >= 0) & (low >= 0)
        packed, counts = np.unique(
            high[is_common].astype(np.int64) * len(self.keys) + low[is_common],
            return_counts=True,
        )
        left, right = left[~is_common], right[~is_common]
        _, idx, other_counts = np.unique(
            mix64(left.view(np.uint64)) + right.view(np.uint64),
            True,
            return_counts=True,
        )
        return list(
            np.hstack(
                [
                    [packed, np.zeros_like(packed), counts],
                    [left[idx], right[idx], other_counts],
                ]
            )
        )

    def unpacked(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Recover the original keys from the pairs returned by :meth:`count_pairs`."""
        is_packed = right == 0
        high, low = np.divmod(left * is_packed, len(self.keys))
        return np.where(is_packed, self.keys[high], left), np.where(
            is_packed, self.keys[low], right
        )

    def _first_bits(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> (64 - self.bits)) + (1 << (self.bits - 1))

    @cached_property
    def _first_places(self) -> np.ndarray:
        bucket_sizes = np.zeros((1 << self.bits) + 1, np.int32)
        for start in range(0, len(self.keys), KEYS_PER_STEP):
            np.add.at(
                bucket_sizes[1:],
                self._first_bits(self.keys[start : start + KEYS_PER_STEP]),
                np.int32(1),
            )
        return np.cumsum(bucket_sizes, dtype=np.int32, out=bucket_sizes)
