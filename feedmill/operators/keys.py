"""Lookups of a batch's keys in a potentially much larger table."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    left,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from feedmill.operators.ranking import first_per_key
from feedmill.schemas import ARRIVAL_ORDER

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
BYTES_PER_HASH_ENTRY = 48

# Batch keys are grouped by the longest prefix that yields few enough groups to collect to the driver. Adjacent
# groups are then merged into few enough ranges for a filter predicate.
PREFIX_LENGTHS = (20, 14, 11, 9, 7, 5, 3, 1, 0)
MAX_GROUPS = 50_000
GROUP_COUNT_ERROR = 0.1
MAX_RANGES = 256
RANGE_TREE_FANOUT = 8
PARQUET_PAGE_BYTES = 1024 * 1024

# Within these limits, scanning the table is faster than computing the key ranges.
SMALL_TABLE_FILES = 8
SMALL_TABLE_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class KeyStats:
    """Bounds of a batch's string keys, and an upper bound on their in-memory size as a hash set."""

    keys: DataFrame
    low: str | None
    high: str | None
    size_bytes: int

    @staticmethod
    def measure(key: Column) -> Column:
        """Build an aggregate expression that returns a struct of ``low``, ``high`` and ``size_bytes``."""
        size = zeroifnull(F.sum(octet_length(key) + BYTES_PER_HASH_ENTRY))
        return struct(
            F.min(key).alias("low"), F.max(key).alias("high"), size.alias("size_bytes")
        )

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeyStats:
        return cls(rows.select(key), *rows.agg(cls.measure(col(key))).first()[0])

    def ranges(self, max_ranges: int = MAX_RANGES) -> list[tuple[str, str]]:
        """Return ranges that cover all keys, split at the widest gaps.

        A few old or outlier IDs thus add small ranges instead of widening one range to span the whole table.
        """
        lows, highs = self._group_bounds
        gaps = {
            i: _key_to_ordinal(lows[i]) - _key_to_ordinal(highs[i - 1])
            for i in range(1, len(lows))
        }
        split_points = sorted(
            {0, *heapq.nlargest(max_ranges - 1, gaps, gaps.get), len(lows)}
        )
        return [
            (lows[start], highs[stop - 1]) for start, stop in pairwise(split_points)
        ]

    @cached_property
    def _group_bounds(self) -> list[list[str]]:
        """The minimum and maximum keys of the prefix groups, as two sorted lists."""
        key = self.keys[0]
        for length in self._promising_lengths():
            by_prefix = (
                self.keys.dropna()
                .groupBy(left(key, lit(length)))
                .agg(F.min(key).alias("low"), F.max(key))
            )
            groups = by_prefix.limit(MAX_GROUPS + 1).toArrow()
            if len(groups) <= MAX_GROUPS:
                break
        return [
            column.to_numpy().tolist() for column in groups.sort_by("low").columns[1:]
        ]

    def _promising_lengths(self) -> Sequence[int]:
        """Return the candidate prefix lengths.

        Trying a length costs a shuffle, so for large batches the group counts are first estimated in a single pass.
        """
        if self.size_bytes <= MAX_GROUPS * BYTES_PER_HASH_ENTRY:
            return PREFIX_LENGTHS
        prefixes = [left(self.keys[0], lit(length)) for length in PREFIX_LENGTHS]
        counts = self.keys.agg(
            *[approx_count_distinct(prefix, GROUP_COUNT_ERROR) for prefix in prefixes]
        ).first()
        return [
            length
            for length, count in zip(PREFIX_LENGTHS, counts)
            if count <= MAX_GROUPS
        ]

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= BROADCAST_LIMIT_BYTES

    def covers(self, key: str, max_ranges: int = MAX_RANGES) -> Column:
        """Build a key range predicate, nested as a search tree, that can be pushed down to Parquet and databases."""

        def build_predicate(ranges: Sequence[tuple[str, str]]) -> str:
            bounds_check = f"`{key}` >= {_to_sql_literal(ranges[0][0])} AND `{key}` <= {_to_sql_literal(ranges[-1][1])}"
            if len(ranges) == 1:
                return bounds_check
            size = math.ceil(len(ranges) / RANGE_TREE_FANOUT)
            branches = [
                build_predicate(ranges[start : start + size])
                for start in range(0, len(ranges), size)
            ]
            return f"{bounds_check} AND ({' OR '.join(branches)})"

        ranges = self.ranges(max_ranges)
        return expr(build_predicate(ranges)) if ranges else lit(False)

    def within(self, stored: DataFrame, key: str) -> DataFrame:
        """Prune ``stored`` to a superset of the rows in the key ranges, skipping files and pages outside them."""
        if _is_small_table(stored):
            return stored.filter(col(key).between(self.low, self.high))
        return stored.filter(self.covers(key, _max_useful_ranges(stored)))


def _size_bytes(stored: DataFrame) -> int:
    return stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _is_small_table(stored: DataFrame) -> bool:
    return (
        _size_bytes(stored) <= SMALL_TABLE_BYTES
        and len(stored._jdf.inputFiles()) <= SMALL_TABLE_FILES
    )


def _max_useful_ranges(stored: DataFrame) -> int:
    """Cap the range count at the number of files and pages a scan can skip, as more mostly add filter overhead."""
    return min(
        len(stored._jdf.inputFiles()) + _size_bytes(stored) // PARQUET_PAGE_BYTES,
        MAX_RANGES,
    )


def _key_to_ordinal(key: str) -> int:
    """Map a key's prefix to an integer that preserves lexicographic order."""
    return int.from_bytes(
        key.encode()[: PREFIX_LENGTHS[0]].ljust(PREFIX_LENGTHS[0], b"\0")
    )


def _to_sql_literal(text: str) -> str:
    return f"string(X'{text.encode().hex()}')"


def semi_join_stored(
    stored: DataFrame, batch: DataFrame, key: str, key_stats: KeyStats
) -> DataFrame:
    """Return the stored rows whose key is in the batch.

    Keys that fit the broadcast limit are broadcast to avoid shuffling the table. Larger key sets use a regular join.
    """
    batch_keys = (
        broadcast(batch.select(key))
        if key_stats.fits_broadcast
        else batch.select(key).distinct()
    )
    return key_stats.within(stored, key).join(batch_keys, key, "left_semi")


def anti_join_stored(
    stored: DataFrame, batch: DataFrame, key: str, key_stats: KeyStats
) -> DataFrame:
    """Return the stored rows whose key is not in the batch. Rows outside the key ranges are never shuffled."""
    if key_stats.fits_broadcast:
        return stored.join(broadcast(batch.select(key)), key, "left_anti")
    in_range = stored.filter(key_stats.covers(key))
    out_of_range = stored.filter(~key_stats.covers(key).eqNullSafe(True))
    return out_of_range.unionByName(
        in_range.join(batch.select(key).distinct(), key, "left_anti")
    )


def join_stored(
    batch: DataFrame, stored: DataFrame, key: str, key_stats: KeyStats
) -> DataFrame:
    """Join the batch with a stored table that has unique keys and only a few numeric columns."""
    return batch.join(_get_join_candidates(stored, batch, key, key_stats), key)


def deduplicate_new_messages(
    messages: DataFrame, stored: DataFrame, key: str, key_stats: KeyStats
) -> DataFrame:
    """Return the first message to arrive for each key that is not already stored."""
    deduplicated = first_per_key(messages, [key], ARRIVAL_ORDER)
    return deduplicated.join(
        _get_join_candidates(stored.select(key), messages, key, key_stats),
        key,
        "left_anti",
    )


def _get_join_candidates(
    stored: DataFrame, batch: DataFrame, key: str, key_stats: KeyStats
) -> DataFrame:
    """Return the stored rows that may match the batch.

    Stored keys are unique, so a small batch has few enough matches to broadcast.
    """
    if key_stats.fits_broadcast:
        return broadcast(semi_join_stored(stored, batch, key, key_stats))
    return key_stats.within(stored, key)
