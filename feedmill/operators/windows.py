"""Ordered window functions that stay parallel on skewed data.

A standard window sorts each group in a single task. Here a large group is split into contiguous chunks, with
boundaries taken from a small sample. The window runs on each chunk independently, and the contribution of the
other chunks is joined from a table with one row per chunk. Sampling only affects the boundaries: results are exact.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    explode,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from feedmill.functions.times import floor_div
from feedmill.operators.columns import with_pushdown_barrier
from feedmill.operators.ranking import Order, sort_key

CHUNKS_PER_PARTITION = 2
MAX_CHUNKS = 20_000
SAMPLES_PER_CHUNK = 16
POSITIONS_PER_BLOCK = 1024


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function that can be computed by merging results from contiguous chunks of a group.

    ``over`` applies the function, both to the rows of a chunk and to the chunks of a group. ``of_piece``
    aggregates a chunk, given the value and the sort key. ``merge`` combines a row's within-chunk result with
    the cross-chunk result, which is null for a group that was not split.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    of_piece: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_preceding(value: Column) -> ChunkedWindowFunction:
    """Sum ``value`` over the preceding rows in the group, giving 0 if there are none."""
    return ChunkedWindowFunction(
        value,
        over=lambda col, window: F.sum(col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        of_piece=lambda col, _: F.sum(col),
        merge=lambda within_chunk, cross_chunk: zeroifnull(within_chunk)
        + zeroifnull(cross_chunk),
    )


def rows_before() -> ChunkedWindowFunction:
    """Compute the zero-based row number within the group."""
    return sum_preceding(lit(1))


def group_sum(value: Column) -> ChunkedWindowFunction:
    """Sum ``value`` over the whole group."""
    return ChunkedWindowFunction(
        value,
        over=lambda col, window: F.sum(col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        of_piece=lambda col, _: F.sum(col),
        merge=lambda within_chunk, cross_chunk: coalesce(cross_chunk, within_chunk),
    )


def group_size() -> ChunkedWindowFunction:
    return group_sum(lit(1))


def max_preceding(value: Column) -> ChunkedWindowFunction:
    """Compute the maximum of ``value`` over the preceding rows in the group."""
    return ChunkedWindowFunction(
        value,
        over=lambda col, window: F.max(col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        of_piece=lambda col, _: F.max(col),
        merge=greatest,
    )


def previous_row(*columns: str) -> ChunkedWindowFunction:
    """Get the previous row's ``columns`` as a struct, or null for the first row in a group."""
    return ChunkedWindowFunction(
        struct(*columns), lambda col, window: lag(col).over(window), max_by, coalesce
    )


def next_row(*columns: str) -> ChunkedWindowFunction:
    """Get the next row's ``columns`` as a struct, or null for the last row in a group."""
    return ChunkedWindowFunction(
        struct(*columns), lambda col, window: lead(col).over(window), min_by, coalesce
    )


def apply_chunked_window(
    df: DataFrame, keys: Sequence[str], order: Order, **funcs: ChunkedWindowFunction
) -> DataFrame:
    """Add a column for each named window function, partitioned by ``keys`` and sorted ascending by ``order``.

    With no keys, all rows form one group. The ordering must have no ties within a group. ``df`` is scanned
    several times, so materialize it first if it is expensive to compute.
    """
    # The sort key starts with the group hash, ``by_0``, so all groups can share one sorted list of boundaries.
    chunked_df = _assign_chunks(
        df.withColumn("_place", sort_key([xxhash64(lit(0), *keys), *order]))
    )
    is_split = F.col("_piece").isNotNull()
    group_key = struct(*keys, is_split.alias("_is_cut"))

    # One row per chunk of a split group: at most two per boundary, so it is small enough to broadcast.
    chunk_window = Window.partitionBy("_group").orderBy("_piece")
    cross_chunk_df = (
        chunked_df.filter(is_split)
        .groupBy(group_key.alias("_group"), "_piece")
        .agg(
            *[
                func.of_piece(func.value, F.col("_place")).alias(name)
                for name, func in funcs.items()
            ]
        )
        .select(
            "_group",
            "_piece",
            *[
                func.over(F.col(name), chunk_window).alias(f"_others_{name}")
                for name, func in funcs.items()
            ],
        )
    )

    row_window = Window.partitionBy(*keys, "_piece").orderBy(*order)
    within_chunk_df = chunked_df.drop("_place").select(
        "*",
        *[
            func.over(func.value, row_window).alias(f"_own_{name}")
            for name, func in funcs.items()
        ],
    )
    return (
        within_chunk_df.withColumn("_group", group_key)
        .join(broadcast(cross_chunk_df), ["_group", "_piece"], "left")
        .select(
            *df.columns,
            *[
                func.merge(F.col(f"_own_{name}"), F.col(f"_others_{name}")).alias(name)
                for name, func in funcs.items()
            ],
        )
    )


def add_trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    length: int,
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value`` over the ``length`` positions before each row, or 0 if they are empty.

    ``position_col`` must be an integer column that is unique within each group. Groups are partitioned into
    blocks of positions, and the trailing rows of each block are replicated to the next block.
    """
    block_size = max(POSITIONS_PER_BLOCK, length)
    block = floor_div(F.col(position_col), block_size)
    last_block = floor_div(F.col(position_col) + length, block_size)
    trailing_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rangeBetween(-length, -1)
    )
    return (
        df.withColumn("_block", explode(sequence(block, last_block)))
        .withColumn(output_col, zeroifnull(F.sum(value).over(trailing_window)))
        .filter(F.col("_block") == block)
        .drop("_block")
    )


def _assign_chunks(keyed_df: DataFrame) -> DataFrame:
    """Add the chunk index ``_piece``: the number of boundaries at or before a row, or null if its group is not split.

    The binary search is unrolled into one projection per step, because Spark can compile projections but not a loop.
    """
    boundaries = _compute_chunk_boundaries(keyed_df)
    boundaries_type = ArrayType(keyed_df.schema["_place"].dataType)
    is_split = F.col("_place.by_0").isin(
        sorted({boundary["by_0"] for boundary in boundaries})
    )
    df = keyed_df.withColumn("_piece", when(is_split, 0))
    chunk = F.col("_piece")
    for step in reversed([2**level for level in range(len(boundaries).bit_length())]):
        pivots = from_json(
            lit(json.dumps(boundaries[step - 1 :: 2 * step])), boundaries_type
        )
        df = df.withColumn(
            "_piece",
            2 * chunk + when(get(pivots, chunk) <= F.col("_place"), 1).otherwise(0),
        )
    return with_pushdown_barrier(df, "_piece", chunk)


def _compute_chunk_boundaries(keyed_df: DataFrame) -> list[dict]:
    """Return evenly spaced sort keys within groups larger than one chunk, up to roughly MAX_CHUNKS in total."""
    num_partitions = int(keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(num_partitions * CHUNKS_PER_PARTITION, MAX_CHUNKS) * SAMPLES_PER_CHUNK
    )
    sample_df = keyed_df.sample(
        fraction=sample_size / max(keyed_df.count(), sample_size), seed=0
    )

    def is_chunk_boundary(key: Column, index: Column) -> Column:
        same_group = get("places", index - SAMPLES_PER_CHUNK)["by_0"] == key["by_0"]
        return (index % SAMPLES_PER_CHUNK == 0) & same_group

    sorted_keys_df = sample_df.agg(sort_array(collect_list("_place")).alias("places"))
    return json.loads(
        sorted_keys_df.select(to_json(F.filter("places", is_chunk_boundary))).first()[0]
    )
