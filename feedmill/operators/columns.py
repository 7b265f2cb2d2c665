"""Helpers for adding derived columns and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    monotonically_increasing_id,
    spark_partition_id,
)

from feedmill.functions.text import normalize_tag
from feedmill.functions.times import parse_post_time

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
ROW_IN_TASK_MASK = (1 << 33) - 1


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters can reference without recomputing it.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark cannot push a
    filter below a generator whose output it references, so a single-element explode acts as a barrier.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def with_post_time(df: DataFrame, time_col: str) -> DataFrame:
    """Parse ``time_col`` into a ``posted_at`` timestamp, which is null if parsing fails."""
    return with_pushdown_barrier(df, "posted_at", parse_post_time(time_col))


def filter_valid_post_time(df: DataFrame, time_col: str) -> DataFrame:
    """Parse ``time_col`` into ``posted_at`` and drop rows where parsing fails."""
    return with_post_time(df, time_col).filter(col("posted_at").isNotNull())


def filter_tagged(records: DataFrame) -> DataFrame:
    """Keep records with a valid first tag, adding the lowercased tag as ``hashtag``."""
    return records.withColumn("hashtag", normalize_tag(col("hashtags"))).filter(
        col("hashtag").isNotNull()
    )


def with_partition_row_number(df: DataFrame) -> DataFrame:
    """Add the zero-based partition ID (``task``) and row number within it (``row``), without a shuffle."""
    row_in_partition = monotonically_increasing_id().bitwiseAND(ROW_IN_TASK_MASK)
    return df.withColumns({"task": spark_partition_id(), "row": row_in_partition})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
