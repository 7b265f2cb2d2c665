"""Exact percentiles computed from a histogram, so that no task has to hold all of a group's values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from feedmill.operators.windows import group_sum, apply_chunked_window, sum_preceding
from feedmill.runtime import materialize


def add_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, frequency_col: str
) -> DataFrame:
    """Add the cumulative counts that :func:`percentile` needs to a histogram with one row per group and value.

    Rows with a null value are kept but do not count towards any percentile.
    """
    weight = when(col(value_col).isNotNull(), col(frequency_col))
    cumulative = apply_chunked_window(
        materialize(histogram),
        keys,
        [value_col],
        below=sum_preceding(weight),
        values_in_group=group_sum(weight),
    )
    return cumulative.withColumn("at_or_below", col("below") + weight)


def percentile(value_col: str, percent: int) -> Column:
    """Build a nearest-rank aggregate: the smallest value with at least ``percent`` percent of values at or below it."""
    return F.min(
        when(
            col("at_or_below") * 100 >= col("values_in_group") * percent, col(value_col)
        )
    )
