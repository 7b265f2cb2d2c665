"""Joins between rows and per-key aggregates when the join key may be skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame, per_key_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed partitions.

    AQE splits a skewed partition only if both sides come directly from a shuffle. An aggregate on the join key
    is already partitioned by that key and is not reshuffled, so all rows of a hot key would land in one task.
    Adding the key's hash to the join keys matches the same rows but forces a shuffle of the small side.
    """
    hashed_dfs = [
        side.withColumn("_key_hash", F.hash(*keys)) for side in (df, per_key_df)
    ]
    return (
        hashed_dfs[0].join(hashed_dfs[1], [*keys, "_key_hash"], how).drop("_key_hash")
    )
