"""Deduplicate analytics rows that were replayed by an ingest running without a checkpoint."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, greatest, lit, zeroifnull

from feedmill.operators.joins import skew_join
from feedmill.operators.records import engagement
from feedmill.operators.windows import group_size, rows_before, apply_chunked_window
from feedmill.runtime import cached, side_by_side
from feedmill.schemas import ANALYTICS, ANALYTICS_DATA, RAW_TWEETS
from feedmill.sources.warehouse import FolderWarehouse, Warehouse


def flag_replay_duplicates(
    analytics_data: DataFrame, raw_tweets: DataFrame
) -> DataFrame:
    """Annotate each analytics row with its number of ``copies``, its matching ``raw_posts`` count and a ``keep`` flag.

    Analytics rows have no post id, so identical rows may be replays or distinct posts with the same values. The
    raw table gives the number of posts with that author, timestamp and engagement. That many copies are kept,
    oldest first, with a minimum of one. Rows that are null in every column except the id are never kept.
    """
    join_keys = ["user_id", "timestamp", "engagement"]
    raw_counts = raw_tweets.groupBy(
        "user_id",
        col("created_at").alias("timestamp"),
        engagement().try_cast("int").alias("engagement"),
    ).agg(count("*").alias("raw_posts"))
    ranked = apply_chunked_window(
        analytics_data,
        ANALYTICS.columns,
        ["id"],
        older=rows_before(),
        copies=group_size(),
    )
    raw_post_count = zeroifnull("raw_posts")
    has_content = coalesce(
        *[col(name).cast("string") for name in ANALYTICS.columns]
    ).isNotNull()
    return skew_join(ranked, raw_counts, join_keys, "left").select(
        *ANALYTICS_DATA.columns,
        "copies",
        raw_post_count.alias("raw_posts"),
        (has_content & (col("older") < greatest(raw_post_count, lit(1)))).alias("keep"),
    )


def remove_replay_duplicates(warehouse: Warehouse, output: Warehouse) -> DataFrame:
    """Split all rows into the ``analytics_cleaned`` and ``analytics_removed`` tables and return the cleaned rows."""
    filters = {"analytics_cleaned": col("keep"), "analytics_removed": ~col("keep")}
    with cached(
        flag_replay_duplicates(
            warehouse.read(ANALYTICS_DATA), warehouse.read(RAW_TWEETS)
        )
    ) as flagged:
        writes = [
            partial(output.overwrite, name, flagged.filter(cond).drop("keep"))
            for name, cond in filters.items()
        ]
        cleaned, _ = side_by_side(warehouse.spark, writes)
    return cleaned


def analytics_replay_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analytics table in ``data_dir`` with replay duplicates and empty rows removed."""
    return remove_replay_duplicates(
        FolderWarehouse(spark, data_dir),
        FolderWarehouse.scratch(spark, "replay-cleanup"),
    )
