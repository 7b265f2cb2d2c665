"""Backfill the raw table directly from collected posts, bypassing the topics."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from feedmill.operators.ranking import first_per_key
from feedmill.operators.records import (
    engagement,
    exceeds_length_limits,
    post_rejection_reason,
    record_columns,
)
from feedmill.runtime import side_by_side
from feedmill.schemas import RAW, RAW_TWEETS
from feedmill.sources.files import load
from feedmill.sources.warehouse import FolderWarehouse, Warehouse, copy_tables


def backfill_raw(posts: DataFrame, warehouse: Warehouse, quarantine_dir: str) -> str:
    """Insert posts whose ids are missing from the raw table, and return the name of the appended batch.

    Existing rows are never updated, so a rerun inserts nothing. Posts are deduplicated by id, keeping the row
    with the highest engagement as the most recently collected. Rejected posts are written with their rejection
    reasons to a table named after the batch in ``quarantine_dir``.
    """
    records_df = posts.select(
        struct("*").alias("post"),
        post_rejection_reason().alias("reason"),
        *record_columns(RAW),
    )
    validated_df = records_df.withColumn(
        "reason",
        coalesce("reason", when(exceeds_length_limits(RAW_TWEETS), "too_long")),
    )
    rejected_df = validated_df.filter(col("reason").isNotNull()).select(
        "post.*", "reason"
    )
    accepted_df = validated_df.filter(col("reason").isNull()).select(RAW_TWEETS.columns)

    batch_name = f"backfill-{uuid.uuid4().hex}"
    deduplicated_df = first_per_key(
        accepted_df, [RAW_TWEETS.key], [-engagement(), *RAW_TWEETS.columns]
    )
    new_df = deduplicated_df.join(
        warehouse.stored_keys(RAW_TWEETS, batch_name), RAW_TWEETS.key, "left_anti"
    )
    side_by_side(
        warehouse.spark,
        [
            partial(warehouse.append_once, RAW_TWEETS, new_df, batch_name),
            partial(rejected_df.write.parquet, f"{quarantine_dir}/{batch_name}"),
        ],
    )
    return batch_name


def raw_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the raw table from the posts in ``data_dir``, and return it with an ``inserted`` flag."""
    warehouse = FolderWarehouse.scratch(spark, "backfill")
    copy_tables(FolderWarehouse(spark, data_dir), warehouse, [RAW_TWEETS])
    batch_name = backfill_raw(
        load(spark, data_dir, "posts"), warehouse, warehouse.path("rejected_posts")
    )
    return warehouse.read(RAW_TWEETS).withColumn(
        "inserted", warehouse.came_with(batch_name)
    )
