"""Restore posts missing from the raw or processed table after failed batches, using the other tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from feedmill.operators.columns import union_by_name
from feedmill.operators.joins import skew_join
from feedmill.operators.records import engagement
from feedmill.runtime import map_concurrently, materialize
from feedmill.schemas import PROCESSED_TWEETS, RAW_TWEETS
from feedmill.sources.files import load
from feedmill.sources.warehouse import FolderWarehouse, Warehouse, copy_tables

POST_TABLES = (RAW_TWEETS, PROCESSED_TWEETS)

# Mappings for the columns that are named differently in the raw and processed tables.
RAW_TO_PROCESSED_COLUMNS = {
    "id_str": "tweet_id",
    "created_at": "timestamp",
    "user_name": "user",
    "retweet_count": "retweets",
    "favorite_count": "likes",
}
PROCESSED_TO_RAW_COLUMNS = {
    processed: raw for raw, processed in RAW_TO_PROCESSED_COLUMNS.items()
}


def repair_gaps(warehouse: Warehouse, analytics_data: DataFrame) -> str:
    """Insert into each post table the posts found only in the other, and return the name of the appended batches.

    Existing rows are never updated, so a rerun inserts nothing. Gaps are detected using only the ids, and the
    remaining columns are transferred only for the missing posts.
    """
    raw_df = warehouse.read(RAW_TWEETS)
    processed_df = warehouse.read(PROCESSED_TWEETS).withColumnsRenamed(
        PROCESSED_TO_RAW_COLUMNS
    )
    ids_df = union_by_name(
        df.select("id_str", lit(side).alias("side"))
        for df, side in ((raw_df, 1), (processed_df, -1))
    )
    missing_ids_df = materialize(
        ids_df.groupBy("id_str")
        .agg(F.sum("side").alias("side"))
        .filter(col("side") != 0)
    )
    restored_dfs = {
        PROCESSED_TWEETS: raw_df.join(
            missing_ids_df, "id_str", "left_semi"
        ).withColumnsRenamed(RAW_TO_PROCESSED_COLUMNS),
        RAW_TWEETS: _with_author(
            materialize(processed_df.join(missing_ids_df, "id_str", "left_semi")),
            analytics_data,
        ),
    }
    batch = f"repair-{uuid.uuid4().hex}"
    map_concurrently(
        warehouse.spark,
        POST_TABLES,
        lambda table: warehouse.append_once(table, restored_dfs[table], batch),
    )
    return batch


def _with_author(posts: DataFrame, analytics_data: DataFrame) -> DataFrame:
    """Look up ``user_id`` and ``lang`` in the analytics rows, joining on screen name, timestamp and engagement.

    Each column is null if the matching rows have conflicting values for it.
    """

    def unique_value_or_null(column: str) -> Column:
        return when(F.min(column) == F.max(column), F.min(column))

    join_keys = ["user_name", "created_at", "engagement"]
    posts = posts.withColumn("engagement", engagement())
    authors_df = (
        analytics_data.withColumnsRenamed(
            {"username": "user_name", "timestamp": "created_at"}
        )
        .withColumn("engagement", col("engagement").cast("bigint"))
        .join(posts.select(join_keys).distinct(), join_keys, "left_semi")
        .groupBy(join_keys)
        .agg(
            unique_value_or_null("user_id").alias("user_id"),
            unique_value_or_null("language").alias("lang"),
        )
    )
    return skew_join(posts, authors_df, join_keys, "left")


def warehouse_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the post tables in ``data_dir``, and return inserted rows with their table's new row count."""
    warehouse = FolderWarehouse.scratch(spark, "gap-repair")
    copy_tables(FolderWarehouse(spark, data_dir), warehouse, POST_TABLES)
    batch = repair_gaps(warehouse, load(spark, data_dir, "analytics_data"))
    inserted_df = union_by_name(
        df.filter(warehouse.came_with(batch))
        .withColumnsRenamed(PROCESSED_TO_RAW_COLUMNS)
        .withColumns(
            {
                "table_name": lit(table.name),
                "table_rows": df.select(count("*")).scalar(),
            }
        )
        for table, df in zip(POST_TABLES, map(warehouse.read, POST_TABLES))
    )
    return inserted_df.select(
        "table_name", *RAW_TWEETS.columns, "table_rows"
    ).withColumnRenamed("id_str", "tweet_id")
