"""Data quality audits of the ingested warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from feedmill.functions.text import concat_matching_names
from feedmill.operators.columns import union_by_name
from feedmill.operators.records import engagement
from feedmill.runtime import create_small_dataframe
from feedmill.schemas import STRING, WAREHOUSE_TABLES, Field, Table
from feedmill.sources.files import load
from feedmill.sources.warehouse import FolderWarehouse, Warehouse

# Maps each processed column that is copied from the raw table to its source column.
PROCESSED_TO_RAW_COLUMNS = {
    "text": "text",
    "user": "user_name",
    "hashtags": "hashtags",
    "timestamp": "created_at",
    "retweets": "retweet_count",
    "likes": "favorite_count",
}


def reconcile(raw_tweets: DataFrame, processed_tweets: DataFrame) -> DataFrame:
    """Return the posts that are missing from either table or whose raw and processed rows differ."""
    raw_df = raw_tweets.select(
        col("id_str").alias("tweet_id"),
        struct(
            *[
                col(raw_name).alias(name)
                for name, raw_name in PROCESSED_TO_RAW_COLUMNS.items()
            ]
        ).alias("raw"),
        engagement().alias("raw_engagement"),
    )
    processed_df = processed_tweets.select(
        "tweet_id",
        struct(*PROCESSED_TO_RAW_COLUMNS).alias("processed"),
        (col("retweets").cast("bigint") + col("likes")).alias("processed_engagement"),
    )
    is_mismatch = col("raw") != col("processed")
    status = (
        when(col("processed").isNull(), "raw_only")
        .when(col("raw").isNull(), "processed_only")
        .when(is_mismatch, "differs")
    )
    mismatches = {
        name: ~col("raw")[name].eqNullSafe(col("processed")[name])
        for name in PROCESSED_TO_RAW_COLUMNS
    }
    return (
        raw_df.join(processed_df, "tweet_id", "full")
        .filter(status.isNotNull())
        .select(
            "tweet_id",
            status.alias("status"),
            when(is_mismatch, concat_matching_names(mismatches)).alias(
                "differing_fields"
            ),
            "raw_engagement",
            "processed_engagement",
        )
    )


def profile_columns(
    warehouse: Warehouse, tables: tuple[Table, ...] = WAREHOUSE_TABLES
) -> DataFrame:
    """Compute each column's null, empty-string and exact distinct counts, and its min and max (length, for strings).

    Each table is scanned once. It is unpivoted and counted by value, so repeated values are partially
    aggregated before the shuffle, and those counts are then aggregated per column.
    """

    def to_unpivot_struct(field: Field) -> Column:
        value = col(field.name)
        is_string = field.type == STRING
        return struct(
            lit(field.name).alias("column_name"),
            (value if is_string else lit(None).cast("string")).alias("text"),
            (lit(None) if is_string else value).cast("bigint").alias("number"),
        )

    def count_values(table: Table) -> DataFrame:
        unpivoted_df = warehouse.read(table).select(
            inline(array(*map(to_unpivot_struct, table.fields)))
        )
        # Add a placeholder row with a null count per column, so an empty table's columns still appear in the result.
        placeholder_df = create_small_dataframe(
            warehouse.spark,
            [{"column_name": name} for name in table.columns],
            "column_name string",
        )
        return union_by_name(
            [unpivoted_df.groupBy(unpivoted_df.columns).count(), placeholder_df]
        ).withColumn("table_name", lit(table.name))

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    value_or_length = coalesce("number", length("text"))
    return (
        union_by_name(map(count_values, tables))
        .groupBy("table_name", "column_name")
        .agg(
            zeroifnull(F.sum("count")).alias("row_count"),
            count_rows_where(value_or_length.isNull()).alias("null_count"),
            count_rows_where(col("text") == "").alias("empty_count"),
            count(value_or_length).alias("distinct_count"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )


def find_shared_screen_names(analytics_data: DataFrame) -> DataFrame:
    """Return the screen names (case-insensitive) used by multiple authors, with each name's most frequent author."""
    usage_df = (
        analytics_data.dropna(subset=["user_id", "username"])
        .groupBy("username", "user_id")
        .count()
        .withColumn("name", lower("username"))
    )
    subtotals_df = usage_df.groupingSets(
        [["name", "user_id"], ["name", "username"]], "name", "user_id", "username"
    ).agg(F.sum("count").alias("rows"))
    author_row_count = when(col("user_id").isNotNull(), col("rows"))
    name_stats_df = subtotals_df.groupBy("name").agg(
        count("user_id").alias("author_count"),
        count("username").alias("spelling_count"),
        F.sum(author_row_count).alias("tweet_count"),
        F.min(when(author_row_count.isNotNull(), struct(-author_row_count, "user_id")))[
            "user_id"
        ].alias("main_user_id"),
        (F.max(author_row_count) / F.sum(author_row_count)).alias("main_share"),
    )
    return name_stats_df.filter(col("author_count") >= 2)


def raw_processed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that do not match between a data folder's raw and processed tables."""
    return reconcile(
        load(spark, data_dir, "raw_tweets"), load(spark, data_dir, "processed_tweets")
    )


def warehouse_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of a data folder's three warehouse tables."""
    return profile_columns(FolderWarehouse(spark, data_dir))


def screen_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared screen names that would merge multiple authors in reports grouped by name."""
    return find_shared_screen_names(load(spark, data_dir, "analytics_data"))
