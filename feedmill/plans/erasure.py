"""Erase authors who have been inactive for longer than the retention period.

Like compaction, erasure writes a new warehouse, so its files never contain an erased row and the old warehouse
stays readable until it is retired. The rows to erase are determined only from the old warehouse, so a rerun after
an interruption selects the same rows and writes only the unfinished tables.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from feedmill.functions.times import timestamp_literal, parse_post_time
from feedmill.operators.columns import union_by_name
from feedmill.operators.joins import skew_join
from feedmill.plans.batch_report import HASHTAGS, LANGUAGES, USERS, rebuild_summaries
from feedmill.plans.run_log import RunLog
from feedmill.runtime import map_concurrently, materialize
from feedmill.schemas import (
    ANALYTICS_DATA,
    PROCESSED_TWEETS,
    RAW_TWEETS,
    WAREHOUSE_TABLES,
    Table,
)
from feedmill.sources.warehouse import FolderWarehouse, Warehouse

# Default cutoff for the data directory query.
FIXED_CUTOFF = datetime(2024, 12, 30, tzinfo=UTC)

# The column summed as each table's control total in the audit report.
CONTROL_TOTAL_COLUMNS = {
    RAW_TWEETS.name: "favorite_count",
    PROCESSED_TWEETS.name: "likes",
    ANALYTICS_DATA.name: "engagement",
    USERS.stored_as: "total_engagement",
    HASHTAGS.stored_as: "usage_count",
    LANGUAGES.stored_as: "total_engagement",
}


def exclude_inactive_authors(
    warehouse: Warehouse, cutoff: datetime
) -> dict[Table, DataFrame]:
    """Return the three tables without the authors whose latest parseable post timestamp is before ``cutoff``.

    Processed rows have no user id. They are dropped along with the matching raw row or, if there is none, when
    only erased authors have used their screen name. This is determined from ids and names, without the post text.
    """
    raw_df, processed_df, analytics_df = map(warehouse.read, WAREHOUSE_TABLES)
    activity_df = raw_df.select("user_id", "user_name", "created_at").union(
        analytics_df.select("user_id", "username", "timestamp")
    )
    aliases_df = materialize(
        activity_df.dropna(subset="user_id")
        .groupBy("user_id", col("user_name").alias("user"))
        .agg(F.max(parse_post_time("created_at")).alias("last_post"))
    )
    authors_df = aliases_df.groupBy("user_id").agg(
        (F.max("last_post") < timestamp_literal(cutoff)).alias("erased")
    )
    erased_authors_df = materialize(authors_df.filter("erased"))
    name_groups = skew_join(aliases_df, erased_authors_df, ["user_id"], "left").groupBy(
        "user"
    )
    erased_names_df = materialize(
        name_groups.agg((count("erased") == count("*")).alias("erased")).filter(
            "erased"
        )
    )

    raw_ids_df = raw_df.select(col("id_str").alias("tweet_id"), "user_id")
    id_match_df = raw_ids_df.join(erased_authors_df, "user_id", "left_semi")
    name_match_df = processed_df.join(erased_names_df, "user", "left_semi").join(
        raw_ids_df, "tweet_id", "left_anti"
    )
    erased_posts_df = materialize(
        id_match_df.select("tweet_id").union(name_match_df.select("tweet_id"))
    )
    return {
        RAW_TWEETS: raw_df.join(erased_authors_df, "user_id", "left_anti"),
        PROCESSED_TWEETS: processed_df.join(erased_posts_df, "tweet_id", "left_anti"),
        ANALYTICS_DATA: analytics_df.join(erased_authors_df, "user_id", "left_anti"),
    }


def erase_inactive_authors(
    source: Warehouse, target: Warehouse, cutoff: datetime
) -> DataFrame:
    """Write the rows retained by :func:`exclude_inactive_authors` and their summaries to a new warehouse.

    Return an audit report with before and after row counts and a control total for each of the six tables.
    """
    retained_dfs = exclude_inactive_authors(source, cutoff)
    batch = f"erasure-{cutoff:%Y%m%dT%H%M%S}"
    target.ensure()
    map_concurrently(
        target.spark,
        WAREHOUSE_TABLES,
        lambda table: target.fill_once(table, retained_dfs[table], batch),
    )
    rebuild_summaries(
        {table: target.read(table) for table in WAREHOUSE_TABLES}, target, RunLog()
    )

    source_dfs = {table.name: source.read(table) for table in WAREHOUSE_TABLES}
    source_dfs |= {
        breakdown.stored_as: breakdown.of(source)
        for breakdown in (USERS, HASHTAGS, LANGUAGES)
    }
    return union_by_name(
        target.read(name).agg(
            lit(name).alias("table_name"),
            source_dfs[name].select(count("*")).scalar().alias("rows_before"),
            count("*").alias("rows_after"),
            F.sum(column).alias("total_after"),
        )
        for name, column in CONTROL_TOTAL_COLUMNS.items()
    )


def inactive_author_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIXED_CUTOFF
) -> DataFrame:
    """Copy the warehouse in ``data_dir`` without inactive authors, and return table row counts before and after."""
    return erase_inactive_authors(
        FolderWarehouse(spark, data_dir),
        FolderWarehouse.scratch(spark, "erasure"),
        cutoff,
    )
