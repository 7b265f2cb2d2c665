"""Wide table of posts enriched with the author's follower count and location at the time of posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct

from feedmill.functions.times import parse_post_time
from feedmill.operators.columns import union_by_name, filter_valid_post_time
from feedmill.operators.records import engagement
from feedmill.operators.windows import max_preceding, apply_chunked_window
from feedmill.runtime import materialize
from feedmill.sources.files import load
from feedmill.sources.warehouse import FolderWarehouse


def join_posts_with_audience(
    raw_tweets: DataFrame, analytics_data: DataFrame
) -> DataFrame:
    """Join each raw row to its author's latest analytics row at or before the post time, breaking ties by highest id.

    Analytics rows have no post id, so this is an as-of join. Posts and observations are unioned into one timeline
    per author, and a chunked window forward-fills the latest observation. Each post matches at most one
    observation, and a high-volume author is spread across many tasks.
    """
    enriched_df = raw_tweets.withColumns(
        {"posted_at": parse_post_time("created_at"), "engagement": engagement()}
    )
    posts_df = enriched_df.select(
        "id_str", "user_id", "posted_at", "hashtags", "lang", "engagement"
    )
    observations_df = filter_valid_post_time(
        analytics_data.dropna(subset="user_id"), "timestamp"
    ).select(
        "user_id",
        "posted_at",
        struct("posted_at", "id", "followers", "location").alias("observation"),
    )
    timeline_df = materialize(union_by_name([posts_df, observations_df]))

    # Nulls sort first, so an observation (null ``id_str``) precedes posts with the same timestamp.
    has_keys = isnotnull("user_id") & isnotnull("posted_at")
    order = ["posted_at", "id_str", "observation.id"]
    matched_df = apply_chunked_window(
        timeline_df.filter(has_keys),
        ["user_id"],
        order,
        latest=max_preceding(col("observation")),
    )
    return union_by_name(
        [matched_df.dropna(subset="id_str"), timeline_df.filter(~has_keys)]
    ).select(
        *posts_df.columns,
        col("latest.id").alias("analytics_id"),
        col("latest.posted_at").alias("observed_at"),
        "latest.followers",
        "latest.location",
    )


def post_audience_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the table of stored posts with their author's audience as of the post time."""
    audience_df = join_posts_with_audience(
        load(spark, data_dir, "raw_tweets"), load(spark, data_dir, "analytics_data")
    )
    return FolderWarehouse.scratch(spark, "audience").overwrite(
        "post_audience", audience_df
    )
