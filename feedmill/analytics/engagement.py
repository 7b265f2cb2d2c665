"""Engagement (retweets plus likes) analytics by time, location, audience size and post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    exp,
    explode,
    grouping_id,
    least,
    length,
    lit,
    log1p,
    map_from_entries,
    rpad,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from feedmill.analytics.authors import filter_authored_posts
from feedmill.functions.times import (
    floor_div,
    epoch_hour,
    hour_of_day,
    hour_start,
    iso_weekday,
    utc_date,
)
from feedmill.operators.columns import filter_valid_post_time, with_post_time
from feedmill.operators.joins import skew_join
from feedmill.operators.quantiles import add_cumulative_counts, percentile
from feedmill.operators.ranking import top_k_per_group
from feedmill.operators.records import engagement, engagement_or_zero
from feedmill.operators.windows import (
    rows_before,
    apply_chunked_window,
    sum_preceding,
    add_trailing_sum,
)
from feedmill.runtime import materialize
from feedmill.sources.files import load

HOURS_PER_DAY = 24
BAND_PERCENTILES = (25, 50, 90, 99)

# A viral post has at least this multiple of the mean engagement of its author's immediately preceding posts.
VIRAL_FACTOR = 10
VIRAL_MIN_ENGAGEMENT = 100
BASELINE_POSTS = 20
MIN_BASELINE_POSTS = 5


def build_hourly_series(raw_tweets: DataFrame) -> DataFrame:
    """Aggregate posts, authors and engagement for all 24 hours of each active day.

    Hours without posts are zero-filled. Includes a moving average and a running total of the post count.
    """
    author_hours = (
        filter_valid_post_time(raw_tweets, "created_at")
        .groupBy(epoch_hour("posted_at").alias("hour"), "user_id")
        .agg(count("*").alias("posts"), F.sum(engagement_or_zero()).alias("engagement"))
    )
    active_hours = author_hours.groupBy("hour").agg(
        struct(
            F.sum("posts").alias("post_count"),
            count("user_id").alias("author_count"),
            F.sum("engagement").alias("total_engagement"),
        ).alias("figures")
    )
    day_start_hour = floor_div(col("hour"), HOURS_PER_DAY) * HOURS_PER_DAY
    days = active_hours.groupBy(day_start_hour.alias("midnight")).agg(
        map_from_entries(collect_list(struct("hour", "figures"))).alias("by_hour")
    )
    metric_cols = ("post_count", "author_count", "total_engagement")
    hourly = days.withColumn(
        "hour", explode(sequence("midnight", col("midnight") + HOURS_PER_DAY - 1))
    ).select(
        "hour",
        *[
            zeroifnull(try_element_at("by_hour", "hour")[name]).alias(name)
            for name in metric_cols
        ],
    )
    post_count = col("post_count")
    cumulative = apply_chunked_window(
        materialize(hourly), [], ["hour"], earlier=sum_preceding(post_count)
    )
    return add_trailing_sum(
        cumulative, [], "hour", HOURS_PER_DAY - 1, "recent", post_count
    ).select(
        hour_start(col("hour")).alias("hour_start"),
        *metric_cols,
        ((col("recent") + post_count) / HOURS_PER_DAY).alias("moving_avg_posts"),
        (col("earlier") + post_count).alias("running_posts"),
    )


def build_dashboard_cube(analytics_data: DataFrame) -> DataFrame:
    """Build a cube of post counts, exact distinct authors and engagement by day, language and location.

    ``level`` is the grouping id, a bitmask of the rolled-up dimensions (day 4, language 2, location 1) that
    distinguishes subtotals from real nulls. Rows are pre-aggregated by author before the cube expands them 8x.
    """
    dimensions = ("post_date", "language", "location")
    per_author = (
        with_post_time(analytics_data, "timestamp")
        .withColumn("post_date", utc_date("posted_at"))
        .groupBy(*dimensions, "user_id")
        .agg(
            count("*").alias("rows"),
            F.sum("engagement").alias("total"),
            count("engagement").alias("known"),
        )
    )
    cube = per_author.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("rows").alias("tweet_count"),
        count_distinct("user_id").alias("author_count"),
        F.sum("total").alias("total_engagement"),
        try_divide(F.sum("total"), F.sum("known")).alias("avg_engagement"),
    )
    return cube.select("level", *[name for name in cube.columns if name != "level"])


def compute_percentiles_by_follower_band(analytics_data: DataFrame) -> DataFrame:
    """Compute exact engagement percentiles per follower band: 0, 1-9, 10-99, 100-999 and so on."""
    followers = col("followers")
    band = when(followers == 0, "0").otherwise(
        rpad(lit("1"), length(followers.cast("string")), "0")
    )
    histogram = (
        analytics_data.filter((followers >= 0) & (col("engagement") >= 0))
        .groupBy(band.cast("bigint").alias("band_start"), "engagement")
        .count()
    )
    return (
        add_cumulative_counts(histogram, ["band_start"], "engagement", "count")
        .groupBy("band_start")
        .agg(
            F.sum("count").alias("tweet_count"),
            (F.sum(col("count") * col("engagement")) / F.sum("count")).alias(
                "avg_engagement"
            ),
            *[
                percentile("engagement", percent).alias(f"p{percent}")
                for percent in BAND_PERCENTILES
            ],
            F.max("engagement").alias("max_engagement"),
        )
    )


def get_top_posts(raw_tweets: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` posts by engagement for each UTC day and language."""
    with_engagement = raw_tweets.withColumn("engagement", engagement()).dropna(
        subset="engagement"
    )
    with_date = filter_valid_post_time(with_engagement, "created_at").withColumn(
        "post_date", utc_date("posted_at")
    )
    top_posts = top_k_per_group(
        with_date, ["post_date", "lang"], k, [desc("engagement"), "id_str"]
    )
    return top_posts.select(
        "post_date", "lang", "position", "id_str", "user_name", "text", "engagement"
    )


def find_viral_posts(raw_tweets: DataFrame) -> DataFrame:
    """Return posts whose engagement far exceeds the trailing average of their author's preceding posts."""
    with_engagement = raw_tweets.withColumn("engagement", engagement()).dropna(
        subset=["user_id", "engagement"]
    )
    posts = materialize(
        filter_valid_post_time(with_engagement, "created_at").select(
            "id_str", "user_id", "posted_at", "engagement"
        )
    )
    indexed = apply_chunked_window(
        posts, ["user_id"], ["posted_at", "id_str"], place=rows_before()
    )
    post_engagement = col("engagement")
    baseline_posts = least("place", lit(BASELINE_POSTS))
    is_viral = (
        (baseline_posts >= MIN_BASELINE_POSTS)
        & (post_engagement >= VIRAL_MIN_ENGAGEMENT)
        & (post_engagement * baseline_posts >= VIRAL_FACTOR * col("baseline"))
    )
    return (
        add_trailing_sum(
            indexed, ["user_id"], "place", BASELINE_POSTS, "baseline", post_engagement
        )
        .filter(is_viral)
        .select(
            *posts.columns,
            baseline_posts.cast("int").alias("baseline_posts"),
            (col("baseline") / baseline_posts).alias("baseline_avg"),
        )
    )


def compute_hourly_uplift(analytics_data: DataFrame) -> DataFrame:
    """Compute engagement uplift over each author's baseline, by language, weekday and hour.

    ``uplift`` is a geometric mean, where 1 means no change from the baseline. Normalizing per author avoids a
    bias towards the hours in which large accounts tend to post.
    """
    slot_cols = ("language", "weekday", "hour_of_day")
    author_slots = materialize(
        filter_authored_posts(analytics_data.filter(col("engagement") >= 0))
        .withColumns(
            {
                "weekday": iso_weekday("posted_at"),
                "hour_of_day": hour_of_day("posted_at"),
            }
        )
        .groupBy("user_id", *slot_cols)
        .agg(
            count("*").alias("rows"),
            F.sum("engagement").alias("engagement"),
            F.sum(log1p("engagement")).alias("score"),
        )
    )
    author_baselines = author_slots.groupBy("user_id").agg(
        (F.sum("score") / F.sum("rows")).alias("usual")
    )
    log_residual = col("score") - col("rows") * col("usual")
    return (
        skew_join(author_slots, author_baselines, ["user_id"])
        .groupBy(*slot_cols)
        .agg(
            F.sum("rows").alias("tweet_count"),
            (F.sum("engagement") / F.sum("rows")).alias("avg_engagement"),
            exp(F.sum(log_residual) / F.sum("rows")).alias("uplift"),
        )
    )


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly time series of posts, authors and engagement, with inactive hours zero-filled."""
    return build_hourly_series(load(spark, data_dir, "raw_tweets"))


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard cube by day, language and location, including all subtotals."""
    return build_dashboard_cube(load(spark, data_dir, "analytics_data"))


def engagement_by_follower_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement percentiles by audience size, as a benchmark that is robust to outliers."""
    return compute_percentiles_by_follower_band(load(spark, data_dir, "analytics_data"))


def daily_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five posts by engagement for each day and language."""
    return get_top_posts(load(spark, data_dir, "raw_tweets"))


def viral_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts with at least ten times their author's recent average engagement."""
    return find_viral_posts(load(spark, data_dir, "raw_tweets"))


def best_posting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement uplift by language, weekday and hour to show when posts perform best."""
    return compute_hourly_uplift(load(spark, data_dir, "analytics_data"))
