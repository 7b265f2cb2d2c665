"""Author analytics, keyed by user id: profile history, audience, ranking and retention.

The data can be heavily skewed towards a single author, so windows partitioned by author are either chunked or
run on data reduced to one row per day or week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from feedmill.functions.times import start_of_week, utc_date
from feedmill.operators.columns import filter_valid_post_time
from feedmill.operators.ranking import last_per_key
from feedmill.operators.records import engagement_or_zero
from feedmill.operators.windows import (
    group_size,
    group_sum,
    next_row,
    previous_row,
    rows_before,
    apply_chunked_window,
    sum_preceding,
)
from feedmill.runtime import materialize, materialize_with_metric
from feedmill.sources.files import load
from feedmill.sources.warehouse import FolderWarehouse

TIME_ORDER = ("posted_at", "id")
DAYS_PER_WEEK = 7


def filter_authored_posts(analytics_data: DataFrame) -> DataFrame:
    """Keep rows with a user id and a valid timestamp, adding ``posted_at`` and ``post_date``."""
    posts = filter_valid_post_time(
        analytics_data.filter(col("user_id").isNotNull()), "timestamp"
    )
    return posts.withColumn("post_date", utc_date("posted_at"))


def build_profile_history(analytics_data: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of an author's posts sharing a screen name and location."""
    profile_cols = ("username", "location")
    posts = materialize(
        filter_authored_posts(analytics_data.dropna(subset=profile_cols)).select(
            "user_id", *TIME_ORDER, *profile_cols
        )
    )
    indexed = apply_chunked_window(
        posts,
        ["user_id"],
        TIME_ORDER,
        before=previous_row(*profile_cols),
        place=rows_before(),
        all_rows=group_size(),
    )
    version_starts = materialize(
        indexed.filter(~col("before").eqNullSafe(struct(*profile_cols))).drop("before")
    )
    versions = apply_chunked_window(
        version_starts,
        ["user_id"],
        ["place"],
        earlier=rows_before(),
        successor=next_row("posted_at", "place"),
    )
    return versions.select(
        "user_id",
        (col("earlier") + 1).cast("int").alias("version"),
        *profile_cols,
        col("posted_at").alias("valid_from"),
        col("successor.posted_at").alias("valid_to"),
        col("successor").isNull().alias("is_current"),
        (coalesce("successor.place", "all_rows") - col("place")).alias("row_count"),
    )


def compute_daily_followers(analytics_data: DataFrame) -> DataFrame:
    """Return each author's last follower count per day and the change since their previous active day."""
    posts = filter_authored_posts(analytics_data.filter(col("followers") >= 0))
    latest_per_day = last_per_key(
        posts.select("user_id", "post_date", "followers", *TIME_ORDER),
        ["user_id", "post_date"],
        TIME_ORDER,
    )
    author_window = Window.partitionBy("user_id").orderBy("post_date")
    previous_followers = lag("followers").over(author_window)
    change = col("followers").cast("bigint") - previous_followers
    return latest_per_day.select(
        "user_id",
        "post_date",
        "followers",
        lag("post_date").over(author_window).alias("previous_date"),
        change.alias("follower_change"),
        try_divide(change, previous_followers).alias("growth_rate"),
    )


def aggregate_audience_by_location(analytics_data: DataFrame) -> DataFrame:
    """Aggregate authors and followers by location, counting each author once using their latest profile."""
    posts = filter_authored_posts(analytics_data.filter(col("followers") >= 0))
    authors = last_per_key(
        posts.select("user_id", "location", "followers", *TIME_ORDER),
        ["user_id"],
        TIME_ORDER,
    )
    location_stats, overall_followers = materialize_with_metric(
        authors.groupBy("location").agg(
            count("*").alias("author_count"),
            F.sum("followers").alias("total_followers"),
            F.min(struct(-col("followers"), "user_id"))["user_id"].alias("top_user_id"),
        ),
        zeroifnull(F.sum("total_followers")),
    )
    share = try_divide("total_followers", lit(overall_followers)).alias(
        "follower_share"
    )
    return location_stats.select(
        "location", "author_count", "total_followers", share, "top_user_id"
    )


def rank_authors_by_engagement(raw_tweets: DataFrame) -> DataFrame:
    """Rank all authors by total engagement and add the cumulative total and share at each rank."""
    authors = (
        raw_tweets.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("post_count"),
            F.sum(engagement_or_zero()).alias("total_engagement"),
        )
    )
    total = col("total_engagement")
    ranked = apply_chunked_window(
        materialize(authors),
        [],
        [-total, "user_id"],
        ahead=rows_before(),
        above=sum_preceding(total),
        overall=group_sum(total),
    )
    running_total = col("above") + total
    return ranked.select(
        *authors.columns,
        (col("ahead") + 1).alias("position"),
        running_total.alias("running_engagement"),
        try_divide(running_total, "overall").alias("running_share"),
    )


def count_active_authors(analytics_data: DataFrame) -> DataFrame:
    """Compute exact daily active, rolling 7-day active and new author counts for each day with posts.

    Each active day starts an interval that lasts seven days or until the author's next active day, whichever is
    sooner. An author's intervals never overlap, so the weekly count is a plain sum and needs no distinct count.
    """
    author_window = Window.partitionBy("user_id").orderBy("post_date")
    days_until_next = datediff(lead("post_date").over(author_window), "post_date")
    intervals = (
        filter_authored_posts(analytics_data)
        .select("user_id", "post_date")
        .distinct()
        .select(
            "post_date",
            least(days_until_next, lit(DAYS_PER_WEEK)).alias("length"),
            lag("post_date").over(author_window).isNull().alias("is_new"),
        )
        .groupBy("post_date", "length")
        .agg(count("*").alias("authors"), count_if("is_new").alias("new"))
    )
    interval_days = intervals.withColumn(
        "age", explode(sequence(lit(0), col("length") - 1))
    )
    is_interval_start = col("age") == 0
    counts = interval_days.groupBy(date_add("post_date", "age").alias("post_date")).agg(
        F.sum(when(is_interval_start, col("authors"))).alias("daily_users"),
        F.sum("authors").alias("weekly_users"),
        F.sum(when(is_interval_start, col("new"))).alias("new_users"),
    )
    return counts.dropna(subset="daily_users").withColumn(
        "stickiness", col("daily_users") / col("weekly_users")
    )


def compute_cohort_retention(analytics_data: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping authors into cohorts by the week of their first post."""
    author_weeks = (
        filter_authored_posts(analytics_data)
        .select("user_id", start_of_week(col("post_date")).alias("week"))
        .distinct()
    )
    week_no = (datediff("week", "cohort_week") / DAYS_PER_WEEK).cast("int")
    cohort_activity = (
        author_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(count("*").alias("active_users"))
    )
    # The whole cohort is active in its first week, so the maximum weekly count equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_users") / cohort_size}
    )


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the history table of each author's screen names and locations."""
    versions = build_profile_history(load(spark, data_dir, "analytics_data"))
    return FolderWarehouse.scratch(spark, "profiles").overwrite(
        "user_profile_history", versions
    )


def follower_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's last follower count per day and its change."""
    return compute_daily_followers(load(spark, data_dir, "analytics_data"))


def location_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return author and follower totals per location, counting each author once rather than once per post."""
    return aggregate_audience_by_location(load(spark, data_dir, "analytics_data"))


def user_engagement_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all authors by engagement to show how concentrated it is among the top authors."""
    return rank_authors_by_engagement(load(spark, data_dir, "raw_tweets"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active, weekly active and new author counts per day."""
    return count_active_authors(load(spark, data_dir, "analytics_data"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return author retention by weekly cohort."""
    return compute_cohort_retention(load(spark, data_dir, "analytics_data"))
