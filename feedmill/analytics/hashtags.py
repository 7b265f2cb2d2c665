"""Hashtag analytics: usage, trends, locations and co-occurrence.

Stored records keep only a post's first tag, so most of these queries read the collected posts instead. A post
may have been collected several times, so it is identified by id, and its tags are the lowercased union of the
tags in all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    lower,
    zeroifnull,
)

from feedmill.functions.text import location_or_unknown, normalize_tag_list
from feedmill.functions.times import epoch_hour, hour_start
from feedmill.operators.columns import filter_tagged, filter_valid_post_time
from feedmill.operators.cooccurrence import count_cooccurrences
from feedmill.operators.graphs import propagate_labels
from feedmill.operators.joins import skew_join
from feedmill.operators.ranking import top_k_per_group
from feedmill.runtime import materialize
from feedmill.sources.files import load

LOOKBACK_HOURS = 24
MIN_TRENDING_POSTS = 2


def _explode_tags(posts: DataFrame) -> DataFrame:
    """Drop rows with a null id and explode the normalized tags into a ``hashtag`` column."""
    posts_with_id = posts.filter(col("id_str").isNotNull())
    return posts_with_id.withColumn(
        "hashtag", explode(normalize_tag_list(col("hashtags")))
    )


def _get_distinct_post_tags(posts: DataFrame) -> DataFrame:
    post_tags = _explode_tags(posts).select(
        col("id_str").alias("basket"), col("hashtag").alias("item")
    )
    return materialize(post_tags.distinct())


def compute_tag_statistics(posts: DataFrame) -> DataFrame:
    """Compute each tag's post count, first-tag post count, and average retweets and likes.

    Averages use the maximum counts observed for each post.
    """
    is_first = lower(get("hashtags", 0)) == col("hashtag")
    post_tags = (
        _explode_tags(posts)
        .groupBy("id_str", "hashtag")
        .agg(bool_or(is_first).alias("is_first"))
    )
    post_engagement = posts.groupBy("id_str").agg(
        F.max("retweet_count").alias("retweets"), F.max("favorite_count").alias("likes")
    )
    return (
        skew_join(post_tags, post_engagement, ["id_str"])
        .groupBy("hashtag")
        .agg(
            count("*").alias("post_count"),
            count_if("is_first").alias("first_tag_posts"),
            avg("retweets").alias("avg_retweets"),
            avg("likes").alias("avg_likes"),
        )
    )


def compute_tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Compute the Jaccard index and lift for tag pairs that co-occur in at least two posts."""
    post_tags = _get_distinct_post_tags(posts)
    tagged_post_count = post_tags.agg(count_distinct("basket")).scalar()
    pair_posts = col("shared")
    posts_a = col("baskets_a")
    posts_b = col("baskets_b")
    return count_cooccurrences(post_tags).select(
        col("item_a").alias("tag_a"),
        col("item_b").alias("tag_b"),
        pair_posts.alias("pair_posts"),
        posts_a.alias("posts_a"),
        posts_b.alias("posts_b"),
        (pair_posts / (posts_a + posts_b - pair_posts)).alias("jaccard"),
        (
            pair_posts.cast("double")
            * tagged_post_count
            / (posts_a.cast("double") * posts_b)
        ).alias("lift"),
    )


def detect_tag_communities(posts: DataFrame, iterations: int = 10) -> DataFrame:
    """Assign tags to communities by label propagation on the co-occurrence graph. Isolated tags are excluded."""
    edges = count_cooccurrences(_get_distinct_post_tags(posts)).select(
        col("item_a").alias("source"),
        col("item_b").alias("target"),
        col("shared").alias("weight"),
    )
    labels = propagate_labels(materialize(edges), iterations).toDF(
        "hashtag", "community"
    )
    community_sizes = labels.groupBy("community").agg(
        count("*").alias("community_size")
    )
    return skew_join(labels, community_sizes, ["community"]).select(
        "hashtag", "community", "community_size"
    )


def find_trending_tags(processed_tweets: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` tags per hour, ranked by volume relative to each tag's previous 24 hours.

    The score is ``post_count / (prior hourly mean + 1)``. The add-one smoothing prevents a tag with no history
    from ranking first on just two posts.
    """
    hourly = (
        filter_valid_post_time(filter_tagged(processed_tweets), "timestamp")
        .groupBy("hashtag", epoch_hour("posted_at").alias("hour"))
        .agg(count("*").alias("post_count"))
    )
    # The input has one row per tag and hour, so popular tags do not skew this window.
    lookback_window = (
        Window.partitionBy("hashtag").orderBy("hour").rangeBetween(-LOOKBACK_HOURS, -1)
    )
    scored = (
        hourly.withColumn(
            "prior_count", zeroifnull(F.sum("post_count").over(lookback_window))
        )
        .filter(col("post_count") >= MIN_TRENDING_POSTS)
        .withColumn(
            "score",
            LOOKBACK_HOURS * col("post_count") / (col("prior_count") + LOOKBACK_HOURS),
        )
    )
    top_tags = top_k_per_group(
        scored, ["hour"], k, [desc("score"), desc("post_count"), "hashtag"]
    )
    return top_tags.select(
        hour_start(col("hour")).alias("hour_start"),
        "position",
        "hashtag",
        "post_count",
        "prior_count",
        "score",
    )


def get_top_tags_by_location(posts: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most used tags per author location, with each tag's share of that location's posts."""
    with_location = posts.dropna(subset=["id_str", "user"]).withColumn(
        "location", location_or_unknown(col("user.location"))
    )
    location_totals = with_location.groupBy("location").agg(
        count_distinct("id_str").alias("all_posts")
    )
    counts = (
        _explode_tags(with_location)
        .groupBy("location", "hashtag")
        .agg(count_distinct("id_str").alias("post_count"))
    )
    top_tags = top_k_per_group(counts, ["location"], k, [desc("post_count"), "hashtag"])
    return top_tags.join(location_totals, "location").select(
        "location",
        "position",
        "hashtag",
        "post_count",
        (col("post_count") / col("all_posts")).alias("share"),
    )


def all_hashtag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for every tag in the collected posts, showing how much a first-tag-only report misses."""
    return compute_tag_statistics(load(spark, data_dir, "posts"))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring tag pairs and their lift."""
    return compute_tag_cooccurrence(load(spark, data_dir, "posts"))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return communities of co-occurring tags."""
    return detect_tag_communities(load(spark, data_dir, "posts"))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five trending tags per hour."""
    return find_trending_tags(load(spark, data_dir, "processed_tweets"))


def top_hashtags_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most used tags per location."""
    return get_top_tags_by_location(load(spark, data_dir, "posts"))
