"""Sketch-based approximate aggregations. Each runs in a single pass and shuffles only bounded-size summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    transform,
    zeroifnull,
)

from feedmill.analytics.authors import filter_authored_posts
from feedmill.functions.sketches import (
    hll_sketch,
    estimate_intersection_size,
    theta_sketch,
    estimate_union_size,
)
from feedmill.functions.text import normalize_tag_list, normalize_tag
from feedmill.operators.columns import union_by_name
from feedmill.sources.files import load
from feedmill.sources.warehouse import FolderWarehouse

AUTHOR_GROUPING_SETS = {
    "day_language": ("post_date", "language"),
    "day": ("post_date",),
    "language": ("language",),
    "all": (),
}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With this many counters, the error of an estimated count is below 0.0003 of all tag occurrences.
TAG_COUNTERS = 10_000
TAG_SHARE_MARGIN = 0.0005


def author_sketches(analytics_data: DataFrame) -> DataFrame:
    """Return the row count and an HLL sketch of authors for each day and language."""
    return (
        filter_authored_posts(analytics_data)
        .groupBy("post_date", "language")
        .agg(count("*").alias("tweet_count"), hll_sketch("user_id").alias("authors"))
    )


def unique_authors(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`author_sketches` into exact row counts and approximate distinct authors per grouping set."""
    rollups = union_by_name(
        sketches.groupBy(*keys).agg(
            lit(level).alias("level"),
            zeroifnull(F.sum("tweet_count")).alias("tweet_count"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("unique_users"),
        )
        for level, keys in AUTHOR_GROUPING_SETS.items()
    )
    return rollups.select(
        "level", "post_date", "language", "tweet_count", "unique_users"
    )


def estimate_engagement_quantiles(analytics_data: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 engagement per language and overall, with the exact count, minimum and maximum."""
    quantiles = percentile_approx(
        "engagement", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    stats = (
        analytics_data.dropna(subset="engagement")
        .rollup("language")
        .agg(
            (grouping("language") == 1).alias("is_total"),
            count("*").alias("tweet_count"),
            F.min("engagement").alias("min_engagement"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("engagement").alias("max_engagement"),
        )
    )
    return stats.select(
        "is_total", *[name for name in stats.columns if name != "is_total"]
    )


def find_frequent_tags(posts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the heavy hitters: all tags accounting for at least ``min_share`` of tag occurrences.

    False positives are possible, but only for tags less than 0.001 below ``min_share``.
    """
    threshold = min_share - TAG_SHARE_MARGIN
    occurrences = posts.select(
        explode(normalize_tag_list(col("hashtags"))).alias("hashtag")
    )
    top_tags = call_function(
        "approx_top_k", col("hashtag"), lit(int(2 / threshold)), lit(TAG_COUNTERS)
    )
    summary = occurrences.agg(top_tags.alias("leaders"), count("*").alias("total_uses"))
    tag_counts = summary.select(
        inline("leaders").alias("hashtag", "estimated_uses"), "total_uses"
    )
    return tag_counts.filter(col("estimated_uses") >= threshold * col("total_uses"))


def estimate_audience_overlap(raw_tweets: DataFrame, k: int = 20) -> DataFrame:
    """Estimate the union and intersection sizes of the author sets for each pair of the ``k`` most used tags."""
    author_tags = raw_tweets.select(
        "user_id", normalize_tag(col("hashtags")).alias("tag")
    ).dropna()
    top_tags = author_tags.groupBy("tag").count().orderBy(desc("count"), "tag").limit(k)
    sketches = (
        author_tags.join(broadcast(top_tags), "tag")
        .groupBy("tag")
        .agg(theta_sketch("user_id").alias("authors"))
    )
    collected_sketches = sketches.agg(
        collect_list(struct("tag", "authors")).alias("audiences")
    )

    def estimate_tag_overlaps(a: Column) -> Column:
        def estimate_pair_overlap(b: Column) -> Column:
            return struct(
                a["tag"].alias("tag_a"),
                b["tag"].alias("tag_b"),
                estimate_union_size(a["authors"], b["authors"]).alias("either_authors"),
                estimate_intersection_size(a["authors"], b["authors"]).alias(
                    "shared_authors"
                ),
            )

        return transform(
            F.filter("audiences", lambda b: b["tag"] > a["tag"]), estimate_pair_overlap
        )

    pairs = collected_sketches.select(
        inline(flatten(transform("audiences", estimate_tag_overlaps)))
    )
    return pairs.withColumn("shared_authors", least("shared_authors", "either_authors"))


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one author sketch per day and language, then estimate all rollups from the stored sketches."""
    sketches = author_sketches(load(spark, data_dir, "analytics_data"))
    return unique_authors(
        FolderWarehouse.scratch(spark, "sketches").overwrite(
            "author_sketches", sketches
        )
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate engagement quantiles per language and overall."""
    return estimate_engagement_quantiles(load(spark, data_dir, "analytics_data"))


def approx_frequent_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags with at least 0.5% of all occurrences, using memory independent of tag cardinality."""
    return find_frequent_tags(load(spark, data_dir, "posts"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared authors for each pair of the top 20 tags."""
    return estimate_audience_overlap(load(spark, data_dir, "raw_tweets"))
