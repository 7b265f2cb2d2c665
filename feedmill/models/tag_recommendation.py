"""Recommend hashtags that an author has not used yet, with cluster-based collaborative filtering.

Authors are clustered by tag usage, and each cluster ranks tags by how many of its members use them. Each
author is recommended the top-ranked tags they have not used. No step compares all pairs of authors or scores
all tags for all authors, so the cost scales with the number of author-tag interactions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    isnull,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from feedmill.functions.times import floor_div
from feedmill.models.evaluation import (
    DEFAULT_CUTOFF,
    report,
    split_by_time,
    get_tagged_posts,
)
from feedmill.operators.columns import union_by_name
from feedmill.operators.joins import skew_join
from feedmill.operators.ranking import top_k_per_group
from feedmill.operators.windows import rows_before, apply_chunked_window
from feedmill.runtime import materialize, materialize_with_metric, new_work_dir
from feedmill.sources import files

NUM_RECOMMENDATIONS = 5
NUM_CLUSTERS = 24
NUM_TAG_FEATURES = 1 << 12
RANKS_PER_PAGE = 8

# Every author also belongs to a global cluster, whose counts have this weight relative to their own cluster's.
GLOBAL_CLUSTER_ID = -1
GLOBAL_WEIGHT = 0.01


def cluster_authors(interactions: DataFrame) -> DataFrame:
    """Return each ``user_id`` with its cluster id (``taste``) and distinct tag count (``tags_used``).

    Tags are first hashed into a fixed number of buckets, which bounds the row size for even the most active author.
    """
    buckets = interactions.groupBy(
        "user_id", pmod(xxhash64("tag"), lit(NUM_TAG_FEATURES)).alias("slot")
    ).agg(F.sum("posts").alias("posts"), count("*").alias("tags"))
    log_scaled_terms = array_repeat("slot", ceil(log2(col("posts") + 1)).cast("int"))
    bags = buckets.groupBy("user_id").agg(
        flatten(collect_list(log_scaled_terms)).alias("bag"),
        F.sum("tags").alias("tags_used"),
    )
    profiles = HashingTF(
        inputCol="bag", outputCol="features", numFeatures=NUM_TAG_FEATURES
    ).transform(materialize(bags))
    model = KMeans(
        k=NUM_CLUSTERS,
        distanceMeasure="cosine",
        maxIter=8,
        seed=0,
        predictionCol="taste",
    ).fit(profiles)
    return model.transform(profiles).select("user_id", "taste", "tags_used")


def rank_tags_by_cluster(interactions: DataFrame, authors: DataFrame) -> DataFrame:
    """Return the tags used in each cluster, including the global one, with their ``score`` and zero-based ``rank``."""
    cluster_counts = (
        skew_join(interactions, authors, ["user_id"]).groupBy("taste", "tag").count()
    )
    global_scores = interactions.groupBy("tag").agg(
        (count("*") * GLOBAL_WEIGHT).alias("score")
    )
    scores = union_by_name(
        [
            cluster_counts.join(global_scores, "tag").select(
                "taste", "tag", (col("count") + col("score")).alias("score")
            ),
            global_scores.withColumn("taste", lit(GLOBAL_CLUSTER_ID)),
        ]
    )
    return apply_chunked_window(
        materialize(scores), ["taste"], [-col("score"), "tag"], rank=rows_before()
    )


def recommend_unused_tags(
    authors: DataFrame, rankings: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Return each author's top unused tags, drawn from their cluster's ranking and the global ranking.

    For an author who has used ``n`` tags, the top five unused tags, if any, are within the first ``n + 5`` of a
    ranking. Joining only the pages that cover those ranks therefore does not change the result.
    """
    last_page = floor_div(col("tags_used") + NUM_RECOMMENDATIONS - 1, RANKS_PER_PAGE)
    author_pages = authors.withColumn(
        "taste", explode(array_distinct(array("taste", lit(GLOBAL_CLUSTER_ID))))
    ).select("user_id", "taste", explode(sequence(lit(0), last_page)).alias("page"))
    pages = rankings.withColumn("page", floor_div(col("rank"), RANKS_PER_PAGE))
    candidates = (
        skew_join(author_pages, pages, ["taste", "page"])
        .groupBy("user_id", "tag")
        .agg(F.max("score").alias("score"))
    )
    unused = candidates.join(interactions, ["user_id", "tag"], "left_anti")
    return top_k_per_group(
        unused, ["user_id"], NUM_RECOMMENDATIONS, [desc("score"), "tag"]
    )


def train_and_test(
    raw_tweets: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Build recommendations from the posts before the cutoff, write them to ``output_dir``, and return them.

    An author counts as a hit if they use a recommended tag in the test period. Hits are reported against a
    popularity baseline that recommends each author the most popular tags they have not used.
    """
    train_df, test_df = split_by_time(
        get_tagged_posts(raw_tweets.dropna(subset="user_id")), cutoff
    )
    interactions, n_interactions = materialize_with_metric(
        train_df.groupBy("user_id", "tag").agg(count("*").alias("posts")), count("*")
    )
    if n_interactions:
        authors = materialize(cluster_authors(interactions))
    else:
        authors = interactions.select(
            "user_id", lit(GLOBAL_CLUSTER_ID).alias("taste"), lit(0).alias("tags_used")
        )
    rankings = materialize(rank_tags_by_cluster(interactions, authors))

    top_tags = recommend_unused_tags(authors, rankings, interactions).select(
        "user_id", "position", col("tag").alias("hashtag"), "score"
    )
    recommendations = files.write(top_tags, f"{output_dir}/recommendations")
    baseline = recommend_unused_tags(
        authors.withColumn("taste", lit(GLOBAL_CLUSTER_ID)), rankings, interactions
    )

    combined = union_by_name(
        [
            recommendations.withColumnRenamed("hashtag", "tag"),
            baseline.withColumn("popular", lit(True)),
        ]
    )
    matched = combined.join(
        test_df.select("user_id", "tag").distinct(), ["user_id", "tag"], "left_semi"
    )
    hits = (
        matched.select("user_id", "popular")
        .distinct()
        .agg(count_if(isnull("popular")), count("popular"))
    )
    report(
        raw_tweets.sparkSession,
        output_dir,
        "authors hit",
        authors.count(),
        *hits.first(),
    )
    return recommendations


def hashtag_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the top five unused hashtags, ranked by score, for each author who used any before the cutoff."""
    return train_and_test(
        files.load(spark, data_dir, "raw_tweets"),
        cutoff,
        new_work_dir(spark, "recommendations"),
    )
