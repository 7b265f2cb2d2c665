"""Analytics on the directed mention graph, whose nodes are lowercased screen names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lower,
    zeroifnull,
)

from feedmill.functions.text import extract_mentioned_names
from feedmill.operators import graphs
from feedmill.operators.columns import with_post_time
from feedmill.operators.joins import skew_join
from feedmill.runtime import materialize
from feedmill.sources.files import load


def _filter_authored_posts(raw_tweets: DataFrame) -> DataFrame:
    return raw_tweets.filter(col("user_name") != "").withColumn(
        "source", lower("user_name")
    )


def extract_mentions(raw_tweets: DataFrame) -> DataFrame:
    """Return one row per post and mentioned name, with ``source`` and ``target``. Self-mentions are excluded."""
    posts = _filter_authored_posts(raw_tweets).filter(col("text").contains("@"))
    mentions = posts.withColumn("target", explode(extract_mentioned_names(col("text"))))
    return mentions.filter(col("target") != col("source"))


def build_weighted_edges(raw_tweets: DataFrame) -> DataFrame:
    return (
        extract_mentions(raw_tweets)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def compute_edge_statistics(raw_tweets: DataFrame) -> DataFrame:
    """Compute each edge's post count, first and last timestamps, and whether the reverse edge exists."""
    edges = (
        with_post_time(extract_mentions(raw_tweets), "created_at")
        .groupBy("source", "target")
        .agg(
            count("*").alias("post_count"),
            F.min("posted_at").alias("first_at"),
            F.max("posted_at").alias("last_at"),
        )
    )
    pair_window = Window.partitionBy(
        least("source", "target"), greatest("source", "target")
    )
    return edges.withColumn("mutual", count("*").over(pair_window) == 2)


def compute_influence_scores(
    raw_tweets: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank (``score``) and in-degree (``mentioned_by``)."""
    edges = materialize(build_weighted_edges(raw_tweets))
    in_degrees = edges.groupBy(col("target").alias("node")).count()
    scores = graphs.pagerank(edges, iterations, damping).join(
        in_degrees, "node", "left"
    )
    return scores.select(
        col("node").alias("name"), "score", zeroifnull("count").alias("mentioned_by")
    )


def find_mutual_mention_groups(raw_tweets: DataFrame) -> DataFrame:
    """Return the connected component, component size and degree of each account in the mutual-mention graph."""
    is_forward_edge = col("source") < col("target")
    pairs = (
        extract_mentions(raw_tweets)
        .groupBy(
            least("source", "target").alias("low"),
            greatest("source", "target").alias("high"),
        )
        .agg((bool_or(is_forward_edge) & bool_or(~is_forward_edge)).alias("mutual"))
    )
    mutual_edges = materialize(
        pairs.filter("mutual").select("low", "high").toDF("source", "target")
    )
    components = graphs.connected_components(mutual_edges).toDF("name", "group_name")
    component_sizes = components.groupBy("group_name").agg(
        count("*").alias("group_size")
    )
    degrees = (
        graphs.symmetrize_edges(mutual_edges)
        .groupBy(col("source").alias("name"))
        .agg(count("*").alias("partners"))
    )
    return skew_join(
        components.join(degrees, "name"), component_sizes, ["group_name"]
    ).select("name", "group_name", "group_size", "partners")


def find_reachable_from_top_author(raw_tweets: DataFrame) -> DataFrame:
    """Return accounts reachable from the author with the most posts, with shortest-path hops and predecessor."""
    post_counts = (
        _filter_authored_posts(raw_tweets).groupBy(col("source").alias("node")).count()
    )
    start_node = post_counts.orderBy(desc("count"), "node").limit(1)
    edges = materialize(build_weighted_edges(raw_tweets).drop("weight"))
    return graphs.shortest_hops(edges, start_node).withColumnRenamed("node", "name")


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted edges of the mention graph built from the raw table."""
    return compute_edge_statistics(load(spark, data_dir, "raw_tweets"))


def mention_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of every account in the mention graph."""
    return compute_influence_scores(load(spark, data_dir, "raw_tweets"))


def mutual_mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts connected by mutual mentions."""
    return find_mutual_mention_groups(load(spark, data_dir, "raw_tweets"))


def mention_reach_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop count from the most active account to each account reachable through mentions."""
    return find_reachable_from_top_author(load(spark, data_dir, "raw_tweets"))
