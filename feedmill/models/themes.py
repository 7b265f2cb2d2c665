"""Topic discovery for posts.

Individual posts are too short to cluster, and their most frequent words indicate language rather than topic.
Posts are therefore pooled by hashtag (Mehrotra et al., 2013), and each tag is described by the words that occur
with it far more often than expected by chance. Tags that share such words form a theme, whose keywords are the
words significantly overrepresented across all of its posts. Every post, tagged or not, is then assigned to the
theme with the most matching keywords.

There is no frequency cutoff for tags or words. Only the significance tests prune them, so the model grows with
the data and is joined like any other table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    greatest,
    least,
    ln,
    mode,
    sort_array,
    sqrt,
    struct,
)

from feedmill.functions.text import extract_words, normalize_tag
from feedmill.functions.times import utc_date
from feedmill.operators.columns import with_post_time
from feedmill.operators.graphs import connected_components
from feedmill.operators.joins import skew_join
from feedmill.operators.ranking import last_per_key, top_k_per_group
from feedmill.runtime import materialize, materialize_with_metric
from feedmill.sources.files import load

# A word is significant for a tag if its excess count passes both a z-score threshold and a lift threshold.
# The z-score alone is not enough: given enough posts, even a tiny excess of a common word would pass it.
MIN_SIGNIFICANCE = 2.0
MIN_LIFT = 2.0

VOTING_ITERATIONS = 2

# Family-wise error rate: the probability that any word is wrongly selected as a theme keyword.
FALSE_POSITIVE_RATE = 0.05

# Number of words and hashtags reported per theme.
NUM_TOP_TERMS = 8


@dataclass(frozen=True)
class TagWordStats:
    """Post ``count`` per ``tag`` and ``word``, total ``posts`` per tag, and each word's ``share`` of all posts."""

    counts: DataFrame
    tags: DataFrame
    words: DataFrame
    possible_pairs: int

    @classmethod
    def of(cls, posts: DataFrame) -> TagWordStats:
        tags, total_posts = materialize_with_metric(
            posts.groupBy("tag").agg(count("*").alias("posts")), F.sum("posts")
        )
        pairs = posts.select("tag", explode_outer("words").alias("word")).dropna(
            subset="word"
        )
        counts = materialize(pairs.groupBy("tag", "word").count())
        words = materialize(
            counts.groupBy("word").agg(
                (F.sum("count") / (total_posts or 1)).alias("share")
            )
        )
        return cls(counts, tags, words, tags.count() * words.count())

    def lifted(
        self, counts: DataFrame, pool_sizes: DataFrame, pool_key: str
    ) -> DataFrame:
        """Filter to counts with a lift of at least ``MIN_LIFT``, adding the ``expected`` and ``excess`` counts."""
        joined = skew_join(
            skew_join(counts, pool_sizes, [pool_key]), self.words, ["word"]
        )
        expected = col("posts") * col("share")
        high_lift = joined.filter(col("count") >= MIN_LIFT * expected)
        return high_lift.withColumns(
            {"expected": expected, "excess": col("count") - expected}
        )


def group_tags(stats: TagWordStats) -> DataFrame:
    """Return each ``tag`` that has significant words, with its ``posts`` and a ``theme`` named after a member tag.

    Every tag starts as its own theme. Words then take the top-voted theme among their tags, and tags the
    top-voted theme among their words, in alternation. The number of themes need not be known in advance.
    """
    candidates = stats.lifted(
        stats.counts.filter(col("count") > MIN_SIGNIFICANCE), stats.tags, "tag"
    )
    is_significant = col("excess") >= MIN_SIGNIFICANCE * sqrt(col("expected") + 1)
    edges = materialize(
        candidates.filter(is_significant).select("tag", "word", "excess")
    )

    themes = stats.tags.select("tag", col("tag").alias("theme"))
    for source_col, target_col in [
        ("tag", "word"),
        ("word", "tag"),
    ] * VOTING_ITERATIONS:
        votes = (
            skew_join(edges, themes, [source_col])
            .groupBy(target_col, "theme")
            .agg(F.sum("excess").alias("votes"))
        )
        themes = last_per_key(votes, [target_col], [F.round("votes", 6), "theme"]).drop(
            "votes"
        )
    return materialize(themes.join(stats.tags, "tag"))


def find_theme_keywords(stats: TagWordStats, tag_themes: DataFrame) -> DataFrame:
    """Return one row per ``theme`` and overrepresented ``word``, with the word's ``excess`` post count.

    Uses a Poisson likelihood-ratio test with a Bonferroni correction over all tag-word pairs, so tags that were
    grouped by chance get no keywords and form no theme. Groups with a single tag and a single keyword are also
    dropped, since the keyword is just an alias for the tag.
    """
    theme_sizes = tag_themes.groupBy("theme").agg(
        F.sum("posts").alias("posts"), count("*").alias("tags")
    )
    counts = (
        skew_join(stats.counts, tag_themes, ["tag"])
        .groupBy("theme", "word")
        .agg(F.sum("count").alias("count"))
    )
    log_likelihood_ratio = col("count") * ln(col("count") / col("expected")) - col(
        "excess"
    )
    is_significant = log_likelihood_ratio >= math.log1p(
        stats.possible_pairs / FALSE_POSITIVE_RATE
    )
    keywords = materialize(
        stats.lifted(counts, theme_sizes, "theme")
        .filter(is_significant)
        .select("theme", "word", "excess", "tags")
    )
    valid_themes = (
        keywords.groupBy("theme", "tags").count().filter(greatest("tags", "count") > 1)
    )
    return skew_join(keywords.drop("tags"), valid_themes, ["theme"], "left_semi")


def _build_lexicon(keywords: DataFrame) -> DataFrame:
    """Map each keyword to the theme where its excess count is highest."""
    return last_per_key(keywords, ["word"], ["excess", "theme"])


def find_themes(stats: TagWordStats) -> tuple[DataFrame, DataFrame]:
    """Return the tags and keywords of all themes.

    Voting can split a theme with many similar tags into several clusters, one per keyword. Clusters that contain
    each other's top keyword are therefore merged.
    """
    tags = group_tags(stats)
    keywords = find_theme_keywords(stats, tags)
    top_keywords = last_per_key(
        _build_lexicon(keywords), ["theme"], ["excess", "word"]
    ).select("word", col("theme").alias("led"))
    pairs = skew_join(keywords, top_keywords, ["word"]).groupBy(
        least("theme", "led").alias("source"), greatest("theme", "led").alias("target")
    )
    merge_edges, edge_count = materialize_with_metric(
        pairs.count().filter(col("count") == 2).drop("count"), count("*")
    )
    if not edge_count:
        return tags, keywords
    joined = tags.join(
        connected_components(merge_edges).withColumnRenamed("node", "theme"),
        "theme",
        "left",
    )
    tags = materialize(
        joined.select("tag", "posts", coalesce("component", "theme").alias("theme"))
    )
    return tags, find_theme_keywords(stats, tags)


def summarize_daily_themes(raw_tweets: DataFrame) -> DataFrame:
    """Return one row per theme and UTC day, with its top words and hashtags, post count and daily share.

    Posts that match no theme count only towards the daily total. Posts with an unparseable time have a null date.
    """
    posts = raw_tweets.withColumns(
        {
            "tag": normalize_tag(col("hashtags")),
            "words": array_distinct(extract_words(col("text"))),
        }
    )
    tags, keywords = find_themes(TagWordStats.of(posts))

    def get_top_terms(
        df: DataFrame, term_col: str, weight_col: str, output_col: str
    ) -> DataFrame:
        top_terms = top_k_per_group(
            df, ["theme"], NUM_TOP_TERMS, [desc(weight_col), term_col]
        )
        ranked = sort_array(collect_list(struct("position", term_col)))
        return top_terms.groupBy("theme").agg(
            array_join(ranked[term_col], " ").alias(output_col)
        )

    dated_posts = with_post_time(posts, "created_at").withColumn(
        "post_date", utc_date("posted_at")
    )
    post_words = dated_posts.select(
        "id_str", "post_date", explode_outer("words").alias("word")
    )
    daily = materialize(
        skew_join(post_words, materialize(_build_lexicon(keywords)), ["word"], "left")
        .groupBy("id_str", "post_date")
        .agg(mode("theme", deterministic=True).alias("theme"))
        .groupBy("theme", "post_date")
        .agg(count("*").alias("post_count"))
    )
    # Wrap the date in a struct to make the join key null-safe.
    daily = daily.withColumn("day", struct("post_date"))
    return (
        skew_join(
            daily,
            daily.groupBy("day").agg(F.sum("post_count").alias("day_posts")),
            ["day"],
        )
        .withColumn("share", col("post_count") / col("day_posts"))
        .join(get_top_terms(keywords, "word", "excess", "leading_words"), "theme")
        .join(get_top_terms(tags, "tag", "posts", "leading_hashtags"), "theme")
        .select(
            "theme",
            "leading_words",
            "leading_hashtags",
            "post_date",
            "post_count",
            "share",
        )
    )


def conversation_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the themes in the raw table and return each theme's top words, top hashtags and daily share."""
    return summarize_daily_themes(load(spark, data_dir, "raw_tweets"))
