"""Cluster authors into segments by activity, follower count and engagement."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expm1, lit, log1p, stddev_pop

from feedmill.runtime import new_work_dir
from feedmill.sources import files

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("tweet_count", "avg_followers", "avg_engagement")


def segment_authors(
    analytics_data: DataFrame, output_dir: str, n_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each author's features and ``segment``, and write sizes and centroids to ``segments`` in ``output_dir``.

    The features span many orders of magnitude, so they are log-transformed and standardized before k-means.
    Each centroid is stored both in standardized form and on the original scale, in the ``typical_*`` columns.
    """
    author_stats = (
        analytics_data.filter(
            col("user_id").isNotNull()
            & (col("followers") >= 0)
            & (col("engagement") >= 0)
        )
        .groupBy("user_id")
        .agg(F.count("*"), avg("followers"), avg("engagement"))
        .toDF("user_id", *FEATURE_COLUMNS)
    )
    moments = [
        agg_fn(log1p(name)) for name in FEATURE_COLUMNS for agg_fn in (avg, stddev_pop)
    ]
    authors, (count, *moments) = files.write_with_metrics(
        author_stats, f"{output_dir}/authors", F.count("*"), *moments
    )
    if not count:
        return authors.withColumn("segment", lit(0))

    scaled_features = {
        name: (log1p(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(FEATURE_COLUMNS, moments[::2], moments[1::2])
    }
    features_df = authors.withColumn(
        "features", array_to_vector(array(*scaled_features.values()))
    )
    segmented = (
        KMeans(k=n_segments, tol=0.01, seed=0, predictionCol="segment")
        .fit(features_df)
        .transform(features_df)
    )
    centroids = segmented.groupBy("segment").agg(
        F.count("*").alias("authors"),
        array(*map(avg, scaled_features.values())).alias("centre"),
        *[expm1(avg(log1p(name))).alias(f"typical_{name}") for name in FEATURE_COLUMNS],
    )
    files.write(centroids, f"{output_dir}/segments")
    return segmented.drop("features")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's post count, mean followers, mean engagement and segment (one of five)."""
    return segment_authors(
        files.load(spark, data_dir, "analytics_data"), new_work_dir(spark, "segments")
    )
