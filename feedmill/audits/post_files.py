"""Dry-run audit that reports the result of publishing each exported file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from feedmill.operators.records import post_rejection_reason
from feedmill.sources.files import load
from feedmill.sources.post_files import split_files, parse_posts


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's status, size, and counts of rejected, publishable and duplicate posts.

    Every publishable post after the first with the same id is a duplicate, so a file's duplicate count is its
    publishable count minus the ids first seen in it. Grouping sets aggregate by file and by id in a single pass,
    and each id is then attributed to the earliest file containing it.
    """
    posts = parse_posts(split_files(files)).withColumn(
        "post_id", when(post_rejection_reason().isNull(), col("id_str"))
    )
    file_metadata = struct("written_at", "file_name", "broken", "size_bytes")
    grouped = (
        posts.withColumn("file", file_metadata)
        .groupingSets([["file_name"], ["post_id"]], "file_name", "post_id")
        .agg(
            F.min("file").alias("file"),
            count("position").alias("posts"),
            count("post_id").alias("good"),
        )
    )
    is_file_level = col("file_name").isNotNull()
    file_totals = grouped.groupBy("file").agg(
        F.sum(when(is_file_level, col("posts"))).alias("posts"),
        F.sum(when(is_file_level, col("good"))).alias("good"),
        count("post_id").alias("introduced"),
    )
    return file_totals.select(
        "file.file_name",
        when(col("file.broken"), "broken").otherwise("ok").alias("status"),
        "file.size_bytes",
        col("posts").alias("total_posts"),
        (col("posts") - col("good")).alias("rejected_posts"),
        col("good").alias("publishable_posts"),
        (col("good") - col("introduced")).alias("repeated_posts"),
    )


def post_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each post file in ``data_dir`` is readable and what publishing it would add."""
    return audit_files(load(spark, data_dir, "post_files"))
