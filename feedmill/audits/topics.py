"""Health checks for the three topics: delivery, offset gaps, throughput and lag, and JSON schema drift."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    unix_seconds,
    when,
    zeroifnull,
)

from feedmill.functions import json_text
from feedmill.functions.times import SECONDS_PER_HOUR, epoch_hour, hour_start
from feedmill.operators.columns import union_by_name, with_post_time
from feedmill.operators.quantiles import add_cumulative_counts, percentile
from feedmill.operators.records import decode, extract_post_id_from_key
from feedmill.operators.windows import previous_row, apply_chunked_window
from feedmill.schemas import ANALYTICS, PROCESSED, RAW, TOPICS, Topic
from feedmill.sources.topics import FolderTopics, Topics

LATE_AFTER_SECONDS = 3600


def _union_topics(
    topics: Topics, transform: Callable[[DataFrame, Topic], DataFrame]
) -> DataFrame:
    return union_by_name(
        transform(topics.read(topic), topic).withColumn("topic", lit(topic.name))
        for topic in TOPICS
    )


def find_missing_or_duplicate_posts(topics: Topics) -> DataFrame:
    """Return posts that are missing from or duplicated in any topic, matched by the id in the message key."""
    messages = _union_topics(
        topics,
        lambda df, topic: df.select(
            extract_post_id_from_key(topic).alias("tweet_id"), "arrived_at"
        ),
    )
    count_cols = {
        "raw_messages": RAW,
        "processed_messages": PROCESSED,
        "analytics_messages": ANALYTICS,
    }
    delivery_stats = (
        messages.filter(col("tweet_id").isNotNull())
        .groupBy("tweet_id")
        .agg(
            *[
                count_if(col("topic") == topic.name).alias(name)
                for name, topic in count_cols.items()
            ],
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    status = when(least(*count_cols) == 0, "missing").when(
        greatest(*count_cols) > 1, "repeated"
    )
    return delivery_stats.filter(status.isNotNull()).select(
        "tweet_id", *count_cols, status.alias("status"), "first_arrival", "last_arrival"
    )


def find_offset_gaps(topics: Topics) -> DataFrame:
    """Return the ranges of missing offsets between consecutive messages in each partition."""
    offsets = _union_topics(
        topics, lambda df, _: df.select("partition_no", "msg_offset", "arrived_at")
    )
    with_previous = apply_chunked_window(
        offsets,
        ["topic", "partition_no"],
        ["msg_offset"],
        lower=previous_row("msg_offset", "arrived_at"),
    )
    gap_start = col("lower.msg_offset") + 1
    gap_end = col("msg_offset") - 1
    return with_previous.filter(gap_start <= gap_end).select(
        "topic",
        "partition_no",
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        (gap_end - gap_start + 1).alias("missing_offsets"),
        col("lower.arrived_at").alias("arrived_before"),
        col("arrived_at").alias("arrived_after"),
    )


def compute_throughput_and_lag(topics: Topics) -> DataFrame:
    """Compute message counts, bytes and exact percentiles of post-to-arrival lag, per topic and hour."""

    def extract_message_metrics(messages: DataFrame, topic: Topic) -> DataFrame:
        return with_post_time(
            decode(messages, topic, [topic.time_field]), topic.time_field
        ).select(
            hour_start(epoch_hour("arrived_at")).alias("hour_start"),
            (unix_seconds("arrived_at") - unix_seconds("posted_at")).alias("lag"),
            zeroifnull(octet_length("msg_value")).alias("bytes"),
        )

    group_cols = ["topic", "hour_start"]
    histogram = (
        _union_topics(topics, extract_message_metrics)
        .groupBy(*group_cols, "lag")
        .agg(count("*").alias("count"), F.sum("bytes").alias("bytes"))
    )
    is_late = col("lag") > LATE_AFTER_SECONDS
    return (
        add_cumulative_counts(histogram, group_cols, "lag", "count")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("messages"),
            (F.sum("count") / SECONDS_PER_HOUR).alias("messages_per_second"),
            F.sum("bytes").alias("value_bytes"),
            zeroifnull(F.max("values_in_group")).alias("timed_messages"),
            zeroifnull(F.sum(when(is_late, col("count")))).alias("late_messages"),
            percentile("lag", 50).alias("median_lag"),
            percentile("lag", 95).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def detect_schema_drift(topics: Topics) -> DataFrame:
    """Report the top-level fields and JSON types observed on each topic.

    Each row has the message count, first and last arrival times, and whether the schema declares the field.
    There are few distinct JSON shapes, so messages are grouped by shape and only one sample of each is parsed.
    """

    def extract_fields(messages: DataFrame, topic: Topic) -> DataFrame:
        shapes = messages.groupBy(json_text.shape(col("msg_value")).alias("shape")).agg(
            any_value("msg_value").alias("example"),
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        observed_fields = shapes.select(
            "*", inline(json_text.infer_field_types(col("example")))
        )
        return observed_fields.withColumn("declared", col("field").isin(topic.columns))

    return (
        _union_topics(topics, extract_fields)
        .groupBy("topic", "field", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("declared").alias("declared"),
        )
    )


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that were not delivered exactly once to each of the three topics in ``data_dir``."""
    return find_missing_or_duplicate_posts(FolderTopics(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offset gaps, which may indicate message loss, for the topics in ``data_dir``."""
    return find_offset_gaps(FolderTopics(spark, data_dir))


def topic_throughput_and_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly message rate, volume and lag for the topics in ``data_dir``."""
    return compute_throughput_and_lag(FolderTopics(spark, data_dir))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed on the topics in ``data_dir`` against their declared schemas."""
    return detect_schema_drift(FolderTopics(spark, data_dir))
