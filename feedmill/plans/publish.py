"""Publish exported post files to the three topics as keyed JSON messages."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from feedmill.operators.columns import with_partition_row_number, union_by_name
from feedmill.operators.records import (
    decode,
    flatten,
    message_columns,
    post_rejection_reason,
)
from feedmill.runtime import materialize_with_metric, side_by_side, new_work_dir
from feedmill.schemas import ANALYTICS, POST_SCHEMA, PROCESSED, RAW, TOPICS
from feedmill.sources import files
from feedmill.sources.post_files import (
    broken_files,
    read_exports,
    split_files,
    parse_posts,
    flattened_post_columns,
)
from feedmill.sources.topics import FolderTopics, Topics

log = logging.getLogger(__name__)

EXPORT_ORDER = ("written_at", "file_name", "position")


@dataclass(frozen=True)
class PublishReport:
    broken_files: int
    posts_read: int
    posts_published: int


def publish(input_path: str, topics: Topics, quarantine_path: str) -> PublishReport:
    """Publish every valid post in the files at ``input_path`` to all three topics, in export order.

    Malformed files and rejected posts are appended to the table at ``quarantine_path`` with a rejection reason.
    Write failures are raised. Delivery is at-least-once: a rerun publishes everything again.
    """
    spark = topics.spark
    # Range partitioning gives each task consecutive elements, so task and row numbers follow the export order.
    elements = (
        split_files(read_exports(spark, input_path))
        .drop("body")
        .repartitionByRange(*EXPORT_ORDER)
    )
    is_post = col("position").isNotNull()
    reason = when(col("broken"), "broken_file").when(is_post, post_rejection_reason())
    validated = parse_posts(elements).select(
        *EXPORT_ORDER,
        *POST_SCHEMA.fieldNames(),
        reason.alias("reason"),
        when(reason.isNotNull(), col("element")).alias("content"),
    )
    # Sort accepted posts first within each partition so that their row numbers are contiguous.
    is_accepted = is_post & col("reason").isNull()
    validated, counts = materialize_with_metric(
        with_partition_row_number(
            validated.sortWithinPartitions(~is_accepted, *EXPORT_ORDER)
        ),
        struct(*map(count_if, [col("reason") == "broken_file", is_post, is_accepted])),
    )
    rejected = validated.filter(col("reason").isNotNull()).select(
        *EXPORT_ORDER, "reason", "content"
    )
    posts = validated.filter(is_accepted)
    topic_writes = [
        partial(
            topics.publish,
            topic,
            posts.select(*message_columns(topic), "file_name", "task", "row"),
        )
        for topic in TOPICS
    ]
    side_by_side(
        spark,
        [
            *topic_writes,
            partial(rejected.write.mode("append").parquet, quarantine_path),
        ],
    )
    report = PublishReport(*counts)
    log.info("Published %s: %s", input_path, report)
    return report


def read_published_messages(topics: FolderTopics) -> DataFrame:
    """Read the messages that :func:`publish` wrote to folder topics, with their source file and main fields."""
    fields_by_topic = {
        RAW: {"author": "user_name", "created_at": "created_at", "hashtag": "hashtags"},
        PROCESSED: {"author": "user", "created_at": "timestamp", "hashtag": "hashtags"},
        ANALYTICS: {
            "author": "username",
            "created_at": "timestamp",
            "engagement": "engagement",
            "location": "location",
        },
    }
    return union_by_name(
        decode(
            topics.read_with_origin(topic), topic, fields_by_topic[topic].values()
        ).select(
            "file_name",
            lit(topic.name).alias("topic"),
            "msg_key",
            "msg_value",
            *[col(field).alias(name) for name, field in fields_by_topic[topic].items()],
        )
        for topic in TOPICS
    )


def publish_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the post files in ``data_dir`` to new folder topics and return the published messages."""
    work_dir = new_work_dir(spark, "publish")
    topics = FolderTopics(spark, work_dir)
    publish(
        files.dataset_path(data_dir, "post_files"), topics, f"{work_dir}/quarantine"
    )
    return read_published_messages(topics)


def read_posts(spark: SparkSession, input_path: str, broken_path: str) -> DataFrame:
    """Parse the files at ``input_path`` into one typed row per element. Write malformed files to ``broken_path``."""
    elements = split_files(read_exports(spark, input_path))
    files.write(broken_files(elements), broken_path)
    log.info("Broken post files, if any, are in %s", broken_path)
    return parse_posts(elements.dropna(subset="position")).select(
        "file_name", "position", *flattened_post_columns()
    )


def read_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the post files in ``data_dir`` into one typed row per element, quarantining malformed files."""
    return read_posts(
        spark,
        files.dataset_path(data_dir, "post_files"),
        new_work_dir(spark, "broken-files"),
    )


def flatten_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid collected post into a raw record with its author and first hashtag."""
    return flatten(files.load(spark, data_dir, "posts"), RAW)


def flatten_processed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid collected post into a processed record with its retweets and likes."""
    return flatten(files.load(spark, data_dir, "posts"), PROCESSED)


def flatten_analytics_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid collected post into an analytics record with its engagement and location."""
    return flatten(files.load(spark, data_dir, "posts"), ANALYTICS)


def post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three keyed messages for each valid collected post in a single scan, without publishing them."""
    messages = [
        struct(lit(topic.name).alias("topic"), *message_columns(topic))
        for topic in TOPICS
    ]
    posts = files.load(spark, data_dir, "posts")
    return posts.filter(post_rejection_reason().isNull()).select(
        inline(array(*messages))
    )
