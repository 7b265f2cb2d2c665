"""Data quality checks for messages that cannot be stored or that decode only partially."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from feedmill.functions import json_text
from feedmill.functions.text import concat_matching_names
from feedmill.operators.columns import with_pushdown_barrier
from feedmill.operators.records import decode, message_rejection_reason
from feedmill.schemas import MESSAGE_ID_COLUMNS, Field, Topic, build_schema
from feedmill.streaming.landing import LandingJob

QUARANTINE_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, arrived_at timestamp, "
    "msg_key string, msg_value string, reason string"
)


def validate_messages(messages: DataFrame, topic: Topic, table: Table) -> DataFrame:
    """Decode messages and add the table's rejection ``reason``. Only rejected rows keep their raw key and value."""
    validated = with_pushdown_barrier(
        decode(messages, topic), "reason", message_rejection_reason(table)
    )
    is_rejected = col("reason").isNotNull()
    return validated.withColumns(
        {name: when(is_rejected, col(name)) for name in ("msg_key", "msg_value")}
    )


def build_quarantine_rows(validated: DataFrame, topic: Topic) -> DataFrame:
    """Return messages that have a rejection ``reason``, with the columns needed to correct and redrive them."""
    return validated.filter(col("reason").isNotNull()).select(
        lit(topic.name).alias("topic"),
        *MESSAGE_ID_COLUMNS,
        "arrived_at",
        "msg_key",
        "msg_value",
        "reason",
    )


def rejected_messages(messages: DataFrame, topic: Topic) -> DataFrame:
    """Return messages that fail validation for the topic's table: ``malformed``, ``no_id`` or ``too_long``."""
    return build_quarantine_rows(validate_messages(messages, topic, topic.table), topic)


def incomplete_records(messages: DataFrame, topic: Topic) -> DataFrame:
    """Return well-formed messages with null fields, classifying each such field as absent or mistyped."""
    has_null = reduce(or_, map(isnull, topic.columns))
    incomplete = decode(messages, topic).filter(col("well_formed") & has_null)
    # When parsed as a string, a field is null only if it is missing or JSON null.
    string_fields = json_text.parse_object(
        col("msg_value"), build_schema(tuple(map(Field, topic.columns)))
    )
    is_absent = {name: col("as_text")[name].isNull() for name in topic.columns}
    return with_pushdown_barrier(incomplete, "as_text", string_fields).select(
        lit(topic.name).alias("topic"),
        *MESSAGE_ID_COLUMNS,
        concat_matching_names(is_absent).alias("absent_fields"),
        concat_matching_names(
            {name: isnull(name) & ~is_absent[name] for name in topic.columns}
        ).alias("mistyped_fields"),
    )


def stream_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table for all three topics, with each message's rejection reason and raw payload."""
    return LandingJob.over(spark, data_dir, rejected_messages).catch_up().result()


def stream_incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partially decoded messages from all three topics, with the names of their null fields."""
    return LandingJob.over(spark, data_dir, incomplete_records).catch_up().result()
