"""Flatten nested posts into records, serialize them as keyed messages, and decode messages back into records."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    octet_length,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from feedmill.functions import json_text
from feedmill.functions.text import extract_after_prefix, first_tag, location_or_unknown
from feedmill.operators.columns import with_pushdown_barrier
from feedmill.schemas import Table, Topic


def engagement() -> Column:
    """Return retweets plus likes for a post or raw record as a bigint, or null if either count is null."""
    return col("retweet_count").cast("bigint") + col("favorite_count")


def engagement_or_zero() -> Column:
    """Like :func:`engagement`, but treat null counts as 0."""
    return zeroifnull("retweet_count").cast("bigint") + zeroifnull("favorite_count")


def post_rejection_reason() -> Column:
    """Return the reason a nested post cannot be published, or null if it is valid."""
    return (
        when(col("id_str").isNull(), "no_id")
        .when(col("user").isNull(), "no_user")
        .when(engagement().isNull(), "no_count")
        .when(engagement().try_cast("int").isNull(), "count_overflow")
    )


def record_columns(topic: Topic) -> list[Column]:
    """Return the columns that map a valid post to the topic's record schema."""
    derived = {
        "tweet_id": col("id_str"),
        "timestamp": col("created_at"),
        "hashtags": first_tag(col("hashtags")),
        "user_id": col("user.id_str"),
        "user_name": col("user.screen_name"),
        "user": col("user.screen_name"),
        "username": col("user.screen_name"),
        "followers": col("user.followers_count"),
        "location": location_or_unknown(col("user.location")),
        "retweets": col("retweet_count"),
        "likes": col("favorite_count"),
        "engagement": engagement().try_cast("int"),
        "language": col("lang"),
    }
    return [derived.get(name, col(name)).alias(name) for name in topic.columns]


def flatten(posts: DataFrame, topic: Topic) -> DataFrame:
    """Flatten each valid post into a record with the topic's schema."""
    return posts.filter(post_rejection_reason().isNull()).select(record_columns(topic))


def message_columns(topic: Topic) -> list[Column]:
    """Return the ``msg_key`` and ``msg_value`` columns for publishing a valid post to the topic."""
    return [
        concat(lit(topic.key_prefix), col("id_str")).alias("msg_key"),
        json_text.to_json_object(*record_columns(topic)).alias("msg_value"),
    ]


def extract_post_id_from_key(topic: Topic) -> Column:
    """Return the post ID from the message key, or null if the key has an unexpected format."""
    return extract_after_prefix(col("msg_key"), topic.key_prefix)


def decode(
    messages: DataFrame, topic: Topic, field_names: Collection[str] | None = None
) -> DataFrame:
    """Add the parsed record fields and a ``well_formed`` flag. Fields are null if the message is not a JSON object.

    If ``field_names`` is given, the parser skips all other fields, which is faster.
    """
    schema = StructType(
        [
            field
            for field in topic.schema
            if field_names is None or field.name in field_names
        ]
    )
    payload = col("msg_value")
    parsed = col("parsed")
    record = when(
        json_text.is_object(payload, parsed), json_text.fields(payload, parsed, schema)
    )
    decoded = with_pushdown_barrier(
        with_pushdown_barrier(
            messages, "parsed", json_text.parse_object(payload, schema)
        ),
        "record",
        record,
    )
    return decoded.select(
        *messages.columns, col("record").isNotNull().alias("well_formed"), "record.*"
    )


def exceeds_length_limits(table: Table) -> Column:
    """Return whether any string field of a record exceeds the table's length limits."""
    violations = [
        length(field.name) > field.max_chars
        for field in table.fields
        if field.max_chars
    ]
    violations += [
        octet_length(field.name) > field.max_bytes
        for field in table.fields
        if field.max_bytes
    ]
    return coalesce(reduce(or_, violations), lit(False))


def message_rejection_reason(table: Table) -> Column:
    """Return the reason a decoded message cannot be stored in the table, or null if it is valid."""
    is_missing_key = lit(False) if table.generated_key else col(table.key).isNull()
    return (
        when(~col("well_formed"), "malformed")
        .when(is_missing_key, "no_id")
        .when(exceeds_length_limits(table), "too_long")
    )
