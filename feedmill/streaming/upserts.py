"""Streaming upserts into tables that are initialized from the warehouse and updated from a topic.

Every value is versioned by the arrival order of the message that set it. A merge therefore needs no table lookup,
a batch's cost depends only on its size, and the result is independent of batch boundaries and batch replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, when

from feedmill.operators.columns import filter_valid_post_time
from feedmill.operators.keys import KeyStats, semi_join_stored, anti_join_stored
from feedmill.operators.ranking import sort_key
from feedmill.operators.records import decode, message_rejection_reason
from feedmill.plans.batch_report import USER_SUMMARY
from feedmill.runtime import cached
from feedmill.schemas import (
    ANALYTICS,
    ARRIVAL_ORDER,
    MESSAGE_SCHEMA,
    PROCESSED,
    PROCESSED_TWEETS,
)
from feedmill.sources.files import load
from feedmill.sources.topics import Topics
from feedmill.streaming.jobs import TopicJob
from feedmill.streaming.outputs import BatchTable, MergeTable
from feedmill.streaming.quarantine import (
    QUARANTINE_SCHEMA,
    validate_messages,
    build_quarantine_rows,
)


def _with_null_arrival_order(stored_df: DataFrame) -> DataFrame:
    """Add null arrival-order columns so that stored rows sort before any message."""
    return stored_df.withColumns(
        {name: lit(None).cast(MESSAGE_SCHEMA[name].dataType) for name in ARRIVAL_ORDER}
    )


class CountsUpsert(TopicJob):
    """Upsert the latest retweet and like counts into a copy of the processed table.

    A message with a new id is inserted. For an existing id, each non-null count overwrites the stored value,
    even if it is lower, and all other columns are left unchanged.

    The base copy is written once, sorted by key, and each batch appends to a separate ``changes`` table. Reads
    merge the changes with only the matching rows and pass all other rows through without a shuffle.
    """

    KEY = PROCESSED_TWEETS.key
    COUNTS = ("retweets", "likes")
    FIXED = ("text", "user", "hashtags", "timestamp", "first_retweets", "first_likes")

    def __init__(self, topics: Topics, folder: str, processed_tweets: DataFrame):
        super().__init__(topics, folder, PROCESSED)
        self.initial = processed_tweets.select(PROCESSED_TWEETS.columns)
        self.copy = BatchTable(
            self.spark, f"{folder}/processed_tweets", PROCESSED_TWEETS.schema
        )
        versioned_schema = self._versioned(
            _with_null_arrival_order(self.initial)
        ).schema
        self.changes = MergeTable(
            self.spark, f"{folder}/changes", versioned_schema, self._merge
        )
        self.quarantine = BatchTable(
            self.spark, f"{folder}/quarantine", QUARANTINE_SCHEMA
        )

    def prepare(self) -> None:
        self.copy.initialize(self.initial.orderBy(self.KEY))

    def records(self, messages: DataFrame) -> DataFrame:
        return validate_messages(messages, PROCESSED, PROCESSED_TWEETS)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as validated_df:
            self.quarantine.append(
                build_quarantine_rows(validated_df, PROCESSED), batch_id
            )
            self.changes.append(
                self._merge(
                    self._versioned(validated_df.filter(col("reason").isNull()))
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        """Return the table with each row's ``status`` since the initial load: inserted, updated or unchanged."""
        base_df = self.copy.read()
        changes_df = self.changes.unmerged()
        key_stats = KeyStats.of(changes_df, self.KEY)
        matched_df = self._versioned(
            _with_null_arrival_order(
                semi_join_stored(base_df, changes_df, self.KEY, key_stats)
            )
        )
        first_counts = array(*[f"first_{name}" for name in self.COUNTS])
        status = (
            when(col("inserted_by.arrived_at").isNotNull(), "inserted")
            .when(array(*self.COUNTS) == first_counts, "unchanged")
            .otherwise("updated")
        )
        merged_df = self._merge(changes_df.unionByName(matched_df)).select(
            *PROCESSED_TWEETS.columns, status.alias("status")
        )
        unmatched_df = anti_join_stored(base_df, changes_df, self.KEY, key_stats)
        return merged_df.unionByName(
            unmatched_df.withColumn("status", lit("unchanged"))
        )

    def _versioned(self, df: DataFrame) -> DataFrame:
        arrival_order = struct(*ARRIVAL_ORDER)
        return df.select(
            *PROCESSED_TWEETS.columns,
            arrival_order.alias("inserted_by"),
            *[col(name).alias(f"first_{name}") for name in self.COUNTS],
            *[
                when(col(name).isNotNull(), arrival_order).alias(f"{name}_set_by")
                for name in self.COUNTS
            ],
        )

    def _merge(self, versioned_df: DataFrame) -> DataFrame:
        merged_df = versioned_df.groupBy("tweet_id").agg(
            F.min(struct("inserted_by", *self.FIXED)).alias("first"),
            *[
                F.max(struct(f"{name}_set_by", name)).alias(f"last_{name}")
                for name in self.COUNTS
            ],
        )
        return merged_df.select(
            "tweet_id", "first.*", *[f"last_{name}.*" for name in self.COUNTS]
        )


class UserSummaryUpsert(TopicJob):
    """Incrementally update the analytics table's user summary with each valid message."""

    def __init__(self, topics: Topics, folder: str, analytics_data: DataFrame):
        super().__init__(topics, folder, ANALYTICS)
        self.initial = USER_SUMMARY.partials(analytics_data)
        self.table = MergeTable(
            self.spark,
            f"{folder}/user_summary",
            self.initial.schema,
            USER_SUMMARY.combine,
        )

    def prepare(self) -> None:
        self.table.initialize(self.initial)

    def records(self, messages: DataFrame) -> DataFrame:
        valid_df = decode(messages, ANALYTICS).filter(
            message_rejection_reason(ANALYTICS.table).isNull()
        )
        return valid_df.select(sorted(USER_SUMMARY.inputs))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(USER_SUMMARY.partials(batch), batch_id)

    def result(self) -> DataFrame:
        return USER_SUMMARY.finish(self.table.read())


class ProfileUpsert(TopicJob):
    """Maintain each author's profile as of their latest post, with their first and last post timestamps.

    A late-arriving message never overwrites a newer profile. Ties on post time are broken by arrival order:
    later messages take precedence over earlier ones and over stored rows. Among stored rows, the highest id wins.
    """

    PROFILE = ("username", "followers", "location")

    def __init__(self, topics: Topics, folder: str, analytics_data: DataFrame):
        super().__init__(topics, folder, ANALYTICS)
        self.initial = self._profiles(
            _with_null_arrival_order(analytics_data).withColumn("msg_offset", col("id"))
        )
        self.table = MergeTable(
            self.spark, f"{folder}/profiles", self.initial.schema, self._merge
        )

    def prepare(self) -> None:
        self.table.initialize(self.initial)

    def records(self, messages: DataFrame) -> DataFrame:
        fields = ["user_id", "timestamp", *self.PROFILE]
        return decode(messages, ANALYTICS, fields).select(*ARRIVAL_ORDER, *fields)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(self._profiles(batch), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(
            "user_id", *self.PROFILE, "first_seen", "last_seen"
        )

    def _profiles(self, df: DataFrame) -> DataFrame:
        versioned_df = filter_valid_post_time(
            df.filter(col("user_id").isNotNull()), "timestamp"
        ).withColumns(
            {
                "first_seen": col("posted_at"),
                "last_seen": col("posted_at"),
                "set_by": sort_key(ARRIVAL_ORDER),
            }
        )
        return self._merge(versioned_df)

    def _merge(self, versioned_df: DataFrame) -> DataFrame:
        merged_df = versioned_df.groupBy("user_id").agg(
            F.min("first_seen").alias("first_seen"),
            F.max(struct("last_seen", "set_by", *self.PROFILE)).alias("latest"),
        )
        return merged_df.select("user_id", "first_seen", "latest.*")


def processed_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed table after upserting the processed topic into it."""
    return (
        CountsUpsert.over(spark, data_dir, load(spark, data_dir, "processed_tweets"))
        .catch_up()
        .result()
    )


def user_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user summary across both stored rows and streamed messages."""
    return (
        UserSummaryUpsert.over(spark, data_dir, load(spark, data_dir, "analytics_data"))
        .catch_up()
        .result()
    )


def stream_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's latest profile across both stored rows and streamed messages."""
    return (
        ProfileUpsert.over(spark, data_dir, load(spark, data_dir, "analytics_data"))
        .catch_up()
        .result()
    )
