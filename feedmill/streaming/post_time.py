"""Streaming aggregations over event-time windows: hourly, daily, sliding and session.

Posts can arrive days after they were created and must still be counted, so these jobs set no watermark, which
would drop them. Instead, they keep one small row of state per window and update it as posts arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    lit,
    make_interval,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feedmill.functions.sketches import hll_sketch
from feedmill.functions.times import epoch_period, utc_date
from feedmill.operators.columns import filter_tagged, filter_valid_post_time
from feedmill.operators.keys import KeyStats, deduplicate_new_messages
from feedmill.operators.records import decode, engagement_or_zero
from feedmill.operators.summaries import RowCount, Summary, Total
from feedmill.runtime import cached
from feedmill.schemas import ANALYTICS, ARRIVAL_ORDER, MESSAGE_SCHEMA, PROCESSED, RAW
from feedmill.sources.topics import Topics
from feedmill.streaming.jobs import STATE_SETTINGS, StreamJob, TopicJob
from feedmill.streaming.outputs import HistoryTable, MergeTable, UpsertTable

LATE_AFTER_SECONDS = 3600
SLIDE_SECONDS = 900
SESSION_GAP_SECONDS = 1800


class HourlyEngagement(StreamJob):
    """Engagement per hour and language. Messages over an hour late are only counted and stored separately."""

    settings = STATE_SETTINGS

    HOURS = (
        "window_start timestamp, language string, tweet_count bigint, late_count bigint, "
        "total_engagement bigint, avg_engagement double"
    )

    def __init__(self, topics: Topics, folder: str):
        super().__init__(topics, folder)
        self.hours = UpsertTable(
            self.spark, f"{folder}/hours", self.HOURS, ["window_start", "language"]
        )
        self._late_path = f"{folder}/late_messages"

    def writers(self) -> dict[str, DataStreamWriter]:
        records = decode(
            self.topics.stream(ANALYTICS),
            ANALYTICS,
            ["timestamp", "language", "engagement"],
        )
        posts = filter_valid_post_time(records, "timestamp")
        is_late = col("arrived_at") > timestamp_seconds(
            unix_seconds("posted_at") + LATE_AFTER_SECONDS
        )
        on_time_engagement = when(~is_late, col("engagement"))
        hourly_metrics = posts.groupBy(
            window("posted_at", "1 hour")["start"].alias("window_start"), "language"
        ).agg(
            count_if(~is_late).alias("tweet_count"),
            count_if(is_late).alias("late_count"),
            F.sum(on_time_engagement).alias("total_engagement"),
            avg(on_time_engagement).alias("avg_engagement"),
        )
        late_messages = posts.filter(is_late).select(MESSAGE_SCHEMA.fieldNames())
        return {
            "hours": self.hours.follow(hourly_metrics),
            "late_messages": late_messages.writeStream.format("parquet").option(
                "path", self._late_path
            ),
        }

    def result(self) -> DataFrame:
        return self.hours.read()

    def late_messages(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self._late_path)


class DailyHashtagAuthors(StreamJob):
    """Message and approximate distinct author counts per day and hashtag, with one HLL sketch of state per group."""

    settings = STATE_SETTINGS

    DAYS = "post_date date, hashtag string, messages bigint, unique_authors bigint"

    def __init__(self, topics: Topics, folder: str):
        super().__init__(topics, folder)
        self.days = UpsertTable(
            self.spark, f"{folder}/days", self.DAYS, ["post_date", "hashtag"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        records = decode(
            self.topics.stream(RAW), RAW, ["user_id", "hashtags", "created_at"]
        )
        posts = filter_valid_post_time(
            filter_tagged(records).dropna(subset="user_id"), "created_at"
        )
        daily_counts = posts.groupBy(
            utc_date("posted_at").alias("post_date"), "hashtag"
        ).agg(
            count("*").alias("messages"),
            hll_sketch_estimate(hll_sketch("user_id")).alias("unique_authors"),
        )
        return {"days": self.days.follow(daily_counts)}

    def result(self) -> DataFrame:
        return self.days.read()


class SeenPosts(HistoryTable):
    """Deduplication state: the first message of each post a job has counted. The first column is the post id."""

    @property
    def needed_columns(self) -> list[str]:
        """The input columns required by :meth:`admit`."""
        return [*StructType.fromDDL(self.schema).names, *ARRIVAL_ORDER]

    def admit(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the first message of each post not seen in an earlier batch."""
        seen_posts = self.read(before=batch_id)
        key = seen_posts.columns[0]
        with cached(messages):
            new_posts = deduplicate_new_messages(
                messages, seen_posts, key, KeyStats.of(messages, key)
            )
            return self.append(
                new_posts.select(seen_posts.columns).sortWithinPartitions(key), batch_id
            )


class SlidingHashtags(TopicJob):
    """Posts and likes per hashtag over one-hour windows that slide every 15 minutes.

    The job keeps totals per 15-minute bucket, so a post updates one row instead of four overlapping windows.
    """

    needs_arrival_order = True

    POSTS = "tweet_id string, posted_at timestamp, hashtag string, likes int"
    QUARTERS = Summary(
        ("start", "hashtag"), {"post_count": RowCount(), "total_likes": Total("likes")}
    )

    def __init__(self, topics: Topics, folder: str):
        super().__init__(topics, folder, PROCESSED)
        self.posts = SeenPosts(self.spark, f"{folder}/posts", self.POSTS, "tweet_id")
        schema = "start timestamp, hashtag string, row_count bigint, likes_sum bigint"
        self.quarters = MergeTable(
            self.spark, f"{folder}/quarters", schema, self.QUARTERS.combine
        )

    def records(self, messages: DataFrame) -> DataFrame:
        records = decode(
            messages, PROCESSED, ["tweet_id", "hashtags", "timestamp", "likes"]
        )
        return filter_valid_post_time(
            filter_tagged(records).dropna(subset="tweet_id"), "timestamp"
        ).select(self.posts.needed_columns)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        bucket = window("posted_at", f"{SLIDE_SECONDS} seconds")
        new_posts = self.posts.admit(batch, batch_id).withColumn(
            "start", bucket["start"]
        )
        self.quarters.append(self.QUARTERS.partials(new_posts), batch_id)

    def result(self) -> DataFrame:
        sliding_window = window("start", "1 hour", f"{SLIDE_SECONDS} seconds")
        window_totals = self.QUARTERS.combine(
            self.quarters.unmerged().withColumn("start", sliding_window["start"])
        )
        return self.QUARTERS.finish(window_totals).withColumnRenamed(
            "start", "window_start"
        )


class UserSessions(TopicJob):
    """Sessionizes each author's posts, allowing a gap of at most 30 minutes between posts.

    Posts in the same 30-minute slot always share a session, so the job keeps one row per author and slot: at
    most 48 a day, regardless of post volume. Sessions are built by merging these rows on read, which also lets
    a late post merge two existing sessions.
    """

    needs_arrival_order = True

    POSTS = "id_str string, user_id string, posted_at timestamp, engagement bigint"
    SLOTS = "user_id string, session_start timestamp, session_end timestamp, post_count bigint, total_engagement bigint"

    def __init__(self, topics: Topics, folder: str):
        super().__init__(topics, folder, RAW)
        self.posts = SeenPosts(self.spark, f"{folder}/posts", self.POSTS, "id_str")
        self.slots = MergeTable(
            self.spark, f"{folder}/slots", self.SLOTS, self._by_slot
        )

    def records(self, messages: DataFrame) -> DataFrame:
        records = decode(
            messages,
            RAW,
            ["id_str", "user_id", "created_at", "retweet_count", "favorite_count"],
        )
        posts = records.dropna(subset=["id_str", "user_id"]).withColumn(
            "engagement", engagement_or_zero()
        )
        return filter_valid_post_time(posts, "created_at").select(
            self.posts.needed_columns
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        single_post_sessions = self.posts.admit(batch, batch_id).select(
            "user_id",
            col("posted_at").alias("session_start"),
            col("posted_at").alias("session_end"),
            lit(1).alias("post_count"),
            col("engagement").alias("total_engagement"),
        )
        self.slots.append(self._by_slot(single_post_sessions), batch_id)

    def result(self) -> DataFrame:
        gap_seconds = (
            unix_seconds("session_end")
            - unix_seconds("session_start")
            + SESSION_GAP_SECONDS
        )
        session_window = F.session_window(
            "session_start", make_interval(secs=gap_seconds)
        )
        return self._joined(self.slots.read(), session_window)

    def _by_slot(self, sessions: DataFrame) -> DataFrame:
        return self._joined(
            sessions, epoch_period("session_start", SESSION_GAP_SECONDS)
        )

    @staticmethod
    def _joined(sessions: DataFrame, group_key: Column) -> DataFrame:
        """Merge partial sessions into one row per author and ``group_key``."""
        measures = {
            "session_start": F.min,
            "session_end": F.max,
            "post_count": F.sum,
            "total_engagement": F.sum,
        }
        merged = sessions.groupBy("user_id", group_key).agg(
            *[agg(name).alias(name) for name, agg in measures.items()]
        )
        return merged.select("user_id", *measures)


def stream_hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time and late message counts, and on-time engagement, per event-time hour and language."""
    return HourlyEngagement.over(spark, data_dir).catch_up().result()


def stream_approx_hashtag_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count and approximate distinct author count per day and hashtag."""
    return DailyHashtagAuthors.over(spark, data_dir).catch_up().result()


def stream_sliding_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated post counts and likes per hashtag in one-hour windows that slide every 15 minutes."""
    return SlidingHashtags.over(spark, data_dir).catch_up().result()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's activity sessions, including open ones. Posts are deduplicated by id."""
    return UserSessions.over(spark, data_dir).catch_up().result()
