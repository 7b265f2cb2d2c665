"""Streaming alerts on the analytics topic: record-high engagement and sudden follower count changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from feedmill.operators.columns import union_by_name, filter_valid_post_time
from feedmill.operators.keys import KeyStats, join_stored, semi_join_stored
from feedmill.operators.ranking import first_per_key
from feedmill.operators.records import decode
from feedmill.operators.windows import max_preceding, apply_chunked_window
from feedmill.runtime import cached, materialize
from feedmill.schemas import ANALYTICS, ARRIVAL_ORDER, MESSAGE_ID_COLUMNS
from feedmill.sources import files
from feedmill.sources.topics import Topics
from feedmill.streaming.jobs import TopicJob
from feedmill.streaming.outputs import BatchTable, HistoryTable, MergeTable, UpsertTable

MIN_HISTORY_ROWS = 5

# A change is significant if it is at least this many followers and at least 10% of the previous count.
MIN_FOLLOWER_CHANGE = 10
JUMP_DIVISOR = 10


class EngagementAlerts(TopicJob):
    """Alerts on each message whose engagement exceeds its author's historical maximum.

    The history is aggregated once, on the first run, and is not updated by the stream.
    """

    ALERTS = (
        "partition_no bigint, msg_offset bigint, user_id string, username string, engagement int, "
        "history_rows bigint, history_avg double, history_max int"
    )

    def __init__(self, topics: Topics, folder: str, analytics_data: DataFrame):
        super().__init__(topics, folder, ANALYTICS)
        self.alerts = BatchTable(self.spark, f"{folder}/alerts", self.ALERTS)
        self.initial = (
            analytics_data.dropna(subset=["user_id", "engagement"])
            .groupBy("user_id")
            .agg(
                count("*").alias("history_rows"),
                avg("engagement").alias("history_avg"),
                F.max("engagement").alias("history_max"),
            )
            .filter(col("history_rows") >= MIN_HISTORY_ROWS)
        )
        self.history = BatchTable(self.spark, f"{folder}/history", self.initial.schema)

    def prepare(self) -> None:
        self.history.initialize(self.initial)

    def records(self, messages: DataFrame) -> DataFrame:
        fields = ["user_id", "username", "engagement"]
        return decode(messages, ANALYTICS, fields).select(*MESSAGE_ID_COLUMNS, *fields)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as posts:
            joined = join_stored(
                posts, self.history.read(), "user_id", KeyStats.of(posts, "user_id")
            )
            self.alerts.append(
                joined.filter(col("engagement") > col("history_max")), batch_id
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


class FollowerChangeAlerts(TopicJob):
    """Alerts when an author's follower count changes significantly between consecutive current messages.

    A message is *current* if it was posted later than all of the author's messages that arrived before it.
    All other messages are stale, and new data cannot make them current.

    An author's messages span multiple partitions, so a batch may contain messages that arrived before those of
    earlier batches. Each current reading is therefore stored with its predecessor, and each batch re-evaluates its
    authors from its earliest arrival time onward. Alerts that no longer apply are updated or marked ``withdrawn``.
    """

    READING = "posted_at timestamp, followers int, arrived_at timestamp, partition_no bigint, msg_offset bigint"
    FIELDS = ("posted_at", "followers", *ARRIVAL_ORDER)
    ALERTS = (
        "user_id string, posted_at timestamp, previous_followers int, followers int, follower_change bigint, "
        "withdrawn boolean"
    )

    def __init__(self, topics: Topics, folder: str):
        super().__init__(topics, folder, ANALYTICS)
        reading_schema = f"user_id string, {self.READING}"
        latest_per_user = partial(
            first_per_key,
            keys=["user_id"],
            order=[-unix_seconds("posted_at"), *ARRIVAL_ORDER],
        )
        self.latest = MergeTable(
            self.spark, f"{folder}/latest", reading_schema, latest_per_user
        )
        self.steps = HistoryTable(
            self.spark,
            f"{folder}/steps",
            f"{reading_schema}, previous struct<{self.READING}>",
            "arrived_at",
        )
        self.alerts = UpsertTable(
            self.spark, f"{folder}/alerts", self.ALERTS, ["user_id", "posted_at"]
        )

    def records(self, messages: DataFrame) -> DataFrame:
        records = decode(messages, ANALYTICS, ["user_id", "timestamp", "followers"])
        valid_records = records.filter(
            col("user_id").isNotNull() & (col("followers") >= 0)
        )
        return filter_valid_post_time(valid_records, "timestamp").select(
            "user_id", *self.FIELDS
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            min_arrival_micros = batch.agg(F.min(unix_micros("arrived_at"))).first()[0]
            needs_recompute = col("arrived_at") >= timestamp_micros(
                lit(min_arrival_micros).cast("bigint")
            )
            timeline = materialize(self._timeline(batch, batch_id, needs_recompute))
        with_previous = apply_chunked_window(
            timeline,
            ["user_id"],
            ARRIVAL_ORDER,
            previous=max_preceding(struct(*self.FIELDS)),
        )
        is_current = col("previous").isNull() | (
            col("posted_at") > col("previous.posted_at")
        )
        should_alert = is_current & _is_significant_change()
        with cached(with_previous.filter(needs_recompute)) as recomputed:
            current_readings = self.steps.append(
                recomputed.filter(is_current).drop("had_alert"), batch_id
            )
            alerts = recomputed.filter(should_alert | col("had_alert")).select(
                "user_id",
                "posted_at",
                col("previous.followers").alias("previous_followers"),
                "followers",
                _follower_change().alias("follower_change"),
                (~should_alert).alias("withdrawn"),
            )
            self.alerts.append(alerts, batch_id)
        self.latest.append(
            self.latest.merge(current_readings.drop("previous")), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read().filter(~col("withdrawn")).drop("withdrawn")

    def _timeline(
        self, readings: DataFrame, batch_id: int, needs_recompute: Column
    ) -> DataFrame:
        """Combine the batch with its authors' stored readings that need recomputing, and their predecessors."""
        key_stats = KeyStats.of(readings, "user_id")
        latest = semi_join_stored(
            self.latest.unmerged(before=batch_id), readings, "user_id", key_stats
        )
        history = semi_join_stored(
            self.steps.read(before=batch_id).filter(needs_recompute),
            readings,
            "user_id",
            key_stats,
        )
        predecessors = history.filter(col("previous").isNotNull()).select(
            "user_id", "previous.*"
        )
        # Among an author's readings with the same post time, only the first to arrive can be current.
        return (
            union_by_name([readings, latest, history, predecessors])
            .groupBy("user_id", "posted_at")
            .agg(
                F.min(struct(*ARRIVAL_ORDER, "followers")).alias("first"),
                bool_or(_is_significant_change()).alias("had_alert"),
            )
            .select("user_id", "posted_at", "first.*", "had_alert")
        )


def _follower_change() -> Column:
    return col("followers").cast("bigint") - col("previous.followers")


def _is_significant_change() -> Column:
    abs_change = F.abs(_follower_change())
    return (
        (abs_change >= MIN_FOLLOWER_CHANGE)
        & (abs_change * JUMP_DIVISOR >= col("previous.followers"))
    ).eqNullSafe(True)


def stream_engagement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed posts whose engagement exceeds their author's maximum in the warehouse."""
    history = files.load(spark, data_dir, "analytics_data")
    return EngagementAlerts.over(spark, data_dir, history).catch_up().result()


def stream_follower_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for follower counts that changed by at least 10% and at least ``MIN_FOLLOWER_CHANGE``."""
    return FollowerChangeAlerts.over(spark, data_dir).catch_up().result()
