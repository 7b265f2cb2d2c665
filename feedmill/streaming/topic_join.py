"""Join the processed and analytics streams to combine a post's hashtag with its author's audience data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, sequence, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feedmill.functions.times import floor_div
from feedmill.operators.columns import union_by_name
from feedmill.operators.records import decode, extract_post_id_from_key
from feedmill.runtime import create_small_dataframe
from feedmill.schemas import ANALYTICS, PROCESSED, Topic
from feedmill.sources import files
from feedmill.sources.topics import Topics
from feedmill.streaming.jobs import StreamJob
from feedmill.streaming.outputs import HistoryTable

JOIN_TOLERANCE_MICROS = 600 * 1_000_000

SLOT_MINUTES = 60

# Output columns from each side of the join: the message's partition and offset, then its record fields.
SIDE_COLUMNS = {
    PROCESSED: ("processed_partition", "processed_offset", "hashtags", "likes"),
    ANALYTICS: (
        "analytics_partition",
        "analytics_offset",
        "followers",
        "language",
        "location",
    ),
}

JOINED_SCHEMA = (
    "tweet_id string, processed_partition bigint, processed_offset bigint, analytics_partition bigint, "
    "analytics_offset bigint, hashtags string, likes int, followers int, language string, location string"
)


class TopicJoin(StreamJob):
    """Left-joins processed and analytics messages that share a post id and arrive at most ten minutes apart.

    The output is partitioned by the processed message's arrival time slot. Each batch appends its messages to a
    log and rebuilds only the affected partitions from it, so a late match replaces an unmatched row and batch
    retries are idempotent. Shorter slots suit more frequent batches, but the slot length must stay the same for
    the lifetime of a job.

    Unlike a stream-stream join, this needs no watermark, so no rows are dropped when one topic lags or delayed
    when both are idle, and Spark can split the work for a skewed join key.
    """

    def __init__(self, topics: Topics, folder: str, slot_minutes: int = SLOT_MINUTES):
        super().__init__(topics, folder)
        self.messages = HistoryTable(
            self.spark,
            f"{folder}/messages",
            f"{JOINED_SCHEMA}, arrival bigint",
            "arrival",
        )
        self.path = f"{folder}/joined"
        self.slot_micros = slot_minutes * 60 * 1_000_000

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "join": union_by_name(
                map(self._keyed_messages, SIDE_COLUMNS)
            ).writeStream.foreachBatch(self.handle)
        }

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        affected_slots = (
            self._by_slot(self.messages.append(batch, batch_id))
            .agg(collect_set("slot"))
            .first()[0]
        )
        if not affected_slots:
            return
        start = min(affected_slots) * self.slot_micros
        end = (max(affected_slots) + 1) * self.slot_micros
        in_range = col("arrival").between(
            start - JOIN_TOLERANCE_MICROS, end + JOIN_TOLERANCE_MICROS
        )
        candidates = self._by_slot(
            self.messages.read(before=batch_id + 1).filter(in_range)
        )
        joined = _joined(
            candidates.filter(f"slot IN ({', '.join(map(str, affected_slots))})")
        )
        writer = joined.hint("rebalance", "slot").write.partitionBy("slot")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def result(self) -> DataFrame:
        """Return the joined table, including processed messages that have no match yet."""
        if not files.exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], JOINED_SCHEMA)
        return files.read_parquet(self.spark, self.path, JOINED_SCHEMA)

    def _by_slot(self, messages: DataFrame) -> DataFrame:
        """Assign processed messages to their ``slot``, and replicate analytics messages to each slot they can match."""
        tolerance = when(col("analytics_offset").isNull(), 0).otherwise(
            JOIN_TOLERANCE_MICROS
        )
        first_slot, last_slot = (
            floor_div(col("arrival") + shift, self.slot_micros)
            for shift in (-tolerance, tolerance)
        )
        return messages.withColumn("slot", explode(sequence(first_slot, last_slot)))

    def _keyed_messages(self, topic: Topic) -> DataFrame:
        partition_col, offset_col, *fields = SIDE_COLUMNS[topic]
        messages = decode(self.topics.stream(topic), topic, fields).withColumn(
            "tweet_id", extract_post_id_from_key(topic)
        )
        return messages.filter(col("well_formed") & col("tweet_id").isNotNull()).select(
            "tweet_id",
            col("partition_no").alias(partition_col),
            col("msg_offset").alias(offset_col),
            unix_micros("arrived_at").alias("arrival"),
            *fields,
        )


def _select_join_side(messages: DataFrame, topic: Topic) -> DataFrame:
    """Select one topic's messages and drop the other topic's columns."""
    other_cols = [
        name
        for other_topic, names in SIDE_COLUMNS.items()
        if other_topic != topic
        for name in names
    ]
    return messages.filter(col(SIDE_COLUMNS[topic][0]).isNotNull()).drop(*other_cols)


def _joined(messages: DataFrame) -> DataFrame:
    """Left-join processed messages to analytics messages on post id and slot, within the arrival time tolerance."""
    processed = _select_join_side(messages, PROCESSED)
    analytics = _select_join_side(messages, ANALYTICS).withColumnsRenamed(
        {name: f"partner_{name}" for name in ("tweet_id", "slot", "arrival")}
    )
    conditions = [
        col("tweet_id") == col("partner_tweet_id"),
        col("slot") == col("partner_slot"),
        F.abs(col("arrival") - col("partner_arrival")) <= JOIN_TOLERANCE_MICROS,
    ]
    return processed.join(analytics, conditions, "left").select(
        *StructType.fromDDL(JOINED_SCHEMA).fieldNames(), "slot"
    )


def stream_topic_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every processed message left-joined to its matching analytics messages."""
    return TopicJoin.over(spark, data_dir).catch_up().result()
