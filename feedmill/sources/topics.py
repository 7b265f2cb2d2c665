"""The three message topics, backed by Kafka or by directories of Parquet files."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, current_timestamp, lit, struct, zeroifnull
from pyspark.sql.types import StructType

from feedmill.schemas import MESSAGE_SCHEMA, POST_FILE_SCHEMA, Topic
from feedmill.sources import files

# Wait for acks from all in-sync replicas, and retry without duplicating or reordering messages.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}

# Start from the earliest offsets on the first run, process a backlog in bounded micro-batches, and split a hot
# partition across several tasks.
CONSUMER_OPTIONS = {
    "startingOffsets": "earliest",
    "maxOffsetsPerTrigger": "10000000",
    "maxRecordsPerPartition": "250000",
}

FOLDER_BATCH_BYTES = 64 * 1024**3


class Topics(ABC):
    """Base class for topic backends. Messages are read with :data:`feedmill.schemas.MESSAGE_SCHEMA`."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def stream(self, topic: Topic, in_order: bool = False) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message.

        With ``in_order``, the arrival order of each post's messages is preserved across micro-batches.
        """

    def backlog_step_bytes(self) -> int | None:
        """Return the chunk size a job must use to split ``in_order`` batches, or None if they are already bounded."""
        return None

    @abstractmethod
    def read(self, topic: Topic) -> DataFrame:
        """Read the topic's current messages as a batch."""

    @abstractmethod
    def publish(self, topic: Topic, messages: DataFrame) -> None:
        """Append messages with columns ``msg_key``, ``msg_value``, ``file_name``, ``task`` and ``row``.

        ``task`` and ``row`` are 0-based sequence numbers, and messages with the same key arrive in that order.
        """


class FolderTopics(Topics):
    """Topics stored as Parquet message logs in a data directory.

    A micro-batch reads the oldest unprocessed files, up to ``batch_bytes``. This matches arrival order only if the
    log is ``ordered``, meaning its files were written as the messages arrived. Otherwise, a stream that requires
    ordering gets all unprocessed files in one batch, and the job processes them in chunks of that size.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        batch_bytes: int = FOLDER_BATCH_BYTES,
        ordered: bool = False,
    ):
        super().__init__(spark)
        self.data_dir = data_dir.rstrip("/")
        self.batch_bytes = batch_bytes
        self.ordered = ordered

    def path(self, topic: Topic) -> str:
        return files.dataset_path(self.data_dir, topic.log)

    def stream(self, topic: Topic, in_order: bool = False) -> DataFrame:
        if not files.exists(self.spark, self.path(topic)):
            raise FileNotFoundError(
                f"Topic {topic.name} has no message log at {self.path(topic)}."
            )
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.ordered or not in_order:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        # The file stream source rejects a single-file path but accepts a glob pattern that matches it.
        parent_dir, _, name = self.path(topic).rpartition("/")
        return reader.parquet(f"{parent_dir}/{{{name}}}")

    def backlog_step_bytes(self) -> int | None:
        return None if self.ordered else self.batch_bytes

    def read(self, topic: Topic) -> DataFrame:
        return files.read_parquet(self.spark, self.path(topic), MESSAGE_SCHEMA)

    def read_with_origin(self, topic: Topic) -> DataFrame:
        """Like :meth:`read`, but include each message's source ``file_name``."""
        schema = StructType([*MESSAGE_SCHEMA, POST_FILE_SCHEMA["file_name"]])
        return files.read_parquet(self.spark, self.path(topic), schema)

    def publish(self, topic: Topic, messages: DataFrame) -> None:
        """Write a new topic partition per task, so that offsets are contiguous without coordination between tasks."""
        log_records = messages.select(
            "msg_key",
            "msg_value",
            (col("task").cast("bigint") + self._next_partition(topic)).alias(
                "partition_no"
            ),
            col("row").cast("bigint").alias("msg_offset"),
            current_timestamp().alias("arrived_at"),
            "file_name",
        )
        self.append_log(topic, log_records)

    def append_log(self, topic: Topic, messages: DataFrame) -> None:
        """Append messages that already have their partition, offset and arrival time."""
        messages.write.mode("append").parquet(self.path(topic))

    def _next_partition(self, topic: Topic) -> int:
        if not files.exists(self.spark, self.path(topic)):
            return 0
        return self.read(topic).agg(zeroifnull(F.max("partition_no") + 1)).first()[0]


class KafkaTopics(Topics):
    """Topics on a Kafka cluster, accessed through the ``spark-sql-kafka-0-10`` connector.

    ``options``, such as ``kafka.security.protocol``, are passed to the connector unchanged.
    """

    connector = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def stream(self, topic: Topic, in_order: bool = False) -> DataFrame:
        """Stream the topic. A post's messages share a key and therefore a partition, so ``in_order`` always holds.

        Partitions may lag behind each other by any amount, and no job relies on ordering across partitions.
        """
        options = {**CONSUMER_OPTIONS, **self.options, "subscribe": topic.name}
        return from_kafka_rows(
            self.spark.readStream.format(self.connector).options(**options).load()
        )

    def read(self, topic: Topic) -> DataFrame:
        options = {**self.options, "subscribe": topic.name}
        return from_kafka_rows(
            self.spark.read.format(self.connector).options(**options).load()
        )

    def publish(self, topic: Topic, messages: DataFrame) -> None:
        options = {**PRODUCER_OPTIONS, **self.options, "topic": topic.name}
        to_kafka_rows(messages).write.format(self.connector).options(**options).mode(
            "append"
        ).save()


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the message schema."""
    return df.select(
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
    )


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka connector rows. A key's order is preserved only if one task sends all its messages."""
    file_name_header = struct(
        lit("file_name").alias("key"), col("file_name").cast("binary").alias("value")
    )
    return (
        messages.repartition("msg_key")
        .sortWithinPartitions("task", "row")
        .select(
            col("msg_key").cast("binary").alias("key"),
            col("msg_value").cast("binary").alias("value"),
            array(file_name_header).alias("headers"),
        )
    )
