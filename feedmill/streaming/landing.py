"""Stream topics into Parquet landing tables, without state or warehouse lookups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from feedmill.operators.columns import union_by_name
from feedmill.operators.records import decode
from feedmill.schemas import (
    ANALYTICS,
    MESSAGE_ID_COLUMNS,
    PROCESSED,
    RAW,
    TOPICS,
    Topic,
)
from feedmill.sources.topics import Topics
from feedmill.streaming.jobs import StreamJob


class LandingJob(StreamJob):
    """Applies ``transform`` to each source topic and appends to one table via Spark's exactly-once file sink."""

    def __init__(
        self,
        topics: Topics,
        folder: str,
        transform: Callable[[DataFrame, Topic], DataFrame],
        source_topics: Sequence[Topic] = TOPICS,
    ):
        super().__init__(topics, folder)
        self.picked = union_by_name(
            transform(topics.stream(topic), topic) for topic in source_topics
        )
        self.path = f"{folder}/messages"

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "landing": self.picked.writeStream.format("parquet").option(
                "path", self.path
            )
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.picked.schema).parquet(self.path)


def decoded_records(messages: DataFrame, topic: Topic) -> DataFrame:
    """Decode each message into a typed record, keeping duplicates. Payload fields are null unless ``well_formed``."""
    return decode(messages, topic).select(
        *MESSAGE_ID_COLUMNS, "well_formed", *topic.columns
    )


def stream_decode_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message in the raw topic into a typed record."""
    return LandingJob.over(spark, data_dir, decoded_records, [RAW]).catch_up().result()


def stream_decode_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message in the processed topic into a typed record."""
    return (
        LandingJob.over(spark, data_dir, decoded_records, [PROCESSED])
        .catch_up()
        .result()
    )


def stream_decode_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message in the analytics topic into a typed record."""
    return (
        LandingJob.over(spark, data_dir, decoded_records, [ANALYTICS])
        .catch_up()
        .result()
    )
