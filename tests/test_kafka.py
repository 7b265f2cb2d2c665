"""Tests for Kafka topics using a file-backed fake broker. The broker address is a placeholder and is never contacted."""

from __future__ import annotations

import json
import pickle
import zlib
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from feedmill.operators.records import decode
from feedmill.plans.end_to_end import run_all
from feedmill.schemas import ANALYTICS, ARRIVAL_ORDER, MESSAGE_SCHEMA, RAW
from feedmill.sources.files import dataset_path, load
from feedmill.sources.topics import KafkaTopics, from_kafka_rows, to_kafka_rows
from feedmill.sources.warehouse import FolderWarehouse
from feedmill.streaming.alerts import FollowerChangeAlerts
from feedmill.streaming.ingest import TopicIngest
from tests.samples import STREAM_START, at
from tests.support import assert_same_rows, make_dataframe, records, run_reference_sql

KAFKA_ROW_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
BROKER = "broker.example.org:9092"


def make_fake_connector(broker_dir: Path) -> type[DataSource]:
    """Build a data source with the Kafka connector's schema that records its options. A single task writes each topic's file."""

    class Producer(DataSourceWriter):
        def __init__(self, topic):
            self.topic = topic

        def write(self, rows):
            with (broker_dir / self.topic).open("xb") as log:
                pickle.dump([(bytes(row.key), bytes(row.value)) for row in rows], log)
            return WriterCommitMessage()

    class Consumer(SimpleDataSourceStreamReader):
        def __init__(self, topic):
            self.topic = topic

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            log = pickle.loads((broker_dir / self.topic).read_bytes())
            rows = [
                (*message, self.topic, 0, offset, STREAM_START)
                for offset, message in enumerate(log)
            ]
            return iter(rows[start["offset"] :]), {"offset": len(rows)}

        def readBetweenOffsets(self, start, end):
            return self.read(start)[0]

    class FakeKafkaSource(DataSource):
        def schema(self):
            return KAFKA_ROW_SCHEMA

        def writer(self, schema, overwrite):
            (broker_dir / f"{self.options['topic']}.producer").write_text(
                json.dumps(dict(self.options))
            )
            return Producer(self.options["topic"])

        def simpleStreamReader(self, schema):
            (broker_dir / f"{self.options['subscribe']}.consumer").write_text(
                json.dumps(dict(self.options))
            )
            return Consumer(self.options["subscribe"])

    return FakeKafkaSource


@pytest.fixture
def kafka(spark, tmp_path, monkeypatch) -> KafkaTopics:
    connector = make_fake_connector(tmp_path)
    spark.dataSource.register(connector)
    monkeypatch.setattr(KafkaTopics, "connector", connector.name())
    return KafkaTopics(spark, BROKER, {"maxOffsetsPerTrigger": "5000"})


def test_all_stages_run_through_the_connector(kafka, messy_data, tmp_path):
    warehouse = FolderWarehouse(kafka.spark, f"{tmp_path}/warehouse")

    summaries_df = run_all(
        dataset_path(messy_data, "post_files"), kafka, warehouse, f"{tmp_path}/state"
    )

    assert_same_rows(summaries_df, run_reference_sql("files_to_summaries", messy_data))
    write_options, read_options = (
        json.loads((tmp_path / f"{RAW.name}.{role}").read_text())
        for role in ("producer", "consumer")
    )
    assert (write_options["kafka.bootstrap.servers"], write_options["kafka.acks"]) == (
        BROKER,
        "all",
    )
    assert (read_options["startingoffsets"], read_options["maxoffsetspertrigger"]) == (
        "earliest",
        "5000",
    )


def test_alerts_and_deduplication_are_independent_of_partition_lag(
    spark, messy_data, tmp_path, monkeypatch
):
    logs = {topic.name: [[], [], []] for topic in (RAW, ANALYTICS)}
    for topic in (RAW, ANALYTICS):
        messages = records(
            decode(load(spark, messy_data, topic.log), topic).orderBy(*ARRIVAL_ORDER)
        )
        for offset, row in enumerate(messages):
            partition = max(
                zlib.crc32(str(row.get("id_str", row["msg_key"])).encode()) % 6 - 3, 0
            )
            value = row["msg_value"].encode() if row["msg_value"] is not None else None
            logs[topic.name][partition].append(
                (None, value, topic.name, partition, offset, at(offset))
            )

    class Consumer(SimpleDataSourceStreamReader):
        """Stream reader that applies the same batch limit to each partition, so the largest partition lags."""

        def __init__(self, partitions):
            self.partitions = partitions

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            end = {"offset": min(start["offset"] + 70, max(map(len, self.partitions)))}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            return iter(
                [
                    row
                    for log in self.partitions
                    for row in log[start["offset"] : end["offset"]]
                ]
            )

    class PartitionedSource(DataSource):
        def schema(self):
            return KAFKA_ROW_SCHEMA

        def simpleStreamReader(self, schema):
            return Consumer(logs[self.options["subscribe"]])

    spark.dataSource.register(PartitionedSource)
    monkeypatch.setattr(KafkaTopics, "connector", PartitionedSource.name())
    topics = KafkaTopics(spark, BROKER)
    alerts_job = FollowerChangeAlerts(topics, f"{tmp_path}/jumps")
    ingest_job = TopicIngest(topics, f"{tmp_path}/ingest", RAW)

    for job in (alerts_job, ingest_job):
        query = job.writers()[job.topic.name].start(
            checkpointLocation=f"{job.folder}/progress"
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    assert (
        alerts_job.alerts.batch_count() > 1 and ingest_job.batch_log.batch_count() > 1
    )
    assert_same_rows(
        alerts_job.result(), run_reference_sql("stream_follower_jumps", messy_data)
    )
    assert_same_rows(
        ingest_job.result(), run_reference_sql("stream_raw_ingest", messy_data)
    )


def test_kafka_rows_are_converted_to_message_schema(spark):
    rows = [
        (b"raw_1", '{"text": "é"}'.encode(), RAW.name, 2, 2**40, at(0)),
        (None, None, RAW.name, 0, 0, at(1)),
    ]

    messages_df = from_kafka_rows(make_dataframe(spark, KAFKA_ROW_SCHEMA, rows))

    assert messages_df.schema == MESSAGE_SCHEMA
    assert_same_rows(
        messages_df,
        [("raw_1", '{"text": "é"}', 2, 2**40, at(0)), (None, None, 0, 0, at(1))],
    )


def test_messages_with_same_key_are_published_in_order(spark):
    schema = "msg_key string, msg_value string, file_name string, task int, row bigint"
    messages = [
        ("raw_1", f"é{number}", "a.json", number // 4, number % 4)
        for number in range(12)
    ]

    rows = records(to_kafka_rows(make_dataframe(spark, schema, messages[::-1])))

    headers = [{"key": "file_name", "value": b"a.json"}]
    assert rows == [
        {"key": b"raw_1", "value": value.encode(), "headers": headers}
        for _, value, *_ in messages
    ]
