"""Base classes and a runner for streaming jobs: checkpointing, starting queries and awaiting termination."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedmill.runtime import lent_settings, new_work_dir
from feedmill.schemas import Topic
from feedmill.sources.topics import FolderTopics, Topics
from feedmill.streaming.backlog import BacklogSplitter

POLL_SECONDS = 0.2

# Defaults for stateful queries, unless the session overrides them: keep state off-heap in RocksDB, checkpoint
# only the changelog after each batch, skip the per-write lookup used to count state rows, and evict expired
# state in the next batch instead of an extra no-data batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """A streaming job that reads topics and stores its checkpoints and outputs in ``folder``.

    A job created with the same folder, in any process, resumes from the last checkpoint. A failed batch
    is then retried, so all output writes are idempotent.
    """

    # Default Spark configuration for the job's queries. Values set on the session take precedence.
    settings: Mapping[str, str] = {}

    # Whether the result depends on a post's messages being processed in arrival order across batches.
    needs_arrival_order = False

    def __init__(self, topics: Topics, folder: str):
        self.topics = topics
        self.spark = topics.spark
        self.folder = folder

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str, *args, **kwargs) -> Self:
        """Create a job that reads the topics in ``data_dir`` and writes to a new work directory."""
        return cls(
            FolderTopics(spark, data_dir),
            new_work_dir(spark, cls.__name__),
            *args,
            **kwargs,
        )

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, fully configured except for checkpoint location and trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output."""

    def catch_up(self) -> Self:
        """Process all available messages, then stop."""
        run_concurrently([self])
        return self


class TopicJob(StreamJob):
    """A job that processes one topic in micro-batches with a single ``foreachBatch`` query."""

    # A batch is cached only while its outputs are written, and compressing it costs more than decoding it.
    settings = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

    def __init__(self, topics: Topics, folder: str, topic: Topic):
        super().__init__(topics, folder)
        self.topic = topic

    def writers(self) -> dict[str, DataStreamWriter]:
        records = self.records(
            self.topics.stream(self.topic, in_order=self.needs_arrival_order)
        )
        self.prepare()
        batch_handler = self.handle
        if self.needs_arrival_order and (
            step_bytes := self.topics.backlog_step_bytes()
        ):
            batch_handler = BacklogSplitter(
                self.spark, f"{self.folder}/backlogs", step_bytes, batch_handler
            )
        return {self.topic.name: records.writeStream.foreachBatch(batch_handler)}

    def prepare(self) -> None:
        """Run any setup required before the first batch. Called every time the job starts."""

    @abstractmethod
    def records(self, messages: DataFrame) -> DataFrame:
        """Transform messages into the job's input records. Part of the streaming plan, so it is defined only once."""

    @abstractmethod
    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Write the outputs of one micro-batch. A failure stops the query, and the batch is retried on restart."""


def run_concurrently(jobs: Iterable[StreamJob], every: str | None = None) -> None:
    """Run the streaming queries of all jobs concurrently. The first failure stops the others and is raised.

    If ``every`` is a trigger interval such as ``"30 seconds"``, the queries run until stopped. Otherwise they
    process the data available at startup and then terminate.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with ExitStack() as stack:
        active_queries: list[StreamingQuery] = []
        for job in jobs:
            for name, writer in job.writers().items():
                writer = writer.trigger(**trigger).option(
                    "checkpointLocation", f"{job.folder}/progress/{name}"
                )
                with lent_settings(job.spark, job.settings):
                    active_queries.append(
                        writer.queryName(f"{name} in {job.folder}").start()
                    )
                stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
