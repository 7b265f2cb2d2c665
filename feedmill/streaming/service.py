"""Streaming service that ingests the three topics into their warehouse tables concurrently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from feedmill.operators.columns import union_by_name
from feedmill.runtime import map_concurrently, create_small_dataframe, new_work_dir
from feedmill.schemas import TOPICS
from feedmill.sources.topics import FolderTopics, Topics
from feedmill.sources.warehouse import FolderWarehouse, Warehouse, copy_tables
from feedmill.streaming.ingest import TopicIngest
from feedmill.streaming.jobs import run_concurrently
from feedmill.streaming.replay import Replay

RECONCILIATION_SCHEMA = (
    "table_name string, rows_before bigint, messages bigint, rejected bigint, skipped bigint, "
    "appended bigint, rows_after bigint"
)


class IngestService:
    """Runs three ingest jobs, each with its own checkpoint, quarantine, batch log and reports under ``folder``."""

    def __init__(
        self,
        topics: Topics,
        warehouse: Warehouse,
        folder: str,
        with_reports: bool = True,
    ):
        self.topics = topics
        reports = None if with_reports else ()
        self.ingests = [
            TopicIngest(
                topics, f"{folder}/{topic.name}", topic, warehouse, reports=reports
            )
            for topic in TOPICS
        ]
        warehouse.ensure()

    def run(self, trigger_interval: str | None = None) -> None:
        """Process all available messages or, given a trigger interval, run until a stream fails."""
        run_concurrently(self.ingests, trigger_interval)

    def catch_up(self) -> DataFrame:
        """Process all available messages and return one reconciliation row per table for this run."""
        spark = self.topics.spark
        baselines = map_concurrently(spark, self.ingests, _capture_baseline)
        self.run()
        reconciliation_rows = map_concurrently(
            spark,
            self.ingests,
            lambda ingest: _build_reconciliation_row(ingest, *baselines[ingest]),
        )
        return create_small_dataframe(
            spark, reconciliation_rows.values(), RECONCILIATION_SCHEMA
        )

    def progress(self, upstream: Topics | None = None) -> DataFrame:
        """Return counts, duration, throughput and remaining backlog per topic and batch.

        The backlog is measured against the current contents of ``upstream``, which defaults to the service's topics.
        """
        upstream = upstream or self.topics
        consumed = F.sum("messages").over(
            Window.partitionBy("topic").orderBy("batch_id")
        )
        batch_logs = union_by_name(
            ingest.batch_log.read().withColumn(
                "available", _row_count(upstream.read(ingest.topic))
            )
            for ingest in self.ingests
        )
        return batch_logs.withColumns(
            {
                "messages_per_second": try_divide("messages", "seconds"),
                "backlog": col("available") - consumed,
            }
        ).drop("available", "preview")


def _row_count(df: DataFrame) -> Column:
    return df.select(count("*")).scalar()


def _capture_baseline(ingest: TopicIngest) -> tuple[Callable[[], tuple[int, int]], int]:
    """Return a callback for the table's before and after row counts, and the ingest's completed batch count."""
    return ingest.warehouse.watch_size(ingest.table), ingest.batch_log.batch_count()


def _build_reconciliation_row(
    ingest: TopicIngest,
    get_row_counts: Callable[[], tuple[int, int]],
    batches_before: int,
) -> dict:
    rows_before, rows_after = get_row_counts()
    row_counts = {"rows_before": rows_before, "rows_after": rows_after}
    return {
        "table_name": ingest.table.name,
        **row_counts,
        **ingest.outcomes(since_batch=batches_before),
    }


def stream_service_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service on a copy of a data folder's warehouse, and return the reconciliation report."""
    folder = new_work_dir(spark, "service")
    warehouse = FolderWarehouse(spark, f"{folder}/warehouse")
    copy_tables(FolderWarehouse(spark, data_dir), warehouse)
    return IngestService(FolderTopics(spark, data_dir), warehouse, folder).catch_up()


def stream_progress_log(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a data folder's topics through the service in ``num_batches`` batches, and return the progress log."""
    folder = new_work_dir(spark, "progress")
    archive = FolderTopics(spark, data_dir)
    replay = Replay(archive, f"{folder}/topics", TOPICS)
    warehouse = FolderWarehouse(spark, f"{folder}/warehouse")
    service = IngestService(replay.live, warehouse, folder, with_reports=False)
    for cutoff in replay.even_steps(num_batches):
        replay.deliver(until=cutoff)
        service.run()
    return service.progress(upstream=archive)
