"""Stream a topic into its warehouse table with exactly-once semantics.

A message is *rejected* and quarantined if it fails validation, *skipped* if its post id already exists,
and otherwise *appended*. Deduplication runs against the target table itself, so it detects duplicates
however late they arrive, including duplicates of rows loaded by other means.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when, zeroifnull

from feedmill.operators.columns import with_partition_row_number
from feedmill.operators.keys import KeyStats, deduplicate_new_messages
from feedmill.operators.records import extract_post_id_from_key
from feedmill.runtime import cached, first_lines, side_by_side, create_small_dataframe
from feedmill.schemas import (
    ANALYTICS,
    ANALYTICS_DATA,
    ARRIVAL_ORDER,
    MESSAGE_ID_COLUMNS,
    PROCESSED,
    RAW,
    TIMESTAMP,
    Field,
    Table,
    Topic,
)
from feedmill.sources.topics import Topics
from feedmill.sources.warehouse import FolderWarehouse, Warehouse
from feedmill.streaming.jobs import TopicJob
from feedmill.streaming.outputs import BatchTable
from feedmill.streaming.quarantine import (
    QUARANTINE_SCHEMA,
    validate_messages,
    build_quarantine_rows,
)
from feedmill.streaming.reports import LiveReport, ReportTables, get_topic_reports

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

BATCH_LOG_SCHEMA = (
    "topic string, batch_id bigint, started_at timestamp, seconds double, messages bigint, "
    "rejected bigint, skipped bigint, appended bigint, preview array<string>"
)
DUPLICATES_SCHEMA = "partition_no bigint, msg_offset bigint, post_id string"

# Analytics records keyed by post id, which comes from the message key because the payload lacks it.
ANALYTICS_POSTS = Table(
    "analytics_posts",
    (Field("tweet_id"), *ANALYTICS.fields, Field("arrived_at", TIMESTAMP)),
)


class TopicIngest(TopicJob):
    """Ingests a topic into a table and maintains a quarantine table, a batch log and live reports in ``folder``.

    By default, it writes to the topic's own table in a warehouse under ``folder`` and produces all of the topic's
    reports. Set ``list_repeats`` to also record skipped duplicates in a separate table.
    """

    def __init__(
        self,
        topics: Topics,
        folder: str,
        topic: Topic,
        warehouse: Warehouse | None = None,
        table: Table | None = None,
        reports: Sequence[LiveReport] | None = None,
        list_repeats: bool = False,
    ):
        super().__init__(topics, folder, topic)
        self.warehouse = warehouse or FolderWarehouse(self.spark, f"{folder}/warehouse")
        self.table = table or topic.table
        self.needs_arrival_order = not self.table.generated_key
        enabled_reports = get_topic_reports(topic) if reports is None else reports
        self.reports = {
            report.name: ReportTables(self.spark, folder, report)
            for report in enabled_reports
        }
        self.quarantine = BatchTable(
            self.spark, f"{folder}/quarantine", QUARANTINE_SCHEMA
        )
        self.batch_log = BatchTable(self.spark, f"{folder}/batch_log", BATCH_LOG_SCHEMA)
        self.repeats = (
            BatchTable(self.spark, f"{folder}/repeats", DUPLICATES_SCHEMA)
            if list_repeats
            else None
        )
        self._highest_id = 0

    def prepare(self) -> None:
        self.warehouse.ensure([self.table])
        if self.table.generated_key:
            self._highest_id = self.highest_id()

    def highest_id(self) -> int:
        """Return the largest surrogate key in the table, or 0 if there is no positive key."""
        return self.result().agg(greatest(F.max(self.table.key), lit(0))).first()[0]

    def result(self) -> DataFrame:
        return self.warehouse.read(self.table)

    def outcomes(self, since_batch: int = 0) -> dict[str, int]:
        """Sum the logged ``messages``, ``rejected``, ``skipped`` and ``appended`` counts from ``since_batch`` on."""
        totals = [
            zeroifnull(F.sum(name)).alias(name)
            for name in ("messages", "rejected", "skipped", "appended")
        ]
        return (
            self.batch_log.read()
            .filter(col("batch_id") >= since_batch)
            .agg(*totals)
            .first()
            .asDict()
        )

    def records(self, messages: DataFrame) -> DataFrame:
        return validate_messages(messages, self.topic, self.table)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        started_at = datetime.now(UTC)
        timer_start = time.perf_counter()
        with cached(batch) as messages:
            stats = self._tally(messages)
            actions = [
                partial(self._store, messages, batch_id, stats),
                partial(first_lines, messages.select(self.topic.columns), PREVIEW_ROWS),
                *[
                    partial(report.add, messages, batch_id)
                    for report in self.reports.values()
                ],
            ]
            if stats.rejected:
                actions.append(
                    partial(
                        self.quarantine.append,
                        build_quarantine_rows(messages, self.topic),
                        batch_id,
                    )
                )
            appended_count, preview, *_ = side_by_side(self.spark, actions)
        log_entry = {
            "topic": self.topic.name,
            "batch_id": batch_id,
            "started_at": started_at,
            "seconds": time.perf_counter() - timer_start,
            "messages": stats.messages,
            "rejected": stats.rejected,
            "skipped": stats.messages - stats.rejected - appended_count,
            "appended": appended_count,
            "preview": preview,
        }
        self.batch_log.append(
            create_small_dataframe(self.spark, [log_entry], BATCH_LOG_SCHEMA), batch_id
        )
        log.info(
            "%(topic)s batch %(batch_id)d: %(messages)d messages, %(rejected)d rejected, "
            "%(skipped)d skipped, %(appended)d appended in %(seconds).2f s\n%(preview)s",
            {**log_entry, "preview": "\n".join(preview)},
        )

    def _tally(self, messages: DataFrame) -> Row:
        """Compute the batch's counts and the stats needed to write it, in one pass that also populates the cache."""
        agg_exprs = [count("*").alias("messages"), count("reason").alias("rejected")]
        if self.table.generated_key:
            messages = with_partition_row_number(messages)
            agg_exprs += [
                zeroifnull(F.max(name) + 1).alias(f"{name}s")
                for name in ("task", "row")
            ]
        else:
            accepted_key = when(col("reason").isNull(), col(self.table.key))
            agg_exprs.append(KeyStats.measure(accepted_key).alias("keys"))
        return messages.agg(*agg_exprs).first()

    def _store(self, messages: DataFrame, batch_id: int, stats: Row) -> int:
        # The query id is stored in the checkpoint, so a new query's batch keys never collide with an earlier query's.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_key = f"{query_id}-{batch_id}"
        accepted = messages.filter(col("reason").isNull())
        if self.table.generated_key:
            return self.warehouse.append_once(
                self.table, self._with_new_ids(accepted, stats), batch_key
            )

        key = self.table.key
        existing_keys = self.warehouse.stored_keys(self.table, batch_key)
        columns = list(dict.fromkeys([*self.table.columns, *ARRIVAL_ORDER]))
        new_rows = deduplicate_new_messages(
            accepted.select(columns),
            existing_keys,
            key,
            KeyStats(accepted.select(key), *stats["keys"]),
        )
        if self.repeats:
            duplicates = accepted.join(
                new_rows.select(*MESSAGE_ID_COLUMNS),
                list(MESSAGE_ID_COLUMNS),
                "left_anti",
            )
            self.repeats.append(
                duplicates.select(*MESSAGE_ID_COLUMNS, col(key).alias("post_id")),
                batch_id,
            )
        # Sort by key so an outlier id widens only one Parquet page's min/max range and lookups can skip the rest.
        return self.warehouse.append_once(
            self.table, new_rows.sortWithinPartitions(key), batch_key
        )

    def _with_new_ids(self, accepted: DataFrame, stats: Row) -> DataFrame:
        """Assign surrogate keys above the current maximum, interleaved across partitions to avoid a shuffle."""
        first_id = self._highest_id + 1
        self._highest_id += stats.tasks * stats.rows
        new_id = col("row") * stats.tasks + col("task") + first_id
        return with_partition_row_number(accepted).withColumn(self.table.key, new_id)


class AnalyticsPostIngest(TopicIngest):
    """Ingests the analytics topic, deduplicating on the post id in the message key."""

    def __init__(self, topics: Topics, folder: str, warehouse: Warehouse | None = None):
        super().__init__(
            topics, folder, ANALYTICS, warehouse, ANALYTICS_POSTS, reports=()
        )

    def records(self, messages: DataFrame) -> DataFrame:
        return super().records(
            messages.withColumn("tweet_id", extract_post_id_from_key(ANALYTICS))
        )


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw topic and return its table, which holds the first valid message per post."""
    return TopicIngest.over(spark, data_dir, RAW).catch_up().result()


def stream_processed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the processed topic and return its table, which holds the first valid message per post."""
    return TopicIngest.over(spark, data_dir, PROCESSED).catch_up().result()


def stream_analytics_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the analytics topic and return its table, which holds every valid message with a surrogate key."""
    return (
        TopicIngest.over(spark, data_dir, ANALYTICS, table=ANALYTICS_DATA.traced())
        .catch_up()
        .result()
    )


def stream_analytics_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid analytics message per post, with its post id and arrival time."""
    return AnalyticsPostIngest.over(spark, data_dir).catch_up().result()
