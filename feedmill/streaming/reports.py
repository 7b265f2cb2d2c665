"""Live reports: micro-batch metrics, running totals, and top-k lists per arrival hour.

Reports describe topic traffic, not the stored tables. Every message is counted, including duplicates and those
with overlong values. A message that is not a JSON object counts as an all-null record.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from feedmill.functions.times import epoch_hour, hour_start
from feedmill.operators.columns import union_by_name
from feedmill.operators.ranking import build_descending_order, top_k, top_k_per_group
from feedmill.operators.records import decode
from feedmill.operators.summaries import Mean, RowCount, Summary, Total
from feedmill.operators.windows import rows_before, apply_chunked_window
from feedmill.runtime import cached, first_lines, side_by_side
from feedmill.schemas import ANALYTICS, PROCESSED, Topic
from feedmill.sources.topics import Topics
from feedmill.streaming.jobs import TopicJob, run_concurrently
from feedmill.streaming.outputs import BatchTable, MergeTable, UpsertTable

log = logging.getLogger(__name__)

TOP_LIST_LENGTH = 20


@dataclass(frozen=True)
class LiveReport:
    """A summary of a topic's records.

    If ``ranked_by`` is set, each batch reports only its top groups. A ``running`` report also keeps cumulative
    metrics across all batches.
    """

    name: str
    topic: Topic
    summary: Summary
    ranked_by: str | None = None
    running: bool = False


USER_POSTS = LiveReport(
    "user_posts",
    PROCESSED,
    Summary(("user",), {"tweet_count": RowCount()}),
    "tweet_count",
)
AVERAGE_COUNTS = LiveReport(
    "average_counts",
    PROCESSED,
    Summary(
        (),
        {
            "messages": RowCount(),
            "avg_retweets": Mean("retweets"),
            "avg_likes": Mean("likes"),
        },
    ),
)
HASHTAG_POSTS = LiveReport(
    "hashtag_posts", PROCESSED, Summary(("hashtags",), {"count": RowCount()}), "count"
)
LANGUAGE_ENGAGEMENT = LiveReport(
    "language_engagement",
    ANALYTICS,
    Summary(
        ("language",),
        {"avg_engagement": Mean("engagement"), "total_engagement": Total("engagement")},
    ),
)
LOCATION_FOLLOWERS = LiveReport(
    "location_followers",
    ANALYTICS,
    Summary(("location",), {"total_followers": Total("followers")}),
    "total_followers",
)
USER_ENGAGEMENT = LiveReport(
    "user_engagement",
    ANALYTICS,
    Summary(("username",), {"total_engagement": Total("engagement")}),
    "total_engagement",
)

LIVE_REPORTS = (
    USER_POSTS,
    AVERAGE_COUNTS,
    HASHTAG_POSTS,
    LANGUAGE_ENGAGEMENT,
    LOCATION_FOLLOWERS,
    USER_ENGAGEMENT,
)


def get_topic_reports(topic: Topic) -> list[LiveReport]:
    return [report for report in LIVE_REPORTS if report.topic == topic]


def decode_report_records(
    messages: DataFrame, reports: Sequence[LiveReport]
) -> DataFrame:
    """Return arrival times and only the decoded fields needed by ``reports``, which must share a topic."""
    fields = sorted({name for report in reports for name in report.summary.inputs})
    return decode(messages, reports[0].topic, fields).select("arrived_at", *fields)


class ReportTables:
    """Output tables for one live report: per-batch metrics and, for a running report, cumulative totals."""

    def __init__(self, spark: SparkSession, job_folder: str, report: LiveReport):
        self.report = report
        folder = f"{job_folder}/reports/{report.name}"
        key_fields = [
            f"{name} {report.topic.schema[name].dataType.simpleString()}"
            for name in report.summary.keys
        ]
        batch_fields = (
            ["batch_id bigint", "position int"]
            if report.ranked_by
            else ["batch_id bigint"]
        )
        metric_fields = [
            f"{name} {measure.type}"
            for name, measure in report.summary.measures.items()
        ]
        partial_fields = [f"{name} bigint" for name in report.summary.parts()]
        self.by_batch = BatchTable(
            spark,
            f"{folder}/by_batch",
            ", ".join(batch_fields + key_fields + metric_fields),
        )
        self._partials = MergeTable(
            spark,
            f"{folder}/totals",
            ", ".join(key_fields + partial_fields),
            report.summary.combine,
        )

    def add(self, records: DataFrame, batch_id: int) -> None:
        partials = self.report.summary.partials(records)
        if self.report.running:
            partials = self._partials.append(partials, batch_id)
        metrics = self.by_batch.append(self._figures(partials, batch_id), batch_id)
        if log.isEnabledFor(logging.INFO):
            lines = first_lines(metrics.drop("batch_id"), TOP_LIST_LENGTH)
            log.info("%s of batch %d\n%s", self.report.name, batch_id, "\n".join(lines))

    def totals(self) -> DataFrame:
        return self.report.summary.finish(self._partials.read())

    def _figures(self, partials: DataFrame, batch_id: int) -> DataFrame:
        summary = self.report.summary
        ranked_by = self.report.ranked_by
        metrics = summary.finish(partials)
        if ranked_by:
            metrics = top_k(
                metrics,
                TOP_LIST_LENGTH,
                build_descending_order(ranked_by, *summary.keys),
            )
        return metrics.select(lit(batch_id).cast("bigint").alias("batch_id"), "*")


class RunningReports(TopicJob):
    """Writes one topic's live reports for every batch and maintains their cumulative metrics."""

    def __init__(self, topics: Topics, folder: str, *reports: LiveReport):
        super().__init__(topics, folder, reports[0].topic)
        self.tables = [
            ReportTables(self.spark, folder, replace(report, running=True))
            for report in reports
        ]

    def records(self, messages: DataFrame) -> DataFrame:
        return decode_report_records(
            messages, [tables.report for tables in self.tables]
        ).drop("arrived_at")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) if len(self.tables) > 1 else nullcontext():
            side_by_side(
                self.spark,
                [partial(tables.add, batch, batch_id) for tables in self.tables],
            )

    def result(self) -> DataFrame:
        """Return the first report's cumulative metrics."""
        return self.tables[0].totals()


class IntervalTopLists(TopicJob):
    """Maintains a topic's ranked reports per UTC arrival hour.

    Each batch updates the totals for the hours it spans, then recomputes and upserts their top-k lists.
    """

    LIST = ("interval_start", "report")
    TOTALS = "interval_start timestamp, report string, name string, measure bigint"
    LISTS = "interval_start timestamp, report string, position int, name string, measure bigint"

    def __init__(self, topics: Topics, folder: str, topic: Topic):
        super().__init__(topics, folder, topic)
        self.totals = MergeTable(self.spark, f"{folder}/totals", self.TOTALS, self._sum)
        self.lists = UpsertTable(
            self.spark, f"{folder}/lists", self.LISTS, [*self.LIST, "position"]
        )

    def records(self, messages: DataFrame) -> DataFrame:
        ranked = [
            report for report in get_topic_reports(self.topic) if report.ranked_by
        ]
        return decode_report_records(messages, ranked).select(
            hour_start(epoch_hour("arrived_at")).alias("interval_start"),
            inline(array(*map(self._entry, ranked))),
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch_totals = self.totals.append(self._sum(batch), batch_id)
        hour_bounds = batch_totals.agg(
            *[agg(epoch_hour("interval_start")) for agg in (F.min, F.max)]
        ).first()
        affected_totals = self.totals.read().filter(
            col("interval_start").between(
                *[hour_start(lit(hour)) for hour in hour_bounds]
            )
        )
        top_lists = top_k_per_group(
            affected_totals,
            self.LIST,
            TOP_LIST_LENGTH,
            build_descending_order("measure", "name"),
        )
        self.lists.append(top_lists, batch_id)

    def result(self) -> DataFrame:
        return self.lists.read()

    def _sum(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.LIST, "name").agg(F.sum("measure").alias("measure"))

    @staticmethod
    def _entry(report: LiveReport) -> Column:
        """Build a struct holding one record's contribution to a ranked report."""
        measure = report.summary.measures[report.ranked_by]
        increment = col(measure.column) if isinstance(measure, Total) else lit(1)
        return struct(
            lit(report.name).alias("report"),
            col(*report.summary.keys).alias("name"),
            increment.cast("bigint").alias("measure"),
        )


def stream_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per user on the processed topic."""
    return RunningReports.over(spark, data_dir, USER_POSTS).catch_up().result()


def stream_avg_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean retweets and likes on the processed topic, weighting all values equally regardless of batch."""
    return RunningReports.over(spark, data_dir, AVERAGE_COUNTS).catch_up().result()


def stream_hashtag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by first hashtag on the processed topic, and rank every hashtag."""
    counts = RunningReports.over(spark, data_dir, HASHTAG_POSTS).catch_up().result()
    ranked = apply_chunked_window(
        counts, [], build_descending_order("count", "hashtags"), ahead=rows_before()
    )
    return ranked.select("hashtags", "count", (col("ahead") + 1).alias("position"))


def stream_language_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and total engagement per language on the analytics topic."""
    return RunningReports.over(spark, data_dir, LANGUAGE_ENGAGEMENT).catch_up().result()


def stream_location_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum follower counts per location on the analytics topic, once per message."""
    return RunningReports.over(spark, data_dir, LOCATION_FOLLOWERS).catch_up().result()


def stream_user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total engagement per screen name on the analytics topic."""
    return RunningReports.over(spark, data_dir, USER_ENGAGEMENT).catch_up().result()


def stream_interval_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly top-k lists: users and hashtags by post count, locations by followers, users by engagement."""
    jobs = [
        IntervalTopLists.over(spark, data_dir, topic)
        for topic in (PROCESSED, ANALYTICS)
    ]
    run_concurrently(jobs)
    return union_by_name(job.result() for job in jobs)
