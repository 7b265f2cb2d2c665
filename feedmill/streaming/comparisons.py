"""Compare the results and performance of streaming and batch processing."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, zeroifnull

from feedmill.operators.records import decode
from feedmill.operators.summaries import Mean, RowCount, Summary
from feedmill.runtime import cached, side_by_side, create_small_dataframe, new_work_dir
from feedmill.schemas import ANALYTICS, PROCESSED, Topic
from feedmill.sources import files
from feedmill.sources.topics import FolderTopics, Topics
from feedmill.streaming.ingest import TopicIngest
from feedmill.streaming.reports import (
    LiveReport,
    RunningReports,
    decode_report_records,
    get_topic_reports,
)

HASHTAG_LIKES = LiveReport(
    "hashtag_likes",
    PROCESSED,
    Summary(("hashtags",), {"count": RowCount(), "avg_likes": Mean("likes")}),
    running=True,
)

TIMINGS_SCHEMA = "topic string, mode string, posts bigint, report_rows bigint, seconds double, posts_per_second double"


def batch_stream_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streaming hashtag metrics with the same metrics computed in batch over the ingested table.

    ``surplus`` is the number of duplicate and rejected messages counted in the live report.
    """
    ingest = TopicIngest.over(
        spark, data_dir, PROCESSED, reports=[HASHTAG_LIKES]
    ).catch_up()
    stream_stats = ingest.reports[HASHTAG_LIKES.name].totals()
    batch_stats = HASHTAG_LIKES.summary.of(ingest.result())
    return stream_stats.join(
        batch_stats,
        stream_stats["hashtags"].eqNullSafe(batch_stats["hashtags"]),
        "left",
    ).select(
        stream_stats["hashtags"],
        stream_stats["count"].alias("stream_count"),
        zeroifnull(batch_stats["count"]).alias("batch_count"),
        (stream_stats["count"] - zeroifnull(batch_stats["count"])).alias("surplus"),
        stream_stats["avg_likes"].alias("stream_avg_likes"),
        batch_stats["avg_likes"].alias("batch_avg_likes"),
    )


def reports_in_batch_mode(topics: Topics, topic: Topic, folder: str) -> list[DataFrame]:
    """Compute and write the topic's live reports over all its messages in a single batch job."""
    with cached(
        decode_report_records(topics.read(topic), get_topic_reports(topic))
    ) as records:
        write_tasks = [
            partial(files.write, report.summary.of(records), f"{folder}/{report.name}")
            for report in get_topic_reports(topic)
        ]
        return side_by_side(topics.spark, write_tasks)


def reports_in_streaming_mode(
    topics: Topics, topic: Topic, folder: str
) -> list[DataFrame]:
    """Compute and write the topic's live reports in a single streaming query."""
    job = RunningReports(topics, folder, *get_topic_reports(topic)).catch_up()
    return [tables.totals() for tables in job.tables]


MODES: dict[str, Callable[[Topics, Topic, str], list[DataFrame]]] = {
    "batch": reports_in_batch_mode,
    "streaming": reports_in_streaming_mode,
}


def benchmark_modes(topics: Topics, folder: str) -> DataFrame:
    """Run each topic's reports in both modes sequentially and measure the wall-clock time of each run."""
    timings = []
    for topic in (PROCESSED, ANALYTICS):
        # Decode once up front so that warm-up cost does not skew the timing of the first mode.
        post_count = (
            decode(topics.read(topic), topic).agg(count("well_formed")).first()[0]
        )
        for mode, run_reports in MODES.items():
            timer_start = time.perf_counter()
            reports = run_reports(topics, topic, f"{folder}/{topic.name}/{mode}")
            report_rows = sum(
                side_by_side(topics.spark, [report.count for report in reports])
            )
            elapsed_seconds = time.perf_counter() - timer_start
            timings.append(
                {
                    "topic": topic.name,
                    "mode": mode,
                    "posts": post_count,
                    "report_rows": report_rows,
                    "seconds": elapsed_seconds,
                    "posts_per_second": post_count / elapsed_seconds,
                }
            )
    return create_small_dataframe(topics.spark, timings, TIMINGS_SCHEMA)


def mode_timing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure run time and throughput (posts per second) of the six live reports in batch and streaming mode."""
    return benchmark_modes(
        FolderTopics(spark, data_dir), new_work_dir(spark, "mode-timing")
    )
