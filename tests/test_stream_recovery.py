"""Test that streaming jobs produce the same results across micro-batches, restarts and batch replays."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedmill.operators.columns import union_by_name
from feedmill.schemas import (
    ANALYTICS,
    ANALYTICS_DATA,
    PROCESSED,
    PROCESSED_TWEETS,
    RAW,
    TOPICS,
    Table,
)
from feedmill.sources import files
from feedmill.sources.topics import FolderTopics
from feedmill.sources.warehouse import FolderWarehouse
from feedmill.streaming import alerts, ingest, post_time, quarantine, reports, upserts
from feedmill.streaming.jobs import StreamJob, run_concurrently
from feedmill.streaming.landing import LandingJob
from feedmill.streaming.outputs import BatchTable, HistoryTable, MergeTable, UpsertTable
from feedmill.streaming.topic_join import TopicJoin
from tests.samples import at
from tests.support import (
    assert_same_rows,
    delete_last_commit,
    make_dataframe,
    run_ahead,
)

# Maps each reference SQL name to the jobs, as (class, *args), whose combined output should match it.
CASES = {
    "stream_raw_ingest": [(ingest.TopicIngest, RAW)],
    "stream_analytics_dedup": [(ingest.AnalyticsPostIngest,)],
    "stream_rejected_messages": [(LandingJob, quarantine.rejected_messages)],
    "stream_avg_metrics": [(reports.RunningReports, reports.AVERAGE_COUNTS)],
    "stream_user_engagement": [(reports.RunningReports, reports.USER_ENGAGEMENT)],
    "stream_interval_top_lists": [
        (reports.IntervalTopLists, PROCESSED),
        (reports.IntervalTopLists, ANALYTICS),
    ],
    "stream_hourly_engagement": [(post_time.HourlyEngagement,)],
    "exact_hashtag_authors": [(post_time.DailyHashtagAuthors,)],
    "stream_sliding_hashtags": [(post_time.SlidingHashtags,)],
    "stream_user_sessions": [(post_time.UserSessions,)],
    "stream_topic_join": [(TopicJoin,)],
    "stream_follower_jumps": [(alerts.FollowerChangeAlerts,)],
    "stream_engagement_alerts": [(alerts.EngagementAlerts, ANALYTICS_DATA)],
    "processed_counts_upsert": [(upserts.CountsUpsert, PROCESSED_TWEETS)],
    "user_summary_incremental": [(upserts.UserSummaryUpsert, ANALYTICS_DATA)],
    "stream_profile_upsert": [(upserts.ProfileUpsert, ANALYTICS_DATA)],
}


def build_jobs(
    case_name: str, topics: FolderTopics, data_dir: str, work_dir: Path
) -> list[StreamJob]:
    def resolve_arg(arg):
        return (
            FolderWarehouse(topics.spark, data_dir).read(arg)
            if isinstance(arg, Table)
            else arg
        )

    return [
        job_cls(topics, f"{work_dir}/job-{index}", *map(resolve_arg, args))
        for index, (job_cls, *args) in enumerate(CASES[case_name])
    ]


@pytest.fixture(scope="module")
def replayed_results(request, spark, messy_data, tmp_path_factory):
    """Yield results after replaying three batches, delivered out of order unless a job requires arrival order."""
    root_dir = tmp_path_factory.mktemp("replays")

    def replay_case(session, name):
        source_topics = FolderTopics(session, messy_data)
        live_topics = FolderTopics(session, f"{root_dir}/{name}/topics")
        batch_index_col = sum(
            (col("arrived_at") >= at(seconds)).cast("int") for seconds in (6000, 24_001)
        )

        def deliver_and_run(batch_index: int) -> list[StreamJob]:
            for topic in TOPICS:
                live_topics.append_log(
                    topic,
                    source_topics.read(topic).filter(batch_index_col == batch_index),
                )
            jobs = build_jobs(name, live_topics, messy_data, root_dir / name)
            run_concurrently(jobs)
            return jobs

        needs_order = any(
            job.needs_arrival_order
            for job in build_jobs(name, source_topics, messy_data, root_dir / name)
        )
        first, second, third = (0, 1, 2) if needs_order else (2, 0, 1)
        deliver_and_run(first)
        for job in deliver_and_run(second):
            delete_last_commit(job.folder)
        return union_by_name(job.result() for job in deliver_and_run(third)).toArrow()

    with run_ahead(request, spark, replay_case) as futures:
        yield futures


def test_batch_table_ignores_uncommitted_batch_until_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), 0)
    table.append(spark.range(10, 11), 1)
    (tmp_path / "1" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(0,), (1,)])

    table.append(spark.range(10, 12), 1)

    assert_same_rows(table.read(), [(0,), (1,), (10,), (11,)])
    assert_same_rows(table.read(before=1), [(0,), (1,)])


def test_merge_table_compacts_old_batches_without_double_counting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(MergeTable, "FAN_IN", 2)
    table = MergeTable(
        spark, str(tmp_path), "id bigint", lambda df: df.agg(F.sum("id").alias("id"))
    )

    table.initialize(make_dataframe(spark, "id bigint", [(100_000,)]).coalesce(1))
    for batch_id in [0, 1, 1, 2, 3, 3, 4]:
        table.append(
            make_dataframe(spark, "id bigint", [(10**batch_id,)]).coalesce(1), batch_id
        )

    assert_same_rows(table.read(), [(111_111,)])
    assert_same_rows(table.read(before=3), [(100_111,)])
    assert_same_rows(table.unmerged(), [(100_000,), (1111,), (10_000,)])


def test_running_stream_resolves_batch_paths_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(MergeTable, "FAN_IN", 2)
    monkeypatch.delattr(files, "finished_outputs")
    table = HistoryTable(spark, str(tmp_path), "id bigint", "id")

    for batch_id in range(5):
        table.append(
            spark.range(9 - batch_id, 10 - batch_id, numPartitions=1), batch_id
        )

    assert_same_rows(table.read(before=5), zip(range(5, 10)))
    assert {Path(file).parent.name for file in table.read(before=5).inputFiles()} == {
        "0_to_3",
        "4_to_4",
    }


def test_upsert_table_keeps_latest_row_per_key(spark, tmp_path):
    schema = "name string, likes int"
    table = UpsertTable(spark, str(tmp_path), schema, ["name"])

    table.append(make_dataframe(spark, schema, [("a", 5), ("b", 5), (None, 5)]), 0)
    table.append(make_dataframe(spark, schema, [("a", None), (None, 1)]), 1)

    assert_same_rows(table.read(), [("a", None), ("b", 5), (None, 1)])
