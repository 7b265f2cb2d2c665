"""Boundary tests for the time-based streaming jobs, using a few messages split across micro-batches."""

from __future__ import annotations

from collections import Counter
from itertools import count, takewhile

from pyspark.sql.functions import col

from feedmill.schemas import ANALYTICS, PROCESSED, RAW
from feedmill.sources.files import load
from feedmill.sources.topics import FolderTopics
from feedmill.streaming.alerts import FollowerChangeAlerts
from feedmill.streaming.dated import DatePartitionedIngest
from feedmill.streaming.post_time import HourlyEngagement, UserSessions
from feedmill.streaming.topic_join import TopicJoin
from feedmill.streaming.upserts import CountsUpsert
from tests.samples import at, make_message, time_text, write_data
from tests.support import (
    assert_same_rows,
    delete_last_commit,
    send_messages,
    run_reference_sql,
)

SECONDS_PER_DAY = 86_400


def test_messages_delayed_over_one_hour_are_always_counted_as_late(topics, tmp_path):
    fields = {"timestamp": time_text(at(0)), "language": "en", "engagement": 10}
    job = HourlyEngagement(topics, f"{tmp_path}/state")

    send_messages(
        topics,
        ANALYTICS,
        [
            make_message(n, fields, seconds=delay)
            for n, delay in enumerate([-5, 3600, 3600.001])
        ],
    )
    job.catch_up()
    send_messages(
        topics, ANALYTICS, [make_message(3, fields, seconds=30 * SECONDS_PER_DAY)]
    )

    assert_same_rows(job.catch_up().result(), [(at(0), "en", 2, 2, 20, 10.0)])
    assert_same_rows(job.late_messages().select("msg_offset"), [(2,), (3,)])


def test_late_post_merges_sessions_at_exact_30_minute_gap(topics, tmp_path):
    def make_post(seconds: int) -> dict:
        return {
            "id_str": str(seconds),
            "user_id": "7",
            "created_at": time_text(at(seconds)),
            "retweet_count": 2,
        }

    job = UserSessions(topics, f"{tmp_path}/state")
    send_messages(
        topics,
        RAW,
        [make_message(seconds, make_post(seconds)) for seconds in (0, 3600, 5401)],
    )
    assert job.catch_up().result().count() == 3

    send_messages(topics, RAW, [make_message(9 * SECONDS_PER_DAY, make_post(1800))])

    assert_same_rows(
        job.catch_up().result(),
        [("7", at(0), at(3600), 3, 6), ("7", at(5401), at(5401), 1, 2)],
    )


def test_join_keeps_unmatched_row_until_match_arrives_within_ten_minutes(
    topics, tmp_path
):
    job = TopicJoin(topics, f"{tmp_path}/state")
    send_messages(
        topics,
        PROCESSED,
        [make_message(0, {}, "proc_1", 3300), make_message(1, {}, "proc_2", 3300)],
    )
    send_messages(topics, ANALYTICS, [])
    assert_same_rows(
        job.catch_up().result().select("tweet_id", "analytics_offset"),
        [("1", None), ("2", None)],
    )

    send_messages(
        topics,
        ANALYTICS,
        [
            make_message(5, {}, "analytics_1", 3900),
            make_message(6, {}, "analytics_2", 3900.001),
        ],
    )

    assert_same_rows(
        job.catch_up().result().select("tweet_id", "analytics_offset"),
        [("1", 5), ("2", None)],
    )


def test_stale_messages_do_not_trigger_or_suppress_follower_alerts(topics, tmp_path):
    def make_follower_message(offset: int, event_seconds: int, followers: int) -> dict:
        return make_message(
            offset,
            {
                "user_id": "7",
                "timestamp": time_text(at(event_seconds)),
                "followers": followers,
            },
        )

    job = FollowerChangeAlerts(topics, f"{tmp_path}/state")
    send_messages(
        topics,
        ANALYTICS,
        [
            make_follower_message(0, 50, 200),
            make_follower_message(1, 60, 219),
            make_follower_message(2, 70, 200),
        ],
    )
    job.catch_up()
    send_messages(
        topics,
        ANALYTICS,
        [
            make_follower_message(3, 10, 5),
            make_follower_message(4, 70, 900),
            make_follower_message(5, 80, 180),
        ],
    )

    assert_same_rows(job.catch_up().result(), [("7", at(80), 200, 180, -20)])


def test_message_from_lagging_partition_updates_and_retracts_alerts(topics, tmp_path):
    def make_follower_message(offset: int, event_seconds: int, followers: int) -> dict:
        return make_message(
            offset,
            {
                "user_id": "7",
                "timestamp": time_text(at(event_seconds)),
                "followers": followers,
            },
        )

    job = FollowerChangeAlerts(topics, f"{tmp_path}/state")
    send_messages(
        topics,
        ANALYTICS,
        [
            make_follower_message(10, 10, 100),
            make_follower_message(30, 30, 200),
            make_follower_message(50, 50, 300),
        ],
    )
    assert_same_rows(
        job.catch_up().result(),
        [("7", at(30), 100, 200, 100), ("7", at(50), 200, 300, 100)],
    )

    send_messages(
        topics, ANALYTICS, [{**make_follower_message(20, 40, 105), "partition_no": 1}]
    )

    assert_same_rows(job.catch_up().result(), [("7", at(50), 105, 300, 195)])


def test_follower_alerts_are_unchanged_when_odd_partitions_lag_one_batch(
    spark, topics, typical_data, tmp_path
):
    messages_df = FolderTopics(spark, typical_data).read(ANALYTICS)
    delivery_batch = (col("arrived_at") >= at(SECONDS_PER_DAY)).cast("int") + col(
        "partition_no"
    ) % 2
    job = FollowerChangeAlerts(topics, f"{tmp_path}/state")

    for batch in range(3):
        topics.append_log(ANALYTICS, messages_df.filter(delivery_batch == batch))
        job.catch_up()

    assert_same_rows(
        job.result(), run_reference_sql("stream_follower_jumps", typical_data)
    )


def test_join_stores_unmatched_rows_and_rewrites_only_affected_partitions(
    spark, topics, tmp_path
):
    job = TopicJoin(topics, f"{tmp_path}/state")
    send_messages(
        topics,
        PROCESSED,
        [
            make_message(0, {}, "proc_1", 0),
            make_message(1, {}, "proc_2", SECONDS_PER_DAY),
        ],
    )
    send_messages(topics, ANALYTICS, [])
    files_before = set(job.catch_up().result().inputFiles())

    send_messages(
        topics, ANALYTICS, [make_message(5, {}, "analytics_2", SECONDS_PER_DAY - 600)]
    )

    stored_df = spark.read.parquet(job.catch_up().path)
    assert_same_rows(
        stored_df.select("tweet_id", "analytics_offset"), [("1", None), ("2", 5)]
    )
    assert (
        len(files_before) == 2 and len(files_before & set(stored_df.inputFiles())) == 1
    )


def test_reading_upserted_table_shuffles_only_changed_rows(
    tuned, topics, typical_data, tmp_path
):
    session = tuned(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    initial_df = load(session, typical_data, "processed_tweets")
    send_messages(
        topics,
        PROCESSED,
        [
            make_message(0, {"tweet_id": initial_df.first().tweet_id, "likes": -7}),
            make_message(1, {"tweet_id": "new"}),
        ],
    )

    upserted_df = (
        CountsUpsert(
            FolderTopics(session, topics.data_dir), f"{tmp_path}/state", initial_df
        )
        .catch_up()
        .result()
    )

    statuses = Counter(row.status for row in upserted_df.collect())
    assert statuses == {
        "updated": 1,
        "inserted": 1,
        "unchanged": initial_df.count() - 1,
    }
    plan = upserted_df._jdf.queryExecution().executedPlan()
    shuffles = [
        node
        for node in takewhile(bool, map(plan.p, count()))
        if node.nodeName() == "Exchange"
    ]
    assert (
        sum(node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles)
        == 3
    )


def test_last_hour_query_prunes_earlier_date_partitions(spark, topics, tmp_path):
    timestamps = [
        time_text(at(-SECONDS_PER_DAY)),
        "Fri Dec 31 23:59:59 -1800 9999",
        "soon",
    ]
    history = [
        {"id": 10 * i, "timestamp": timestamp}
        for i, timestamp in enumerate(timestamps, start=1)
    ]
    data_dir = write_data(tmp_path / "data", analytics_data=history)
    job = DatePartitionedIngest(
        topics, f"{tmp_path}/state", load(spark, data_dir, "analytics_data")
    )
    send_messages(
        topics,
        ANALYTICS,
        [make_message(n, {"timestamp": time_text(at(-n))}) for n in (0, 1)]
        + [make_message(2, "{cut")],
    )
    delete_last_commit(job.catch_up().folder)

    assert_same_rows(
        job.catch_up().result().select(col("id") > 30, "msg_offset"),
        [(True, 0), (True, 1), *[(False, None)] * 3],
    )
    assert_same_rows(job.quarantine.read().select("reason"), [("malformed",)])

    # Corrupt the earlier partition's file so that the query fails if it is scanned.
    (earlier_file,) = tmp_path.glob("state/**/post_date=2025-01-13/*.parquet")
    earlier_file.write_bytes(b"spoilt")
    assert_same_rows(
        job.recent(as_of=at(3600)).select("timestamp"),
        [(timestamps[1],), (time_text(at(0)),)],
    )
