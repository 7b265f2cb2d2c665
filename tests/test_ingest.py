"""Tests for topic ingestion and the ingest service: ids, side outputs, row count summaries and failures."""

from __future__ import annotations

import json
import logging

import pytest
from pyspark.errors import StreamingQueryException

from feedmill.schemas import (
    ANALYTICS,
    ANALYTICS_DATA,
    PROCESSED,
    RAW,
    RAW_TWEETS,
    TOPICS,
)
from feedmill.sources.files import load
from feedmill.sources.topics import FolderTopics
from feedmill.sources.warehouse import FolderWarehouse
from feedmill.streaming.comparisons import mode_timing_comparison
from feedmill.streaming.drills import CRASH_MESSAGE, CrashingWarehouse
from feedmill.streaming.ingest import TopicIngest, stream_analytics_ingest
from feedmill.streaming.jobs import run_concurrently
from feedmill.streaming.service import IngestService, stream_progress_log
from tests.samples import author, make_message, post, record, make_rows, write_data
from tests.support import (
    assert_same_rows,
    delete_last_commit,
    records,
    send_messages,
    run_reference_sql,
    to_sorted_tuples,
    work_done,
)


def send_posts(topics: FolderTopics, posts: list[dict], first_offset: int = 0) -> None:
    for topic in TOPICS:
        send_messages(
            topics,
            topic,
            [
                make_message(n, record(nested_post, topic))
                for n, nested_post in enumerate(posts, first_offset)
            ],
        )


@pytest.mark.parametrize("data", ["typical_data", "messy_data"])
def test_analytics_ingest_stores_valid_messages_with_unique_ids(request, spark, data):
    data_dir = request.getfixturevalue(data)

    stored_df = stream_analytics_ingest(spark, data_dir)

    assert_same_rows(
        stored_df.drop("id"), run_reference_sql("storable_analytics_messages", data_dir)
    )
    ids = [row["id"] for row in records(stored_df)]
    assert min(ids) > 0 and len(set(ids)) == len(ids)


def test_summary_counts_each_row_once_with_null_and_duplicate_ids(spark, tmp_path):
    data_dir = write_data(
        tmp_path / "data",
        raw_tweets=make_rows("id_str", *zip([None, "0", *map(str, range(998))])),
    )
    service = IngestService(
        FolderTopics(spark, data_dir),
        FolderWarehouse(spark, data_dir),
        f"{tmp_path}/state",
    )
    service.run = lambda: None

    with work_done(spark) as metrics:
        summary_df = service.catch_up()

    assert metrics["rows_read"] == 1000
    assert_same_rows(
        summary_df.select("rows_before", "rows_after"), [(1000, 1000), (0, 0), (0, 0)]
    )


def test_ids_increase_across_batches_within_one_run(spark, topics, tmp_path):
    for batch in range(3):
        send_messages(
            topics, ANALYTICS, [make_message(10 * batch + i, {}) for i in range(4)]
        )
    rate_limited_topics = FolderTopics(spark, topics.data_dir, batch_bytes=1)

    job = TopicIngest(
        rate_limited_topics,
        f"{tmp_path}/state",
        ANALYTICS,
        table=ANALYTICS_DATA.traced(),
        reports=(),
    )

    offsets = [
        row["msg_offset"] for row in records(job.catch_up().result().orderBy("id"))
    ]
    assert job.batch_log.batch_count() == 3
    assert len(offsets) == 12 and offsets == sorted(offsets)


@pytest.mark.parametrize(
    ("ordered", "arrivals", "batches"), [(False, [9, 1, 5], 3), (True, [1, 9], 2)]
)
def test_keyed_ingest_reads_ordered_and_unordered_logs_in_bounded_batches(
    spark, topics, tmp_path, ordered, arrivals, batches
):
    for seconds in arrivals:
        send_messages(
            topics,
            RAW,
            [make_message(seconds, {"id_str": "1", "retweet_count": seconds})],
        )
    rate_limited_topics = FolderTopics(
        spark, topics.data_dir, batch_bytes=1, ordered=ordered
    )

    job = TopicIngest(rate_limited_topics, f"{tmp_path}/state", RAW).catch_up()

    assert_same_rows(job.result().select("id_str", "retweet_count"), [("1", 1)])
    assert job.batch_log.batch_count() == batches


def test_replayed_backlog_keeps_batch_boundaries_and_sequential_batch_ids(
    spark, topics, tmp_path
):
    def run_ingest(batch_bytes: int) -> TopicIngest:
        return TopicIngest(
            FolderTopics(spark, topics.data_dir, batch_bytes), f"{tmp_path}/state", RAW
        ).catch_up()

    send_messages(
        topics,
        RAW,
        [
            make_message(n, {"id_str": str(n % 2), "retweet_count": n})
            for n in (2, 1, 0)
        ],
    )
    delete_last_commit(run_ingest(batch_bytes=1).folder)
    send_messages(topics, RAW, [make_message(3, {"id_str": "3", "retweet_count": 3})])

    job = run_ingest(batch_bytes=2**40)

    assert_same_rows(
        job.result().select("id_str", "retweet_count"), [("0", 0), ("1", 1), ("3", 3)]
    )
    log_df = job.batch_log.read().select("batch_id", "messages", "appended")
    assert_same_rows(log_df, [(0, 1, 1), (1, 1, 1), (2, 1, 0), (3, 1, 1)])


def test_partial_batch_is_hidden_from_readers_and_counts_reconcile_after_restart(
    spark, topics, tmp_path
):
    send_posts(topics, [post(str(i)) for i in range(40)])
    warehouse = FolderWarehouse(spark, f"{tmp_path}/warehouse")
    crashing_job = TopicIngest(
        topics,
        f"{tmp_path}/state/{RAW.name}",
        RAW,
        CrashingWarehouse(spark, warehouse.data_dir),
    )
    with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
        crashing_job.catch_up()
    (uncommitted_dir,) = tmp_path.glob(f"warehouse/{RAW.name}.parquet/batch=*")
    (uncommitted_dir / "part-cut-off.parquet").write_bytes(b"PAR1")

    assert (
        warehouse.read(RAW_TWEETS).count()
        == load(spark, warehouse.data_dir, RAW.name).count()
        == 0
    )

    summary_df = IngestService(
        topics, warehouse, f"{tmp_path}/state", with_reports=False
    ).catch_up()
    assert_same_rows(
        summary_df.select("rows_before", "appended", "rows_after"), [(0, 40, 40)] * 3
    )


def test_ingest_writes_no_duplicates_after_checkpoint_loss(spark, topics, tmp_path):
    warehouse = FolderWarehouse(spark, f"{tmp_path}/warehouse")
    send_messages(topics, RAW, [make_message(0, {"id_str": "1"})])
    TopicIngest(topics, f"{tmp_path}/lost", RAW, warehouse).catch_up()
    send_messages(topics, RAW, [make_message(1, {"id_str": "2"})])

    TopicIngest(topics, f"{tmp_path}/new", RAW, warehouse).catch_up()

    assert_same_rows(warehouse.read(RAW_TWEETS).select("id_str"), [("1",), ("2",)])


def test_partial_analytics_batch_is_overwritten_on_restart(spark, topics, tmp_path):
    send_messages(
        topics, ANALYTICS, [make_message(i, {"engagement": i}) for i in range(40)]
    )

    def run_ingest(warehouse_cls: type[FolderWarehouse]) -> TopicIngest:
        return TopicIngest(
            topics,
            f"{tmp_path}/state",
            ANALYTICS,
            warehouse_cls(spark, f"{tmp_path}/warehouse"),
        ).catch_up()

    with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
        run_ingest(CrashingWarehouse)
    job = run_ingest(FolderWarehouse)

    assert_same_rows(job.result().select("engagement"), zip(range(40)))
    assert_same_rows(
        job.reports["language_engagement"].by_batch.read(), [(0, None, 19.5, 780)]
    )


def test_each_batch_reports_on_all_messages_and_logs_preview(topics, tmp_path, caplog):
    names = [f"user{i:02}" for i in range(25)] + ["user24"]
    duplicates = [
        record(post("1", user=author(screen_name=name)), PROCESSED) for name in names
    ]
    job = TopicIngest(topics, f"{tmp_path}/state", PROCESSED)

    with caplog.at_level(logging.INFO, "feedmill"):
        send_messages(
            topics, PROCESSED, [make_message(*args) for args in enumerate(duplicates)]
        )
        job.catch_up()
        send_messages(
            topics,
            PROCESSED,
            [
                make_message(30, '{"tweet_id": "cut'),
                make_message(31, {"likes": 8, "hashtags": "#b"}),
            ],
        )
        job.catch_up()

    batch_reports = {
        name: tables.by_batch.read() for name, tables in job.reports.items()
    }
    single_post_rows = [
        (0, position, name, 1) for position, name in enumerate(names[:19], start=2)
    ]
    assert_same_rows(
        batch_reports["user_posts"],
        [(0, 1, "user24", 2), *single_post_rows, (1, 1, None, 2)],
    )
    assert_same_rows(
        batch_reports["average_counts"], [(0, 26, 1.0, 2.0), (1, 2, None, 8.0)]
    )
    assert_same_rows(
        batch_reports["hashtag_posts"],
        [(0, 1, "#tea", 26), (1, 1, "#b", 1), (1, 2, None, 1)],
    )
    assert_same_rows(
        job.quarantine.read().select("msg_offset", "reason"),
        [(30, "malformed"), (31, "no_id")],
    )
    preview = job.batch_log.read().orderBy("batch_id").first().preview
    assert list(map(json.loads, preview)) == duplicates[:5]
    assert "26 messages, 0 rejected, 25 skipped, 1 appended" in caplog.text
    assert '{"position":1,"user":"user24","tweet_count":2}' in caplog.text


def test_one_failed_stream_stops_long_running_service(spark, topics, tmp_path):
    send_posts(topics, [post("1")])
    healthy_job = TopicIngest(topics, f"{tmp_path}/raw", RAW)
    failing_job = TopicIngest(
        topics,
        f"{tmp_path}/processed",
        PROCESSED,
        CrashingWarehouse(spark, f"{tmp_path}/crash"),
    )

    with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
        run_concurrently([healthy_job, failing_job], every="1 second")

    assert not spark.streams.active
    assert all(spark.conf.get(name, None) is None for name in healthy_job.settings)


def test_progress_log_tracks_backlog_to_zero(spark, messy_data):
    log = records(stream_progress_log(spark, messy_data).orderBy("batch_id"))

    for topic in TOPICS:
        backlog = FolderTopics(spark, messy_data).read(topic).count()
        batches = [entry for entry in log if entry["topic"] == topic.name]
        for entry in batches:
            backlog -= entry["rejected"] + entry["skipped"] + entry["appended"]
            assert entry["backlog"] == backlog
            assert entry["messages_per_second"] == pytest.approx(
                entry["messages"] / entry["seconds"]
            )
        assert len(batches) == 3 and backlog == 0
    raw_appended = sum(entry["appended"] for entry in log if entry["topic"] == RAW.name)
    assert raw_appended == run_reference_sql("stream_raw_ingest", messy_data).num_rows


def test_batch_and_streaming_modes_are_timed_on_same_workload(spark, messy_data):
    timings_df = mode_timing_comparison(spark, messy_data)

    assert [
        mode for _, mode in to_sorted_tuples(timings_df.select("topic", "mode"))
    ] == ["batch", "streaming"] * 2
    assert timings_df.select("topic", "posts", "report_rows").distinct().count() == 2
    assert all(
        row["posts_per_second"] * row["seconds"] == pytest.approx(row["posts"])
        for row in records(timings_df)
    )
