"""Test publishing export files to topics."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from feedmill.audits.post_files import post_file_audit
from feedmill.audits.topics import find_offset_gaps
from feedmill.plans.end_to_end import files_to_summaries
from feedmill.plans.publish import (
    PublishReport,
    post_messages,
    publish,
    publish_post_files,
    read_post_files,
    read_posts,
)
from feedmill.schemas import ANALYTICS, ARRIVAL_ORDER, AUTHOR_SCHEMA, PROCESSED, TOPICS
from feedmill.sources import post_files
from feedmill.sources.topics import FolderTopics
from tests.samples import INT_MAX, at, post, record, write_data
from tests.support import assert_same_rows, records, run_reference_sql


def write_export_file(
    export_dir: Path, file_name: str, body: str | list, seconds: int = 0
) -> None:
    """Write an export file with its modification time set to `seconds` after the stream start time."""
    export_dir.mkdir(exist_ok=True)
    (export_dir / file_name).write_text(
        body if isinstance(body, str) else json.dumps(body, indent=2), encoding="utf-8"
    )
    os.utime(export_dir / file_name, (at(seconds).timestamp(),) * 2)


def with_parsed_values(messages_df) -> list[tuple]:
    return [
        tuple({**row, "msg_value": json.loads(row["msg_value"])}.values())
        for row in records(messages_df)
    ]


@pytest.mark.parametrize("data", ["typical_data", "messy_data"])
def test_each_publishable_exported_post_produces_three_messages(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for row in records(run_reference_sql("file_posts", data_dir)):
        if row["publishable"]:
            nested_post = {
                **row,
                "user": {
                    **{name: row[name] for name in AUTHOR_SCHEMA.names},
                    "id_str": row["user_id"],
                },
            }
            for topic in TOPICS:
                payload = record(nested_post, topic)
                envelope = (
                    row["file_name"],
                    topic.name,
                    topic.key_prefix + row["id_str"],
                    payload,
                )
                optional_values = map(
                    payload.get, ["hashtags", "engagement", "location"]
                )
                expected.append(
                    (*envelope, row["screen_name"], row["created_at"], *optional_values)
                )

    assert_same_rows(with_parsed_values(publish_post_files(spark, data_dir)), expected)


def test_each_publishable_collected_post_produces_three_messages(spark, messy_data):
    posts = records(run_reference_sql("publishable_posts", messy_data))

    expected = [
        (t.name, t.key_prefix + row["id_str"], record(row, t))
        for row in posts
        for t in TOPICS
    ]
    assert_same_rows(with_parsed_values(post_messages(spark, messy_data)), expected)


def test_malformed_files_and_rejected_posts_are_quarantined_with_reason(
    spark, tmp_path
):
    invalid_posts = [
        post(None),
        post("2", user=None),
        post("3", retweet_count="1"),
        post("4", favorite_count=INT_MAX),
    ]
    write_export_file(
        tmp_path / "in", "100% good+new.json", [post("1"), *invalid_posts]
    )
    write_export_file(
        tmp_path / "in", "cut.json", json.dumps([post("5"), post("6")])[:-9]
    )
    write_export_file(tmp_path / "in", "empty.json", "")
    write_export_file(tmp_path / "in", "notes.txt", "not an export")
    topics = FolderTopics(spark, f"{tmp_path}/topics")

    report = publish(f"{tmp_path}/in", topics, f"{tmp_path}/quarantine")

    assert report == PublishReport(broken_files=2, posts_read=5, posts_published=1)
    assert [topics.read(topic).first().msg_key for topic in TOPICS] == [
        "raw_1",
        "proc_1",
        "analytics_1",
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_same_rows(
        quarantine_df.filter("reason = 'broken_file'").select("file_name"),
        [("cut.json",), ("empty.json",)],
    )
    rejected_by_reason = {
        row["reason"]: json.loads(row["content"])
        for row in records(quarantine_df.dropna(subset="position"))
    }
    assert rejected_by_reason == dict(
        zip(["no_id", "no_user", "no_count", "count_overflow"], invalid_posts)
    )


def test_file_queries_use_last_value_of_duplicate_json_keys(spark, tmp_path):
    suffixes = [
        '"user": 5',
        '"hashtags": "x"',
        '"user": "{}"',
        '"user": [], "user": {"screen_name": "bo"}',
    ]
    body = ", ".join(
        f"{json.dumps(post(str(post_id)))[:-1]}, {suffix}}}"
        for post_id, suffix in enumerate(suffixes)
    )
    data_dir = write_data(
        tmp_path,
        post_files=[{"file_name": "a.json", "written_at": at(0), "body": f"[{body}]"}],
    )

    assert_same_rows(
        read_post_files(spark, data_dir).select(
            "id_str", "has_user", "screen_name", "hashtags"
        ),
        [
            ("0", False, None, ["#tea"]),
            ("1", True, "ada", None),
            ("2", False, None, ["#tea"]),
            ("3", True, "bo", ["#tea"]),
        ],
    )
    assert_same_rows(
        post_file_audit(spark, data_dir).select("rejected_posts", "publishable_posts"),
        [(2, 2)],
    )
    raw_df = (
        publish_post_files(spark, data_dir)
        .filter("topic = 'raw_tweets'")
        .select("msg_key", "author", "hashtag")
    )
    assert_same_rows(raw_df, [("raw_1", "ada", "NoHashtag"), ("raw_3", "bo", "#tea")])
    summaries_df = files_to_summaries(spark, data_dir).select("name", "row_count")
    assert_same_rows(
        summaries_df, [("ada", 1), ("bo", 1), ("en", 2), ("NoHashtag", 1), ("#tea", 1)]
    )


def test_json_numbers_in_text_field_are_normalized(spark, tmp_path):
    write_export_file(
        tmp_path / "in",
        "a.json",
        '[{"text": 1.50}, {"text": 1e2}, {"text": 12345678901234567890}]',
    )

    posts_df = read_posts(spark, f"{tmp_path}/in", f"{tmp_path}/broken")

    assert_same_rows(
        posts_df.select("position", "text"),
        [(1, "1.5"), (2, "100.0"), (3, "12345678901234567890")],
    )


def test_malformed_files_are_quarantined_with_their_contents(spark, tmp_path):
    malformed_files = {
        "cut.json": '[{"id_str": "1"}, {"id',
        "object.json": "{}",
        "blank.json": " ",
        "no bytes+.json": "",
    }
    for file_name, body in {
        **malformed_files,
        "none.json": "[]",
        "good.json": [post("2")],
    }.items():
        write_export_file(tmp_path / "in", file_name, body)

    posts_df = read_posts(spark, f"{tmp_path}/in", f"{tmp_path}/broken")

    assert_same_rows(posts_df.select("file_name", "id_str"), [("good.json", "2")])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/broken").select("file_name", "body"),
        malformed_files.items(),
    )


def test_posts_in_one_large_file_are_parsed_by_multiple_tasks(
    tuned, tmp_path, monkeypatch
):
    monkeypatch.setattr(post_files, "ROW_GROUP_BYTES", 50_000)
    session = tuned(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    write_export_file(
        tmp_path / "in", "huge.json", [post(str(post_id)) for post_id in range(8000)]
    )
    topics = FolderTopics(session, f"{tmp_path}/topics")

    publish(f"{tmp_path}/in", topics, f"{tmp_path}/quarantine")

    posts_by_partition = read_posts(
        session, f"{tmp_path}/in", f"{tmp_path}/broken"
    ).groupBy(spark_partition_id())
    for grouped in (posts_by_partition, topics.read(PROCESSED).groupBy("partition_no")):
        partition_sizes = [size for _, size in grouped.count().collect()]
        assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2500


def test_messages_preserve_export_order_across_tasks_and_runs(tuned, tmp_path):
    topics = FolderTopics(
        tuned({"spark.sql.adaptive.coalescePartitions.enabled": "false"}),
        f"{tmp_path}/topics",
    )
    for i in range(20):
        posts = [post("same", retweet_count=3 * i + position) for position in range(3)]
        write_export_file(
            tmp_path / f"run-{i // 14}",
            f"{99 - i // 2}-{i % 2}.json",
            posts,
            seconds=i // 2,
        )

    for run in ("run-0", "run-1"):
        publish(f"{tmp_path}/{run}", topics, f"{tmp_path}/quarantine")

    messages = records(topics.read(PROCESSED).orderBy(*ARRIVAL_ORDER))
    assert [json.loads(row["msg_value"])["retweets"] for row in messages] == list(
        range(60)
    )
    assert len({row["partition_no"] for row in messages}) > 2
    assert find_offset_gaps(topics).isEmpty()


def test_publish_raises_on_write_failure(spark, tmp_path):
    write_export_file(tmp_path / "in", "posts.json", [post("1")])
    topics = FolderTopics(spark, str(tmp_path))
    (tmp_path / "blocked").write_text("a file where a folder should be")

    with pytest.raises(Py4JJavaError, match="blocked"):
        publish(
            f"{tmp_path}/in",
            FolderTopics(spark, f"{tmp_path}/blocked"),
            f"{tmp_path}/quarantine",
        )
    with pytest.raises(FileNotFoundError, match=ANALYTICS.name):
        topics.stream(ANALYTICS)
