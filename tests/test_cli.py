"""End-to-end tests for the CLI commands, from exported files to printed reports."""

from __future__ import annotations

import json

import pytest

from feedmill import cli
from feedmill.catalog import discover_queries
from feedmill.sources.warehouse import FolderWarehouse
from tests.samples import author, post
from tests.support import assert_same_rows, run_reference_sql


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command on the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    monkeypatch.setattr(cli, "log_to_console", lambda: None)

    def run_command(command: str) -> str:
        cli.main(command.split())
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def exported(tmp_path) -> str:
    posts = [
        post("1"),
        post("1"),
        post("2", user=author(screen_name="bo"), favorite_count=40),
        post(None),
    ]
    (tmp_path / "posts.json").write_text(json.dumps(posts), encoding="utf-8")
    return f"{tmp_path}/posts.json"


def test_pipeline_stages_run_in_sequence(run, exported, tmp_path):
    stream_args = f"--topics {tmp_path}/topics --state {tmp_path}/state"
    warehouse_args = f"--warehouse {tmp_path}/warehouse"

    assert "3 of 4 posts published" in run(f"publish {exported} {stream_args}")
    assert "|raw_tweets|0|3|0|1|2|2|" in run(
        f"ingest {stream_args} {warehouse_args}"
    ).replace(" ", "")
    assert "total_engagement 1 bo 1 100 100.0 41 2 ada" in " ".join(
        run(f"report {warehouse_args}").split()
    )
    assert "streaming: 3 posts" in run(
        f"metrics {warehouse_args} --as-of 2025-01-14T10:00+01:00"
    )
    assert "|ada|2|" in run(f"watch user_posts {stream_args}").replace(" ", "")
    assert "|bo|2|200|" in run(
        f"watch user_summary {stream_args} {warehouse_args}"
    ).replace(" ", "")
    assert "|after|total|7|" in run(
        f"compact {tmp_path}/compacted {warehouse_args}"
    ).replace(" ", "")


def test_run_all_writes_summaries_to_warehouse(spark, run, exported, tmp_path):
    run(
        f"run-all {exported} --topics {tmp_path}/data --warehouse {tmp_path}/data --state {tmp_path}/state"
    )

    summary_df = FolderWarehouse(spark, f"{tmp_path}/data").read("user_metrics_summary")
    assert_same_rows(summary_df, [("ada", 2, 200, 100.0, 6), ("bo", 1, 100, 100.0, 41)])


def test_query_writes_result_to_output_path(spark, run, messy_data, tmp_path):
    run(f"query location_stats {messy_data} --output {tmp_path}/result")

    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        run_reference_sql("location_stats", messy_data),
    )


def test_list_prints_every_query_with_description(run):
    descriptions = dict(line.split(": ", 1) for line in run("list").splitlines())

    assert descriptions.keys() == discover_queries().keys()


def test_missing_input_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="no table analytics_data"):
        run(f"metrics --warehouse {tmp_path}")
    with pytest.raises(SystemExit, match="no message log"):
        run(f"watch sessions --topics {tmp_path} --state {tmp_path}/state")
    with pytest.raises(SystemExit, match="give --warehouse"):
        run(f"watch profiles --topics {tmp_path} --state {tmp_path}/state")


def test_kafka_options_are_read_from_environment(spark, monkeypatch):
    # The broker address is a placeholder; no connection is made.
    monkeypatch.setenv("FEEDMILL_KAFKA_SECURITY_PROTOCOL", "SSL")

    topics = cli.open_topics(spark, "kafka://broker.example.org:9093")

    assert topics.options == {
        "kafka.bootstrap.servers": "broker.example.org:9093",
        "kafka.security.protocol": "SSL",
    }
