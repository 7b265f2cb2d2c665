"""Tests for batch job outputs, reruns and failure handling."""

from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from feedmill.plans.archive import DailyArchive, daily_archive_write
from feedmill.plans.batch_report import run_batch
from feedmill.plans.metrics import run_metrics, storage_metrics
from feedmill.plans.replay_cleanup import (
    remove_replay_duplicates,
    flag_replay_duplicates,
)
from feedmill.schemas import ANALYTICS_DATA, RAW_TWEETS, WAREHOUSE_TABLES
from feedmill.sources.files import load
from feedmill.sources.warehouse import FolderWarehouse, copy_tables
from tests.samples import at, post, time_text, write_data
from tests.support import assert_same_rows, make_dataframe, records, to_sorted_tuples

SUMMARY_TABLES = [
    "hashtag_metrics_summary",
    "language_metrics_summary",
    "user_metrics_summary",
]


def test_batch_job_propagates_write_failure(spark, messy_data, tmp_path):
    class FailingWarehouse(FolderWarehouse):
        def overwrite(self, name, df):
            raise OSError(f"no room for {name}")

    with pytest.raises(OSError, match="no room"):
        run_batch(
            FolderWarehouse(spark, messy_data), FailingWarehouse(spark, str(tmp_path))
        )


def test_metrics_report_prints_utc_times_and_two_decimals(spark, tmp_path):
    rows = [
        {
            "id": index,
            "timestamp": time_text(at(seconds)),
            "username": "ada",
            "engagement": index**2,
        }
        for index, seconds in enumerate([-1, 0, 4000])
    ]

    report = run_metrics(
        FolderWarehouse(spark, write_data(tmp_path, analytics_data=rows)),
        as_of=at(3600),
    )

    lines = report.text().splitlines()
    assert lines[:3] == [
        "batch: 3 posts from 2025-01-14 07:59:59 to 2025-01-14 09:06:40, 4001 s, 0.0007 posts/s",
        "streaming: 2 posts from 2025-01-14 08:00:00 to 2025-01-14 09:06:40, 4000 s, 0.0005 posts/s",
        "raw_tweets: 0 rows, 0.00 MB",
    ]
    assert lines[-2:] == [
        "1 unique users, 0 unique languages",
        "engagement: 1.67 on average, 4 at most",
    ]


def test_metrics_as_of_defaults_to_current_time(spark, tmp_path):
    rows = [
        {"id": 1, "timestamp": time_text(datetime.now(UTC))},
        {"id": 2, "timestamp": time_text(at(0))},
    ]

    report = run_metrics(
        FolderWarehouse(spark, write_data(tmp_path, analytics_data=rows))
    )

    assert_same_rows(
        report.modes.select("mode", "tweet_count"), [("batch", 2), ("streaming", 1)]
    )
    assert "engagement: - on average" in report.text()


def test_storage_metrics_count_only_data_files(spark, messy_data, tmp_path):
    copy_tables(
        FolderWarehouse(spark, messy_data), FolderWarehouse(spark, str(tmp_path))
    )

    for data_dir, pattern in [
        (messy_data, "{}.parquet"),
        (str(tmp_path), "{}.parquet/*/part-*.parquet"),
    ]:
        names = [table.name for table in WAREHOUSE_TABLES]
        row_counts = [load(spark, messy_data, name).count() for name in names]
        sizes = [
            sum(
                file.stat().st_size
                for file in Path(data_dir).glob(pattern.format(name))
            )
            for name in names
        ]
        expected = zip(
            [*names, "total"], [*row_counts, sum(row_counts)], [*sizes, sum(sizes)]
        )
        assert_same_rows(
            storage_metrics(spark, data_dir),
            [(*row, row[2] / 2**20) for row in expected],
        )


def test_overwriting_one_archive_day_preserves_other_partitions(spark, tmp_path):
    def make_archive(version: str) -> DailyArchive:
        rows = [
            (created_at, version)
            for created_at in (time_text(at(0)), time_text(at(86_400)), "soon")
        ]
        return DailyArchive(
            make_dataframe(spark, "created_at string, text string", rows), str(tmp_path)
        )

    make_archive("old").write()
    make_archive("new").write(make_archive("old").latest_day())

    assert len(list(tmp_path.glob("post_date=*"))) == 3
    archived_df = make_archive("new").read().select("post_date", "text")
    assert_same_rows(
        archived_df,
        [(date(2025, 1, 14), "old"), (date(2025, 1, 15), "new"), (None, "old")],
    )


def test_archive_handles_min_and_max_parseable_timestamps(spark, tmp_path):
    times = {
        "first": "Mon Jan 01 00:00:00 +1800 0001",
        "last": "Fri Dec 31 23:59:59 -1800 9999",
    }
    data_dir = write_data(
        tmp_path,
        raw_tweets=[
            {"id_str": name, "created_at": time} for name, time in times.items()
        ],
    )

    assert_same_rows(
        daily_archive_write(spark, data_dir).selectExpr("id_str", "year(post_date)"),
        [("first", 0), ("last", 10_000)],
    )


def test_batch_report_scans_analytics_table_once(spark, messy_data, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    class RowCountingWarehouse(FolderWarehouse):
        def read(self, table):
            df = super().read(table)
            return (
                df.mapInArrow(count_rows, df.schema) if table == ANALYTICS_DATA else df
            )

    run_batch(
        RowCountingWarehouse(spark, messy_data), FolderWarehouse(spark, str(tmp_path))
    )

    assert rows_read.value == load(spark, messy_data, ANALYTICS_DATA.name).count()


def test_replay_cleanup_is_lossless_and_idempotent(spark, messy_data, tmp_path):
    source = FolderWarehouse(spark, messy_data)
    output = FolderWarehouse(spark, str(tmp_path))

    deduplicated_df = remove_replay_duplicates(source, output).select(
        ANALYTICS_DATA.columns
    )

    removed_df = output.read("analytics_removed").select(ANALYTICS_DATA.columns)
    assert not removed_df.isEmpty()
    assert_same_rows(
        deduplicated_df.union(removed_df), to_sorted_tuples(source.read(ANALYTICS_DATA))
    )
    assert (
        flag_replay_duplicates(deduplicated_df, source.read(RAW_TWEETS))
        .filter("NOT keep")
        .isEmpty()
    )
