"""Test erasure, gap repair and redrives against hand-computed results, including rerun behavior."""

from __future__ import annotations

import json

import pytest

from feedmill.plans.erasure import erase_inactive_authors
from feedmill.runtime import create_small_dataframe
from feedmill.schemas import (
    ANALYTICS,
    CORRECTION_SCHEMA,
    PROCESSED_TWEETS,
    RAW,
    RAW_TWEETS,
)
from feedmill.sources.warehouse import FolderWarehouse, copy_tables
from feedmill.streaming.drills import CRASH_MESSAGE, CrashingWarehouse
from feedmill.streaming.ingest import TopicIngest
from feedmill.streaming.redrive import Redrive
from tests.samples import at, make_message, make_rows, time_text, write_data
from tests.support import assert_same_rows, send_messages, to_sorted_tuples, work_done

BEFORE = time_text(at(-1))
CUTOFF = time_text(at(0))


def test_erasure_cascades_by_post_id_and_unshared_username_and_recovers_from_crash(
    spark, tmp_path
):
    raw_rows = make_rows(
        "id_str user_id user_name created_at",
        *[
            ("1", "gone", "old", BEFORE),
            ("2", "gone", "shared", "soon"),
            ("3", "active", "shared", BEFORE),
        ],
        *[("4", "undated", "x", "soon"), ("5", None, "old", BEFORE)],
    )
    analytics_rows = make_rows(
        "id user_id username timestamp engagement",
        (1, "active", "a", CUTOFF, 5),
        (2, "gone", "alias", None, 9),
    )
    processed_rows = make_rows(
        "tweet_id user",
        ("1", "other"),
        ("5", "old"),
        ("6", "old"),
        ("7", "alias"),
        ("8", "shared"),
        ("9", None),
    )
    source = FolderWarehouse(
        spark,
        write_data(
            tmp_path / "0",
            raw_tweets=raw_rows,
            analytics_data=analytics_rows,
            processed_tweets=processed_rows,
        ),
    )
    target = FolderWarehouse(spark, f"{tmp_path}/1")
    with pytest.raises(OSError, match=CRASH_MESSAGE):
        erase_inactive_authors(source, CrashingWarehouse(spark, target.data_dir), at(0))

    erase_inactive_authors(source, target, at(0))

    assert_same_rows(target.read(RAW_TWEETS).select("id_str"), zip("345"))
    assert_same_rows(target.read(PROCESSED_TWEETS).select("tweet_id"), zip("589"))
    assert_same_rows(
        target.read("user_metrics_summary").select("username", "total_engagement"),
        [("a", 5)],
    )
    rerun_report_df = erase_inactive_authors(
        target, FolderWarehouse(spark, f"{tmp_path}/2"), at(0)
    )
    assert rerun_report_df.filter("rows_before != rows_after").isEmpty()
    with pytest.raises(FileExistsError, match="other rows"):
        erase_inactive_authors(source, source, at(0))


def mends(spark, *rows: tuple):
    """Build a DataFrame of corrections for partition 0 from (id, offset, seconds, payload) tuples."""
    corrections = [
        (correction_id, 0, offset, json.dumps(payload), at(seconds))
        for correction_id, offset, seconds, payload in rows
    ]
    return create_small_dataframe(
        spark,
        make_rows(" ".join(CORRECTION_SCHEMA.names), *corrections),
        CORRECTION_SCHEMA,
    )


def test_redrive_and_report_share_one_lookup_with_null_and_duplicate_ids(
    spark, topics, tmp_path
):
    stored_rows = make_rows(
        "id_str user_name",
        (None, "no id"),
        ("0", "twin"),
        *[(str(n), "old") for n in range(998)],
    )
    warehouse = FolderWarehouse(spark, f"{tmp_path}/warehouse")
    copy_tables(
        FolderWarehouse(spark, write_data(tmp_path / "0", raw_tweets=stored_rows)),
        warehouse,
        [RAW_TWEETS],
    )
    # The truncated messages are synthetic test data.
    send_messages(topics, RAW, [make_message(n, "{cut") for n in range(4)])
    redrive = Redrive(
        TopicIngest(topics, f"{tmp_path}/state", RAW, warehouse).catch_up()
    )
    redrive.run(mends(spark, (1, 0, 0, {"id_str": "a", "user_name": "earlier"})))
    duplicate_corrections = [(4, 3, 0, {"id_str": "b", "user_name": "new"})] * 2

    with work_done(spark) as metrics:
        posts = redrive.run(
            mends(
                spark,
                (2, 1, 0, {"id_str": "0"}),
                (3, 2, 0, {"id_str": None}),
                *duplicate_corrections,
            )
        )
        report = redrive.account(posts).toArrow()

    # The lookup and the row count each scan the table's 1,000 rows once.
    assert metrics["rows_read"] < 2500
    assert_same_rows(report, redrive.account())
    assert set(
        to_sorted_tuples(report.select(["msg_offset", "outcome", "author"]))
    ) == {
        (0, "stored", "earlier"),
        (1, "duplicate", "old"),
        (1, "duplicate", "twin"),
        (2, "quarantined", None),
        (3, "stored", "new"),
    }


def test_redrive_retry_after_crash_completes_with_new_ids(spark, topics, tmp_path):
    def build_ingest_job(warehouse_cls: type[FolderWarehouse]) -> TopicIngest:
        return TopicIngest(
            topics,
            f"{tmp_path}/state",
            ANALYTICS,
            warehouse_cls(spark, f"{tmp_path}/warehouse"),
            reports=(),
        )

    send_messages(
        topics,
        ANALYTICS,
        [
            make_message(0, {"engagement": 0}),
            *(make_message(n, "") for n in range(1, 9)),
        ],
    )
    build_ingest_job(FolderWarehouse).catch_up()
    corrections_df = mends(spark, *[(n, n, 0, {"engagement": 1}) for n in range(1, 9)])
    with pytest.raises(OSError, match=CRASH_MESSAGE):
        Redrive(build_ingest_job(CrashingWarehouse)).run(corrections_df)

    Redrive(build_ingest_job(FolderWarehouse)).run(corrections_df)

    stored_df = (
        build_ingest_job(FolderWarehouse).result().dropDuplicates(["id"]).orderBy("id")
    )
    assert [row.engagement for row in stored_df.collect()] == [0] + [1] * 8
