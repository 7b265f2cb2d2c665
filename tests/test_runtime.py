"""Test work directories, concurrent actions and physical query plans."""

from __future__ import annotations

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import count

from feedmill import runtime
from feedmill.operators.keys import KeyStats
from feedmill.plans import batch_report, metrics, publish
from feedmill.schemas import PROCESSED, RAW
from feedmill.sources import files
from feedmill.streaming.quarantine import rejected_messages
from feedmill.streaming.reports import USER_POSTS, decode_report_records
from tests.support import get_executed_plan


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_work_dirs_are_unique_and_under_cluster_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})

    work_dirs = {runtime.new_work_dir(session, "job") for _ in range(2)}

    assert len(work_dirs) == 2 and all(
        path.startswith("hdfs:///shared/feedmill/job-") for path in work_dirs
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_fake_cluster_session({}))


def test_write_does_not_overwrite_by_default(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("someone else's file")

    with pytest.raises(AnalysisException, match="already exists"):
        files.write(spark.range(1), str(tmp_path))

    assert (tmp_path / "kept.txt").exists()


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    results = []

    with pytest.raises(ZeroDivisionError):
        runtime.side_by_side(
            spark,
            [partial(divmod, 1, 0), lambda: results.append(spark.range(5).count())],
        )

    assert results == [5]


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(5)

    with pytest.raises(KeyError), runtime.cached(df):
        raise KeyError

    assert not df.is_cached


@pytest.fixture
def verbose(tuned):
    return tuned({"spark.sql.maxMetadataStringLength": "1000"})


def test_top_users_prunes_columns_and_avoids_global_sort(verbose, messy_data):
    plan = get_executed_plan(batch_report.top_users(verbose, messy_data))

    assert "ReadSchema: struct<username:string,followers:int,engagement:int>" in plan
    assert (
        "partial_sum" in plan
        and "TakeOrderedAndProject" in plan
        and plan.count("Exchange") == 1
    )


def test_flattening_prunes_nested_fields_and_avoids_shuffle(verbose, messy_data):
    plan = get_executed_plan(publish.flatten_processed_records(verbose, messy_data))

    assert "user:struct<screen_name:string>" in plan and "Exchange" not in plan


def test_post_times_and_messages_are_parsed_once_despite_filters(verbose, messy_data):
    recent_plan = get_executed_plan(metrics.recent_posts(verbose, messy_data))
    rejected_plan = get_executed_plan(
        rejected_messages(files.load(verbose, messy_data, RAW.log), RAW)
    )

    assert recent_plan.count("gettimestamp") == 1
    assert rejected_plan.count("from_json(StructField(id_str") == 1


def test_streaming_report_decodes_only_required_fields(verbose, messy_data):
    user_count_df = decode_report_records(
        files.load(verbose, messy_data, PROCESSED.log), [USER_POSTS]
    ).agg(count("user"))

    assert "StructField(text" not in get_executed_plan(user_count_df)


def test_key_lookup_pushes_range_filter_down_to_scan(verbose, messy_data):
    key_stats = KeyStats.of(
        verbose.range(10, 21).selectExpr("string(id) AS id_str"), "id_str"
    )

    stored_df = key_stats.within(
        files.load(verbose, messy_data, "raw_tweets"), "id_str"
    )

    assert (
        "GreaterThanOrEqual(id_str,10), LessThanOrEqual(id_str,20)"
        in get_executed_plan(stored_df)
    )
