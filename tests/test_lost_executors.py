"""Tests that jobs which cache or materialize intermediate data produce the same result after executor loss mid-run."""

from __future__ import annotations

import pytest

from feedmill import runtime
from feedmill.plans import publish
from feedmill.plans.end_to_end import files_to_summaries
from feedmill.streaming import ingest
from tests.support import assert_same_rows, simulate_executor_loss, run_reference_sql


@pytest.fixture
def lose_before_writes(monkeypatch):
    """Yield a function that injects executor loss after a module caches or materializes its rows, just before it writes them."""
    lost_caches, expected_cache_flags = [], set()

    def run_after_executor_loss(spark, actions):
        lost_caches.append(simulate_executor_loss(spark))
        return runtime.side_by_side(spark, actions)

    def inject_executor_loss(module, has_cache=True):
        expected_cache_flags.add(has_cache)
        monkeypatch.setattr(module, "side_by_side", run_after_executor_loss)

    yield inject_executor_loss
    assert set(map(bool, lost_caches)) == expected_cache_flags


def test_publishing_preserves_export_order(tuned, messy_data, lose_before_writes):
    lose_before_writes(publish, has_cache=False)

    summaries_df = files_to_summaries(
        tuned({"spark.sql.adaptive.coalescePartitions.enabled": "false"}), messy_data
    )

    assert_same_rows(summaries_df, run_reference_sql("files_to_summaries", messy_data))


def test_keyed_ingest_stores_each_post_exactly_once(
    spark, messy_data, lose_before_writes
):
    lose_before_writes(ingest)

    assert_same_rows(
        ingest.stream_raw_ingest(spark, messy_data),
        run_reference_sql("stream_raw_ingest", messy_data),
    )


def test_generated_ids_stay_unique(spark, messy_data, lose_before_writes):
    lose_before_writes(ingest)

    stored_df = ingest.stream_analytics_ingest(spark, messy_data)

    assert_same_rows(
        stored_df.drop("id"),
        run_reference_sql("storable_analytics_messages", messy_data),
    )
    assert stored_df.select("id").distinct().count() == stored_df.count()
