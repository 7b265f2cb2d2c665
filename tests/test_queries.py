"""Test catalog queries against their reference SQL on typical, messy and empty data."""

from __future__ import annotations

import math

import pytest

from feedmill.catalog import discover_queries
from feedmill.plain_sql import has_statement
from tests.support import assert_same_rows, records, run_ahead, run_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]

# Queries without reference SQL, mapped to their unique key columns (if any) and expected row count on empty data.
SHAPES = {
    "approx_audience_overlap": ("tag_a tag_b", 0),
    "approx_engagement_quantiles": ("is_total language", 0),
    "approx_frequent_hashtags": ("hashtag", 0),
    "approx_unique_users": ("level post_date language", 1),
    "batch_run_log": ("kind name", 13),
    "conversation_themes": ("theme post_date", 0),
    "engagement_prediction": ("id", 0),
    "hashtag_communities": ("hashtag", 0),
    "hashtag_recommendations": ("user_id position", 0),
    "hashtag_suggestion": ("id_str", 0),
    "hourly_volume_forecast": ("lang hour_start", 0),
    "mention_pagerank": ("name", 0),
    "mention_reach_hops": ("name", 0),
    "mode_timing_comparison": ("topic mode", 4),
    "mutual_mention_groups": ("name", 0),
    "post_messages": ("", 0),
    "publish_post_files": ("", 0),
    "storage_metrics": ("table_name", 4),
    "stream_analytics_ingest": ("id", 0),
    "stream_approx_hashtag_authors": ("post_date hashtag", 0),
    "stream_progress_log": ("topic batch_id", 3),
    "user_segments": ("user_id", 0),
}


@pytest.fixture(scope="module")
def query_results(request, spark, typical_data, messy_data, empty_data):
    data_dirs = {
        "typical_data": typical_data,
        "messy_data": messy_data,
        "empty_data": empty_data,
    }

    def run_query(session, name, data):
        return QUERIES[name](session, data_dirs[data]).toArrow()

    with run_ahead(request, spark, run_query) as futures:
        yield futures


@pytest.mark.parametrize("data", ["typical_data", "messy_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, query_results, name, data):
    actual = query_results[request.node.name].result()
    expected = run_reference_sql(name, request.getfixturevalue(data))

    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert expected.num_rows or data == "empty_data"
