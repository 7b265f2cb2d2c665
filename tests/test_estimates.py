"""Tests comparing approximate and exact results, including at cardinalities that exceed sketch capacity."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, lit, when

from feedmill.analytics import estimates
from feedmill.sources.files import load
from feedmill.streaming.post_time import stream_approx_hashtag_authors
from tests.samples import at, time_text
from tests.support import records, run_reference_sql, to_sorted_tuples


@pytest.fixture(params=["large_data", "messy_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "exact"),
    [
        (estimates.approx_unique_users, "exact_unique_users"),
        (stream_approx_hashtag_authors, "exact_hashtag_authors"),
    ],
)
def test_distinct_author_counts_are_within_five_percent(spark, data_dir, query, exact):
    estimated = {row[:-1]: row[-1] for row in to_sorted_tuples(query(spark, data_dir))}

    assert estimated == pytest.approx(
        {
            row[:-1]: row[-1]
            for row in to_sorted_tuples(run_reference_sql(exact, data_dir))
        },
        rel=0.05,
        abs=2,
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in records(
        load(spark, data_dir, "analytics_data")
        .dropna(subset="engagement")
        .orderBy("engagement")
    ):
        groups[False, row["language"]].append(row["engagement"])
        groups[True, None].append(row["engagement"])

    actual = records(estimates.approx_engagement_quantiles(spark, data_dir))

    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row["is_total"], row["language"]]
        assert [row["min_engagement"], row["max_engagement"]] == [values[0], values[-1]]
        assert row["tweet_count"] == len(values)
        for name, quantile in estimates.QUANTILES.items():
            lower_rank, upper_rank = (
                search(values, row[name]) / len(values)
                for search in (bisect_left, bisect_right)
            )
            assert (
                lower_rank < upper_rank
                and lower_rank - 0.005 <= quantile <= upper_rank + 0.005
            )


def test_frequent_hashtags_include_all_heavy_hitters_and_no_rare_tags(spark, data_dir):
    tag_lists = [
        row["hashtags"] or []
        for row in records(load(spark, data_dir, "posts").select("hashtags"))
    ]
    counts = Counter(tag.lower() for tags in tag_lists for tag in tags if tag)
    total = counts.total()

    actual = to_sorted_tuples(estimates.approx_frequent_hashtags(spark, data_dir))

    assert {tag for tag, count in counts.items() if count >= 0.005 * total} <= {
        tag for tag, *_ in actual
    }
    for tag, estimate, total_uses in actual:
        assert (
            counts[tag] >= 0.004 * total
            and abs(estimate - counts[tag]) <= 0.001 * total
            and total_uses == total
        )


def test_audience_overlap_error_is_within_five_percent_of_union(spark, data_dir):
    authors_by_tag = defaultdict(list)
    for user_id, tag in to_sorted_tuples(
        load(spark, data_dir, "raw_tweets").select("user_id", "hashtags").dropna()
    ):
        if tag not in ("", "NoHashtag"):
            authors_by_tag[tag.lower()].append(user_id)
    top_tags = sorted(authors_by_tag, key=lambda tag: (-len(authors_by_tag[tag]), tag))[
        :20
    ]

    actual = to_sorted_tuples(estimates.approx_audience_overlap(spark, data_dir))

    assert sorted(row[:2] for row in actual) == list(combinations(sorted(top_tags), 2))
    for tag_a, tag_b, union_size, overlap_size in actual:
        a = set(authors_by_tag[tag_a])
        b = set(authors_by_tag[tag_b])
        assert (union_size, overlap_size) == pytest.approx(
            (len(a | b), len(a & b)), abs=max(2, 0.05 * len(a | b))
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    id_col = col("id")
    df = spark.range(300_000).withColumns(
        {"user_id": (id_col % 200_000).cast("string"), "half": id_col < 150_000}
    )
    long_tail = (
        when(id_col % 200 == 0, "#often")
        .when(id_col % 260 == 1, "#seldom")
        .otherwise(id_col.cast("string"))
    )

    overlap = estimates.estimate_audience_overlap(
        df.withColumn("hashtags", col("half").cast("string"))
    ).first()
    frequent_tags = to_sorted_tuples(
        estimates.find_frequent_tags(df.withColumn("hashtags", array(long_tail)))
    )
    analytics_df = df.withColumns(
        {"timestamp": lit(time_text(at(0))), "language": col("half").cast("string")}
    )
    overall = (
        estimates.unique_authors(estimates.author_sketches(analytics_df))
        .filter("level = 'all'")
        .first()
    )

    assert (overlap.either_authors, overlap.shared_authors) == pytest.approx(
        (200_000, 100_000), abs=10_000
    )
    assert frequent_tags == [("#often", pytest.approx(1500, abs=300), 300_000)]
    assert overall.unique_users == pytest.approx(200_000, rel=0.05)
