"""Tests that evaluate the models on held-out posts against simple, independently computed baselines."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from feedmill.functions.times import timestamp_literal, parse_post_time
from feedmill.models import (
    engagement_model,
    segments,
    tag_recommendation,
    tag_suggestion,
    themes,
    volume_forecast,
)
from feedmill.models.evaluation import DEFAULT_CUTOFF
from feedmill.sources.files import load
from tests.samples import at, time_text
from tests.support import (
    assert_same_rows,
    make_dataframe,
    records,
    run_reference_sql,
    to_sorted_tuples,
)


def split(query_name: str, data_dir: str) -> tuple[list[dict], list[dict]]:
    """Split rows with a valid timestamp into train (before the cutoff) and test (at or after the cutoff) sets."""
    rows = [
        row
        for row in records(run_reference_sql(query_name, data_dir))
        if row["posted_at"]
    ]
    return [row for row in rows if row["posted_at"] < DEFAULT_CUTOFF], [
        row for row in rows if row["posted_at"] >= DEFAULT_CUTOFF
    ]


def with_tags(rows: list[dict], required_column: str) -> list[dict]:
    valid_rows = [
        row
        for row in rows
        if row[required_column] is not None
        and row["hashtags"] not in (None, "", "NoHashtag")
    ]
    return [{**row, "tag": row["hashtags"].lower()} for row in valid_rows]


def log_engagement(rows: list[dict]) -> dict[int, float]:
    non_null_rows = [row for row in rows if row["engagement"] is not None]
    return {
        row["id"]: math.log1p(row["engagement"])
        for row in non_null_rows
        if row["engagement"] >= 0
    }


def read_evaluation(spark, output_dir) -> tuple[float, float]:
    return tuple(
        spark.read.parquet(f"{output_dir}/evaluation")
        .select("model", "baseline")
        .first()
    )


def test_engagement_model_beats_mean_baseline(spark, large_data, tmp_path):
    train_labels, test_labels = map(
        log_engagement, split("timed_analytics", large_data)
    )

    predictions = to_sorted_tuples(
        engagement_model.train_and_test(
            load(spark, large_data, "analytics_data"), DEFAULT_CUTOFF, str(tmp_path)
        )
    )

    assert_same_rows([row[:2] for row in predictions], test_labels.items())
    mean = fmean(train_labels.values())
    rmse = math.sqrt(
        fmean((actual - predicted) ** 2 for _, actual, predicted in predictions)
    )
    baseline_rmse = math.sqrt(
        fmean((actual - mean) ** 2 for actual in test_labels.values())
    )
    assert rmse <= 0.75 * baseline_rmse
    assert read_evaluation(spark, tmp_path) == pytest.approx((rmse, baseline_rmse))


def test_held_out_engagement_does_not_leak_into_predictions(
    spark, messy_data, tmp_path
):
    original_df = load(spark, messy_data, "analytics_data")
    is_held_out = (
        parse_post_time("timestamp") >= timestamp_literal(DEFAULT_CUTOFF)
    ) & (col("engagement") >= 0)
    altered_df = original_df.withColumn(
        "engagement", when(is_held_out, 12_345).otherwise(col("engagement"))
    )

    original_predictions, altered_predictions = (
        to_sorted_tuples(
            engagement_model.train_and_test(df, DEFAULT_CUTOFF, f"{tmp_path}/{i}").drop(
                "actual"
            )
        )
        for i, df in enumerate([original_df, altered_df])
    )

    assert original_predictions and all(
        math.isfinite(predicted) for _, predicted in original_predictions
    )
    assert_same_rows(altered_predictions, original_predictions)


def test_suggested_tags_beat_majority_class_baseline(spark, large_data, tmp_path):
    train_rows, test_rows = (
        with_tags(rows, "text") for rows in split("timed_raw", large_data)
    )
    tag_counts = Counter(row["tag"] for row in train_rows)
    classes = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))[:20]

    predictions = to_sorted_tuples(
        tag_suggestion.train_and_test(
            load(spark, large_data, "raw_tweets"), DEFAULT_CUTOFF, str(tmp_path)
        )
    )

    test_labels = [
        (row["id_str"], row["tag"]) for row in test_rows if row["tag"] in classes
    ]
    assert_same_rows([row[:2] for row in predictions], test_labels)
    assert {suggested for *_, suggested in predictions} <= set(classes)
    accuracy = fmean(actual == suggested for _, actual, suggested in predictions)
    baseline_accuracy = fmean(actual == classes[0] for _, actual in test_labels)
    assert accuracy >= 1.25 * baseline_accuracy
    assert read_evaluation(spark, tmp_path) == pytest.approx(
        (accuracy, baseline_accuracy)
    )


def tags_by_author(rows: list[dict]) -> dict[str, set[str]]:
    tags = defaultdict(set)
    for row in with_tags(rows, "user_id"):
        tags[row["user_id"]].add(row["tag"])
    return tags


@pytest.mark.parametrize(
    ("data", "least_gain"), [("large_data", 1.1), ("messy_data", 0)]
)
def test_recommendations_exclude_used_tags_and_beat_popularity_baseline(
    request, spark, tmp_path, data, least_gain
):
    data_dir = request.getfixturevalue(data)
    train_tags, test_tags = map(tags_by_author, split("timed_raw", data_dir))
    author_counts = Counter(tag for tags in train_tags.values() for tag in tags)
    tags_by_popularity = sorted(
        author_counts, key=lambda tag: (-author_counts[tag], tag)
    )

    recommendations_df = tag_recommendation.train_and_test(
        load(spark, data_dir, "raw_tweets"), DEFAULT_CUTOFF, str(tmp_path)
    )

    recs_by_user = defaultdict(list)
    for row in records(recommendations_df.orderBy("position")):
        recs_by_user[row["user_id"]].append(row)
    hits = baseline_hits = 0
    for user_id, used_tags in train_tags.items():
        baseline_tags = set(
            islice((tag for tag in tags_by_popularity if tag not in used_tags), 5)
        )
        tags, scores = {row["hashtag"] for row in recs_by_user[user_id]}, [
            row["score"] for row in recs_by_user[user_id]
        ]
        assert [row["position"] for row in recs_by_user[user_id]] == list(
            range(1, len(baseline_tags) + 1)
        )
        assert len(tags) == len(baseline_tags) and all(
            author_counts[tag] and tag not in used_tags for tag in tags
        )
        assert scores == sorted(scores, reverse=True)
        hits += bool(tags & test_tags[user_id])
        baseline_hits += bool(baseline_tags & test_tags[user_id])
    assert recs_by_user.keys() == train_tags.keys()
    assert hits >= least_gain * baseline_hits
    assert read_evaluation(spark, tmp_path) == (hits, baseline_hits)


def test_segments_explain_most_variance_between_authors(spark, large_data, tmp_path):
    analytics_df = load(spark, large_data, "analytics_data")
    valid_pdf = (
        analytics_df.toArrow().to_pandas().query("followers >= 0 and engagement >= 0")
    )
    features_pdf = valid_pdf.groupby("user_id").agg(
        {"id": "count", "followers": "mean", "engagement": "mean"}
    )

    assignments = to_sorted_tuples(
        segments.segment_authors(analytics_df, str(tmp_path))
    )

    assert_same_rows(
        [row[:-1] for row in assignments], features_pdf.itertuples(name=None)
    )
    points, labels = np.log1p([row[1:-1] for row in assignments]), np.array(
        [row[-1] for row in assignments]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    within_cluster_sse = sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in range(5)
    )
    assert (
        set(labels) == set(range(5)) and within_cluster_sse <= 0.5 * (points**2).sum()
    )
    sizes_df = spark.read.parquet(f"{tmp_path}/segments").select("segment", "authors")
    assert_same_rows(sizes_df, Counter(labels.tolist()).items())


def test_volume_forecast_beats_constant_baseline(spark, large_data, tmp_path):
    train_rows, test_rows = split("timed_raw", large_data)
    recent_counts = Counter(
        row["lang"]
        for row in train_rows
        if row["posted_at"] >= DEFAULT_CUTOFF - timedelta(hours=504)
    )
    hourly_counts = Counter(
        (row["lang"], row["posted_at"].replace(minute=0, second=0)) for row in test_rows
    )
    hours = [DEFAULT_CUTOFF + timedelta(hours=hour) for hour in range(168)]

    predictions = to_sorted_tuples(
        volume_forecast.train_and_test(
            load(spark, large_data, "raw_tweets"), DEFAULT_CUTOFF, str(tmp_path)
        )
    )

    languages = {row["lang"] for row in train_rows} - {None}
    expected = [
        (lang, hour, hourly_counts[lang, hour]) for lang in languages for hour in hours
    ]
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(predicted >= 0 for *_, predicted in predictions)
    sse = sum((actual - predicted) ** 2 for *_, actual, predicted in predictions)
    baseline_sse = sum(
        (actual - recent_counts[lang] / 504) ** 2 for lang, _, actual in expected
    )
    assert sse <= 0.75 * baseline_sse
    assert read_evaluation(spark, tmp_path) == pytest.approx((sse, baseline_sse))


def test_synthetic_themes_are_detected_and_include_untagged_posts(spark):
    rng = Random(4)
    synthetic_themes = {
        ("#goal", "#match"): ["ball", "keeper", "score"],
        ("#bread", "#soup"): ["flour", "oven", "salt"],
    }
    posts = [
        (tag, f"the {' '.join(rng.sample(words, 2))} today")
        for tags, words in synthetic_themes.items()
        for tag in [*tags, "NoHashtag"] * 100
    ] + [(None, "the day"), ("", None)] * 200
    rows = [(str(i), time_text(at(0)), *fields) for i, fields in enumerate(posts)]

    themes_df = themes.summarize_daily_themes(
        make_dataframe(
            spark,
            "id_str string, created_at string, hashtags string, text string",
            rows,
        )
    )

    summary = {
        tuple(sorted(row["leading_hashtags"].split())): (
            sorted(row["leading_words"].split()),
            row["share"],
        )
        for row in records(themes_df)
    }
    assert summary == {
        tags: (words, pytest.approx(0.3)) for tags, words in synthetic_themes.items()
    }


def test_theme_with_only_long_tail_tags_is_detected(spark):
    rng = Random(5)
    synthetic_themes = {
        "head": (320, 16, ["ball", "keeper", "score"]),
        "tail": (200, 12, ["flour", "oven", "salt"]),
    }
    posts = [
        (f"#{name}{tag}", f"the {' '.join(rng.sample(words, 2))}")
        for name, (num_tags, posts_per_tag, words) in synthetic_themes.items()
        for tag in list(range(num_tags)) * posts_per_tag
    ]
    posts += [("#tiny", "the comet dust")] * 9 + [(None, "the day")] * 12_000
    rows = [(str(i), time_text(at(0)), *fields) for i, fields in enumerate(posts)]

    themes_df = themes.summarize_daily_themes(
        make_dataframe(
            spark,
            "id_str string, created_at string, hashtags string, text string",
            rows,
        )
    )

    sizes = {
        " ".join(sorted(row["leading_words"].split())): row["post_count"]
        for row in records(themes_df)
    }
    assert sizes == {
        "ball keeper score": 320 * 16,
        "flour oven salt": 200 * 12,
        "comet dust": 9,
    }


def test_oldest_of_eight_weeks_contributes_to_forecast(spark):
    def forecast_hourly_mean(posts_by_week: dict[int, int]) -> float:
        hourly_rows = [
            ("en", hour - 168 * week, posts)
            for week, posts in posts_by_week.items()
            for hour in range(168)
        ]
        forecast_df = volume_forecast.forecast_week(
            make_dataframe(spark, "lang string, hour bigint, posts bigint", hourly_rows)
        )
        return forecast_df.agg(F.sum("predicted_posts")).first()[0] / 168

    constant_history = dict.fromkeys(range(1, 9), 10)

    assert forecast_hourly_mean(constant_history) == pytest.approx(
        10
    ) and forecast_hourly_mean({8: 10}) == pytest.approx(10)
    assert (
        10.5
        < forecast_hourly_mean({**constant_history, 8: 20})
        < forecast_hourly_mean({**constant_history, 1: 20})
    )
