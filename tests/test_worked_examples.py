"""Test report, analytics and audit queries against small edge-case datasets with manually computed results."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

import pytest

from feedmill.catalog import discover_queries
from tests.samples import (
    INT_MAX,
    at,
    author,
    make_message,
    post,
    make_rows,
    time_text,
    write_data,
)
from tests.support import assert_same_rows, run_ahead

HOURS_PER_DAY = 24


def hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after midnight UTC on Monday, 30 December 2024."""
    return datetime(2024, 12, 30, tzinfo=UTC) + timedelta(hours=hours)


def time_text_at_hour(hours: float) -> str:
    return time_text(hour(hours))


def day(days: int) -> date:
    return hour(HOURS_PER_DAY * days).date()


def analytics(columns: str, *rows: tuple) -> dict:
    return {
        "analytics_data": [
            {"id": index, **row} for index, row in enumerate(make_rows(columns, *rows))
        ]
    }


def raw(columns: str, *rows: tuple) -> dict:
    return {
        "raw_tweets": [
            {"id_str": f"{index:03}", **row}
            for index, row in enumerate(make_rows(columns, *rows))
        ]
    }


def processed(columns: str, *rows: tuple) -> dict:
    return {
        "processed_tweets": [
            {"tweet_id": str(index), **row}
            for index, row in enumerate(make_rows(columns, *rows))
        ]
    }


@dataclass(frozen=True)
class Example:
    """A query test case: input datasets and the expected output rows after applying the ``where`` filter."""

    datasets: dict
    expected: list[tuple]
    where: str = "true"


NONE = (None,)
REPORT_DATASETS = {
    **raw("lang", ("en",), (None,)),
    **processed(
        "hashtags retweets likes",
        ("#b", 1, None),
        ("#b", -1, None),
        ("#a", None, 4),
        (None, 6, 1),
        ("", 2, 1),
    ),
    **analytics(
        "username followers engagement language location",
        *[("ada", INT_MAX, INT_MAX, "en", "Oslo")] * 2,
        ("Ada", None, None, "EN", ""),
        (None, 3, -1, None, None),
        ("bo", 3, -1, None, "Unknown"),
    ),
}

EXAMPLES = {
    "batch_report_run": Example(
        REPORT_DATASETS,
        [
            ("basic", 1, "tweets", 2, *NONE * 8),
            ("basic", 2, "users", 4, *NONE * 8),
            ("basic", 3, "languages", 3, *NONE * 8),
            ("basic", 4, "locations", 4, *NONE * 8),
            ("engagement", 1, *NONE * 6, 2.0, 6, 2.0, 4),
            ("users", 1, "ada", 2, 2 * INT_MAX, float(INT_MAX), 2 * INT_MAX, *NONE * 5),
            ("users", 2, "bo", 1, 3, 3.0, -1, *NONE * 5),
            ("users", 3, None, 1, 3, 3.0, -1, *NONE * 5),
            ("users", 4, "Ada", 1, *NONE * 8),
            (
                "languages",
                1,
                "en",
                2,
                None,
                None,
                2 * INT_MAX,
                float(INT_MAX),
                *NONE * 4,
            ),
            ("languages", 2, None, 2, None, None, -2, -1.0, *NONE * 4),
            ("languages", 3, "EN", 1, *NONE * 8),
            (
                "locations",
                1,
                "Oslo",
                2,
                2 * INT_MAX,
                None,
                None,
                float(INT_MAX),
                *NONE * 4,
            ),
            ("locations", 2, "Unknown", 1, 3, None, None, -1.0, *NONE * 4),
            ("locations", 3, None, 1, 3, None, None, -1.0, *NONE * 4),
            ("locations", 4, "", 1, *NONE * 8),
            ("hashtags", 1, "#b", 2, *NONE * 4, 0.0, None, None, None),
            ("hashtags", 2, "", 1, *NONE * 4, 2.0, None, 1.0, None),
            ("hashtags", 3, "#a", 1, *NONE * 4, None, None, 4.0, None),
            ("hashtags", 4, None, 1, *NONE * 4, 6.0, None, 1.0, None),
        ],
    ),
    "user_metrics_summary": Example(
        REPORT_DATASETS,
        [
            ("ada", 2, 2 * INT_MAX, float(INT_MAX), 2 * INT_MAX),
            ("Ada", 1, None, None, None),
            (None, 1, 3, 3.0, -1),
            ("bo", 1, 3, 3.0, -1),
        ],
    ),
    "language_metrics_summary": Example(
        REPORT_DATASETS,
        [
            ("en", 2, float(INT_MAX), 2 * INT_MAX),
            ("EN", 1, None, None),
            (None, 2, -1.0, -2),
        ],
    ),
    "hashtag_metrics_summary": Example(
        REPORT_DATASETS,
        [
            ("#b", 2, 0.0, None),
            ("#a", 1, None, 4.0),
            (None, 1, 6.0, 1.0),
            ("", 1, 2.0, 1.0),
        ],
    ),
    "location_stats": Example(
        REPORT_DATASETS,
        [
            ("Oslo", 2, 2 * INT_MAX, float(INT_MAX)),
            ("", 1, None, None),
            (None, 1, 3, -1.0),
            ("Unknown", 1, 3, -1.0),
        ],
    ),
    "analysis_metrics": Example(REPORT_DATASETS, [(3, 2, (INT_MAX - 1) / 2, INT_MAX)]),
    "all_hashtag_stats": Example(
        {
            "posts": [
                post(
                    "1",
                    hashtags=["#A", "#a", "#b"],
                    retweet_count=1,
                    favorite_count=None,
                ),
                post("1", hashtags=["#b"], retweet_count=5, favorite_count=None),
                post("2", hashtags=[None, "#a", ""], retweet_count=2, favorite_count=8),
                post(None, hashtags=["#c"]),
            ]
        },
        [("#a", 2, 1, 3.5, 8.0), ("#b", 1, 1, 5.0, None)],
    ),
    "hashtag_pairs": Example(
        {
            "posts": [
                post(id_str, hashtags=tags.split())
                for id_str, tags in [
                    ("1", "#b #A #c"),
                    ("1", "#c"),
                    ("2", "#a"),
                    ("2", "#b"),
                    ("3", "#a"),
                    ("4", "#d"),
                    ("5", ""),
                ]
            ]
        },
        [("#a", "#b", 2, 3, 2, 2 / 3, 2 * 4 / 6)],
    ),
    "trending_hashtags": Example(
        processed(
            "hashtags timestamp",
            *[
                ("#a", time_text_at_hour(-0.01)),
                ("#a", time_text_at_hour(0)),
                ("#A", time_text_at_hour(24)),
                ("#a", time_text_at_hour(24.99)),
                ("#once", time_text_at_hour(24)),
            ],
            *[(tag, time_text_at_hour(24)) for tag in ("#c", "#b", "NoHashtag", "")]
            * 2,
        ),
        [
            (hour(24), 1, "#b", 2, 0, 2.0),
            (hour(24), 2, "#c", 2, 0, 2.0),
            (hour(24), 3, "#a", 2, 1, 48 / 25),
        ],
    ),
    "top_hashtags_by_location": Example(
        {
            "posts": [
                post(
                    "1",
                    user=author(location=""),
                    hashtags=["#z", "#Z", "#c", "#b", "#a"],
                ),
                post("2", user=author(location=None), hashtags=["#z"]),
                post("3", user=author(location="Unknown"), hashtags=None),
                post("4", user=None),
                post("5", hashtags=[]),
            ]
        },
        [
            ("Unknown", 1, "#z", 2, 2 / 3),
            ("Unknown", 2, "#a", 1, 1 / 3),
            ("Unknown", 3, "#b", 1, 1 / 3),
        ],
    ),
    "hourly_activity": Example(
        raw(
            "created_at user_id retweet_count favorite_count",
            *[
                (time_text_at_hour(1), "7", INT_MAX, INT_MAX),
                (time_text_at_hour(1.5), None, None, 1),
                (time_text_at_hour(25), "7", None, None),
                ("soon", "8", 1, 1),
            ],
        ),
        [
            (hour(0), 0, 0, 0, 0.0, 0),
            (hour(1), 2, 1, 2 * INT_MAX + 1, 2 / 24, 2),
            *[(hour(empty_hour), 0, 0, 0, 2 / 24, 2) for empty_hour in range(2, 25)],
            (hour(25), 1, 1, 0, 1 / 24, 3),
            *[(hour(empty_hour), 0, 0, 0, 1 / 24, 3) for empty_hour in range(26, 48)],
        ],
    ),
    "engagement_cube": Example(
        analytics(
            "timestamp language user_id engagement",
            (time_text_at_hour(0), "en", "7", 4),
            ("soon", None, "7", None),
        ),
        [
            *[(level, day(0), "en", None, 1, 1, 4, 4.0) for level in (0, 1)],
            *[(level, day(0), None, None, 1, 1, 4, 4.0) for level in (2, 3)],
            *[(level, None, "en", None, 1, 1, 4, 4.0) for level in (4, 5)],
            *[(level, None, None, None, 1, 1, None, None) for level in range(6)],
            *[(level, None, None, None, 2, 1, 4, 4.0) for level in (6, 7)],
        ],
    ),
    "engagement_by_follower_band": Example(
        analytics(
            "followers engagement",
            (0, 0),
            (999, 1),
            (100, 2),
            (100, 3),
            (500, 10),
            (1000, 7),
            (-1, 5),
            (5, -1),
        ),
        [
            (0, 1, 0.0, 0, 0, 0, 0, 0),
            (100, 4, 4.0, 1, 2, 10, 10, 10),
            (1000, 1, 7.0, 7, 7, 7, 7, 7),
        ],
    ),
    "daily_top_posts": Example(
        raw(
            "id_str created_at retweet_count favorite_count",
            *[
                (str(post_id), time_text_at_hour(23.99), 1, 0)
                for post_id in range(7, 13)
            ],
            *[
                ("huge", time_text_at_hour(0), INT_MAX, 1),
                ("unknown", time_text_at_hour(0), None, 9),
                ("next", time_text_at_hour(24), -1, 0),
            ],
        ),
        [
            (day(0), None, 1, "huge", None, None, INT_MAX + 1),
            *[
                (day(0), None, rank, id_str, None, None, 1)
                for rank, id_str in enumerate(["10", "11", "12", "7"], 2)
            ],
            (day(1), None, 1, "next", None, None, -1),
        ],
    ),
    "viral_posts": Example(
        raw(
            "user_id created_at retweet_count favorite_count",
            *[
                ("tenfold", time_text_at_hour(0), retweets, 0)
                for retweets in [10] * 5 + [100]
            ],
            *[
                ("forgotten", time_text_at_hour(0), retweets, 0)
                for retweets in [9000] + [1] * 20 + [100]
            ],
            *[
                ("too early", time_text_at_hour(0), retweets, 0)
                for retweets in [1] * 4 + [900]
            ],
            *[
                ("too small", time_text_at_hour(0), retweets, 0)
                for retweets in [0] * 5 + [99]
            ],
        ),
        [
            ("005", "tenfold", hour(0), 100, 5, 10.0),
            ("027", "forgotten", hour(0), 100, 20, 1.0),
        ],
    ),
    "best_posting_hours": Example(
        analytics(
            "user_id timestamp language engagement",
            *[
                ("7", "Fri Dec 30 00:30:00 +0100 2024", "en", 0),
                ("7", time_text_at_hour(5), None, 3),
                ("7", time_text_at_hour(5), None, -1),
            ],
        ),
        [("en", 7, 23, 1, 0.0, 0.5), (None, 1, 5, 1, 3.0, 2.0)],
    ),
    "mention_edges": Example(
        raw(
            "user_name text created_at",
            *[
                ("Ada", "@BO, @bo @ada me@cy.org", time_text_at_hour(2)),
                ("ada", "(@bo) @zoë", "soon"),
                ("bo", "é@Ada", time_text_at_hour(1)),
                ("", "@x", None),
            ],
        ),
        [
            ("ada", "bo", 2, hour(2), hour(2), True),
            ("ada", "zo", 1, None, None, False),
            ("bo", "ada", 1, hour(1), hour(1), True),
        ],
    ),
    "user_profile_history": Example(
        analytics(
            "user_id timestamp username location",
            *[
                ("7", time_text_at_hour(2), "ada", "Lima"),
                ("7", time_text_at_hour(2), "ada", "Oslo"),
                ("7", time_text_at_hour(3), None, "Rome"),
            ],
            *[
                ("7", time_text_at_hour(4), "ada", "Oslo"),
                ("7", time_text_at_hour(1), "ada", "Oslo"),
            ],
        ),
        [
            ("7", 1, "ada", "Oslo", hour(1), hour(2), False, 1),
            ("7", 2, "ada", "Lima", hour(2), hour(2), False, 1),
            ("7", 3, "ada", "Oslo", hour(2), None, True, 2),
        ],
    ),
    "follower_growth_daily": Example(
        analytics(
            "user_id timestamp followers",
            *[
                ("7", time_text_at_hour(1), 5),
                ("7", time_text_at_hour(1), 0),
                ("7", time_text_at_hour(2), -1),
                ("7", time_text_at_hour(3 * HOURS_PER_DAY), 40),
                ("7", time_text_at_hour(4 * HOURS_PER_DAY), 30),
            ],
        ),
        [
            ("7", day(0), 0, None, None, None),
            ("7", day(3), 40, day(0), 40, None),
            ("7", day(4), 30, day(3), -10, -0.25),
        ],
    ),
    "location_audience": Example(
        analytics(
            "user_id timestamp location followers",
            *[
                ("9", time_text_at_hour(1), "Oslo", INT_MAX),
                ("9", time_text_at_hour(0), "Lima", 5),
                ("10", time_text_at_hour(0), "Oslo", INT_MAX),
                ("1", time_text_at_hour(0), None, 0),
            ],
        ),
        [("Oslo", 2, 2 * INT_MAX, 1.0, "10"), (None, 1, 0, 0.0, "1")],
    ),
    "user_engagement_ranking": Example(
        raw(
            "user_id retweet_count favorite_count",
            ("9", 3, None),
            ("10", 1, 1),
            ("10", 1, 0),
            ("1", -1, -1),
            (None, 5, 5),
        ),
        [("10", 2, 3, 1, 3, 0.75), ("9", 1, 3, 2, 6, 1.5), ("1", 1, -2, 3, 4, 1.0)],
    ),
    "rolling_active_users": Example(
        analytics(
            "user_id timestamp",
            ("a", time_text_at_hour(0)),
            ("a", time_text_at_hour(1)),
            ("b", time_text_at_hour(6 * HOURS_PER_DAY)),
            ("b", time_text_at_hour(7 * HOURS_PER_DAY)),
            (None, time_text_at_hour(30)),
        ),
        [(day(0), 1, 1, 1, 1.0), (day(6), 1, 2, 1, 0.5), (day(7), 1, 1, 0, 1.0)],
    ),
    "weekly_retention": Example(
        analytics(
            "user_id timestamp",
            ("a", time_text_at_hour(0)),
            ("b", time_text_at_hour(7 * HOURS_PER_DAY - 0.01)),
            ("a", time_text_at_hour(14 * HOURS_PER_DAY)),
            ("c", time_text_at_hour(7 * HOURS_PER_DAY)),
        ),
        [(day(0), 0, 2, 2, 1.0), (day(0), 2, 1, 2, 0.5), (day(7), 0, 1, 1, 1.0)],
    ),
    "post_audience_table": Example(
        {
            **raw(
                "user_id created_at",
                ("7", time_text_at_hour(0)),
                ("7", time_text_at_hour(1)),
                ("7", time_text_at_hour(90)),
                ("7", "soon"),
                (None, time_text_at_hour(1)),
            ),
            **analytics(
                "user_id timestamp followers",
                ("7", time_text_at_hour(1), 5),
                ("7", time_text_at_hour(1), None),
                ("7", time_text_at_hour(91), 9),
                (None, time_text_at_hour(0), 1),
            ),
        },
        [
            ("000", "7", hour(0), *NONE * 7),
            ("001", "7", hour(1), *NONE * 3, 1, hour(1), None, None),
            ("002", "7", hour(90), *NONE * 3, 1, hour(1), None, None),
            ("003", "7", *NONE * 8),
            ("004", None, hour(1), *NONE * 7),
        ],
    ),
    "raw_processed_reconciliation": Example(
        {
            **raw(
                "id_str text retweet_count favorite_count",
                ("same", None, 1, 1),
                ("both", "", INT_MAX, 1),
                ("raw", "", None, 1),
            ),
            **processed(
                "tweet_id text retweets likes",
                ("same", None, 1, 1),
                ("both", None, INT_MAX, 2),
                ("RAW", "", 1, 1),
            ),
        },
        [
            ("both", "differs", "text,likes", INT_MAX + 1, INT_MAX + 2),
            ("raw", "raw_only", None, None, None),
            ("RAW", "processed_only", None, None, 2),
        ],
    ),
    "warehouse_column_profile": Example(
        raw(
            "text retweet_count",
            ("😀 ", -1),
            ("", 5),
            (None, 5),
            ("a", None),
            ("A", None),
        ),
        [
            ("raw_tweets", "text", 5, 1, 1, 4, 0, 2),
            ("raw_tweets", "retweet_count", 5, 2, 0, 2, -1, 5),
            ("processed_tweets", "text", 0, 0, 0, 0, None, None),
        ],
        where="column_name IN ('text', 'retweet_count')",
    ),
    "screen_name_collisions": Example(
        analytics(
            "user_id username",
            ("9", "ADA"),
            ("9", "ada"),
            *[("10", "ada")] * 2,
            ("1", "ada "),
            (None, "ada "),
        ),
        [("ada", 2, 2, 4, "10", 0.5)],
    ),
    "topic_delivery_audit": Example(
        {
            "raw_topic": [
                make_message(n, None, key)
                for n, key in enumerate(["raw_1", "raw_2", "raw_2", "raw_3", "raw_"])
            ],
            "processed_topic": [
                make_message(n, None, key)
                for n, key in enumerate(["proc_2", "proc_1", "raw_3"])
            ],
            "analytics_topic": [
                make_message(n, None, f"analytics_{post_id}")
                for n, post_id in enumerate("12333")
            ],
        },
        [
            ("2", 2, 1, 1, "repeated", at(0), at(2)),
            ("3", 1, 0, 3, "missing", at(2), at(4)),
        ],
    ),
    "topic_offset_gaps": Example(
        {
            "raw_topic": [
                make_message(5, None),
                make_message(6, None),
                make_message(2**40, None, seconds=1),
                {**make_message(9, None), "partition_no": 1},
            ]
        },
        [("raw_tweets", 0, 7, 2**40 - 1, 2**40 - 7, at(6), at(1))],
    ),
    "topic_throughput_and_lag": Example(
        {
            "analytics_topic": [
                *(
                    make_message(n, {"timestamp": time_text(at(t))}, seconds=0.5)
                    for n, t in enumerate([1, 1, -3600, -3601])
                ),
                make_message(8, None),
                make_message(9, "é", seconds=3600),
            ]
        },
        [
            ("analytics", at(0), 5, 5 / 3600, 4 * 47, 4, 1, -1, 3601, 3601),
            ("analytics", at(3600), 1, 1 / 3600, 2, 0, 0, None, None, None),
        ],
    ),
    "message_schema_drift": Example(
        {
            "processed_topic": [
                make_message(1, '{"likes": 1, "likes": "7", "Likes": {"text": 1}}'),
                make_message(2, '{"likes": "8", "text": null}'),
                make_message(3, '{"likes": true'),
            ]
        },
        [
            ("processed_tweets", "likes", "string", 2, at(1), at(2), True),
            ("processed_tweets", "Likes", "object", 1, at(1), at(1), False),
            ("processed_tweets", "text", "null", 1, at(2), at(2), True),
        ],
    ),
    "post_file_audit": Example(
        {
            "post_files": make_rows(
                "file_name written_at body",
                ("a", at(1), json.dumps([post("1"), post("2")]).ljust(900)),
                (
                    "b",
                    at(0),
                    json.dumps(
                        [post("1"), post("1"), post("2", favorite_count=INT_MAX), 5]
                    ).ljust(900),
                ),
                ("c", at(0), "[]"),
                ("d", at(0), '["é"'),
            )
        },
        [
            ("a", "ok", 900, 2, 0, 2, 1),
            ("b", "ok", 900, 4, 2, 2, 1),
            ("c", "ok", 2, 0, 0, 0, 0),
            ("d", "broken", 5, 0, 0, 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def example_results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")
    queries = discover_queries()

    def run_example(session, name):
        example = EXAMPLES[name]
        return (
            queries[name](session, write_data(root / name, **example.datasets))
            .filter(example.where)
            .toArrow()
        )

    with run_ahead(request, spark, run_example) as results:
        yield results


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(request, example_results, name):
    assert_same_rows(
        example_results[request.node.name].result(), EXAMPLES[name].expected
    )
