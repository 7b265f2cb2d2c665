"""Test post timestamp parsing, UTC date functions and text extraction."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from feedmill.functions import text, times
from tests.samples import time_text
from tests.support import evaluate

VALUE = "value"
OFFSETS = st.integers(-18 * 60, 18 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
DATETIMES = st.datetimes(
    datetime(1000, 1, 2), datetime(9999, 12, 30), timezones=OFFSETS
)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(DATETIMES, min_size=40, max_size=60))
def test_parse_post_time_round_trips_timestamps(spark, timestamps):
    parsed = evaluate(
        spark, times.parse_post_time(VALUE), "string", map(time_text, timestamps)
    )

    assert parsed == [timestamp.replace(microsecond=0) for timestamp in timestamps]


def test_parse_post_time_ignores_case_and_weekday_mismatch(spark):
    texts = [
        "MON DEC 16 23:26:01 +0000 2024",
        "fri dec 16 23:26:01 -0000 2024",
        "Mon Dec 17 04:56:01 +0530 2024",
    ]

    assert (
        evaluate(spark, times.parse_post_time(VALUE), "string", texts)
        == [datetime(2024, 12, 16, 23, 26, 1, 0, UTC)] * 3
    )


def test_parse_post_time_returns_null_for_invalid_formats_and_values(spark):
    invalid_inputs = [
        None,
        "",
        "2024-12-16 23:26:01",
        "Xyz Dec 16 23:26:01 +0000 2024",
        "Mon Dez 16 23:26:01 +0000 2024",
        "Mon Feb 29 23:26:01 +0000 2025",
        "Mon Dec 16 24:00:00 +0000 2024",
        "Mon Dec 16 23:26:60 +0000 2024",
        "Mon Dec 16 23:26:01 +1801 2024",
        "Mon Dec 16 23:26:01 +2500 2024",
        "Mon Dec 16 23:26:01 +0060 2024",
        "Mon Dec  6 23:26:01 +0000 2024",
        "Mon Dec 16 23:26:01 +0000 -024",
        "Mon Dec 16 23:26:01 +0000 0000",
        "Mon Dec 16 23:26:01 +00:00 2024",
        "Mon Dec 16 23:26:01 +0000 2024\n",
    ]

    assert evaluate(spark, times.parse_post_time(VALUE), "string", invalid_inputs) == [
        None
    ] * len(invalid_inputs)


def test_date_functions_use_utc_regardless_of_session_time_zone(spark):
    # Edge cases: just after midnight, before the epoch, and in the session time zone's DST gap.
    timestamps = [
        datetime(*parts, tzinfo=UTC)
        for parts in [(2025, 1, 1, 0, 5), (1969, 12, 31, 23), (2025, 3, 9, 2, 30)]
    ]
    date_parts_col = struct(
        times.utc_date(VALUE).alias("day"),
        times.hour_start(times.epoch_hour(VALUE)).alias("hour_start"),
        times.hour_of_day(VALUE).alias("hour"),
        times.iso_weekday(VALUE).alias("weekday"),
        times.format_utc(VALUE).alias("text"),
    )

    for timestamp, actual in zip(
        timestamps,
        evaluate(spark, date_parts_col, "timestamp", timestamps),
        strict=True,
    ):
        assert actual == {
            "day": timestamp.date(),
            "hour_start": timestamp.replace(minute=0),
            "hour": timestamp.hour,
            "weekday": timestamp.isoweekday(),
            "text": f"{timestamp:%Y-%m-%d %H:%M:%S}",
        }


def test_weeks_start_on_monday_across_year_boundary(spark):
    days = [date(2024, 12, 30), date(2025, 1, 5), date(2025, 1, 6)]

    assert evaluate(spark, times.start_of_week(col(VALUE)), "date", days) == [
        days[0],
        days[0],
        days[2],
    ]


def test_first_tag_uses_default_only_for_null_or_empty_array(spark):
    tag_lists = [["#a", "#b"], [None, "#b"], [""], [], None]

    actual = evaluate(spark, text.first_tag(col(VALUE)), "array<string>", tag_lists)

    assert actual == ["#a", None, "", "NoHashtag", "NoHashtag"]


def test_location_defaults_to_unknown_only_when_null_or_empty(spark):
    actual = evaluate(
        spark, text.location_or_unknown(col(VALUE)), "string", [None, "", " ", "Oslo"]
    )

    assert actual == ["Unknown", "Unknown", " ", "Oslo"]


def test_mentions_match_full_ascii_names_and_exclude_email_addresses(spark):
    texts = [
        "@Ann, @ann and (@bo_1)",
        "me@example.org",
        "@zoë é@cy",
        "@ @@dee",
        "x " * 30_000 + "@last",
    ]

    actual = evaluate(spark, text.extract_mentioned_names(col(VALUE)), "string", texts)

    assert actual == [["ann", "bo_1"], [], ["zo", "cy"], ["dee"], ["last"]]


def test_extract_words_excludes_hashtags_mentions_and_urls(spark):
    texts = ["Rainy día, #rain x#y @ann https://example.org/a\nAgain!", ""]

    assert evaluate(spark, text.extract_words(col(VALUE)), "string", texts) == [
        ["rainy", "día", "again"],
        [],
    ]
